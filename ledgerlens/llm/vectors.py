"""Near duplicates among embeddings by spherical-cap filters.

A filter is a direction; it holds the vectors whose cosine with it exceeds a
threshold.  Directions are products of two random codebooks, one for each half
of the (rotated) vector, so ``t * t`` filters come from ``2 * t`` codewords, and
all filters that a vector exceeds are list-decoded from ``2 * t`` inner products.
Near vectors exceed common filters; vectors are compared within a filter only,
by exact cosine in double precision.

The threshold is set so that a vector exceeds ``lists`` filters on average.  A
pair at the similarity sought misses all common ones with a probability of less
than one in a hundred; pairs found are never below the similarity.

Vectors link only when their labels are equal and not null and their lengths
agree.  Null vectors, zero vectors and those with null or non-finite components
link with nothing.  Equal vectors are compared once and counted by number.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .graph import smallest_reachable
from .tables import read, staged

#: Most vectors of one filter that are compared with each other at a time.
BLOCK = 1024


class CapFilters:
    """The filters for vectors of one length."""

    def __init__(self, length: int, codewords: int, lists: float, seed: int = 5):
        rng = np.random.default_rng([seed, length])
        self.turn = np.linalg.qr(rng.standard_normal((length, length)))[0]
        self.half = (length + 1) // 2
        unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
        self.left = unit(rng.standard_normal((codewords, self.half)))
        self.right = unit(rng.standard_normal((codewords, max(1, length - self.half))))
        # The threshold that random vectors exceed with ``lists`` of all filters.
        a, b = self.products(unit(rng.standard_normal((4000, length))))
        picks = rng.integers(0, codewords, (2, 4000, 1000))
        sums = np.take_along_axis(a, picks[0], 1) + np.take_along_axis(b, picks[1], 1)
        self.least = np.quantile(sums, 1 - min(0.5, lists / codewords**2))

    def products(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = unit @ self.turn
        rest = turned[:, self.half:] if turned.shape[1] > self.half else np.zeros((len(unit), 1))
        return turned[:, :self.half] @ self.left.T, rest @ self.right.T

    def decode(self, unit: np.ndarray) -> list[np.ndarray]:
        """Numbers of the filters that each vector exceeds, ascending."""
        a, b = self.products(unit)
        row, i = np.nonzero(a >= self.least - b.max(axis=1, keepdims=True))
        pair, j = np.nonzero(b[row] >= (self.least - a[row, i])[:, None])
        ends = np.searchsorted(row[pair], np.arange(1, len(unit)))
        return np.split(i[pair] * len(self.right) + j, ends)


def decoded(vectors: DataFrame, codewords: int, lists: float) -> DataFrame:
    """``vectors`` with ``filters``, the numbers of the filters they exceed."""
    kinds = pa.schema([("id", pa.int64()), ("label", pa.string()), ("copies", pa.int64()), ("unit", pa.binary()), ("filters", pa.list_(pa.int64()))])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, CapFilters] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                part = whole.slice(at, 256).to_pydict()
                lengths = np.array([len(v) for v in part["vector"]])
                for n in np.unique(lengths):
                    own = np.flatnonzero(lengths == n)
                    unit = np.array([part["vector"][k] for k in own], dtype=np.float64)
                    unit /= np.abs(unit).max(axis=1, keepdims=True)  # keeps the squares in range
                    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                    if int(n) not in filters:
                        filters[int(n)] = CapFilters(int(n), codewords, lists)
                    found = filters[int(n)].decode(unit)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([part["id"][k] for k in own], pa.int64()), pa.array([f"{part['label'][k]}/{n}" for k in own]),
                        pa.array([part["copies"][k] for k in own], pa.int64()), pa.array([u.tobytes() for u in unit], pa.binary()),
                        pa.array(found, pa.list_(pa.int64()))], schema=kinds)

    return vectors.mapInArrow(decode, "id long, label string, copies long, unit binary, filters array<long>")


def compared(ids: np.ndarray, copies: np.ndarray, sides: np.ndarray, units: np.ndarray, filters: list[np.ndarray], here: int,
             cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of one block: how many each vector has and the smallest id that it
    reaches within the block.

    A pair is counted at its first common filter only.  When the block joins two
    parts of a filter, ``sides`` tells them apart and only pairs across count.
    """
    near = units @ units.T >= cosine
    np.fill_diagonal(near, False)
    if sides.min() != sides.max():
        near &= sides[:, None] != sides[None, :]
    touched = np.flatnonzero(near.any(axis=1))
    if not len(touched):
        return np.zeros(len(ids), np.int64), ids
    near = near[np.ix_(touched, touched)]
    earlier = [f[f < here] for f in (filters[k] for k in touched)]
    known, place = np.unique(np.concatenate(earlier), return_inverse=True)
    if len(known):
        member = np.zeros((len(touched), len(known)), dtype=np.float32)
        member[np.repeat(np.arange(len(touched)), [len(f) for f in earlier]), place] = 1
        near &= member @ member.T == 0
    links, reach = np.zeros(len(ids), np.int64), ids.copy()
    links[touched] = near @ copies[touched]
    label = ids[touched]
    while True:  # smallest label among neighbours, until nothing changes
        lower = np.minimum(label, np.where(near, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    reach[touched] = label
    return links, reach


def block_links(members: DataFrame, cosine: float) -> DataFrame:
    """Compare the vectors that share ``label, filter, low, high``: ``id, links, reach``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            starts = bounds(held)
            if len(starts) > 1:
                yield from blocks(held.slice(0, starts[-1]), starts[:-1])
                held = held.slice(starts[-1]).combine_chunks()
        if held is not None and held.num_rows:
            yield from blocks(held, bounds(held))

    def bounds(t: pa.Table) -> np.ndarray:
        new = np.zeros(t.num_rows, dtype=bool)
        new[:1] = True
        for name in ("label", "filter", "low", "high"):
            v = t.column(name).to_numpy(zero_copy_only=False)
            new[1:] |= v[1:] != v[:-1]
        return np.flatnonzero(new)

    def blocks(t: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, copies, sides, here = (t.column(c).to_numpy() for c in ("id", "copies", "side", "filter"))
        units, filters = t.column("unit").to_pylist(), t.column("filters").combine_chunks()
        values, at = filters.flatten().to_numpy(), np.cumsum([0, *filters.value_lengths().to_pylist()])
        out = []
        for a, b in zip(starts, [*starts[1:], len(ids)], strict=True):
            if b - a > 1:
                x = np.frombuffer(b"".join(units[a:b]), dtype=np.float64).reshape(b - a, -1)
                links, reach = compared(ids[a:b], copies[a:b], sides[a:b], x, [values[at[k]:at[k + 1]] for k in range(a, b)], here[a], cosine)
                some = links > 0
                out.append((ids[a:b][some], links[some], reach[some]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["id", "links", "reach"])

    keys = ["label", "filter", "low", "high"]
    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "id long, links long, reach long")


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, lists: float = 32.0) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Repeated rows are
    linked with each other like any equal vectors.
    """
    value = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.col("label").isNotNull() & F.forall("vector", value) & F.exists("vector", lambda x: x != 0)
    # Adding 0.0 turns -0.0 into 0.0, so that equal vectors have equal digests.
    rows = rows.withColumn("digest", F.when(usable, F.sha2(F.concat_ws(",", F.col("label"), F.transform("vector", lambda x: (x + 0.0).cast("string"))), 256)))
    groups = staged(rows.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")), "distinct-vectors")
    # About ten filters per vector, so that vectors rarely meet by chance.
    codewords = int(min(4096, max(32, (10 * groups.count()) ** 0.5)))
    found = staged(decoded(groups.where("id IS NOT NULL").select("id", "label", "copies", "vector"), codewords, lists), "filtered-vectors")
    members = found.withColumn("filter", F.explode("filters"))
    shared = staged(members.groupBy("label", "filter").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-filters")
    # A crowded filter is cut into parts, and every two parts are compared in a task of their own.
    parts = F.ceil(F.col("n") / (BLOCK // 2)).cast("int")
    members = (members.join(shared, ["label", "filter"]).withColumn("side", F.pmod(F.xxhash64("id"), parts).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
               .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")))
    links = staged(block_links(members.select("label", "filter", "low", "high", "side", "id", "copies", "unit", "filters"), cosine), "vector-links")
    components = smallest_reachable(links.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = staged(groups.select("digest", "id", "copies").join(totals, "id", "left").join(components, "id", "left"), "vector-groups")
    return rows.select("vec_id", "digest").join(groups, "digest", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings of ``folder``."""
    return near_duplicates(read(spark, folder, "embeddings"))

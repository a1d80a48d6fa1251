"""Near duplicates by exact Jaccard similarity of word shingles.

A document is the set of its distinct five-word shingles; two documents link
when their sets have a Jaccard similarity of 0.8 or more, and linked documents
form components.  The join is size-aware:

* Light sets are small.  Two of them link when they share a subset of a fixed
  size that depends on their sizes only, so all such subsets are enumerated and
  matched by key.
* Heavy sets are large.  They are found by scanning inverted lists of the
  shingles in their prefixes: sorted from rare to frequent, two similar sets
  must share one of their first ``n - ceil(0.8 n) + 1`` shingles.

The boundary between them is the size at which the whole costs least, given how
many sets of each size there are and how long an average list is.

Equal sets are joined through their digests first.  Inverted lists never produce
all their pairs: each list first compares its members with one of them, which
joins most groups of copies, and only then the members that lie outside the
list's largest component with the rest.  Pairs are checked against odd sketches:
the number of odd bits never exceeds the number of differing shingles, which
rules most pairs out for certain; what the sketch can't settle is checked on the
sets themselves.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A text of fewer than five words is one shingle; null and empty texts have
none and link with nothing.  Repeated rows are equal sets.  Rows with a null id
are described but can't be linked to.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .graph import smallest_reachable
from .tables import read, staged

WORDS = 5
#: Shingles in this many documents or more may be put last in the order, and how
#: many of the most frequent ones are: a bound on what is sent to every task.
FREQUENT, MOST_FREQUENT = 32, 1 << 20
#: Sets larger than this are never light: their subsets are too many.
LIGHTEST = 16
#: A short odd sketch, as numbers that a join can compare.
MARKS = ("mark0", "mark1", "mark2", "mark3")


def shingles(text: str | None) -> np.ndarray:
    """The set of a text: sorted 64-bit hashes of its distinct shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(WORDS, len(words))
    s = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        s = (s ^ (s >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - n + 1 + k]
    s = (s ^ (s >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(s ^ (s >> np.uint64(32)))


def common_needed(a: int, b: int) -> int:
    """Least intersection of linked sets of sizes ``a`` and ``b``."""
    return (4 * (a + b) + 8) // 9


def prefix_length(n: int) -> int:
    return n - (4 * n + 4) // 5 + 1


def subset_sizes(n: int) -> list[int]:
    """Sizes of the subsets that a light set shares with its possible partners."""
    return sorted({common_needed(n, b) for b in range((4 * n + 4) // 5, 5 * n // 4 + 1)})


def subset_keys(tokens: np.ndarray) -> list[int]:
    return [xxhash.xxh3_64_intdigest(np.array(part, np.uint64).tobytes(), size) >> 1
            for size in subset_sizes(len(tokens)) for part in combinations(tokens.tolist(), size)]


def light_boundary(sizes: dict[int, int], list_length: float) -> int:
    """The largest size to enumerate subsets for, by least total cost.

    A light set costs its subsets; a heavy one the lists of its prefix.  Sets
    above 0.8 times the boundary can meet heavy ones and pay for both.
    """
    subsets = lambda n: sum(math.comb(n, c) for c in subset_sizes(n))
    lists = lambda n: prefix_length(n) * (1 + list_length)
    cost = lambda s: (sum(sizes.get(n, 0) * subsets(n) for n in range(1, s + 1))
                      + sum(sizes.get(n, 0) * lists(n) for n in range(1, LIGHTEST + 1) if 5 * n > 4 * s))
    return min(range(LIGHTEST + 1), key=cost)


def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None]]:
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            yield doc_id, text.as_py()


def in_batches(rows: Iterator[tuple], kinds: pa.Schema, most: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), kinds, strict=True)], schema=kinds)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), kinds, strict=True)], schema=kinds)


def described(docs: DataFrame) -> DataFrame:
    """Size and digest of every document's set: ``id, n, digest``."""
    kinds = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("digest", pa.binary())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches(((i, len(s := shingles(t)), hashlib.blake2b(s.tobytes(), digest_size=16).digest()) for i, t in texts(batches)), kinds)

    return docs.mapInArrow(describe, "id long, n long, digest binary")


def frequent_shingles(docs: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray, float, int]:
    """The most frequent shingles, rare ones first, and the mean length of a list.

    All shingles are counted.  Tasks send them as sorted runs of 24-bit numbers,
    one run for each range of the hash; ranges grow in number with the corpus,
    so that each is counted in bounded memory.  Returns the shingles' leading
    ``bits``, their ranks, the mean list length and ``bits``.
    """
    bits = 24 + max(8, math.ceil(math.log2(max(total, 1) / (1 << 22))) if total > 1 << 22 else 8)
    down = np.uint64(64 - bits)
    kinds = pa.schema([("range", pa.int64()), ("steps", pa.binary()), ("counts", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, packer = [], 0, zstandard.ZstdCompressor(level=1)

        def runs() -> Iterator[tuple]:
            short, counts = np.unique(np.concatenate(held) >> down, return_counts=True)
            part = (short >> np.uint64(24)).astype(np.int64)
            ends = np.flatnonzero(np.diff(part)) + 1
            for own, n in zip(np.split(short, ends), np.split(counts, ends), strict=True):
                low = (own & np.uint64(0xFFFFFF)).astype("<u4")
                yield int(own[0] >> np.uint64(24)), packer.compress(np.diff(low, prepend=low.dtype.type(0)).view(np.uint8).reshape(-1, 4).T.tobytes()), packer.compress(n.astype("<u4").tobytes())

        for _, text in texts(batches):
            held.append(shingles(text))
            size += len(held[-1])
            if size > 1 << 20:
                yield from in_batches(runs(), kinds)
                held, size = [], 0
        if size:
            yield from in_batches(runs(), kinds)

    def add(group: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        runs = [np.cumsum(np.frombuffer(unpack(x), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.int64) for x in group.column("steps").to_pylist()]
        counts = np.concatenate([np.frombuffer(unpack(x), "<u4") for x in group.column("counts").to_pylist()]).astype(np.int64)
        short, place = np.unique(np.concatenate(runs), return_inverse=True)
        n = np.bincount(place, counts).astype(np.int64)
        often = n >= FREQUENT
        first = group.column("range")[0].as_py() << 24
        # Two rows of sums stand beside the frequent shingles.
        return pa.table({"shingle": np.concatenate(([-1, -2], short[often] + first)), "n": np.concatenate(([n.sum(), (n * n).sum()], n[often]))})

    counted = staged(docs.mapInArrow(send, "range long, steps binary, counts binary").groupBy("range").applyInArrow(add, "shingle long, n long"), "shingle-counts")
    sums = {r.shingle: r.n for r in counted.where("shingle < 0").groupBy("shingle").agg(F.sum("n").alias("n")).collect()}
    often = counted.where("shingle >= 0")
    least, room = FREQUENT, MOST_FREQUENT
    for r in often.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect():
        room -= r["count"]
        if room < 0:
            least = 2 ** (r.power + 1)
            break
    table = often.where(F.col("n") >= least).toPandas().sort_values(["n", "shingle"])
    found = table.shingle.to_numpy(np.uint64)
    by_value = np.argsort(found)
    return found[by_value], by_value, sums.get(-2, 0) / max(sums.get(-1, 0), 1), bits


def odd_sketch(tokens: np.ndarray, size: int = 0) -> bytes:
    """Bits that tell whether an odd number of shingles falls on each of them;
    8 to 16 bits per shingle unless ``size`` says how many."""
    size = size or 1 << max(6, (8 * len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def verdict(a: int, b: int, x: bytes, y: bytes) -> int:
    """1: the sets link, 0: they don't, -1: only the sets themselves can tell."""
    most = a + b - 2 * common_needed(a, b)
    p, q, size, other = int.from_bytes(x, "little"), int.from_bytes(y, "little"), 8 * len(x), 8 * len(y)
    if size < other:
        p, q, size, other = q, p, other, size
    while size > other:  # halves of a sketch add up to the sketch of half the size
        size //= 2
        p = (p ^ (p >> size)) & ((1 << size) - 1)
    odd = (p ^ q).bit_count()
    if odd > most:
        return 0
    # Linking would be wrong only if this many pairs of differing shingles fell
    # on common bits, a Poisson tail.
    pairs, mean = (most + 2 - odd) // 2, (most + 2) ** 2 / (2 * size)
    tail = pairs * math.log(mean) - mean - math.lgamma(pairs + 1) if pairs > mean else 0.0
    return 1 if tail < -32 else -1


def keyed_sets(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray, float, int], light: int) -> DataFrame:
    """``id, n, sketch`` of every set with the ``keys`` under which it is listed."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent[0], frequent[1]))
    down = np.uint64(64 - frequent[3])
    kinds = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("sketch", pa.binary()), ("keys", pa.list_(pa.int64())), *[(m, pa.int64()) for m in MARKS]])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        often, rank = shared.value
        for doc_id, text in texts(batches):
            tokens = shingles(text)
            n = len(tokens)
            keys: list[int] = []
            if 5 * n > 4 * light:
                short = tokens >> down
                place = np.minimum(np.searchsorted(often, short), max(len(often) - 1, 0))
                late = often[place] == short if len(often) else np.zeros(n, bool)
                order = np.concatenate((tokens[~late], tokens[late][np.argsort(rank[place[late]], kind="stable")] if late.any() else tokens[:0]))
                keys = (order[:prefix_length(n)] >> np.uint64(20)).astype(np.int64).tolist()
            if n <= light:
                keys += [-k - 1 for k in subset_keys(tokens)]
            yield doc_id, n, odd_sketch(tokens), keys, *np.frombuffer(odd_sketch(tokens, 64 * len(MARKS)), "<i8").tolist()

    return docs.mapInArrow(lambda batches: in_batches(rows(batches), kinds, 500), "id long, n long, sketch binary, keys array<long>, " + ", ".join(f"{m} long" for m in MARKS))


def possible(a: str, b: str) -> F.Column:
    """Whether listed sets ``a`` and ``b`` can link, by their sizes and by what is
    left of them after a first common shingle."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    left = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
    return (5 * F.least(n, m) >= 4 * F.greatest(n, m)) & ((F.col(f"{a}.key") < 0) | (9 * left >= 4 * (n + m)))


def linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets are similar."""
    side = lambda k: sets.select(F.col("id").alias(k), F.col("n").alias(f"n_{k}"), F.col("sketch").alias(f"s_{k}"))
    judge = F.udf(verdict, "int", useArrow=True)
    judged = staged(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", judge("n_a", "n_b", "s_a", "s_b").alias("verdict")).where("verdict <> 0"), "judged-pairs")
    sure, unsure = judged.where("verdict = 1").select("a", "b"), judged.where("verdict < 0").select("a", "b")
    ids = unsure.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    kinds = pa.schema([("id", pa.int64()), ("tokens", pa.binary())])
    whole = staged(docs.join(ids, "id", "left_semi").mapInArrow(
        lambda batches: in_batches(((i, shingles(t).tobytes()) for i, t in texts(batches)), kinds, 500), "id long, tokens binary"), "unsure-sets")

    def similar(x: bytes, y: bytes) -> bool:
        a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        return len(np.intersect1d(a, b, assume_unique=True)) >= common_needed(len(a), len(b))

    exact = F.udf(similar, "boolean", useArrow=True)
    side = lambda k: whole.select(F.col("id").alias(k), F.col("tokens").alias(f"t_{k}"))
    checked = unsure.join(side("a"), "a").join(side("b"), "b").where(exact("t_a", "t_b")).select("a", "b")
    return staged(sure.union(checked), "similar-pairs")


def ordered(a: str, b: str) -> tuple[F.Column, F.Column]:
    return F.least(F.col(a), F.col(b)).alias("a"), F.greatest(F.col(a), F.col(b)).alias("b")


def hub_pairs(lists: DataFrame) -> DataFrame:
    """Pair the members of every list with one of them, picked by a hash."""
    member = F.struct(F.xxhash64("id", "key").alias("order"), "id", "n", "place", "key")
    hubs = lists.groupBy("key").agg(F.min(member).alias("hub")).select("hub.*")
    x, y = lists.alias("x"), hubs.alias("y")
    return x.join(y, F.col("x.key") == F.col("y.key")).where(F.col("x.id") != F.col("y.id")).where(possible("x", "y")).select(*ordered("x.id", "y.id")).distinct()


def divided(lists: DataFrame, component: DataFrame) -> DataFrame:
    """The lists whose members lie in several components, with each member's
    ``component`` and the list's largest, ``main``."""
    known = lists.select("key", "id", "n", "place").join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
    known = staged(known, "component-lists")
    parts = known.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size"))
    main = parts.groupBy("key").agg(F.max(F.struct("size", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"))
    return known.join(main.where("parts > 1").select("key", "main"), "key")


def similar_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``doc_id, text``."""
    own = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    about = staged(described(own), "document-sets")
    classes = staged(about.where("n > 0").groupBy("digest").agg(F.min("id").alias("first"), F.first("n").alias("n")), "distinct-sets")
    # Copies leave before anything is listed; the rest stand for their sets.
    copies = about.where("n > 0").join(classes.select("digest", "first"), "digest").where("first <> id").select("id").distinct()
    single = own.join(staged(copies, "copies"), "id", "left_anti").where("id IS NOT NULL")
    frequent = frequent_shingles(single, about.agg(F.sum("n")).first()[0] or 0)
    sizes = {r.n: r["count"] for r in classes.where(F.col("n") <= LIGHTEST).groupBy("n").count().collect()}
    sets = staged(keyed_sets(single, frequent, light_boundary(sizes, frequent[2])), "keyed-sets")

    listed = sets.select("id", "n", F.posexplode("keys").alias("place", "key"))
    lists = staged(listed.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("members > 1"), "shared-lists")
    links = linked(staged(hub_pairs(lists), "hub-pairs"), sets, own)
    component = staged(smallest_reachable(links), "first-components")
    # A list of two is settled by its only pair.  In longer ones, what is left
    # outside the largest component meets the members of all other components.
    marks = sets.select("id", *MARKS)
    open_lists = staged(divided(lists.where("members > 2"), component).join(marks, "id"), "open-lists")
    x, y = open_lists.where("component <> main").alias("x"), open_lists.alias("y")
    across = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
    odd = reduce(lambda u, v: u + v, [F.bit_count(F.col(f"x.{m}").bitwiseXOR(F.col(f"y.{m}"))) for m in MARKS])
    differ = F.col("x.n") + F.col("y.n") - 2 * F.ceil(4 * (F.col("x.n") + F.col("y.n")) / 9)
    rest = x.join(y, across & possible("x", "y") & (odd <= differ)).select(*ordered("x.id", "y.id")).distinct()
    more = linked(staged(rest, "cross-pairs"), sets, own)
    component = staged(smallest_reachable(links.union(more)), "components")

    groups = classes.select("digest", F.col("first").alias("id")).join(component, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return about.join(staged(groups, "set-components"), "digest", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest id, all columns kept.

    Documents without words and those with a null id are kept: they link with
    nothing.  Rows that repeat a kept id all stay; drop exact copies first.
    """
    found = similar_components(docs)
    drop = staged(found.where("component_id <> doc_id").select(F.col("doc_id").alias("__id")).distinct(), "near-copies")
    return docs.join(drop, F.col("doc_id") == F.col("__id"), "left_anti")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components among all documents of ``folder``."""
    return similar_components(read(spark, folder, "documents"))

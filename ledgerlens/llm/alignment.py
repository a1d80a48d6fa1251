"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes, each in its own way.  Where tokens of both end
at one byte, the text can be cut; between two such cuts lies a group of tokens that
only belong together as a whole.  The cuts are found by dividing: look for an end
that both share near the middle of an interval, going outwards and bisecting the
other tokenizer's ends, then treat both halves alike.  An interval without a shared
end inside is a group.  All intervals of many texts are divided at once.

Tokens of one group are *linked*.  How many documents link two ids, corpus-wide,
tells which id of the second vocabulary an id of the first usually stands for.  These
counts are looked up for every link: those of the commonest pairs, at most
``BROADCAST_PAIRS``, are sent to all executors, all others are joined, and none of
those is common enough to overload a task.

Tokenizers see whole texts, after one space.  A null or empty text, and one that the
second tokenizer does not give back byte for byte (it may hold the character that
stands for a space), has no tokens.  Every row counts for itself, whatever its id.
Other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .packing import SPLIT
from .tables import read, staged

#: Bytes of text aligned at a time; a longer text is aligned alone.
CHUNK = 1 << 19
#: Links listed at a time, whatever the size of their group.
LINKS = 1 << 22
#: Most id pairs whose counts are sent to every executor.
BROADCAST_PAIRS = 500_000
#: Ids of the second vocabulary are below this.
SECOND_IDS = 1 << 20

_loaded: dict[tuple[str, str], "Tokenizers"] = {}


class Tokenizers:
    """A byte-pair vocabulary of ranks and a sentence-piece model, with the bytes of their tokens."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.first_sizes = np.zeros(max(table.values()) + 1, dtype=np.int64)
        self.first_sizes[list(table.values())] = [len(t) for t in table]
        piece = self.second.id_to_piece
        self.pieces = [bytes([int(piece(i)[1:-1], 16)]) if self.second.is_byte(i) else piece(i).replace("▁", " ").encode()
                       for i in range(self.second.get_piece_size())]
        self.second_sizes = np.array([len(p) for p in self.pieces])

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers, or none if they don't cover the same bytes."""
        if not text:
            return [], []
        second = self.second.encode(text)
        if b"".join([self.pieces[i] for i in second]) != b" " + text.encode():
            return [], []
        return self.first.encode_ordinary(" " + text), second


def shared_cuts(first: np.ndarray, second: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Tokens of ``first`` that end where a token of ``second`` does.

    ``first`` and ``second`` are ascending ends.  ``bounds`` are tokens of ``first``
    already known to end a text; the first interval starts at token 0.
    """
    cuts = [bounds]
    low, high = np.concatenate([[0], bounds[:-1] + 1]), bounds
    tries = np.zeros(len(bounds), dtype=np.int64)
    while len(low):
        # Ends before the last one, from the middle outwards: +0, +1, -1, +2, -2 ...
        open_ = tries < high - low
        low, high, tries = low[open_], high[open_], tries[open_]
        at = low + (high - low - 1) // 2 + np.where(tries % 2, (tries + 1) // 2, -(tries // 2))
        end = first[at]
        hit = second[np.searchsorted(second, end)] == end
        found, miss = at[hit], ~hit
        cuts.append(found)
        none = np.zeros(len(found), dtype=np.int64)
        low, high, tries = (np.concatenate([low[miss], low[hit], found + 1]), np.concatenate([high[miss], found, high[hit]]),
                            np.concatenate([tries[miss] + 1, none, none]))
    return np.sort(np.concatenate(cuts))


def _counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(keys, return_inverse=True)
    return unique, np.bincount(place, times, len(unique)).astype(np.int64)


def _links(text: np.ndarray, a: np.ndarray, b: np.ndarray, start: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of linked ids in each text, as one number, and how often they occur.

    Token ``i`` of ``a`` is linked to the ``width[i]`` tokens of ``b`` from ``start[i]``.
    """
    done = np.concatenate([[0], np.cumsum(width)])
    keys, times, at = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), 0
    while at < len(a):
        to = max(at + 1, int(np.searchsorted(done, done[at] + LINKS, side="right")) - 1)
        own = np.repeat(np.arange(at, to), width[at:to])
        other = start[own] + np.arange(done[at], done[to]) - done[own]
        key = (text[own] << 40) | (a[own] * SECOND_IDS + b[other])
        new, count = np.unique(key, return_counts=True)
        keys, times = (new, count) if not len(keys) else _counted(np.concatenate([keys, new]), np.concatenate([times, count]))
        at = to
    return keys, times


class Names:
    """Decimal ids followed by each of the marks, ready to be strung together."""

    MARKS = [",", "|", ";", ""]

    def __init__(self, ids: int):
        self.ids, self.table = ids, pa.array([f"{i}{mark}" for mark in self.MARKS for i in range(ids)], pa.string())

    def joined(self, ids: np.ndarray, marks: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """One string for the ids between each two neighbouring ``bounds``."""
        parts = self.table.take(pa.array(marks * self.ids + ids))
        offsets = np.frombuffer(parts.buffers()[1], dtype=np.int32, count=len(parts) + 1) if len(parts) else np.zeros(1, dtype=np.int32)
        return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets[bounds].copy()), parts.buffers()[2] or pa.py_buffer(b""))


def _aligned(tokenizers: Tokenizers, names: Names, encoded: list[tuple[list[int], list[int]]]) -> list[pa.Array]:
    """Columns of several texts: token and group counts, groups, links."""
    n_a, n_b = (np.array([len(e[k]) for e in encoded], dtype=np.int64) for k in (0, 1))
    a, b = (np.fromiter((i for e in encoded for i in e[k]), dtype=np.int64, count=int(n.sum())) for k, n in ((0, n_a), (1, n_b)))
    to_a, to_b = np.concatenate([[0], np.cumsum(n_a)]), np.concatenate([[0], np.cumsum(n_b)])
    ends_a, ends_b = np.cumsum(tokenizers.first_sizes[a]), np.cumsum(tokenizers.second_sizes[b])
    last_a = shared_cuts(ends_a, ends_b, to_a[1:][n_a > 0] - 1)
    last_b = np.searchsorted(ends_b, ends_a[last_a])
    # First token and size of every group, on both sides.
    first_a, first_b = np.concatenate([[0], last_a + 1]), np.concatenate([[0], last_b + 1])
    group_a, group_b = (np.repeat(np.arange(len(f) - 1), np.diff(f)) for f in (first_a, first_b))
    text = np.repeat(np.arange(len(encoded)), n_a)
    keys, times = _links(text, a, b, first_b[group_a], np.diff(first_b)[group_a])
    # In the listing each group's tokens of the second side follow those of the first.
    ids, marks = np.empty(len(a) + len(b), dtype=np.int64), np.zeros(len(a) + len(b), dtype=np.int64)
    place_a, place_b = np.arange(len(a)) + first_b[group_a], np.arange(len(b)) + first_a[group_b + 1]
    ids[place_a], ids[place_b] = a, b
    marks[place_a[last_a]], marks[place_b[last_b]] = 1, 2
    marks[(to_a + to_b)[1:][n_a > 0] - 1] = 3
    links = pa.StructArray.from_arrays([pa.array(keys & ((1 << 40) - 1)), pa.array(times)], ["pair", "times"])
    offsets = np.searchsorted(keys >> 40, np.arange(len(encoded) + 1)).astype(np.int32)
    n_groups = np.searchsorted(last_a, to_a[1:]) - np.searchsorted(last_a, to_a[:-1])
    return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), names.joined(ids, marks, to_a + to_b), pa.ListArray.from_arrays(offsets, links)]


def aligned_tokens(docs: DataFrame, folder: str, first: str = "byte_bpe_50k.tiktoken", second: str = "piece_bpe_32k.model") -> DataFrame:
    """Align two vocabularies of a tokenizer folder over ``doc_id, text``.

    One row per document: ``row`` (a number of its own), ``doc_id, n_a, n_b, n_groups``,
    ``groups`` as ``a1,a2|b1;a3|b2,b3`` and ``links``, the distinct linked pairs
    (``pair = a * SECOND_IDS + b``) with the ``times`` they occur.
    """
    files = []
    for name in (first, second):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(files))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first, second) not in _loaded:
            _loaded[first, second] = Tokenizers(*shared.value)
        tokenizers = _loaded[first, second]
        names = Names(max(len(tokenizers.first_sizes), len(tokenizers.second_sizes)))
        for batch in batches:
            held, size, at = [], 0, 0
            for i, text in enumerate(batch.column(2), 1):
                text = text.as_py()
                held.append(tokenizers.encode(text))
                size += len(text or "")
                if size >= CHUNK or i == batch.num_rows:
                    own = [batch.column(k).slice(at, len(held)) for k in (0, 1)]
                    yield pa.RecordBatch.from_arrays(own + _aligned(tokenizers, names, held), ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
                    held, size, at = [], 0, i

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        align, "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<pair:long,times:long>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair: ``pair, documents`` and whether no other
    pair with the same first id has more, ``best``."""
    counts = staged(aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents")), "pairs")
    first = F.expr(f"pair div {SECOND_IDS}").alias("first")
    most = counts.groupBy(first).agg(F.max("documents").alias("most"))
    return counts.select(first, "pair", "documents").join(most, "first").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def link_strength(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``row``: its links, those to the usual partner of their first id, and the sum of
    their pairs' document counts.  Both inputs are written tables."""
    cut = counts.select("documents").orderBy(F.desc("documents")).offset(BROADCAST_PAIRS).limit(1).first()
    common = counts.where(F.col("documents") > (cut.documents if cut else 0))
    links = aligned.select("row", F.inline("links"))
    judged = links.join(F.broadcast(common), "pair")
    if cut:
        rest = links.join(F.broadcast(common.select("pair")), "pair", "left_anti")
        judged = judged.unionByName(rest.join(counts.where(F.col("documents") <= cut.documents), "pair"))
    return judged.groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("times") * F.col("documents")).alias("count_sum"))


def alignment(docs: DataFrame, folder: str) -> DataFrame:
    """Token and group counts of every document, a digest of its groups, and how well
    its links agree with the whole corpus."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = staged(aligned_tokens(docs, folder).select("row", "doc_id", "n_a", "n_b", "n_groups", "links", digest), "aligned")
    strength = link_strength(aligned, staged(pair_counts(aligned), "pair_counts"))
    sums = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.drop("links").join(strength, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the two vocabularies in ``TOKENIZER_DIR`` over all documents of ``folder``."""
    return alignment(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])

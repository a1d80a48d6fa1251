"""Find stretches of a text that repeat themselves, and keep one turn of each.

A *run* is a stretch of words with a smallest period ``q`` (words ``q`` apart are
the same) that is at least four periods long and cannot be extended.  Runs are
found by string synchronising sets, scale by scale.  At scale ``t`` every window
of ``t`` words gets a hash, and a position is selected when the smallest hash
among its next ``t + 1`` windows is the first or the last of them.  Whether a
position is selected depends only on the ``2 t`` words after it, so a passage that
returns is selected at the same places.  Two neighbouring selected places with
the same ``2 t`` words after them, ``t`` to ``2 t`` apart, propose their distance
as a period, which is then extended to both sides.

Windows inside a stretch of much smaller period are left out of the selection:
all their hashes would tie.  Those stretches are known from the scales before;
periods below ``SMALL`` are found by comparing the text with itself.

Texts are read whole, by executors, and never shuffled.  Work grows with ``n log n``
of a text's words and memory with about ``8 log2(n)`` bytes a word.  Hashes have 64
bits.  Null and empty texts have no words and no runs; repeated rows and null ids
are treated like any others; other columns are not returned; an empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Periods below this are found by direct comparison; also the first scale.
SMALL = 4
#: A run holds at least this many periods, and at least ``LEAST`` words.
TURNS, LEAST = 4, 6
#: Words handled at a time; a longer text is handled alone.
CHUNK = 1 << 17

_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _window_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all windows of 1, 2, 4, ... words, up to ``longest``."""
    levels = [_mixed(words.astype(np.uint64))]
    while 2 << (len(levels) - 1) <= longest:
        half, last = 1 << (len(levels) - 1), levels[-1]
        levels.append(_mixed(last[:-half] * np.uint64(3) + _mixed(last[half:])))
    return levels


def _extended(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one word of the longest stretch around ``at`` with ``period``."""
    start, end = at.copy(), at + period
    for k in range(len(levels) - 1, -1, -1):
        size, names = 1 << k, levels[k]
        more = np.flatnonzero(end < len(names))
        more = more[names[end[more] - period[more]] == names[end[more]]]
        end[more] += size
        more = np.flatnonzero(start >= size)
        more = more[names[start[more] - size] == names[start[more] - size + period[more]]]
        start[more] -= size
    return start, end


def _small_periods(words: np.ndarray) -> list[np.ndarray]:
    found = []
    for q in range(1, min(SMALL, len(words))):
        same = np.concatenate([[False], words[q:] == words[:-q], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        found.append(np.column_stack([edges[:, 0], edges[:, 1] + q, np.full(len(edges), q)]))
    return found


def _selected(names: np.ndarray, scale: int, repetitive: np.ndarray) -> np.ndarray:
    """The synchronising set of a scale, given the hashes of its windows."""
    names = np.where(repetitive, _TOP, names)
    least, width = names, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], names[scale:])
    return np.flatnonzero((least != _TOP) & ((least == names[:-scale]) | (least == names[scale:])))


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Runs that are long enough, each stretch with its smallest period only."""
    runs = runs[runs[:, 1] - runs[:, 0] >= TURNS * runs[:, 2]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of a sequence of word numbers: rows of ``start, end, period``,
    sorted.  No run may be longer than ``longest`` words."""
    longest = min(longest or len(words), len(words))
    if longest < TURNS:
        return np.empty((0, 3), dtype=np.int64)
    levels = _window_hashes(words, longest)
    runs = _smallest_periods(np.concatenate(_small_periods(words)))
    k = SMALL.bit_length() - 1
    while TURNS << k <= longest:
        scale = 1 << k
        inside = runs[(runs[:, 2] <= scale // 4) & (runs[:, 1] - runs[:, 0] >= scale)]
        depth = np.zeros(len(levels[k]) + 1, dtype=np.int64)
        np.add.at(depth, inside[:, 0], 1)
        np.add.at(depth, inside[:, 1] - scale + 1, -1)
        at = _selected(levels[k], scale, np.cumsum(depth[:-1]) > 0)
        context = levels[k + 1][at]
        order = np.argsort(context, kind="stable")
        at, context = at[order], context[order]
        apart = np.diff(at)
        pair = np.flatnonzero((context[1:] == context[:-1]) & (apart >= scale) & (apart < 2 * scale))
        start, end = _extended(levels, at[pair], apart[pair])
        runs = _smallest_periods(np.concatenate([runs, np.column_stack([start, end, apart[pair]])]))
        k += 1
    return runs[runs[:, 1] - runs[:, 0] >= LEAST]


def _chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in lists of texts of bounded size."""
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or "").encode().split())
        size += len(held[-1]) + 1
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _judged(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of several texts, searched as one sequence.

    A number of its own parts each text from the next, so no run crosses it.
    """
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    first = np.concatenate([[0], np.cumsum(lengths + 1)])
    numbers = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
    words = np.empty(first[-1], dtype=np.int64)
    border = first[1:] - 1
    inner = np.ones(len(words), dtype=bool)
    inner[border] = False
    words[inner] = numbers
    words[border] = len(numbers) + np.arange(len(texts))
    runs = find_runs(words, int(lengths.max()))
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 1], -1)
    kept = np.cumsum(depth) == 0
    collapsed = [b" ".join(compress(t, kept[a:a + len(t)].tolist())).decode() for t, a in zip(texts, first)]
    text_of = np.searchsorted(first, runs[:, 0], side="right") - 1
    parts = [runs[:, 0] - first[text_of], runs[:, 1] - runs[:, 0], runs[:, 2]]
    offsets = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], ["start", "length", "period"])
    return pa.ListArray.from_arrays(offsets, structs), pa.array(collapsed, pa.string())


def with_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text: ``doc_id, runs, collapsed``.

    ``runs`` lists ``start, length, period`` in words, by start and period.
    ``collapsed`` is the text with single spaces between its words, without the
    words that repeat the first period of a run.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _chunks(batch.column(1)):
                columns = [batch.column(0).slice(at, len(texts)), *_judged(texts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def repetition(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the one with the most turns,
    and digests of all runs and of the collapsed text.

    The strongest run has the greatest length for its period (ties: the first);
    its columns are null where there is none.
    """
    runs = F.col("runs")
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    stronger = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.reduce(runs, none, lambda best, run: F.when(stronger(best, run), run).otherwise(best))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return with_runs(docs).select("doc_id", F.size(runs).alias("n_runs"), best.alias("best"),
                                  F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                                  F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", F.col("n_runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

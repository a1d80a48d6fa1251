"""Score documents by the cross-entropy difference of two language models.

A target model is counted on documents known to be good, a background model on
all documents.  Both are bigram models over every word of the corpus, smoothed
alike.  A document's score is the mean, over its words, of the log-probability
that the target gives above the background's: higher means closer to the target.

The models are matched.  Neither has seen the document it scores: the document's
own counts are taken out of both, so that a good document scores as it would if
nobody had labelled it.  And both stand for equal amounts of text: background
counts, taken over the whole corpus, are scaled to the size of the target.

The models have no size limit, so no machine holds them whole.  Documents are
dealt into bundles of bounded size, and the counted words and bigrams into
shares.  Each bundle sends its own counts to the shares, once per word or bigram
however often it occurs, and gets the sums over all bundles back.

Null and empty texts have no words and score 0.  Repeated rows count and score
each.  Where no other document is left in the target, the score is 0.  An empty
table gives no rows.  Other columns are never read, whatever their names.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read


def grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words, of those before them and of the bigrams that they form,
    and the number of words of each text.

    Keys are 64-bit hashes, odd for words and even for bigrams.  The empty word
    stands before the first.
    """
    words, sizes = [""], []
    for text in texts:
        found = (text.as_py() or "").lower().split()
        words += found
        sizes.append(len(found))
    codes, different = pd.factorize(np.array(words, dtype=object))
    hashes = pd.util.hash_array(different, categorize=False) | np.uint64(1)
    lengths, word = np.array(sizes, dtype=np.int64), hashes[codes[1:]]
    before = hashes[codes[:-1]]
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = hashes[0]
    pair = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (word * np.uint64(0xC2B2AE3D27D4EB4F))
    pair = (pair ^ (pair >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return word, before, pair & ~np.uint64(1), lengths


def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, sorted, and the place of each key among them."""
    codes, different = pd.factorize(keys)
    order = np.argsort(different)
    places = np.empty(len(order), dtype=np.int64)
    places[order] = np.arange(len(order))
    return different[order], places[codes]


def squeezed(*columns: np.ndarray) -> bytes:
    """Columns of numbers, mostly small, as a short text of bytes: all first
    bytes, then all second ones and so on, compressed."""
    table = np.stack(columns).astype("<u8")
    return table.shape[1].to_bytes(8, "little") + pa.compress(table.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unsqueezed(data: bytes, columns: int) -> np.ndarray:
    """The columns that ``squeezed`` was given, one per row."""
    rows = int.from_bytes(data[:8], "little")
    if not rows:
        return np.zeros((columns, 0), dtype="<u8")
    flat = np.frombuffer(pa.decompress(data[8:], rows * columns * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(8, -1).T).view("<u8").reshape(columns, rows)


def borders(keys: np.ndarray, shares: int) -> np.ndarray:
    """Where each share of the sorted ``keys`` starts, and the end of the last."""
    starts = np.array([(i << 64) // shares for i in range(shares)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, starts), len(keys))


def counted(docs: DataFrame, good: DataFrame, shares: int) -> DataFrame:
    """What each bundle counts for each share: the steps between its sorted keys,
    and how often each key stands in all and in target documents.  A text counts
    the empty word once."""
    kinds = pa.schema([("bundle", pa.int32()), ("share", pa.int32()), ("counts", pa.binary())])

    def count(own: pa.Table, target: pa.Table) -> pa.Table:
        if not own.num_rows:
            return kinds.empty_table()
        word, before, pair, lengths = grams(own.column("text"))
        ids = set(target.column("doc_id").to_pylist())
        marked = np.repeat(np.array([i in ids for i in own.column("doc_id").to_pylist()], dtype=bool), lengths)
        first = np.zeros(len(word), dtype=bool)
        first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        keys, at = ranked(np.concatenate((word, pair, before[first])))
        everywhere = np.bincount(at, minlength=len(keys))
        in_target = np.bincount(at[np.concatenate((marked, marked, marked[first]))], minlength=len(keys))
        parts = [squeezed(np.diff(keys[a:b], prepend=np.uint64(0)), everywhere[a:b].astype("<u8"), in_target[a:b].astype("<u8"))
                 for a, b in itertools.pairwise(borders(keys, shares))]
        return pa.table([[own.column("bundle")[0].as_py()] * shares, range(shares), parts], schema=kinds)

    return docs.groupBy("bundle").cogroup(good.groupBy("bundle")).applyInArrow(count, "bundle int, share int, counts binary")


def summed(counts: DataFrame) -> DataFrame:
    """The sums over all bundles of what each bundle counted, in the same order,
    with the share's number of different words and of all words."""
    kinds = pa.schema([("bundle", pa.int32()), ("share", pa.int32()), ("counts", pa.binary()),
                       ("different", pa.int64()), ("words", pa.int64()), ("target_words", pa.int64())])

    def add(group: pa.Table) -> pa.Table:
        parts = [unsqueezed(x.as_py(), 3) for x in group.column("counts")]
        keys, at = ranked(np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in parts]))
        sums = np.stack([np.bincount(at, np.concatenate([p[k] for p in parts]), len(keys)) for k in (1, 2)]).astype("<u8")
        single, ends = (keys & np.uint64(1)).astype(bool), np.cumsum([p.shape[1] for p in parts])
        back = [squeezed(*sums[:, at[end - p.shape[1]:end]]) for p, end in zip(parts, ends, strict=True)]
        totals = [[int(n)] * group.num_rows for n in (single.sum(), *sums[:, single].sum(axis=1))]
        return pa.table([group.column("bundle"), group.column("share"), back, *totals], schema=kinds)

    return counts.groupBy("share").applyInArrow(
        add, "bundle int, share int, counts binary, different long, words long, target_words long")


def own_counts(held: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How often each of ``wanted`` stands in ``held``."""
    codes, _ = pd.factorize(np.concatenate((held, wanted)))
    return np.bincount(codes[:len(held)], minlength=codes.max(initial=-1) + 1)[codes[len(held):]]


def log_probabilities(pair: np.ndarray, before: np.ndarray, word: np.ndarray, words: np.ndarray, different: int, prior: float = 8.0) -> np.ndarray:
    """Smoothed log-probabilities of words after others, from their counts: the
    bigram share with ``prior`` words' worth of the word's own share mixed in.
    What the words leave over is the chance that the text ends."""
    return np.log((pair + prior * (word + 1.0) / (words + different)) / (before + prior))


def scored(docs: DataFrame, good_ids: DataFrame, bundle_bytes: int = 4 << 20) -> DataFrame:
    """``doc_id``, ``words`` and ``score`` of every document.

    ``good_ids`` holds the ``doc_id`` of target documents; unknown ones, nulls
    and repeats do no harm.  A bundle has about ``bundle_bytes`` of text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bundles = size // bundle_bytes + 1
    shares = bundles // 4 + 1
    bundle = F.pmod(F.xxhash64("doc_id"), F.lit(bundles)).cast("int").alias("bundle")
    dealt = docs.select("doc_id", "text", bundle)
    good = good_ids.where("doc_id IS NOT NULL").select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).distinct().select("doc_id", bundle)
    sums = summed(counted(dealt, good, shares))

    told = sums.unionByName(good.withColumnRenamed("doc_id", "target"), allowMissingColumns=True)

    def score(own: pa.Table, told: pa.Table) -> pa.Table:
        if not own.num_rows:
            return pa.table({"doc_id": own.column("doc_id"), "words": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        word, before, pair, lengths = grams(own.column("text"))
        targets = set(told.column("target").drop_null().to_pylist())
        told = told.filter(pc.is_valid(told.column("share"))).sort_by("share")
        everywhere, in_target = np.hstack([unsqueezed(x, 2) for x in told.column("counts").to_pylist()]).astype(float)
        different, words, target_words = (sum(told.column(x).to_pylist()) for x in ("different", "words", "target_words"))
        keys, places = ranked(np.concatenate((pair, before, word)))
        pair, before, word = np.split(places, 3)
        of = np.repeat(np.arange(len(lengths)), lengths)
        first = (np.cumsum(lengths) - lengths)[lengths > 0]
        # Keys told apart by text, to count what each text holds itself.
        in_text = of * len(keys)
        own_pair = own_counts(in_text + pair, in_text + pair)
        held = np.concatenate((in_text + word, (in_text + before)[first]))
        own_before, own_word = (own_counts(held, in_text + x) for x in (before, word))
        marked = np.array([i in targets for i in own.column("doc_id").to_pylist()], dtype=bool)
        # Words of all other documents, and of those in the target; a text counts the empty word once.
        size = lengths + (lengths > 0)
        others, target_others = words - size, target_words - size * marked
        scale = np.where(others > 0, target_others / np.maximum(others, 1), 0)[of]
        target = log_probabilities(in_target[pair] - own_pair * marked[of], in_target[before] - own_before * marked[of],
                                   in_target[word] - own_word * marked[of], target_others[of], different)
        background = log_probabilities(scale * (everywhere[pair] - own_pair), scale * (everywhere[before] - own_before),
                                       scale * (everywhere[word] - own_word), target_others[of], different)
        gain = np.where(target_others[of] > 0, target - background, 0)
        means = np.bincount(of, gain, len(lengths)) / np.maximum(lengths, 1)
        return pa.table({"doc_id": own.column("doc_id"), "words": lengths, "score": means})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("bundle").cogroup(told.groupBy("bundle")).applyInArrow(score, f"doc_id {kind}, words long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of ``folder`` against those labelled as good."""
    return scored(read(spark, folder, "documents"), read(spark, folder, "labels").where("quality = 1"))

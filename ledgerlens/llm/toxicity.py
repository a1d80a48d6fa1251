"""Toxicity by multiple-instance learning: documents are bags of sentences.

A sentence is toxic with the probability a logistic model gives its words; a
document is toxic unless all its sentences are clean (noisy-or).  Only document
labels are known, and the likelihood of those labels trains the sentence model,
so that afterwards it can say which sentences offend.

The model is fitted on a sample of labelled documents of bounded size
(``max_documents``, chosen by a hash of the id).  It is a table of word weights,
never larger than the vocabulary of that sample, and is broadcast.  Every
document is then scored on its whole text.

Null and empty texts have no sentence that could offend and get the score of an
empty sentence.  Repeated rows are scored alike.  With no labels of both kinds
the model is neutral: everything scores 0.  Other columns pass through
untouched, whatever their names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read

#: A sentence ends at a line break or after a full stop, ! or ? and a space.
SENTENCE = re.compile(r"[\n\r]+|(?<=[.!?。！？])\s+")
#: Characters taken off both ends of a word.
EDGES = ".,;:!?\"'()[]{}<>*_-…«»“”‘’¿¡"


#: Cells of the table that tells which features may be common enough to count.
CELLS = 1 << 22
#: Lengths of the word beginnings that serve as stems.
STEMS = (4, 5, 6)


def features(word: str) -> list[str]:
    """A word and its beginnings, so that unseen endings of a known stem count."""
    return [word] + [word[:n] + "*" for n in STEMS if len(word) > n]


@dataclass
class SentenceModel:
    """Logistic model of a sentence: a bias and a weight for each feature."""

    bias: float = -40.0
    weights: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        # Most words share no beginning with any feature and are passed over by it.
        self.heads = {f[:min(STEMS)] for f in self.weights}

    def word(self, raw: str) -> float:
        """Evidence of one lower-case word."""
        word = raw.strip(EDGES)
        return sum(self.weights.get(f, 0.0) for f in features(word)) if word[:min(STEMS)] in self.heads else 0.0

    def sentences(self, text: str | None) -> list[tuple[str, float]]:
        """The sentences of ``text`` with their probabilities of being toxic."""
        found = [(s, sum(map(self.word, set(s.lower().split())))) for s in SENTENCE.split(text or "") if s.strip()]
        return [(s, float(_sigmoid(self.bias + e))) for s, e in found]

    def document(self, text: str | None) -> float:
        """Noisy-or over the sentences that hold any evidence, and an empty one."""
        clean = -_softplus(self.bias)
        if any(map(self.word, set((text or "").lower().split()))):
            for sentence in SENTENCE.split(text):
                evidence = sum(map(self.word, set(sentence.lower().split())))
                if evidence:
                    clean -= _softplus(self.bias + evidence)
        return float(-np.expm1(clean))


def _softplus(x):
    return np.logaddexp(0.0, x)


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -60, 60)))


def fit(texts: list[str | None], toxic: list[int], min_documents: int = 4, rounds: int = 200,
        rate: float = 0.1, sparsity: float = 2e-4, telling: float = 2.0) -> SentenceModel:
    """Fit the sentence model to document labels by proximal gradient steps.

    Features in fewer than ``min_documents`` documents, and those whose share of
    toxic documents lies within ``telling`` standard errors of the average, are
    left out.  ``sparsity`` pulls every weight towards zero.
    """
    y = np.asarray(toxic, dtype=float)
    if not len(y) or y.min() == y.max():
        return SentenceModel()
    words = lambda text: {w.strip(EDGES) for w in text.lower().split()} - {""}
    held = lambda text: {f for w in words(text or "") for f in features(w)}
    # Most features are in one or two documents.  A cell counts all features that
    # fall on it, so a feature whose cell stays low is rare for certain; only the
    # others are counted by name, exactly.
    cells = np.zeros(CELLS, dtype=np.int32)
    for text in texts:
        own = held(text)
        np.add.at(cells, np.fromiter((hash(f) % CELLS for f in own), np.int64, len(own)), 1)
    spread, bad = Counter(), Counter()
    for text, label in zip(texts, y, strict=True):
        own = [f for f in held(text) if cells[hash(f) % CELLS] >= min_documents]
        spread.update(own)
        if label:
            bad.update(own)
    share = y.mean()
    number = {}
    for f, n in spread.items():
        if n >= min_documents and abs(bad[f] - n * share) > telling * np.sqrt(n * share * (1 - share)):
            number[f] = len(number)
    doc_of, word, sentence = [], [], []
    for d, text in enumerate(texts):
        doc_of.append(d)  # the empty sentence that every document has
        for s in SENTENCE.split(text or ""):
            known = [number[f] for w in words(s) for f in features(w) if f in number]
            if known:
                word += known
                sentence += [len(doc_of)] * len(known)
                doc_of.append(d)
    doc_of, word, sentence = (np.array(x, dtype=np.int64) for x in (doc_of, word, sentence))
    weights, bias = np.zeros(len(number)), -np.log(len(doc_of) / y.sum())
    speed, bias_speed = np.full(len(number), 1e-8), 1e-8
    importance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    for _ in range(rounds):
        logit = bias + np.bincount(sentence, weights[word], len(doc_of))
        clean = np.bincount(doc_of, -_softplus(logit), len(y))
        # Slope of the log-likelihood: a toxic document pulls by its odds of seeming clean.
        odds = np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9)
        push = (np.where(y == 1, odds, -1.0) * importance)[doc_of] * _sigmoid(logit)
        step, bias_step = np.bincount(word, push[sentence], len(number)), push.sum()
        speed = 0.95 * speed + 0.05 * step**2
        bias_speed = 0.95 * bias_speed + 0.05 * bias_step**2
        pace = rate / np.sqrt(speed + 1e-10)
        weights = weights + pace * step
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * sparsity, 0.0)
        bias += rate * bias_step / np.sqrt(bias_speed + 1e-10)
    return SentenceModel(float(bias), {f: float(weights[i]) for f, i in number.items() if weights[i]})


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training: a fifth, by CRC-32 of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 8000) -> SentenceModel:
    """Fit the model to at most ``max_documents`` labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic``; held-out ids, nulls and ids with
    both labels are left out.  The sample is picked by a hash of the id before
    any text is read, and a hot id can't bring more than its share of rows.
    """
    known = (labels.where(~held_out("doc_id") & F.col("toxic").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other"))
    sample = known.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_documents).collect())
    return fit([r.text for r in rows], [r.toxic for r in rows])


def scored(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that the text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = SentenceModel(*shared.value)
        for texts in batches:
            yield pd.Series([own.document(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", score(F.col("text")))


def clean(docs: DataFrame, model: SentenceModel, least: float = 0.5) -> DataFrame:
    """The documents whose text is toxic with a probability below ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    @F.pandas_udf("boolean")
    def passes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = SentenceModel(*shared.value)
        for texts in batches:
            yield pd.Series([own.document(t) < least for t in texts], dtype="bool")

    return docs.where(passes(F.col("text")))


def offending_sentences(docs: DataFrame, model: SentenceModel, least: float = 0.5) -> DataFrame:
    """The sentences that make documents toxic: ``doc_id, sentence, toxicity``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    @F.pandas_udf("array<struct<sentence:string,toxicity:double>>")
    def locate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = SentenceModel(*shared.value)
        for texts in batches:
            yield pd.Series([[{"sentence": s, "toxicity": p} for s, p in own.sentences(t) if p >= least] for t in texts])

    return docs.select("doc_id", F.inline(locate(F.col("text"))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder`` with a model learned from its labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read(spark, folder, "labels"))
    return scored(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                                      (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))

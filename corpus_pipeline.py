"""Prepare a corpus for training: filter, deduplicate, mix and pack documents.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept and the folder of the corpus, and returns the documents
it keeps, with their columns; the last returns the packed token sequences.  Stages
that hand whole texts to Python do so in small batches, which stays set for the
session.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import exact, mixing, packing, shingles, toxicity
from ledgerlens.llm.tables import read, small_batches, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    small_batches(spark)
    model = toxicity.train(docs, read(spark, folder, "labels"))
    return toxicity.clean(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_duplicates(docs, exact.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    small_batches(spark)
    return shingles.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and order the documents as the mix of sources asks; adds their ``training_position``."""
    return mixing.mixed_order(docs, with_position=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of one window each, ready for training."""
    small_batches(spark)
    return packing.token_sequences(docs, os.environ["TOKENIZER_DIR"], order="training_position")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, writing each result."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs

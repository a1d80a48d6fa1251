"""Exact duplicates through a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch is reduced to
one row per digest, joined to the index by a sort-merge anti-join, and the
digests it lacks are appended.  The table outlives the session: opening the
same folder again continues where the last batch ended.

Digests are stored with the name of the batch that brought them.  A job that dies
after its digests were stored, but before it wrote its documents, is run again
under the same name and gets the same answer.

Texts are equal when their UTF-8 bytes are equal; a null text counts as empty.
Within a batch the row with the largest id stays (a null id is smaller than any
other); a text that an earlier batch brought stays with that batch's row.
Repeated rows (same id and text) count as copies.  An empty batch changes
nothing.  Other columns of the batch are never read, whatever their names.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder
from .tables import read, staged


class DigestIndex:
    """Digests of all texts admitted so far, with the id of the row that stays."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        """Open the index stored under ``path``, or start one there.

        ``buckets`` counts when the index is created, and is stored with it; aim
        at a few hundred megabytes per bucket of the largest index expected.
        """
        self.spark = spark
        layout = spark.createDataFrame([(int(buckets),)], "buckets int").coalesce(1)
        layout.write.mode("ignore").parquet(f"{path}/_layout")
        self.buckets = spark.read.schema("buckets int").parquet(f"{path}/_layout").first().buckets
        self.table = f"digest_index_{hashlib.sha256(f'{path} {self.buckets}'.encode()).hexdigest()[:32]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, owner BIGINT, batch STRING) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def admit(self, digests: DataFrame, batch: str | None = None) -> DataFrame:
        """Add a batch of ``(id, digest)`` rows; return its digests.

        One row per digest of the batch: ``digest``, ``copies`` (rows of the
        batch with it), ``keep_id`` (id of the row that stays) and ``fresh``
        (whether that row belongs to this batch).  A ``batch`` admitted again
        under its name, with the same rows, gets the same answer; without a name
        every call is a batch of its own.
        """
        batch = batch or uuid.uuid4().hex
        groups = staged(digests.groupBy("digest")
                        .agg(F.max("id").alias("newest"), F.count(F.lit(1)).alias("copies")), "digest-groups")
        fresh = staged(groups.join(self.rows().hint("merge"), "digest", "left_anti")
                       .select("digest", F.col("newest").alias("owner"), F.lit(batch).alias("batch")), "fresh-digests")
        # One task per bucket writes one sorted file per bucket.
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)
        return self.rows().join(groups, "digest", "right").select(
            "digest", "copies", F.col("owner").alias("keep_id"), F.col("batch").eqNullSafe(batch).alias("fresh"))


def digest_column(text: str = "text"):
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def mark_duplicates(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """One row per document with the row its text stays with.

    ``doc_id``, ``keep_id``, ``group_size`` (copies in this batch), ``kept``
    and ``text_sha256``.  Of repeated rows with one id all are marked kept.
    """
    digests = staged(docs.select(F.col("doc_id").cast("long").alias("id"), digest_column().alias("digest")),
                     "digests")
    # The written groups carry no bucketing, so that adaptive execution can
    # split the join where one text makes up much of the batch.
    groups = staged(index.admit(digests, batch), "digest-owners")
    return digests.join(groups, "digest").select(
        F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"),
        (F.col("fresh") & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """The documents whose text is new, one row per text, with all columns."""
    digests = docs.select(F.col("doc_id").cast("long").alias("id"), digest_column().alias("digest"))
    owners = index.admit(digests, batch).where("fresh").select(
        F.col("digest").alias("__digest"), F.col("keep_id").alias("__keep"))
    kept = docs.withColumn("__digest", digest_column()).join(owners, "__digest", "inner").where(
        F.col("doc_id").cast("long").eqNullSafe(F.col("__keep")))
    return kept.dropDuplicates(["__digest"]).select(*[f"`{c}`" for c in docs.columns])


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the session's shared folder."""
    return DigestIndex(spark, job_folder(spark, "digest-index"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the exact copies among all documents of ``folder``."""
    return mark_duplicates(read(spark, folder, "documents"), new_index(spark))

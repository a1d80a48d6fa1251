"""Reading input tables and cutting lineage through shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import job_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the shared job folder and read it back.

    Later steps start from the written copy, so a lost executor costs a
    reread instead of a recomputation, and nothing is computed twice.  Whole
    texts and token ids take about a third less room with ``zstd``.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Python workers take ``rows`` rows at a time from here on.

    Rows that hold whole texts are large: the session's usual number of them,
    in several copies on both sides, is more than an executor may have left.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))

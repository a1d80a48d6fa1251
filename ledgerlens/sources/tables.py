"""Parquet tables of a data folder and the canonical sales-line shape."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Measure and name columns of a sales line, as the report names them.
SALES_COLUMNS = ["HSNCODE", "ITNAME", "QTY", "TAXBLEAMT", "GST"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def ledger_sales(ledger_lines: DataFrame) -> DataFrame:
    """Ledger lines with the report's column names.

    Keeps ``line_id``, ``batch_id`` and ``row_no`` for ordering and grouping;
    the measures become ``HSNCODE, ITNAME, QTY, TAXBLEAMT, GST``.
    """
    return ledger_lines.select(
        "line_id", "batch_id", "row_no",
        F.col("hsncode").alias("HSNCODE"),
        F.col("itname").alias("ITNAME"),
        F.col("qty").cast("double").alias("QTY"),
        F.col("taxbleamt").cast("double").alias("TAXBLEAMT"),
        F.col("gst").cast("double").alias("GST"),
    )

"""One sales table from every channel, each sale counted once.

Ledger batches, requests, uploaded files and legacy workbooks feed it.  Batches
and files that repeat an earlier one, and redelivered requests, are left out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..operators import analysis as an
from ..operators.joins import join_dimension
from ..operators.stages import staged
from ..session import job_folder
from ..sources import payloads as pl
from ..sources import uploads as up
from ..sources.tables import ledger_sales, read_table
from .ledger import company_lines, lookup_table

FACT_COLUMNS = ["source", "source_id", "row_id", "sale_date", "ITNAME", "COMPANY", "QTY", "TAXBLEAMT", "GST",
                "GST_AMOUNT", "TOTAL_WITH_GST"]
LEFT_OUT_COLUMNS = ["source", "source_id", "repeats_id"]


def _fact_lines(lines: DataFrame, source: str, key: str, row: str) -> DataFrame:
    return lines.select(F.lit(source).alias("source"), F.col(key).alias("source_id"),
                        F.col(row).cast("bigint").alias("row_id"), "sale_date", "ITNAME", "QTY", "TAXBLEAMT", "GST")


def _left_out(repeats: DataFrame, source: str, key: str) -> DataFrame:
    return repeats.where(F.col("repeats_id").isNotNull()).select(
        F.lit(source).alias("source"), F.col(key).alias("source_id"), "repeats_id")


def ledger_part(batches: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger lines without those of repeated batches, and these batches."""
    repeats = an.duplicate_batches(batches, lines).select("batch_id", F.col("original_batch_id").alias("repeats_id"))
    dates = batches.groupBy("batch_id").agg(F.min("business_date").alias("sale_date"))
    known = staged(dates.join(repeats, "batch_id", "left"), "ledger_batches")
    kept = join_dimension(lines, known, ["batch_id"], "left").where(F.col("repeats_id").isNull())
    return _fact_lines(kept, "ledger", "batch_id", "line_id"), _left_out(known, "ledger", "batch_id")


def request_part(payloads: DataFrame) -> DataFrame:
    """Lines of the accepted requests, dated by their first delivery."""
    first = payloads.groupBy("payload_id").agg(utc_date(F.min("received_at")).alias("sale_date"))
    lines = pl.accepted_lines(pl.checked_payloads(payloads))
    return _fact_lines(join_dimension(lines, staged(first, "request_dates"), ["payload_id"]),
                       "payload", "payload_id", "record_no")


def file_part(files: DataFrame, source: str, types: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Lines of the accepted files, and the files left out because an earlier
    one has the same name and bytes."""
    prints = files.select("file_id", "file_name", "uploaded_at", F.sha2("content", 256).alias("_bytes"))
    same = ["file_name", "_bytes"]
    first = prints.groupBy(*same).agg(F.min(F.struct("uploaded_at", "file_id")).alias("_first"))
    known = staged(prints.join(first, same).select(
        "file_id", utc_date(F.col("uploaded_at")).alias("sale_date"),
        F.when(F.col("_first.file_id") != F.col("file_id"), F.col("_first.file_id")).alias("repeats_id")), "files")
    kept = join_dimension(files.select("file_id", "file_name", "content"),
                          known.where(F.col("repeats_id").isNull()).select("file_id"), ["file_id"], "inner",
                          salt_columns=["file_id"])
    lines = join_dimension(up.read_sales(kept, types), known.drop("repeats_id"), ["file_id"])
    return _fact_lines(lines, source, "file_id", "row_no"), _left_out(known, source, "file_id")


def sales_fact_build(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write ``out_dir/sales``, by day of sale, and ``out_dir/left_out``: the
    batches and files not counted, with the one each repeats.  A later run
    replaces both tables.  Returns the sales."""
    out_dir = out_dir or job_folder(spark, "sales_fact")
    ledger, repeated = ledger_part(read_table(spark, folder, "ledger_batches"),
                                   ledger_sales(read_table(spark, folder, "ledger_lines")))
    sales = ledger.unionByName(request_part(read_table(spark, folder, "payloads")))
    for table, source, types in (("upload_files", "upload", ("csv", "xlsx")), ("legacy_workbooks", "legacy", ("xls",))):
        lines, files = file_part(read_table(spark, folder, table), source, types)
        sales, repeated = sales.unionByName(lines), repeated.unionByName(files)
    fact = company_lines(sales, lookup_table(spark, folder)).select(*FACT_COLUMNS)
    path = os.path.join(out_dir, "sales")
    fact.hint("rebalance", "sale_date").write.mode("overwrite").partitionBy("sale_date").parquet(path)
    repeated.select(*LEFT_OUT_COLUMNS).write.mode("overwrite").parquet(os.path.join(out_dir, "left_out"))
    return spark.read.schema(fact.schema).parquet(path).select(*FACT_COLUMNS)

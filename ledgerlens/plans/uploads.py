"""Uploaded sales files: typed lines, rejections and one report per file."""

from __future__ import annotations

import datetime as _dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import summary as sm
from ..operators.stages import staged
from ..session import job_folder
from ..sources import uploads as up
from ..sources.tables import read_table
from .ledger import company_lines, lookup_table, publish_report, publish_table

BY = ["file_id"]
FILE_REPORT_COLUMNS = ["file_id", "file_name", "status", "reason", *sm.TOTALS_COLUMNS]


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_files")


def _read_uploads(spark: SparkSession, folder: str, types: tuple[str, ...], out_dir: str | None,
                  table: str = "upload_files") -> DataFrame:
    """Lines of the accepted files; the rejected ones are written with their
    reasons to ``out_dir/rejected_files``.  Each file is decoded once."""
    out_dir = out_dir or job_folder(spark, "sales_uploads")
    checked = staged(up.checked_uploads(read_table(spark, folder, table), types), "checked_uploads")
    up.rejected_files(checked).write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_files"))
    return up.accepted_lines(checked)


def read_sales_mixed(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every accepted CSV or workbook upload as typed sales lines."""
    return _read_uploads(spark, folder, ("csv", "xlsx"), out_dir)


def read_sales_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return _read_uploads(spark, folder, ("csv",), out_dir)


def read_sales_workbooks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return _read_uploads(spark, folder, ("xlsx",), out_dir)


def read_sales_legacy_workbooks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every accepted legacy binary workbook as typed sales lines."""
    return _read_uploads(spark, folder, ("xls",), out_dir, "legacy_workbooks")


def upload_company_lines(uploads: DataFrame, lookup: DataFrame) -> DataFrame:
    return company_lines(up.read_sales(uploads), lookup)


def publish_file_reports(uploads: DataFrame, lookup: DataFrame, out_dir: str, as_of) -> DataFrame:
    """Write the report tables of every accepted upload and the outcome of
    all, rejected ones with their reason; return the outcomes.

    Each call adds a version, so reporting a file again on the same day
    replaces that file's report alone: read with ``latest_reports``."""
    spark = uploads.sparkSession
    checked = staged(up.checked_uploads(uploads), "checked_uploads")
    run = time.time_ns()
    tables = publish_report(spark, company_lines(up.accepted_lines(checked), lookup), out_dir, as_of,
                            by=BY, order_key="row_no", with_ranks=False, run=run)
    outcomes = up.file_outcomes(uploads, checked).select(
        "file_id", "file_name",
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "reason").join(tables["totals"], BY, "left")
    return publish_table(outcomes.select(*FILE_REPORT_COLUMNS), os.path.join(out_dir, "outcomes"),
                         {"report_date": as_of.date(), "run": run})


def file_reports(spark: SparkSession, folder: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Report every uploaded file on its own, or reject it with a reason: one
    row per upload with its status and totals, beside the tables written."""
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return publish_file_reports(_uploads(spark, folder), lookup_table(spark, folder),
                                out_dir or job_folder(spark, "file_reports"), as_of)

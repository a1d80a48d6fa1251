"""Report pages: every accepted upload and request as the rows its reader sees.

Each upload or request is a ledger of its own.  Its report has a date stamp, six
headline figures, the top performers and four top-15 tables, all as text cells.
"""

from __future__ import annotations

import datetime as _dt
import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..operators.stages import staged
from ..session import job_folder
from ..sources import payloads as pl
from ..sources import uploads as up
from ..sources.tables import SALES_COLUMNS, read_table
from .ledger import company_lines, lookup_table, publish_report, publish_table

BY = ["source", "source_id"]
PAGE_COLUMNS = [*BY, "section", "position", "cells"]


def generated_on(at: Column) -> Column:
    """The date stamp of a report, in UTC."""
    second = F.pmod(F.unix_seconds(at), F.lit(86_400))
    parts = [F.floor(second / 3600), F.floor(second / 60) % 60, second % 60]
    return F.format_string("Generated on %s at %02d:%02d:%02d", F.date_format(utc_date(at), "MMMM dd, yyyy"), *parts)


def _tagged(df: DataFrame, source: str, key: str, *cols) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.col(key).alias("source_id"), *cols)


def _section(df: DataFrame, name: str) -> DataFrame:
    cells = [F.col(c).cast("string") for c in df.columns if c not in (*BY, "ranking", "position")]
    return df.select(*BY, F.lit(name).alias("section"), "position", F.array(*cells).alias("cells"))


def publish_pages(uploads: DataFrame, payloads: DataFrame, lookup: DataFrame, out_dir: str) -> DataFrame:
    """Write ``pages`` and ``outcomes`` (rejected inputs with their reason) by
    the UTC day of the upload or first delivery; return the pages.

    Each call adds a version, so a file or request reported again replaces its
    own report alone: read with ``latest_reports(spark, out_dir, "pages",
    ["source", "source_id"], day)``."""
    spark = uploads.sparkSession
    files = staged(up.checked_uploads(uploads), "checked_uploads")
    requests = staged(pl.checked_payloads(payloads).select("payload_id", "records", "reason"), "checked_payloads")
    arrived = _tagged(uploads, "upload", "file_id", F.col("uploaded_at").alias("at")).unionByName(
        _tagged(payloads.groupBy("payload_id").agg(F.min("received_at").alias("at")), "payload", "payload_id", "at"))
    reasons = _tagged(up.file_outcomes(uploads, files), "upload", "file_id", "reason").unionByName(
        _tagged(requests, "payload", "payload_id", "reason"))
    outcomes = staged(reasons.join(arrived, BY).withColumn("report_date", utc_date(F.col("at"))), "report_outcomes")

    lines = _tagged(up.accepted_lines(files), "upload", "file_id", "row_no", *SALES_COLUMNS).unionByName(
        _tagged(pl.accepted_lines(requests), "payload", "payload_id", F.col("record_no").alias("row_no"), *SALES_COLUMNS))
    tables = publish_report(spark, company_lines(lines, lookup), job_folder(spark, "page_tables"),
                            _dt.datetime.now(_dt.timezone.utc), by=BY, order_key="row_no", with_ranks=False)
    pages = outcomes.where(F.col("reason").isNull()).select(
        *BY, F.lit("heading").alias("section"), F.lit(1).alias("position"),
        F.array(generated_on(F.col("at"))).alias("cells"))
    for name in ("kpi_cards", "top_performers"):
        pages = pages.unionByName(_section(tables[name], name))
    for kind, table in (("lines", "product_tables"), ("companies", "company_tables")):
        for ranking in ("revenue", "quantity"):
            pages = pages.unionByName(
                _section(tables[table].where(F.col("ranking") == ranking), f"{kind}_by_{ranking}"))

    version = {"run": time.time_ns()}
    written = publish_table(pages.join(outcomes.select(*BY, "report_date"), BY),
                            os.path.join(out_dir, "pages"), version, "report_date")
    publish_table(outcomes.drop("at"), os.path.join(out_dir, "outcomes"), version, "report_date")
    return written.select(*PAGE_COLUMNS)


def report_pages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The pages of every accepted upload and request, one row per table row."""
    return publish_pages(read_table(spark, folder, "upload_files"), read_table(spark, folder, "payloads"),
                         lookup_table(spark, folder), out_dir or job_folder(spark, "report_pages"))

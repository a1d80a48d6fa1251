"""Answering JSON requests in bulk: a report or a rejection per request.

The request handler's work, run over a table of delivered request bodies:
each distinct request is unwrapped, checked, exploded into sales lines,
assigned to companies and summarised on its own (``by=["payload_id"]``).
"""

from __future__ import annotations

import datetime as _dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import summary as sm
from ..operators.stages import staged
from ..session import job_folder
from ..sources import payloads as pl
from ..sources.tables import read_table
from .ledger import company_lines, lookup_table, publish_report, publish_table

BY = ["payload_id"]
REPORT_COLUMNS = ["payload_id", "status", "reason", "detail", *sm.TOTALS_COLUMNS]


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payloads")


def unwrap_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return pl.unwrap_payloads(_payloads(spark, folder))


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    return pl.explode_records(_payloads(spark, folder))


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    return pl.normalize_columns(_payloads(spark, folder))


def validate_columns(spark: SparkSession, folder: str) -> DataFrame:
    return pl.validate_columns(_payloads(spark, folder))


def reject_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return pl.reject_payloads(_payloads(spark, folder))


def payload_company_lines(payloads: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lines of the accepted requests with COMPANY and per-line amounts."""
    return company_lines(pl.accepted_lines(pl.checked_payloads(payloads)), lookup)


def payload_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = payload_company_lines(_payloads(spark, folder), lookup_table(spark, folder))
    return lines.select("payload_id", "record_no", "HSNCODE", "ITNAME", "QTY", "TAXBLEAMT", "GST", "COMPANY")


def _outcomes(checked: DataFrame, totals: DataFrame) -> DataFrame:
    status = checked.select(
        "payload_id", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "reason", "detail")
    return status.join(totals, BY, "left").select(*REPORT_COLUMNS)


def reports_from_checked(checked: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per request: status, reason, detail and the totals of an
    accepted request's ``lines`` (NULL totals for a rejected one)."""
    return _outcomes(checked, sm.summary_totals(lines, BY))


def publish_payload_reports(payloads: DataFrame, lookup: DataFrame, out_dir: str, as_of) -> DataFrame:
    """Write the report tables of every accepted request and the outcome of
    all, rejected ones with reason and detail; return the outcomes.

    Each call adds a version, so answering a request again on the same day
    replaces its report alone: read with ``latest_reports``."""
    checked = staged(pl.checked_payloads(payloads).select("payload_id", "records", "reason", "detail"),
                     "checked_payloads")
    run = time.time_ns()
    tables = publish_report(payloads.sparkSession, company_lines(pl.accepted_lines(checked), lookup), out_dir,
                            as_of, by=BY, order_key="record_no", with_ranks=False, run=run)
    return publish_table(_outcomes(checked, tables["totals"]), os.path.join(out_dir, "outcomes"),
                         {"report_date": as_of.date(), "run": run})


def payload_reports(spark: SparkSession, folder: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Report or rejection of every distinct request, beside the tables written."""
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return publish_payload_reports(_payloads(spark, folder), lookup_table(spark, folder),
                                   out_dir or job_folder(spark, "payload_reports"), as_of)

"""The request handler as a stream: each arriving request gets its report
or rejection, once, even when it is delivered again.

Per micro-batch: the batch's deliveries are reduced to one row per request
(its earliest delivery), requests already answered by an earlier micro-batch
are dropped, and the rest are checked, exploded and summarised.  Which requests
were answered is kept in the stream's state by their id, so no earlier output is
read again.  Outputs:

- ``checked``: the requests with their records and checks, from which the rest is worked out;
- ``reports``: one row per request (status, reason, detail, totals);
- ``quarantine``: rejected requests with reason, detail, first delivery time
  and body;
- ``lines``: the accepted requests' sales lines with their company;
- ``company_summary``, ``top_lines``, ``top_companies``: the report tables of
  each accepted request;
- ``running_totals``: per-company totals after every micro-batch (the
  previous version plus this batch's lines), kept as exact decimals;
- ``hourly``: per arrival hour, accepted and rejected requests, lines and
  revenue of this micro-batch; an hour's figures are the sum over batches.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum, merged_sum, sum_value
from ..functions.times import utc_hour
from ..operators import summary as sm
from ..operators.ranking import value_cut_points, with_bucket
from ..plans.ledger import company_lines, lookup_table, top_companies, top_lines
from ..plans.payloads import BY, REPORT_COLUMNS, reports_from_checked
from ..session import job_folder
from ..sources import payloads as pl
from .common import BATCH_BYTES, file_stream, previous_epoch, read_output, run_available, together, write_epoch, written_epoch

# A request whose send time is more than this far behind the newest send
# time seen before it is dropped from the event-time windows.
LATENESS_HOURS = 1
TOTAL_SUMS = {"QTY": "Total_Quantity", "TAXBLEAMT": "Total_Revenue", "GST_AMOUNT": "Total_GST",
              "TOTAL_WITH_GST": "Total_With_GST"}

_SUM = "struct<exact:decimal(38,18),large:double>"
# Columns read back from the output tables.
OUTPUTS = {
    "reports": "payload_id long, status string, reason string, detail string, total_rows long,"
               " total_revenue double, total_quantity long, total_gst double, grand_total double,"
               " total_companies long",
    "quarantine": "payload_id long, reason string, detail string, first_received_at timestamp, body string",
    "running_totals": "COMPANY string, lines long, "
                      + ", ".join(f"{name} {_SUM}" for name in TOTAL_SUMS.values()) + ", payloads long, epoch long",
    "hourly": f"window_start timestamp, accepted long, rejected long, lines long, revenue {_SUM}",
    "late_windows": f"window_start timestamp, kept long, revenue {_SUM}, dropped long",
}


CHECKED_COLUMNS = ["payload_id", "first_received_at", "sent_at", "body", "records", "reason", "detail"]
LINE_COLUMNS = ["payload_id", "record_no", "HSNCODE", "ITNAME", "QTY", "TAXBLEAMT", "GST", "COMPANY",
                "PRICE_PER_UNIT", "GST_AMOUNT", "TOTAL_WITH_GST"]


def with_new_ids(payloads: DataFrame) -> DataFrame:
    """A stream's deliveries, and one row more for each request that appears for
    the first time: it has only ``payload_id``, and ``is_new`` is true."""
    new = payloads.select("payload_id").dropDuplicates().withColumn("is_new", F.lit(True))
    return payloads.select("payload_id", "received_at", "sent_at", "body").unionByName(new, allowMissingColumns=True)


def new_requests(deliveries: DataFrame) -> DataFrame:
    """The earliest delivery of each new request among a micro-batch's rows, as
    ``with_new_ids`` gives them; requests of earlier micro-batches are dropped."""
    requests = deliveries.groupBy("payload_id").agg(
        F.min("received_at").alias("received_at"), F.min_by("sent_at", "received_at").alias("sent_at"),
        F.min_by("body", "received_at").alias("body"), F.max("is_new").alias("is_new"))
    return requests.where("is_new").drop("is_new")


class PayloadStream:
    """Paths and the micro-batch function of one payload stream job."""

    def __init__(self, spark: SparkSession, folder: str, out_dir: str):
        self.spark = spark
        self.folder = folder
        self.out_dir = out_dir

    @cached_property
    def lookup(self) -> DataFrame:
        return lookup_table(self.spark, self.folder)

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def process(self, deliveries: DataFrame, epoch_id: int) -> None:
        # Bodies are decoded and checked once; the outputs start from the written copy.
        # The catalog lookup, built in the first micro-batch, needs no request and doesn't wait for them.
        requests = pl.checked_payloads(new_requests(deliveries)).select(*CHECKED_COLUMNS)
        checked, _ = together(self.spark, lambda: self.write(requests, "checked", epoch_id), lambda: self.lookup)
        lines = self.write(company_lines(pl.accepted_lines(checked), self.lookup).select(*LINE_COLUMNS), "lines", epoch_id)
        arrived = checked.select("payload_id", "first_received_at")
        rejects = checked.where(F.col("reason").isNotNull()).select(
            "payload_id", "reason", "detail", "first_received_at", "body")

        def companies() -> None:
            summary = self.write(sm.company_summary(lines, BY), "company_summary", epoch_id)
            self.write(top_companies(summary, BY), "top_companies", epoch_id)

        # The outputs don't build on each other, so none waits for another.
        together(
            self.spark,
            lambda: self.write(reports_from_checked(checked, lines).join(arrived, "payload_id"), "reports", epoch_id),
            lambda: self.write(rejects, "quarantine", epoch_id),
            companies,
            lambda: self.write(top_lines(lines, BY, "record_no"), "top_lines", epoch_id),
            lambda: self._running_totals(lines, epoch_id),
            lambda: self._hourly(checked, lines, epoch_id),
            lambda: self._late(checked, lines, epoch_id))

    def write(self, df: DataFrame, name: str, epoch_id: int) -> DataFrame:
        return written_epoch(self.spark, df, self.path(name), epoch_id)

    def _running_totals(self, lines: DataFrame, epoch_id: int) -> None:
        batch = lines.groupBy("COMPANY").agg(
            F.count(F.lit(1)).alias("lines"),
            *[exact_sum(F.col(c)).alias(n) for c, n in TOTAL_SUMS.items()],
            F.count_distinct("payload_id").alias("payloads"))
        # Every version holds all companies so far, so the last one is enough.
        previous = previous_epoch(self.spark, self.path("running_totals"), epoch_id)
        if previous is not None:
            batch = batch.unionByName(previous)
        totals = batch.groupBy("COMPANY").agg(
            F.sum("lines").alias("lines"), *[merged_sum(F.col(n)).alias(n) for n in TOTAL_SUMS.values()],
            F.sum("payloads").alias("payloads"))
        write_epoch(totals, self.path("running_totals"), epoch_id)

    def _hourly(self, checked: DataFrame, lines: DataFrame, epoch_id: int) -> None:
        hour = utc_hour(F.col("first_received_at"))
        per_request = checked.select("payload_id", hour.alias("window_start"),
                                     F.col("reason").isNull().alias("_ok"))
        per_line = lines.groupBy("payload_id").agg(
            F.count(F.lit(1)).alias("_lines"), exact_sum(F.col("TAXBLEAMT")).alias("_rev"))
        joined = per_request.join(per_line, "payload_id", "left")
        hourly = joined.groupBy("window_start").agg(
            F.count(F.when(F.col("_ok"), F.lit(1))).alias("accepted"),
            F.count(F.when(~F.col("_ok"), F.lit(1))).alias("rejected"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
            merged_sum(F.col("_rev")).alias("revenue"))
        write_epoch(hourly, self.path("hourly"), epoch_id)


    def _late(self, checked: DataFrame, lines: DataFrame, epoch_id: int) -> None:
        """Event-time windows by send hour, dropping requests that arrive more
        than ``LATENESS`` behind the newest event time seen before them.

        The newest event time before each request is a running maximum in
        delivery order.  It is computed per delivery-time bucket (a window
        inside each bucket) plus the maximum of all earlier buckets (a tiny
        table) plus the maximum carried over from earlier micro-batches, so
        no single task has to see the whole batch in order."""
        event = F.coalesce(F.col("sent_at"), F.col("first_received_at"))
        req = checked.select("payload_id", "first_received_at", event.alias("_event"),
                             F.col("reason").isNull().alias("_ok"))
        req = req.withColumn("_t", F.unix_micros("first_received_at").cast("double"))
        cuts = value_cut_points(req, F.col("_t"), buckets=64)
        req = with_bucket(req, "_t", "_b", cuts)
        inside = Window.partitionBy("_b").orderBy("first_received_at", "payload_id").rowsBetween(
            Window.unboundedPreceding, -1)
        req = req.withColumn("_m_in", F.max("_event").over(inside))
        per_bucket = req.groupBy("_b").agg(F.max("_event").alias("_bm"))
        before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        prefix = F.broadcast(per_bucket.select("_b", F.max("_bm").over(before).alias("_m_before")))
        req = req.join(prefix, "_b", "left")
        previous = previous_epoch(self.spark, self.path("late_state"), epoch_id)
        carried = None
        if previous is not None:
            carried = previous.agg(F.max("max_event")).first()[0]
        newest = F.greatest(F.col("_m_in"), F.col("_m_before"),
                            F.lit(carried).cast("timestamp") if carried is not None else F.lit(None).cast("timestamp"))
        late = newest.isNotNull() & (F.col("_event") < newest - F.expr(f"INTERVAL {LATENESS_HOURS} HOURS"))
        req = req.withColumn("_late", late)
        revenue = lines.groupBy("payload_id").agg(exact_sum(F.col("TAXBLEAMT")).alias("_rev"))
        req = req.join(revenue, "payload_id", "left")
        kept = F.col("_ok") & ~F.col("_late")
        windows = req.groupBy(utc_hour(F.col("_event")).alias("window_start")).agg(
            F.count(F.when(kept, F.lit(1))).alias("kept"),
            merged_sum(F.when(kept, F.col("_rev"))).alias("revenue"),
            F.count(F.when(F.col("_late"), F.lit(1))).alias("dropped"))
        write_epoch(windows, self.path("late_windows"), epoch_id)
        state = req.agg(F.max("_event").alias("max_event"))
        if carried is not None:
            state = state.select(F.greatest(F.col("max_event"), F.lit(carried).cast("timestamp")).alias("max_event"))
        write_epoch(state, self.path("late_state"), epoch_id)


def run_payload_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                       checkpoint: str | None = None, bytes_per_batch: int = BATCH_BYTES) -> str:
    """Process every payload file available in ``folder``; a later call with
    the same ``out_dir`` and ``checkpoint`` resumes where this one stopped.
    Returns ``out_dir``."""
    out_dir = out_dir or job_folder(spark, "payload_stream")
    checkpoint = checkpoint or os.path.join(out_dir, "_checkpoint")
    job = PayloadStream(spark, folder, out_dir)
    run_available(with_new_ids(file_stream(spark, folder, "payloads", bytes_per_batch)), job.process, checkpoint,
                  "payload_stream")
    return out_dir


def _read(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return read_output(spark, os.path.join(out_dir, name), OUTPUTS[name])


def stream_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, "reports").select(*REPORT_COLUMNS)


def stream_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, "quarantine").select("payload_id", "reason", "detail", "first_received_at",
                                                       "body")


def stream_running_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The live per-company totals: the newest version."""
    totals = _read(spark, out_dir, "running_totals")
    last = totals.agg(F.max("epoch").alias("epoch"))
    latest = totals.join(last, "epoch")
    return latest.select("COMPANY", "lines", *[sum_value(F.col(n)).alias(n) for n in TOTAL_SUMS.values()],
                         "payloads")


def stream_late_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    windows = _read(spark, out_dir, "late_windows")
    return windows.groupBy("window_start").agg(
        F.sum("kept").alias("kept"), sum_value(merged_sum(F.col("revenue"))).alias("revenue"),
        F.sum("dropped").alias("dropped"))


def stream_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    hourly = _read(spark, out_dir, "hourly")
    return hourly.groupBy("window_start").agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"),
        F.sum("lines").alias("lines"), sum_value(merged_sum(F.col("revenue"))).alias("revenue"))


def _job_output(spark: SparkSession, folder: str) -> str:
    return run_payload_stream(spark, folder)


def payload_stream_reports(spark: SparkSession, folder: str) -> DataFrame:
    return stream_reports(spark, _job_output(spark, folder))


def stream_payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return stream_rejects(spark, _job_output(spark, folder))


def stream_company_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return stream_running_totals(spark, _job_output(spark, folder))


def stream_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return stream_hourly(spark, _job_output(spark, folder))


def stream_late_payloads_dropped(spark: SparkSession, folder: str) -> DataFrame:
    return stream_late_windows(spark, _job_output(spark, folder))

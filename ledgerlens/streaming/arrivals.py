"""What the order of arrivals tells: repeated deliveries and upload sessions.

Both jobs remember by key what they need, requests in the stream's state and open
sessions beside the output, so a micro-batch costs what it brings and not what
came before it.  Stopped and
started again from the same folder, they go on where they were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import job_folder
from .common import BATCH_BYTES, file_stream, previous_epoch, read_output, run_available, write_epoch, written_epoch

REDELIVERIES = ("payload_id long, deliveries long, first_received_at timestamp, last_received_at timestamp,"
                " changed boolean")


def repeated_deliveries(payloads: DataFrame) -> DataFrame:
    """Deliveries per request, for requests delivered at least twice.

    Rows with the same id and time of arrival are copies of one delivery.  Works
    on a table and, in update mode, on a stream.  ``changed`` compares digests of
    the bodies' exact text.
    """
    sent = payloads.select("payload_id", "received_at", F.sha2("body", 256).alias("_digest"))
    # One aggregation keeps all that is remembered of a request in one place.
    counted = sent.groupBy("payload_id").agg(
        F.size(F.collect_set("received_at")).cast("bigint").alias("deliveries"), F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"), (F.min("_digest") != F.max("_digest")).alias("changed"))
    return counted.where(F.col("deliveries") > 1)


def run_redeliveries(spark: SparkSession, folder: str, out_dir: str | None = None, bytes_per_batch: int = BATCH_BYTES) -> str:
    """Watch the deliveries available in ``folder`` and write every request whose
    figures change, by micro-batch.  Returns ``out_dir``."""
    out_dir = out_dir or job_folder(spark, "redeliveries")
    found = repeated_deliveries(file_stream(spark, folder, "payloads", bytes_per_batch))
    run_available(found, lambda batch, epoch: write_epoch(batch, os.path.join(out_dir, "redeliveries"), epoch),
                  os.path.join(out_dir, "_checkpoint"), "redeliveries", mode="update")
    return out_dir


def latest_redeliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest figures of every request delivered more than once."""
    rows = read_output(spark, os.path.join(out_dir, "redeliveries"), REDELIVERIES)
    # Deliveries only ever grow, so the row with the most is the newest.
    newest = F.max(F.struct("deliveries", "first_received_at", "last_received_at", "changed")).alias("_row")
    return rows.groupBy("payload_id").agg(newest).select("payload_id", "_row.*")


def stream_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Requests delivered more than once, and whether their content changed."""
    return latest_redeliveries(spark, run_redeliveries(spark, folder))


SESSION = ("store_code string, session_start timestamp, session_end timestamp, batches long, first_day date,"
           " last_day date")


def upload_sessions(batches: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Runs of a shop's batches that follow each other within ``gap_hours``.

    Batches without a shop are left out."""
    shops = batches.where(F.col("store_code").isNotNull())
    return shops.groupBy("store_code", F.session_window("received_at", f"{gap_hours} hours")).agg(
        F.min("received_at").alias("session_start"), F.max("received_at").alias("session_end"),
        F.count(F.lit(1)).alias("batches"), F.min("business_date").alias("first_day"),
        F.max("business_date").alias("last_day")).drop("session_window")


def joined_sessions(sessions: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Join sessions of a shop that lie within ``gap_hours`` of each other, and mark
    its last one ``open``."""
    order = Window.partitionBy("store_code").orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = before.isNull() | (F.col("session_start") >= before + F.expr(f"INTERVAL {gap_hours} HOURS"))
    numbered = sessions.withColumn("_new", apart.cast("int")).withColumn("_session", F.sum("_new").over(order))
    joined = numbered.groupBy("store_code", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("batches").alias("batches"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    return joined.withColumn("open", F.col("_session") == F.max("_session").over(Window.partitionBy("store_code"))).drop("_session")


def run_upload_sessions(spark: SparkSession, folder: str, out_dir: str | None = None, gap_hours: int = 24,
                        bytes_per_batch: int = BATCH_BYTES) -> str:
    """Group the batches available in ``folder`` into sessions.  Returns ``out_dir``.

    Batches must arrive in the order of ``received_at``.  A session is written to
    ``closed`` once its shop starts another; the last one of every shop is carried
    from micro-batch to micro-batch in ``open``.
    """
    out_dir = out_dir or job_folder(spark, "upload_sessions")

    def process(batch: DataFrame, epoch: int) -> None:
        sessions = upload_sessions(batch, gap_hours)
        carried = previous_epoch(spark, os.path.join(out_dir, "open"), epoch)
        if carried is not None:
            sessions = sessions.unionByName(carried)
        joined = written_epoch(spark, joined_sessions(sessions, gap_hours), os.path.join(out_dir, "joined"), epoch)
        write_epoch(joined.where("not open").drop("open"), os.path.join(out_dir, "closed"), epoch)
        write_epoch(joined.where("open").drop("open"), os.path.join(out_dir, "open"), epoch)

    run_available(file_stream(spark, folder, "ledger_batches", bytes_per_batch), process,
                  os.path.join(out_dir, "_checkpoint"), "upload_sessions")
    return out_dir


def sessions_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions, those still open included."""
    carried = read_output(spark, os.path.join(out_dir, "open"), f"{SESSION}, epoch long")
    last = carried.agg(F.max("epoch").alias("epoch"))
    return read_output(spark, os.path.join(out_dir, "closed"), SESSION).unionByName(carried.join(last, "epoch").drop("epoch"))


def stream_upload_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """When each shop sent its sales, and which days a session covered."""
    return sessions_so_far(spark, run_upload_sessions(spark, folder))

"""Publish one report per day: a later batch that day replaces the earlier.

The report date is the UTC date a batch was received.  For each date the
published report is that of the latest batch received that day (ties by the
greater batch_id), as a date-stamped output rewritten by every later run
that day would be.  The tables are written partitioned by report_date with
dynamic partition overwrite, so a rerun replaces only the dates it writes
and produces the same output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..operators import summary as sm
from ..session import job_folder
from ..sources.tables import read_table
from .catalog_sql import WITH_SALES
from .ledger import ledger_company_lines

DAILY_COLUMNS = ["report_date", "batch_id", "file_name", *sm.TOTALS_COLUMNS]


def latest_batch_per_day(batches: DataFrame) -> DataFrame:
    dated = batches.withColumn("report_date", utc_date(F.col("received_at")))
    best = dated.groupBy("report_date").agg(F.max(F.struct("received_at", "batch_id", "file_name")).alias("_b"))
    return best.select("report_date", F.col("_b.batch_id").alias("batch_id"), F.col("_b.file_name").alias("file_name"))


def daily_reports(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Totals of each day's published batch (zeros for a batch without
    lines)."""
    chosen = latest_batch_per_day(batches)
    picked = lines.join(chosen.select("batch_id"), "batch_id", "left_semi")
    totals = sm.summary_totals(picked, ["batch_id"])
    out = chosen.join(totals, "batch_id", "left")
    zeros = {"total_rows": F.lit(0).cast("bigint"), "total_revenue": F.lit(0.0), "total_quantity": F.lit(0).cast("bigint"),
             "total_gst": F.lit(0.0), "grand_total": F.lit(0.0), "total_companies": F.lit(0).cast("bigint")}
    return out.select("report_date", "batch_id", "file_name",
                      *[F.coalesce(F.col(c), v).alias(c) for c, v in zeros.items()])


def daily_report_publish(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_folder(spark, "daily_reports")
    batches = read_table(spark, folder, "ledger_batches")
    reports = daily_reports(batches, ledger_company_lines(spark, folder))
    path = os.path.join(out_dir, "daily_totals")
    (reports.repartition("report_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date").parquet(path))
    return spark.read.parquet(path).select(*DAILY_COLUMNS)


DAILY_REPORT_PUBLISH_SQL = WITH_SALES + r""",
chosen AS (
  SELECT CAST(received_at AS DATE) AS report_date,
         arg_max(batch_id, (received_at, batch_id)) AS batch_id,
         arg_max(file_name, (received_at, batch_id)) AS file_name
  FROM ledger_batches GROUP BY 1),
totals AS (
  SELECT batch_id, count(*) AS total_rows,
         CAST(coalesce(sum(TAXBLEAMT::VARCHAR::DECIMAL(38,18)), 0) AS DOUBLE) AS total_revenue,
         CAST(trunc(coalesce(sum(QTY::VARCHAR::DECIMAL(38,18)), 0)) AS BIGINT) AS total_quantity,
         CAST(coalesce(sum(GST_AMOUNT::VARCHAR::DECIMAL(38,18)), 0) AS DOUBLE) AS total_gst,
         CAST(coalesce(sum(TOTAL_WITH_GST::VARCHAR::DECIMAL(38,18)), 0) AS DOUBLE) AS grand_total,
         count(DISTINCT COMPANY) AS total_companies
  FROM sales WHERE batch_id IN (SELECT batch_id FROM chosen) GROUP BY batch_id)
SELECT c.report_date, c.batch_id, c.file_name, coalesce(t.total_rows, 0) AS total_rows,
       coalesce(t.total_revenue, 0.0) AS total_revenue, coalesce(t.total_quantity, 0) AS total_quantity,
       coalesce(t.total_gst, 0.0) AS total_gst, coalesce(t.grand_total, 0.0) AS grand_total,
       coalesce(t.total_companies, 0) AS total_companies
FROM chosen c LEFT JOIN totals t USING (batch_id)
"""

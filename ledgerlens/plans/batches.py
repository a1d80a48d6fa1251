"""Many ledgers in one job: every ledger batch is reported on its own.

Every operator runs with ``by=["batch_id"]``, so ranks, ranges, shares and
top-k lists are computed per batch while the work is spread over the whole
cluster.  A batch holding a large share of all lines is pre-aggregated
map-side, its percentile work is split by value bucket, and its top-k is
limited before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum, sum_value
from ..operators import report as rp
from ..operators import summary as sm
from ..session import job_folder
from ..sources.tables import ledger_sales, read_table
from .catalog_sql import WITH_SALES
from .ledger import ledger_company_lines, publish_report, top_companies, top_lines, with_ranks_and_score

BY = ["batch_id"]
# Output folders hold this many consecutive batch ids: a batch is found without
# reading other folders, and small batches do not make a folder each.
BATCHES_PER_FOLDER = 1000


def batch_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sm.summary_totals(ledger_company_lines(spark, folder), BY)


def batch_line_metrics(spark: SparkSession, folder: str) -> DataFrame:
    sales = ledger_sales(read_table(spark, folder, "ledger_lines")).select(
        "line_id", "batch_id", "TAXBLEAMT", "QTY")
    return with_ranks_and_score(sales, BY).select(
        "line_id", "batch_id", "REVENUE_PERCENTILE", "QTY_PERCENTILE", "PERFORMANCE_SCORE")


def batch_top_lines(spark: SparkSession, folder: str) -> DataFrame:
    return top_lines(ledger_company_lines(spark, folder), BY, "row_no").select(
        "batch_id", "ranking", "position", "line_id", *rp.LINE_COLUMNS)


def batch_top_companies(spark: SparkSession, folder: str) -> DataFrame:
    return top_companies(sm.company_summary(ledger_company_lines(spark, folder), BY), BY)


def batch_match_rate(spark: SparkSession, folder: str, default: str = "Other") -> DataFrame:
    """Share of each batch's lines and revenue the catalog attributed."""
    lines = ledger_company_lines(spark, folder)
    matched = F.col("COMPANY") != F.lit(default)
    agg = lines.groupBy(*BY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(matched, F.lit(1))).alias("matched_lines"),
        exact_sum(F.when(matched, F.col("TAXBLEAMT"))).alias("_mr"),
        exact_sum(F.col("TAXBLEAMT")).alias("_r"))
    return agg.select(
        "batch_id", "lines", "matched_lines",
        (F.col("matched_lines") / F.col("lines")).alias("match_rate"),
        F.try_divide(sum_value(F.col("_mr")), sum_value(F.col("_r"))).alias("matched_revenue_share"))


def batch_folder(batch_id: Column) -> Column:
    """The ``batch_folder`` partition that holds a batch's report."""
    return F.floor(batch_id / F.lit(BATCHES_PER_FOLDER)).cast("bigint")


def batch_reports(spark: SparkSession, folder: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """The report of every batch, written partitioned by ranges of batch_id.

    Writes per-batch company summaries, totals, KPI cards, top performers and
    top-15 line and company tables, then returns the company summaries read
    back.
    """
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    out_dir = out_dir or job_folder(spark, "batch_reports")
    lines = ledger_company_lines(spark, folder).withColumn("batch_folder", batch_folder(F.col("batch_id")))
    tables = publish_report(spark, lines, out_dir, as_of, by=[*BY, "batch_folder"], order_key="row_no",
                            with_ranks=False, spread_by="batch_folder")
    return tables["company_summary"].select(*BY, *sm.SUMMARY_COLUMNS, "position")


BATCH_TOTALS_SQL = WITH_SALES + r"""
SELECT batch_id, count(*) AS total_rows,
       CAST(coalesce(sum(TAXBLEAMT::VARCHAR::DECIMAL(38,18)), 0) AS DOUBLE) AS total_revenue,
       CAST(trunc(coalesce(sum(QTY::VARCHAR::DECIMAL(38,18)), 0)) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(GST_AMOUNT::VARCHAR::DECIMAL(38,18)), 0) AS DOUBLE) AS total_gst,
       CAST(coalesce(sum(TOTAL_WITH_GST::VARCHAR::DECIMAL(38,18)), 0) AS DOUBLE) AS grand_total,
       count(DISTINCT COMPANY) AS total_companies
FROM sales GROUP BY batch_id
"""

BATCH_MATCH_RATE_SQL = WITH_SALES + r"""
SELECT batch_id, count(*) AS lines, count(*) FILTER (WHERE COMPANY <> 'Other') AS matched_lines,
       count(*) FILTER (WHERE COMPANY <> 'Other') / count(*) AS match_rate,
       CAST(coalesce(sum(TAXBLEAMT::VARCHAR::DECIMAL(38,18)) FILTER (WHERE COMPANY <> 'Other'), 0) AS DOUBLE)
         / nullif(CAST(coalesce(sum(TAXBLEAMT::VARCHAR::DECIMAL(38,18)), 0) AS DOUBLE), 0) AS matched_revenue_share
FROM sales GROUP BY batch_id
"""

BATCH_LINE_METRICS_SQL = WITH_SALES + r"""
SELECT line_id, batch_id,
  CASE WHEN TAXBLEAMT IS NULL THEN NULL ELSE
    100.0 * ((count(TAXBLEAMT) OVER (PARTITION BY batch_id ORDER BY TAXBLEAMT RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              - count(TAXBLEAMT) OVER (PARTITION BY batch_id, TAXBLEAMT))
             + (count(TAXBLEAMT) OVER (PARTITION BY batch_id, TAXBLEAMT) + 1) / 2.0)
    / count(TAXBLEAMT) OVER (PARTITION BY batch_id) END AS REVENUE_PERCENTILE,
  CASE WHEN QTY IS NULL THEN NULL ELSE
    100.0 * ((count(QTY) OVER (PARTITION BY batch_id ORDER BY QTY RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              - count(QTY) OVER (PARTITION BY batch_id, QTY))
             + (count(QTY) OVER (PARTITION BY batch_id, QTY) + 1) / 2.0)
    / count(QTY) OVER (PARTITION BY batch_id) END AS QTY_PERCENTILE,
  ((TAXBLEAMT - min(TAXBLEAMT) OVER (PARTITION BY batch_id))
     / nullif(max(TAXBLEAMT) OVER (PARTITION BY batch_id) - min(TAXBLEAMT) OVER (PARTITION BY batch_id), 0) * 0.6
   + (QTY - min(QTY) OVER (PARTITION BY batch_id))
     / nullif(max(QTY) OVER (PARTITION BY batch_id) - min(QTY) OVER (PARTITION BY batch_id), 0) * 0.4) * 100
    AS PERFORMANCE_SCORE
FROM sales
"""

BATCH_TOP_LINES_SQL = WITH_SALES + r"""
SELECT * FROM (
  SELECT batch_id, 'revenue' AS ranking,
         CAST(row_number() OVER (PARTITION BY batch_id ORDER BY TAXBLEAMT DESC NULLS LAST, row_no) AS INTEGER) AS position,
         line_id, ITNAME, COMPANY, QTY, TAXBLEAMT, GST_AMOUNT, TOTAL_WITH_GST FROM sales
  UNION ALL
  SELECT batch_id, 'quantity',
         CAST(row_number() OVER (PARTITION BY batch_id ORDER BY QTY DESC NULLS LAST, row_no) AS INTEGER),
         line_id, ITNAME, COMPANY, QTY, TAXBLEAMT, GST_AMOUNT, TOTAL_WITH_GST FROM sales)
WHERE position <= 15
"""

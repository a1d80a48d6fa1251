"""Estimated ranks, distinct counts, quantiles and heavy products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx as ap
from ..operators.lookup import assign_company
from ..sources.tables import ledger_sales, read_table
from .ledger import ledger_company_lines, lookup_table


def approx_revenue_percentile(spark: SparkSession, folder: str) -> DataFrame:
    sales = ledger_sales(read_table(spark, folder, "ledger_lines")).select("line_id", "TAXBLEAMT")
    return ap.approx_percentile_rank(sales, "TAXBLEAMT", "APPROX_REVENUE_PERCENTILE").select(
        "line_id", "APPROX_REVENUE_PERCENTILE")


def approx_distinct_products_by_company(spark: SparkSession, folder: str) -> DataFrame:
    sales = ledger_sales(read_table(spark, folder, "ledger_lines")).select("line_id", "ITNAME")
    return ap.approx_distinct_products(assign_company(sales, lookup_table(spark, folder)))


def approx_revenue_quantiles_by_company(spark: SparkSession, folder: str) -> DataFrame:
    lines = ledger_company_lines(spark, folder)
    return ap.approx_quantiles(lines, "TAXBLEAMT", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, ["COMPANY"])


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    return ap.heavy_names(ledger_sales(read_table(spark, folder, "ledger_lines")).select("ITNAME"))


APPROX_HEAVY_PRODUCTS_SQL = r"""
SELECT itname AS ITNAME, CAST(count(*) AS DOUBLE) AS est_lines FROM ledger_lines
WHERE itname IS NOT NULL GROUP BY itname
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ledger_lines)
"""

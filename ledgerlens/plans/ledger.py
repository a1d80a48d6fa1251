"""The sales report over ledger tables: one ledger or one per batch.

Inputs are the ``ledger_lines`` and ``catalog_lines`` tables of a folder.
The pieces are also exposed one by one (lookup, company assignment, line
amounts, ranks, summary, totals, rankings and formatted tables) so that a
report can be assembled from any source of sales lines.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum, sum_value
from ..operators import lookup as lk
from ..operators import metrics as mt
from ..operators import ranking as rk
from ..operators import report as rp
from ..operators import summary as sm
from ..operators.stages import staged
from ..session import job_folder
from ..sources import catalog as cat
from ..sources.tables import ledger_sales, read_table
from .catalog_sql import WITH_CATALOG, WITH_SALES


# ----------------------------------------------------------------- inputs

def catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_lines")


def lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    """The product-to-company lookup of the folder's catalog, written once to
    shared storage and read from there by every join."""
    return staged(lk.product_lookup(cat.current_catalog(catalog_lines(spark, folder))), "catalog_lookup")


def company_lines(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sales lines with COMPANY, PRICE_PER_UNIT, GST_AMOUNT, TOTAL_WITH_GST."""
    return mt.with_line_amounts(lk.assign_company(sales, lookup))


def ledger_company_lines(spark: SparkSession, folder: str) -> DataFrame:
    sales = ledger_sales(read_table(spark, folder, "ledger_lines"))
    return company_lines(sales, lookup_table(spark, folder))


def with_ranks_and_score(lines: DataFrame, by: Sequence[str] = (), sales: DataFrame | None = None) -> DataFrame:
    """Add REVENUE_PERCENTILE, QTY_PERCENTILE and PERFORMANCE_SCORE.

    Ranks, minimum and maximum come from the plain ``sales`` behind the lines
    (the lines themselves unless given), so that no join runs again for them.
    """
    sales = lines if sales is None else sales
    out = rk.percentile_ranks(lines, {"TAXBLEAMT": "REVENUE_PERCENTILE", "QTY": "QTY_PERCENTILE"}, by, source=sales)
    return mt.performance_score(out, by, source=sales)


# ------------------------------------------------------------ catalog jobs

def catalog_lookup_build(spark: SparkSession, folder: str) -> DataFrame:
    """One company per product, from the raw catalog lines."""
    cat.log_unreadable(catalog_lines(spark, folder))
    return lookup_table(spark, folder).select("PRODUCT", "COMPANY", "SOURCE_FILE")


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    lines = catalog_lines(spark, folder)
    cat.log_unreadable(lines)
    return cat.read_catalog(lines)


def company_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    return cat.company_from_filename(catalog_lines(spark, folder))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return cat.clean_products(catalog_lines(spark, folder))


# ---------------------------------------------------------- line-level jobs

def assign_company(spark: SparkSession, folder: str) -> DataFrame:
    sales = ledger_sales(read_table(spark, folder, "ledger_lines"))
    return lk.assign_company(sales, lookup_table(spark, folder)).select("line_id", "ITNAME", "COMPANY")


def _ledger_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return mt.with_line_amounts(ledger_sales(read_table(spark, folder, "ledger_lines")))


def price_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger_amounts(spark, folder).select("line_id", "PRICE_PER_UNIT")


def tax_amount(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger_amounts(spark, folder).select("line_id", "GST_AMOUNT")


def total_with_tax(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger_amounts(spark, folder).select("line_id", "TOTAL_WITH_GST")


def minmax_normalize(spark: SparkSession, folder: str) -> DataFrame:
    sales = ledger_sales(read_table(spark, folder, "ledger_lines")).select("line_id", "TAXBLEAMT", "QTY")
    out = mt.minmax_normalize(sales, {"TAXBLEAMT": "REVENUE_NORM", "QTY": "QTY_NORM"})
    return out.select("line_id", "REVENUE_NORM", "QTY_NORM")


def performance_score(spark: SparkSession, folder: str) -> DataFrame:
    sales = ledger_sales(read_table(spark, folder, "ledger_lines")).select("line_id", "TAXBLEAMT", "QTY")
    return mt.performance_score(sales).select("line_id", "PERFORMANCE_SCORE")


def revenue_percentile(spark: SparkSession, folder: str) -> DataFrame:
    sales = ledger_sales(read_table(spark, folder, "ledger_lines")).select("line_id", "TAXBLEAMT")
    return rk.percentile_rank(sales, "TAXBLEAMT", "REVENUE_PERCENTILE").select("line_id", "REVENUE_PERCENTILE")


def quantity_percentile(spark: SparkSession, folder: str) -> DataFrame:
    sales = ledger_sales(read_table(spark, folder, "ledger_lines")).select("line_id", "QTY")
    return rk.percentile_rank(sales, "QTY", "QTY_PERCENTILE").select("line_id", "QTY_PERCENTILE")


LINE_METRIC_COLUMNS = ["line_id", "COMPANY", "PRICE_PER_UNIT", "GST_AMOUNT", "TOTAL_WITH_GST",
                       "REVENUE_PERCENTILE", "QTY_PERCENTILE", "PERFORMANCE_SCORE"]


def line_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger line with company, amounts, percentile ranks and score."""
    sales = ledger_sales(read_table(spark, folder, "ledger_lines"))
    lines = company_lines(sales, lookup_table(spark, folder))
    return with_ranks_and_score(lines, sales=sales).select(*LINE_METRIC_COLUMNS)


# ------------------------------------------------------- summary and totals

def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return sm.company_summary(ledger_company_lines(spark, folder))


def company_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder).select(*sm.SUMMARY_COLUMNS)


def market_share(spark: SparkSession, folder: str) -> DataFrame:
    return sm.market_share(_summary(spark, folder))


def summary_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sm.summary_totals(ledger_company_lines(spark, folder))


def company_count(spark: SparkSession, folder: str) -> DataFrame:
    sales = ledger_sales(read_table(spark, folder, "ledger_lines")).select("line_id", "ITNAME")
    return sm.company_count(lk.assign_company(sales, lookup_table(spark, folder)))


def companies_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sm.companies_by_revenue(_summary(spark, folder)).select(*sm.SUMMARY_COLUMNS, "position")


def company_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Companies by revenue with the running revenue and its share of all
    revenue (the window runs over the small company table)."""
    ranked = sm.companies_by_revenue(_summary(spark, folder))
    revenue = F.col("Total_Revenue")
    upto = exact_sum(revenue, Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0))
    total = exact_sum(revenue, Window.partitionBy())
    out = ranked.select("position", "COMPANY", "Total_Revenue",
                        sum_value(upto).alias("cum_revenue"), sum_value(total).alias("_total"))
    return out.select("position", "COMPANY", "Total_Revenue", "cum_revenue",
                      F.try_divide(F.col("cum_revenue") * F.lit(100.0), F.col("_total")).alias("cum_share_pct"))


# ----------------------------------------------------------------- rankings

TOP_LINE_COLUMNS = ["position", "line_id", "ITNAME", "COMPANY", "QTY", "TAXBLEAMT", "GST_AMOUNT",
                    "TOTAL_WITH_GST"]
TOP_COMPANY_COLUMNS = ["position", *rp.COMPANY_TABLE_COLUMNS]


def top_lines_by_revenue(spark: SparkSession, folder: str, k: int = rp.TOP_K) -> DataFrame:
    return rp.top_lines(ledger_company_lines(spark, folder), "TAXBLEAMT", k).select(*TOP_LINE_COLUMNS)


def top_lines_by_quantity(spark: SparkSession, folder: str, k: int = rp.TOP_K) -> DataFrame:
    return rp.top_lines(ledger_company_lines(spark, folder), "QTY", k).select(*TOP_LINE_COLUMNS)


def best_line_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return top_lines_by_revenue(spark, folder, 1).select("line_id", "ITNAME", "TAXBLEAMT", "COMPANY")


def best_line_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return top_lines_by_quantity(spark, folder, 1).select("line_id", "ITNAME", "QTY", "COMPANY")


def top_companies_by_revenue(spark: SparkSession, folder: str, k: int = rp.TOP_K) -> DataFrame:
    return rp.top_companies_by_revenue(_summary(spark, folder), k).select(*TOP_COMPANY_COLUMNS)


def top_companies_by_quantity(spark: SparkSession, folder: str, k: int = rp.TOP_K) -> DataFrame:
    return rp.top_companies_by_quantity(_summary(spark, folder), k).select(*TOP_COMPANY_COLUMNS)


def best_company(spark: SparkSession, folder: str) -> DataFrame:
    return rp.top_companies_by_revenue(_summary(spark, folder), 1).select(
        "COMPANY", "Total_Revenue", "Market_Share_Pct")


# ------------------------------------------------------------ report pages

def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    return rp.kpi_cards(summary_totals(spark, folder))


def top_performers(spark: SparkSession, folder: str) -> DataFrame:
    lines = ledger_company_lines(spark, folder)
    summary = sm.company_summary(lines)
    return rp.top_performers(rp.top_lines(lines, "TAXBLEAMT", 1), rp.top_lines(lines, "QTY", 1),
                             rp.top_companies_by_revenue(summary, 1))


def product_tables(spark: SparkSession, folder: str) -> DataFrame:
    lines = ledger_company_lines(spark, folder)
    return rp.product_table(rp.top_lines(lines, "TAXBLEAMT"), "revenue").unionByName(
        rp.product_table(rp.top_lines(lines, "QTY"), "quantity"))


def company_tables(spark: SparkSession, folder: str) -> DataFrame:
    summary = _summary(spark, folder)
    return rp.company_table(rp.top_companies_by_revenue(summary), "revenue").unionByName(
        rp.company_table(rp.top_companies_by_quantity(summary), "quantity"))


# ------------------------------------------------------------ whole report

def top_lines(lines: DataFrame, by: Sequence[str] = (), order_key: str = "line_id") -> DataFrame:
    """The top lines by revenue and by quantity, told apart by ``ranking``."""
    ids = [c for c in ("line_id", order_key) if c in lines.columns]
    columns = dict.fromkeys([*by, "ranking", "position", *ids, *rp.LINE_COLUMNS])
    revenue = rp.top_lines(lines, "TAXBLEAMT", rp.TOP_K, by, order_key).withColumn("ranking", F.lit("revenue"))
    quantity = rp.top_lines(lines, "QTY", rp.TOP_K, by, order_key).withColumn("ranking", F.lit("quantity"))
    return revenue.select(*columns).unionByName(quantity.select(*columns))


def top_companies(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The top companies by revenue and by quantity, told apart by ``ranking``."""
    columns = [*by, "ranking", "position", *rp.COMPANY_TABLE_COLUMNS]
    revenue = rp.top_companies_by_revenue(summary, rp.TOP_K, by).withColumn("ranking", F.lit("revenue"))
    quantity = rp.top_companies_by_quantity(summary, rp.TOP_K, by).withColumn("ranking", F.lit("quantity"))
    return revenue.select(*columns).unionByName(quantity.select(*columns))


def publish_table(df: DataFrame, path: str, parts: dict, spread_by: str | None = None) -> DataFrame:
    """Write ``df`` to the partition of ``path`` that ``parts`` names and read
    it back.

    Partition overwrite is dynamic: only the partitions written are replaced.
    ``spread_by`` names one more partition column; its rows are dealt over
    tasks by size, so a large value is shared and small ones are combined.
    """
    keys = list(parts)
    df = df.drop(*keys).withColumns({k: F.lit(v) for k, v in parts.items()})
    if spread_by:
        df = df.hint("rebalance", spread_by)
        keys.append(spread_by)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    for name, value in parts.items():
        written = written.where(F.col(name) == F.lit(value))
    return written.drop(*parts)


def publish_report(spark: SparkSession, lines: DataFrame, out_dir: str, as_of,
                   by: Sequence[str] = (), order_key: str = "line_id", with_ranks: bool = True,
                   spread_by: str | None = None, run: int | None = None,
                   sales: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write the whole report under ``out_dir/<table>/report_date=<date>/``.

    With ``by`` each group is its own ledger.  Every table is computed from
    the written copy of the one it builds on, so the catalog join, the ranks,
    the summary and the top lists are each computed once.  A rerun on the
    same day replaces that day's tables; with ``run`` it adds a version
    beside the earlier ones (``run=<number>``).  Ranks are counted from the
    plain ``sales`` behind the lines if given.  Returns the tables as written.
    """
    by = list(by)
    parts = {"report_date": as_of.date() if hasattr(as_of, "date") else as_of}
    if run is not None:
        parts["run"] = run
    tables: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        tables[name] = publish_table(df, os.path.join(out_dir, name), parts, spread_by)
        return tables[name]

    written = publish("enriched_lines", with_ranks_and_score(lines, by, sales) if with_ranks else lines)
    sums = staged(sm.company_sums(written, by), "company_sums")
    summary = publish("company_summary", sm.companies_by_revenue(sm.summary_from_sums(sums, by), by))
    totals = publish("totals", sm.totals_from_sums(sums, by))
    best = publish("top_lines", top_lines(written, by, order_key))
    companies = publish("top_companies", top_companies(summary.drop("position"), by))

    def ranked(df: DataFrame, ranking: str) -> DataFrame:
        return df.where(F.col("ranking") == ranking)

    first = F.col("position") == 1
    publish("kpi_cards", rp.kpi_cards(totals, by))
    publish("top_performers", rp.top_performers(
        ranked(best, "revenue").where(first), ranked(best, "quantity").where(first),
        ranked(companies, "revenue").where(first), by))
    publish("product_tables", rp.product_table(ranked(best, "revenue"), "revenue", by).unionByName(
        rp.product_table(ranked(best, "quantity"), "quantity", by)))
    publish("company_tables", rp.company_table(ranked(companies, "revenue"), "revenue", by).unionByName(
        rp.company_table(ranked(companies, "quantity"), "quantity", by)))
    tables["metadata"] = publish_table(rp.report_metadata(spark, as_of), os.path.join(out_dir, "metadata"), parts)
    return tables


def latest_reports(spark: SparkSession, out_dir: str, table: str, key: str | Sequence[str],
                   report_date) -> DataFrame:
    """A table of a day's versioned reports with each key's newest version.

    ``outcomes`` has a row for every key that a run handled and is written
    last, so a run that did not finish is not seen, and a key that a later
    run handled again shows that run's report only."""
    def day(name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(out_dir, name)).where(
            F.col("report_date") == F.lit(report_date).cast("date"))

    keys = [key] if isinstance(key, str) else list(key)
    newest = day("outcomes").groupBy(*keys).agg(F.max("run").alias("run"))
    return day(table).join(newest, [*keys, "run"], "left_semi").drop("report_date", "run")


def ledger_report(spark: SparkSession, folder: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """The whole report over all ledger lines as one ledger.

    Writes the enriched lines, totals, KPI cards, top performers, the top-15
    line and company tables (as values and as text) and the report metadata
    under ``report_date`` (from ``as_of``), then returns the company summary
    with its revenue position, read back from what was written.  A rerun into
    the same ``out_dir`` on the same day replaces the report.
    """
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    out_dir = out_dir or job_folder(spark, "ledger_report")
    sales = ledger_sales(read_table(spark, folder, "ledger_lines"))
    tables = publish_report(spark, company_lines(sales, lookup_table(spark, folder)), out_dir, as_of, sales=sales)
    return tables["company_summary"].select(*sm.SUMMARY_COLUMNS, "position")


# ------------------------------------------------------------ checking SQL

COMPANY_SUMMARY_SQL = WITH_SALES + r""",
summary AS (
  SELECT COMPANY, count(ITNAME) AS Product_Count,
         CAST(round_even(coalesce(sum(QTY::VARCHAR::DECIMAL(38,18)), 0), 2) AS DOUBLE) AS Total_Quantity,
         CAST(round_even(CAST(CAST(sum(QTY::VARCHAR::DECIMAL(38,18)) * 1000000000 AS HUGEINT) // nullif(count(QTY), 0) AS DECIMAL(38,0)) * 0.000000001::DECIMAL(10,9), 2) AS DOUBLE) AS Avg_Quantity,
         CAST(round_even(coalesce(sum(TAXBLEAMT::VARCHAR::DECIMAL(38,18)), 0), 2) AS DOUBLE) AS Total_Revenue,
         CAST(round_even(CAST(CAST(sum(TAXBLEAMT::VARCHAR::DECIMAL(38,18)) * 1000000000 AS HUGEINT) // nullif(count(TAXBLEAMT), 0) AS DECIMAL(38,0)) * 0.000000001::DECIMAL(10,9), 2) AS DOUBLE) AS Avg_Revenue,
         CAST(round_even(coalesce(sum(GST_AMOUNT::VARCHAR::DECIMAL(38,18)), 0), 2) AS DOUBLE) AS Total_GST,
         CAST(round_even(coalesce(sum(TOTAL_WITH_GST::VARCHAR::DECIMAL(38,18)), 0), 2) AS DOUBLE) AS Total_With_GST,
         CAST(round_even(CAST(CAST(sum(PRICE_PER_UNIT::VARCHAR::DECIMAL(38,18)) * 1000000000 AS HUGEINT) // nullif(count(PRICE_PER_UNIT), 0) AS DECIMAL(38,0)) * 0.000000001::DECIMAL(10,9), 2) AS DOUBLE) AS Avg_Price_Per_Unit
  FROM sales GROUP BY COMPANY)
SELECT *, round_even(Total_Revenue * 100.0 / nullif(sum(Total_Revenue) OVER (), 0), 2) AS Market_Share_Pct
FROM summary
"""

SUMMARY_TOTALS_SQL = WITH_SALES + r"""
SELECT count(*) AS total_rows,
       CAST(coalesce(sum(TAXBLEAMT::VARCHAR::DECIMAL(38,18)), 0) AS DOUBLE) AS total_revenue,
       CAST(trunc(coalesce(sum(QTY::VARCHAR::DECIMAL(38,18)), 0)) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(GST_AMOUNT::VARCHAR::DECIMAL(38,18)), 0) AS DOUBLE) AS total_gst,
       CAST(coalesce(sum(TOTAL_WITH_GST::VARCHAR::DECIMAL(38,18)), 0) AS DOUBLE) AS grand_total,
       count(DISTINCT COMPANY) AS total_companies
FROM sales
"""

CATALOG_LOOKUP_BUILD_SQL = WITH_CATALOG + "SELECT PRODUCT, COMPANY, SOURCE_FILE FROM catalog_lookup"
READ_CATALOG_SQL = WITH_CATALOG + "SELECT SOURCE_FILE, line_no, COMPANY, PRODUCT FROM catalog_long"
CLEAN_PRODUCTS_SQL = WITH_CATALOG + "SELECT file_name, line_no, PRODUCT FROM catalog_clean WHERE length(PRODUCT) > 0"
COMPANY_FROM_FILENAME_SQL = r"""
SELECT DISTINCT file_name,
       replace(replace(replace(file_name, '_Products.csv', ''), '_Product_Names.csv', ''), '_', ' ') AS COMPANY
FROM catalog_lines WHERE strpos(file_name, '/') = 0 AND lower(file_name) LIKE '%.csv'
"""
ASSIGN_COMPANY_SQL = WITH_SALES + "SELECT line_id, ITNAME, COMPANY FROM sales"
PRICE_PER_UNIT_SQL = WITH_SALES + "SELECT line_id, PRICE_PER_UNIT FROM sales"
TAX_AMOUNT_SQL = WITH_SALES + "SELECT line_id, GST_AMOUNT FROM sales"
TOTAL_WITH_TAX_SQL = WITH_SALES + "SELECT line_id, TOTAL_WITH_GST FROM sales"
COMPANY_COUNT_SQL = WITH_SALES + "SELECT count(DISTINCT COMPANY) AS total_companies FROM sales"
MARKET_SHARE_SQL = "SELECT COMPANY, Total_Revenue, Market_Share_Pct FROM (" + COMPANY_SUMMARY_SQL + ")"
COMPANIES_BY_REVENUE_SQL = ("SELECT *, CAST(row_number() OVER (ORDER BY Total_Revenue DESC, COMPANY) AS INTEGER)"
                            " AS position FROM (" + COMPANY_SUMMARY_SQL + ")")
LEDGER_REPORT_SQL = COMPANIES_BY_REVENUE_SQL

_LINE_RANKS = r"""
ranked AS (
  SELECT *,
    CASE WHEN TAXBLEAMT IS NULL THEN NULL ELSE
      100.0 * ((count(TAXBLEAMT) OVER (ORDER BY TAXBLEAMT RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                - count(TAXBLEAMT) OVER (PARTITION BY TAXBLEAMT))
               + (count(TAXBLEAMT) OVER (PARTITION BY TAXBLEAMT) + 1) / 2.0)
      / count(TAXBLEAMT) OVER () END AS REVENUE_PERCENTILE,
    CASE WHEN QTY IS NULL THEN NULL ELSE
      100.0 * ((count(QTY) OVER (ORDER BY QTY RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                - count(QTY) OVER (PARTITION BY QTY))
               + (count(QTY) OVER (PARTITION BY QTY) + 1) / 2.0)
      / count(QTY) OVER () END AS QTY_PERCENTILE,
    (TAXBLEAMT - min(TAXBLEAMT) OVER ()) / nullif(max(TAXBLEAMT) OVER () - min(TAXBLEAMT) OVER (), 0) AS _rn,
    (QTY - min(QTY) OVER ()) / nullif(max(QTY) OVER () - min(QTY) OVER (), 0) AS _qn
  FROM sales)
"""

LINE_METRICS_SQL = WITH_SALES + "," + _LINE_RANKS + r"""
SELECT line_id, COMPANY, PRICE_PER_UNIT, GST_AMOUNT, TOTAL_WITH_GST, REVENUE_PERCENTILE,
       QTY_PERCENTILE, (_rn * 0.6 + _qn * 0.4) * 100 AS PERFORMANCE_SCORE
FROM ranked
"""
REVENUE_PERCENTILE_SQL = WITH_SALES + "," + _LINE_RANKS + "SELECT line_id, REVENUE_PERCENTILE FROM ranked"
QUANTITY_PERCENTILE_SQL = WITH_SALES + "," + _LINE_RANKS + "SELECT line_id, QTY_PERCENTILE FROM ranked"
MINMAX_NORMALIZE_SQL = WITH_SALES + "," + _LINE_RANKS + "SELECT line_id, _rn AS REVENUE_NORM, _qn AS QTY_NORM FROM ranked"
PERFORMANCE_SCORE_SQL = (WITH_SALES + "," + _LINE_RANKS
                         + "SELECT line_id, (_rn * 0.6 + _qn * 0.4) * 100 AS PERFORMANCE_SCORE FROM ranked")

_TOP_LINES = r"""
SELECT CAST(row_number() OVER (ORDER BY {m} DESC NULLS LAST, line_id) AS INTEGER) AS position,
       line_id, ITNAME, COMPANY, QTY, TAXBLEAMT, GST_AMOUNT, TOTAL_WITH_GST
FROM sales ORDER BY {m} DESC NULLS LAST, line_id LIMIT 15
"""
TOP_LINES_BY_REVENUE_SQL = WITH_SALES + _TOP_LINES.format(m="TAXBLEAMT")
TOP_LINES_BY_QUANTITY_SQL = WITH_SALES + _TOP_LINES.format(m="QTY")
BEST_LINE_BY_REVENUE_SQL = ("SELECT line_id, ITNAME, TAXBLEAMT, COMPANY FROM ("
                            + TOP_LINES_BY_REVENUE_SQL + ") WHERE position = 1")
BEST_LINE_BY_QUANTITY_SQL = ("SELECT line_id, ITNAME, QTY, COMPANY FROM ("
                             + TOP_LINES_BY_QUANTITY_SQL + ") WHERE position = 1")
TOP_COMPANIES_BY_REVENUE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY Total_Revenue DESC, COMPANY) AS INTEGER) AS position,"
    " COMPANY, Product_Count, Total_Quantity, Total_Revenue, Total_GST, Total_With_GST, Market_Share_Pct"
    " FROM (" + COMPANY_SUMMARY_SQL + ") ORDER BY position LIMIT 15")
TOP_COMPANIES_BY_QUANTITY_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY Total_Quantity DESC, Total_Revenue DESC, COMPANY) AS INTEGER)"
    " AS position, COMPANY, Product_Count, Total_Quantity, Total_Revenue, Total_GST, Total_With_GST,"
    " Market_Share_Pct FROM (" + COMPANY_SUMMARY_SQL + ") ORDER BY position LIMIT 15")
BEST_COMPANY_SQL = ("SELECT COMPANY, Total_Revenue, Market_Share_Pct FROM ("
                    + TOP_COMPANIES_BY_REVENUE_SQL + ") WHERE position = 1")
COMPANY_REVENUE_PARETO_SQL = (
    "SELECT position, COMPANY, Total_Revenue,"
    " CAST(sum(Total_Revenue::DECIMAL(38,2)) OVER (ORDER BY position) AS DOUBLE) AS cum_revenue,"
    " CAST(sum(Total_Revenue::DECIMAL(38,2)) OVER (ORDER BY position) AS DOUBLE) * 100.0"
    " / nullif(CAST(sum(Total_Revenue::DECIMAL(38,2)) OVER () AS DOUBLE), 0) AS cum_share_pct"
    " FROM (" + COMPANIES_BY_REVENUE_SQL + ")")

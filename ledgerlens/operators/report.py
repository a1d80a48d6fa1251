"""Rankings and the report's formatted tables.

Formatting is applied after every ``limit``, so only the rows shown are
turned into text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.formatting import (format_grouped, format_money, format_percent,
                                    format_plain, truncate_quantity)
from .ranking import top_k

TOP_K = 15
LINE_COLUMNS = ["ITNAME", "COMPANY", "QTY", "TAXBLEAMT", "GST_AMOUNT", "TOTAL_WITH_GST"]
COMPANY_TABLE_COLUMNS = ["COMPANY", "Product_Count", "Total_Quantity", "Total_Revenue",
                         "Total_GST", "Total_With_GST", "Market_Share_Pct"]
REPORT_TITLE = "Sales Analysis Report"
REPORT_AUTHOR = "Sales Analyzer"
REPORT_SUBJECT = "Sales Data Analysis"


def top_lines(lines: DataFrame, measure: str, k: int = TOP_K, by: Sequence[str] = (),
              order_key: str = "line_id") -> DataFrame:
    """The k lines with the largest ``measure`` (NULLs last), ties by the
    smaller ``order_key``.  A line, not a product total."""
    return top_k(lines, [(measure, True), (order_key, False)], k, by)


def top_companies_by_revenue(summary: DataFrame, k: int = TOP_K, by: Sequence[str] = ()) -> DataFrame:
    """Top companies by revenue, ties by name; shares stay relative to all
    companies."""
    return top_k(summary, [("Total_Revenue", True), ("COMPANY", False)], k, by)


def top_companies_by_quantity(summary: DataFrame, k: int = TOP_K, by: Sequence[str] = ()) -> DataFrame:
    """Top companies by total quantity, then revenue, then name."""
    return top_k(summary, [("Total_Quantity", True), ("Total_Revenue", True), ("COMPANY", False)], k, by)


def kpi_cards(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Six labelled figures of the report's first page: ``position, label,
    value``.  'TOTAL PRODUCTS' counts lines."""
    def card(pos: int, label: str, value):
        return F.struct(F.lit(pos).alias("position"), F.lit(label).alias("label"),
                        value.alias("value"))

    cards = F.array(
        card(1, "TOTAL PRODUCTS", format_grouped(F.col("total_rows"))),
        card(2, "TOTAL QUANTITY", format_grouped(F.col("total_quantity"))),
        card(3, "TOTAL REVENUE", format_money(F.col("total_revenue"), 0)),
        card(4, "TOTAL GST", format_money(F.col("total_gst"), 0)),
        card(5, "GRAND TOTAL", format_money(F.col("grand_total"), 0)),
        card(6, "COMPANIES", F.col("total_companies").cast("string")),
    )
    return totals.select(*by, F.inline(cards))


def top_performers(best_revenue: DataFrame, best_quantity: DataFrame,
                   best_company: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Three rows: best line by revenue, best line by quantity and the top
    company by revenue, as ``position, category, name, company, value,
    share``."""
    r = best_revenue.select(
        *by, F.lit(1).alias("position"), F.lit("Best Product by Revenue").alias("category"),
        F.col("ITNAME").alias("name"), F.col("COMPANY").alias("company"),
        format_money(F.col("TAXBLEAMT"), 2).alias("value"), F.lit(None).cast("string").alias("share"))
    q = best_quantity.select(
        *by, F.lit(2), F.lit("Best Product by Quantity"), F.col("ITNAME"), F.col("COMPANY"),
        format_grouped(truncate_quantity(F.col("QTY"))), F.lit(None).cast("string"))
    c = best_company.select(
        *by, F.lit(3), F.lit("Top Company by Revenue"), F.col("COMPANY"), F.lit(None).cast("string"),
        format_money(F.col("Total_Revenue"), 2), format_percent(F.col("Market_Share_Pct")))
    return r.unionAll(q).unionAll(c)


def product_table(top: DataFrame, ranking: str, by: Sequence[str] = ()) -> DataFrame:
    """A top-lines table as text: Product_Name, Company, Qty, Revenue, GST,
    Total."""
    return top.select(
        *by, F.lit(ranking).alias("ranking"), "position",
        F.col("ITNAME").alias("Product_Name"), F.col("COMPANY").alias("Company"),
        format_plain(truncate_quantity(F.col("QTY"))).alias("Qty"),
        format_money(F.col("TAXBLEAMT")).alias("Revenue"),
        format_money(F.col("GST_AMOUNT")).alias("GST"),
        format_money(F.col("TOTAL_WITH_GST")).alias("Total"))


def company_table(top: DataFrame, ranking: str, by: Sequence[str] = ()) -> DataFrame:
    """A top-companies table as text: Company, Products, Qty, Revenue, GST,
    Total, Market_Share."""
    return top.select(
        *by, F.lit(ranking).alias("ranking"), "position",
        F.col("COMPANY").alias("Company"), F.col("Product_Count").alias("Products"),
        format_plain(truncate_quantity(F.col("Total_Quantity"))).alias("Qty"),
        format_money(F.col("Total_Revenue")).alias("Revenue"),
        format_money(F.col("Total_GST")).alias("GST"),
        format_money(F.col("Total_With_GST")).alias("Total"),
        format_percent(F.col("Market_Share_Pct")).alias("Market_Share"))


def report_metadata(spark, as_of) -> DataFrame:
    """Report title, author, subject, creation time, the 'Generated on'
    stamp and the file name ``Sales_Analysis_YYYY_MM_DD`` for ``as_of``."""
    return spark.range(1).select(
        F.lit(REPORT_TITLE).alias("title"), F.lit(REPORT_AUTHOR).alias("author"),
        F.lit(REPORT_SUBJECT).alias("subject"), F.lit(as_of).cast("timestamp").alias("created_at"),
        F.lit(f"Generated on {as_of:%B %d, %Y at %H:%M:%S}").alias("generated_on"),
        F.lit(f"Sales_Analysis_{as_of:%Y_%m_%d}").alias("report_name"),
        F.lit(f"{as_of:%Y-%m-%d}").cast("date").alias("report_date"))

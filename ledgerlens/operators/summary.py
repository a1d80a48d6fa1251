"""Company summary, market share and headline totals.

Sums are accumulated in an exact decimal type, so they do not depend on how
rows are split over partitions, and are rounded half to even only at the
end.  Grouping uses Spark's partial aggregation, so a company holding a large
share of the lines is folded map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum, mean_rounded, merged_sum, sum_rounded, sum_truncated, sum_value

SUMMARY_COLUMNS = ["COMPANY", "Product_Count", "Total_Quantity", "Avg_Quantity", "Total_Revenue",
                   "Avg_Revenue", "Total_GST", "Total_With_GST", "Avg_Price_Per_Unit",
                   "Market_Share_Pct"]
TOTALS_COLUMNS = ["total_rows", "total_revenue", "total_quantity", "total_gst", "grand_total",
                  "total_companies"]


def company_summary(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per company (per group): count, totals, means and share.

    ``lines`` carry COMPANY, ITNAME, QTY, TAXBLEAMT, GST_AMOUNT,
    TOTAL_WITH_GST and PRICE_PER_UNIT.  Product_Count counts lines with a
    name, not distinct products.  Totals are 0 and means NULL when a company
    has no values.  Everything is rounded half to even to 2 places.
    """
    return summary_from_sums(company_sums(lines, by), by)


def company_sums(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The exact sums and counts per company (per group) from which both the
    company summary and the headline totals follow."""
    return lines.groupBy(*by, "COMPANY").agg(
        F.count(F.lit(1)).alias("_n"), F.count("ITNAME").alias("Product_Count"),
        exact_sum(F.col("QTY")).alias("_q"), F.count("QTY").alias("_nq"),
        exact_sum(F.col("TAXBLEAMT")).alias("_r"), F.count("TAXBLEAMT").alias("_nr"),
        exact_sum(F.col("GST_AMOUNT")).alias("_g"),
        exact_sum(F.col("TOTAL_WITH_GST")).alias("_t"),
        exact_sum(F.col("PRICE_PER_UNIT")).alias("_p"), F.count("PRICE_PER_UNIT").alias("_np"),
    )


def summary_from_sums(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The company summary from ``company_sums``."""
    by = list(by)
    out = sums.select(
        *by, "COMPANY", "Product_Count",
        sum_rounded(F.col("_q")).alias("Total_Quantity"),
        mean_rounded(F.col("_q"), F.col("_nq")).alias("Avg_Quantity"),
        sum_rounded(F.col("_r")).alias("Total_Revenue"),
        mean_rounded(F.col("_r"), F.col("_nr")).alias("Avg_Revenue"),
        sum_rounded(F.col("_g")).alias("Total_GST"),
        sum_rounded(F.col("_t")).alias("Total_With_GST"),
        mean_rounded(F.col("_p"), F.col("_np")).alias("Avg_Price_Per_Unit"),
    )
    return with_market_share(out, by)


def with_market_share(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add Market_Share_Pct: a company's rounded revenue over the sum of all
    rounded revenues of its group, times 100, rounded half to even; NULL when
    that sum is 0.  The summary has one row per company, so the group total
    is a window over a small table."""
    total = exact_sum(F.col("Total_Revenue"), Window.partitionBy(*by))
    share = F.try_divide(F.col("Total_Revenue") * F.lit(100.0), sum_value(total))
    return summary.withColumn("Market_Share_Pct", F.bround(share, 2))


def market_share(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return summary.select(*by, "COMPANY", "Total_Revenue", "Market_Share_Pct")


def summary_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Six headline totals per group (one row for the whole ledger).

    total_rows counts every line; revenue, tax and gross are exact sums of
    the non-null values (0 when none); quantity is summed and then truncated
    toward zero; total_companies counts distinct companies, 'Other' included.
    """
    by = list(by)
    agg = lines.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_rows"),
        sum_value(exact_sum(F.col("TAXBLEAMT"))).alias("total_revenue"),
        sum_truncated(exact_sum(F.col("QTY"))).alias("total_quantity"),
        sum_value(exact_sum(F.col("GST_AMOUNT"))).alias("total_gst"),
        sum_value(exact_sum(F.col("TOTAL_WITH_GST"))).alias("grand_total"),
        F.count_distinct(F.col("COMPANY")).alias("total_companies"),
    )
    return agg.select(*by, *TOTALS_COLUMNS)


def totals_from_sums(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The headline totals from ``company_sums``."""
    agg = sums.groupBy(*by).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        sum_value(merged_sum(F.col("_r"))).alias("total_revenue"),
        sum_truncated(merged_sum(F.col("_q"))).alias("total_quantity"),
        sum_value(merged_sum(F.col("_g"))).alias("total_gst"),
        sum_value(merged_sum(F.col("_t"))).alias("grand_total"),
        F.count("COMPANY").alias("total_companies"),
    )
    return agg.select(*by, *TOTALS_COLUMNS)


def company_count(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return lines.groupBy(*by).agg(F.count_distinct("COMPANY").alias("total_companies"))


def companies_by_revenue(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The whole summary with ``position``: revenue descending, ties by name."""
    w = Window.partitionBy(*by).orderBy(F.col("Total_Revenue").desc_nulls_last(),
                                        F.col("COMPANY").asc())
    return summary.withColumn("position", F.row_number().over(w))

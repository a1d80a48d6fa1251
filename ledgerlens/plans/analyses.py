"""Catalog upkeep, data-quality and sales analyses over the ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analysis as an
from ..operators import summary as sm
from ..operators.lookup import product_lookup
from ..session import ensure_checkpoint_dir
from ..sources import catalog as cat
from ..sources.tables import ledger_sales, read_table
from .catalog_sql import WITH_CATALOG, WITH_SALES
from .ledger import catalog_lines, company_lines, ledger_company_lines, lookup_table
from .payloads import payload_company_lines
from .uploads import upload_company_lines


def unmatched_products(spark: SparkSession, folder: str) -> DataFrame:
    return an.unmatched_products(ledger_company_lines(spark, folder))


def near_miss_names(spark: SparkSession, folder: str) -> DataFrame:
    lookup = lookup_table(spark, folder)
    sales = ledger_sales(read_table(spark, folder, "ledger_lines")).select("line_id", "ITNAME")
    from ..operators.lookup import assign_company
    return an.near_miss_names(assign_company(sales, lookup), lookup)


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return an.duplicate_lines(ledger_sales(read_table(spark, folder, "ledger_lines")))


def duplicate_batches(spark: SparkSession, folder: str) -> DataFrame:
    return an.duplicate_batches(read_table(spark, folder, "ledger_batches"),
                                ledger_sales(read_table(spark, folder, "ledger_lines")))


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return an.product_sales_summary(ledger_company_lines(spark, folder))


def gst_rate_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return an.gst_rate_breakdown(ledger_company_lines(spark, folder))


def hsn_summary(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.metrics import with_line_amounts
    return an.hsn_summary(with_line_amounts(ledger_sales(read_table(spark, folder, "ledger_lines"))))


def returns_summary(spark: SparkSession, folder: str) -> DataFrame:
    return an.returns_summary(ledger_company_lines(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.metrics import with_line_amounts
    return an.price_outliers(with_line_amounts(ledger_sales(read_table(spark, folder, "ledger_lines"))))


def monthly_company_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return an.monthly_company_revenue(ledger_company_lines(spark, folder),
                                      read_table(spark, folder, "ledger_batches"))


def store_company_summary(spark: SparkSession, folder: str) -> DataFrame:
    return an.store_company_summary(ledger_company_lines(spark, folder),
                                    read_table(spark, folder, "ledger_batches"))


def late_batches(spark: SparkSession, folder: str, threshold_hours: int = 48) -> DataFrame:
    return an.late_batches(read_table(spark, folder, "ledger_batches"), threshold_hours)


def catalog_collisions(spark: SparkSession, folder: str) -> DataFrame:
    catalog = cat.current_catalog(catalog_lines(spark, folder))
    return an.catalog_collisions(catalog, product_lookup(catalog))


def company_overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return an.company_overlap_groups(cat.current_catalog(catalog_lines(spark, folder)))


def all_sources_company_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Company summary over ledger lines, accepted requests and accepted
    uploads together, with the line count from each source."""
    from pyspark.sql import functions as F
    lookup = lookup_table(spark, folder)
    cols = ["ITNAME", "COMPANY", "QTY", "TAXBLEAMT", "GST_AMOUNT", "TOTAL_WITH_GST", "PRICE_PER_UNIT"]
    ledger = ledger_company_lines(spark, folder).select(*cols).withColumn("_src", F.lit("ledger"))
    requests = payload_company_lines(read_table(spark, folder, "payloads"), lookup).select(*cols).withColumn(
        "_src", F.lit("payloads"))
    uploads = upload_company_lines(read_table(spark, folder, "upload_files"), lookup).select(*cols).withColumn(
        "_src", F.lit("uploads"))
    lines = ledger.unionByName(requests).unionByName(uploads)
    summary = sm.company_summary(lines)
    counts = lines.groupBy("COMPANY").agg(*[
        F.count(F.when(F.col("_src") == s, F.lit(1))).alias(f"lines_{s}")
        for s in ("ledger", "payloads", "uploads")])
    return summary.join(counts, "COMPANY").select(*sm.SUMMARY_COLUMNS, "lines_ledger", "lines_payloads",
                                                  "lines_uploads")


_SUMS = "CAST(coalesce(sum({c}::VARCHAR::DECIMAL(38,18)), 0) AS DOUBLE)"

UNMATCHED_PRODUCTS_SQL = WITH_SALES + f"""
SELECT ITNAME, count(*) AS lines, {_SUMS.format(c='QTY')} AS Total_Quantity,
       {_SUMS.format(c='TAXBLEAMT')} AS Total_Revenue, count(DISTINCT batch_id) AS batches
FROM sales WHERE COMPANY = 'Other' GROUP BY ITNAME
"""

DUPLICATE_LINES_SQL = r"""
SELECT batch_id, min(line_id) AS first_line_id, count(*) AS copies
FROM ledger_lines GROUP BY batch_id, hsncode, itname, qty, taxbleamt, gst HAVING count(*) >= 2
"""

PRODUCT_SALES_SUMMARY_SQL = WITH_SALES + f"""
SELECT ITNAME, max(COMPANY) AS COMPANY, count(*) AS lines, {_SUMS.format(c='QTY')} AS Total_Quantity,
       {_SUMS.format(c='TAXBLEAMT')} AS Total_Revenue, {_SUMS.format(c='GST_AMOUNT')} AS Total_GST
FROM sales GROUP BY ITNAME
"""

GST_RATE_BREAKDOWN_SQL = WITH_SALES + f"""
SELECT COMPANY, GST AS gst, count(*) AS lines, {_SUMS.format(c='TAXBLEAMT')} AS taxable,
       {_SUMS.format(c='GST_AMOUNT')} AS tax
FROM sales GROUP BY COMPANY, GST
"""

HSN_SUMMARY_SQL = WITH_SALES + f"""
SELECT nullif(regexp_replace(HSNCODE, '[\\s\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+', '', 'g'), '') AS hsn,
       count(*) AS lines, {_SUMS.format(c='QTY')} AS Total_Quantity,
       {_SUMS.format(c='TAXBLEAMT')} AS Total_Revenue, {_SUMS.format(c='GST_AMOUNT')} AS Total_GST
FROM sales GROUP BY 1
"""

RETURNS_SUMMARY_SQL = WITH_SALES + f"""
SELECT COMPANY, count(*) AS return_lines, {_SUMS.format(c='QTY')} AS return_qty,
       {_SUMS.format(c='TAXBLEAMT')} AS return_amount
FROM sales WHERE QTY < 0 GROUP BY COMPANY
"""

LATE_BATCHES_SQL = r"""
SELECT batch_id, file_name, business_date, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(CAST(business_date AS TIMESTAMP))) / 3600000000) AS BIGINT)
         AS delay_hours
FROM ledger_batches
WHERE business_date IS NOT NULL
  AND floor((epoch_us(received_at) - epoch_us(CAST(business_date AS TIMESTAMP))) / 3600000000) > 48
"""

STORE_COMPANY_SUMMARY_SQL = WITH_SALES + f"""
SELECT b.store_code, s.COMPANY, count(*) AS lines, {_SUMS.format(c='s.QTY')} AS Total_Quantity,
       {_SUMS.format(c='s.TAXBLEAMT')} AS Total_Revenue, {_SUMS.format(c='s.TOTAL_WITH_GST')} AS Total_With_GST
FROM sales s LEFT JOIN ledger_batches b USING (batch_id) GROUP BY b.store_code, s.COMPANY
"""

MONTHLY_COMPANY_REVENUE_SQL = WITH_SALES + f"""
SELECT CAST(date_trunc('month', b.business_date) AS DATE) AS month, s.COMPANY, count(*) AS lines,
       {_SUMS.format(c='s.QTY')} AS Total_Quantity, {_SUMS.format(c='s.TAXBLEAMT')} AS Total_Revenue,
       {_SUMS.format(c='s.GST_AMOUNT')} AS Total_GST
FROM sales s LEFT JOIN ledger_batches b USING (batch_id) GROUP BY 1, 2
"""

CATALOG_COLLISIONS_SQL = WITH_CATALOG + r"""
SELECT l.PRODUCT, list_sort(list_distinct(list(l.COMPANY))) AS companies, k.COMPANY AS winner
FROM catalog_latest l JOIN catalog_lookup k USING (PRODUCT)
GROUP BY l.PRODUCT, k.COMPANY HAVING count(DISTINCT l.COMPANY) >= 2
"""

NEAR_MISS_NAMES_SQL = WITH_SALES + r""",
keyed AS (
  SELECT lower(regexp_replace(regexp_replace(PRODUCT, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'),
                              '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS k,
         min(PRODUCT) AS suggested_product, arg_min(COMPANY, PRODUCT) AS suggested_company
  FROM catalog_lookup GROUP BY 1),
names AS (
  SELECT ITNAME, count(*) AS lines,
         lower(regexp_replace(regexp_replace(ITNAME, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'),
                              '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS k
  FROM sales WHERE COMPANY = 'Other' AND ITNAME IS NOT NULL GROUP BY ITNAME)
SELECT ITNAME, suggested_product, suggested_company, lines FROM names JOIN keyed USING (k)
"""

PRICE_OUTLIERS_SQL = r"""
WITH p AS (
  SELECT line_id, itname AS ITNAME, CASE WHEN qty = 0 THEN NULL ELSE taxbleamt / qty END AS PRICE_PER_UNIT
  FROM ledger_lines WHERE itname IS NOT NULL),
m AS (
  SELECT ITNAME, median(PRICE_PER_UNIT) AS median_price FROM p WHERE PRICE_PER_UNIT > 0
  GROUP BY ITNAME HAVING count(*) >= 5)
SELECT line_id, ITNAME, PRICE_PER_UNIT, median_price, PRICE_PER_UNIT / median_price AS ratio
FROM p JOIN m USING (ITNAME)
WHERE PRICE_PER_UNIT > 0 AND (PRICE_PER_UNIT > 3 * median_price OR PRICE_PER_UNIT < median_price / 3)
"""


def gst_rate_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing tax rates from the usual rate of the product, else of the
    tariff code, learned from the lines that have one."""
    from ..operators.learning import predict_rates, train_rate_model
    from pyspark.sql import functions as F
    lines = ledger_sales(read_table(spark, folder, "ledger_lines"))
    model = train_rate_model(lines)
    return predict_rates(model, lines.where(F.col("GST").isNull()))


def company_classifier_unmatched(spark: SparkSession, folder: str, default: str = "Other") -> DataFrame:
    """Predict the company of sales names the catalog does not know, from the
    names it does know."""
    from ..operators.learning import predict_companies, train_company_model
    from ..operators.lookup import assign_company
    from pyspark.sql import functions as F
    sales = ledger_sales(read_table(spark, folder, "ledger_lines")).select("line_id", "ITNAME")
    lines = assign_company(sales, lookup_table(spark, folder)).where(F.col("ITNAME").isNotNull())
    model = train_company_model(lines.where(F.col("COMPANY") != default))
    return predict_companies(model, lines.where(F.col("COMPANY") == default))

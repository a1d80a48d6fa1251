"""Joint sales, physical volumes, tax-rate checks and missing days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import assortment as at
from ..operators.lookup import assign_company
from ..sources.tables import ledger_sales, read_table
from .catalog_sql import WITH_SALES
from .ledger import lookup_table


def products_sold_together(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Pairs of products that shops often sell in one batch, to plan stock and offers."""
    return at.products_sold_together(ledger_sales(read_table(spark, folder, "ledger_lines")), min_support)


def pack_volume_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Kilograms and litres sold per company."""
    sales = ledger_sales(read_table(spark, folder, "ledger_lines")).select("line_id", "ITNAME", "QTY")
    return at.pack_volume_by_company(assign_company(sales, lookup_table(spark, folder)))


def gst_rate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose tax rate is not their product's usual one."""
    return at.gst_rate_audit(ledger_sales(read_table(spark, folder, "ledger_lines")))


def store_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days for which a shop sent nothing, so that reports over them are incomplete."""
    return at.store_reporting_gaps(read_table(spark, folder, "ledger_batches"))


PRODUCTS_SOLD_TOGETHER_SQL = r"""
WITH held AS (SELECT DISTINCT batch_id, itname FROM ledger_lines WHERE itname IS NOT NULL),
n AS (SELECT count(DISTINCT batch_id) AS n FROM ledger_lines),
c AS (SELECT itname, count(*) AS c FROM held GROUP BY itname),
p AS (SELECT a.itname AS product_a, b.itname AS product_b, count(*) AS batches
      FROM held a JOIN held b ON a.batch_id = b.batch_id AND a.itname < b.itname GROUP BY ALL)
SELECT product_a, product_b, batches, batches / n AS support, batches * n / (ca.c * cb.c) AS lift
FROM p, n JOIN c ca ON ca.itname = product_a JOIN c cb ON cb.itname = product_b
WHERE batches / n >= 0.01
"""

PACK_VOLUME_BY_COMPANY_SQL = WITH_SALES + r""",
named AS (SELECT COMPANY, QTY, lower(regexp_replace(ITNAME, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '')) AS name FROM sales),
sized AS (
  SELECT COMPANY, QTY,
         nullif(regexp_extract(name, '[0-9][\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]*(kg|gms|gm|gr|g|ltr|lt|ml)$', 1), '') AS unit,
         nullif(regexp_extract(name, '([0-9]+(\.[0-9]+)?)[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]*[a-z]+$', 1), '') AS number
  FROM named)
SELECT COMPANY,
       coalesce(sum(QTY * number::DOUBLE / if(unit = 'kg', 1, 1000)) FILTER (unit IN ('kg', 'g', 'gr', 'gm', 'gms')), 0)
         AS kilograms,
       coalesce(sum(QTY * number::DOUBLE / if(unit = 'ml', 1000, 1)) FILTER (unit IN ('lt', 'ltr', 'ml')), 0) AS litres,
       count(*) FILTER (unit IS NULL) AS unsized_lines
FROM sized GROUP BY COMPANY
"""

GST_RATE_AUDIT_SQL = r"""
WITH rates AS (
  SELECT itname, gst, count(*) AS lines, sum(count(*)) OVER (PARTITION BY itname) AS all_lines
  FROM ledger_lines WHERE itname IS NOT NULL AND gst IS NOT NULL GROUP BY itname, gst)
SELECT l.line_id, l.itname AS ITNAME, l.gst AS GST, r.gst AS usual_gst,
       l.taxbleamt * (l.gst - r.gst) / 100 AS tax_difference
FROM ledger_lines l JOIN rates r ON l.itname = r.itname AND r.lines > r.all_lines / 2 AND l.gst <> r.gst
"""

STORE_REPORTING_GAPS_SQL = r"""
WITH span AS (SELECT min(business_date) AS a, max(business_date) AS b FROM ledger_batches),
days AS (SELECT unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day FROM span),
stores AS (SELECT DISTINCT store_code FROM ledger_batches WHERE store_code IS NOT NULL AND business_date IS NOT NULL),
missing AS (
  SELECT store_code, day, day - CAST(row_number() OVER (PARTITION BY store_code ORDER BY day) AS INTEGER) AS run
  FROM stores, days ANTI JOIN ledger_batches b ON b.store_code = stores.store_code AND b.business_date = day)
SELECT store_code, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days FROM missing GROUP BY store_code, run
"""

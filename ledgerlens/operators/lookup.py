"""Product-to-company lookup and company assignment of sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import MAX_BROADCAST_ROWS, join_dimension

DEFAULT_COMPANY = "Other"


def product_lookup(catalog: DataFrame) -> DataFrame:
    """One row per distinct PRODUCT of the current catalog: ``PRODUCT, COMPANY,
    SOURCE_FILE``.

    A product listed by several companies goes to the greatest SOURCE_FILE
    (binary string order), so every sale is counted once.
    """
    best = catalog.groupBy("PRODUCT").agg(F.max(F.struct("SOURCE_FILE", "COMPANY")).alias("_w"))
    return best.select("PRODUCT", F.col("_w.COMPANY").alias("COMPANY"),
                       F.col("_w.SOURCE_FILE").alias("SOURCE_FILE"))


def assign_company(sales: DataFrame, lookup: DataFrame, default: str = DEFAULT_COMPANY,
                   name_col: str = "ITNAME",
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``COMPANY`` by exact match of the sales name to the lookup.

    Case and every whitespace character matter; the sales side is not
    trimmed.  Null and unmatched names get ``default``.  The row count is
    unchanged because the lookup is unique on PRODUCT.
    """
    dim = lookup.select(F.col("PRODUCT").alias(name_col), F.col("COMPANY").alias("_company"))
    joined = join_dimension(sales, dim, [name_col], "left",
                            max_broadcast_rows=max_broadcast_rows)
    return joined.withColumn("COMPANY", F.coalesce(F.col("_company"), F.lit(default))).drop("_company")

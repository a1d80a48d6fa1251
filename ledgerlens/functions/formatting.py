"""Report formatting: money, quantities and percentages as text.

``format_number`` rounds the exact binary value half to even and groups
thousands with commas, which is how the report prints amounts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_PREFIX = "Rs."


def format_money(col: Column, places: int = 2, prefix: str = CURRENCY_PREFIX) -> Column:
    """'Rs.1,234.50'; negatives read 'Rs.-5.00'; NULL stays NULL."""
    return F.concat(F.lit(prefix), F.format_number(col, places))


def truncate_quantity(col: Column) -> Column:
    """Quantity truncated toward zero as a whole number."""
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.when(col < 0, F.ceil(col)).otherwise(F.floor(col))).cast("bigint")


def format_grouped(col: Column) -> Column:
    """Whole number with thousands grouped by commas."""
    return F.format_number(col, 0)


def format_plain(col: Column) -> Column:
    """Whole number as plain digits."""
    return col.cast("bigint").cast("string")


def format_percent(col: Column) -> Column:
    """Two places, no grouping, then '%'."""
    return F.concat(F.replace(F.format_number(col, 2), F.lit(","), F.lit("")), F.lit("%"))

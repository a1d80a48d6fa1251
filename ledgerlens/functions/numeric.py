"""Null-safe arithmetic for sales measures.

Spark runs with ANSI semantics, where ``/`` raises on a zero divisor, so every
division goes through ``try_divide``.  Non-finite inputs (NaN, infinity) are
treated as missing, and results that leave the finite range become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Values below the limit are added up exactly: the type holds every digit of a
# double and has room for a hundred million values next to the limit.
EXACT = "decimal(38,18)"
EXACT_LIMIT = 1e12
MAX_LONG = 2**63 - 1


def finite(col: Column) -> Column:
    """The value, or NULL when it is NaN or infinite."""
    # NaN compares as greater than infinity. Measures nest this, and each use of the
    # value doubles the code that a task compiles, so it stands here twice, no more.
    c = col.cast("double")
    return F.when(F.abs(c) < float("inf"), c)


def safe_divide(num: Column, den: Column) -> Column:
    return finite(F.try_divide(num, den))


def price_per_unit(amount: Column, qty: Column) -> Column:
    """Amount over quantity; NULL for a zero or missing quantity."""
    return safe_divide(finite(amount), finite(qty))


def tax_amount(amount: Column, rate: Column) -> Column:
    """Amount times rate over 100, multiplying first; the rate is a percent."""
    return finite(finite(amount) * finite(rate) / F.lit(100.0))


def total_with_tax(amount: Column, rate: Column) -> Column:
    """Amount plus tax; NULL when the rate is missing."""
    return finite(finite(amount) + tax_amount(amount, rate))


def exact_sum(col: Column, over: WindowSpec | None = None) -> Column:
    """Sum of the finite values as a struct; 0 when there are none.

    Values below ``EXACT_LIMIT`` add up in a decimal type, so their sum does not
    depend on row order; larger ones, for which that type has no room, add up
    as doubles in the second field.  Read it with ``sum_value``,
    ``sum_rounded``, ``sum_truncated`` or ``mean_rounded``.
    """
    value = col.cast("double")
    size = F.abs(value)
    return _sum_parts(F.when(size < EXACT_LIMIT, value).cast(EXACT),
                      F.when((size >= EXACT_LIMIT) & (size < float("inf")), value), over)


def merged_sum(total: Column, over: WindowSpec | None = None) -> Column:
    """Sum of sums made by ``exact_sum``."""
    return _sum_parts(total["exact"], total["large"], over)


def _sum_parts(small: Column, large: Column, over: WindowSpec | None) -> Column:
    sums = [F.sum(small), F.sum(large)]
    if over is not None:
        sums = [s.over(over) for s in sums]
    return F.struct(F.coalesce(sums[0], F.lit(0)).cast(EXACT).alias("exact"),
                    F.coalesce(sums[1], F.lit(0.0)).alias("large"))


def sum_value(total: Column) -> Column:
    """The sum as a double."""
    return total["exact"].cast("double") + total["large"]


def sum_rounded(total: Column) -> Column:
    """The sum rounded half to even to two places."""
    return F.when(total["large"] == 0, F.bround(total["exact"], 2).cast("double")).otherwise(
        F.bround(sum_value(total), 2))


def sum_truncated(total: Column) -> Column:
    """The sum truncated toward zero as a bigint; a sum outside the range of
    bigint gives its nearest end."""
    value = sum_value(total)
    return (F.when(value >= float(MAX_LONG), F.lit(MAX_LONG))
            .when(value <= -float(MAX_LONG), F.lit(-MAX_LONG - 1))
            .when(total["large"] == 0, total["exact"].cast("bigint"))
            .otherwise(value.cast("bigint")))


def mean_rounded(total: Column, count: Column) -> Column:
    """Mean of ``count`` summed values, rounded half to even to two places;
    NULL when there are none."""
    exact = F.try_divide(total["exact"], count.cast("decimal(20,0)"))
    return F.when(total["large"] == 0, F.bround(exact, 2).cast("double")).otherwise(
        F.bround(F.try_divide(sum_value(total), count), 2))

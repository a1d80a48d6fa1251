"""Per-line measures: unit price, tax, gross, min-max scaling and score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import finite, price_per_unit, safe_divide, tax_amount, total_with_tax

SCORE_WEIGHTS = (0.6, 0.4)


def with_line_amounts(lines: DataFrame) -> DataFrame:
    """Add ``PRICE_PER_UNIT``, ``GST_AMOUNT`` and ``TOTAL_WITH_GST``.

    A zero or missing quantity gives no unit price; a missing rate gives no
    tax and no gross, even when the amount is known.
    """
    return lines.withColumns({
        "PRICE_PER_UNIT": price_per_unit(F.col("TAXBLEAMT"), F.col("QTY")),
        "GST_AMOUNT": tax_amount(F.col("TAXBLEAMT"), F.col("GST")),
        "TOTAL_WITH_GST": total_with_tax(F.col("TAXBLEAMT"), F.col("GST")),
    })


def _attach_group_stats(lines: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach one row of statistics per group.

    For the whole ledger the statistics are scalar subqueries, computed once;
    per group they are a join on the group key (one row per group, planned
    by adaptive execution as a broadcast when small).
    """
    by = list(by)
    if by:
        return lines.join(stats, by, "left")
    return lines.withColumns({c: stats.select(c).scalar() for c in stats.columns})


def minmax_normalize(lines: DataFrame, columns: dict[str, str], by: Sequence[str] = (),
                     source: DataFrame | None = None) -> DataFrame:
    """Scale each source column to [0, 1] by the group's minimum and maximum.

    ``columns`` maps a source column to its output column.  Minimum and
    maximum are taken over non-null, finite values; a zero range or a null
    value gives NULL.  They are read from ``source``, the same lines before
    costly steps, where that is given.
    """
    aggs = []
    for i, src in enumerate(columns):
        aggs += [F.min(finite(F.col(src))).alias(f"_mn{i}"), F.max(finite(F.col(src))).alias(f"_mx{i}")]
    stats = (lines if source is None else source).groupBy(*by).agg(*aggs)
    out = _attach_group_stats(lines, stats, by)
    out = out.withColumns({
        dst: safe_divide(finite(F.col(src)) - F.col(f"_mn{i}"), F.col(f"_mx{i}") - F.col(f"_mn{i}"))
        for i, (src, dst) in enumerate(columns.items())})
    return out.drop(*[c for i in range(len(columns)) for c in (f"_mn{i}", f"_mx{i}")])


def performance_score(lines: DataFrame, by: Sequence[str] = (),
                      weights: tuple[float, float] = SCORE_WEIGHTS,
                      out: str = "PERFORMANCE_SCORE", source: DataFrame | None = None) -> DataFrame:
    """0..100 score from min-max scaled amount and quantity.

    ``(REVENUE_NORM * w_amount + QTY_NORM * w_qty) * 100``; NULL when either
    scaled value is NULL.
    """
    scaled = minmax_normalize(lines, {"TAXBLEAMT": "_rn", "QTY": "_qn"}, by, source)
    score = (F.col("_rn") * F.lit(weights[0]) + F.col("_qn") * F.lit(weights[1])) * F.lit(100.0)
    return scaled.withColumn(out, score).drop("_rn", "_qn")

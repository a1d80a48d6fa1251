"""Cheap estimates with stated error bounds, built on Spark's sketches.

Spark's ``percentile_approx`` keeps a quantile sketch per group and
``approx_count_distinct`` a HyperLogLog++ sketch; both are merged from
partial aggregates, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import finite
from .ranking import with_bucket

GRID = 1000          # cut points of the percentile estimate
SKETCH_ACCURACY = 100_000


def approx_percentile_rank(lines: DataFrame, value_col: str, out: str) -> DataFrame:
    """Estimated percentile rank (ties averaged), without a shuffle of lines.

    One sketch pass gives GRID + 1 cut points at evenly spaced ranks.  For a
    value, the share of cut points below it estimates L / N and the share at
    or below it (L + E) / N, each within 1 / GRID plus the sketch error, so
    the estimate ``100 * (L + (E + 1) / 2) / N`` is within about 0.1
    percentage points.  The estimate is monotone in the value and equal for
    equal values.
    """
    v = finite(F.col(value_col)) + F.lit(0.0)
    probs = [i / GRID for i in range(GRID + 1)]
    stats = lines.select(v.alias("_v")).agg(
        F.percentile_approx("_v", probs, SKETCH_ACCURACY).alias("_q"), F.count("_v").alias("_n")).first()
    cuts, n = stats["_q"], stats["_n"]
    keyed = lines.withColumn("_v", v)
    if not cuts or not n:
        return keyed.withColumn(out, F.lit(None).cast("double")).drop("_v")
    distinct = sorted(set(float(c) for c in cuts))
    below = [sum(1 for c in cuts if c < d) for d in distinct]
    at_or_below = [sum(1 for c in cuts if c <= d) for d in distinct]
    k = float(len(cuts))
    keyed = with_bucket(keyed, "_v", "_b", distinct[1:]) if len(distinct) > 1 else keyed.withColumn("_b", F.lit(0))
    arr_u = F.array(*[F.lit(x) for x in distinct])
    arr_lt = F.array(*[F.lit(x) for x in below])
    arr_le = F.array(*[F.lit(x) for x in at_or_below])
    idx = F.col("_b") + 1
    lo = (F.when(F.col("_v") < F.element_at(arr_u, 1), F.lit(0))
          .when(F.col("_v") == F.element_at(arr_u, idx), F.element_at(arr_lt, idx))
          .otherwise(F.element_at(arr_le, idx)))
    hi = (F.when(F.col("_v") < F.element_at(arr_u, 1), F.lit(0))
          .otherwise(F.element_at(arr_le, idx)))
    l_est = lo / F.lit(k) * F.lit(float(n))
    e_est = (hi - lo) / F.lit(k) * F.lit(float(n))
    pct = F.lit(100.0) * (l_est + (e_est + F.lit(1.0)) / F.lit(2.0)) / F.lit(float(n))
    pct = F.least(F.greatest(pct, F.lit(0.0)), F.lit(100.0))
    return keyed.withColumn(out, F.when(F.col("_v").isNotNull(), pct)).drop("_v", "_b")


def approx_distinct_products(lines: DataFrame, exact_below: int = 1000, rsd: float = 0.01) -> DataFrame:
    """Distinct product names per company: a HyperLogLog++ estimate, made
    exact for companies whose estimate is below ``exact_below``."""
    named = lines.where(F.col("ITNAME").isNotNull())
    est = named.groupBy("COMPANY").agg(F.approx_count_distinct("ITNAME", rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select("COMPANY")
    exact = (named.join(F.broadcast(small), "COMPANY", "left_semi")
             .select("COMPANY", "ITNAME").distinct().groupBy("COMPANY").agg(F.count(F.lit(1)).alias("_exact")))
    companies = lines.select("COMPANY").distinct()
    out = companies.join(est, "COMPANY", "left").join(exact, "COMPANY", "left")
    return out.select("COMPANY", F.coalesce("_exact", "_est", F.lit(0)).cast("double").alias("approx_products"))


def approx_quantiles(lines: DataFrame, value_col: str, probs: dict[str, float],
                     by: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per group, values at the given quantiles (each an actual value,
    within rank error ``n / accuracy``)."""
    vals = lines.where(finite(F.col(value_col)).isNotNull())
    q = F.percentile_approx(finite(F.col(value_col)), list(probs.values()), accuracy)
    out = vals.groupBy(*by).agg(q.alias("_q"))
    return out.select(*by, *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def heavy_names(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Names on at least ``share`` of all lines, with their line counts.

    Counts come from a partial (map-side) aggregation, so they are exact
    and the answer trivially meets any stated error bound."""
    n = lines.select(F.count(F.lit(1)).alias("n"))
    counts = lines.where(F.col("ITNAME").isNotNull()).groupBy("ITNAME").agg(F.count(F.lit(1)).alias("_c"))
    return counts.where(F.col("_c") >= F.lit(share) * n.scalar()).select(
        "ITNAME", F.col("_c").cast("double").alias("est_lines"))

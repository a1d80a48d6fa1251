"""Exact percentile ranks and top-k selections without a global sort.

Percentile rank, ties averaged: ``100 * (L + (E + 1) / 2) / N`` where ``N``
counts the group's non-null values, ``L`` the smaller ones and ``E`` the
equal ones (the line itself included).

A window over all lines ordered by value would move every line to one task,
and one hot value would overload whichever task holds it.  Instead:

1. lines are pre-aggregated to one row per ``(group, value)`` with its count,
   so a hot value becomes a single row; these counts are written once;
2. distinct values are cut into buckets of about equal size at approximate
   quantiles (the cut points only balance the work; any monotone bucketing
   gives the same answer), as many as their number asks for;
3. a running count inside each ``(group, bucket)`` plus the count of all
   earlier buckets (a tiny table) gives ``L`` for every value;
4. the ranks are joined back to the lines on ``(group, value)``.

Where the lines form groups, only groups too large for one task need this; the
others are ranked by windows inside the group, which move each line once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.ml.feature import Bucketizer
from pyspark.sql import functions as F

from ..functions.numeric import finite
from .stages import staged

VALUES_PER_BUCKET = 1 << 16
# Groups of more lines than this are spread over tasks by value.
LINES_PER_GROUP = 1 << 18


def _clean_value(col: Column) -> Column:
    # Finite values only; adding 0.0 folds -0.0 into 0.0.
    return finite(col) + F.lit(0.0)


def with_bucket(df: DataFrame, value_col: str, out: str, cuts: list[float]) -> DataFrame:
    """Add the index of the bucket holding ``value_col`` for sorted cut
    points: a monotone step function found by binary search in the JVM."""
    if not cuts:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf")] + cuts + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=value_col, outputCol=out, handleInvalid="keep")
    return bucketizer.transform(df).withColumn(out, F.col(out).cast("int"))


def value_cut_points(df: DataFrame, value: Column, buckets: int) -> list[float]:
    """Approximate quantile cut points of a column (one pass, small result)."""
    if buckets < 2:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    vals = df.select(_clean_value(value).alias("_v")).where(F.col("_v").isNotNull())
    cuts = vals.approxQuantile("_v", probs, 0.5 / buckets)
    return sorted(set(float(c) for c in cuts))


def value_ranks(df: DataFrame, value: Column, by: Sequence[str] = (),
                buckets: int | None = None) -> DataFrame:
    """One row per (group, value): ``*by, _v, _c, _below, _n``.

    ``_c`` lines hold the value, ``_below`` lines of the group hold a smaller
    one and ``_n`` lines of the group hold any non-null value.  The number of
    buckets follows the number of rows unless it is given.
    """
    by = list(by)
    counts = staged(df.select(*by, _clean_value(value).alias("_v"))
                    .where(F.col("_v").isNotNull())
                    .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c")), "value_counts")
    buckets = buckets or math.ceil(counts.count() / VALUES_PER_BUCKET)
    counts = with_bucket(counts, "_v", "_b", value_cut_points(counts, F.col("_v"), buckets))
    running = Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("_c").over(running))
    per_bucket = counts.groupBy(*by, "_b").agg(F.sum("_c").alias("_bt"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = per_bucket.select(
        *by, "_b",
        F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"),
        F.sum("_bt").over(whole).alias("_n"))
    ranked = counts.join(offsets, by + ["_b"])
    return ranked.select(*by, "_v", "_c",
                         (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_below"), "_n")


def _percentile(below: Column, equal: Column, count: Column) -> Column:
    return (below + (equal + F.lit(1)) / F.lit(2.0)) / count * F.lit(100.0)


def percentile_rank(df: DataFrame, value_col: str, out: str, by: Sequence[str] = (),
                    buckets: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the exact percentile rank of ``value_col`` in its group,
    ties averaged; NULL for a null value.

    ``source`` may give the same lines as they were before costly steps; the
    ranks are then counted from it instead of repeating those steps."""
    by = list(by)
    ranks = value_ranks(df if source is None else source, F.col(value_col), by, buckets)
    ranks = ranks.select(*by, "_v", _percentile(F.col("_below"), F.col("_c"), F.col("_n")).alias(out))
    keyed = df.withColumn("_v", _clean_value(F.col(value_col)))
    # Many lines to one value row: adaptive execution broadcasts a small rank
    # table and splits partitions of a hot value when it shuffles.
    return keyed.join(ranks, by + ["_v"], "left").drop("_v")


def _ranked_inside_groups(df: DataFrame, columns: dict[str, str], by: list[str]) -> DataFrame:
    """Percentile ranks by windows: one shuffle by group serves all columns."""
    known = F.lit(True)
    for key in by:
        known = known & F.col(key).isNotNull()
    for value_col, out in columns.items():
        df = df.withColumn("_v", _clean_value(F.col(value_col)))
        upto = F.count("_v").over(Window.partitionBy(*by).orderBy("_v"))
        equal = F.count("_v").over(Window.partitionBy(*by, "_v"))
        rank = _percentile(upto - equal, equal, F.count("_v").over(Window.partitionBy(*by)))
        df = df.withColumn(out, F.when(known & F.col("_v").isNotNull(), rank)).drop("_v")
    return df


def percentile_ranks(df: DataFrame, columns: dict[str, str], by: Sequence[str] = (),
                     source: DataFrame | None = None, lines_per_group: int = LINES_PER_GROUP) -> DataFrame:
    """Add the exact percentile rank of several columns, named by ``columns``
    (value column to output), as ``percentile_rank`` defines it."""
    by = list(by)
    source = df if source is None else source

    def spread(lines: DataFrame, plain: DataFrame) -> DataFrame:
        for value_col, out in columns.items():
            lines = percentile_rank(lines, value_col, out, by, source=plain)
        return lines

    if not by:
        return spread(df, source)
    large = staged(source.groupBy(*by).agg(F.count(F.lit(1)).alias("_lines"))
                   .where(F.col("_lines") > lines_per_group).select(*by), "large_groups")
    if large.isEmpty():
        return _ranked_inside_groups(df, columns, by)
    large = F.broadcast(large)
    return _ranked_inside_groups(df.join(large, by, "left_anti"), columns, by).unionByName(
        spread(df.join(large, by, "left_semi"), source.join(large, by, "left_semi")))


def exact_quantile_values(df: DataFrame, value: Column, positions: dict[str, Column],
                          by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Values at given 1-based ascending positions of each group.

    ``positions`` maps an output name to a position expression over ``_n``
    (the group's count).  Returns ``*by, name -> value`` for each position.
    """
    by = list(by)
    ranks = value_ranks(df, value, by, buckets)
    picks = []
    for name, pos in positions.items():
        hit = (F.col("_below") < pos) & (pos <= F.col("_below") + F.col("_c"))
        picks.append(F.max(F.when(hit, F.col("_v"))).alias(name))
    return ranks.groupBy(*by).agg(*picks, F.max("_n").alias("_n"))


def order_columns(order: Sequence[tuple[str, bool]]) -> list[Column]:
    """Sort expressions from ``(column, descending)`` pairs; NULLs sort
    after every value in both directions."""
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order]


def top_k(df: DataFrame, order: Sequence[tuple[str, bool]], k: int, by: Sequence[str] = (),
          position: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered 1..k.

    Without groups this is a take-ordered (each partition keeps its own k
    best, then they are merged); with groups the window limit is applied
    before the shuffle, so a hot group sends at most k rows per partition.
    """
    by = list(by)
    cols = order_columns(order)
    if not by:
        best = df.orderBy(*cols).limit(k)
        return best.withColumn(position, F.row_number().over(Window.orderBy(*cols)))
    w = Window.partitionBy(*by).orderBy(*cols)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)

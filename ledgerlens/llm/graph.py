"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import staged


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``id, component``.

    ``links`` has the columns ``a`` and ``b``; repeats and self-links do no
    harm, nulls are ignored.  Ids that are their own component or occur in no
    link may be missing.  Each round hangs the larger neighbours of an id, then
    its smaller ones, on the smallest; the number of rounds grows with the
    logarithm of the largest component.  Every round is written to shared
    storage and no id's links need to meet in one task: the smallest neighbour
    comes from a partial aggregation, and the join to it can be split.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    edges, before = staged(ordered.distinct(), "links"), None
    while True:
        now = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if now == before or not now.n:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = staged(small.select("e.a", "e.b").where("a <> b").distinct(), "links")

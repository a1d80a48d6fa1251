"""Mix sources to target weights along a training run.

Every source has a weight schedule over training time 0..1.  A source's share
of the run is the integral of its schedule; its documents are laid end to end
in a fixed pseudo-random order, repeated as often as the share asks for, and
the word at which a document starts is turned into a training position by
inverting the source's cumulative demand.  A range sort by position gives the
training order.

Sizes are counts of words (runs of characters other than ASCII white space); a
null text has none.  A null source is a source of its own, ordered last.
Documents are taken whole, so a source misses its target by at most half of one
document.  Documents without words take no part.  An empty table gives an empty
mix.  Repeated rows are separate documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read, staged

#: Characters that make up a word: all but space and the controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

#: Relative weight of a source at evenly spaced times of the run: sources take
#: turns in starting strong and ending strong; the integral of each is 1.
RISING, FALLING = (0.5, 1.0, 1.5), (1.5, 1.0, 0.5)


def source_targets(sized: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """Words that each source gives: ``source, source_size, target``.

    The sources, by code point with null last, weigh ``weights`` in turn and
    share the total size.  No target exceeds ``cap`` times its source; what a
    capped source can't give goes to the others by weight, until none is above.
    With ``level`` the common words per weight, a source gets
    ``min(cap * size, level * weight)``; the sources are capped in the order of
    ``cap * size / weight``, so running sums find the level in one pass.  Both
    windows run over the table of sources, one row each.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("turn", turn).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int")))
    most = F.lit(float(cap)) * F.col("source_size")
    by_need = Window.orderBy(most / F.col("weight"), "turn")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    sources = (sources
               .withColumn("left", F.sum("source_size").over(everyone) - F.coalesce(F.sum(most).over(before), F.lit(0.0)))
               .withColumn("weight_left", F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)))
               .withColumn("level", F.col("left") / F.col("weight_left"))
               # The first source that the level does not exceed sets it for all after.
               .withColumn("open_level", F.min(F.when(F.col("level") * F.col("weight") <= most, F.struct(most / F.col("weight"), "turn", "level"))).over(everyone)["level"]))
    level = F.coalesce("open_level", F.lit(float("inf")))
    return sources.select("source", "source_size", "turn",
                          F.when(F.col("source_size") == 0, 0.0).otherwise(F.least(most, level * F.col("weight"))).alias("target"))


def placed(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Give every document its first word's place within its source.

    The order within a source is a hash of the id.  Running sums go through
    slices of that order: sums per slice, a running sum over the slices, then
    one within each slice, so no task needs to hold a whole source.
    """
    rows = sized.count()
    slices = max(1, rows // 20_000)
    order = F.xxhash64("doc_id", "size", F.lit(seed))
    docs = sized.withColumn("order", order).withColumn("slice", F.pmod(F.shiftright("order", 20), F.lit(slices)))
    starts = docs.groupBy("source", "slice").agg(F.sum("size").alias("in_slice"))
    along = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("source", "slice", F.coalesce(F.sum("in_slice").over(along), F.lit(0)).alias("slice_start"))
    within = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.slice") == F.col("s.slice"))
    docs = docs.alias("d").join(starts.alias("s"), same).select(
        "d.row", "d.doc_id", "d.source", "d.size", (F.col("slice_start") + F.col("inside")).alias("start"))
    return docs.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.*", "t.source_size", "t.target", "t.turn")


def position(words: F.Column, target: F.Column, schedule: F.Column) -> F.Column:
    """Training time (0..1) at which a source has given ``words`` of ``target``.

    ``schedule`` holds the weights at evenly spaced times, linear in between.
    The cumulative demand up to each time is the trapezoid sum; inside the
    phase that holds the demand a quadratic is solved for the time.
    """
    phases = F.size(schedule) - 1
    area = lambda k: (F.element_at(schedule, k) + F.element_at(schedule, k + 1)) / 2
    total = F.aggregate(F.sequence(F.lit(1), phases), F.lit(0.0), lambda a, k: a + area(k))
    need = words / target * total
    state = F.struct(need.alias("need"), F.lit(0.0).alias("time"), F.lit(False).alias("found"))

    def step(s, k):
        a, b, rest = F.element_at(schedule, k), F.element_at(schedule, k + 1), s["need"]
        # rest = a t + (b - a) t^2 / 2, written so that a = b divides by no zero
        root = F.sqrt(F.greatest(a * a + 2 * (b - a) * rest, F.lit(0.0)))
        inside = F.when(a + root > 0, 2 * rest / (a + root)).otherwise(0.0)
        here = rest <= area(k)
        return F.when(s["found"], s).otherwise(F.struct(
            (rest - area(k)).alias("need"), F.when(here, k - 1 + inside).otherwise(k.cast("double")).alias("time"),
            here.alias("found")))

    return F.aggregate(F.sequence(F.lit(1), phases), state, step)["time"] / phases


def in_order(taken: DataFrame) -> DataFrame:
    """Sort the passes by training position and number them from 0: ``place``.

    Each part of the range sort is numbered on its own and begins where the
    parts before it end; the window runs over one row per part.
    """
    key = ["position", "doc_id", "row", "pass"]
    number = F.monotonically_increasing_id()  # part number, then 33 bits for the row within the part
    ranged = staged(taken.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("number", number), "training-order")
    part = F.shiftright("number", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    place = F.col("first") + F.col("number").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.withColumn("part", part).join(F.broadcast(parts), "part").select(*taken.columns, place.alias("place"))


def curriculum(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), cap: int = 3, seed: int = 17,
               schedules: Sequence[Sequence[float]] = (RISING, FALLING)) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs``: a table of all documents and one of the passes taken.

    The first has ``row`` (the caller's row number), ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target`` and ``passes``; the second repeats a
    document for each pass, with its training ``position`` and its ``place`` in
    the training order.  A pass is taken when the middle of the document lies
    before the source's target.
    """
    sized = staged(docs.select("row", "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = staged(source_targets(sized, weights, cap), "targets")
    middle = F.col("start") + F.col("size") / 2
    passes = F.when((F.col("size") > 0) & (F.col("target") > middle),
                    F.ceil((F.col("target") - middle) / F.col("source_size"))).otherwise(0)
    mixed = placed(sized, targets, seed).withColumn("passes", F.least(passes, F.lit(cap)).cast("long"))
    mixed = staged(mixed, "mix")
    plans = F.array(*[F.array(*[F.lit(float(x)) for x in s]) for s in schedules])
    taken = mixed.where("passes > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes").cast("int") - 1)))
    given = F.least(F.col("start") + F.col("pass") * F.col("source_size"), F.col("target"))
    taken = taken.withColumn("position", position(given, F.col("target"), F.element_at(plans, (F.col("turn") % len(schedules) + 1).cast("int"))))
    return mixed, in_order(taken.select("row", "doc_id", "pass", "position"))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, a number that tells repeated rows apart."""
    return docs.withColumn("row", F.monotonically_increasing_id())


def mixed_order(docs: DataFrame, with_position: bool = False) -> DataFrame:
    """The documents in training order, repeated or left out as the mix asks.

    A written table may be read in another order; ``with_position`` adds each
    document's ``training_position``, by which the order can be told again.  It
    replaces a column of that name.
    """
    own = staged(docs.withColumn("__row", F.monotonically_increasing_id()), "mix-input", "zstd")
    _, taken = curriculum(own.select(F.col("__row").alias("row"), "doc_id", "source", "text"))
    plan = taken.select(F.col("row").alias("__row"), F.col("position").alias("__position"), F.col("place").alias("__place"))
    ordered = own.join(plan, "__row").repartitionByRange("__place").sortWithinPartitions("__place")
    position = [F.col("__position").alias("training_position")] if with_position else []
    kept = [c for c in docs.columns if not (with_position and c == "training_position")]
    return ordered.select(*[f"`{c}`" for c in kept], *position)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document of ``folder`` the mix takes, when first, and
    at which place of the training order."""
    mixed, taken = curriculum(numbered(read(spark, folder, "documents").select("doc_id", "source", "text")))
    used = taken.groupBy("row").agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("first_position"), F.min("place").alias("first_place"))
    return mixed.join(used, "row", "left").select(
        "doc_id", "size", "source_size", "target", (F.coalesce("n", F.lit(0)) * F.col("size")).alias("taken"), "first_position", "first_place")

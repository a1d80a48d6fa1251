"""What shops sell and report: joint sales, volumes, tax rates, missing days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum, finite, sum_value
from ..functions.text import ANY_WHITESPACE, strip_unicode
from .joins import join_dimension
from .stages import staged

# Pack-size units: what they measure and how many make a kilogram or a litre.
PACK_UNITS = {
    "kg": ("kilograms", 1), "g": ("kilograms", 1000), "gr": ("kilograms", 1000),
    "gm": ("kilograms", 1000), "gms": ("kilograms", 1000),
    "lt": ("litres", 1), "ltr": ("litres", 1), "ml": ("litres", 1000),
}
# A number that no digit precedes, white space and a unit at the end of a name.
PACK_SIZE = (rf"(?i)(?<![0-9])([0-9]++(?:\.[0-9]++)?)(?:{ANY_WHITESPACE})?({'|'.join(PACK_UNITS)})\z")


def products_sold_together(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of products found together in at least ``min_support`` of all
    batches, with the number of batches, its share and the lift.

    A pair is never more frequent than its rarer product, so only products that
    reach the support themselves are paired.  There are at most
    ``1 / min_support`` times as many of them as an average batch has products,
    however many products and batches the ledger holds.
    """
    baskets = lines.select("batch_id").distinct().agg(F.count(F.lit(1)).alias("_n"))
    total = baskets.scalar()
    held = staged(lines.where(F.col("ITNAME").isNotNull()).select("batch_id", "ITNAME").distinct(), "basket_products")
    frequent = held.groupBy("ITNAME").agg(F.count(F.lit(1)).alias("_held")).where(
        F.col("_held") / total >= F.lit(min_support))
    kept = staged(join_dimension(held, staged(frequent, "frequent_products"), ["ITNAME"], "inner"),
                  "frequent_basket_products")
    left = kept.select("batch_id", F.col("ITNAME").alias("product_a"), F.col("_held").alias("_a"))
    right = kept.select("batch_id", F.col("ITNAME").alias("product_b"), F.col("_held").alias("_b"))
    pairs = (left.join(right, "batch_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b", "_a", "_b").agg(F.count(F.lit(1)).alias("batches"))
             .withColumn("support", F.col("batches") / total))
    lift = F.col("batches").cast("double") * total / (F.col("_a").cast("double") * F.col("_b"))
    return pairs.where(F.col("support") >= F.lit(min_support)).select(
        "product_a", "product_b", "batches", "support", lift.alias("lift"))


def pack_size(name: Column) -> tuple[Column, Column]:
    """Size and measure ('kilograms' or 'litres') of the pack that a product
    name ends in, as in 'Urea 2.5 Kg'; both NULL when it names none."""
    text = strip_unicode(name)
    unit = F.lower(F.regexp_extract(text, PACK_SIZE, 2))
    number = F.regexp_extract(text, PACK_SIZE, 1).try_cast("double")
    measure = size = F.lit(None)
    for known, (kind, per) in PACK_UNITS.items():
        measure = F.when(unit == known, F.lit(kind)).otherwise(measure)
        size = F.when(unit == known, number / F.lit(float(per))).otherwise(size)
    return size, measure


def pack_volume_by_company(lines: DataFrame) -> DataFrame:
    """Kilograms and litres sold per company, returns subtracted, and the
    number of lines whose product name has no pack size."""
    size, measure = pack_size(F.col("ITNAME"))
    sized = lines.select("COMPANY", measure.alias("_measure"), (F.col("QTY") * size).alias("_volume"))

    def volume(kind: str) -> Column:
        return sum_value(exact_sum(F.when(F.col("_measure") == kind, F.col("_volume")))).alias(kind)

    return sized.groupBy("COMPANY").agg(
        volume("kilograms"), volume("litres"), F.count_if(F.col("_measure").isNull()).alias("unsized_lines"))


def gst_rate_audit(lines: DataFrame) -> DataFrame:
    """Lines taxed at another rate than most lines of the same product, with
    the tax charged too much (positive) or too little (negative)."""
    rated = lines.select("line_id", "ITNAME", finite(F.col("GST")).alias("GST"), "TAXBLEAMT").where(
        F.col("ITNAME").isNotNull() & F.col("GST").isNotNull())
    per_rate = rated.groupBy("ITNAME", "GST").agg(F.count(F.lit(1)).alias("_lines"))
    usual = per_rate.groupBy("ITNAME").agg(
        F.max(F.struct("_lines", "GST")).alias("_top"), F.sum("_lines").alias("_all")).where(
        F.col("_top._lines") * 2 > F.col("_all")).select("ITNAME", F.col("_top.GST").alias("usual_gst"))
    joined = join_dimension(rated, staged(usual, "usual_rates"), ["ITNAME"], "inner")
    difference = finite(finite(F.col("TAXBLEAMT")) * (F.col("GST") - F.col("usual_gst")) / F.lit(100.0))
    return joined.where(F.col("GST") != F.col("usual_gst")).select(
        "line_id", "ITNAME", "GST", "usual_gst", difference.alias("tax_difference"))


def store_reporting_gaps(batches: DataFrame) -> DataFrame:
    """Unbroken runs of days without a batch, per store, within the period from
    the first to the last business day of all batches."""
    dated = batches.where(F.col("business_date").isNotNull())
    start = dated.agg(F.min("business_date")).scalar()
    end = dated.agg(F.max("business_date")).scalar()
    days = dated.where(F.col("store_code").isNotNull()).select("store_code", "business_date").distinct()
    order = Window.partitionBy("store_code").orderBy("business_date")
    day = F.col("business_date")
    around = days.select(
        "store_code", day, F.lag(day).over(order).alias("_before"), F.lead(day).over(order).alias("_after"),
        start.alias("_start"), end.alias("_end"))
    # The days before each reported day, and those after a store's last one.
    before = F.struct(F.coalesce(F.date_add("_before", 1), "_start").alias("gap_start"),
                      F.date_sub(day, 1).alias("gap_end"))
    after = F.struct(F.when(F.col("_after").isNull(), F.date_add(day, 1)).alias("gap_start"),
                     F.col("_end").alias("gap_end"))
    gaps = around.select("store_code", F.inline(F.array(before, after)))
    return gaps.where(F.col("gap_start") <= F.col("gap_end")).select(
        "store_code", "gap_start", "gap_end",
        (F.date_diff("gap_end", "gap_start") + 1).cast("bigint").alias("days"))

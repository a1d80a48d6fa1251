"""Catalog upkeep and sales analyses beyond the report's own tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum, sum_value
from ..functions.text import ANY_WHITESPACE, name_key
from .joins import join_dimension
from .lookup import DEFAULT_COMPANY
from .ranking import exact_quantile_values
from .stages import staged


def _sums(cols: dict[str, str]) -> list[Column]:
    """Exact, unrounded sums (0 when no value) as doubles."""
    return [sum_value(exact_sum(F.col(src))).alias(dst) for src, dst in cols.items()]


def unmatched_products(lines: DataFrame, default: str = DEFAULT_COMPANY) -> DataFrame:
    """Sales names the catalog could not attribute, with their volume."""
    other = lines.where(F.col("COMPANY") == default)
    return other.groupBy("ITNAME").agg(
        F.count(F.lit(1)).alias("lines"),
        *_sums({"QTY": "Total_Quantity", "TAXBLEAMT": "Total_Revenue"}),
        F.count_distinct("batch_id").alias("batches"))


def near_miss_names(lines: DataFrame, lookup: DataFrame, default: str = DEFAULT_COMPANY) -> DataFrame:
    """Unmatched names equal to a catalog product up to case and whitespace.

    Both sides are reduced to a loose key (lower case, whitespace runs as one
    space, no outer whitespace); the suggestion is the smallest product with
    that key."""
    names = (lines.where((F.col("COMPANY") == default) & F.col("ITNAME").isNotNull())
             .groupBy("ITNAME").agg(F.count(F.lit(1)).alias("lines"))
             .withColumn("_key", name_key(F.col("ITNAME"))))
    keyed = (lookup.withColumn("_key", name_key(F.col("PRODUCT")))
             .groupBy("_key").agg(F.min(F.struct("PRODUCT", "COMPANY")).alias("_best")))
    out = names.join(keyed, "_key")
    return out.select("ITNAME", F.col("_best.PRODUCT").alias("suggested_product"),
                      F.col("_best.COMPANY").alias("suggested_company"), "lines")


LINE_FIELDS = ["HSNCODE", "ITNAME", "QTY", "TAXBLEAMT", "GST"]


def duplicate_lines(lines: DataFrame, by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Groups of identical lines (nulls equal) within a batch."""
    groups = lines.groupBy(*by, *LINE_FIELDS).agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select(*by, "first_line_id", "copies")


def _line_hash(seed: str) -> Column:
    cols = [F.col("row_no")] + [F.col(c) for c in LINE_FIELDS]
    flags = [F.col(c).isNull() for c in LINE_FIELDS]
    return F.xxhash64(F.lit(seed), *cols, *flags).cast("decimal(38,0)")


def duplicate_batches(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Batches that repeat an earlier batch of the same file line for line.

    Each batch gets an order-independent fingerprint (two sums of 64-bit
    line hashes and the line count); batches sharing file name and
    fingerprint are candidates, and each candidate is then checked line by
    line against the earliest batch of its class only, so no pairs are
    formed inside a class and a hash collision cannot produce a false match.
    """
    prints = lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_line_hash("a")).alias("_h1"), F.sum(_line_hash("b")).alias("_h2"))
    listed = batches.groupBy("batch_id").agg(F.min("file_name").alias("file_name"),
                                             F.min("received_at").alias("received_at"))
    cand = (listed.join(prints, "batch_id")
            .where(F.col("_n") > 0))
    cls = ["file_name", "_n", "_h1", "_h2"]
    first = cand.groupBy(*cls).agg(
        F.min(F.struct("received_at", "batch_id")).alias("_o"), F.count(F.lit(1)).alias("_size"))
    # Each class of alike batches, its earliest one included.
    members = staged(cand.join(first.where(F.col("_size") > 1), cls)
                     .select("batch_id", "received_at", "_n",
                             F.col("_o.batch_id").alias("original_batch_id"),
                             F.col("_o.received_at").alias("_orig_at")), "alike_batches")
    cand = members.where(F.col("batch_id") != F.col("original_batch_id"))
    # Only lines of these batches are compared; one shuffle brings a line and its
    # copies together.  Equal lines are counted, so that a repeated row number does no harm.
    line = ["original_batch_id", "row_no", *LINE_FIELDS]
    compared = join_dimension(lines.where(F.col("row_no").isNotNull()).select("batch_id", "row_no", *LINE_FIELDS),
                              members.select("batch_id", "original_batch_id"), ["batch_id"], "inner")
    copies = compared.repartition("original_batch_id", "row_no").groupBy("batch_id", *line).agg(
        F.count(F.lit(1)).alias("_copies"))
    original = F.max(F.when(F.col("batch_id") == F.col("original_batch_id"), F.col("_copies"))).over(
        Window.partitionBy(*line))
    matched = copies.withColumn("_o_copies", original).where(F.col("_copies") == F.col("_o_copies")).groupBy(
        "batch_id").agg(F.sum("_copies").alias("_m"))
    out = cand.join(matched, "batch_id").where(F.col("_m") == F.col("_n"))
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("_orig_at")) / F.lit(1_000_000))
    return out.select("batch_id", "original_batch_id", delay.cast("bigint").alias("delay_seconds"))


def product_sales_summary(lines: DataFrame) -> DataFrame:
    return lines.groupBy("ITNAME").agg(
        F.max("COMPANY").alias("COMPANY"), F.count(F.lit(1)).alias("lines"),
        *_sums({"QTY": "Total_Quantity", "TAXBLEAMT": "Total_Revenue", "GST_AMOUNT": "Total_GST"}))


def gst_rate_breakdown(lines: DataFrame) -> DataFrame:
    return lines.groupBy("COMPANY", F.col("GST").alias("gst")).agg(
        F.count(F.lit(1)).alias("lines"), *_sums({"TAXBLEAMT": "taxable", "GST_AMOUNT": "tax"}))


def hsn_summary(lines: DataFrame) -> DataFrame:
    """Totals per tariff code with all whitespace removed; empty codes
    join the null group."""
    code = F.regexp_replace(F.col("HSNCODE"), ANY_WHITESPACE, "")
    hsn = F.when(F.length(code) > 0, code)
    return lines.groupBy(hsn.alias("hsn")).agg(
        F.count(F.lit(1)).alias("lines"),
        *_sums({"QTY": "Total_Quantity", "TAXBLEAMT": "Total_Revenue", "GST_AMOUNT": "Total_GST"}))


def returns_summary(lines: DataFrame) -> DataFrame:
    returns = lines.where(F.col("QTY") < 0)
    return returns.groupBy("COMPANY").agg(
        F.count(F.lit(1)).alias("return_lines"), *_sums({"QTY": "return_qty", "TAXBLEAMT": "return_amount"}))


def price_outliers(lines: DataFrame, min_lines: int = 5, factor: float = 3.0) -> DataFrame:
    """Lines priced above ``factor`` times or below 1/``factor`` of their
    product's median unit price (products with at least ``min_lines`` priced
    lines).  Medians are exact and computed by value bucket, so a best
    selling product is not gathered into one task."""
    priced = lines.where(F.col("ITNAME").isNotNull() & (F.col("PRICE_PER_UNIT") > 0)).select(
        "line_id", "ITNAME", "PRICE_PER_UNIT")
    positions = {"_lo": F.floor((F.col("_n") + 1) / 2), "_hi": F.floor(F.col("_n") / 2) + 1}
    mids = exact_quantile_values(priced, F.col("PRICE_PER_UNIT"), positions, by=["ITNAME"])
    medians = mids.where(F.col("_n") >= min_lines).select(
        "ITNAME", ((F.col("_lo") + F.col("_hi")) / 2).alias("median_price"))
    joined = join_dimension(priced, staged(medians, "median_prices"), ["ITNAME"], "inner")
    far = ((F.col("PRICE_PER_UNIT") > F.lit(factor) * F.col("median_price"))
           | (F.col("PRICE_PER_UNIT") < F.col("median_price") / F.lit(factor)))
    return joined.where(far).select(
        "line_id", "ITNAME", "PRICE_PER_UNIT", "median_price",
        (F.col("PRICE_PER_UNIT") / F.col("median_price")).alias("ratio"))


def with_batch_info(lines: DataFrame, batches: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Attach batch columns to lines.  A batch listed twice is reduced to one
    row first, so the line count never changes."""
    dim = batches.groupBy("batch_id").agg(*[F.min(c).alias(c) for c in cols])
    return join_dimension(lines, dim, ["batch_id"], "left")


def monthly_company_revenue(lines: DataFrame, batches: DataFrame) -> DataFrame:
    joined = with_batch_info(lines, batches, ["business_date"])
    month = F.trunc(F.col("business_date"), "month")
    return joined.groupBy(month.alias("month"), "COMPANY").agg(
        F.count(F.lit(1)).alias("lines"),
        *_sums({"QTY": "Total_Quantity", "TAXBLEAMT": "Total_Revenue", "GST_AMOUNT": "Total_GST"}))


def store_company_summary(lines: DataFrame, batches: DataFrame) -> DataFrame:
    joined = with_batch_info(lines, batches, ["store_code"])
    return joined.groupBy("store_code", "COMPANY").agg(
        F.count(F.lit(1)).alias("lines"),
        *_sums({"QTY": "Total_Quantity", "TAXBLEAMT": "Total_Revenue", "TOTAL_WITH_GST": "Total_With_GST"}))


def late_batches(batches: DataFrame, threshold_hours: int = 48) -> DataFrame:
    """Batches received more than ``threshold_hours`` after the start of
    their business day (UTC)."""
    start = F.unix_date("business_date") * F.lit(86_400_000_000)
    hours = F.floor((F.unix_micros("received_at") - start) / F.lit(3_600_000_000)).cast("bigint")
    out = batches.where(F.col("business_date").isNotNull()).withColumn("delay_hours", hours)
    return out.where(F.col("delay_hours") > threshold_hours).select(
        "batch_id", "file_name", "business_date", "received_at", "delay_hours")


def catalog_collisions(catalog: DataFrame, lookup: DataFrame) -> DataFrame:
    """Products listed by two or more companies and the company kept."""
    multi = catalog.groupBy("PRODUCT").agg(F.array_sort(F.collect_set("COMPANY")).alias("companies"))
    multi = multi.where(F.size("companies") >= 2)
    return multi.join(lookup.select("PRODUCT", F.col("COMPANY").alias("winner")), "PRODUCT")


def company_overlap_groups(catalog: DataFrame) -> DataFrame:
    """Connected groups of companies that share catalog products.

    Every company listing a product is linked to the smallest company
    listing it (a star per product, never all pairs).  Labels then spread
    along the links, each company taking the smallest label among itself
    and its neighbours, until nothing changes.  The links and each round's
    labels are checkpointed, so every round starts from stored data rather
    than from a lineage that grows with the rounds.
    """
    kept = catalog.select("PRODUCT", "COMPANY").distinct()
    hub = kept.groupBy("PRODUCT").agg(F.min("COMPANY").alias("_hub"), F.count(F.lit(1)).alias("_k"))
    edges = (kept.join(hub.where(F.col("_k") >= 2), "PRODUCT")
             .where(F.col("COMPANY") != F.col("_hub"))
             .select(F.col("COMPANY").alias("a"), F.col("_hub").alias("b")).distinct())
    links = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = (links.select(F.col("a").alias("COMPANY")).distinct()
              .withColumn("label", F.col("COMPANY")).checkpoint())
    while True:
        incoming = links.join(labels.withColumnRenamed("COMPANY", "b"), "b").groupBy("a").agg(
            F.min("label").alias("_in"))
        updated = (labels.join(incoming.withColumnRenamed("a", "COMPANY"), "COMPANY", "left")
                   .select("COMPANY", F.least("label", F.coalesce("_in", "label")).alias("label"))
                   .checkpoint())
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "COMPANY").where(
            F.col("label") != F.col("_old")).count()
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("COMPANY", F.col("label").alias("group_id"), "group_size")

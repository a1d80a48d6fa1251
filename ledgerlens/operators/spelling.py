"""Match misspelt product names to the catalog without comparing all pairs.

Two texts differ by at most ``k`` edits only if leaving out up to ``k`` characters of
each can make them equal.  So both sides are indexed by a hash of every such
shortened form, together with their digits; names that meet in the index are
compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import name_key
from .lookup import DEFAULT_COMPANY
from .stages import staged


def shortened_forms(names: DataFrame, edits: int) -> DataFrame:
    """``_key`` and the hashes, ``_form``, of it with up to ``edits`` characters left out.

    Characters are left out from left to right, so no choice of them comes twice.
    """
    level = names.select("_key", "_digits", F.col("_key").alias("_text"), F.lit(1).alias("_from"))
    every = level
    for _ in range(edits):
        rest = level.where(F.col("_from") <= F.char_length("_text"))
        level = rest.select("_key", "_digits", "_text", F.explode(F.sequence("_from", F.char_length("_text"))).alias("_from")).select(
            "_key", "_digits", F.concat(F.substring("_text", F.lit(1), F.col("_from") - 1), F.substr("_text", F.col("_from") + 1)).alias("_text"), "_from")
        every = every.unionByName(level)
    return every.select("_key", F.xxhash64("_digits", "_text").alias("_form"))


def misspelt_products(lines: DataFrame, lookup: DataFrame, edits: int = 2, default: str = DEFAULT_COMPANY) -> DataFrame:
    """The catalog product that an unmatched name most likely means.

    Names and products are compared in lower case with single spaces.  They may
    differ by ``edits`` characters but never in their digits, which tell pack sizes.
    The closest product wins, then the first by name.  Names that differ in case or
    white space only are no misspellings and are left out.
    """
    digits = F.regexp_replace("_key", "[^0-9]", "").alias("_digits")
    names = (lines.where((F.col("COMPANY") == default) & F.col("ITNAME").isNotNull())
             .groupBy("ITNAME").agg(F.count(F.lit(1)).alias("lines")).withColumn("_key", name_key(F.col("ITNAME"))))
    products = staged(lookup.groupBy(name_key(F.col("PRODUCT")).alias("_key"))
                      .agg(F.min(F.struct("PRODUCT", "COMPANY")).alias("_product")).select("*", digits), "product_keys")
    names = staged(names.join(products.select("_key"), "_key", "left_anti").select("*", digits), "unknown_names")
    known = products.select(F.col("_key").alias("_other"), F.col("_digits").alias("_other_digits"), "_product")
    met = shortened_forms(names.select("_key", "_digits").distinct(), edits).join(
        shortened_forms(products, edits).withColumnRenamed("_key", "_other"), "_form").select("_key", "_other").distinct()
    near = met.withColumn("edits", F.levenshtein("_key", "_other")).where(F.col("edits") <= edits)
    best = near.join(known, "_other").where(F.regexp_replace("_key", "[^0-9]", "") == F.col("_other_digits")).groupBy("_key").agg(
        F.min(F.struct("edits", "_product")).alias("_best"))
    return names.join(best, "_key").select("ITNAME", F.col("_best._product.PRODUCT").alias("suggested_product"),
                                           F.col("_best._product.COMPANY").alias("suggested_company"), F.col("_best.edits").alias("edits"), "lines")

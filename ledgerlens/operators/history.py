"""How sales develop: prices, trailing revenue, restatements, corrections, trends.

Lines come with the columns of their batch (``business_date``, ``received_at``,
``store_code``) already attached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum, finite, merged_sum, price_per_unit, sum_value
from .analysis import LINE_FIELDS


def price_before_sale(lines: DataFrame) -> DataFrame:
    """Each sale's unit price beside that of the same product's sale before it.

    A sale has a name, a day and a positive quantity and amount.  The sale before
    is looked up within the day first; the first sale of a day takes the last one of
    the product's selling day before.  So the sales of a best seller are spread over
    as many tasks as there are days.
    """
    sales = lines.where(F.col("ITNAME").isNotNull() & F.col("business_date").isNotNull()
                        & (finite(F.col("QTY")) > 0) & (finite(F.col("TAXBLEAMT")) > 0))
    order = ["received_at", "batch_id", "row_no", "line_id"]
    price = price_per_unit(F.col("TAXBLEAMT"), F.col("QTY"))
    sales = sales.select("ITNAME", "business_date", *order, price.alias("PRICE_PER_UNIT"))
    last = F.max(F.struct(*order, "PRICE_PER_UNIT")).alias("_last")
    days = sales.groupBy("ITNAME", "business_date").agg(last)
    earlier = F.lag("_last").over(Window.partitionBy("ITNAME").orderBy("business_date"))
    days = days.select("ITNAME", "business_date", earlier["line_id"].alias("_line"), earlier["PRICE_PER_UNIT"].alias("_price"))
    within = Window.partitionBy("ITNAME", "business_date").orderBy(*order)
    joined = sales.withColumns({"previous_line_id": F.lag("line_id").over(within),
                                "previous_price": F.lag("PRICE_PER_UNIT").over(within)}).join(days, ["ITNAME", "business_date"])
    return joined.select("line_id", "ITNAME", "PRICE_PER_UNIT", F.coalesce("previous_line_id", "_line").alias("previous_line_id"),
                         F.coalesce("previous_price", "_price").alias("previous_price"))


def trailing_company_revenue(lines: DataFrame, days: int = 28) -> DataFrame:
    """Revenue of the last ``days`` calendar days and of as many before them, for
    every company and day with sales lines."""
    daily = (lines.where(F.col("business_date").isNotNull()).groupBy("COMPANY", F.col("business_date").alias("day"))
             .agg(exact_sum(F.col("TAXBLEAMT")).alias("_sum")))
    by_day = Window.partitionBy("COMPANY").orderBy(F.unix_date("day"))
    total = lambda first, last: sum_value(merged_sum(F.col("_sum"), by_day.rangeBetween(first, last)))
    return daily.select("COMPANY", "day", total(1 - days, 0).alias(f"revenue_{days}d"), total(1 - 2 * days, -days).alias(f"previous_{days}d"))


def sales_subtotals(lines: DataFrame) -> DataFrame:
    """Sales by company, shop and month, with subtotals for every combination.

    Lines are first added up at the finest level; only those sums are added up
    again at the seven other levels.
    """
    keys = ["COMPANY", "store_code", "month"]
    sums = {"QTY": "Total_Quantity", "TAXBLEAMT": "Total_Revenue", "TOTAL_WITH_GST": "Total_With_GST"}
    finest = (lines.withColumn("month", F.trunc("business_date", "month")).groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_lines"), *[exact_sum(F.col(c)).alias(f"_{name}") for c, name in sums.items()]))
    together = [(F.grouping(k) == 1).alias(name) for k, name in zip(keys, ("all_companies", "all_stores", "all_months"), strict=True)]
    cube = finest.cube(*keys).agg(*together, F.sum("_lines").alias("lines"),
                                  *[sum_value(merged_sum(F.col(f"_{name}"))).alias(name) for name in sums.values()])
    # Without lines there is no grand total either.
    return cube.where("lines > 0").select("all_companies", "all_stores", "all_months", *keys, "lines", *sums.values())


def month_close_restatements(lines: DataFrame, hours: int = 48) -> DataFrame:
    """Companies' monthly revenue as known ``hours`` after the end of the month, and
    what came in later, where anything did."""
    month = F.trunc("business_date", "month")
    closing = F.unix_date(F.add_months("month", 1)).cast("long") * 86_400 + hours * 3_600
    dated = lines.where(F.col("business_date").isNotNull()).withColumn("month", month)
    dated = dated.withColumn("_late", F.unix_micros("received_at") >= closing * F.lit(1_000_000))
    amount = lambda late: sum_value(exact_sum(F.when(F.col("_late") == late, F.col("TAXBLEAMT"))))
    return dated.groupBy("month", "COMPANY").agg(
        amount(False).alias("closed_revenue"), amount(True).alias("late_revenue"),
        F.count_if(F.col("_late")).alias("late_lines")).where("late_lines > 0")


def resent_file_changes(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines that a re-sent file has more or fewer times than its version before.

    Versions share a file name and follow each other by arrival.  Only lines of
    files sent more than once are read on and counted.  When most files are sent
    again there are about as many versions as batches, so they are joined like
    any large table and never shipped whole to every executor.
    """
    versions = Window.partitionBy("file_name").orderBy("received_at", "batch_id")
    pairs = (batches.select("batch_id", F.lag("batch_id").over(versions).alias("previous_batch_id"))
             .where(F.col("previous_batch_id").isNotNull()))
    side = lambda member, before: F.struct(F.col(member).alias("_member"), F.lit(before).alias("_before"))
    members = pairs.select("*", F.inline(F.array(side("previous_batch_id", True), side("batch_id", False))))
    sent = lines.select(F.col("batch_id").alias("_member"), *LINE_FIELDS)
    counts = sent.join(members, "_member").groupBy("batch_id", "previous_batch_id", *LINE_FIELDS).agg(
        F.count_if(F.col("_before")).alias("lines_before"), F.count_if(~F.col("_before")).alias("lines_after"))
    return counts.where("lines_before <> lines_after").select(
        "batch_id", "previous_batch_id", *[F.col(c).alias(c.lower()) for c in LINE_FIELDS], "lines_before", "lines_after")


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """Split each company's revenue change from month to month into volume, price and
    the rest.

    For products sold in both months, a change of quantity counts at the old unit
    price and a change of price at the new quantity.
    """
    sold = (finite(F.col("QTY")) > 0) & finite(F.col("TAXBLEAMT")).isNotNull()
    monthly = (lines.where(F.col("business_date").isNotNull())
               .groupBy("COMPANY", "ITNAME", F.trunc("business_date", "month").alias("month"))
               .agg(exact_sum(F.col("TAXBLEAMT")).alias("all"), F.count_if(sold).alias("n"),
                    sum_value(exact_sum(F.when(sold, F.col("QTY")))).alias("q"),
                    sum_value(exact_sum(F.when(sold, F.col("TAXBLEAMT")))).alias("r")))
    # Every month's figures also stand as "before" in the month that follows.
    figures = F.struct("all", "n", "q", "r")
    none = F.when(F.lit(False), figures)
    months = F.array(F.struct("month", figures.alias("now"), none.alias("old")),
                     F.struct(F.add_months("month", 1).alias("month"), none.alias("now"), figures.alias("old")))
    pairs = monthly.select("COMPANY", "ITNAME", F.inline(months)).groupBy("COMPANY", "ITNAME", "month").agg(
        F.max("now").alias("now"), F.max("old").alias("old"))
    both = (F.col("now.n") > 0) & (F.col("old.n") > 0)
    at_old_price = F.col("now.q") * F.col("old.r") / F.col("old.q")
    effect = lambda value: exact_sum(F.when(both, value))
    companies = pairs.groupBy("COMPANY", "month").agg(
        merged_sum(F.col("now.all")).alias("now"), merged_sum(F.col("old.all")).alias("old"),
        effect(at_old_price - F.col("old.r")).alias("volume"), effect(F.col("now.r") - at_old_price).alias("price"))
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    values = companies.join(F.broadcast(span), (F.col("month") > F.col("first")) & (F.col("month") <= F.col("last"))).select(
        "COMPANY", "month", *[sum_value(F.col(c)).alias(c) for c in ("now", "old", "volume", "price")])
    rest = F.col("now") - F.col("old") - F.col("volume") - F.col("price")
    return values.select("COMPANY", "month", F.bround("now", 2).alias("revenue"), F.bround("old", 2).alias("previous_revenue"),
                         F.bround("volume", 2).alias("volume_effect"), F.bround("price", 2).alias("price_effect"),
                         F.bround(rest, 2).alias("other_effect"))


def revenue_forecast_by_company(lines: DataFrame) -> DataFrame:
    """Next month's revenue of each company, on the straight line through its months.

    The history runs from the company's first month to the last month of all lines;
    a month without sales counts as 0.  The line is the least-squares fit, worked out
    from sums alone; with a single month the forecast repeats it.  ``monthly_trend`` is
    its slope.
    """
    monthly = (lines.where(F.col("business_date").isNotNull()).groupBy("COMPANY", F.trunc("business_date", "month").alias("month"))
               .agg(sum_value(exact_sum(F.col("TAXBLEAMT"))).alias("y")))
    last = monthly.agg(F.max("month").alias("last"))
    number = F.months_between("month", F.lit("2000-01-01").cast("date")).cast("long")
    sums = (monthly.withColumn("x", number).groupBy("COMPANY")
            .agg(F.min("x").alias("first"), F.sum("y").alias("sum_y"), F.sum(F.col("x") * F.col("y")).alias("sum_xy")).join(F.broadcast(last)))
    sums = sums.withColumn("months", F.months_between("last", F.lit("2000-01-01").cast("date")).cast("long") - F.col("first") + 1)
    # With x = 0 .. n - 1: mean (n - 1) / 2, squared deviations n (n^2 - 1) / 12.
    n, middle = F.col("months"), (F.col("months") - 1) / F.lit(2)
    slope = F.coalesce(F.try_divide(F.col("sum_xy") - F.col("first") * F.col("sum_y") - middle * F.col("sum_y"), n * (n * n - 1) / F.lit(12)), F.lit(0.0))
    forecast = F.col("sum_y") / n + slope * (n - middle)
    return sums.select("COMPANY", F.add_months("last", 1).alias("month"), "months", slope.alias("monthly_trend"), forecast.alias("forecast_revenue"))

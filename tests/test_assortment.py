"""Joint sales, volumes, tax-rate checks and missing days on small tables."""

import datetime

from pyspark.sql import functions as F

from ledgerlens.operators import assortment as at


def test_pack_size_of_odd_names(spark):
    names = {"Xy 2.5 Kg": (2.5, "kilograms"), "Xy250ml": (0.25, "litres"), "Xy 1 Pkt": (None, None),
             "Xy 1.2.5kg": (2.5, "kilograms"), "Xy .5 GMS ": (0.005, "kilograms"), "100 LTR\n": (100.0, "litres"),
             "kg": (None, None), "5 kgs": (None, None), "7 g": (0.007, "kilograms"), "Xy 5 l": (None, None),
             "9" * 5000: (None, None), "": (None, None), None: (None, None)}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    size, measure = at.pack_size(F.col("name"))
    assert {r[0]: (r[1], r[2]) for r in df.select("name", size, measure).collect()} == names


def test_volume_subtracts_returns_and_counts_unsized_lines(spark):
    lines = spark.createDataFrame(
        [("A", "x 500 g", 3.0), ("A", "x 500 g", -1.0), ("A", "y 2 lt", None), ("A", None, 4.0), ("B", "z", 1.0)],
        "COMPANY string, ITNAME string, QTY double")
    got = {tuple(r) for r in at.pack_volume_by_company(lines).collect()}
    assert got == {("A", 1.0, 0.0, 1), ("B", 0.0, 0.0, 1)}


def test_pairs_count_each_batch_once(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "a"), (3, "c"), (4, None)]
    lines = spark.createDataFrame(rows, "batch_id long, ITNAME string")
    got = {tuple(r) for r in at.products_sold_together(lines, 0.5).collect()}
    assert got == {("a", "b", 2, 0.5, 2 * 4 / (3 * 2))}
    assert at.products_sold_together(lines.limit(0)).count() == 0


def test_usual_rate_needs_more_than_half_of_the_lines(spark):
    rows = [(1, "a", 5.0, 100.0), (2, "a", 5.0, 100.0), (3, "a", 18.0, 100.0), (4, "a", None, 100.0),
            (5, "a", float("nan"), 100.0), (6, "b", 5.0, 1.0), (7, "b", 0.0, 1.0), (8, "c", 0.0, 1.0),
            (9, "c", 0.0, 1.0), (10, "c", 5.0, None), (11, None, 5.0, 1.0)]
    lines = spark.createDataFrame(rows, "line_id long, ITNAME string, GST double, TAXBLEAMT double")
    assert {tuple(r) for r in at.gst_rate_audit(lines).collect()} == {
        (3, "a", 18.0, 5.0, 13.0), (10, "c", 5.0, 0.0, None)}


def test_gaps_at_both_ends_and_between(spark):
    def day(n):
        return datetime.date(2025, 3, n)
    rows = [("s1", day(3)), ("s1", day(3)), ("s1", day(6)), ("s2", day(1)), ("s2", day(2)), (None, day(8)),
            ("s3", None), *[("s4", day(n)) for n in range(1, 9)]]
    batches = spark.createDataFrame(rows, "store_code string, business_date date")
    assert {tuple(r) for r in at.store_reporting_gaps(batches).collect()} == {
        ("s1", day(1), day(2), 2), ("s1", day(4), day(5), 2), ("s1", day(7), day(8), 2), ("s2", day(3), day(8), 6)}

"""Prices, trailing sums, subtotals, restatements, corrections, misspellings and product ranges
against plain calculations on small tables.  All sales are made up for the tests."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.text import NUMBER_PATTERN
from ledgerlens.operators import analysis, history, spelling

LINE = ("line_id long, batch_id long, row_no int, HSNCODE string, ITNAME string, QTY double, TAXBLEAMT double, GST double,"
        " COMPANY string, store_code string, business_date date, received_at timestamp, TOTAL_WITH_GST double")


@pytest.fixture(scope="module")
def lines(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        batch = rng.randrange(60)
        own = random.Random(batch)
        day = own.choice([None] + [dt.date(2025, 1, 1) + dt.timedelta(days=own.randrange(110))] * 9)
        at = dt.datetime.combine(day or dt.date(2025, 1, 1), dt.time()) + dt.timedelta(hours=own.choice([5, 30, 900]), days=1)
        name = rng.choice(["best"] * 6 + ["b", "c", None])
        qty = rng.choice([None, float("nan"), 0.0, -1.0, 1.0, 2.0, 4.0, 0.5])
        amount = rng.choice([None, -5.0, 0.1, 0.2, 30.0, 12.25])
        rows.append((i, batch, rng.randrange(9), None, name, qty, amount, 5.0, {"best": "A", "b": "A"}.get(name, "Other"), own.choice(["s1", "s2", None]), day, at, amount))
    return spark.createDataFrame(rows, LINE).repartition(4)


def test_price_before_sale(lines):
    sales = sorted((r for r in lines.collect() if r.ITNAME and r.business_date and (r.QTY or 0) > 0 and (r.TAXBLEAMT or 0) > 0),
                   key=lambda r: (r.business_date, r.received_at, r.batch_id, r.row_no, r.line_id))
    last, want = {}, set()
    for r in sales:
        want.add((r.line_id, r.ITNAME, r.TAXBLEAMT / r.QTY, *last.get(r.ITNAME, (None, None))))
        last[r.ITNAME] = (r.line_id, r.TAXBLEAMT / r.QTY)
    got = [tuple(r) for r in history.price_before_sale(lines).collect()]
    assert len(got) == len(want) > 100 and set(got) == want


def test_trailing_revenue(lines):
    rows = [r for r in lines.collect() if r.business_date]
    got = history.trailing_company_revenue(lines).collect()
    assert {(r.COMPANY, r.day) for r in got} == {(r.COMPANY, r.business_date) for r in rows} and len(got) > 40
    for r in got:
        own = [(r.day - x.business_date).days for x in rows if x.COMPANY == r.COMPANY], [x.TAXBLEAMT or 0 for x in rows if x.COMPANY == r.COMPANY]
        assert r.revenue_28d == pytest.approx(sum(v for d, v in zip(*own) if 0 <= d < 28))
        assert r.previous_28d == pytest.approx(sum(v for d, v in zip(*own) if 28 <= d < 56))


def test_subtotals_add_up(lines):
    rows = lines.collect()
    got = history.sales_subtotals(lines).collect()
    for r in got:
        own = [x for x in rows if (r.all_companies or x.COMPANY == r.COMPANY) and (r.all_stores or x.store_code == r.store_code)
               and (r.all_months or (x.business_date and x.business_date.replace(day=1)) == r.month)]
        assert r.lines == len(own) and r.Total_Revenue == pytest.approx(sum(x.TAXBLEAMT or 0 for x in own))
    for level in {tuple(r[:3]) for r in got}:
        assert sum(r.lines for r in got if tuple(r[:3]) == level) == len(rows)
    assert len({tuple(r[:3]) for r in got}) == 8 and len({tuple(r[:6]) for r in got}) == len(got)
    assert history.sales_subtotals(lines.limit(0)).count() == 0


def test_month_close(lines):
    want = {}
    for r in lines.collect():
        if r.business_date:
            month = r.business_date.replace(day=1)
            closing = dt.datetime.combine((month + dt.timedelta(days=31)).replace(day=1), dt.time()) + dt.timedelta(hours=48)
            figures = want.setdefault((month, r.COMPANY), [0, 0, 0])
            late = r.received_at >= closing
            figures[late] += r.TAXBLEAMT or 0
            figures[2] += late
    want = {k: v for k, v in want.items() if v[2]}
    got = history.month_close_restatements(lines).collect()
    assert {(r.month, r.COMPANY): r.late_lines for r in got} == {k: v[2] for k, v in want.items()} and got
    assert all([r.closed_revenue, r.late_revenue] == pytest.approx(want[r.month, r.COMPANY][:2]) for r in got)


def test_resent_files(spark):
    at = lambda n: dt.datetime(2025, 1, n)
    batches = spark.createDataFrame([(1, "f", at(1)), (2, "f", at(3)), (3, "f", at(2)), (4, "g", at(1)), (5, "f", at(4)), (6, "f", at(4))], "batch_id long, file_name string, received_at timestamp")
    x, y = (None, "x", 1.0, 2.0, None), ("9", "y", None, 2.0, 5.0)
    rows = [(1, *x), (1, *x), (1, *y), (3, *y), (3, *x), (2, *x), (2, *y), (4, *x), (6, *y)]
    sent = spark.createDataFrame(rows, "batch_id long, HSNCODE string, ITNAME string, QTY double, TAXBLEAMT double, GST double")
    assert {tuple(r) for r in history.resent_file_changes(batches, sent).collect()} == {
        (3, 1, *x, 2, 1), (5, 2, *x, 1, 0), (5, 2, *y, 1, 0), (6, 5, *y, 0, 1)}


def test_revenue_drivers(spark):
    day = lambda m: dt.date(2025, m, 9)
    rows = [("A", "p", day(1), 10.0, 100.0), ("A", "p", day(2), 12.0, 180.0), ("A", "gone", day(1), 1.0, 7.0), ("A", "new", day(2), 1.0, 5.0),
            ("A", "p", day(2), -1.0, -15.0), ("B", "q", day(1), 1.0, 3.0), ("A", None, day(4), 2.0, 8.0), ("A", "p", None, 2.0, 8.0)]
    sold = spark.createDataFrame(rows, "COMPANY string, ITNAME string, business_date date, QTY double, TAXBLEAMT double")
    first = lambda m: dt.date(2025, m, 1)
    assert {tuple(r) for r in history.revenue_change_drivers(sold).collect()} == {
        ("A", first(2), 170.0, 107.0, 20.0, 60.0, -17.0), ("B", first(2), 0.0, 3.0, 0.0, 0.0, -3.0),
        ("A", first(3), 0.0, 170.0, 0.0, 0.0, -170.0), ("A", first(4), 8.0, 0.0, 0.0, 0.0, 8.0)}


def test_forecast_is_the_fitted_line(lines):
    rows = [r for r in lines.collect() if r.business_date]
    last = max(r.business_date.month for r in rows)
    got = {r.COMPANY: r for r in history.revenue_forecast_by_company(lines).collect()}
    for company in {r.COMPANY for r in rows}:
        own = [r for r in rows if r.COMPANY == company]
        months = range(min(r.business_date.month for r in own), last + 1)
        slope, base = np.polyfit(months, [sum(r.TAXBLEAMT or 0 for r in own if r.business_date.month == m) for m in months], 1)
        assert got[company].month == dt.date(2025, last + 1, 1) and got[company].months == len(months)
        assert (got[company].monthly_trend, got[company].forecast_revenue) == pytest.approx((slope, base + slope * (last + 1)))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelt_names(spark):
    rng = random.Random(6)
    products = list({"".join(rng.choices("abé1 5", k=rng.randint(1, 7))).strip() or "x" for _ in range(60)}) + ["Urea 50 kg", "Urea 500 kg"]
    lookup = spark.createDataFrame([(p, f"c{len(p)}") for p in products], "PRODUCT string, COMPANY string")
    names = ["".join(rng.choices("abé1 5", k=rng.randint(0, 8))) for _ in range(80)] + ["Uera 50 kg", "URREA  500 kg", "Urea 5000 kg", None, "Uera 50 kg"]
    sold = spark.createDataFrame([(n, "A" if n in products else "Other") for n in names], "ITNAME string, COMPANY string")
    key = lambda n: " ".join(n.lower().split())
    digits = lambda n: [c for c in n if c.isdigit()]
    want = set()
    for n in {n for n in names if n is not None and n not in products} - {n for n in names if n is not None and key(n) in map(key, products)}:
        fits = [(edit_distance(key(n), key(p)), p.encode(), p) for p in products if digits(n) == digits(p)]
        if fits and min(fits)[0] <= 2:
            want.add((n, min(fits)[2], f"c{len(min(fits)[2])}", min(fits)[0], names.count(n)))
    got = [tuple(r) for r in spelling.misspelt_products(sold, lookup).collect()]
    assert len(got) == len(want) and set(got) == want and ("Uera 50 kg", "Urea 50 kg", "c10", 2, 2) in want


def test_number_with_line_break_is_no_number(spark):
    cells = spark.createDataFrame([("5",), ("5\n",), ("-1.5e3",)], "cell string")
    assert [r[0] for r in cells.select(F.col("cell").rlike(NUMBER_PATTERN)).collect()] == [True, False, True]


def test_repeated_batch_with_repeated_row_numbers(spark):
    at = lambda n: dt.datetime(2025, 1, n)
    batches = spark.createDataFrame([(1, "f", at(1)), (2, "f", at(2)), (3, "f", at(3))], "batch_id long, file_name string, received_at timestamp")
    row = lambda b, name: (b, 0, None, name, 1.0, None, 5.0)
    lines = spark.createDataFrame([row(1, "x"), row(1, "x"), row(1, "y"), row(2, "y"), row(2, "x"), row(2, "x"), row(3, "y"), row(3, "y"), row(3, "x")],
                                  "batch_id long, row_no int, HSNCODE string, ITNAME string, QTY double, TAXBLEAMT double, GST double")
    assert [tuple(r) for r in analysis.duplicate_batches(batches, lines).collect()] == [(2, 1, 86_400)]


def test_versions_are_not_shipped_whole(spark):
    batches = spark.createDataFrame([(1, "a", 1), (2, "a", 2)], "batch_id long, file_name string, received_at long")
    lines = spark.createDataFrame([(1, "h", "x", 1.0, 2.0, 5.0), (2, "h", "y", 1.0, 2.0, 5.0)],
                                  "batch_id long, HSNCODE string, ITNAME string, QTY double, TAXBLEAMT double, GST double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = history.resent_file_changes(batches, lines)
        assert "Broadcast" not in changes._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.itname, r.lines_before, r.lines_after) for r in changes.collect()) == [("x", 1, 0), ("y", 0, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)

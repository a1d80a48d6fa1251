"""Line metrics, summary and totals on a hand-checked ledger."""

import math

import pytest

from ledgerlens.operators import metrics as mt
from ledgerlens.operators import report as rp
from ledgerlens.operators import summary as sm
from ledgerlens.plans.ledger import with_ranks_and_score

# (row, name, qty, amount, rate, company): zero and fractional quantities,
# a null name, a null rate, a return and an all-null-amount company.
EDGE = [
    (0, "Alpha 1kg", 2.0, 200.0, 18.0, "Acme"),
    (1, "Alpha 1kg", 2.0, 200.0, 18.0, "Acme"),
    (2, "Shared 1 Lt", 4.0, 400.0, 5.0, "Zen Co"),
    (3, "Beta 500ml", 0.0, 50.0, 12.0, "Acme"),
    (4, "alpha 1kg", 1.0, 100.0, 18.0, "Other"),
    (5, None, 1.0, 30.0, 0.0, "Other"),
    (6, "Gamma  2kg", 2.5, 100.0, None, "Zen Co"),
    (7, "Shared 1 Lt", -1.0, -100.0, 5.0, "Zen Co"),
    (8, "Delta 5kg", 3.0, None, 18.0, "Odd TechProduct Names.csv"),
]
SCHEMA = "line_id long, ITNAME string, QTY double, TAXBLEAMT double, GST double, COMPANY string"

EXPECTED = {  # price, tax, gross, revenue pct, qty pct, score
    0: (100, 36, 236, 81.25, 61.1111, 60), 1: (100, 36, 236, 81.25, 61.1111, 60),
    2: (100, 20, 420, 100, 100, 100), 3: (None, 6, 56, 37.5, 22.2222, 26),
    4: (100, 18, 118, 56.25, 38.8889, 40), 5: (30, 0, 30, 25, 38.8889, 31.6),
    6: (40, None, None, 56.25, 77.7778, 52), 7: (100, -5, -105, 12.5, 11.1111, 0),
    8: (None, None, None, None, 88.8889, None),
}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=1e-4)


@pytest.fixture()
def edge(spark):
    return mt.with_line_amounts(spark.createDataFrame(EDGE, SCHEMA))


def test_line_metrics(edge):
    rows = with_ranks_and_score(edge).collect()
    assert len(rows) == 9
    for r in rows:
        got = (r.PRICE_PER_UNIT, r.GST_AMOUNT, r.TOTAL_WITH_GST, r.REVENUE_PERCENTILE, r.QTY_PERCENTILE,
               r.PERFORMANCE_SCORE)
        assert all(close(g, e) for g, e in zip(got, EXPECTED[r.line_id])), (r.line_id, got)


def test_percentiles_do_not_depend_on_bucketing(edge):
    from ledgerlens.operators.ranking import percentile_rank
    one = {r.line_id: r.P for r in percentile_rank(edge, "QTY", "P", buckets=2).collect()}
    many = {r.line_id: r.P for r in percentile_rank(edge, "QTY", "P", buckets=64).collect()}
    assert one == many


def test_single_line_ledger(spark):
    one = mt.with_line_amounts(spark.createDataFrame([(0, "x", 2.0, 10.0, 18.0, "Other")], SCHEMA))
    r = with_ranks_and_score(one).first()
    assert r.REVENUE_PERCENTILE == 100 and r.QTY_PERCENTILE == 100 and r.PERFORMANCE_SCORE is None


def test_company_summary(edge):
    got = {r.COMPANY: r for r in sm.company_summary(edge).collect()}
    acme = got["Acme"]
    assert (acme.Product_Count, acme.Total_Quantity, acme.Avg_Quantity, acme.Total_Revenue, acme.Avg_Revenue,
            acme.Total_GST, acme.Total_With_GST, acme.Avg_Price_Per_Unit, acme.Market_Share_Pct) == (
        3, 4.0, 1.33, 450.0, 150.0, 78.0, 528.0, 100.0, 45.92)
    zen = got["Zen Co"]
    assert (zen.Total_Quantity, zen.Avg_Quantity, zen.Avg_Revenue, zen.Total_GST, zen.Total_With_GST,
            zen.Avg_Price_Per_Unit, zen.Market_Share_Pct) == (5.5, 1.83, 133.33, 15.0, 315.0, 80.0, 40.82)
    other = got["Other"]
    assert (other.Product_Count, other.Total_Revenue, other.Market_Share_Pct) == (1, 130.0, 13.27)
    odd = got["Odd TechProduct Names.csv"]
    assert (odd.Total_Revenue, odd.Avg_Revenue, odd.Total_GST, odd.Avg_Price_Per_Unit, odd.Market_Share_Pct) == (
        0.0, None, 0.0, None, 0.0)


def test_totals_and_cards(edge):
    t = sm.summary_totals(edge).first()
    assert (t.total_rows, t.total_revenue, t.total_quantity, t.total_gst, t.grand_total, t.total_companies) == (
        9, 980.0, 14, 111.0, 991.0, 4)
    cards = {r.label: r.value for r in rp.kpi_cards(sm.summary_totals(edge)).collect()}
    assert cards == {"TOTAL PRODUCTS": "9", "TOTAL QUANTITY": "14", "TOTAL REVENUE": "Rs.980",
                     "TOTAL GST": "Rs.111", "GRAND TOTAL": "Rs.991", "COMPANIES": "4"}


def test_rankings_and_tables(edge):
    by_rev = [r.line_id for r in rp.top_lines(edge, "TAXBLEAMT").orderBy("position").collect()]
    by_qty = [r.line_id for r in rp.top_lines(edge, "QTY").orderBy("position").collect()]
    assert by_rev == [2, 0, 1, 4, 6, 3, 5, 7, 8]
    assert by_qty == [2, 8, 6, 0, 1, 4, 5, 3, 7]
    table = {r.position: r for r in rp.product_table(rp.top_lines(edge, "QTY"), "quantity").collect()}
    assert (table[9].Qty, table[9].Revenue, table[9].Total) == ("-1", "Rs.-100.00", "Rs.-105.00")
    assert table[2].Revenue is None
    summary = sm.company_summary(edge)
    tops = {r.position: r.Company for r in rp.company_table(rp.top_companies_by_quantity(summary), "q").collect()}
    assert tops == {1: "Zen Co", 2: "Acme", 3: "Odd TechProduct Names.csv", 4: "Other"}


def test_batches_are_independent(spark, edge):
    from pyspark.sql import functions as F
    two = edge.withColumn("batch_id", F.lit(1)).unionByName(edge.withColumn("batch_id", F.lit(2)))
    per = {(r.batch_id, r.line_id): r.REVENUE_PERCENTILE for r in with_ranks_and_score(two, ["batch_id"]).collect()}
    for line_id, exp in EXPECTED.items():
        assert close(per[(1, line_id)], exp[3]) and close(per[(2, line_id)], exp[3])


def test_ranks_in_groups_do_not_depend_on_their_size(spark):
    from ledgerlens.operators.ranking import percentile_ranks
    lines = spark.createDataFrame(
        [(g, i, v) for g, values in ((1, [2.0, 2.0, -1.0, None, 5.0]), (2, [3.0]), (3, [0.0, -0.0, 7.0]), (None, [1.0]))
         for i, v in enumerate(values)], "batch_id long, line_id int, QTY double")
    inside, spread, mixed = (
        {(r.batch_id, r.line_id): r.P for r in percentile_ranks(lines, {"QTY": "P"}, ["batch_id"], lines_per_group=n).collect()}
        for n in (100, 0, 3))
    assert inside == spread == mixed
    assert [inside[1, i] for i in range(5)] == [62.5, 62.5, 25.0, None, 100.0]
    assert inside[3, 0] == inside[3, 1] == 50.0 and inside[None, 0] is None

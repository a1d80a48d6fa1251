"""Hand-worked answers for company groups, batch rankings and report metadata."""

import datetime as dt

from ledgerlens.operators import analysis as an
from ledgerlens.operators import metrics as mt
from ledgerlens.operators import report as rp
from ledgerlens.operators import summary as sm
from ledgerlens.plans.ledger import top_companies, with_ranks_and_score


def test_companies_that_share_products_form_groups(spark):
    # A-B share p, B-C share q, so A and C belong together without a common
    # product; D-E share r; F shares nothing; one row is repeated.
    rows = [("p", "A"), ("p", "B"), ("p", "B"), ("q", "B"), ("q", "C"), ("r", "E"), ("r", "D"), ("s", "F")]
    groups = an.company_overlap_groups(spark.createDataFrame(rows, "PRODUCT string, COMPANY string"))
    assert {tuple(r) for r in groups.collect()} == {
        ("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 2), ("E", "D", 2)}


def test_no_shared_products_give_no_groups(spark):
    alone = spark.createDataFrame([("p", "A"), ("q", "B")], "PRODUCT string, COMPANY string")
    assert an.company_overlap_groups(alone).count() == 0


def test_top_companies_of_each_batch(spark):
    rows = [(1, "x", "A", 1.0, 100.0, 5.0), (1, "y", "B", 9.0, 40.0, 5.0), (1, "z", "B", 1.0, 50.0, 5.0),
            (2, "x", "B", 2.0, 10.0, 5.0)]
    lines = mt.with_line_amounts(spark.createDataFrame(
        rows, "batch_id long, ITNAME string, COMPANY string, QTY double, TAXBLEAMT double, GST double"))
    best = top_companies(sm.company_summary(lines, ["batch_id"]), ["batch_id"])
    assert {(r.batch_id, r.ranking, r.position, r.COMPANY) for r in best.collect()} == {
        (1, "revenue", 1, "A"), (1, "revenue", 2, "B"), (1, "quantity", 1, "B"), (1, "quantity", 2, "A"),
        (2, "revenue", 1, "B"), (2, "quantity", 1, "B")}


def test_report_metadata_names_the_day(spark):
    row = rp.report_metadata(spark, dt.datetime(2024, 3, 5, 7, 8, 9)).first()
    assert row.generated_on == "Generated on March 05, 2024 at 07:08:09"
    assert row.report_name == "Sales_Analysis_2024_03_05"
    assert row.report_date == dt.date(2024, 3, 5)


def test_ranks_from_plain_sales_equal_those_from_the_lines(spark):
    sales = spark.createDataFrame([(1, 2.0, 10.0), (2, 2.0, None), (3, None, 10.0), (4, 5.0, -3.0)],
                                  "line_id long, QTY double, TAXBLEAMT double")
    lines = sales.selectExpr("*", "'A' AS COMPANY")
    assert set(with_ranks_and_score(lines, sales=sales).collect()) == set(with_ranks_and_score(lines).collect())


def test_totals_follow_from_company_sums(spark):
    from ledgerlens.operators import summary as sm
    lines = spark.createDataFrame(
        [(1, "A", "x", 1.5, 0.1, 0.2, 0.3, 0.4), (1, "B", None, 2.0, 1e13, None, float("nan"), None),
         (1, "A", "y", None, 0.2, 0.1, 0.1, 0.1), (2, "A", "x", -3.9, None, None, None, None)],
        "batch_id int, COMPANY string, ITNAME string, QTY double, TAXBLEAMT double, GST_AMOUNT double,"
        " TOTAL_WITH_GST double, PRICE_PER_UNIT double")
    for rows, by in ((lines, ["batch_id"]), (lines, []), (lines.limit(0), [])):
        assert (sorted(sm.totals_from_sums(sm.company_sums(rows, by), by).collect())
                == sorted(sm.summary_totals(rows, by).collect()))

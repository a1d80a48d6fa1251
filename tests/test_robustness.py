"""One odd input never stops a job or changes what the others get."""

import datetime
import json
import os

import pytest

from ledgerlens.operators.lookup import product_lookup
from ledgerlens.plans.ledger import company_lines, latest_reports
from ledgerlens.plans.payloads import publish_payload_reports
from ledgerlens.plans.uploads import publish_file_reports
from ledgerlens.operators import summary as sm
from ledgerlens.sources import catalog as cat
from ledgerlens.sources import payloads as pl
from ledgerlens.sources import uploads as up
from ledgerlens.streaming import payload_stream as ps

AT = datetime.datetime(2025, 1, 1)
PAYLOAD_SCHEMA = "payload_id long, received_at timestamp, sent_at timestamp, body string"
HEADER = "ITNAME,QTY,TAXBLEAMT,GST\n"


def requests(spark, bodies):
    return spark.createDataFrame([(i, AT, AT, b) for i, b in bodies.items()], PAYLOAD_SCHEMA)


def files(spark, contents):
    return spark.createDataFrame([(i, f"f{i}.csv", c.encode()) for i, c in contents.items()],
                                 "file_id long, file_name string, content binary")


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame([("Alpha", "Acme", "Acme_Products.csv")],
                                 "PRODUCT string, COMPANY string, SOURCE_FILE string")


def test_quoted_line_breaks_and_lone_carriage_returns(spark):
    text = HEADER + '"two\nlines",1,10,5\r\n"a ""b""\r\nc",2,20,5\nlone\rreturn,3,30,5\n\n5" pipe,4,40,5'
    got = [(r.row_no, r.ITNAME, r.QTY) for r in up.read_sales(files(spark, {1: text})).orderBy("row_no").collect()]
    assert got == [(0, "two\nlines", 1.0), (1, 'a "b"\r\nc', 2.0), (2, "lone\rreturn", 3.0), (3, '5" pipe', 4.0)]


def test_long_quoted_cell_in_a_file(spark):
    cell = "a\n" * 30_000 + '""' * 5_000
    got = up.read_sales(files(spark, {1: f'{HEADER}"{cell}",1,2,3\n', 2: HEADER + "x,1,2,3\n"})).collect()
    assert {r.file_id: len(r.ITNAME) for r in got} == {1: 65_000, 2: 1}


def test_numbers_keep_their_text_and_repeated_keys_their_last_value(spark):
    body = '{"data": [{"a": 18.00, "b": 1e5, "a": 18724490.71, "c": {"d": [1.50, null]}, "e": true}, 7]}'
    got = {r.record_no: r.fields for r in pl.explode_records(requests(spark, {1: body})).collect()}
    assert got == {0: {"a": "18724490.71", "b": "1e5", "c": '{"d":[1.50,null]}', "e": "true"}, 1: None}


def test_broken_bodies_are_malformed(spark):
    bodies = {1: "[NaN]", 2: "[" * 100_000, 3: None, 4: '["\\ud800"]', 5: '[{"k": "\\ud800"}]'}
    got = {r.payload_id: r.shape for r in pl.unwrap_payloads(requests(spark, bodies)).collect()}
    assert got == {1: "malformed", 2: "malformed", 3: "malformed", 4: "array", 5: "array"}


def test_huge_amount_beside_a_good_request(spark, lookup):
    def body(qty):
        return json.dumps([{"ITNAME": "Alpha", "QTY": qty, "TAXBLEAMT": 100.5, "GST": 18}])
    payloads = requests(spark, {1: body(2), 2: body(1e25), 3: body(-1e300)})
    lines = company_lines(pl.accepted_lines(pl.checked_payloads(payloads)), lookup)
    totals = {r.payload_id: r for r in sm.summary_totals(lines, ["payload_id"]).collect()}
    assert (totals[1].total_quantity, totals[1].total_revenue) == (2, 100.5)
    assert totals[2].total_quantity == 2**63 - 1 and totals[3].total_quantity == -2**63
    summary = {r.payload_id: r for r in sm.company_summary(lines, ["payload_id"]).collect()}
    assert summary[1].Total_Quantity == 2.0 and summary[2].Total_Quantity == 1e25
    assert summary[2].Avg_Quantity == 1e25 and summary[2].Market_Share_Pct == 100.0


def test_header_only_file_replaces_an_older_one(spark, caplog):
    rows = [("Acme_Product_Names.csv", 0, "Product Name"),
            ("Acme_Products.csv", 0, "Product Name"), ("Acme_Products.csv", 1, "Old"),
            ("Zen_Products.csv", 0, "Product Name"), ("Zen_Products.csv", 1, "Kept"),
            ("Lost_Products.csv", 1, "No header")]
    rows.append(("Zen_Product_Names.csv", 0, "Product Name"))
    lines = spark.createDataFrame(rows, "file_name string, line_no int, text string")
    newer = lines.union(spark.createDataFrame([("Acme__Products.csv", 0, "x")], lines.schema))
    assert {r.PRODUCT for r in product_lookup(cat.current_catalog(newer)).collect()} == {"Old", "Kept"}
    # "Acme_Products.csv" sorts after "Acme_Product_Names.csv"; emptied, it leaves Acme without products.
    emptied = lines.where("text != 'Old'").union(
        spark.createDataFrame([("Acme_Product_Names.csv", 1, "Older")], lines.schema))
    assert {r.PRODUCT for r in product_lookup(cat.current_catalog(emptied)).collect()} == {"Kept"}
    assert cat.log_unreadable(lines) == 1 and "Lost_Products.csv" in caplog.text


def test_rerun_of_one_file_replaces_its_report_only(spark, lookup, scratch):
    first = {1: HEADER + "Alpha,1,10,5\n", 2: HEADER + "Alpha,2,20,5\n", 3: "nothing"}
    outcomes = publish_file_reports(files(spark, first), lookup, scratch, AT)
    assert {r.file_id: (r.status, r.reason) for r in outcomes.collect()} == {
        1: ("ok", None), 2: ("ok", None), 3: ("rejected", "missing_columns")}
    publish_file_reports(files(spark, {2: HEADER + "Alpha,2,99,5\nBeta,1,1,5\n"}), lookup, scratch, AT)
    totals = latest_reports(spark, scratch, "totals", "file_id", AT.date()).collect()
    assert {r.file_id: (r.total_rows, r.total_revenue) for r in totals} == {1: (1, 10.0), 2: (2, 100.0)}
    summary = latest_reports(spark, scratch, "company_summary", "file_id", AT.date()).collect()
    assert sorted((r.file_id, r.COMPANY, r.position) for r in summary) == [
        (1, "Acme", 1), (2, "Acme", 1), (2, "Other", 2)]


def test_request_reports_without_any_accepted_request(spark, lookup, scratch):
    outcomes = publish_payload_reports(requests(spark, {1: "oops"}), lookup, scratch, AT).collect()
    assert [(r.status, r.reason, r.total_rows) for r in outcomes] == [("rejected", "malformed", None)]


def test_stream_without_rejects_has_an_empty_quarantine(spark, scratch):
    body = '[{"ITNAME": "Alpha", "QTY": 1, "TAXBLEAMT": 10, "GST": 5}]'
    requests(spark, {1: body, 2: body}).repartition(2).write.parquet(os.path.join(scratch, "payloads.parquet"))
    spark.createDataFrame([("Acme_Products.csv", 0, "Product Name"), ("Acme_Products.csv", 1, "Alpha")],
                          "file_name string, line_no int, text string").write.parquet(
        os.path.join(scratch, "catalog_lines.parquet"))
    out = ps.run_payload_stream(spark, scratch, out_dir="file:" + os.path.join(scratch, "out"))
    assert ps.stream_rejects(spark, out).count() == 0
    totals = ps.stream_running_totals(spark, out).collect()
    assert [(r.COMPANY, r.lines, r.Total_Revenue, r.payloads) for r in totals] == [("Acme", 2, 20.0, 2)]

"""Report pages per input and the combined sales table on small inputs."""

import datetime
import os

import pytest

from ledgerlens.plans.ledger import latest_reports
from ledgerlens.plans.pages import publish_pages
from ledgerlens.plans.sales_fact import sales_fact_build

HEADER = "ITNAME,QTY,TAXBLEAMT,GST\n"
BODY = '[{"ITNAME": "Alpha", "QTY": 2, "TAXBLEAMT": 1000, "GST": 18}]'
FILES = "file_id long, file_name string, uploaded_at timestamp, content binary"
REQUESTS = "payload_id long, received_at timestamp, sent_at timestamp, body string"


def at(day, hour=9):
    return datetime.datetime(2025, 3, day, hour, 7, 3)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame([("Alpha", "Acme", "Acme_Products.csv")],
                                 "PRODUCT string, COMPANY string, SOURCE_FILE string")


def test_pages_of_each_input_and_a_rerun(spark, lookup, scratch):
    def files(*rows):
        return spark.createDataFrame([(i, f"f{i}.csv", when, text.encode()) for i, when, text in rows], FILES)

    # Request 1 arrives twice; request 2 is no sales data.
    requests = spark.createDataFrame(
        [(1, at(5, 23), None, BODY), (1, at(5), None, BODY), (2, at(5), None, "oops")], REQUESTS)
    pages = publish_pages(files((1, at(5), HEADER + "Alpha,1,10,5\n,3,,5\n"), (2, at(5), "no header")),
                          requests, lookup, scratch).collect()
    got = {(r.source, r.source_id, r.section, r.position): r.cells for r in pages}
    assert len(got) == len(pages)
    assert {k[:2] for k in got} == {("upload", 1), ("payload", 1)}
    assert got["payload", 1, "heading", 1] == ["Generated on March 05, 2025 at 09:07:03"]
    assert got["payload", 1, "kpi_cards", 3] == ["TOTAL REVENUE", "Rs.1,000"]
    assert got["upload", 1, "lines_by_quantity", 1] == [None, "Other", "3", None, None, None]
    assert got["upload", 1, "companies_by_revenue", 1][:3] == ["Acme", "1", "1"]
    assert got["payload", 1, "top_performers", 3] == ["Top Company by Revenue", "Acme", None, "Rs.1,000.00", "100.00%"]

    publish_pages(files((1, at(5), HEADER + "Alpha,1,99,5\n")), requests.limit(0), lookup, scratch)
    day = latest_reports(spark, scratch, "pages", ["source", "source_id"], at(5).date()).where("section = 'kpi_cards'")
    assert {(r.source, r.cells[1]) for r in day.where("position = 3").collect()} == {
        ("upload", "Rs.99"), ("payload", "Rs.1,000")}


def test_each_sale_counts_once(spark, scratch):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))

    day = at(1).date()
    save("catalog_lines", [("Acme_Products.csv", 0, "Product Name"), ("Acme_Products.csv", 1, "Alpha")],
         "file_name string, line_no int, text string")
    # Batch 2 repeats batch 1; batch 3 has the same lines in another file; batch 4 is not listed.
    save("ledger_batches", [(1, "a", at(1), day), (2, "a", at(2), day), (3, "b", at(2), None)],
         "batch_id long, file_name string, received_at timestamp, business_date date")
    lines = [(10 * b + n, b, n, None, "Alpha", 1.0, 100.0, 5.0) for b in (1, 2, 3, 4) for n in (0, 1)]
    save("ledger_lines", lines, "line_id long, batch_id long, row_no int, hsncode string, itname string, qty double, "
                                "taxbleamt double, gst double")
    save("payloads", [(1, at(5), None, BODY), (1, at(4), None, BODY)], REQUESTS)
    text = (HEADER + "Beta,1,10,5\n").encode()
    save("upload_files", [(7, "x.csv", at(3), text), (8, "x.csv", at(2), text), (9, "y.csv", at(3), text)], FILES)
    save("legacy_workbooks", [(20, "z.xls", at(3), b"damaged")], FILES)

    out = os.path.join(scratch, "out")
    for _ in range(2):
        got = {(r.source, r.source_id, r.row_id): (r.sale_date, r.COMPANY, r.TOTAL_WITH_GST)
               for r in sales_fact_build(spark, scratch, out).collect()}
    assert got == {
        ("ledger", 1, 10): (day, "Acme", 105.0), ("ledger", 1, 11): (day, "Acme", 105.0),
        ("ledger", 3, 30): (None, "Acme", 105.0), ("ledger", 3, 31): (None, "Acme", 105.0),
        ("ledger", 4, 40): (None, "Acme", 105.0), ("ledger", 4, 41): (None, "Acme", 105.0),
        ("payload", 1, 0): (at(4).date(), "Acme", 1180.0),
        ("upload", 8, 0): (at(2).date(), "Other", 10.5), ("upload", 9, 0): (at(3).date(), "Other", 10.5)}
    left_out = spark.read.parquet(os.path.join(out, "left_out")).collect()
    assert {tuple(r) for r in left_out} == {("ledger", 2, 1), ("upload", 7, 8)}

"""Request bodies and uploaded files: accepted lines and rejection reasons."""

import datetime
import io
import json
import zipfile

import pandas as pd
import pyarrow as pa

from ledgerlens.sources import json_bodies
from ledgerlens.sources import payloads as pl
from ledgerlens.sources import uploads as up
from ledgerlens.sources import xlsx

# Three sales records with invented products and amounts; one quantity is text.
RECORDS = [{"HSNCODE": "31021000", "ITNAME": "Testurea 45kg", "QTY": 7, "TAXBLEAMT": 1925.5, "GST": 5},
           {"HSNCODE": "12099190", "ITNAME": "Sampleseed 20g", "QTY": 12, "TAXBLEAMT": 318, "GST": 0},
           {"HSNCODE": "38083000", "ITNAME": "Demoweed 2 Lt", "QTY": "4.0", "TAXBLEAMT": 2650, "GST": 12}]
R = json.dumps(RECORDS)

BODIES = {
    1: (R, None), 2: (json.dumps({"data": RECORDS}), None), 3: (json.dumps({"data": R}), None),
    4: (json.dumps({"data": "=" + R}), None),
    5: (json.dumps([{"ITNAME": "x", "QTY": 1, "NAMT": 5, "PER": 18}]), None),
    6: ("[]", ("no_data", None)), 7: ('{"data": []}', ("no_data", "data")),
    8: ('{"data": null}', ("no_data", "data")), 9: (json.dumps({"rows": RECORDS}), ("no_data", "rows")),
    10: ('{"data": "=oops"}', ("malformed", None)), 11: ('{"data": ""}', ("malformed", None)),
    12: ("not json", ("malformed", None)),
    13: ('[{"ITNAME": "x", "QTY": 1}]', ("missing_columns", "TAXBLEAMT, GST")),
    14: (json.dumps([{"ITNAME": "x", "QTY": 1, "NAMT": 5, "TAXBLEAMT": 5, "GST": 1}]),
         ("duplicate_columns", "TAXBLEAMT")),
    15: (json.dumps([{"ITNAME": "x", "QTY": "many", "TAXBLEAMT": 5, "GST": 1}]), ("bad_number", None)),
    16: ("[1, 2]", ("malformed", None)),
}


def payloads(spark):
    at = datetime.datetime(2025, 1, 1)
    rows = [(pid, at, None, body) for pid, (body, _) in BODIES.items()]
    rows.append((1, at + datetime.timedelta(hours=2), None, BODIES[1][0]))   # a redelivery
    return spark.createDataFrame(rows, "payload_id long, received_at timestamp, sent_at timestamp, body string")


def test_rejects(spark):
    got = {r.payload_id: (r.reason, r.detail) for r in pl.reject_payloads(payloads(spark)).collect()}
    assert got == {pid: exp for pid, (_, exp) in BODIES.items() if exp is not None}


def test_shapes_and_lines(spark):
    shapes = {r.payload_id: (r.shape, r.record_count) for r in pl.unwrap_payloads(payloads(spark)).collect()}
    assert shapes[1] == ("array", 3) and shapes[2] == ("data_array", 3)
    assert shapes[3] == ("data_string", 3) and shapes[4] == ("data_eq_string", 3)
    assert shapes[8] == ("data_other", None) and shapes[12] == ("malformed", None)
    lines = pl.accepted_lines(pl.checked_payloads(payloads(spark)))
    got = sorted((r.payload_id, r.record_no, r.ITNAME, r.QTY, r.TAXBLEAMT, r.GST) for r in lines.collect())
    assert len(got) == 13
    assert (1, 2, "Demoweed 2 Lt", 4.0, 2650.0, 12.0) in got
    assert (5, 0, "x", 1.0, 5.0, 18.0) in got


def test_normalized_columns_keep_first_appearance(spark):
    cols = {r.payload_id: (r.columns, r.clash) for r in pl.normalize_columns(payloads(spark)).collect()}
    assert cols[2] == (["HSNCODE", "ITNAME", "QTY", "TAXBLEAMT", "GST"], False)
    assert cols[14] == (["ITNAME", "QTY", "TAXBLEAMT", "TAXBLEAMT", "GST"], True)


def make_xlsx(rows):
    """A minimal workbook with shared strings, built for the test."""
    strings, cells_xml = [], []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if value is None:
                continue
            if isinstance(value, str):
                strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings)
                   + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells_xml)}</sheetData>'
                   "</worksheet>")
    return buf.getvalue()


def test_uploads(spark):
    files = [
        (1, "a.csv", "﻿ITNAME,QTY,NAMT,PER,EXTRA\r\nAlpha 1kg,2,200,18,x\r\n\r\n\"B, c\",NA,,5,y\r\n".encode()),
        (2, "b.CSV", b"HSNCODE,ITNAME,QTY,TAXBLEAMT,GST\n3808,x,many,1,1\n"),
        (3, "c.csv", b"ITNAME,QTY,TAXBLEAMT\nx,1,1\n"),
        (4, "d.csv", b"ITNAME,QTY,TAXBLEAMT,GST,NAMT\nx,1,1,1,1\n"),
        (5, "e.csv", b"ITNAME,QTY,TAXBLEAMT,GST\n"),
        (6, "f.xlsx", make_xlsx([["HSNCODE", "ITNAME", "QTY", "TAXBLEAMT", "GST"],
                                 ["3808", "Gamma  2kg", 2.5, 100, None], [None, "Delta", 1, 10.5, 12]])),
        (7, "g.xls", b"\xd0\xcf\x11\xe0"),
        (8, "h.csv", b"\xff\xfe\x00bad"),
        (9, "i.xlsx", b"not a zip"),
    ]
    df = spark.createDataFrame(files, "file_id long, file_name string, content binary")
    reasons = {r.file_id: r.reason for r in up.file_outcomes(df).collect()}
    assert reasons == {1: None, 2: "bad_number", 3: "missing_columns", 4: "duplicate_columns",
                       5: "missing_columns", 6: None, 7: "unsupported_type", 8: "unreadable", 9: "unreadable"}
    lines = sorted(tuple(r) for r in up.read_sales(df).collect())
    assert lines == [(1, 0, None, "Alpha 1kg", 2.0, 200.0, 18.0), (1, 1, None, "B, c", None, None, 5.0),
                     (6, 0, "3808", "Gamma  2kg", 2.5, 100.0, None), (6, 1, None, "Delta", 1.0, 10.5, 12.0)]


def test_very_long_quoted_cell(spark):
    from pyspark.sql import functions as F

    from ledgerlens.functions.csvtext import csv_cells

    line = 'x,"' + "a" * 50_000 + '""' * 5_000 + '",z'
    cells = spark.createDataFrame([(line,)], "line string").select(csv_cells(F.col("line")).alias("c")).first().c
    assert cells == ["x", "a" * 50_000 + '"' * 5_000, "z"]


def test_damaged_workbook_is_unreadable():
    import pytest

    from ledgerlens.sources.xlsx import UnreadableWorkbook, first_sheet_rows

    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/sharedStrings.xml", "<sst>" + "<si/>" * 500 + "</sst>")
    damaged = bytearray(held.getvalue())  # corrupted on purpose, inside the compressed data
    damaged[50:60] = b"\xff" * 10
    with pytest.raises(UnreadableWorkbook):
        first_sheet_rows(bytes(damaged))


def test_bodies_are_decoded_a_little_at_a_time():
    # Request bodies made up for the test.
    bodies = ['[{"ITNAME": "%s"}]' % ("x" * 400_000), None, "[]", '{"data": [{"QTY": 1.50}]}'] * 6
    parts = list(json_bodies.decode_rows(iter([pa.record_batch({"payload_id": list(range(24)), "body": bodies})])))
    assert len(parts) > 1 and all(p.num_rows and p.column("body").nbytes < 2 * json_bodies.TEXT_AT_ONCE for p in parts)
    rows = [r for p in parts for r in p.to_pylist()]
    assert [r["payload_id"] for r in rows] == list(range(24))
    assert [r["shape"] for r in rows[:4]] == ["array", "malformed", "array", "data_array"]
    assert rows[3]["elements"] == [[("QTY", "1.50")]]


def test_workbooks_are_decoded_a_little_at_a_time():
    # Made up for this test: every workbook decodes to a header and 999 rows of ten cells.
    files = pd.DataFrame({"file_id": range(20), "content": [b"workbook"] * 20})
    parts = list(xlsx.batch_decoder(lambda content: [["cell"] * 10 for _ in range(1000)])(iter([files])))
    assert [i for part in parts for i in part["file_id"]] == list(range(20))
    assert all(len(part) * 10_000 < xlsx.CELLS_AT_ONCE + 10_000 for part in parts)
    assert all(len(rows) == 999 for part in parts for rows in part["rows"])

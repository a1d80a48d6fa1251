"""Legacy binary workbooks, built here record by record."""

import datetime
import os
import struct

import pytest

from ledgerlens.plans import uploads as up
from ledgerlens.sources import xls
from ledgerlens.sources.xlsx import UnreadableWorkbook

END, FREE = 0xFFFFFFFE, 0xFFFFFFFF


def record(kind, body=b""):
    return struct.pack("<HH", kind, len(body)) + body


def cell(kind, row, column, body=b""):
    return record(kind, struct.pack("<HHH", row, column, 0) + body)


def text(value, wide=False):
    return struct.pack("<HB", len(value), wide) + value.encode("utf-16-le" if wide else "latin-1")


def compound_file(stream):
    """A compound file with one stream: allocation table, directory, records."""
    count = max(-(-len(stream) // 512), 8)
    table = [0xFFFFFFFD, END, *range(3, count + 2), END]
    header = (b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + bytes(16) + struct.pack("<5H", 62, 3, 0xFFFE, 9, 6) + bytes(6)
              + struct.pack("<9I", 0, 1, 1, 0, 4096, END, 0, END, 0) + struct.pack("<109I", 0, *[FREE] * 108))

    def entry(name, kind, start, size):
        raw = (name + "\0").encode("utf-16-le")
        return raw.ljust(64, b"\0") + struct.pack("<HBB", len(raw), kind, 1) + bytes(48) + struct.pack("<IQ", start, size)

    directory = entry("Root Entry", 5, END, 0) + entry("Workbook", 2, 2, count * 512)
    return (header + struct.pack("<128I", *table, *[FREE] * (128 - len(table))) + directory.ljust(512, b"\0")
            + stream.ljust(count * 512, b"\0"))


def workbook():
    # The third string is cut after "Ure" and goes on in two bytes a character.
    first = struct.pack("<II", 4, 4) + text("ITNAME") + text("QTY") + struct.pack("<HB", 8, 0) + b"Ure"
    rest = b"\x01" + "a 5€k".encode("utf-16-le") + text("GST")
    strings = record(0xFC, first) + record(0x3C, rest)
    sheet = (record(0x809, bytes(16))
             + cell(0xFD, 0, 0, struct.pack("<I", 0)) + cell(0xFD, 0, 1, struct.pack("<I", 1))
             + cell(0x204, 0, 2, text("TAXBLEAMT")) + cell(0xFD, 0, 3, struct.pack("<I", 3))
             + cell(0xFD, 2, 0, struct.pack("<I", 2))
             # -3, 12.34 in hundredths, 18 as the upper half of a double
             + record(0xBD, struct.pack("<HH", 2, 1) + struct.pack("<HI", 0, (-3 << 2) & 0xFFFFFFFF | 2)
                      + struct.pack("<HI", 0, 1234 << 2 | 3)
                      + struct.pack("<HI", 0, struct.unpack("<II", struct.pack("<d", 18.0))[1]) + struct.pack("<H", 3))
             + cell(0x201, 3, 0) + cell(0x203, 3, 2, struct.pack("<d", 648.51)) + record(0x0A))
    other = record(0x809, bytes(16)) + cell(0x204, 0, 0, text("notes")) + record(0x0A)

    def start(at):
        names = [record(0x85, struct.pack("<IBB", n, 0, 0) + b"\x01\x00" + s) for n, s in zip(at, (b"A", b"B"))]
        return record(0x809, bytes(16)) + b"".join(names) + strings + record(0x0A)

    size = len(start((0, 0)))
    return compound_file(start((size, size + len(sheet))) + sheet + other)


def test_cells_of_the_first_sheet():
    assert xls.first_sheet_rows(workbook()) == [
        ["ITNAME", "QTY", "TAXBLEAMT", "GST"], ["Urea 5€k", "-3", "12.34", "18"], [None, None, "648.51"]]


@pytest.mark.parametrize("keep", [0, 7, 100, 600, 1500, 2000, 4000])
def test_cut_off_workbooks_are_unreadable(keep):
    with pytest.raises(UnreadableWorkbook):
        xls.first_sheet_rows(workbook()[:keep])


def test_good_workbook_beside_damaged_ones(spark, scratch):
    at = datetime.datetime(2025, 1, 1)
    good = workbook()
    rows = [(1, "a.xls", at, good), (2, "b.XLS", at, good[:1500]), (3, "c.xls", at, b""), (4, "d.csv", at, good)]
    spark.createDataFrame(rows, "file_id long, file_name string, uploaded_at timestamp, content binary").write.parquet(
        os.path.join(scratch, "legacy_workbooks.parquet"))
    lines = up.read_sales_legacy_workbooks(spark, scratch, os.path.join(scratch, "out"))
    assert {tuple(r) for r in lines.collect()} == {
        (1, 0, None, "Urea 5€k", -3.0, 12.34, 18.0), (1, 1, None, None, None, 648.51, None)}
    rejected = spark.read.parquet(os.path.join(scratch, "out", "rejected_files"))
    assert {tuple(r) for r in rejected.collect()} == {(2, "unreadable"), (3, "unreadable")}

"""Cell text of the first sheet of an .xlsx workbook.

A workbook is a zip archive of XML parts.  This reads the first sheet named
in ``xl/workbook.xml`` (through its relationship target), resolves shared
and inline strings, keeps numbers as written in the cell and places cells by
their column letters, so cells left out of the file come back empty.  It is
called on executors, one workbook at a time, by ``mapInPandas``.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from xml.etree import ElementTree

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


PARSED_SCHEMA = "file_id long, readable boolean, header array<string>, rows array<array<string>>"
PARSED_COLUMNS = ["file_id", "readable", "header", "rows"]
# Cells that a task holds in decoded form at a time; a single workbook stays whole.
CELLS_AT_ONCE = 50_000


class UnreadableWorkbook(ValueError):
    pass


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """All text runs under a string item, joined."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    if sheet is None:
        raise UnreadableWorkbook("no sheet")
    rel_id = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise UnreadableWorkbook("first sheet not found")


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of cell text (None for empty cells).

    Rows without any cell are left out.  Raises ``UnreadableWorkbook`` when
    the bytes are not a readable workbook.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        names = set(zf.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{_MAIN}si")]
        sheet = ElementTree.fromstring(zf.read(_first_sheet_path(zf)))
    except (zipfile.BadZipFile, zlib.error, KeyError, ElementTree.ParseError, OSError, EOFError,
            NotImplementedError, RuntimeError, ValueError) as exc:
        raise UnreadableWorkbook(str(exc)) from exc
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{_MAIN}row"):
        cells: dict[int, str | None] = {}
        nxt = 0
        for c in row.iter(f"{_MAIN}c"):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            idx = _column_index(m.group(1)) if m else nxt
            nxt = idx + 1
            kind = c.get("t", "n")
            if kind == "inlineStr":
                node = c.find(f"{_MAIN}is")
                value = _text(node) if node is not None else None
            else:
                v = c.find(f"{_MAIN}v")
                value = v.text if v is not None else None
                if kind == "s" and value is not None:
                    try:
                        value = shared[int(value)]
                    except (ValueError, IndexError) as exc:
                        raise UnreadableWorkbook("bad shared string index") from exc
            cells[idx] = value
        if cells:
            width = max(cells) + 1
            rows.append([cells.get(i) for i in range(width)])
    return rows


def batch_decoder(read_rows):
    """``mapInPandas`` body that reads each workbook with ``read_rows``:
    (file_id, content) batches to (file_id, readable, header, rows).

    Decoded cells take many times the room of the packed file, so workbooks are
    handed on as soon as they hold ``CELLS_AT_ONCE`` cells together."""
    def decode(batches):
        import pandas as pd

        for pdf in batches:
            out, cells = [], 0
            for file_id, content in zip(pdf["file_id"], pdf["content"]):
                try:
                    rows = read_rows(bytes(content))
                    ok = True
                except UnreadableWorkbook:
                    rows, ok = [], False
                out.append((file_id, ok, rows[0] if rows else None, rows[1:] if rows else None))
                cells += sum(map(len, rows))
                if cells >= CELLS_AT_ONCE:
                    yield pd.DataFrame(out, columns=PARSED_COLUMNS)
                    out, cells = [], 0
            if out:
                yield pd.DataFrame(out, columns=PARSED_COLUMNS)
    return decode

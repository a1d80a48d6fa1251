"""CSV records and cells from text, evaluated inside the JVM.

A line is split on commas outside double quotes; a quoted cell loses its
quotes and doubled quotes become one.  The split is a regular expression
over the line with a comma put in front, so every cell is found right after
a comma and empty cells are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive, so that a long cell needs no backtracking stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_CELL = rf',({_QUOTED}|[^,]*+)'
# A record runs to the first line feed outside quotes, or to the end.
_FIELD = rf'(?:{_QUOTED}[^,\n]*+|[^,\n]*+)'
_RECORD = rf'{_FIELD}(?:,{_FIELD})*+(?:\n|\z)'


def _unquote(cell: Column) -> Column:
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(cell)


def csv_cells(line: Column) -> Column:
    """array<string> of the cells of one CSV line (an empty line gives [])."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1)
    return F.transform(raw, _unquote)


def csv_records(text: Column) -> Column:
    """array<string> of the records of a CSV text, without their LF or CRLF.

    A line break inside a quoted cell belongs to the cell, and so does a
    carriage return that no line feed follows."""
    records = F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0))
    return F.transform(records, lambda r: F.regexp_replace(r, r"\r?\n\z", ""))


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(text, r"^\x{feff}", "")

"""Text helpers shared by the catalog, upload and payload readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that the spreadsheet/CSV convention reads as "missing".
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Characters that count as whitespace when names are stripped: ASCII
# whitespace, the information separators, NEL and every Unicode space,
# line and paragraph separator (no-break spaces included).
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"
OUTER_WHITESPACE = rf"^{_WS}+|{_WS}+$"
ANY_WHITESPACE = rf"{_WS}+"

# A number as typed in a sales file or request: sign, digits, fraction,
# exponent, and nothing after it, not even a line break.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def strip_unicode(col: Column) -> Column:
    """Remove all leading and trailing Unicode whitespace."""
    return F.regexp_replace(col, OUTER_WHITESPACE, "")


def is_missing_token(col: Column) -> Column:
    """True when the cell is empty or exactly one of the missing tokens."""
    return col.isin(MISSING_TOKENS)


def null_if_missing(col: Column) -> Column:
    """The cell, or NULL when it is empty or a missing token."""
    return F.when(col.isNull() | is_missing_token(col), F.lit(None)).otherwise(col)


def is_number_text(col: Column) -> Column:
    return col.rlike(NUMBER_PATTERN)


def name_key(col: Column) -> Column:
    """Loose form of a product name: lower case, whitespace runs as one
    space, no outer whitespace."""
    return F.lower(F.regexp_replace(strip_unicode(col), ANY_WHITESPACE, " "))

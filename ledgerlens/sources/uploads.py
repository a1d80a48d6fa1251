"""Uploaded sales files (CSV and workbooks) as typed sales lines.

Each upload is one row ``(file_id, file_name, content)``.  A file is read
whole inside its own row: CSV text is split into lines and cells with JVM
string functions; workbooks are decoded on executors by ``mapInPandas``.
Both give a header and an array of data rows per file, and one set of
array checks decides, per file, whether it is accepted: every required
column present, no name twice after aliasing, and every measure cell empty,
a missing token or a number.  Accepted files are exploded into one row per
data row; rejected ones get a reason.  Nothing is shuffled until the lines
meet the catalog.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.csvtext import csv_cells, csv_records, strip_bom
from ..functions.text import NUMBER_PATTERN, is_missing_token, null_if_missing
from ..operators.stages import settle
from .payloads import COLUMN_ALIASES, MEASURE_COLUMNS, REQUIRED_COLUMNS
from . import xls, xlsx

# The workbook decoders travel to executors with the task, so they need no
# copy of this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(xls)

READABLE_TYPES = ["csv", "xlsx"]
LINE_COLUMNS = ["file_id", "row_no", "HSNCODE", "ITNAME", "QTY", "TAXBLEAMT", "GST"]
PARSED_SCHEMA = xlsx.PARSED_SCHEMA


def file_type(file_name: Column) -> Column:
    """Lower-cased extension after the last '.', or '' without one."""
    return F.lower(F.regexp_extract(file_name, r"\.([^./]*)$", 1))


def parse_csv(files: DataFrame) -> DataFrame:
    """CSV uploads as ``file_id, readable, header, rows``.

    Bytes that are not valid UTF-8 make the file unreadable.  A leading
    byte-order mark is dropped; lines end in LF or CRLF outside quotes; blank
    lines are skipped; the first line is the header.
    """
    text = F.col("content").cast("string")
    readable = F.is_valid_utf8(text)
    lines = F.filter(csv_records(strip_bom(text)), lambda ln: ~ln.rlike(r"^[ \t]*\z"))
    out = files.select("file_id", readable.alias("readable"), F.when(readable, lines).alias("_lines"))
    return out.select(
        "file_id", "readable",
        F.when(F.size("_lines") > 0, csv_cells(F.element_at("_lines", 1))).alias("header"),
        F.when(F.size("_lines") > 0,
               F.transform(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(1))),
                           csv_cells)).alias("rows"))


def parse_xlsx(files: DataFrame) -> DataFrame:
    """Workbook uploads as ``file_id, readable, header, rows``; decoded on
    executors, many files in parallel."""
    return files.select("file_id", "content").mapInPandas(xlsx.batch_decoder(xlsx.first_sheet_rows), PARSED_SCHEMA)


def parse_xls(files: DataFrame) -> DataFrame:
    """Legacy binary workbooks, likewise."""
    return files.select("file_id", "content").mapInPandas(xlsx.batch_decoder(xls.first_sheet_rows), PARSED_SCHEMA)


def _aliased(col: Column) -> Column:
    out = col
    for src, dst in COLUMN_ALIASES.items():
        out = F.when(col == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def check_files(parsed: DataFrame) -> DataFrame:
    """Add ``columns`` (aliased header) and ``reason`` (NULL when accepted):
    unreadable, missing_columns (a header-only file too), duplicate_columns
    or bad_number."""
    cols = F.transform(F.col("header"), _aliased)
    df = parsed.withColumn("columns", cols)
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.size(F.array_except(required, F.col("columns"))) > 0
    dup = F.size(F.array_distinct("columns")) < F.size("columns")
    positions = [F.array_position(F.col("columns"), F.lit(m)).cast("int") for m in MEASURE_COLUMNS]

    def bad_row(row):
        cells = F.array(*[F.try_element_at(row, p) for p in positions])
        return F.exists(cells, lambda c: c.isNotNull() & ~is_missing_token(c) & ~c.rlike(NUMBER_PATTERN))

    reason = (F.when(~F.col("readable"), F.lit("unreadable"))
              .when(F.col("rows").isNull() | (F.size("rows") == 0), F.lit("missing_columns"))
              .when(missing, F.lit("missing_columns"))
              .when(dup, F.lit("duplicate_columns"))
              .when(F.exists(F.col("rows"), bad_row), F.lit("bad_number")))
    return settle(df.withColumn("reason", reason))


def _cell(row: Column, columns: Column, name: str) -> Column:
    pos = F.array_position(columns, F.lit(name)).cast("int")
    return null_if_missing(F.when(pos > 0, F.try_element_at(row, pos)))


def accepted_lines(checked: DataFrame) -> DataFrame:
    """One typed sales line per data row of each accepted file."""
    ok = checked.where(F.col("reason").isNull())
    rows = ok.select("file_id", "columns", F.posexplode("rows").alias("row_no", "_row"))
    return rows.select(
        "file_id", F.col("row_no").cast("int").alias("row_no"),
        _cell(F.col("_row"), F.col("columns"), "HSNCODE").alias("HSNCODE"),
        _cell(F.col("_row"), F.col("columns"), "ITNAME").alias("ITNAME"),
        *[_cell(F.col("_row"), F.col("columns"), m).cast("double").alias(m) for m in MEASURE_COLUMNS])


def parsed_uploads(uploads: DataFrame, types=("csv", "xlsx")) -> DataFrame:
    """Parse the uploads of the given types: ``file_id, readable, header,
    rows`` (each type read on its own, then unioned)."""
    typed = uploads.withColumn("_type", file_type(F.col("file_name")))
    parsers = {"csv": parse_csv, "xlsx": parse_xlsx, "xls": parse_xls}
    parts = [parsers[t](typed.where(F.col("_type") == t)) for t in types]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def checked_uploads(uploads: DataFrame, types=("csv", "xlsx")) -> DataFrame:
    """Every upload of the given types parsed and checked."""
    return check_files(parsed_uploads(uploads, types))


def file_outcomes(uploads: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """One row per upload: ``file_id, file_name, reason`` with reason NULL
    when the file is accepted, 'unsupported_type' for anything but CSV and
    workbooks (legacy .xls included), else the first failing check.
    ``checked`` may pass the uploads' ``checked_uploads``."""
    checked = (checked_uploads(uploads) if checked is None else checked).select(
        "file_id", F.col("reason").alias("_reason"))
    base = uploads.select("file_id", "file_name", file_type(F.col("file_name")).alias("_type"))
    joined = base.join(checked, "file_id", "left")
    reason = F.when(~F.col("_type").isin(READABLE_TYPES), F.lit("unsupported_type")).otherwise(F.col("_reason"))
    return joined.select("file_id", "file_name", reason.alias("reason"))


def read_sales(uploads: DataFrame, types=("csv", "xlsx")) -> DataFrame:
    """Typed sales lines of every accepted upload of the given types."""
    return accepted_lines(checked_uploads(uploads, types))


def rejected_files(checked: DataFrame) -> DataFrame:
    """The checked uploads that were not accepted, with the reason."""
    return checked.where(F.col("reason").isNotNull()).select("file_id", "reason")

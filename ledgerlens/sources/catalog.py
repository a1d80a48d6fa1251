"""The product catalog: one CSV file per company, given as raw text lines.

The catalog arrives as a table of lines ``(file_name, line_no, text)`` where
line 0 of each file is its header.  Only ``*.csv`` files (any case) at the top
of the folder count.  Each file is read under its own header: the product
column is the one named exactly ``Product Name``, else the first column.
Cells that are empty or a missing token are dropped; the rest lose their
outer Unicode whitespace and are dropped if then empty.  The company label
comes from the file name.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.csvtext import csv_cells, strip_bom
from ..functions.text import is_missing_token, strip_unicode

log = logging.getLogger(__name__)

PRODUCT_HEADER = "Product Name"
# File-name endings removed to get the company label, in this order.
COMPANY_SUFFIXES = ["_Products.csv", "_Product_Names.csv"]


def is_catalog_file(file_name: Column) -> Column:
    """A top-level file whose name ends in '.csv' in any case."""
    return ~file_name.contains("/") & F.lower(file_name).endswith(".csv")


def company_label(file_name: Column, overrides: dict[str, str] | None = None) -> Column:
    """Company label of a catalog file name.

    Removes every '_Products.csv', then every '_Product_Names.csv' (exact
    case), then turns each '_' into a space.  A name matching neither suffix
    keeps its extension.  ``overrides`` maps a label to another one.
    """
    label = file_name
    for suffix in COMPANY_SUFFIXES:
        label = F.replace(label, F.lit(suffix), F.lit(""))
    label = F.replace(label, F.lit("_"), F.lit(" "))
    if overrides:
        mapping = F.create_map(*[F.lit(x) for kv in sorted(overrides.items()) for x in kv])
        label = F.coalesce(F.try_element_at(mapping, label), label)
    return label


def company_from_filename(catalog_lines: DataFrame,
                          overrides: dict[str, str] | None = None) -> DataFrame:
    """One row per catalog file: ``file_name, COMPANY``."""
    files = (catalog_lines.select("file_name")
             .where(is_catalog_file(F.col("file_name")))
             .distinct())
    return files.select("file_name", company_label(F.col("file_name"), overrides).alias("COMPANY"))


def _product_cells(catalog_lines: DataFrame) -> DataFrame:
    """``file_name, line_no, cell``: the raw product cell of every data line.

    The header of each file picks the product column; the header table has
    one row per file and is joined to the data lines.
    """
    lines = catalog_lines.where(is_catalog_file(F.col("file_name")))
    headers = (lines.where(F.col("line_no") == 0)
               .select("file_name",
                       F.array_position(csv_cells(strip_bom(F.col("text"))),
                                        F.lit(PRODUCT_HEADER)).alias("_pos")))
    headers = headers.select(
        "file_name",
        F.when(F.col("_pos") > 0, F.col("_pos")).otherwise(F.lit(1)).cast("int").alias("_col"))
    data = lines.where(F.col("line_no") > 0).select("file_name", "line_no", "text")
    return (data.join(headers, "file_name")
            .where(F.col("text") != "")          # blank lines are skipped
            .select("file_name", "line_no",
                    F.try_element_at(csv_cells(F.col("text")), F.col("_col")).alias("cell")))


def clean_products(catalog_lines: DataFrame) -> DataFrame:
    """Kept product cells: ``file_name, line_no, PRODUCT``.

    Drops empty cells and missing tokens, strips outer Unicode whitespace and
    drops names that are then empty.  Inner whitespace and case are kept;
    repeated products are all kept.
    """
    cells = _product_cells(catalog_lines)
    kept = cells.where(F.col("cell").isNotNull() & ~is_missing_token(F.col("cell")))
    kept = kept.select("file_name", "line_no", strip_unicode(F.col("cell")).alias("PRODUCT"))
    return kept.where(F.length("PRODUCT") > 0)


def read_catalog(catalog_lines: DataFrame,
                 overrides: dict[str, str] | None = None) -> DataFrame:
    """The long catalog: ``SOURCE_FILE, line_no, COMPANY, PRODUCT``.

    Every kept cell of every read file; no file replaces another yet.
    """
    products = clean_products(catalog_lines)
    return products.select(
        F.col("file_name").alias("SOURCE_FILE"), "line_no",
        company_label(F.col("file_name"), overrides).alias("COMPANY"), "PRODUCT")


def current_catalog(catalog_lines: DataFrame,
                    overrides: dict[str, str] | None = None) -> DataFrame:
    """The long catalog with only each company's newest file.

    When several files give one company label, the greatest name replaces the
    others, also when that file lists no product."""
    files = company_from_filename(catalog_lines.where(F.col("line_no") == 0), overrides)
    latest = files.groupBy("COMPANY").agg(F.max("file_name").alias("SOURCE_FILE"))
    return read_catalog(catalog_lines, overrides).join(latest, ["COMPANY", "SOURCE_FILE"], "left_semi")


def unreadable_catalog_files(catalog_lines: DataFrame) -> DataFrame:
    """Catalog files without a header line, which no reader can use and which
    give no rows: ``file_name``."""
    lines = catalog_lines.where(is_catalog_file(F.col("file_name")))
    per_file = lines.groupBy("file_name").agg(F.max(F.col("line_no") == 0).alias("_has_header"))
    return per_file.where(~F.col("_has_header")).select("file_name")


def log_unreadable(catalog_lines: DataFrame, sample: int = 20) -> int:
    """Log the unreadable catalog files and return how many there are.

    Only their count and a few names reach the driver."""
    bad = unreadable_catalog_files(catalog_lines)
    n = bad.count()
    if n:
        names = [r.file_name for r in bad.orderBy("file_name").limit(sample).collect()]
        log.warning("skipping %d catalog files without a header line, e.g. %s", n, names)
    return n

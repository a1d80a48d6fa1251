"""The catalog lookup stated in portable SQL (DuckDB dialect).

Used as a common table expression by the SQL statements that check the
Spark jobs; ``catalog_lines`` and ``ledger_lines`` are views of the tables.
"""

# Common table expressions: catalog_files, catalog_headers, catalog_cells,
# catalog_long (read_catalog), catalog_latest and catalog_lookup.
CATALOG_LOOKUP_CTES = r"""
catalog_files AS (
  SELECT file_name, line_no, text FROM catalog_lines
  WHERE strpos(file_name, '/') = 0 AND lower(file_name) LIKE '%.csv'),
catalog_parsed AS (
  SELECT file_name, line_no, text,
         list_transform(
           regexp_extract_all(',' || CASE WHEN line_no = 0 THEN regexp_replace(text, '^\x{feff}', '') ELSE text END,
                              ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                     THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS cells
  FROM catalog_files),
catalog_headers AS (
  SELECT file_name, coalesce(nullif(list_position(cells, 'Product Name'), 0), 1) AS col
  FROM catalog_parsed WHERE line_no = 0),
catalog_cells AS (
  SELECT p.file_name, p.line_no, p.cells[h.col] AS cell
  FROM catalog_parsed p JOIN catalog_headers h USING (file_name)
  WHERE p.line_no > 0 AND p.text <> ''),
catalog_clean AS (
  SELECT file_name, line_no,
         regexp_replace(cell, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS PRODUCT
  FROM catalog_cells
  WHERE cell IS NOT NULL AND cell NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
        '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
        'nan', 'null')),
catalog_long AS (
  SELECT file_name AS SOURCE_FILE, line_no,
         replace(replace(replace(file_name, '_Products.csv', ''), '_Product_Names.csv', ''), '_', ' ') AS COMPANY,
         PRODUCT
  FROM catalog_clean WHERE length(PRODUCT) > 0),
catalog_latest AS (
  SELECT c.* FROM catalog_long c
  JOIN (SELECT replace(replace(replace(file_name, '_Products.csv', ''), '_Product_Names.csv', ''), '_', ' ') AS COMPANY,
               max(file_name) AS SOURCE_FILE FROM catalog_headers GROUP BY 1) m
  USING (COMPANY, SOURCE_FILE)),
catalog_lookup AS (
  SELECT PRODUCT, arg_max(COMPANY, SOURCE_FILE) AS COMPANY, max(SOURCE_FILE) AS SOURCE_FILE
  FROM catalog_latest GROUP BY PRODUCT)
"""

# Ledger lines with company and per-line amounts, after the lookup CTEs.
LEDGER_LINES_CTE = r"""
sales AS (
  SELECT l.line_id, l.batch_id, l.row_no, l.hsncode AS HSNCODE, l.itname AS ITNAME,
         l.qty AS QTY, l.taxbleamt AS TAXBLEAMT, l.gst AS GST,
         coalesce(k.COMPANY, 'Other') AS COMPANY,
         CASE WHEN l.qty = 0 THEN NULL ELSE l.taxbleamt / l.qty END AS PRICE_PER_UNIT,
         l.taxbleamt * l.gst / 100 AS GST_AMOUNT,
         l.taxbleamt + l.taxbleamt * l.gst / 100 AS TOTAL_WITH_GST
  FROM ledger_lines l LEFT JOIN catalog_lookup k ON l.itname = k.PRODUCT)
"""

WITH_SALES = "WITH " + CATALOG_LOOKUP_CTES + "," + LEDGER_LINES_CTE
WITH_CATALOG = "WITH " + CATALOG_LOOKUP_CTES

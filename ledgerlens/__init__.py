"""Sales-ledger analytics on Spark.

Sales lines arrive as ledger tables, uploaded CSV files or workbooks, and JSON
request bodies.  Each line is assigned to a manufacturer ("company") through a
product catalog kept as one CSV file per company, enriched with unit price,
tax, gross amount, percentile ranks and a performance score, and summarised
into company tables, headline totals and top-k rankings.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and pushes down the whole
report.  Operators that look across rows take ``by=(...)`` grouping columns,
so the same code serves one ledger or many independent ledgers in one job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

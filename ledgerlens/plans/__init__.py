"""Jobs: whole reports and queries over a folder of tables.

Each job takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that publish tables write
them under a fresh folder inside the session's ``spark.checkpoint.dir``.
"""

"""Structured Streaming jobs: request and upload streams, restartable.

Each job reads a folder of Parquet files as a file stream and does its work
per micro-batch in ``foreachBatch``.  Every output is written to a partition
named after the micro-batch (``epoch=<id>``) with dynamic partition
overwrite, so a micro-batch replayed after a failure replaces exactly what
its first attempt wrote: progress lives in the stream checkpoint and the
outputs are idempotent, which together give exactly-once results.
"""

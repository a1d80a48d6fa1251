"""Ingest uploaded sales files as they arrive, exactly once.

Files already handled by an earlier micro-batch are dropped by the stream, which
keeps their ids in its state.  Per micro-batch, the rest are read (CSV and workbooks), accepted rows are appended
to the ``lines`` table and every rejected file (unsupported types included)
goes to ``quarantine`` with its reason.  Both are written per micro-batch
with partition overwrite, so a replay after a failure does not duplicate
rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder
from ..sources import uploads as up
from .common import BATCH_BYTES, file_stream, read_output, run_available, together, write_epoch, written_epoch

LINES_SCHEMA = ("file_id long, row_no int, HSNCODE string, ITNAME string, QTY double, TAXBLEAMT double,"
                " GST double")


class UploadStream:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def process(self, files: DataFrame, epoch_id: int) -> None:
        files = written_epoch(self.spark, files, self.path("files"), epoch_id)
        checked = written_epoch(self.spark, up.checked_uploads(files), self.path("checked"), epoch_id)
        outcomes = written_epoch(self.spark, up.file_outcomes(files, checked), self.path("handled"), epoch_id)
        together(
            self.spark,
            lambda: write_epoch(outcomes.where(F.col("reason").isNotNull()), self.path("quarantine"), epoch_id),
            lambda: write_epoch(up.accepted_lines(checked), self.path("lines"), epoch_id))


def run_upload_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                      checkpoint: str | None = None, bytes_per_batch: int = BATCH_BYTES) -> str:
    out_dir = out_dir or job_folder(spark, "upload_stream")
    checkpoint = checkpoint or os.path.join(out_dir, "_checkpoint")
    job = UploadStream(spark, out_dir)
    run_available(file_stream(spark, folder, "upload_files", bytes_per_batch).dropDuplicates(["file_id"]), job.process, checkpoint,
                  "upload_stream")
    return out_dir


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, os.path.join(out_dir, "lines"), LINES_SCHEMA)


def quarantined_files(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_output(spark, os.path.join(out_dir, "quarantine"), "file_id long, file_name string, reason string")


def upload_ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest over every upload available now and return the lines
    table."""
    return ingested_lines(spark, run_upload_stream(spark, folder))

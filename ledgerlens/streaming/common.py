"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# Size of the files that one micro-batch takes. Its fixed costs (jobs, checkpoints,
# outputs) far exceed those of a small file's rows, so waiting files are taken together.
BATCH_BYTES = 128 << 20


def file_stream(spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``: ``<table>.parquet``, a
    file or a folder of part files, and any later ``<table>*.parquet``.  A
    micro-batch takes whole files of up to ``bytes_per_batch``, one at least."""
    schema = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).schema
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(os.path.join(folder, f"{table}*.parquet")))


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to ``path/epoch=<epoch_id>``, replacing
    whatever an earlier attempt of the same micro-batch wrote."""
    (df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def written_epoch(spark: SparkSession, df: DataFrame, path: str, epoch_id: int) -> DataFrame:
    """Write one micro-batch's rows and return the written copy, read by ``spark``.

    A stream's own session runs every shuffle with as many tasks as it keeps
    state partitions, however few rows there are.  What starts from the written
    copy is planned by the caller's session, which fits tasks to the rows, and
    doesn't run the stream's state again."""
    write_epoch(df, path, epoch_id)
    try:
        return spark.read.schema(df.schema).parquet(os.path.join(path, f"epoch={epoch_id}"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], df.schema)


def previous_epoch(spark: SparkSession, path: str, epoch_id: int) -> DataFrame | None:
    """Rows written by the micro-batch before ``epoch_id``; None if it wrote none.

    Only that one partition is opened, however many there are."""
    try:
        return spark.read.parquet(os.path.join(path, f"epoch={epoch_id - 1}"))
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The ``schema`` columns of an output table; no rows when no micro-batch
    had any."""
    try:
        return spark.read.schema(schema).parquet(path).select(*StructType.fromDDL(schema).names)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def together(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run jobs that don't need each other's results at the same time and return
    their results; raises the first error once all have ended."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in started]


def run_available(stream: DataFrame, process, checkpoint: str, name: str, mode: str = "append") -> None:
    """Run ``process(batch_df, epoch_id)`` over everything available now,
    resuming from ``checkpoint``, and wait for it to finish.

    What a stream remembers by key lies in a RocksDB store that saves only the
    changes of each micro-batch, so a late one costs no more than an early one.
    Every part of the store is opened and saved once per micro-batch, which takes
    longer than its few rows: there is one part per core, not one per shuffle task.
    """
    conf = stream.sparkSession.conf
    parts = min(int(conf.get("spark.sql.shuffle.partitions")), stream.sparkSession.sparkContext.defaultParallelism)
    settings = {**STATE_STORE, "spark.sql.shuffle.partitions": str(parts)}
    before = {key: conf.get(key, None) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        query = (stream.writeStream.queryName(name).outputMode(mode).foreachBatch(process)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()

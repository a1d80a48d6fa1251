"""Stage boundaries: where expensive work is done once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import job_folder


def settle(df: DataFrame) -> DataFrame:
    """Evaluate the columns once, here.

    Filters on derived columns are otherwise pushed below the projections
    that define them, with every reference to an expensive expression (JSON
    parsing, file decoding) copied into the predicate.  A one-row generator
    per input row is a boundary the optimizer does not push through.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back.

    What follows starts from the written copy: it is computed once however
    often it is used, and a lost executor costs a reread.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""UTC dates and hours of timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(at: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / F.lit(86_400)).cast("int"))


def utc_hour(at: Column) -> Column:
    """The start of the hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(at) / F.lit(3_600)) * F.lit(3_600))

"""Days, hours and delays are UTC in a session of any time zone."""

import datetime

from pyspark.sql import functions as F

from ledgerlens.functions.times import utc_date, utc_hour
from ledgerlens.operators.analysis import late_batches


def test_session_time_zone_changes_nothing(spark):
    row = "SELECT 1L AS batch_id, 'a.csv' AS file_name, DATE'2025-03-01' AS business_date, {at} AS received_at"
    # 2025-03-03 23:45 UTC, given as seconds so that no time zone takes part.
    batches = spark.sql(row.format(at="timestamp_seconds(1741045500)"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = batches.select(utc_date(F.col("received_at")), F.unix_seconds(utc_hour(F.col("received_at")))).first()
            assert tuple(got) == (datetime.date(2025, 3, 3), 1741042800)
            assert late_batches(batches).first().delay_hours == 71
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

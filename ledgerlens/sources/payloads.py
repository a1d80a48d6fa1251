"""JSON request bodies as sales ledgers.

A request body is one of four shapes: a bare array of records,
``{"data": [...]}``, ``{"data": "<array as JSON text>"}`` or that text after
one leading ``=``.  Each body is one row; its records are reached and checked
with Spark's JSON functions inside the JVM, then exploded into sales lines.
A request that cannot be analysed becomes a row of the rejects table with
the first failing check as its reason.

Records are parsed into ``map<string,string>`` so that a key that is absent
from every record (a missing column) is told apart from a key whose values
are null.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.numeric import finite
from ..operators.stages import settle
from ..functions.text import NUMBER_PATTERN
from . import json_bodies

REQUIRED_COLUMNS = ["ITNAME", "QTY", "TAXBLEAMT", "GST"]
MEASURE_COLUMNS = ["QTY", "TAXBLEAMT", "GST"]
# Alternative names some senders use, and the names they stand for.
COLUMN_ALIASES = {"NAMT": "TAXBLEAMT", "PER": "GST"}

# The decoder travels to executors with the task, so they need no copy of this
# package installed.
cloudpickle.register_pickle_by_value(json_bodies)


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload_id: a redelivery repeats the same request, so the
    earliest delivery stands for it (``first_received_at``)."""
    return payloads.groupBy("payload_id").agg(
        F.min("received_at").alias("first_received_at"),
        F.min_by("body", "received_at").alias("body"),
        F.min_by("sent_at", "received_at").alias("sent_at"))


def unwrap(payloads: DataFrame) -> DataFrame:
    """Add ``shape``, ``record_count`` (of the reached array, if any),
    ``body_keys`` (top-level keys of an object body) and ``elements``: each
    array element's fields as text, NULL for one that is no object."""
    schema = StructType([*payloads.schema.fields, *StructType.fromDDL(json_bodies.BODY_SCHEMA).fields])
    return payloads.mapInArrow(json_bodies.decode_rows, schema)


def with_records(unwrapped: DataFrame) -> DataFrame:
    """Add ``records``: the elements of the reached array, NULL when some
    element is not an object (or nothing was reached)."""
    all_objects = F.forall(F.col("elements"), lambda r: r.isNotNull())
    return unwrapped.withColumn("records", F.when(all_objects, F.col("elements"))).drop("elements")


def _renamed(col: Column) -> Column:
    out = col
    for src, dst in COLUMN_ALIASES.items():
        out = F.when(col == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def with_columns(df: DataFrame) -> DataFrame:
    """Add ``columns`` (keys of all records in order of first appearance,
    aliases applied) and ``clash`` (a renamed key met its target)."""
    # One pass over all keys: a union per record would build its set anew each time.
    raw = F.array_distinct(F.flatten(F.transform(F.col("records"), F.map_keys)))
    out = df.withColumn("raw_columns", F.when(F.col("records").isNotNull(), raw))
    out = out.withColumn("columns", F.transform(F.col("raw_columns"), _renamed))
    # A name occurs twice exactly when an alias and its target both occur.
    twice = F.array_compact(F.array(*[
        F.when(F.array_contains(F.col("raw_columns"), src) & F.array_contains(F.col("raw_columns"), dst),
               F.lit(dst)) for src, dst in COLUMN_ALIASES.items()]))
    return out.withColumn("twice", twice).withColumn("clash", F.size("twice") > 0)


def with_validation(df: DataFrame) -> DataFrame:
    """Add ``missing`` (required columns absent from every record)."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.array_except(required, F.col("columns"))
    return df.withColumn("missing", F.when(F.col("columns").isNotNull(), missing))


def record_value(record: Column, name: str) -> Column:
    """A record's value for a column, under its own name or an alias."""
    options = [F.try_element_at(record, F.lit(name))]
    options += [F.try_element_at(record, F.lit(src)) for src, dst in COLUMN_ALIASES.items() if dst == name]
    return F.coalesce(*options) if len(options) > 1 else options[0]


def _bad_number(records: Column) -> Column:
    def bad_record(r):
        return reduce(or_, [F.coalesce(~record_value(r, m).rlike(NUMBER_PATTERN), F.lit(False))
                            for m in MEASURE_COLUMNS])
    return F.exists(records, bad_record)


def checked_payloads(payloads: DataFrame) -> DataFrame:
    """Distinct payloads with every check applied: ``payload_id, shape,
    record_count, records, columns, clash, missing, reason, detail``.

    ``reason`` is NULL for an accepted payload, else the first failing check:
    malformed, no_data, missing_columns, duplicate_columns or bad_number.
    """
    df = with_validation(with_columns(with_records(unwrap(distinct_payloads(payloads)))))
    malformed = ((F.col("shape") == "malformed")
                 | (F.col("shape").isin("array", "data_array", "data_string", "data_eq_string")
                    & ((F.col("record_count").isNull())
                       | ((F.col("record_count") > 0) & F.col("records").isNull()))))
    no_data = F.col("shape").isin("no_data", "data_other") | (F.col("record_count") == 0)
    reason = (F.when(malformed, F.lit("malformed"))
              .when(no_data, F.lit("no_data"))
              .when(F.size("missing") > 0, F.lit("missing_columns"))
              .when(F.col("clash"), F.lit("duplicate_columns"))
              .when(_bad_number(F.col("records")), F.lit("bad_number")))
    detail = (F.when(F.col("reason") == "no_data", F.array_join(F.col("body_keys"), ", "))
              .when(F.col("reason") == "missing_columns", F.array_join(F.col("missing"), ", "))
              .when(F.col("reason") == "duplicate_columns", F.array_join(F.col("twice"), ", ")))
    return settle(df.withColumn("reason", reason).withColumn("detail", detail))


def unwrap_payloads(payloads: DataFrame) -> DataFrame:
    return unwrap(distinct_payloads(payloads)).select("payload_id", "shape", "record_count")


def explode_records(payloads: DataFrame) -> DataFrame:
    """One row per element of each reached array: ``payload_id, record_no,
    fields``; a non-object element has NULL fields."""
    df = unwrap(distinct_payloads(payloads)).where(F.col("record_count") > 0)
    elems = df.select("payload_id", F.posexplode("elements").alias("record_no", "fields"))
    return elems.select("payload_id", F.col("record_no").cast("int").alias("record_no"), "fields")


def normalize_columns(payloads: DataFrame) -> DataFrame:
    df = with_columns(with_records(unwrap(distinct_payloads(payloads)))).where(F.col("record_count") > 0)
    return df.where(F.col("columns").isNotNull()).select("payload_id", "columns", "clash")


def validate_columns(payloads: DataFrame) -> DataFrame:
    df = with_validation(with_columns(with_records(unwrap(distinct_payloads(payloads)))))
    df = df.where((F.col("record_count") > 0) & F.col("columns").isNotNull())
    return df.select("payload_id", "missing", F.col("columns").alias("available"),
                     (F.size("missing") == 0).alias("ok"))


def reject_payloads(payloads: DataFrame) -> DataFrame:
    """The rejects table: ``payload_id, reason, detail``."""
    return checked_payloads(payloads).where(F.col("reason").isNotNull()).select(
        "payload_id", "reason", "detail")


def accepted_lines(checked: DataFrame) -> DataFrame:
    """Sales lines of the accepted payloads: ``payload_id, record_no,
    HSNCODE, ITNAME, QTY, TAXBLEAMT, GST`` (aliases applied, numbers and
    numeric strings as doubles)."""
    ok = checked.where(F.col("reason").isNull())
    rec = ok.select("payload_id", F.posexplode("records").alias("record_no", "r"))
    return rec.select(
        "payload_id", F.col("record_no").cast("int").alias("record_no"),
        record_value(F.col("r"), "HSNCODE").alias("HSNCODE"),
        record_value(F.col("r"), "ITNAME").alias("ITNAME"),
        *[finite(record_value(F.col("r"), m).try_cast("double")).alias(m) for m in MEASURE_COLUMNS])

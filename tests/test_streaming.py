"""Stream jobs resume from their checkpoint without losing or repeating
results, and end equal to the batch jobs."""

import datetime as dt
import os

import pyarrow.parquet as pq

from ledgerlens.plans import payloads, uploads
from ledgerlens.streaming import common
from ledgerlens.streaming import payload_stream as ps
from ledgerlens.streaming import upload_stream as us


def split_table(src_folder, table, dst_folder, parts, order):
    """Copy a table into ``parts`` files named like later arrivals."""
    data = pq.read_table(os.path.join(src_folder, f"{table}.parquet")).sort_by(order)
    size = -(-data.num_rows // parts)
    os.makedirs(dst_folder, exist_ok=True)
    files = []
    for i in range(parts):
        name = os.path.join(dst_folder, f"{table}.parquet" if i == 0 else f"{table}_{i:03d}.parquet")
        files.append((name, data.slice(i * size, size)))
    return files


def test_payload_stream_resumes(spark, small_folder, scratch):
    land = os.path.join(scratch, "landing")
    for name, part in split_table(small_folder, "payloads", land, 3, [("received_at", "ascending")])[:1]:
        pq.write_table(part, name)
    # The lookup is read from the same folder as the stream.
    pq.write_table(pq.read_table(os.path.join(small_folder, "catalog_lines.parquet")),
                   os.path.join(land, "catalog_lines.parquet"))
    out = os.path.join(scratch, "out")
    ps.run_payload_stream(spark, land, out_dir=out)
    first = ps.stream_reports(spark, out).count()
    for name, part in split_table(small_folder, "payloads", land, 3, [("received_at", "ascending")])[1:]:
        pq.write_table(part, name)
    ps.run_payload_stream(spark, land, out_dir=out)
    ps.run_payload_stream(spark, land, out_dir=out)          # nothing new: no change
    got = ps.stream_reports(spark, out)
    want = payloads.payload_reports(spark, small_folder)
    assert first <= got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rejects = ps.stream_rejects(spark, out).select("payload_id", "reason", "detail")
    assert rejects.exceptAll(payloads.reject_payloads(spark, small_folder)).count() == 0


def test_upload_stream_equals_batch_read(spark, small_folder, scratch):
    land = os.path.join(scratch, "uploads")
    for name, part in split_table(small_folder, "upload_files", land, 2, [("uploaded_at", "ascending")]):
        pq.write_table(part, name)
    out = os.path.join(scratch, "ingest")
    us.run_upload_stream(spark, land, out_dir=out)
    us.run_upload_stream(spark, land, out_dir=out)
    got = us.ingested_lines(spark, out)
    want = uploads.read_sales_mixed(spark, small_folder)
    assert got.columns == want.columns and got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_waiting_files_share_a_micro_batch(spark, scratch):
    for number in range(3):
        spark.range(number * 10, number * 10 + 10).coalesce(1).write.parquet(os.path.join(scratch, f"numbers{'_' * number}.parquet"))

    def batches(name, **limit):
        seen = []
        common.run_available(common.file_stream(spark, scratch, "numbers", **limit),
                             lambda df, epoch: seen.append(sorted(r[0] for r in df.collect())),
                             os.path.join(scratch, name), name)
        return seen

    assert batches("together") == [list(range(30))]
    apart = batches("apart", bytes_per_batch=1)
    assert len(apart) == 3 and sorted(sum(apart, [])) == list(range(30))


def test_only_new_requests_are_answered_by_their_earliest_delivery(spark):
    # Deliveries made up for this test: request 1 came twice, request 2 in an earlier micro-batch too.
    at = dt.datetime(2025, 3, 1, 12)
    rows = [(1, at + dt.timedelta(hours=1), None, "later", None), (1, at, None, "first", None), (2, at, None, "again", None),
            (1, None, None, None, True)]
    batch = spark.createDataFrame(
        rows, "payload_id long, received_at timestamp, sent_at timestamp, body string, is_new boolean")
    assert [(r.payload_id, r.body) for r in ps.new_requests(batch).collect()] == [(1, "first")]

"""Repeated deliveries and upload sessions over streams that are stopped and started again.
All requests and batches are made up for the tests."""

import datetime
import os
import random

from ledgerlens.streaming import arrivals

START = datetime.datetime(2025, 3, 1)


def land(spark, folder, table, number, rows, schema):
    """Write rows as the ``number``-th arrival of a table, one file each."""
    path = os.path.join(folder, f"{table}.parquet" if number == 0 else f"{table}_{number:03d}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_redeliveries_over_restarts(spark, scratch):
    rng = random.Random(4)
    rows = [(rng.randrange(30), START + datetime.timedelta(hours=rng.randrange(500)), rng.choice(["[1]", "[1] ", ""])) for _ in range(70)]
    rows = list({(i, at): (i, at, body) for i, at, body in rows}.values())
    rows += rows[:20]                       # copies of deliveries
    rng.shuffle(rows)
    schema = "payload_id long, received_at timestamp, body string"
    out = os.path.join(scratch, "out")
    for number in range(4):
        land(spark, scratch, "payloads", number, rows[number::4], schema)
        if number != 1:                     # two files wait for the third run
            arrivals.run_redeliveries(spark, scratch, out_dir=out)
    arrivals.run_redeliveries(spark, scratch, out_dir=out)
    want = set()
    for i in {r[0] for r in rows}:
        own = {(at, body) for k, at, body in rows if k == i}
        if len(own) > 1:
            want.add((i, len(own), min(own)[0], max(own)[0], len({b for _, b in own}) > 1))
    got = [tuple(r) for r in arrivals.latest_redeliveries(spark, out).collect()]
    assert len(got) == len(want) and set(got) == want and {r[-1] for r in got} == {True, False}


def test_sessions_over_restarts(spark, scratch):
    rng = random.Random(8)
    day = lambda: rng.choice([None, datetime.date(2025, 3, rng.randint(1, 28))])
    rows = sorted(((rng.choice(["a", "b", "B", None]), START + datetime.timedelta(minutes=rng.randrange(60_000) * 2 + 1), day()) for _ in range(160)), key=lambda r: r[1])
    schema = "store_code string, received_at timestamp, business_date date"
    out = os.path.join(scratch, "out")
    for number in range(4):
        land(spark, scratch, "ledger_batches", number, rows[number * 40:number * 40 + 40], schema)
        arrivals.run_upload_sessions(spark, scratch, out_dir=out)
    arrivals.run_upload_sessions(spark, scratch, out_dir=out)
    want = []
    for store in ("a", "b", "B"):
        run = []
        for _, at, on in [r for r in rows if r[0] == store] + [(store, datetime.datetime(2099, 1, 1), None)]:
            if run and at - run[-1][0] >= datetime.timedelta(hours=24):
                days = [d for _, d in run if d]
                want.append((store, run[0][0], run[-1][0], len(run), min(days, default=None), max(days, default=None)))
                run = []
            run.append((at, on))
    got = [tuple(r) for r in arrivals.sessions_so_far(spark, out).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and len(want) > 10


def test_state_has_one_part_per_core_at_most(spark, scratch):
    land(spark, scratch, "payloads", 0, [(1, START, "[]"), (1, START + datetime.timedelta(hours=1), "[1]")],
         "payload_id long, received_at timestamp, body string")
    out = os.path.join(scratch, "out")
    shuffle = spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 5))
    try:
        arrivals.run_redeliveries(spark, scratch, out_dir=out)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
    operators = os.listdir(os.path.join(out, "_checkpoint", "state"))
    parts = [p for p in os.listdir(os.path.join(out, "_checkpoint", "state", "0")) if p.isdigit()]
    assert operators == ["0"] and len(parts) == cores
    assert arrivals.latest_redeliveries(spark, out).first()["deliveries"] == 2

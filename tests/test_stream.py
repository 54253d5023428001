"""The landed-file stream against loading the same files in one batch."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from shoal.operators.metrics import as_metric_rows, full_refresh
from shoal.plans.ingest import parsed_records
from shoal.sources.store import EventStore
from shoal.streaming.landed import LANDING_SCHEMA, start_stream


def _file(i, day, recs, landed):
    path = f"raw/{day}/{day.replace('-', '')}-{i:02d}0000.json"
    return (path, json.dumps(recs), landed, landed)


def _landing_rows():
    # Made-up pull files: repeats across files, a late event, a bad body.
    base = datetime(2022, 10, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(6):
        recs = [
            {"distinct_id": str(10000 + i * 7 + k), "timestamp": f"2022-10-0{1 + i % 3}T0{k}:00:00Z"} for k in range(4)
        ]
        recs.append({"distinct_id": "73015", "timestamp": "2022-08-15T10:00:00Z"})
        rows.append(_file(i, f"2022-10-0{1 + i % 3}", recs, base + timedelta(hours=i)))
    rows.append(("raw/2022-10-02/20221002-230000.json", "[{'bad': 1}]", base, base + timedelta(hours=9)))
    return rows


def test_stream_with_restart_equals_batch(spark, scratch):
    rows = _landing_rows()
    store = EventStore(spark, f"{scratch}/tables").init_tables()
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query, loader = start_stream(spark, landing, store, checkpoint, max_files_per_trigger=1)
        query.awaitTermination()
        assert loader.stamps == sorted(loader.stamps)
    # A restart with nothing new loads nothing again.
    query, loader = start_stream(spark, landing, store, checkpoint)
    query.awaitTermination()
    assert loader.stamps == []

    files = spark.createDataFrame(rows, LANDING_SCHEMA)
    batch = parsed_records(files).where("reason is null")
    dau, mau = full_refresh(batch, "2022-10-01T00:00:00Z")
    expected = sorted((r.metric, r.period, r.cnt) for r in as_metric_rows(dau, mau).collect())
    got = sorted((r.metric, r.period, r.cnt) for r in as_metric_rows(store.dau(), store.mau()).collect())
    assert got == expected
    keys = store.events().groupBy("distinct_id", "event_time").count()
    assert keys.where("count > 1").count() == 0
    assert keys.count() == batch.select("distinct_id", "event_time").distinct().count()
    assert [r.reason for r in spark.read.parquet(f"{store.root}/quarantine").collect()] == ["json"]


def test_raw_file_stream_keeps_files_with_old_modification_times(spark, scratch):
    import os
    import time

    root = os.path.join(scratch, "raw")
    now = time.time()

    def put(day, name, recs, age_days):
        folder = os.path.join(root, day)
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, name)
        with open(path, "w") as f:
            f.write(json.dumps(recs, indent=2))
        stamp = now - age_days * 86400
        os.utime(path, (stamp, stamp))

    # Made-up pull files; the second lands after the first batch with a file
    # time 60 days behind the newest, as a delayed upload of an old pull would.
    put("2022-10-01", "20221001-000000.json", [{"distinct_id": "11111", "timestamp": "2022-10-01T00:00:00Z"}], 0)
    store = EventStore(spark, f"{scratch}/tables").init_tables()
    checkpoint = f"{scratch}/checkpoint"
    query, first = start_stream(spark, root, store, checkpoint, fmt="files")
    query.awaitTermination()
    put("2022-08-01", "20220801-000000.json", [{"distinct_id": "22222", "timestamp": "2022-08-01T00:00:00Z"}], 60)
    query, second = start_stream(spark, root, store, checkpoint, fmt="files")
    query.awaitTermination()

    assert len(first.stamps) == 1 and len(second.stamps) == 1
    users = sorted((r.distinct_id, r.event_date.isoformat()) for r in store.events().collect())
    assert users == [(1111, "2022-10-01"), (2222, "2022-08-01")]
    got = sorted((r.metric, r.period.isoformat(), r.cnt) for r in as_metric_rows(store.dau(), store.mau()).collect())
    assert got == [("dau", "2022-08-01", 1), ("dau", "2022-10-01", 1), ("mau", "2022-08-01", 1), ("mau", "2022-10-01", 1)]

"""Loads and metric upkeep on a small hand-built scenario of three daily loads."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoal.operators.metrics import as_metric_rows, full_refresh
from shoal.plans.daily import LoadRun, LoadSources, daily_run
from shoal.plans.schedule import backfill
from shoal.plans.versioned import as_of, replay_versioned
from shoal.schemas import EVENT_SCHEMA
from shoal.sources.store import EventStore


def _rec(uuid, did, ts):
    return {"distinct_id": did, "event": "$pageview", "timestamp": ts, "uuid": uuid, "elements": []}


# Made-up pull files for the scenario; one body is deliberately truncated.
FILES = [
    ("raw/2022-10-31/20221031-000500.json", [
        _rec("u01", "21920", "2022-10-31T00:01:00.000Z"),
        _rec("u02", "21925", "2022-10-31T00:02:00.000Z"),
        _rec("u03", "ab-30x7", "2022-10-31T00:03:00.000Z"),
    ]),
    ("raw/2022-10-31/20221031-010000.json", [_rec("u04", "21920", "2022-10-31T00:01:00.000Z")]),
    ("raw/2022-10-31/20221031-233000.json", [_rec("u05", "4444", "2022-10-31T23:29:00.000Z")]),
    ("raw/2022-11-01/20221101-030129.json", [
        _rec("u06", "5555", "2022-11-01T03:00:00.000Z"),
        _rec("u07", "6666", "2022-10-31T12:00:00.000Z"),
        _rec("u08", "7777", "2022-09-22T11:09:43.929Z"),
        _rec("u09", "ab-30x7", "2022-10-31T00:03:00.000Z"),
    ]),
    ("raw/2022-11-02/20221102-080000.json", [
        _rec("u10", "5555", "2022-11-02T07:00:00.000Z"),
        _rec("u11", "anon", "2022-11-02T07:01:00.000Z"),
    ]),
]
TRUNCATED = ("raw/2022-10-31/20221031-020000.json", '[{"distinct_id": "1")')


def _utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


R1 = LoadRun(1, "pull_files", _utc(2022, 10, 31), _utc(2022, 11, 1), _utc(2022, 10, 31, 1))
R2 = LoadRun(2, "pull_files", _utc(2022, 11, 1), _utc(2022, 11, 2), _utc(2022, 11, 1, 1))
R3 = LoadRun(3, "pull_files", _utc(2022, 11, 2), _utc(2022, 11, 3), _utc(2022, 11, 2, 1))


@pytest.fixture
def sources(spark):
    rows = [(p, json.dumps(recs)) for p, recs in FILES] + [TRUNCATED]
    pulls = spark.createDataFrame(rows, "path string, body string")
    exports = spark.createDataFrame([], "path string, body string")
    return LoadSources(spark, pulls, exports)


def _empty_store(spark, scratch, name):
    store = EventStore(spark, f"{scratch}/{name}").init_tables()
    return store


def _uuids(store):
    return sorted(r.uuid for r in store.events().collect())


def _metrics(store):
    return sorted(
        (r.metric, r.period.isoformat(), r.cnt, r.dl_updated_at.strftime("%m-%d"))
        for r in as_metric_rows(store.dau(), store.mau()).collect()
    )


def _user_days_match(store):
    """The store's user_days table holds exactly the distinct (user, day) pairs of its events."""
    want = sorted((r.distinct_id, r.event_date) for r in store.events().select("distinct_id", "event_date").distinct().collect())
    got = [(r.distinct_id, r.event_date) for r in store.user_days().collect()]
    return sorted(got) == want and len(got) == len(set(got))


AFTER_R3 = [
    ("dau", "2022-09-22", 1, "11-01"),
    ("dau", "2022-10-31", 4, "11-01"),
    ("dau", "2022-11-01", 1, "11-01"),
    ("dau", "2022-11-02", 1, "11-02"),
    ("mau", "2022-09-01", 1, "11-01"),
    ("mau", "2022-10-01", 4, "11-01"),
    ("mau", "2022-11-01", 1, "11-02"),
]


def test_three_loads_one_at_a_time(spark, scratch, sources):
    store = _empty_store(spark, scratch, "seq")
    load, refresh = daily_run(store, sources, R1, f"{scratch}/w1", measure=True)
    assert _uuids(store) == ["u02", "u03", "u04", "u05"]
    assert _metrics(store) == [("dau", "2022-10-31", 3, "10-31"), ("mau", "2022-10-01", 3, "10-31")]
    assert (load.n_inserted, load.n_updated) == (4, 0)
    daily_run(store, sources, R2, f"{scratch}/w2")
    assert _uuids(store) == ["u02", "u04", "u05", "u06", "u07", "u08", "u09"]
    daily_run(store, sources, R3, f"{scratch}/w3")
    assert _uuids(store) == ["u02", "u04", "u05", "u06", "u07", "u08", "u09", "u10"]
    assert _metrics(store) == AFTER_R3
    rejects = spark.read.parquet(f"{scratch}/w3/rejects").collect()
    assert [(r.reason) for r in rejects] == ["distinct_id"]

    # Replaying the last run changes nothing.
    daily_run(store, sources, R3, f"{scratch}/w3b")
    assert _metrics(store) == AFTER_R3
    # Replaying R1 puts u03 back and the stamp guard leaves the metrics alone.
    _, refresh = daily_run(store, sources, R1, f"{scratch}/w1b")
    assert refresh.skipped_dau and refresh.skipped_mau
    assert "u03" in _uuids(store) and "u09" not in _uuids(store)
    assert _metrics(store) == AFTER_R3
    assert _user_days_match(store)


def test_versioned_replay_equals_one_at_a_time(spark, scratch, sources):
    runs = [R1, R2, R3, R3, R1]
    schedule = spark.createDataFrame(
        [(i + 1, r.source, r.window_start, r.window_end, r.runtime, "scheduled") for i, r in enumerate(runs)],
        "run_id bigint, source string, window_start timestamp, window_end timestamp, runtime timestamp, kind string",
    )
    seq = _empty_store(spark, scratch, "seq")
    for i, r in enumerate(runs):
        daily_run(seq, sources, LoadRun(i + 1, r.source, r.window_start, r.window_end, r.runtime), f"{scratch}/s{i}")
    ver = _empty_store(spark, scratch, "ver")
    result = replay_versioned(ver, sources, schedule)
    assert _metrics(ver) == _metrics(seq) == AFTER_R3
    assert _uuids(ver) == _uuids(seq)
    assert result.skipped_runs() == [5]
    assert _user_days_match(ver) and _user_days_match(seq)
    after_r1 = sorted(r.uuid for r in as_of(result.versions(), 1).collect())
    assert after_r1 == ["u02", "u03", "u04", "u05"]


def test_backfill_equals_daily_runs_and_rewrites_days_once(spark, scratch, sources, monkeypatch):
    # Made-up stored events: a repeated key that no file holds, one that a file replaces, and two without a user.
    known = [(8888, _utc(2022, 10, 31, 5)), (21925, _utc(2022, 10, 31, 0, 2)), (None, _utc(2022, 10, 31, 6))]
    blank = dict.fromkeys(EVENT_SCHEMA.names) | {"dl_updated_at": _utc(2022, 10, 1)}
    rows = [tuple({**blank, "distinct_id": user, "event_time": time}.values()) for user, time in known * 2]
    seq, filled = (EventStore(spark, f"{scratch}/{name}").load_history(spark.createDataFrame(rows, EVENT_SCHEMA)) for name in ("seq", "filled"))
    for n, day in enumerate([_utc(2022, 10, 31), _utc(2022, 11, 1), _utc(2022, 11, 2)], 1):
        daily_run(seq, sources, LoadRun(n, "pull_files", day, day + timedelta(days=1), day + timedelta(days=1)), f"{scratch}/d{n}")

    def rewrite(store, rows):
        raise AssertionError("a single day's load rewrote its partitions")

    monkeypatch.setattr(EventStore, "write_events", rewrite)
    for _ in range(2):  # Repeating a backfill changes no event and no count.
        backfill(filled, sources.pull_files, "2022-10-31T00:00:00Z", "2022-11-03T00:00:00Z", f"{scratch}/exports")
        assert sorted(filled.events().collect(), key=str) == sorted(seq.events().collect(), key=str)
        assert _metrics(filled) == _metrics(seq)
    rejects = spark.read.parquet(f"{filled.root}/_backfill/rejects").collect()
    assert [row.reason for row in rejects] == ["distinct_id"]


def test_event_files_are_packed_with_zstd(spark, scratch, sources):
    store = _empty_store(spark, scratch, "packed")
    daily_run(store, sources, R1, f"{scratch}/w1")
    files = list(Path(store.events_path).glob("event_date=*/*.parquet"))
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_incremental_equals_full_rebuild(spark, scratch, sources):
    store = _empty_store(spark, scratch, "inc")
    for i, r in enumerate([R1, R2, R3]):
        daily_run(store, sources, r, f"{scratch}/i{i}")
    dau, mau = full_refresh(store.events(), "2022-11-02T01:00:00Z")
    full = sorted((r.metric, r.period.isoformat(), r.cnt) for r in as_metric_rows(dau, mau).collect())
    assert [m[:3] for m in _metrics(store)] == full
    assert _user_days_match(store)


def test_upsert_rewrites_only_touched_partitions(spark, scratch, sources):
    store = _empty_store(spark, scratch, "parts")
    daily_run(store, sources, R1, f"{scratch}/p1")
    daily_run(store, sources, R2, f"{scratch}/p2")
    before = {(r.event_date, r.file, r.modified_at) for r in store.partition_files().collect()}
    daily_run(store, sources, R3, f"{scratch}/p3")
    after = {(r.event_date, r.file, r.modified_at) for r in store.partition_files().collect()}
    untouched = {f for f in before if f[0] != date(2022, 11, 2)}
    assert untouched <= after
    assert {f[0] for f in after - before} == {date(2022, 11, 2)}


def test_missing_user_days_is_rebuilt_from_events(spark, scratch, sources):
    store = _empty_store(spark, scratch, "rebuilt")
    daily_run(store, sources, R1, f"{scratch}/r1")
    older = EventStore(spark, f"{scratch}/rebuilt-copy")
    store.events().drop("event_date").write.parquet(f"{scratch}/plain")
    older.load_history(spark.read.parquet(f"{scratch}/plain"))
    assert _user_days_match(older)


def test_dedup_survivor_is_fixed(spark):
    from shoal.operators.merge import dedup_events

    t = _utc(2022, 10, 1)
    base = dict(distinct_id=1, elements=None, event="a", event_time=t, file="f1", uuid="b", dl_updated_at=t)
    rows = [
        dict(base),
        dict(base, file="f2", uuid="a"),
        dict(base, file="f2", uuid="c", event=None),
        dict(base, file="f2", uuid="c", event="z"),
        dict(base, file=None, uuid="z"),
    ]
    cols = [f.name for f in EVENT_SCHEMA.fields]
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], EVENT_SCHEMA)
    for _ in range(3):
        (only,) = dedup_events(df.repartition(3)).collect()
        assert (only.file, only.uuid, only.event) == ("f2", "c", "z")


def test_a_task_reads_a_bounded_part_of_a_table(spark, scratch):
    spark.range(0, 5_000_000, numPartitions=1).select(F.rand(1).alias("x")).write.parquet(f"{scratch}/numbers")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(f"{scratch}/numbers").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")

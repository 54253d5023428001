"""Fields without a table column: what a load keeps of them, and that later changes of the table leave them alone."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from shoal.plans.daily import LoadSources, LoadRun, daily_load
from shoal.plans.erase import erase_users
from shoal.plans.openload import load_open_records, stored_fields
from shoal.schemas import STORED_COLUMNS
from shoal.sources.store import EventStore

NOON = "2022-10-05T12:00:00Z"
# Made-up records: two devices of user 7301 tie at noon, one record is delivered twice, one is rejected.
FIRST = [
    {"distinct_id": "73015", "timestamp": NOON, "uuid": "a", "$lib": "web", "size": 10, "gone": None, "blank": ""},
    {"distinct_id": "73014", "timestamp": NOON, "uuid": "a", "$lib": "app", "Lib": " x ", "properties": {"a": [1, None], "é": "ü"}},
    {"distinct_id": "73014", "timestamp": NOON, "uuid": "0", "lost": "smaller uuid"},
    {"distinct_id": "2222", "timestamp": "2022-10-05T13:00:00Z", "$file": "x", "event_time": "x", "$app$version": "1"},
    {"distinct_id": "3333", "timestamp": "2022-10-05T13:00:00Z", "event": "plain"},
    {"distinct_id": "none", "timestamp": NOON, "lost": "no id"},
]
AGAIN = [{"distinct_id": "2222", "timestamp": "2022-10-05T13:00:00Z", "new": True}]
KEPT = {(7301, "lib", "web"), (7301, "size", "10"), (7301, "Lib", " x "), (7301, "properties", '{"a":[1,null],"é":"ü"}')}


def files(spark, *pulls):
    rows = [(f"raw/2022-10-05/20221005-{hour}0000.json", json.dumps(body) if isinstance(body, list) else body) for hour, body in pulls]
    return spark.createDataFrame(rows, "path string, body string")


def found(store):
    return sorted((row.distinct_id, row.field_name, row.field_value) for row in stored_fields(store.events()).collect())


def load(store, pulls, work):
    return load_open_records(store, pulls, "2022-10-05T00:00:00Z", "2022-10-06T00:00:00Z", "2022-10-06T00:00:00Z", work)


def test_unknown_fields_stay_with_their_events(spark, scratch):
    store = EventStore(spark, f"{scratch}/store").init_tables()
    pulls = files(spark, ("14", FIRST), ("15", "[{'broken"))
    for _ in range(2):
        load(store, pulls, f"{scratch}/first")
        assert found(store) == sorted({*KEPT, (2222, "appversion", "1")})
    assert [row.reason for row in spark.read.parquet(f"{scratch}/first/quarantine").collect()] == ["json"]
    assert [row.reason for row in spark.read.parquet(f"{scratch}/first/load/rejects").collect()] == ["distinct_id"]

    plain = EventStore(spark, f"{scratch}/plain").init_tables()
    day = [datetime(2022, 10, n, tzinfo=timezone.utc) for n in (5, 6)]
    run = LoadRun(1, "pull_files", *day, day[1])
    daily_load(plain, LoadSources(spark, pulls, None).rows_for(run), run.runtime, f"{scratch}/plain-load")
    events = [sorted(map(str, table.events().select(*STORED_COLUMNS).collect())) for table in (store, plain)]
    assert events[0] == events[1]

    load(store, files(spark, ("16", AGAIN)), f"{scratch}/again")
    assert found(store) == sorted({*KEPT, (2222, "new", "true")})
    erase_users(store, [2222], "2022-10-07T00:00:00Z")
    assert found(store) == sorted(KEPT)


def test_a_load_of_nothing_keeps_nothing(spark, scratch):
    store = EventStore(spark, f"{scratch}/store").init_tables()
    load(store, files(spark, ("14", [])), f"{scratch}/work")
    assert found(store) == []

"""Users of date ranges from stored sets, against distinct users of the events, after loads and a deletion."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from shoal.operators.usersets import users_in_ranges
from shoal.plans.daily import LoadRun, LoadSources, daily_load
from shoal.plans.erase import erase_users
from shoal.schemas import EVENT_SCHEMA
from shoal.sources.store import EventStore

FIRST = date(2021, 12, 30)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Made-up events of 60 days over the turn of a year, with ids on both sides of a bitmap's end."""
    ids = [0, 1, 32767, 32768, 32769, 99999]
    rows = []
    for day in range(60):
        for n, user in enumerate(ids):
            if day % (n + 2) == 0:
                when = datetime.combine(FIRST + timedelta(days=day), datetime.min.time(), timezone.utc)
                rows.append(tuple({"distinct_id": user, "event_time": when, "dl_updated_at": when}.get(c) for c in EVENT_SCHEMA.names))
    made = EventStore(spark, str(tmp_path_factory.mktemp("sets"))).load_history(spark.createDataFrame(rows, EVENT_SCHEMA))
    made.build_user_sets()
    return made


def agree(spark, store) -> None:
    users = [(row.event_date, row.distinct_id) for row in store.events().collect()]
    spans = [(0, 0), (0, 59), (1, 1), (2, 31), (33, 63), (5, 12), (5, 12), (-40, -30), (9, 3), (-10, 100)]
    ranges = [(FIRST + timedelta(days=start), FIRST + timedelta(days=end)) for start, end in spans]
    expected = {(start, end, len({user for day, user in users if start <= day <= end})) for start, end in ranges}
    found = [tuple(row) for row in users_in_ranges(store.user_sets(), spark.createDataFrame(ranges, "start_date date, end_date date")).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_ranges_count_distinct_users_through_changes(spark, store, tmp_path):
    agree(spark, store)
    records = [{"distinct_id": "5555", "timestamp": "2022-01-02T10:00:00Z"}, {"distinct_id": "1234", "timestamp": "2022-04-01T10:00:00Z"}]
    pulls = spark.createDataFrame([("raw/2022-04-01/20220401-110000.json", json.dumps(records))], "path string, body string")
    start = datetime(2022, 4, 1, tzinfo=timezone.utc)
    run = LoadRun(1, "pull_files", start, start + timedelta(days=1), start + timedelta(days=1))
    daily_load(store, LoadSources(spark, pulls, None).rows_for(run), run.runtime, str(tmp_path / "load"))
    agree(spark, store)
    erase_users(store, [1, 1234], "2022-04-03T00:00:00Z")
    agree(spark, store)

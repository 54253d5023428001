"""Checks of stored tables after a daily run that refreshes one metric table and leaves the other."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pytest

from shoal.plans.checks import check_store
from shoal.plans.daily import LoadRun, LoadSources, daily_run
from shoal.schemas import DAU_SCHEMA, EVENT_SCHEMA, MAU_SCHEMA
from shoal.sources.store import EventStore


def _at(day: int, hour: int = 0) -> datetime:
    return datetime(2022, 10, day, hour, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def checked(spark, tmp_path_factory):
    """Made-up tables: dau was last stamped after the run, mau before it; both hold odd rows."""
    root = str(tmp_path_factory.mktemp("checks"))
    events = [tuple({"distinct_id": n, "event_time": _at(3), "dl_updated_at": None if n == 2 else _at(4)}.get(c) for c in EVENT_SCHEMA.names) for n in (1, 2)]
    store = EventStore(spark, root).load_history(spark.createDataFrame(events, EVENT_SCHEMA))
    dau = [(date(2022, 1, 1), 0, _at(1)), (date(2022, 10, 3), None, None), (date(2022, 10, 4), 5, _at(20, 9)), (date(2022, 10, 5), -1, _at(5))]
    mau = [(date(2022, 1, 1), 0, _at(1)), (date(2022, 10, 1), 0, _at(6)), (date(2022, 8, 1), 3, None)]
    store.rebuild_metrics(spark.createDataFrame(dau, DAU_SCHEMA), spark.createDataFrame(mau, MAU_SCHEMA))
    body = json.dumps([{"distinct_id": "7777", "timestamp": "2022-10-19T08:00:00Z"}])
    pulls = spark.createDataFrame([("raw/2022-10-19/20221019-090000.json", body)], "path string, body string")
    _, refresh = daily_run(store, LoadSources(spark, pulls, None), LoadRun(1, "pull_files", _at(19), _at(20), _at(20)), f"{root}/run")
    return store, refresh


def test_one_row_per_check_with_what_is_stored(checked):
    store, refresh = checked
    rows = {tuple(row)[:3]: tuple(row)[3:] for row in check_store(store, refresh, "2022-10-20T12:00:00Z").collect()}
    assert rows == {
        ("event_data", "distinct_id", "not_null"): (0, "pass", False),
        ("event_data", "event_time", "not_null"): (0, "pass", False),
        ("event_data", "dl_updated_at", "not_null"): (1, "warn", False),
        ("dau", "event_date", "not_null"): (0, "pass", True),
        ("dau", "dl_updated_at", "not_null"): (1, "warn", True),
        ("mau", "event_month", "not_null"): (0, "pass", False),
        ("mau", "dl_updated_at", "not_null"): (1, "warn", False),
        ("dau", "cnt", "at_least_one"): (3, "fail", True),
        ("mau", "cnt", "at_least_one"): (1, "fail", False),
        ("event_data", "dl_updated_at", "fresh"): (0, "pass", False),
    }


def test_old_loads_are_stale(checked):
    store, refresh = checked
    for as_of, status in (("2022-10-21T00:00:00Z", "pass"), ("2022-10-21T00:00:01Z", "error")):
        (row,) = check_store(store, refresh, as_of).where("check_name = 'fresh'").collect()
        assert (row.n_failing, row.status) == (int(status == "error"), status)

"""The store's logs: what each load wrote, and how stored counts changed, after single runs and a replay."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from shoal.operators.metrics import corrections
from shoal.plans.daily import LoadSources, daily_run, read_schedule
from shoal.plans.schedule import start_store
from shoal.plans.versioned import replay_versioned
from shoal.sources.store import EventStore
from shoal.sources.tables import read_table
from tests.frames import assert_same, spark_rows

START = "2022-09-28T00:00:00Z"
# CSV runs, a catch-up on the same date, and a replay with a stamp older than the tables'.
RUNS = [1, 2, 22, 23, 55]


def counts(store) -> dict:
    """Every stored count by metric and period."""
    daily = {("dau", row.event_date): row.cnt for row in store.dau().collect()}
    return daily | {("mau", row.event_month): row.cnt for row in store.mau().collect()}


def rows_by_day(store) -> dict[date, int]:
    return {row.event_date: row["count"] for row in store.events().groupBy("event_date").count().collect()}


@pytest.fixture(scope="module")
def schedule(spark, sf_small):
    """Some runs of the schedule, and the last one's window again with the first pull run's stamp."""
    runs = read_table(spark, sf_small, "load_runs").where(F.col("run_id").isin(RUNS))
    stale = runs.where("run_id = 55").withColumns(
        {"run_id": F.lit(60).cast("bigint"), "runtime": F.lit("2022-10-20 00:00:00").cast("timestamp"), "kind": F.lit("replay")}
    )
    return runs.unionByName(stale)


@pytest.fixture(scope="module")
def both(spark, sf_small, schedule, tmp_path_factory):
    """Stores after the runs one at a time and after a replay, with the changes seen between the single runs."""
    root = tmp_path_factory.mktemp("logs")
    history = read_table(spark, sf_small, "event_history")
    sources = LoadSources(spark, read_table(spark, sf_small, "pull_files"), read_table(spark, sf_small, "hourly_csv"))
    single = start_store(EventStore(spark, str(root / "single")), history, START)
    seen = []
    for run in read_schedule(schedule):
        before, rows = counts(single), rows_by_day(single)
        _, refresh = daily_run(single, sources, run, str(root / f"run-{run.run_id}"))
        seen.append((run, before, counts(single), rows, rows_by_day(single), refresh))
    replayed = start_store(EventStore(spark, str(root / "replayed")), history, START)
    files = {tuple(row) for row in replayed.partition_files().collect()}
    result = replay_versioned(replayed, sources, schedule)
    return single, replayed, seen, files, result


def test_replay_leaves_the_tables_and_logs_of_single_runs(both):
    single, replayed, *_ = both
    for name in ("events", "dau", "mau", "user_days", "load_log", "count_log"):
        one, other = getattr(single, name)(), getattr(replayed, name)()
        assert_same(spark_rows(one.select(*sorted(one.columns))), spark_rows(other.select(*sorted(other.columns))), name)


def test_load_log_counts_what_changed(both):
    single, _, seen, _, result = both
    for run, _, _, before, after, _ in seen:
        entries = single.load_log().where(F.col("run_id") == run.run_id).collect()
        assert {row.event_date: row.n_inserted for row in entries if row.n_inserted} == {
            day: after[day] - before.get(day, 0) for day in after if after[day] != before.get(day, 0)
        }
        (summary,) = [s for s in result.summaries if s.run_id == run.run_id]
        assert summary.n_source == sum(row.n_inserted + row.n_updated for row in entries)
        assert summary.n_inserted == sum(row.n_inserted for row in entries)


def test_corrections_equal_the_differences_between_runs(spark, both, schedule):
    single, replayed, seen, *_ = both
    expected = set()
    for run, before, after, *_ in seen:
        first = run.window_start.date()
        for (metric, period), cnt in after.items():
            own = first if metric == "dau" else first.replace(day=1)
            if period < own and before.get((metric, period)) != cnt:
                expected.add((run.run_id, metric, period, before.get((metric, period)), cnt))
    windows = schedule.select("run_id", F.to_date("window_start").alias("window_date"))
    for store in (single, replayed):
        found = [tuple(row) for row in corrections(store.count_log(), windows).collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert expected and {row[1] for row in expected} == {"dau", "mau"}
    assert [run.run_id for run, *_, refresh in seen if refresh.skipped] == [60]


def test_replay_leaves_other_days_files(both):
    _, replayed, _, files, _ = both
    loaded = {row.event_date for row in replayed.load_log().where("run_id IS NOT NULL").collect()}
    after = {tuple(row) for row in replayed.partition_files().collect()}
    kept = {file for file in files if file[0] not in loaded}
    assert kept and kept <= after
    assert {file[0] for file in after - files} <= loaded


def test_refresh_opens_only_logged_partitions(both):
    single, *_ = both
    plan = single.events_stamped_on("2022-10-20T00:00:00Z")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "event_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert single.events_stamped_on("2031-01-01T00:00:00Z").count() == 0

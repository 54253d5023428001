"""Physical plans: bodies parsed once, partitions pruned, no Python on the main path."""

from __future__ import annotations

import json
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shoal.operators.merge import dedup_events, merged_partitions
from shoal.operators.metrics import daily_active_users, monthly_active_users, recount_touched
from shoal.operators.normalize import stamp_load_time
from shoal.plans.ingest import parsed_records
from shoal.plans.schedule import start_store
from shoal.plans.versioned import key_versions
from shoal.schemas import EVENT_COLUMNS, EVENT_TABLE_SCHEMA, STORED_COLUMNS
from shoal.sources.pulls import element_texts, quarantine, records_of, select_window
from shoal.sources.store import EventStore, event_layout, materialize
from shoal.sources.tables import read_table

RUNTIME = "2022-09-28T00:00:00Z"


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def filter_lines(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if line.lstrip(" :+-*()0123456789").startswith("Filter")]


@pytest.fixture(scope="module")
def pulls(spark):
    # Made-up pull files: one readable, one truncated, one of the wrong shape.
    rows = [
        ("raw/2022-10-06/20221006-101500.json", json.dumps([{"distinct_id": "73015", "timestamp": "2022-10-06T10:14:00Z"}])),
        ("raw/2022-10-06/20221006-101600.json", '[{"distinct_id": "1"'),
        ("raw/2022-10-06/20221006-101700.json", "[1, 2]"),
    ]
    return spark.createDataFrame(rows, "path string, body string")


@pytest.fixture(scope="module")
def store(spark, sf_small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("plans"))
    return start_store(EventStore(spark, root), read_table(spark, sf_small, "event_history"), RUNTIME)


@pytest.mark.parametrize("build", [records_of, element_texts, quarantine, parsed_records])
def test_no_filter_parses_a_body(spark, pulls, build):
    plan = executed_plan(build(pulls))
    assert "from_json" in plan
    assert not [line for line in filter_lines(plan) if "from_json" in line]


def test_window_is_spread_over_cores_and_read_by_path_range(spark, sf_small):
    files = read_table(spark, sf_small, "pull_files")
    chosen = select_window(files, "2022-10-06T00:00:00Z", "2022-10-07T00:00:00Z")
    assert chosen.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    plan = executed_plan(chosen.select("path", "body"))
    assert "GreaterThanOrEqual(path,raw_data/2022-10-0" in plan
    assert "ReadSchema: struct<path:string>" in executed_plan(files.select("path"))


@pytest.mark.parametrize("from_user_days", [False, True])
def test_recount_prunes_partitions_and_columns(spark, store, from_user_days):
    dau, mau = recount_touched(store.events(), RUNTIME, store.user_days() if from_user_days else None)
    read = "struct<distinct_id:bigint,event_date:date>" if from_user_days else "struct<distinct_id:bigint>"
    for df in (dau, mau):
        plan = executed_plan(df)
        assert "dynamicpruningexpression" in plan
        assert f"ReadSchema: {read}" in plan


def test_upsert_reads_only_touched_partitions(spark, store, tmp_path):
    one = store.events().where(F.col("event_date") == F.to_date(F.lit("2022-09-01"))).limit(5)
    source = dedup_events(stamp_load_time(one.select(*EVENT_COLUMNS), "2022-10-02T00:00:00Z"))
    # A load reads its source back from a plain copy, so no filter on it can prune the table.
    source = materialize(source, str(tmp_path / "source"))
    merged = merged_partitions(source, store.events())
    assert re.search(r"PartitionFilters: \[.*event_date#\d+ = 2022-09-01", executed_plan(merged))


def test_a_load_shuffles_whole_rows_once(spark, store, tmp_path):
    source = materialize(store.events().where("event_date = DATE'2022-09-01'").drop("event_date"), str(tmp_path / "source"))
    merged = merged_partitions(source, store.events(), [date(2022, 9, 1)], parts=3)
    exchanges = [line for line in executed_plan(event_layout(merged, gathered=True)).splitlines() if "Exchange " in line]
    assert len(exchanges) == 1 and "hashpartitioning(event_date" in exchanges[0]


def test_a_load_replaces_every_row_of_its_keys_and_no_other(spark):
    def events(rows):
        frame = spark.createDataFrame(rows, "distinct_id long, event_time timestamp, uuid string")
        others = [F.lit(None).cast(EVENT_TABLE_SCHEMA[c].dataType).alias(c) for c in STORED_COLUMNS if c not in frame.columns]
        return frame.select("*", *others)

    noon, later = datetime(2022, 9, 1, 12), datetime(2022, 9, 1, 13)
    stored = events([(1, noon, "old"), (1, noon, "repeat"), (1, later, "other time"), (2, noon, "other user"), (None, noon, "no user")])
    loaded = events([(1, noon, "new"), (None, noon, "new, no user"), (3, noon, "added")])
    merged = merged_partitions(loaded, stored, parts=3)
    assert sorted(row.uuid for row in merged.collect()) == ["added", "new", "new, no user", "no user", "other time", "other user"]


def test_versions_are_shuffled_once_and_by_day(spark, store):
    loaded = store.events().where("event_date = DATE'2022-09-01'").withColumn("run_id", F.lit(1))
    exchanges = [line for line in executed_plan(key_versions(store.events(), loaded)).splitlines() if "Exchange " in line]
    assert len(exchanges) == 1 and "hashpartitioning(event_date" in exchanges[0]


def test_main_path_runs_no_python(spark, store, pulls):
    frames = [
        parsed_records(pulls),
        daily_active_users(store.events()),
        monthly_active_users(store.events()),
        *recount_touched(store.events(), RUNTIME),
        merged_partitions(store.events().limit(3).drop("event_date"), store.events()),
    ]
    for df in frames:
        plan = executed_plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan

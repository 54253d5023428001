"""Running many loads in order: a schedule replay and a pull-time backfill."""

from __future__ import annotations

from dataclasses import astuple
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.functions.times import utc
from shoal.operators.metrics import full_refresh
from shoal.plans.daily import SOURCE_PULLS, LoadRun, LoadSources
from shoal.plans.ingest import parsed_records
from shoal.plans.versioned import VersionedResult, replay_versioned
from shoal.sources.csv_exports import write_hourly_exports
from shoal.sources.store import EventStore, materialize

LOAD_RUN_SCHEMA = "run_id bigint, source string, window_start timestamp, window_end timestamp, runtime timestamp, kind string"

IMPACT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("n_source", T.LongType(), True),
        T.StructField("n_inserted", T.LongType(), True),
        T.StructField("n_updated", T.LongType(), True),
        T.StructField("n_days", T.LongType(), True),
        T.StructField("n_months", T.LongType(), True),
        T.StructField("skipped", T.BooleanType(), True),
    ]
)


def start_store(store: EventStore, history: DataFrame, metrics_runtime) -> EventStore:
    """Event table from ``history``; dau and mau rebuilt from it at ``metrics_runtime``.

    The counts come from the store's ``user_days`` table, written with the
    event table, which holds the same users per day in far fewer rows.
    """
    store.load_history(history)
    dau, mau = full_refresh(store.user_days(), metrics_runtime)
    store.rebuild_metrics(dau, mau)
    return store


def daily_windows(start, end) -> list[LoadRun]:
    """One run for each pull day of ``[start, end)``, loaded at the midnight that ends it."""
    lo, hi = utc(start), utc(end)
    one = timedelta(days=1)
    days = [lo + n * one for n in range(-((lo - hi) // one))]
    return [LoadRun(n, SOURCE_PULLS, day, min(day + one, hi), day + one, "backfill") for n, day in enumerate(days, 1)]


def backfill(store: EventStore, pull_files: DataFrame, start, end, exports_dir: str) -> VersionedResult:
    """Process ``[start, end)`` of pull time as hourly windows and daily loads.

    Every hour of the range (23:00 included) is exported as the hourly job
    does, in one pass over the range.  Then each pull day D is loaded and
    recounted with runtime D+1 00:00, in day order, with the tables and logs
    that the daily job would have left day by day.  Late events make every day's
    load reach most of the event table, so the days are applied as one versioned
    schedule, which rewrites a partition once instead of once a day.  Rejected
    records are kept, with a reason, in ``_backfill/rejects`` of the store.
    """
    spark = store.spark
    parsed = parsed_records(pull_files, start, end).withColumn("pull_date", F.to_date("pull_time"))
    records = materialize(parsed, f"{store.root}/_backfill/records", "pull_date")
    write_hourly_exports(records.where(F.col("reason").isNull()), exports_dir, replace=True)
    materialize(records.where(F.col("reason").isNotNull()), f"{store.root}/_backfill/rejects")
    sources = LoadSources(spark, pull_files, None)
    sources._pull_rows = records
    runs = [astuple(run) for run in daily_windows(start, end)]
    return replay_versioned(store, sources, spark.createDataFrame(runs, LOAD_RUN_SCHEMA), keep_repeats=True)

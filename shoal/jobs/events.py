"""Jobs over the event table: change capture, dedup, merge and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.operators import merge, metrics
from shoal.operators.elements import repair_python_lists
from shoal.plans.daily import LoadSources, daily_load, read_schedule
from shoal.plans.ingest import parsed_records
from shoal.operators.normalize import accepted, stamp_load_time
from shoal.schemas import EVENT_COLUMNS, STORED_COLUMNS
from shoal.session import work_dir
from shoal.sources.store import EventStore, materialize
from shoal.sources.tables import read_table

RUNTIME = "2022-09-20T00:00:00Z"
RUN_ID = 4


def history(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "event_history")


def store_from_history(spark, data_dir, name: str) -> EventStore:
    """A fresh store whose event table starts as ``event_history``."""
    return EventStore(spark, work_dir(spark, name)).load_history(history(spark, data_dir))


def schedule_run(spark, data_dir, run_id: int):
    runs = read_schedule(read_table(spark, data_dir, "load_runs").where(F.col("run_id") == run_id))
    if not runs:
        raise ValueError(f"no run {run_id} in the schedule")
    return runs[0]


def load_sources(spark, data_dir) -> LoadSources:
    return LoadSources(spark, read_table(spark, data_dir, "pull_files"), read_table(spark, data_dir, "hourly_csv"))


def rows_loaded_on_run_date(spark, data_dir, runtime=RUNTIME) -> DataFrame:
    """Event rows stamped on the run's UTC date, whatever their event time."""
    return metrics.rows_loaded_on_run_date(history(spark, data_dir), runtime)


def touched_days(spark, data_dir, runtime=RUNTIME) -> DataFrame:
    """Distinct UTC event dates of the rows stamped on the run's date."""
    return metrics.touched_days(history(spark, data_dir), runtime)


def touched_months(spark, data_dir, runtime=RUNTIME) -> DataFrame:
    """Distinct event months (first days) of the rows stamped on the run's date."""
    return metrics.touched_months(history(spark, data_dir), runtime)


def events_of_touched_days(spark, data_dir, runtime=RUNTIME) -> DataFrame:
    """Every event of each day touched on the run's date, old or new."""
    events = history(spark, data_dir)
    return metrics.events_of_days(events, metrics.touched_days(events, runtime))


def events_of_touched_months(spark, data_dir, runtime=RUNTIME) -> DataFrame:
    """Every event of each month touched on the run's date, old or new."""
    events = history(spark, data_dir)
    return metrics.events_of_months(events, metrics.touched_months(events, runtime))


def _window_source(spark, data_dir, start, end, runtime) -> DataFrame:
    rows = accepted(parsed_records(read_table(spark, data_dir, "pull_files"), start, end))
    return stamp_load_time(rows.select(*EVENT_COLUMNS), runtime)


def dedup_events(
    spark, data_dir, start="2022-10-01T00:00:00Z", end="2022-10-02T00:00:00Z", runtime="2022-10-02T00:00:00Z"
) -> DataFrame:
    """The window's rows stamped ``runtime``, one per ``(distinct_id, event_time)``."""
    return merge.dedup_events(_window_source(spark, data_dir, start, end, runtime))


def merge_match(
    spark, data_dir, start="2022-10-01T00:00:00Z", end="2022-10-02T00:00:00Z", runtime="2022-10-02T00:00:00Z"
) -> DataFrame:
    """Each deduplicated source key classed 'update' or 'insert' against the event table."""
    source = merge.dedup_events(_window_source(spark, data_dir, start, end, runtime))
    return merge.merge_match(source, history(spark, data_dir))


def upsert_events(spark, data_dir, run_id=RUN_ID) -> DataFrame:
    """The event table after merging one run's deduplicated rows into it.

    Only the event-date partitions holding source keys are rewritten.
    """
    run = schedule_run(spark, data_dir, run_id)
    store = store_from_history(spark, data_dir, "upsert-events")
    daily_load(store, load_sources(spark, data_dir).rows_for(run), run.runtime, f"{store.root}/run-{run_id}")
    return store.events().select(*STORED_COLUMNS)


def event_table_layout(spark, data_dir) -> DataFrame:
    """Write the event table in day partitions (rows ordered by load stamp) and read it back."""
    return store_from_history(spark, data_dir, "layout").events().select(*STORED_COLUMNS, "event_date")


def event_table_scan(spark, data_dir, from_date="2022-09-01", to_date="2022-09-07") -> DataFrame:
    """Stored rows of an inclusive event-date range, with their declared types.

    The range is a filter on the partition column, so other days are never read.
    """
    store = store_from_history(spark, data_dir, "scan")
    lo = F.lit(from_date).cast("date")
    hi = F.lit(to_date).cast("date")
    return store.events().where((F.col("event_date") >= lo) & (F.col("event_date") <= hi)).select(*STORED_COLUMNS, "event_date")


def repair_elements_text(spark, data_dir) -> DataFrame:
    """Rows whose ``elements`` holds Python list text, with that value as JSON text."""
    return repair_python_lists(history(spark, data_dir))


def partition_rewrite_audit(spark, data_dir, run_id=RUN_ID) -> DataFrame:
    """Per event-date partition, whether one run's load rewrote its files and
    whether it holds the run's keys; ``ok`` when only holders were rewritten.

    Columns: ``event_date, holds_source_keys, files_before, files_after,
    rewritten, ok``.
    """
    run = schedule_run(spark, data_dir, run_id)
    store = store_from_history(spark, data_dir, "audit")
    before_path = f"{store.root}/_audit/before"
    store.partition_files().write.parquet(before_path)
    work = f"{store.root}/run-{run_id}"
    rows = materialize(load_sources(spark, data_dir).rows_for(run), f"{work}/input")
    daily_load(store, rows, run.runtime, work)
    before = spark.read.parquet(before_path)
    after = store.partition_files()
    source_days = rows.where("reason IS NULL").select(F.to_date("event_time").alias("event_date")).distinct()

    def summary(files: DataFrame, name: str) -> DataFrame:
        return files.groupBy("event_date").agg(
            F.count(F.lit(1)).alias(f"files_{name}"),
            F.array_sort(F.collect_set(F.concat_ws("@", "file", F.col("modified_at").cast("string")))).alias(name),
        )

    joined = summary(before, "before").join(summary(after, "after"), "event_date", "full")
    joined = joined.join(source_days.withColumn("holds_source_keys", F.lit(True)), "event_date", "left")
    holds = F.coalesce(F.col("holds_source_keys"), F.lit(False))
    rewritten = ~F.coalesce(F.col("before") == F.col("after"), F.lit(False))
    return joined.select(
        "event_date",
        holds.alias("holds_source_keys"),
        F.coalesce("files_before", F.lit(0)).alias("files_before"),
        F.coalesce("files_after", F.lit(0)).alias("files_after"),
        rewritten.alias("rewritten"),
        (rewritten == holds).alias("ok"),
    )


# Reference SQL (DuckDB dialect) for the change-capture jobs at the default
# runtime 2022-09-20T00:00:00Z.
ROWS_LOADED_ON_RUN_DATE_SQL = """
SELECT * FROM event_history
WHERE dl_updated_at >= TIMESTAMPTZ '2022-09-20 00:00:00+00'
  AND dl_updated_at <  TIMESTAMPTZ '2022-09-21 00:00:00+00'
"""

TOUCHED_DAYS_SQL = """
SELECT DISTINCT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM event_history
WHERE dl_updated_at >= TIMESTAMPTZ '2022-09-20 00:00:00+00'
  AND dl_updated_at <  TIMESTAMPTZ '2022-09-21 00:00:00+00'
"""

TOUCHED_MONTHS_SQL = """
SELECT DISTINCT CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS event_month
FROM event_history
WHERE dl_updated_at >= TIMESTAMPTZ '2022-09-20 00:00:00+00'
  AND dl_updated_at <  TIMESTAMPTZ '2022-09-21 00:00:00+00'
"""

EVENTS_OF_TOUCHED_DAYS_SQL = """
SELECT e.* FROM event_history e
WHERE CAST(e.event_time AT TIME ZONE 'UTC' AS DATE) IN (""" + TOUCHED_DAYS_SQL + """)
"""

EVENTS_OF_TOUCHED_MONTHS_SQL = """
SELECT e.* FROM event_history e
WHERE CAST(date_trunc('month', e.event_time AT TIME ZONE 'UTC') AS DATE) IN (""" + TOUCHED_MONTHS_SQL + """)
"""

EVENT_TABLE_LAYOUT_SQL = """
SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date FROM event_history
"""

EVENT_TABLE_SCAN_SQL = """
SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date FROM event_history
WHERE CAST(event_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2022-09-01' AND DATE '2022-09-07'
"""

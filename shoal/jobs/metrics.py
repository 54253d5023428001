"""Jobs over daily and monthly active users: counts, upkeep and schedules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.jobs.events import history, load_sources, schedule_run, store_from_history
from shoal.operators import metrics
from shoal.operators.usersets import users_in_ranges
from shoal.plans.checks import check_store
from shoal.plans.daily import daily_load as run_daily_load
from shoal.plans.daily import daily_metric_refresh as run_metric_refresh
from shoal.plans.daily import daily_run as run_daily_run
from shoal.plans.erase import erase_users as run_erase_users
from shoal.plans.openload import load_open_records, stored_fields
from shoal.plans.schedule import IMPACT_SCHEMA, backfill, start_store
from shoal.plans.versioned import replay_versioned
from shoal.schemas import STORED_COLUMNS
from shoal.session import work_dir
from shoal.sources.store import EventStore
from shoal.sources.tables import read_table

START_STAMP = "2022-09-28T00:00:00Z"
RUN_ID = 4
CHECKED_RUN_ID = 28
DASHBOARD_RANGES = (
    ("2022-05-01", "2022-10-31"),
    ("2022-06-15", "2022-09-03"),
    ("2022-08-01", "2022-08-31"),
    ("2022-09-27", "2022-09-27"),
    ("2022-09-20", "2022-10-24"),
    ("2022-01-01", "2022-01-31"),
)


def dau(spark, data_dir) -> DataFrame:
    """Exact distinct users per UTC event date of the event table."""
    return metrics.daily_active_users(history(spark, data_dir))


def mau(spark, data_dir) -> DataFrame:
    """Exact distinct users per calendar month of the event table."""
    return metrics.monthly_active_users(history(spark, data_dir))


def high_water_mark(spark, data_dir) -> DataFrame:
    """The latest load stamp in the event table (NULL when empty)."""
    return metrics.high_water_mark(history(spark, data_dir))


def full_refresh(spark, data_dir, runtime=START_STAMP) -> DataFrame:
    """Rebuild dau and mau from the whole event table, every period stamped
    ``runtime``; both tables are overwritten whole."""
    store = EventStore(spark, work_dir(spark, "full-refresh")).init_tables()
    daily, monthly = metrics.full_refresh(history(spark, data_dir), runtime)
    store.rebuild_metrics(daily, monthly)
    return metrics.as_metric_rows(store.dau(), store.mau())


def high_water_filter(spark, data_dir, runtime="2022-10-02T00:00:00Z", target_runtime=START_STAMP) -> DataFrame:
    """Recount rows at ``runtime`` kept by each metric's high-water guard
    against tables last stamped ``target_runtime``."""
    events = history(spark, data_dir)
    t_dau, t_mau = metrics.full_refresh(events, target_runtime)
    c_dau, c_mau = metrics.full_refresh(events, runtime)
    return metrics.as_metric_rows(
        metrics.high_water_filter(c_dau, t_dau), metrics.high_water_filter(c_mau, t_mau)
    )


def _loaded_store(spark, data_dir, run_id, name):
    run = schedule_run(spark, data_dir, run_id)
    store = start_store(EventStore(spark, work_dir(spark, name)), history(spark, data_dir), START_STAMP)
    run_daily_load(store, load_sources(spark, data_dir).rows_for(run), run.runtime, f"{store.root}/run-{run_id}")
    return store, run


def late_data_recompute(spark, data_dir, run_id=RUN_ID) -> DataFrame:
    """After one run's load, the fresh counts of every period it touched."""
    store, run = _loaded_store(spark, data_dir, run_id, "recompute")
    return metrics.late_data_recompute(store.events_stamped_on(run.runtime), run.runtime, store.user_days())


def daily_load(spark, data_dir, run_id=RUN_ID) -> DataFrame:
    """The whole event table after loading one run of the schedule."""
    run = schedule_run(spark, data_dir, run_id)
    store = store_from_history(spark, data_dir, "daily-load")
    run_daily_load(store, load_sources(spark, data_dir).rows_for(run), run.runtime, f"{store.root}/run-{run_id}")
    return store.events().select(*STORED_COLUMNS)


def open_schema_load(spark, data_dir, start="2022-10-01T00:00:00Z", end="2022-12-01T00:00:00Z") -> DataFrame:
    """The fields without a table column that the events of ``[start, end)`` of pull time keep, one row each."""
    store = store_from_history(spark, data_dir, "open-schema")
    load_open_records(store, read_table(spark, data_dir, "pull_files"), start, end, end, f"{store.root}/open-load")
    return stored_fields(store.events())


def _refreshed(spark, data_dir, run_id, name):
    store, run = _loaded_store(spark, data_dir, run_id, name)
    run_metric_refresh(store, run.runtime)
    return store


def daily_metric_refresh(spark, data_dir, run_id=RUN_ID) -> DataFrame:
    """Both metric tables after recounting the periods one run's load touched."""
    store = _refreshed(spark, data_dir, run_id, "metric-refresh")
    return metrics.as_metric_rows(store.dau(), store.mau())


def incremental_dau(spark, data_dir, run_id=RUN_ID) -> DataFrame:
    """The dau table after one run: touched days recounted, other days as they were."""
    return _refreshed(spark, data_dir, run_id, "incremental-dau").dau()


def incremental_mau(spark, data_dir, run_id=RUN_ID) -> DataFrame:
    """The mau table after one run: touched months recounted, others as they were."""
    return _refreshed(spark, data_dir, run_id, "incremental-mau").mau()


def daily_run(spark, data_dir, run_id=RUN_ID) -> DataFrame:
    """The daily job for one run: load, then refresh dau and mau."""
    run = schedule_run(spark, data_dir, run_id)
    store = start_store(EventStore(spark, work_dir(spark, "daily-run")), history(spark, data_dir), START_STAMP)
    run_daily_run(store, load_sources(spark, data_dir), run, f"{store.root}/run-{run_id}")
    return metrics.as_metric_rows(store.dau(), store.mau())


def erase_users(spark, data_dir, user_ids=(7301, 9110), runtime="2022-09-29T00:00:00Z") -> DataFrame:
    """dau and mau after deleting every event of the given users."""
    store = start_store(EventStore(spark, work_dir(spark, "erase-users")), history(spark, data_dir), START_STAMP)
    run_erase_users(store, user_ids, runtime)
    return metrics.as_metric_rows(store.dau(), store.mau())


def backfill_range(spark, data_dir, start="2022-10-01T00:00:00Z", end="2022-10-08T00:00:00Z") -> DataFrame:
    """dau and mau after backfilling ``[start, end)`` of pull time day by day."""
    store = start_store(EventStore(spark, work_dir(spark, "backfill")), history(spark, data_dir), START_STAMP)
    backfill(store, read_table(spark, data_dir, "pull_files"), start, end, f"{store.root}/exports")
    return metrics.as_metric_rows(store.dau(), store.mau())


def replayed(spark, data_dir):
    """The store after every run of the schedule.

    The schedule is applied as one versioned computation (see
    :mod:`shoal.plans.versioned`), which leaves the same tables as running
    the daily job for each run in order.
    """
    store = start_store(EventStore(spark, work_dir(spark, "replay")), history(spark, data_dir), START_STAMP)
    return replay_versioned(store, load_sources(spark, data_dir), read_table(spark, data_dir, "load_runs"))


def replay_load_schedule(spark, data_dir) -> DataFrame:
    """dau and mau after every run of the schedule in order, from the old event
    table, including the catch-up run and the stale replay the guard skips."""
    store = replayed(spark, data_dir).store
    return metrics.as_metric_rows(store.dau(), store.mau())


def key_uniqueness_check(spark, data_dir) -> DataFrame:
    """Event-table keys held by more than one row after the schedule replay."""
    events = replayed(spark, data_dir).store.events()
    return (
        events.groupBy("distinct_id", "event_time")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def metric_reconciliation(spark, data_dir) -> DataFrame:
    """Periods whose stored count after the replay differs from a fresh recount."""
    store = replayed(spark, data_dir).store
    stored = metrics.as_metric_rows(store.dau(), store.mau()).select(
        "metric", "period", F.col("cnt").alias("stored_cnt")
    )
    d, m = metrics.full_refresh(store.events(), START_STAMP)
    actual = metrics.as_metric_rows(d, m).select("metric", "period", F.col("cnt").alias("actual_cnt"))
    both = stored.join(actual, ["metric", "period"], "full")
    return both.where(~F.col("stored_cnt").eqNullSafe(F.col("actual_cnt")))


def load_impact_report(spark, data_dir) -> DataFrame:
    """Per run of the schedule: rows inserted and updated, periods recounted, skipped."""
    rows = [
        (s.run_id, s.n_source, s.n_inserted, s.n_updated, s.n_days, s.n_months, s.skipped)
        for s in replayed(spark, data_dir).summaries
    ]
    return spark.createDataFrame(rows, IMPACT_SCHEMA)


def load_day_log(spark, data_dir) -> DataFrame:
    """Per run of the schedule, the event dates it wrote to, with the rows it
    added and replaced there, as the store's load log has them."""
    log = replayed(spark, data_dir).store.load_log()
    return log.where("run_id IS NOT NULL").select("run_id", "event_date", "n_inserted", "n_updated")


def active_users_for_ranges(spark, data_dir, run_id=CHECKED_RUN_ID, ranges=DASHBOARD_RANGES) -> DataFrame:
    """Exact distinct users of date ranges, both ends included, from the daily
    user sets that one run's load brings up to date."""
    store = store_from_history(spark, data_dir, "user-ranges")
    store.build_user_sets()
    run = schedule_run(spark, data_dir, run_id)
    run_daily_load(store, load_sources(spark, data_dir).rows_for(run), run.runtime, f"{store.root}/run-{run_id}", run_id)
    dates = [(date.fromisoformat(start), date.fromisoformat(end)) for start, end in ranges]
    return users_in_ranges(store.user_sets(), spark.createDataFrame(dates, "start_date date, end_date date"))


def late_event_corrections(spark, data_dir) -> DataFrame:
    """Per run of the schedule, the days and months before its window whose
    stored count it changed, with the count before and after."""
    log = replayed(spark, data_dir).store.count_log()
    runs = read_table(spark, data_dir, "load_runs").select("run_id", F.to_date("window_start").alias("window_date"))
    return metrics.corrections(log, runs)


def post_load_checks(spark, data_dir, run_id=CHECKED_RUN_ID, as_of="2022-10-25T12:00:00Z", max_age_hours=24.0) -> DataFrame:
    """Run the daily job on stored event and metric tables, then check the
    tables as stored: nulls, counts below one and a stale event table."""
    run = schedule_run(spark, data_dir, run_id)
    store = store_from_history(spark, data_dir, "post-load-checks")
    store.rebuild_metrics(read_table(spark, data_dir, "stored_dau"), read_table(spark, data_dir, "stored_mau"))
    _, refresh = run_daily_run(store, load_sources(spark, data_dir), run, f"{store.root}/run-{run_id}")
    return check_store(store, refresh, as_of, max_age_hours)


# Reference SQL (DuckDB dialect) over the input tables, used to test the jobs
# above.  Times are taken in UTC explicitly.
DAU_SQL = """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
       COUNT(DISTINCT distinct_id) AS cnt
FROM event_history
GROUP BY 1
"""

MAU_SQL = """
SELECT CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS event_month,
       COUNT(DISTINCT distinct_id) AS cnt
FROM event_history
GROUP BY 1
"""

HIGH_WATER_MARK_SQL = """
SELECT max(dl_updated_at) AS mark FROM event_history
"""

FULL_REFRESH_SQL = """
SELECT 'dau' AS metric, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS period,
       COUNT(DISTINCT distinct_id) AS cnt, TIMESTAMPTZ '2022-09-28 00:00:00+00' AS dl_updated_at
FROM event_history GROUP BY 2
UNION ALL
SELECT 'mau', CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE),
       COUNT(DISTINCT distinct_id), TIMESTAMPTZ '2022-09-28 00:00:00+00'
FROM event_history GROUP BY 2
"""

HIGH_WATER_FILTER_SQL = """
WITH target AS (SELECT TIMESTAMPTZ '2022-09-28 00:00:00+00' AS mark FROM event_history LIMIT 1),
cand AS (
  SELECT 'dau' AS metric, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS period,
         COUNT(DISTINCT distinct_id) AS cnt, TIMESTAMPTZ '2022-10-02 00:00:00+00' AS dl_updated_at
  FROM event_history GROUP BY 2
  UNION ALL
  SELECT 'mau', CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE),
         COUNT(DISTINCT distinct_id), TIMESTAMPTZ '2022-10-02 00:00:00+00'
  FROM event_history GROUP BY 2
)
SELECT cand.* FROM cand
WHERE cand.dl_updated_at >= coalesce((SELECT max(mark) FROM target), TIMESTAMPTZ '0001-01-01 00:00:00+00')
"""

ERASE_USERS_SQL = """
WITH e AS (SELECT distinct_id, distinct_id IN (7301, 9110) AS gone, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day
           FROM event_history),
p AS (SELECT 'dau' AS metric, day AS period, distinct_id, gone FROM e
      UNION ALL SELECT 'mau', CAST(date_trunc('month', day) AS DATE), distinct_id, gone FROM e)
SELECT metric, period, count(DISTINCT distinct_id) FILTER (WHERE NOT gone) AS cnt,
       CASE WHEN bool_or(gone) THEN TIMESTAMPTZ '2022-09-29 00:00:00+00' ELSE TIMESTAMPTZ '2022-09-28 00:00:00+00' END AS dl_updated_at
FROM p GROUP BY metric, period HAVING NOT bool_and(gone)
"""

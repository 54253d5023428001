"""Exact daily and monthly active users, and their incremental upkeep.

A user is the stored ``distinct_id``; any event counts.  Counts are exact
distinct counts: Spark plans them as an aggregate on ``(period, user)`` with
a map-side partial step, then a count per period, so a user with a large share
of the rows collapses to one row per period before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.times import ts_literal, utc

METRIC_DAU = "dau"
METRIC_MAU = "mau"


def event_day(events: DataFrame):
    return F.col("event_date") if "event_date" in events.columns else F.to_date("event_time")


def daily_active_users(events: DataFrame, user: str = "distinct_id") -> DataFrame:
    """``(event_date, cnt)``: distinct users per UTC day that has events."""
    return events.groupBy(event_day(events).alias("event_date")).agg(F.count_distinct(user).alias("cnt"))


def monthly_active_users(events: DataFrame, user: str = "distinct_id") -> DataFrame:
    """``(event_month, cnt)``: distinct users per calendar month (first day)."""
    month = F.trunc(event_day(events), "month")
    return events.groupBy(month.alias("event_month")).agg(F.count_distinct(user).alias("cnt"))


def run_date_bounds(runtime):
    """``[run date 00:00, next day 00:00)`` in UTC."""
    day = utc(runtime).replace(hour=0, minute=0, second=0, microsecond=0)
    return ts_literal(day), ts_literal(day) + F.expr("INTERVAL 1 DAY")


def rows_loaded_on_run_date(events: DataFrame, runtime) -> DataFrame:
    """Rows stamped on the run's UTC calendar date, whatever the exact stamp.

    A plain range on ``dl_updated_at`` reaches the Parquet reader as a pushed
    filter, and the stored table's per-partition sort on the stamp lets row
    groups of other loads be skipped.
    """
    lo, hi = run_date_bounds(runtime)
    return events.where((F.col("dl_updated_at") >= lo) & (F.col("dl_updated_at") < hi))


def touched_days(events: DataFrame, runtime) -> DataFrame:
    """``(event_date)``: distinct UTC event dates among the run date's rows."""
    loaded = rows_loaded_on_run_date(events, runtime)
    return loaded.select(event_day(loaded).alias("event_date")).distinct()


def touched_months(events: DataFrame, runtime) -> DataFrame:
    """``(event_month)``: distinct event months among the run date's rows."""
    return touched_days(events, runtime).select(F.trunc("event_date", "month").alias("event_month")).distinct()


def events_of_days(events: DataFrame, days: DataFrame) -> DataFrame:
    """Every event of the listed days, old or new.

    The day list has one row per calendar day, so broadcasting it is bounded by
    the span of dates; on the stored table the join prunes partitions.
    """
    dated = events if "event_date" in events.columns else events.withColumn("event_date", F.to_date("event_time"))
    out = dated.join(F.broadcast(days.select("event_date")), "event_date", "left_semi")
    return out if "event_date" in events.columns else out.drop("event_date")


def events_of_months(events: DataFrame, months: DataFrame) -> DataFrame:
    """Every event of the listed months (first days), old or new."""
    dated = events if "event_date" in events.columns else events.withColumn("event_date", F.to_date("event_time"))
    keyed = dated.withColumn("_month", F.trunc("event_date", "month"))
    out = keyed.join(
        F.broadcast(months.select(F.col("event_month").alias("_month"))), "_month", "left_semi"
    ).drop("_month")
    return out if "event_date" in events.columns else out.drop("event_date")


def as_metric_rows(dau: DataFrame, mau: DataFrame) -> DataFrame:
    """Both tables as ``(metric, period, cnt, dl_updated_at)``."""
    return dau.select(
        F.lit(METRIC_DAU).alias("metric"), F.col("event_date").alias("period"), "cnt", "dl_updated_at"
    ).unionByName(
        mau.select(F.lit(METRIC_MAU).alias("metric"), F.col("event_month").alias("period"), "cnt", "dl_updated_at")
    )


def recount_touched(events: DataFrame, runtime, user_days: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Recount every day and month the run date's loads touched, from all rows.

    Touched periods come from the rows of ``events`` stamped on the run date.
    The counts are taken from ``user_days`` (each user once per day with
    events) when given, which holds the same users per period as the events
    but at most one row per user and day; otherwise from ``events`` itself.
    Returns ``(dau_rows, mau_rows)`` stamped with ``runtime``.
    """
    stamp = F.date_trunc("second", ts_literal(runtime))
    days = touched_days(events, runtime)
    months = days.select(F.trunc("event_date", "month").alias("event_month")).distinct()
    if user_days is None:
        counted = events
    else:
        counted = user_days.join(F.broadcast(months), "event_month", "left_semi").select("distinct_id", "event_date")
    dau = daily_active_users(events_of_days(counted, days)).withColumn("dl_updated_at", stamp)
    mau = monthly_active_users(events_of_months(counted, months)).withColumn("dl_updated_at", stamp)
    return dau, mau


def late_data_recompute(events: DataFrame, runtime, user_days: DataFrame | None = None) -> DataFrame:
    """The touched periods' fresh counts as ``(metric, period, cnt, dl_updated_at)``."""
    dau, mau = recount_touched(events, runtime, user_days)
    return as_metric_rows(dau, mau)


def full_refresh(events: DataFrame, runtime) -> tuple[DataFrame, DataFrame]:
    """Every day and month with events, counted from all rows, stamped ``runtime``."""
    stamp = F.date_trunc("second", ts_literal(runtime))
    return (
        daily_active_users(events).withColumn("dl_updated_at", stamp),
        monthly_active_users(events).withColumn("dl_updated_at", stamp),
    )


def high_water_mark(table: DataFrame) -> DataFrame:
    """One row: ``mark``, the latest ``dl_updated_at`` (NULL for an empty table)."""
    return table.agg(F.max("dl_updated_at").alias("mark"))


def high_water_filter(candidates: DataFrame, target: DataFrame) -> DataFrame:
    """Candidates stamped at or after the target's latest stamp; an empty target
    passes everything.  The mark is an uncorrelated scalar subquery, run once."""
    mark = target.select(F.max("dl_updated_at")).scalar()
    return candidates.where(F.coalesce(F.col("dl_updated_at") >= mark, F.lit(True)))


def upsert_periods(current: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """Fresh rows replace or add their period; other periods keep cnt and stamp."""
    kept = current.join(fresh.select(key), key, "left_anti")
    return kept.unionByName(fresh.select(*current.columns))


def corrections(count_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Recounts that changed the stored count of a period before the run's own.

    ``runs`` has (run_id, window_date), the UTC date the run's window starts on.
    A period is earlier when its day lies before that date, or its month before
    the date's month.  Returns ``run_id, metric, period, old_cnt, new_cnt``.
    """
    own = F.when(F.col("metric") == METRIC_DAU, F.col("window_date")).otherwise(F.trunc("window_date", "month"))
    changed = ~F.col("old_cnt").eqNullSafe(F.col("new_cnt"))
    logged = count_log.join(F.broadcast(runs), "run_id").where(changed & (F.col("period") < own))
    return logged.select("run_id", "metric", "period", "old_cnt", "new_cnt")

"""Activity reports over the event table and the metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.operators.metrics import METRIC_DAU, METRIC_MAU, daily_active_users, event_day


def top_activities(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` events with most rows: ``event, n_events, n_users, rank``.

    Ties on count go to the name first in code-point order.  ``orderBy`` with
    ``limit`` plans as a per-partition top-k merged at the end, so no task
    ever holds more than ``k`` rows per partition.
    """
    per_event = (
        events.where(F.col("event").isNotNull())
        .groupBy("event")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("distinct_id").alias("n_users"))
    )
    top = per_event.orderBy(F.col("n_events").desc(), F.col("event").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_events").desc(), F.col("event").asc()))
    return top.withColumn("rank", rank.cast("int"))


def top_activities_by_day(events: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC day, the ``k`` events with most rows: ``event_date, rank, event, n_events, n_users``."""
    per = (
        events.where(F.col("event").isNotNull())
        .groupBy(event_day(events).alias("event_date"), "event")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("distinct_id").alias("n_users"))
    )
    window = Window.partitionBy("event_date").orderBy(F.col("n_events").desc(), F.col("event").asc())
    ranked = per.withColumn("rank", F.row_number().over(window).cast("int")).where(F.col("rank") <= k)
    return ranked.select("event_date", "rank", "event", "n_events", "n_users")


def growth(periods: DataFrame, metric: str, step) -> DataFrame:
    """Each period's count next to the previous calendar period's (NULL when absent)."""
    prev = periods.select(step(F.col("period")).alias("period"), F.col("cnt").alias("prev_cnt"))
    out = periods.join(prev, "period", "left")
    return out.select(
        F.lit(metric).alias("metric"),
        "period",
        "cnt",
        "prev_cnt",
        (F.col("cnt") - F.col("prev_cnt")).alias("change"),
    )


def user_growth(dau: DataFrame, mau: DataFrame) -> DataFrame:
    """Daily and monthly active users with the change from the previous day or month.

    A self-join on the shifted period, so a gap gives NULL instead of
    comparing with an older period.
    """
    daily = dau.select(F.col("event_date").alias("period"), "cnt")
    monthly = mau.select(F.col("event_month").alias("period"), "cnt")
    return growth(daily, METRIC_DAU, lambda p: F.date_add(p, 1)).unionByName(
        growth(monthly, METRIC_MAU, lambda p: F.add_months(p, 1))
    )


def stickiness(dau: DataFrame, mau: DataFrame) -> DataFrame:
    """Per month in mau: ``mau``, average daily count ``avg_dau`` and ``ratio``."""
    avg = dau.groupBy(F.trunc("event_date", "month").alias("event_month")).agg(F.avg("cnt").alias("avg_dau"))
    out = mau.select("event_month", F.col("cnt").alias("mau")).join(avg, "event_month", "left")
    return out.select("event_month", "mau", "avg_dau", (F.col("avg_dau") / F.col("mau")).alias("ratio"))


def monthly_activity_summary(events: DataFrame) -> DataFrame:
    """Per month: mau, events, active days and the busiest day (earliest on ties)."""
    month = F.trunc(event_day(events), "month")
    totals = events.groupBy(month.alias("event_month")).agg(
        F.count_distinct("distinct_id").alias("mau"), F.count(F.lit(1)).alias("n_events")
    )
    daily = daily_active_users(events).withColumn("event_month", F.trunc("event_date", "month"))
    peaks = daily.groupBy("event_month").agg(
        F.count(F.lit(1)).cast("int").alias("active_days"),
        F.max("cnt").alias("peak_dau"),
        F.min_by("event_date", F.struct((-F.col("cnt")).alias("c"), F.col("event_date").alias("d"))).alias("peak_day"),
    )
    return totals.join(peaks, "event_month").select(
        "event_month", "mau", "n_events", "active_days", "peak_dau", "peak_day"
    )


def active_users_by_country(events: DataFrame) -> DataFrame:
    """Distinct users per UTC day and stored country code (NULL is its own group)."""
    return events.groupBy(
        event_day(events).alias("event_date"), F.col("geoip_country_code").alias("country_code")
    ).agg(F.count_distinct("distinct_id").alias("cnt"))


def new_users_daily(events: DataFrame) -> DataFrame:
    """Users whose earliest event falls on each day, and the running total.

    The running total is a window over the per-day rows, at most one per
    calendar day, so its single ordered partition stays small.
    """
    firsts = events.groupBy("distinct_id").agg(F.to_date(F.min("event_time")).alias("event_date"))
    per_day = firsts.groupBy("event_date").agg(F.count(F.lit(1)).alias("new_users"))
    running = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_users", F.sum("new_users").over(running).cast("bigint"))


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Exact distinct users per week starting Monday (UTC): ``week_start, cnt``."""
    week = F.to_date(F.date_trunc("week", event_day(events)))
    return events.groupBy(week.alias("week_start")).agg(F.count_distinct("distinct_id").alias("cnt"))


def cohort_retention(events: DataFrame) -> DataFrame:
    """Monthly cohorts by first active month, and how many return each later month.

    ``cohort_month, months_since, n_users, cohort_size, retention``: of the
    users first active in ``cohort_month``, ``n_users`` are active again
    ``months_since`` months later.  One shuffle on the user: each user's set
    of active months is combined map-side (so a user with many events costs
    one small set per partition) and is bounded by the calendar, not by the
    number of events.  The per-cohort counts are one row per cohort and
    offset, so the cohort size is a window over them.
    """
    month = F.trunc(event_day(events), "month")
    per_user = events.groupBy("distinct_id").agg(F.collect_set(month).alias("months"))
    active = per_user.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("active_month")
    )
    since = F.months_between("active_month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_users"))
    first = F.when(F.col("months_since") == 0, F.col("n_users"))
    size = F.max(first).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "months_since",
        "n_users",
        size.alias("cohort_size"),
        (F.col("n_users") / size).alias("retention"),
    )


def metric_invariant_check(dau: DataFrame, mau: DataFrame) -> DataFrame:
    """Per month in either table: ``max_dau <= mau <= sum_dau``."""
    daily = dau.groupBy(F.trunc("event_date", "month").alias("event_month")).agg(
        F.max("cnt").alias("max_dau"), F.sum("cnt").cast("bigint").alias("sum_dau")
    )
    both = daily.join(mau.select("event_month", F.col("cnt").alias("mau")), "event_month", "full")
    max_dau = F.coalesce(F.col("max_dau"), F.lit(0)).cast("bigint")
    sum_dau = F.coalesce(F.col("sum_dau"), F.lit(0)).cast("bigint")
    ok = F.coalesce((max_dau <= F.col("mau")) & (F.col("mau") <= sum_dau), F.lit(False))
    return both.select("event_month", max_dau.alias("max_dau"), sum_dau.alias("sum_dau"), "mau", ok.alias("ok"))


def approx_daily_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day (relative std. error ``rsd``)."""
    return events.groupBy(event_day(events).alias("event_date")).agg(
        F.approx_count_distinct("distinct_id", rsd).cast("double").alias("approx_users")
    )


def approx_monthly_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per month."""
    return events.groupBy(F.trunc(event_day(events), "month").alias("event_month")).agg(
        F.approx_count_distinct("distinct_id", rsd).cast("double").alias("approx_users")
    )

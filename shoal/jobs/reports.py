"""Report and data-quality jobs over the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.jobs.events import history
from shoal.operators import metrics, quality, reports
from shoal.schemas import SEED_PERIOD, SEED_STAMP

REFRESH_STAMP = "2022-09-28T00:00:00Z"


def _refreshed(spark, data_dir):
    return metrics.full_refresh(history(spark, data_dir), REFRESH_STAMP)


def top_activities(spark, data_dir, k=10) -> DataFrame:
    """The ``k`` most frequent events with their distinct users, ranked."""
    return reports.top_activities(history(spark, data_dir), k)


def top_activities_by_day(spark, data_dir, k=3) -> DataFrame:
    """For every day, the three events with the most rows."""
    return reports.top_activities_by_day(history(spark, data_dir), k)


def user_growth(spark, data_dir) -> DataFrame:
    """Daily and monthly active users with the change from the previous period."""
    dau, mau = _refreshed(spark, data_dir)
    return reports.user_growth(dau, mau)


def stickiness(spark, data_dir) -> DataFrame:
    """Average daily active users relative to monthly active users, per month."""
    dau, mau = _refreshed(spark, data_dir)
    return reports.stickiness(dau, mau)


def monthly_activity_summary(spark, data_dir) -> DataFrame:
    """Per month: active users, events, active days and the busiest day."""
    return reports.monthly_activity_summary(history(spark, data_dir))


def active_users_by_country(spark, data_dir) -> DataFrame:
    """Daily active users per stored country code."""
    return reports.active_users_by_country(history(spark, data_dir))


def new_users_daily(spark, data_dir) -> DataFrame:
    """Users first seen on each day, with the cumulative count."""
    return reports.new_users_daily(history(spark, data_dir))


def weekly_active_users(spark, data_dir) -> DataFrame:
    """Exact distinct users per Monday-start UTC week of the event table."""
    return reports.weekly_active_users(history(spark, data_dir))


def cohort_retention(spark, data_dir) -> DataFrame:
    """Users of each first-active month who are active again 0, 1, 2... months later."""
    return reports.cohort_retention(history(spark, data_dir))


def metric_invariant_check(spark, data_dir) -> DataFrame:
    """Per month: largest daily count <= monthly count <= sum of daily counts."""
    dau, mau = _refreshed(spark, data_dir)
    return reports.metric_invariant_check(dau, mau)


def approx_dau(spark, data_dir) -> DataFrame:
    """Estimated daily active users (HyperLogLog++, about 1% standard error)."""
    return reports.approx_daily_users(history(spark, data_dir))


def approx_mau(spark, data_dir) -> DataFrame:
    """Estimated monthly active users (HyperLogLog++, about 1% standard error)."""
    return reports.approx_monthly_users(history(spark, data_dir))


def check_not_null(spark, data_dir) -> DataFrame:
    """Nulls in the required columns of the event table and of dau and mau."""
    events = history(spark, data_dir)
    dau, mau = _refreshed(spark, data_dir)
    return (
        quality.check_not_null(events, "event_data", ["distinct_id", "event_time", "dl_updated_at"])
        .unionByName(quality.check_not_null(dau, "dau", ["event_date", "dl_updated_at"]))
        .unionByName(quality.check_not_null(mau, "mau", ["event_month", "dl_updated_at"]))
    )


def check_expression(spark, data_dir) -> DataFrame:
    """Active-user counts below one (the optional seed row included) per table."""
    dau, mau = _refreshed(spark, data_dir)
    seed_day = F.lit(SEED_PERIOD).cast("date")
    seed_stamp = F.lit(SEED_STAMP).cast("timestamp")
    one = history(spark, data_dir).sparkSession.range(1)
    dau_seed = one.select(seed_day.alias("event_date"), F.lit(0).cast("bigint").alias("cnt"), seed_stamp.alias("dl_updated_at"))
    mau_seed = one.select(seed_day.alias("event_month"), F.lit(0).cast("bigint").alias("cnt"), seed_stamp.alias("dl_updated_at"))
    return quality.check_expression(dau.unionByName(dau_seed), "dau", F.col("cnt") >= 1).unionByName(
        quality.check_expression(mau.unionByName(mau_seed), "mau", F.col("cnt") >= 1)
    )


def check_freshness(spark, data_dir, as_of="2022-09-28T12:00:00Z", max_age_hours=24.0) -> DataFrame:
    """Whether the event table's latest load is within ``max_age_hours`` of ``as_of``."""
    return quality.check_freshness(history(spark, data_dir), as_of, max_age_hours)


# Reference SQL (DuckDB dialect) for the reports, at their default parameters.
_DAU = """SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, COUNT(DISTINCT distinct_id) AS cnt
FROM event_history GROUP BY 1"""
_MAU = """SELECT CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS event_month,
COUNT(DISTINCT distinct_id) AS cnt FROM event_history GROUP BY 1"""

TOP_ACTIVITIES_SQL = """
SELECT event, n_events, n_users,
       CAST(row_number() OVER (ORDER BY n_events DESC, event COLLATE "C" ASC) AS INTEGER) AS rank
FROM (SELECT event, COUNT(*) AS n_events, COUNT(DISTINCT distinct_id) AS n_users
      FROM event_history WHERE event IS NOT NULL GROUP BY event)
QUALIFY rank <= 10
"""

TOP_ACTIVITIES_BY_DAY_SQL = """
SELECT event_date, CAST(rank AS INTEGER) AS rank, event, n_events, n_users FROM (
  SELECT event_date, event, n_events, n_users,
         row_number() OVER (PARTITION BY event_date ORDER BY n_events DESC, event COLLATE "C" ASC) AS rank
  FROM (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, event,
               COUNT(*) AS n_events, COUNT(DISTINCT distinct_id) AS n_users
        FROM event_history WHERE event IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

USER_GROWTH_SQL = f"""
WITH d AS ({_DAU}), m AS ({_MAU})
SELECT 'dau' AS metric, d.event_date AS period, d.cnt, p.cnt AS prev_cnt, d.cnt - p.cnt AS change
FROM d LEFT JOIN d p ON p.event_date = d.event_date - INTERVAL 1 DAY
UNION ALL
SELECT 'mau', m.event_month, m.cnt, p.cnt, m.cnt - p.cnt
FROM m LEFT JOIN m p ON p.event_month = CAST(m.event_month - INTERVAL 1 MONTH AS DATE)
"""

STICKINESS_SQL = f"""
WITH d AS ({_DAU}), m AS ({_MAU}),
a AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_month, avg(cnt) AS avg_dau FROM d GROUP BY 1)
SELECT m.event_month, m.cnt AS mau, a.avg_dau, a.avg_dau / m.cnt AS ratio
FROM m LEFT JOIN a USING (event_month)
"""

MONTHLY_ACTIVITY_SUMMARY_SQL = f"""
WITH d AS ({_DAU}),
t AS (SELECT CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS event_month,
             COUNT(DISTINCT distinct_id) AS mau, COUNT(*) AS n_events
      FROM event_history GROUP BY 1),
p AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_month,
             CAST(COUNT(*) AS INTEGER) AS active_days, max(cnt) AS peak_dau,
             arg_min(event_date, (-cnt, event_date)) AS peak_day
      FROM d GROUP BY 1)
SELECT t.event_month, t.mau, t.n_events, p.active_days, p.peak_dau, p.peak_day
FROM t JOIN p USING (event_month)
"""

ACTIVE_USERS_BY_COUNTRY_SQL = """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, geoip_country_code AS country_code,
       COUNT(DISTINCT distinct_id) AS cnt
FROM event_history GROUP BY 1, 2
"""

NEW_USERS_DAILY_SQL = """
WITH f AS (SELECT distinct_id, CAST(min(event_time) AT TIME ZONE 'UTC' AS DATE) AS event_date
           FROM event_history GROUP BY 1),
n AS (SELECT event_date, COUNT(*) AS new_users FROM f GROUP BY 1)
SELECT event_date, new_users,
       CAST(sum(new_users) OVER (ORDER BY event_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_users
FROM n
"""

METRIC_INVARIANT_CHECK_SQL = f"""
WITH d AS ({_DAU}), m AS ({_MAU}),
a AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_month, max(cnt) AS max_dau,
             CAST(sum(cnt) AS BIGINT) AS sum_dau FROM d GROUP BY 1)
SELECT coalesce(a.event_month, m.event_month) AS event_month,
       coalesce(a.max_dau, 0) AS max_dau, coalesce(a.sum_dau, 0) AS sum_dau, m.cnt AS mau,
       coalesce(coalesce(a.max_dau, 0) <= m.cnt AND m.cnt <= coalesce(a.sum_dau, 0), false) AS ok
FROM a FULL JOIN m ON a.event_month = m.event_month
"""

CHECK_NOT_NULL_SQL = f"""
WITH d AS ({_DAU}), m AS ({_MAU})
SELECT 'event_data' AS table_name, 'distinct_id' AS column_name, count(*) FILTER (WHERE distinct_id IS NULL) AS n_null FROM event_history
UNION ALL SELECT 'event_data', 'event_time', count(*) FILTER (WHERE event_time IS NULL) FROM event_history
UNION ALL SELECT 'event_data', 'dl_updated_at', count(*) FILTER (WHERE dl_updated_at IS NULL) FROM event_history
UNION ALL SELECT 'dau', 'event_date', count(*) FILTER (WHERE event_date IS NULL) FROM d
UNION ALL SELECT 'dau', 'dl_updated_at', 0 FROM (SELECT 1) t
UNION ALL SELECT 'mau', 'event_month', count(*) FILTER (WHERE event_month IS NULL) FROM m
UNION ALL SELECT 'mau', 'dl_updated_at', 0 FROM (SELECT 1) t
"""

CHECK_NOT_NULL_STATUS_SQL = f"""
SELECT table_name, column_name, n_null, CASE WHEN n_null = 0 THEN 'pass' ELSE 'warn' END AS status
FROM ({CHECK_NOT_NULL_SQL})
"""

CHECK_EXPRESSION_SQL = f"""
WITH d AS ({_DAU} UNION ALL SELECT DATE '2022-01-01', 0),
m AS ({_MAU} UNION ALL SELECT DATE '2022-01-01', 0)
SELECT 'dau' AS table_name, count(*) FILTER (WHERE NOT coalesce(cnt >= 1, false)) AS n_failing FROM d
UNION ALL
SELECT 'mau', count(*) FILTER (WHERE NOT coalesce(cnt >= 1, false)) FROM m
"""

CHECK_EXPRESSION_STATUS_SQL = f"""
SELECT table_name, n_failing, CASE WHEN n_failing = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({CHECK_EXPRESSION_SQL})
"""

CHECK_FRESHNESS_SQL = """
WITH l AS (SELECT max(dl_updated_at) AS latest FROM event_history)
SELECT latest,
       (epoch_us(TIMESTAMPTZ '2022-09-28 12:00:00+00') - epoch_us(latest)) / 3600000000.0 AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2022-09-28 12:00:00+00') - epoch_us(latest)) / 3600000000.0 <= 24
            THEN 'pass' ELSE 'error' END AS status
FROM l
"""

WEEKLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('week', CAST(event_time AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
       COUNT(DISTINCT distinct_id) AS cnt
FROM event_history
GROUP BY 1
"""

COHORT_RETENTION_SQL = """
WITH pairs AS (
  SELECT DISTINCT distinct_id,
         CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS active_month
  FROM event_history
),
tagged AS (
  SELECT active_month, min(active_month) OVER (PARTITION BY distinct_id) AS cohort_month FROM pairs
),
counts AS (
  SELECT cohort_month,
         CAST(date_diff('month', cohort_month, active_month) AS INTEGER) AS months_since,
         COUNT(*) AS n_users
  FROM tagged GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since, c.n_users, s.n_users AS cohort_size,
       c.n_users / s.n_users AS retention
FROM counts c JOIN counts s ON s.cohort_month = c.cohort_month AND s.months_since = 0
"""

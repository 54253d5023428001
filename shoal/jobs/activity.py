"""Reports on activity over time, from the archived events and the event table together."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoal.operators import activity
from shoal.sources.tables import read_table


FUNNEL_STEPS = ("tank_profile_viewed", "fish_added", "water_test_logged")


def all_events(spark, data_dir) -> DataFrame:
    """User, event and time of every archived and every current event."""
    columns = ["distinct_id", "event", "event_time"]
    archive = read_table(spark, data_dir, "event_archive").select(columns)
    return archive.union(read_table(spark, data_dir, "event_history").select(columns))


def activity_sessions(spark, data_dir) -> DataFrame:
    """Each user's events in sessions that end after 30 minutes without an event."""
    return activity.activity_sessions(all_events(spark, data_dir))


def rolling_active_users(spark, data_dir) -> DataFrame:
    """Exact distinct users of the 7 and the 30 days that end with each day."""
    return activity.rolling_active_users(all_events(spark, data_dir))


def user_growth_accounting(spark, data_dir) -> DataFrame:
    """New, retained, returned and lost users of every week and month."""
    return activity.user_growth_accounting(all_events(spark, data_dir))


def activation_funnel(spark, data_dir, steps=FUNNEL_STEPS) -> DataFrame:
    """Users who go on from looking at a tank to adding fish and logging water tests within a week."""
    return activity.activation_funnel(all_events(spark, data_dir), steps)


# Reference SQL (DuckDB dialect).
_EVENTS = """SELECT distinct_id, event_time, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day
FROM (SELECT distinct_id, event_time FROM event_archive UNION ALL SELECT distinct_id, event_time FROM event_history)"""

ACTIVITY_SESSIONS_SQL = f"""
WITH e AS ({_EVENTS}),
b AS (SELECT *, lag(event_time) OVER (PARTITION BY distinct_id ORDER BY event_time) AS before FROM e),
s AS (SELECT *, sum(CASE WHEN event_time - before < INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                OVER (PARTITION BY distinct_id ORDER BY event_time) AS session FROM b),
g AS (SELECT distinct_id, min(day) AS event_date, min(event_time) AS session_start, max(event_time) AS session_end,
             count(*) AS n_events FROM s GROUP BY distinct_id, session)
SELECT distinct_id, event_date,
       CAST(row_number() OVER (PARTITION BY distinct_id, event_date ORDER BY session_start) AS INTEGER) AS session_no,
       session_start, session_end, n_events,
       (epoch_us(session_end) - epoch_us(session_start)) / 1000000.0 AS duration_seconds
FROM g
"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH e AS ({_EVENTS}),
u AS (SELECT DISTINCT distinct_id, day FROM e),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS event_date FROM u)
SELECT event_date,
       count(DISTINCT CASE WHEN day > event_date - 7 THEN distinct_id END) AS active_7d,
       count(DISTINCT distinct_id) AS active_30d
FROM d LEFT JOIN u ON day <= event_date AND day > event_date - 30
GROUP BY event_date
"""

USER_GROWTH_ACCOUNTING_SQL = f"""
WITH e AS ({_EVENTS}),
u AS (SELECT DISTINCT grain, distinct_id, CAST(date_trunc(grain, day) AS DATE) AS p
      FROM e, (VALUES ('week'), ('month')) g(grain)),
c AS (SELECT 'week' AS grain, CAST(unnest(generate_series(min(p), max(p), INTERVAL 7 DAY)) AS DATE) AS p
      FROM u WHERE grain = 'week'
      UNION ALL
      SELECT 'month', CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 MONTH)) AS DATE)
      FROM u WHERE grain = 'month'),
k AS (SELECT grain, p, lag(p) OVER (PARTITION BY grain ORDER BY p) AS before FROM c),
f AS (SELECT grain, distinct_id, min(p) AS first FROM u GROUP BY ALL),
a AS (SELECT k.grain, k.p, f.first,
             EXISTS (FROM u WHERE u.grain = k.grain AND u.distinct_id = f.distinct_id AND u.p = k.p) AS here,
             EXISTS (FROM u WHERE u.grain = k.grain AND u.distinct_id = f.distinct_id AND u.p = k.before) AS earlier
      FROM k JOIN f ON f.grain = k.grain)
SELECT grain, p AS period_start,
       count(*) FILTER (WHERE here) AS active_users,
       count(*) FILTER (WHERE here AND first = p) AS new_users,
       count(*) FILTER (WHERE here AND earlier) AS retained_users,
       count(*) FILTER (WHERE here AND first < p AND NOT earlier) AS returned_users,
       count(*) FILTER (WHERE earlier AND NOT here) AS lost_users
FROM a GROUP BY grain, p
"""

ACTIVATION_FUNNEL_SQL = """
WITH e AS (SELECT distinct_id, event, event_time FROM event_archive UNION SELECT distinct_id, event, event_time FROM event_history),
a AS (SELECT distinct_id, event_time AS at, event_time AS start FROM e WHERE event = 'tank_profile_viewed'),
b AS (SELECT e.distinct_id, event_time AS at, max(start) AS start FROM e JOIN a ON a.distinct_id = e.distinct_id AND a.at < event_time
      WHERE event = 'fish_added' GROUP BY ALL HAVING event_time - max(start) <= INTERVAL 168 HOUR),
c AS (SELECT e.distinct_id, event_time AS at, max(start) AS start FROM e JOIN b ON b.distinct_id = e.distinct_id AND b.at < event_time
      WHERE event = 'water_test_logged' GROUP BY ALL HAVING event_time - max(start) <= INTERVAL 168 HOUR),
n AS (SELECT 1 AS step, 'tank_profile_viewed' AS event, count(DISTINCT distinct_id) AS n_users FROM a
      UNION ALL SELECT 2, 'fish_added', count(DISTINCT distinct_id) FROM b
      UNION ALL SELECT 3, 'water_test_logged', count(DISTINCT distinct_id) FROM c)
SELECT step, event, n_users, n_users / nullif((SELECT n_users FROM n WHERE step = 1), 0) AS share_of_first FROM n
"""

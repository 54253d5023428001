"""Each job with reference SQL returns the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from shoal.jobs import activity, events, files, metrics, reports
from tests.frames import assert_same, duck, duck_rows, spark_rows

CASES = [
    ("dau", metrics.dau, metrics.DAU_SQL),
    ("mau", metrics.mau, metrics.MAU_SQL),
    ("high_water_mark", metrics.high_water_mark, metrics.HIGH_WATER_MARK_SQL),
    ("full_refresh", metrics.full_refresh, metrics.FULL_REFRESH_SQL),
    ("high_water_filter", metrics.high_water_filter, metrics.HIGH_WATER_FILTER_SQL),
    ("rows_loaded_on_run_date", events.rows_loaded_on_run_date, events.ROWS_LOADED_ON_RUN_DATE_SQL),
    ("touched_days", events.touched_days, events.TOUCHED_DAYS_SQL),
    ("touched_months", events.touched_months, events.TOUCHED_MONTHS_SQL),
    ("events_of_touched_days", events.events_of_touched_days, events.EVENTS_OF_TOUCHED_DAYS_SQL),
    ("events_of_touched_months", events.events_of_touched_months, events.EVENTS_OF_TOUCHED_MONTHS_SQL),
    ("event_table_layout", events.event_table_layout, events.EVENT_TABLE_LAYOUT_SQL),
    ("event_table_scan", events.event_table_scan, events.EVENT_TABLE_SCAN_SQL),
    ("top_activities", reports.top_activities, reports.TOP_ACTIVITIES_SQL),
    ("top_activities_by_day", reports.top_activities_by_day, reports.TOP_ACTIVITIES_BY_DAY_SQL),
    ("user_growth", reports.user_growth, reports.USER_GROWTH_SQL),
    ("stickiness", reports.stickiness, reports.STICKINESS_SQL),
    ("monthly_activity_summary", reports.monthly_activity_summary, reports.MONTHLY_ACTIVITY_SUMMARY_SQL),
    ("active_users_by_country", reports.active_users_by_country, reports.ACTIVE_USERS_BY_COUNTRY_SQL),
    ("new_users_daily", reports.new_users_daily, reports.NEW_USERS_DAILY_SQL),
    ("weekly_active_users", reports.weekly_active_users, reports.WEEKLY_ACTIVE_USERS_SQL),
    ("cohort_retention", reports.cohort_retention, reports.COHORT_RETENTION_SQL),
    ("activity_sessions", activity.activity_sessions, activity.ACTIVITY_SESSIONS_SQL),
    ("rolling_active_users", activity.rolling_active_users, activity.ROLLING_ACTIVE_USERS_SQL),
    ("user_growth_accounting", activity.user_growth_accounting, activity.USER_GROWTH_ACCOUNTING_SQL),
    ("activation_funnel", activity.activation_funnel, activity.ACTIVATION_FUNNEL_SQL),
    ("metric_invariant_check", reports.metric_invariant_check, reports.METRIC_INVARIANT_CHECK_SQL),
    ("check_not_null", reports.check_not_null, reports.CHECK_NOT_NULL_STATUS_SQL),
    ("check_expression", reports.check_expression, reports.CHECK_EXPRESSION_STATUS_SQL),
    ("check_freshness", reports.check_freshness, reports.CHECK_FRESHNESS_SQL),
    ("pull_window_scan", files.pull_window_scan, files.PULL_WINDOW_SCAN_SQL),
    ("pull_gaps", files.pull_gaps, files.PULL_GAPS_SQL),
    ("late_landed_files", files.late_landed_files, files.LATE_LANDED_FILES_SQL),
    ("csv_header_drift", files.csv_header_drift, files.CSV_HEADER_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    from tests.conftest import data_root

    data_dir = str(data_root() / folder)
    df = job(spark, data_dir)
    expected = duck_rows(duck(data_dir), sql)
    assert_same(spark_rows(df), expected, name)

"""Sessions, trailing windows and growth accounting on a few hand-made events."""

from __future__ import annotations

from datetime import date, datetime, timezone

from shoal.operators.activity import activation_funnel, activity_sessions, rolling_active_users, user_growth_accounting

SCHEMA = "distinct_id long, event string, event_time timestamp"


def _events(spark, *rows):
    return spark.createDataFrame([(user, None, datetime.fromisoformat(at).replace(tzinfo=timezone.utc)) for user, at in rows], SCHEMA)


def test_sessions_cross_midnight_and_end_after_exactly_the_gap(spark):
    events = _events(
        spark,
        (1, "2022-12-31 23:50:00"), (1, "2023-01-01 00:19:59.5"), (1, "2023-01-01 00:49:59.5"), (1, "2023-01-01 00:49:59.5"),
        (2, "2023-01-01 00:20:00"),
    )
    found = {(r.distinct_id, r.event_date, r.session_no): (r.n_events, r.duration_seconds) for r in activity_sessions(events).collect()}
    assert found == {
        (1, date(2022, 12, 31), 1): (2, 1799.5),
        (1, date(2023, 1, 1), 1): (2, 0.0),
        (2, date(2023, 1, 1), 1): (1, 0.0),
    }


def test_trailing_windows_run_over_days_without_events(spark):
    events = _events(spark, (1, "2022-12-30 10:00:00"), (1, "2023-01-02 10:00:00"), (2, "2022-12-30 11:00:00"), (3, "2023-02-05 00:00:00"))
    found = {r.event_date: (r.active_7d, r.active_30d) for r in rolling_active_users(events).collect()}
    assert len(found) == 38
    assert found[date(2023, 1, 5)] == (2, 2)
    assert found[date(2023, 1, 6)] == (1, 2)
    assert found[date(2023, 1, 29)] == (0, 1)
    assert found[date(2023, 2, 1)] == (0, 0)
    assert found[date(2023, 2, 5)] == (1, 1)


def test_growth_accounts_for_every_active_and_lost_user(spark):
    events = _events(spark, (1, "2022-11-10 10:00:00"), (1, "2023-01-02 10:00:00"), (2, "2022-11-30 11:00:00"), (2, "2022-12-01 00:00:00"))
    found = {r.period_start: tuple(r)[2:] for r in user_growth_accounting(events).where("grain = 'month'").collect()}
    assert found == {
        date(2022, 11, 1): (2, 2, 0, 0, 0),
        date(2022, 12, 1): (1, 0, 1, 0, 1),
        date(2023, 1, 1): (1, 0, 0, 1, 1),
    }


def test_no_events_give_no_rows(spark):
    for report in (activity_sessions, rolling_active_users, user_growth_accounting):
        assert report(_events(spark)).count() == 0, report.__name__


def test_funnel_steps_follow_each_other_within_the_limit(spark):
    rows = [
        (1, "a", "2022-12-01 00:00:00"), (1, "a", "2022-12-09 00:00:00"), (1, "b", "2022-12-10 00:00:00"), (1, "c", "2022-12-16 00:00:00"),
        (2, "a", "2022-12-01 00:00:00"), (2, "b", "2022-12-01 00:00:00"), (2, "c", "2022-12-02 00:00:00"),
        (3, "a", "2022-12-01 00:00:00"), (3, "b", "2022-12-07 00:00:00"), (3, "c", "2022-12-08 00:00:00.000001"),
        (4, "b", "2022-12-01 00:00:00"), (None, "a", None), (5, None, "2022-12-01 00:00:00"),
    ]
    events = spark.createDataFrame([(user, name, at and datetime.fromisoformat(at).replace(tzinfo=timezone.utc)) for user, name, at in rows], SCHEMA)
    found = [tuple(row) for row in activation_funnel(events.where("distinct_id IS NOT NULL"), ["a", "b", "c"]).collect()]
    assert found == [(1, "a", 3, 1.0), (2, "b", 2, 2 / 3), (3, "c", 1, 1 / 3)]
    assert [tuple(row) for row in activation_funnel(events, ["x", "a"]).collect()] == [(1, "x", 0, None), (2, "a", 0, None)]

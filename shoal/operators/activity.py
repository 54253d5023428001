"""How users' activity runs on over time: sessions, trailing windows and growth accounting.

Each operator first reduces every user to rows bounded by the calendar (half hours or days with events),
combined before the shuffle, so a user with a third of all events costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.operators.metrics import event_day

SESSION_GAP_SECONDS = 1800


def activity_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's events in sessions that end after ``gap_seconds`` without an event.

    ``distinct_id, event_date, session_no, session_start, session_end, n_events, duration_seconds``.  A
    session belongs to the UTC date of its first event, midnight does not end it, and an event exactly
    ``gap_seconds`` after the last one starts a new session.

    Events in one aligned slot of ``gap_seconds`` always share a session, so each user's slots are counted
    first and only slots, not events, are put in order.
    """
    gap = gap_seconds * 1_000_000
    slot = F.floor(F.unix_micros("event_time") / F.lit(gap))
    slots = events.groupBy("distinct_id", slot.alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("n")
    )
    in_order = Window.partitionBy("distinct_id").orderBy("slot")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = slots.withColumn("begins", F.when(idle < gap, 0).otherwise(1))
    numbered = begins.withColumn("session", F.sum("begins").over(in_order))
    sessions = numbered.groupBy("distinct_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n_events")
    )
    dated = sessions.withColumn("event_date", F.to_date("session_start"))
    of_day = Window.partitionBy("distinct_id", "event_date").orderBy("session_start")
    return dated.select(
        "distinct_id",
        "event_date",
        F.row_number().over(of_day).alias("session_no"),
        "session_start",
        "session_end",
        "n_events",
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000).alias("duration_seconds"),
    )


def _days_of_users(events: DataFrame) -> DataFrame:
    """Each user's sorted days with events."""
    per_user = events.where("distinct_id IS NOT NULL").groupBy("distinct_id")
    return per_user.agg(F.sort_array(F.collect_set(event_day(events))).alias("days"))


def rolling_active_users(events: DataFrame, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Exact distinct users of the trailing ``windows`` of days, for every day from the first event to the last.

    ``event_date`` and one ``active_<n>d`` per window.  A day with events makes its user active from that
    day until ``n`` days later or the user's next such day, whichever comes first, so users are counted by
    adding up who starts and who stops on each day.
    """
    names = [f"active_{n}d" for n in windows]

    def change(day: Column, step: int, of: str | None = None) -> Column:
        return F.struct(day.alias("event_date"), *(F.lit(step if of in (None, name) else 0).alias(name) for name in names))

    def changes(day: Column, place: Column) -> Column:
        following = F.get("days", place + 1)
        stops = [change(F.least(F.date_add(day, n), following), -1, name) for n, name in zip(windows, names)]
        return F.array(change(day, 1), *stops)

    users = _days_of_users(events)
    per_day = users.select(F.inline(F.flatten(F.transform("days", changes)))).groupBy("event_date").agg(*(F.sum(name).alias(name) for name in names))
    day = event_day(events)
    calendar = events.agg(F.min(day).alias("low"), F.max(day).alias("high")).where("low IS NOT NULL")
    dates = calendar.select(F.explode(F.sequence("low", "high")).alias("event_date"))
    # One row per calendar day is left here, so a single ordered partition is small.
    so_far = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dates.join(per_day, "event_date", "left").select(
        "event_date", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in names)
    )


def _week(day: Column) -> Column:
    return F.to_date(F.date_trunc("week", day))


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


GRAINS: dict[str, tuple[Callable[[Column], Column], Callable[[Column], Column], str]] = {
    "week": (_week, lambda start: F.date_add(start, 7), "INTERVAL 7 DAYS"),
    "month": (_month, lambda start: F.add_months(start, 1), "INTERVAL 1 MONTH"),
}

GROWTH_COUNTS = ["active_users", "new_users", "retained_users", "returned_users", "lost_users"]


def user_growth_accounting(events: DataFrame) -> DataFrame:
    """Active users of each Monday-start week and each month, split by where they came from, and those lost.

    ``grain, period_start, active_users, new_users, retained_users, returned_users, lost_users`` for every
    period from the first with activity to the last.  Active users are new (never active before), retained
    (also active in the period just before) or returned; lost users were active just before and are not now.
    """
    users = _days_of_users(events)
    day = event_day(events)
    span = events.agg(F.min(day).alias("low"), F.max(day).alias("high")).where("low IS NOT NULL")
    counts, calendars = [], []
    for grain, (start_of, following, step) in GRAINS.items():
        periods = users.select(F.array_distinct(F.transform("days", start_of)).alias("periods"))

        def moves(start: Column, place: Column) -> Column:
            before = F.get("periods", place - 1)
            new = place == 0
            retained = ~new & (following(before) == start)
            lost = ~F.coalesce(F.get("periods", place + 1) == following(start), F.lit(False))
            here = [F.lit(True), new, F.coalesce(retained, F.lit(False)), ~new & ~F.coalesce(retained, F.lit(False)), F.lit(False)]
            after = [F.lit(False)] * 4 + [lost]
            rows = ((start, here), (following(start), after))
            return F.array(*(F.struct(at.alias("period_start"), *(flag.cast("int").alias(name) for flag, name in zip(flags, GROWTH_COUNTS))) for at, flags in rows))

        moved = periods.select(F.inline(F.flatten(F.transform("periods", moves))))
        counts.append(moved.groupBy(F.lit(grain).alias("grain"), "period_start").agg(*(F.sum(name).alias(name) for name in GROWTH_COUNTS)))
        starts = F.sequence(start_of(F.col("low")), start_of(F.col("high")), F.expr(step))
        calendars.append(span.select(F.lit(grain).alias("grain"), F.explode(starts).alias("period_start")))
    joined = calendars[0].union(calendars[1]).join(counts[0].union(counts[1]), ["grain", "period_start"], "left")
    return joined.select("grain", "period_start", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in GROWTH_COUNTS))


def activation_funnel(events: DataFrame, steps: Sequence[str], days: int = 7) -> DataFrame:
    """How many users go through ``steps`` (event names) in order within ``days`` days, and how far the rest get.

    ``step, event, n_users, share_of_first``, one row per step, with 0 for a step nobody reaches.  Each event
    must be later than the one before; others in between don't matter, and any event of the first step may be
    the start.

    For every event the latest start that leads to it is carried from step to step.  Users are looked at in
    stretches of ``days`` days, each together with the one before it, so a very active user spreads over
    several tasks.
    """
    span = days * 86_400_000_000
    at = F.unix_micros("event_time")
    named = events.where(F.col("event").isin(list(steps))).select("distinct_id", "event", at.alias("at")).distinct()
    own = F.floor(F.col("at") / F.lit(span))
    seen = named.select("*", F.explode(F.array(own, own + 1)).alias("stretch"))
    earlier = Window.partitionBy("distinct_id", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    starts = [f"start_{n}" for n in range(1, len(steps) + 1)]
    for n, (step, start) in enumerate(zip(steps, starts)):
        since = F.col("at") if n == 0 else F.max(starts[n - 1]).over(earlier)
        seen = seen.withColumn(start, F.when((F.col("event") == step) & (F.col("at") - since <= span), since))
    reached = seen.groupBy("distinct_id").agg(*(F.max(F.col(start).isNotNull()).alias(start) for start in starts))
    counts = reached.agg(*(F.count_if(start).alias(start) for start in starts))
    rows = F.array(*(F.struct(F.lit(n).alias("step"), F.lit(step).alias("event"), F.col(start).alias("n_users")) for n, (step, start) in enumerate(zip(steps, starts), 1)))
    return counts.select("start_1", F.inline(rows)).select("step", "event", "n_users", F.try_divide("n_users", "start_1").alias("share_of_first"))

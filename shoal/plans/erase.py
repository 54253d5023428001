"""Deleting users: their events go, and the active-user counts of the periods they were active in follow."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from shoal.functions.times import ts_literal
from shoal.operators.metrics import daily_active_users, monthly_active_users
from shoal.sources.store import EventStore


def erase_users(store: EventStore, user_ids: Sequence[int], runtime) -> list[date]:
    """Delete every event of the listed users and return the days that lost rows.

    Only those days' event partitions are rewritten.  Their days and months are recounted over the
    remaining users and stamped ``runtime``; a period without users loses its metric row, and all others
    keep count and stamp.  Ids are compared as stored.

    The days come from ``user_days``, which is changed last, so a job that failed half-way can be run again.
    """
    listed = F.col("distinct_id").isin(list(user_ids))
    stays = ~F.coalesce(listed, F.lit(False))
    days = sorted(row["event_date"] for row in store.user_days().where(listed).select("event_date").distinct().collect())
    if not days:
        return []
    months = sorted({day.replace(day=1) for day in days})
    of_days = F.col("event_date").isin(days)
    stamp = F.date_trunc("second", ts_literal(runtime))

    store.replace_event_days(store.events().where(of_days & stays), days)

    users = store.user_days().where(F.col("event_month").isin(months) & stays)
    daily = daily_active_users(users.where(of_days)).withColumn("dl_updated_at", stamp)
    same_months = store.dau().where(F.trunc("event_date", "month").isin(months) & ~of_days)
    store.replace_dau_months(same_months.unionByName(daily), months)
    monthly = monthly_active_users(users).withColumn("dl_updated_at", stamp)
    store.write_mau(store.mau().where(~F.col("event_month").isin(months)).unionByName(monthly))

    store.replace_user_months(users, months)
    return days

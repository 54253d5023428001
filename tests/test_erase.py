"""Deleting users from stored tables: rows, emptied periods and untouched partitions."""

from __future__ import annotations


from shoal.jobs import metrics
from shoal.plans.erase import erase_users
from shoal.plans.schedule import start_store
from shoal.sources.store import EventStore
from shoal.sources.tables import read_table
from tests.conftest import data_root
from tests.frames import assert_same, duck, duck_rows, spark_rows


def test_counts_match_reference_sql(spark):
    data_dir = str(data_root() / "odd")
    assert_same(spark_rows(metrics.erase_users(spark, data_dir)), duck_rows(duck(data_dir), metrics.ERASE_USERS_SQL), "erased")


def test_only_days_of_the_users_change_and_emptied_periods_go(spark, tmp_path):
    history = read_table(spark, str(data_root() / "sf0.001"), "event_history")
    user = history.agg({"distinct_id": "min"}).first()[0]
    lonely = history.where(history.distinct_id == user).limit(1).selectExpr(
        *(c if c not in ("event_time", "distinct_id") else {"event_time": "TIMESTAMP '2019-05-05 12:00:00Z' AS event_time", "distinct_id": "-5L AS distinct_id"}[c] for c in history.columns)
    )
    store = start_store(EventStore(spark, str(tmp_path)), history.union(lonely), "2022-09-28T00:00:00Z")
    before = {(r.event_date, r.file, r.modified_at) for r in store.partition_files().collect()}
    days = erase_users(store, [-5], "2022-09-29T00:00:00Z")
    assert [str(day) for day in days] == ["2019-05-05"]
    after = {(r.event_date, r.file, r.modified_at) for r in store.partition_files().collect()}
    assert after == {row for row in before if row[0] not in days}
    assert store.events().count() == history.count()
    for table, column in ((store.dau(), "event_date"), (store.mau(), "event_month"), (store.user_days(), "event_date")):
        assert table.where(f"{column} < '2020-01-01'").count() == 0
    assert erase_users(store, [-5], "2022-09-30T00:00:00Z") == []

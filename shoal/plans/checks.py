"""Checks of the stored tables after a daily run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.operators.quality import check_expression, check_freshness, check_not_null
from shoal.plans.daily import RefreshReport
from shoal.sources.store import EventStore

REQUIRED = {
    "event_data": ["distinct_id", "event_time", "dl_updated_at"],
    "dau": ["event_date", "dl_updated_at"],
    "mau": ["event_month", "dl_updated_at"],
}


def check_store(store: EventStore, refresh: RefreshReport, as_of, max_age_hours: float = 24.0) -> DataFrame:
    """Check the tables as they are stored, one row per check.

    Columns: ``table_name, column_name, check_name, n_failing, status, skipped``.

    - ``not_null`` counts nulls in a required column: 'pass' or 'warn'.
    - ``at_least_one`` counts metric rows whose count is below one or NULL: 'pass' or 'fail'.
    - ``fresh`` fails, as 'error', when the latest event load is more than ``max_age_hours``
      before ``as_of`` or there is none.

    ``skipped`` marks the rows of a metric table that the run left as it was because of its stamp.
    """
    tables = {"event_data": store.events(), "dau": store.dau(), "mau": store.mau()}
    parts = [
        check_not_null(tables[name], name, columns).select(
            "table_name", "column_name", F.lit("not_null").alias("check_name"), F.col("n_null").alias("n_failing"), "status"
        )
        for name, columns in REQUIRED.items()
    ]
    parts += [
        check_expression(tables[name], name, F.col("cnt") >= 1).select(
            "table_name", F.lit("cnt").alias("column_name"), F.lit("at_least_one").alias("check_name"), "n_failing", "status"
        )
        for name in ("dau", "mau")
    ]
    parts.append(
        check_freshness(store.load_log(), as_of, max_age_hours).select(
            F.lit("event_data").alias("table_name"),
            F.lit("dl_updated_at").alias("column_name"),
            F.lit("fresh").alias("check_name"),
            F.when(F.col("status") == "pass", 0).otherwise(1).cast("bigint").alias("n_failing"),
            "status",
        )
    )
    skipped = {"dau": refresh.skipped_dau, "mau": refresh.skipped_mau}
    mine = F.col("table_name").isin([name for name, left in skipped.items() if left]) if any(skipped.values()) else F.lit(False)
    return reduce(DataFrame.union, parts).withColumn("skipped", mine)

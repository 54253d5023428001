"""Data-quality checks.  A check reports; it never stops a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.times import ts_literal


def check_not_null(table: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column: ``table_name, column_name, n_null, status`` ('pass' or 'warn')."""
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in columns]))
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("n_null").cast("bigint").alias("n_null"),
        F.when(F.col("n_null") == 0, F.lit("pass")).otherwise(F.lit("warn")).alias("status"),
    )


def check_expression(table: DataFrame, table_name: str, predicate: Column) -> DataFrame:
    """``table_name, n_failing, status``: rows where the predicate is false or NULL."""
    failing = table.agg(F.count_if(~F.coalesce(predicate, F.lit(False))).cast("bigint").alias("n_failing"))
    return failing.select(
        F.lit(table_name).alias("table_name"),
        "n_failing",
        F.when(F.col("n_failing") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def check_freshness(table: DataFrame, as_of, max_age_hours: float = 24.0) -> DataFrame:
    """``latest, age_hours, status``: 'pass' when the latest stamp is at most
    ``max_age_hours`` before ``as_of``, else 'error' (also for an empty table)."""
    latest = table.agg(F.max("dl_updated_at").alias("latest"))
    age = (F.unix_micros(ts_literal(as_of)) - F.unix_micros(F.col("latest"))) / F.lit(3_600_000_000.0)
    return latest.select(
        "latest",
        age.alias("age_hours"),
        F.when(age <= F.lit(max_age_hours), F.lit("pass")).otherwise(F.lit("error")).alias("status"),
    )

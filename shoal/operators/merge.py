"""Keyed dedup and the upsert of source rows into the event table.

An event is keyed by ``(distinct_id, event_time)``.  Within one load the
survivor of a key is fixed by a total order, so reruns agree; across loads a
later load's row replaces the stored row whole.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoal.schemas import KEY_COLUMNS, OTHER_FIELDS, STORED_COLUMNS, TABLE_COLUMNS

ACTION_UPDATE = "update"
ACTION_INSERT = "insert"


def survivor_order(columns: list[str]) -> list:
    """Greatest ``file``, then greatest ``uuid``, then the other columns in table
    order, each descending with NULL lowest.  Strings compare by code point."""
    rest = [c for c in columns if c not in KEY_COLUMNS and c not in ("file", "uuid")]
    return [F.col(c).desc_nulls_last() for c in ["file", "uuid", *rest]]


def dedup_events(rows: DataFrame) -> DataFrame:
    """One row per ``(distinct_id, event_time)``: the first in :func:`survivor_order`.

    Planned as a rank-1 window, which Spark turns into a partial top-1 before
    the shuffle, so repeated deliveries are thinned where they are read.  The
    key includes the event time, so a very active user still spreads over many
    partitions.  With ``other_fields``, see :func:`survivor_fields`.
    """
    cols = [c for c in STORED_COLUMNS if c in rows.columns]
    window = Window.partitionBy(*KEY_COLUMNS).orderBy(*survivor_order(cols))
    survivors = rows.select(*cols).withColumn("_rank", F.row_number().over(window)).where("_rank = 1").drop("_rank")
    return survivors.join(survivor_fields(rows, window), KEY_COLUMNS, "left") if OTHER_FIELDS in rows.columns else survivors


def survivor_fields(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """``(distinct_id, event_time, other_fields)`` of the keys whose surviving record has other fields.

    Records that tie in every column survive together: each field takes its greatest value among them.
    Values are compared name by name before they are gathered, so a map never holds more than the names.
    """
    first = rows.withColumn("_rank", F.rank().over(window)).where("_rank = 1")
    fields = first.select(*KEY_COLUMNS, F.explode(OTHER_FIELDS).alias("name", "value"))
    greatest = fields.groupBy(*KEY_COLUMNS, "name").agg(F.max("value").alias("value"))
    return greatest.groupBy(*KEY_COLUMNS).agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias(OTHER_FIELDS))


def merge_match(source: DataFrame, target: DataFrame) -> DataFrame:
    """``(distinct_id, event_time, action)``: 'update' when the target holds the
    key, else 'insert'.  Only the two key columns take part in the match, and only target
    rows of the source's event dates are read."""
    keys = source.select(*KEY_COLUMNS)
    found = on_days(target, touched_days(source)).select(*KEY_COLUMNS).distinct().withColumn("_hit", F.lit(True))
    return keys.join(found, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS,
        F.when(F.col("_hit"), F.lit(ACTION_UPDATE)).otherwise(F.lit(ACTION_INSERT)).alias("action"),
    )


def touched_days(source: DataFrame) -> list[date]:
    """The event dates of the source: at most one per calendar day, however many rows it has."""
    days = source.where(F.col("event_time").isNotNull()).select(F.to_date("event_time").alias("day")).distinct()
    return sorted(row["day"] for row in days.collect())


def on_days(events: DataFrame, days: list[date]) -> DataFrame:
    """The events of these dates.  The dates are literals, so Spark lists only their partitions."""
    dated = events if "event_date" in events.columns else events.withColumn("event_date", F.to_date("event_time"))
    return dated.where(F.col("event_date").isin(days) if days else F.lit(False))


def table_columns(rows: DataFrame, *more: str) -> DataFrame:
    """The event table's columns in table order; ``other_fields`` only if the rows have it."""
    return rows.select(*(c for c in TABLE_COLUMNS if c != OTHER_FIELDS or c in rows.columns), *more)


def merged_partitions(source: DataFrame, target: DataFrame, days: list[date] | None = None, parts: int = 1) -> DataFrame:
    """New content of every event-date partition holding a source key.

    Target rows of those partitions whose key is not in the source are kept;
    every source row replaces or adds its key, NULLs included.  Other
    partitions are not read: the source's dates, taken first unless ``days``
    has them, name the target's partitions.

    Whole rows are shuffled once, by day and one of ``parts`` parts of its keys: old and new rows of a key meet
    there, and each day is ready to be written by as many tasks.
    """
    src = table_columns(source).withColumn("event_date", F.to_date("event_time")).withColumn("_new", F.lit(True))
    in_days = table_columns(on_days(target, touched_days(source) if days is None else days), "event_date").withColumn("_new", F.lit(False))
    part = F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(parts))
    placed = in_days.unionByName(src, allowMissingColumns=True).withColumn("_part", part).repartition("event_date", "_part")
    loaded = F.max("_new").over(Window.partitionBy("event_date", "_part", *KEY_COLUMNS))
    has_key = F.col("distinct_id").isNotNull() & F.col("event_time").isNotNull()
    return placed.withColumn("_replaced", ~F.col("_new") & has_key & loaded).where(~F.col("_replaced")).drop("_new", "_part", "_replaced")

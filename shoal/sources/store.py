"""The stored tables: the event table and the two metric tables.

Layout under one root folder:

- ``events/``: the 17 event columns, ``other_fields`` and ``event_date``, partitioned by
  ``event_date`` (UTC date of ``event_time``), rows within a partition ordered
  by ``dl_updated_at`` so Parquet statistics can skip row groups by load stamp.
- ``dau/``: ``event_date, cnt, dl_updated_at``, partitioned by ``event_month``.
- ``mau/``: ``event_month, cnt, dl_updated_at``, unpartitioned (one row a month).
- ``user_days/``: ``distinct_id, event_date``, partitioned by ``event_month``:
  each user once per day with events.  It is derived from the event table and
  rewritten whenever event partitions are, so recounting a day or a month reads
  at most one row per user and day instead of every event.
- ``load_log/``: for every load, the event dates it wrote to with the rows it
  added and replaced there, partitioned by the date of the load's stamp.  It
  names the partitions to look at when periods are recounted.
- ``user_sets/``: the users of each day as bitmaps, partitioned by
  ``event_month``.  Kept only once :meth:`EventStore.build_user_sets` has made it.
- ``count_log/``: every recount of a day or month with the stored count before
  and after it.

Plain Parquet has no MERGE, so a change is written as whole partitions: the new
content of every touched partition is first written to a staging folder
(which also cuts the lineage), then swapped in with a dynamic partition
overwrite that leaves every other partition's files untouched.  A failed swap
can be repeated from the staged copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.functions.times import utc
from shoal.operators.merge import on_days
from shoal.operators.usersets import USER_SETS_SCHEMA, daily_sets
from shoal.schemas import (
    COUNT_LOG_SCHEMA,
    DAU_SCHEMA,
    EVENT_SCHEMA,
    EVENT_TABLE_SCHEMA,
    LOAD_LOG_SCHEMA,
    MAU_SCHEMA,
    OTHER_FIELDS,
    TABLE_COLUMNS,
)
from shoal.session import configure

DAU_TABLE_SCHEMA = T.StructType([*DAU_SCHEMA.fields, T.StructField("event_month", T.DateType(), True)])
USER_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("distinct_id", T.LongType(), True),
        T.StructField("event_date", T.DateType(), True),
        T.StructField("event_month", T.DateType(), True),
    ]
)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this module wrote itself (a staging copy)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def materialize(df: DataFrame, path: str, partition_by: str | None = None, gathered: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` and read it back with the same schema.

    This cuts the lineage at a shared-storage copy (a lost executor never
    forces the upstream work to be redone) and works for empty results too.
    A partitioned copy is first rebalanced on the partition column, so each
    partition is written by few tasks (adaptive execution splits a large one)
    instead of every task writing a small file into every partition.  Rows that
    are ``gathered`` by it already are written where they are.
    """
    writer = (df.hint("rebalance", partition_by) if partition_by and not gathered else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    schema = df.schema
    if partition_by:
        moved = [f for f in schema.fields if f.name != partition_by] + [schema[partition_by]]
        schema = T.StructType(moved)
    return df.sparkSession.read.schema(schema).option("basePath", path).parquet(path)


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``event_time``, when it is missing."""
    if "event_date" in events.columns:
        return events
    return events.withColumn("event_date", F.to_date("event_time"))


def event_layout(rows: DataFrame, gathered: bool = False) -> DataFrame:
    """Rows ready to write: ``event_date`` added, rebalanced and sorted.

    The rebalance hint shuffles by ``event_date`` and lets adaptive execution
    split a day holding a large share of the rows over several tasks and merge
    small days, so output files stay near the advisory size with one shuffle
    and no sampling pass.  The sort clusters each file by load stamp.  Rows
    that are ``gathered`` by day already are sorted where they are.
    """
    if OTHER_FIELDS not in rows.columns:
        rows = rows.withColumn(OTHER_FIELDS, F.lit(None).cast(EVENT_TABLE_SCHEMA[OTHER_FIELDS].dataType))
    dated = with_event_date(rows).select(*TABLE_COLUMNS, "event_date")
    return (dated if gathered else dated.hint("rebalance", "event_date")).sortWithinPartitions("event_date", "dl_updated_at")


class EventStore:
    """The event table and the daily and monthly active-user tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.events_path = f"{self.root}/events"
        self.dau_path = f"{self.root}/dau"
        self.mau_path = f"{self.root}/mau"
        self.user_days_path = f"{self.root}/user_days"
        self.user_sets_path = f"{self.root}/user_sets"
        self.load_log_path = f"{self.root}/load_log"
        self.count_log_path = f"{self.root}/count_log"

    # -- creation -----------------------------------------------------------

    def init_tables(self) -> "EventStore":
        """Create any missing table empty; existing tables and rows are kept."""
        empties = [
            (self.events_path, EVENT_TABLE_SCHEMA, "event_date"),
            (self.dau_path, DAU_TABLE_SCHEMA, "event_month"),
            (self.mau_path, MAU_SCHEMA, None),
            (self.count_log_path, COUNT_LOG_SCHEMA, None),
        ]
        for path, schema, part in empties:
            if not _exists(self.spark, path):
                writer = self.spark.createDataFrame([], schema).write
                if part:
                    writer = writer.partitionBy(part)
                writer.parquet(path)
        if not _exists(self.spark, self.user_days_path):
            self._write_user_days(self.events(), replace_all=True)
        if not _exists(self.spark, self.load_log_path):
            self._log_history()
        return self

    def seed_metrics(self, period: str, stamp: str) -> None:
        """Insert the optional seed row ``(period, 0, stamp)`` into both metric tables."""
        day = F.to_date(F.lit(period))
        when = F.lit(stamp).cast("timestamp")
        one = self.spark.range(1)
        dau = one.select(day.alias("event_date"), F.lit(0).cast("bigint").alias("cnt"), when.alias("dl_updated_at"))
        mau = one.select(day.alias("event_month"), F.lit(0).cast("bigint").alias("cnt"), when.alias("dl_updated_at"))
        self.write_dau(self.dau().unionByName(dau))
        self.write_mau(self.mau().unionByName(mau))

    # -- reads --------------------------------------------------------------

    def events(self) -> DataFrame:
        """The event table with its declared schema, ``event_date`` included."""
        return self.spark.read.schema(EVENT_TABLE_SCHEMA).option("basePath", self.events_path).parquet(
            self.events_path
        )

    def dau(self) -> DataFrame:
        return (
            self.spark.read.schema(DAU_TABLE_SCHEMA)
            .option("basePath", self.dau_path)
            .parquet(self.dau_path)
            .select("event_date", "cnt", "dl_updated_at")
        )

    def mau(self) -> DataFrame:
        return self.spark.read.schema(MAU_SCHEMA).parquet(self.mau_path)

    def user_days(self) -> DataFrame:
        """``(distinct_id, event_date, event_month)``: each user once per day with events."""
        return self.spark.read.schema(USER_DAYS_SCHEMA).option("basePath", self.user_days_path).parquet(
            self.user_days_path
        )

    def user_sets(self) -> DataFrame:
        """The users of each day as bitmaps, see :func:`shoal.operators.usersets.daily_sets`."""
        return self.spark.read.schema(USER_SETS_SCHEMA).option("basePath", self.user_sets_path).parquet(self.user_sets_path)

    def load_log(self) -> DataFrame:
        """What each load wrote, one row per load and event date."""
        return self.spark.read.schema(LOAD_LOG_SCHEMA).option("basePath", self.load_log_path).parquet(self.load_log_path)

    def count_log(self) -> DataFrame:
        """Every recount of a period, with its count before and after."""
        return self.spark.read.schema(COUNT_LOG_SCHEMA).parquet(self.count_log_path)

    def events_stamped_on(self, runtime) -> DataFrame:
        """The event partitions that loads stamped on the UTC date of ``runtime`` wrote to.

        The log names the dates, so other partitions aren't opened.  The partitions also hold other loads' rows.
        """
        entries = self.load_log().where(F.col("stamp_date") == F.lit(utc(runtime).date()))
        return on_days(self.events(), sorted(row["event_date"] for row in entries.select("event_date").distinct().collect()))

    def rows_per_day(self, days: Iterable[date]) -> dict[date, int]:
        """How many events each of these dates has.  No column is read, only row counts."""
        counts = on_days(self.events(), sorted(days)).groupBy("event_date").count()
        return {row["event_date"]: row["count"] for row in counts.collect()}

    # -- writes -------------------------------------------------------------

    def build_user_sets(self) -> None:
        """Make the table of daily user sets; from then on every change of the event table keeps it current."""
        sets = daily_sets(self.user_days()).hint("rebalance", "event_month")
        sets.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("event_month").parquet(self.user_sets_path)

    def _refresh_user_sets(self, months: list[date]) -> None:
        """Bring the sets of these months in line with ``user_days``, if sets are kept."""
        if _exists(self.spark, self.user_sets_path):
            users = self.user_days().where(F.col("event_month").isin(months))
            self._replace_partitions(daily_sets(users), self.user_sets_path, USER_SETS_SCHEMA, "event_month", months)

    def append_load_log(self, rows: DataFrame) -> None:
        """Add entries (without ``stamp_date``) to the load log."""
        dated = rows.withColumn("stamp_date", F.to_date("dl_updated_at")).select(*LOAD_LOG_SCHEMA.names)
        dated.coalesce(1).write.mode("append").partitionBy("stamp_date").parquet(self.load_log_path)

    def append_count_log(self, rows: DataFrame) -> None:
        """Add recounts to the count log."""
        rows.select(*COUNT_LOG_SCHEMA.names).coalesce(1).write.mode("append").parquet(self.count_log_path)

    def _log_history(self) -> None:
        """Start the load log from the stamps of the events already stored, as loads without a run."""
        stamped = self.events().groupBy("dl_updated_at", "event_date").agg(F.count("*").alias("n_inserted"))
        rows = stamped.select(
            F.lit(None).cast("long").alias("run_id"), "*", F.lit(0).cast("long").alias("n_updated"), F.to_date("dl_updated_at").alias("stamp_date")
        ).select(*LOAD_LOG_SCHEMA.names)
        rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("stamp_date").parquet(
            self.load_log_path
        )

    def _staged_swap(self, rows: DataFrame, path: str, schema: T.StructType, partition: str | None) -> None:
        stage = f"{self.root}/_staging/{uuid.uuid4().hex}"
        writer = rows.write
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(stage)
        staged = self.spark.read.schema(schema).option("basePath", stage).parquet(stage)
        writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(path)
        delete_path(self.spark, stage)

    def write_events(self, rows: DataFrame, gathered: bool = False) -> None:
        """Replace the event-date partitions present in ``rows`` with exactly ``rows``,
        and the same days of ``user_days`` with the users of those rows.  See
        :func:`event_layout` for ``gathered``.

        Both writes read the one staged copy.  Should the second fail, running
        the load again rewrites both from the same content.
        """
        stage = f"{self.root}/_staging/{uuid.uuid4().hex}"
        event_layout(rows, gathered).write.partitionBy("event_date").parquet(stage)
        staged = self.spark.read.schema(EVENT_TABLE_SCHEMA).option("basePath", stage).parquet(stage)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(
            self.events_path
        )
        self._write_user_days(staged)
        delete_path(self.spark, stage)

    def write_events_from_copy(self, rows: DataFrame) -> None:
        """Like :meth:`write_events`, for rows of a written table that is partitioned by ``event_date``.

        That table serves as the staging copy, and its files hold one day each, so the rows are neither
        copied nor shuffled again.
        """
        laid = rows.select(*TABLE_COLUMNS, "event_date").sortWithinPartitions("event_date", "dl_updated_at")
        laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(self.events_path)
        self._write_user_days(rows)

    def _write_user_days(self, events: DataFrame, replace_all: bool = False) -> None:
        """Bring ``user_days`` in line with the days present in ``events``.

        Each touched month is rewritten whole: its other days' rows are kept
        and the days in ``events`` take their distinct users from it.  The new
        content is staged before it replaces the months, since it is read from
        the table it replaces.  The distinct step combines map-side, so a user
        with many events costs one row per day and task before the shuffle.
        With ``replace_all`` the whole table is rebuilt from ``events``.
        """
        pairs = events.select("distinct_id", "event_date").distinct()
        if replace_all:
            out = pairs.withColumn("event_month", F.trunc("event_date", "month")).hint("rebalance", "event_month")
            out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("event_month").parquet(
                self.user_days_path
            )
            if _exists(self.spark, self.user_sets_path):
                self.build_user_sets()
            return
        # At most one row per calendar day; as literals they name the months to read.
        days = sorted(row["event_date"] for row in events.select("event_date").distinct().collect())
        if not days:
            return
        months = sorted({day.replace(day=1) for day in days})
        kept = self.user_days().where(F.col("event_month").isin(months) & ~F.col("event_date").isin(days)).select("distinct_id", "event_date")
        out = kept.unionByName(pairs).withColumn("event_month", F.trunc("event_date", "month"))
        self._staged_swap(out.hint("rebalance", "event_month"), self.user_days_path, USER_DAYS_SCHEMA, "event_month")
        self._refresh_user_sets(months)

    def _replace_partitions(self, rows: DataFrame, path: str, schema: T.StructType, partition: str, values: list) -> None:
        """Replace exactly the partitions ``values`` with ``rows``; those without rows are left empty.

        A dynamic overwrite skips a partition that has no new rows, so such a one is overwritten by itself.
        """
        filled = {row[partition] for row in rows.select(partition).distinct().collect()}
        empty = self.spark.createDataFrame([], T.StructType([field for field in schema.fields if field.name != partition]))
        self._staged_swap(rows, path, schema, partition)
        for value in values:
            if value not in filled:
                empty.write.mode("overwrite").parquet(f"{path}/{partition}={value}")

    def replace_event_days(self, rows: DataFrame, days: list) -> None:
        """Replace the event partitions of ``days`` with ``rows``; ``user_days`` stays as it is."""
        self._replace_partitions(event_layout(rows), self.events_path, EVENT_TABLE_SCHEMA, "event_date", days)

    def replace_user_months(self, rows: DataFrame, months: list) -> None:
        """Replace the ``user_days`` partitions of ``months`` with ``rows``."""
        self._replace_partitions(rows.hint("rebalance", "event_month"), self.user_days_path, USER_DAYS_SCHEMA, "event_month", months)
        self._refresh_user_sets(months)

    def replace_dau_months(self, rows: DataFrame, months: list) -> None:
        """Replace the daily counts of ``months`` with ``rows``."""
        out = rows.withColumn("event_month", F.trunc("event_date", "month")).repartition("event_month")
        self._replace_partitions(out, self.dau_path, DAU_TABLE_SCHEMA, "event_month", months)

    def write_dau(self, rows: DataFrame) -> None:
        """Replace the month partitions present in ``rows`` (every row of each month)."""
        out = rows.select("event_date", "cnt", "dl_updated_at").withColumn(
            "event_month", F.trunc("event_date", "month")
        )
        self._staged_swap(out.repartition("event_month"), self.dau_path, DAU_TABLE_SCHEMA, "event_month")

    def write_mau(self, rows: DataFrame) -> None:
        """Replace the whole monthly table (one small row per month)."""
        stage = f"{self.root}/_staging/{uuid.uuid4().hex}"
        rows.select("event_month", "cnt", "dl_updated_at").coalesce(1).write.parquet(stage)
        self.spark.read.schema(MAU_SCHEMA).parquet(stage).write.mode("overwrite").parquet(self.mau_path)
        delete_path(self.spark, stage)

    def load_history(self, history: DataFrame) -> "EventStore":
        """Start the event table from existing rows (17 columns), replacing it whole.

        Nothing of the old table survives, so the rows are written straight
        into place without a staging copy; the step can simply be rerun.
        """
        rows = history.select(*[F.col(f.name).cast(f.dataType) for f in EVENT_SCHEMA.fields])
        event_layout(rows).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            "event_date"
        ).parquet(self.events_path)
        self._write_user_days(self.events(), replace_all=True)
        self._log_history()
        self.init_tables()
        return self

    def rebuild_metrics(self, dau: DataFrame, mau: DataFrame) -> None:
        """Replace both metric tables whole (a full refresh); rerunnable."""
        out = dau.select("event_date", "cnt", "dl_updated_at").withColumn("event_month", F.trunc("event_date", "month"))
        out.repartition("event_month").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            "event_month"
        ).parquet(self.dau_path)
        mau.select("event_month", "cnt", "dl_updated_at").coalesce(1).write.mode("overwrite").parquet(self.mau_path)

    def partition_files(self) -> DataFrame:
        """``(event_date, file, modified_at)`` of every data file in the event table."""
        return (
            self.events()
            .select(
                "event_date",
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_modification_time").alias("modified_at"),
            )
            .distinct()
        )

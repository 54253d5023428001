"""The daily job: load one scheduled run into the event table, then recount.

A run is one row of the load schedule: a source (``pull_files`` or
``hourly_csv``), a pull-time window ``[window_start, window_end)`` and a
``runtime``, the load stamp written to ``dl_updated_at``.  Runs must be applied
one at a time, in schedule order, against one store.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.times import export_start, ts_literal, utc
from shoal.operators.merge import dedup_events, merged_partitions, table_columns
from shoal.operators.metrics import METRIC_DAU, METRIC_MAU, recount_touched, upsert_periods
from shoal.operators.normalize import stamp_load_time
from shoal.plans.ingest import parsed_records
from shoal.schemas import EVENT_COLUMNS, LOAD_LOG_SCHEMA, OTHER_FIELDS
from shoal.sources.csv_exports import parse_export_bodies, select_exports, typed_export_rows
from shoal.sources.store import EventStore, delete_path, materialize

SOURCE_PULLS = "pull_files"
SOURCE_CSV = "hourly_csv"

PART_ROWS = 100_000  # a day with more events is merged and written by several tasks


@dataclass(frozen=True)
class LoadRun:
    """One run of the load schedule."""

    run_id: int
    source: str
    window_start: datetime
    window_end: datetime
    runtime: datetime
    kind: str = "scheduled"

    @classmethod
    def from_row(cls, row) -> "LoadRun":
        return cls(
            run_id=int(row["run_id"]),
            source=row["source"],
            window_start=utc(row["window_start"]),
            window_end=utc(row["window_end"]),
            runtime=utc(row["runtime"]),
            kind=row["kind"],
        )


def read_schedule(load_runs: DataFrame) -> list[LoadRun]:
    """The schedule in execution order.  It has one small row per run."""
    return [LoadRun.from_row(r.asDict()) for r in load_runs.orderBy("run_id").collect()]


def csv_source_rows(exports: DataFrame, start=None, end=None) -> DataFrame:
    """Typed rows, with ``reason``, of the CSV exports whose start is in the
    window (every export without one)."""
    chosen = select_exports(exports, start, end) if start is not None else exports
    text = parse_export_bodies(chosen)
    typed = typed_export_rows(text)
    reason = (
        F.when(F.col("shape_reason").isNotNull(), F.col("shape_reason"))
        .when(F.col("distinct_id").isNull(), F.lit("distinct_id"))
        .when(F.col("event_time").isNull(), F.lit("event_time"))
    )
    return typed.withColumn("reason", reason).select(
        "path", F.col("line").cast("bigint").alias("pos"), *EVENT_COLUMNS, "reason"
    )


class LoadSources:
    """The raw inputs a schedule loads from: pull files and old CSV exports.

    ``prepare`` parses every file once into the work folder, partitioned by
    pull date, so that a long schedule reads each run's window from typed
    Parquet instead of parsing bodies again.  A reader of all windows at once
    gains nothing from partitions, and without ``by_day`` rows aren't shuffled.
    """

    def __init__(self, spark: SparkSession, pull_files: DataFrame, hourly_csv: DataFrame):
        self.spark = spark
        self.pull_files = pull_files
        self.hourly_csv = hourly_csv
        self._pull_rows: DataFrame | None = None
        self._csv_rows: DataFrame | None = None

    def prepare(self, work: str, by_day: bool = True) -> "LoadSources":
        partition = "pull_date" if by_day else None
        pulls = parsed_records(self.pull_files).withColumn("pull_date", F.to_date("pull_time"))
        self._pull_rows = materialize(pulls, f"{work}/pull_rows", partition)
        csv = csv_source_rows(self.hourly_csv).withColumn("pull_time", export_start(F.col("path")))
        csv = csv.withColumn("pull_date", F.to_date("pull_time"))
        self._csv_rows = materialize(csv, f"{work}/csv_rows", partition)
        return self

    def rows_for(self, run: LoadRun) -> DataFrame:
        """Every source row of the run's window, typed, with ``reason``."""
        lo, hi = run.window_start, run.window_end
        prepared = self._pull_rows if run.source == SOURCE_PULLS else self._csv_rows
        if prepared is not None:
            day_lo = F.lit(lo.date().isoformat()).cast("date")
            day_hi = F.lit(hi.date().isoformat()).cast("date")
            return prepared.where(
                (F.col("pull_date") >= day_lo)
                & (F.col("pull_date") <= day_hi)
                & (F.col("pull_time") >= ts_literal(lo))
                & (F.col("pull_time") < ts_literal(hi))
            ).select("path", "pos", *EVENT_COLUMNS, "reason")
        if run.source == SOURCE_PULLS:
            return parsed_records(self.pull_files, lo, hi).select("path", "pos", *EVENT_COLUMNS, "reason")
        if run.source == SOURCE_CSV:
            return csv_source_rows(self.hourly_csv, lo, hi)
        raise ValueError(f"unknown source {run.source!r}")


@dataclass
class LoadReport:
    run_id: int | None
    n_source: int | None = None
    n_inserted: int | None = None
    n_updated: int | None = None
    rejects_path: str | None = None


@dataclass
class RefreshReport:
    runtime: datetime
    skipped_dau: bool
    skipped_mau: bool
    n_days: int | None = None
    n_months: int | None = None

    @property
    def skipped(self) -> bool:
        return self.skipped_dau or self.skipped_mau


def daily_load(
    store: EventStore,
    source_rows: DataFrame,
    runtime,
    work: str,
    run_id: int | None = None,
) -> LoadReport:
    """Stamp, dedup and upsert one run's source rows into the event table.

    The run's typed rows are staged once in ``work/rows``, so a window of raw
    files is parsed a single time; rejected rows (``reason`` set) are written
    from that copy to ``work/rejects``.  The deduplicated source is written
    once to ``work/source`` so the touched-day list, the anti-join and the
    union all read the same copy.  Only the event-date partitions holding
    source keys are rewritten, and the load log gets an entry for each of them.
    Both copies are deleted once the load has succeeded; the rejects stay.
    Fields without a table column are stored with their events if the rows
    have them in ``other_fields``.

    A load that failed can be run again.  If it had failed just before its log
    entry, the entry then counts the rows as updated.
    """
    spark = store.spark
    report = LoadReport(run_id=run_id)
    if "reason" in source_rows.columns:
        source_rows = materialize(source_rows, f"{work}/rows")
        source_rows.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{work}/rejects")
        report.rejects_path = f"{work}/rejects"
        source_rows = source_rows.where(F.col("reason").isNull())
    columns = [*EVENT_COLUMNS, OTHER_FIELDS] if OTHER_FIELDS in source_rows.columns else EVENT_COLUMNS
    stamped = stamp_load_time(source_rows.select(*columns), runtime)
    source = table_columns(materialize(dedup_events(stamped), f"{work}/source"))
    # One row per calendar day, however many events there are.
    loaded = source.groupBy(F.to_date("event_time").alias("day")).count().where("day IS NOT NULL").collect()
    n_loaded = {row["day"]: row["count"] for row in loaded}
    before = store.rows_per_day(n_loaded)
    most = max((before.get(day, 0) + n for day, n in n_loaded.items()), default=0)
    merged = merged_partitions(source, store.events(), sorted(n_loaded), parts=1 + most // PART_ROWS)
    store.write_events(merged, gathered=True)
    after = store.rows_per_day(n_loaded)
    added = {day: after[day] - before.get(day, 0) for day in n_loaded}
    stamp = utc(runtime).replace(microsecond=0)
    entries = [(run_id, stamp, day, added[day], n_loaded[day] - added[day], stamp.date()) for day in sorted(n_loaded)]
    if entries:
        store.append_load_log(spark.createDataFrame(entries, LOAD_LOG_SCHEMA))
    report.n_source, report.n_inserted = sum(n_loaded.values()), sum(added.values())
    report.n_updated = report.n_source - report.n_inserted
    for copy in ("rows", "source"):
        delete_path(spark, f"{work}/{copy}")
    return report


def _mark(table: DataFrame):
    return table.agg(F.max("dl_updated_at").alias("m")).first()["m"]


def _precedes(runtime, mark) -> bool:
    return mark is not None and utc(runtime).replace(microsecond=0) < utc(mark)


def count_changes(metric: str, current: DataFrame, fresh: DataFrame, run_id: int | None) -> DataFrame:
    """Log rows for the periods of ``fresh``, with the counts ``current`` has for them."""
    period = fresh.columns[0]
    old = current.select(period, F.col("cnt").alias("old_cnt"))
    return fresh.join(old, period, "left").select(
        F.lit(run_id).cast("long").alias("run_id"),
        "dl_updated_at",
        F.lit(metric).alias("metric"),
        F.col(period).alias("period"),
        "old_cnt",
        F.col("cnt").alias("new_cnt"),
    )


def daily_metric_refresh(store: EventStore, runtime, measure: bool = False, run_id: int | None = None) -> RefreshReport:
    """Recount the periods the run date's loads touched and upsert dau and mau.

    The load log names the event partitions those loads wrote to; no other is
    opened to find the touched periods.  Counts are read from the store's
    ``user_days`` table, so a month's recount costs one row per user and day
    rather than a scan of the month's events.

    A table whose latest stamp is later than ``runtime`` is left unchanged and
    the skip is reported.  Only the touched months' partitions of ``dau`` are
    rewritten (every row of each); ``mau`` is small and rewritten whole.  Each
    recount is kept in the count log.
    """
    spark = store.spark
    report = RefreshReport(
        runtime=utc(runtime),
        skipped_dau=_precedes(runtime, _mark(store.dau())),
        skipped_mau=_precedes(runtime, _mark(store.mau())),
    )
    if report.skipped_dau and report.skipped_mau and not measure:
        return report
    fresh_dau, fresh_mau = recount_touched(store.events_stamped_on(runtime), runtime, store.user_days())
    stage = f"{store.root}/_staging/refresh-{uuid.uuid4().hex}"
    fresh_dau = materialize(fresh_dau, f"{stage}/dau")
    fresh_mau = materialize(fresh_mau, f"{stage}/mau")
    if measure:
        report.n_days = fresh_dau.count()
        report.n_months = fresh_mau.count()
    changes = []
    if not report.skipped_dau:
        changes.append(count_changes(METRIC_DAU, store.dau(), fresh_dau, run_id))
    if not report.skipped_mau:
        changes.append(count_changes(METRIC_MAU, store.mau(), fresh_mau, run_id))
    if changes:
        logged = materialize(reduce(DataFrame.union, changes), f"{stage}/changes")
    if not report.skipped_dau:
        months = fresh_dau.select(F.trunc("event_date", "month").alias("_m")).distinct()
        current = store.dau().join(
            F.broadcast(months), F.trunc(F.col("event_date"), "month") == F.col("_m"), "left_semi"
        )
        store.write_dau(upsert_periods(current, fresh_dau, "event_date"))
    if not report.skipped_mau:
        store.write_mau(upsert_periods(store.mau(), fresh_mau, "event_month"))
    if changes:
        store.append_count_log(logged)
    delete_path(spark, stage)
    return report


def daily_run(
    store: EventStore,
    sources: LoadSources,
    run: LoadRun,
    work: str,
    measure: bool = False,
) -> tuple[LoadReport, RefreshReport]:
    """Load the run's window into the event table, then refresh both metrics."""
    load = daily_load(store, sources.rows_for(run), run.runtime, work, run.run_id)
    refresh = daily_metric_refresh(store, run.runtime, measure, run.run_id)
    return load, refresh

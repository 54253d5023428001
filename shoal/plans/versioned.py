"""A whole load schedule as one versioned computation.

Applying runs one at a time rewrites the touched partitions once per run.  To
rebuild the tables for a long schedule (a replay or a rebuild after a fix), the
same result is computed in a few passes instead:

1. Every run's source rows are tagged with the run (a file can sit in several
   runs' windows: a catch-up or a replay loads it again) and deduplicated per
   run and key, exactly as each daily load would.
2. Together with the starting table (as run 0) they form the *versions* of each
   key, ordered by run.  The event table after run ``r`` is, per key, the
   latest version with ``run_id <= r`` (:func:`as_of`); the final table is the
   last version of each key.  Only the days that the runs loaded, or that the
   load log has for their dates, take part; all other partitions keep their files.
3. A run touches a period when, after the run, some key of the period carries a
   stamp on the run's date.  A version is current for the runs from its own up
   to the next version's, so touched periods come from one equi-join of
   versions and runs on the stamp date.
4. The stamp guard depends only on run order, runtimes and whether a run
   touched anything, so skips are decided from one small row per run.
5. A period's count after a run that recounts it is the number of its users
   whose first key in the period had arrived by then, since keys are never
   removed.  Users are counted per period and arrival, and a running sum over
   the runs gives every recount at once: the history of the stored counts.  The
   last recount of a period is what the metric table holds in the end.

Every step is a join, window or aggregate over the data; only the per-run
summary (one row per run of the schedule) reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.times import utc
from shoal.operators.merge import on_days, survivor_order, touched_days
from shoal.operators.metrics import METRIC_DAU, METRIC_MAU, upsert_periods
from shoal.plans.daily import SOURCE_CSV, SOURCE_PULLS, LoadSources
from shoal.schemas import EVENT_COLUMNS, KEY_COLUMNS, STORED_COLUMNS, TABLE_COLUMNS
from shoal.sources.store import EventStore, materialize

DAY_PARTS = 8  # tasks that share the keys of one day


def run_days(load_runs: DataFrame) -> DataFrame:
    """Each run with every pull date its window covers (an equi-join key)."""
    last = F.to_date(F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND"))
    return load_runs.select(
        "run_id",
        "source",
        "window_start",
        "window_end",
        "runtime",
        F.explode(F.sequence(F.to_date("window_start"), last)).alias("pull_date"),
    )


def tagged_source_rows(sources: LoadSources, load_runs: DataFrame) -> DataFrame:
    """Accepted source rows of every run, stamped with the run's runtime.

    Rows of prepared sources meet the runs through an equi-join on pull date
    (the schedule is broadcast: one row per run and covered day), then the
    exact window is applied.
    """
    days = F.broadcast(run_days(load_runs))
    parts = []
    for source, rows in ((SOURCE_PULLS, sources._pull_rows), (SOURCE_CSV, sources._csv_rows)):
        if rows is None:
            continue
        mine = days.where(F.col("source") == source).drop("source")
        hit = rows.where(F.col("reason").isNull()).join(mine, "pull_date").where(
            (F.col("pull_time") >= F.col("window_start")) & (F.col("pull_time") < F.col("window_end"))
        )
        parts.append(hit.select("run_id", *EVENT_COLUMNS, F.date_trunc("second", "runtime").alias("dl_updated_at")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedup_per_run(rows: DataFrame) -> DataFrame:
    """One row per run and key, the survivor of that run's own load."""
    window = Window.partitionBy("run_id", *KEY_COLUMNS).orderBy(*survivor_order(STORED_COLUMNS))
    return rows.withColumn("_rank", F.row_number().over(window)).where("_rank = 1").drop("_rank")


def key_versions(start: DataFrame, deduped: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Every version of every key with ``run_id`` (0 for the starting table),
    ``is_new`` (no earlier version), ``next_run`` (the run that replaced it, NULL
    for the current one) and ``event_date``.

    Rows are shuffled once, by day and one of ``DAY_PARTS`` parts of its keys: all versions of a key
    meet there, and each day is ready to be written by a few tasks.  Of starting rows that share a key or
    have none, one is current; with ``keep_repeats`` all are until a run replaces them, as in daily loads.
    """
    base = start.select(F.lit(0).cast("bigint").alias("run_id"), *TABLE_COLUMNS)
    versions = base.unionByName(deduped.select(F.col("run_id").cast("bigint"), *STORED_COLUMNS), allowMissingColumns=True)
    part = F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(DAY_PARTS))
    placed = versions.withColumn("event_date", F.to_date("event_time")).withColumn("_part", part).repartition("event_date", "_part")
    same_key = Window.partitionBy("event_date", "_part", *KEY_COLUMNS)
    by_key = same_key.orderBy("run_id")
    next_run = F.lead("run_id").over(by_key)
    if keep_repeats:
        first_load = F.min(F.when(F.col("run_id") > 0, F.col("run_id"))).over(same_key)
        next_run = F.when(F.col("run_id") == 0, first_load).otherwise(next_run)
    return placed.select(
        *versions.columns,
        F.lag("run_id").over(by_key).isNull().alias("is_new"),
        next_run.alias("next_run"),
        "event_date",
    )


def as_of(versions: DataFrame, run_id: int) -> DataFrame:
    """The versioned days of the event table right after run ``run_id`` (0: the starting table).

    Exactly one version of a key is current at any run, so this is a filter.
    """
    current = (F.col("run_id") <= run_id) & (F.col("next_run").isNull() | (F.col("next_run") > run_id))
    return versions.where(current).select(*STORED_COLUMNS, "event_date")


def touched_pairs(versions: DataFrame, load_runs: DataFrame) -> DataFrame:
    """``(run_id, event_date)`` for every day a run recounts.

    A version is current for runs ``[run_id, next_run)``; it makes a run touch
    its day when its stamp falls on the run's date.  The schedule side is one
    row per run, so it is broadcast.
    """
    runs = load_runs.select(F.col("run_id").alias("r"), F.to_date("runtime").alias("stamp_date"))
    stamped = versions.select("run_id", "next_run", "event_date", F.to_date("dl_updated_at").alias("stamp_date"))
    hit = stamped.join(F.broadcast(runs), "stamp_date").where(
        (F.col("r") >= F.col("run_id")) & (F.col("next_run").isNull() | (F.col("r") < F.col("next_run")))
    )
    return hit.select(F.col("r").alias("run_id"), "event_date").distinct()


@dataclass
class RunSummary:
    run_id: int
    runtime: datetime
    n_source: int
    n_inserted: int
    n_days: int
    n_months: int
    skipped_dau: bool = False
    skipped_mau: bool = False

    @property
    def n_updated(self) -> int:
        return self.n_source - self.n_inserted

    @property
    def skipped(self) -> bool:
        return self.skipped_dau or self.skipped_mau


def apply_guard(summaries: list[RunSummary], mark, attr: str) -> None:
    """Decide in run order which runs the stamp guard skips for one table.

    A run is skipped when its runtime precedes the table's latest stamp; a run
    that recounts anything moves that stamp to its runtime.
    """
    for s in summaries:
        skipped = mark is not None and s.runtime < mark
        setattr(s, attr, skipped)
        if not skipped and s.n_days > 0:
            mark = s.runtime if mark is None else max(mark, s.runtime)


def load_entries(versions: DataFrame, load_runs: DataFrame) -> DataFrame:
    """The load log's rows for every run: rows added and replaced per event date."""
    entries = versions.where(F.col("run_id") > 0).groupBy("run_id", "event_date").agg(
        F.count_if("is_new").alias("n_inserted"), F.count_if(~F.col("is_new")).alias("n_updated")
    )
    stamps = load_runs.select(F.col("run_id").cast("bigint"), F.date_trunc("second", "runtime").alias("dl_updated_at"))
    return entries.join(F.broadcast(stamps), "run_id")


def summarize(entries: DataFrame, touched: DataFrame, load_runs: DataFrame) -> list[RunSummary]:
    """One summary per run of the schedule, in run order."""
    sizes = entries.groupBy("run_id").agg(
        F.sum(F.col("n_inserted") + F.col("n_updated")).alias("n_source"), F.sum("n_inserted").alias("n_inserted")
    )
    reach = touched.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_distinct(F.trunc("event_date", "month")).alias("n_months"),
    )
    table = load_runs.select("run_id", "runtime").join(sizes, "run_id", "left").join(reach, "run_id", "left").orderBy("run_id")
    return [
        RunSummary(
            int(row["run_id"]),
            utc(row["runtime"]).replace(microsecond=0),
            int(row["n_source"] or 0),
            int(row["n_inserted"] or 0),
            int(row["n_days"] or 0),
            int(row["n_months"] or 0),
        )
        for row in table.collect()
    ]


def recounts(metric: str, pairs: DataFrame, touched: DataFrame, stored: DataFrame, runs: DataFrame) -> DataFrame:
    """Every recount of every period, as rows of the count log.

    ``pairs`` has (run_id, period, distinct_id), ``touched`` (run_id, period) for the runs that recount,
    ``stored`` the metric table before the first run, and ``runs`` (run_id, dl_updated_at).  After the first
    aggregate, which combines before its shuffle, there is one row per period and run at most.
    """
    firsts = pairs.groupBy("period", "distinct_id").agg(F.min("run_id").alias("run_id"))
    arrived = firsts.groupBy("period", "run_id").agg(F.count(F.lit(1)).alias("n"), F.lit(False).alias("recounted"))
    marks = touched.select("period", "run_id", F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("recounted")).distinct()
    steps = arrived.unionByName(marks).groupBy("period", "run_id").agg(F.sum("n").alias("n"), F.max("recounted").alias("recounted"))
    by_run = Window.partitionBy("period").orderBy("run_id")
    counted = steps.withColumn("new_cnt", F.sum("n").over(by_run)).where("recounted")
    before = stored.select(F.col(stored.columns[0]).alias("period"), F.col("cnt").alias("stored_cnt"))
    older = F.lag("new_cnt").over(by_run)
    first = F.row_number().over(by_run) == 1
    return (
        counted.join(before, "period", "left")
        .withColumn("old_cnt", F.when(first, F.col("stored_cnt")).otherwise(older))
        .join(F.broadcast(runs), "run_id")
        .select("run_id", "dl_updated_at", F.lit(metric).alias("metric"), "period", "old_cnt", "new_cnt")
    )


def last_counts(history: DataFrame, metric: str, period: str) -> DataFrame:
    """Each recounted period's last count and stamp, as rows of its metric table."""
    last = F.max_by(F.struct("new_cnt", "dl_updated_at"), "run_id").alias("last")
    counted = history.where(F.col("metric") == metric).groupBy(F.col("period").alias(period)).agg(last)
    return counted.select(period, F.col("last.new_cnt").alias("cnt"), "last.dl_updated_at")


@dataclass
class VersionedResult:
    store: EventStore
    versions_path: str
    summaries: list[RunSummary]

    def versions(self) -> DataFrame:
        return self.store.spark.read.option("basePath", self.versions_path).parquet(self.versions_path)

    def skipped_runs(self) -> list[int]:
        return [s.run_id for s in self.summaries if s.skipped]


def _mark(table: DataFrame):
    value = table.agg(F.max("dl_updated_at").alias("m")).first()["m"]
    return utc(value) if value is not None else None


def replay_versioned(store: EventStore, sources: LoadSources, load_runs: DataFrame, keep_repeats: bool = False) -> VersionedResult:
    """Apply the whole schedule to ``store`` (event table and metrics already
    started) and leave the same tables and logs as running each run in order.

    Event partitions without a loaded key keep their files.  With ``keep_repeats``, starting rows
    that share a key stay, see :func:`key_versions`, and those without a user aren't counted, as in daily loads.
    """
    spark = store.spark
    if sources._pull_rows is None:
        sources.prepare(f"{store.root}/_sources", by_day=False)
    start_dau, start_mau = store.dau(), store.mau()

    tagged = materialize(dedup_per_run(tagged_source_rows(sources, load_runs)), f"{store.root}/_tagged")
    # Dates are at most one per calendar day; as literals they name the partitions to read.
    loaded_days = touched_days(tagged)
    stamp_dates = load_runs.select(F.to_date("runtime").alias("stamp_date")).distinct()
    logged = store.load_log().join(F.broadcast(stamp_dates), "stamp_date", "left_semi").select("event_date").distinct()
    days = sorted({*loaded_days, *(row["event_date"] for row in logged.collect())})

    versions_path = f"{store.root}/versions"
    versions = materialize(key_versions(on_days(store.events(), days), tagged, keep_repeats), versions_path, "event_date", gathered=True)
    touched = materialize(touched_pairs(versions, load_runs), f"{store.root}/_touched")
    entries = materialize(load_entries(versions, load_runs), f"{store.root}/_entries")
    summaries = summarize(entries, touched, load_runs)
    apply_guard(summaries, _mark(start_dau), "skipped_dau")
    apply_guard(summaries, _mark(start_mau), "skipped_mau")

    runs = spark.createDataFrame([(s.run_id, s.runtime) for s in summaries], "run_id bigint, dl_updated_at timestamp")
    month = F.trunc("event_date", "month")
    months = sorted({day.replace(day=1) for day in days})
    known = store.user_days().where(F.col("event_month").isin(months) if months else F.lit(False))
    pairs = known.select(F.lit(0).cast("bigint").alias("run_id"), "distinct_id", "event_date").unionByName(
        tagged.select(F.col("run_id").cast("bigint"), "distinct_id", F.to_date("event_time").alias("event_date"))
    )
    if keep_repeats:
        pairs = pairs.where(F.col("distinct_id").isNotNull())
    history = None
    for metric, stored, period, skipped in (
        (METRIC_DAU, start_dau, F.col("event_date"), "skipped_dau"),
        (METRIC_MAU, start_mau, month, "skipped_mau"),
    ):
        live = [s.run_id for s in summaries if not getattr(s, skipped)]
        recounting = touched.where(F.col("run_id").isin(live)) if live else touched.where(F.lit(False))
        part = recounts(
            metric,
            pairs.select("run_id", period.alias("period"), "distinct_id"),
            recounting.select("run_id", period.alias("period")),
            stored,
            runs,
        )
        history = history.unionByName(part) if history else part
    history = materialize(history, f"{store.root}/_recounts")
    new_dau = last_counts(history, METRIC_DAU, "event_date")
    new_mau = last_counts(history, METRIC_MAU, "event_month")

    current = versions.where(F.col("next_run").isNull())
    store.write_events_from_copy(on_days(current, loaded_days))
    store.write_dau(upsert_periods(start_dau, new_dau, "event_date"))
    store.write_mau(upsert_periods(start_mau, new_mau, "event_month"))
    store.append_load_log(entries)
    store.append_count_log(history)
    return VersionedResult(store, versions_path, summaries)

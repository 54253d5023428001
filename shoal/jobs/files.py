"""Jobs over raw pull files and CSV exports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.ids import DEFAULT_ID_DIGITS, device_digits, user_id
from shoal.functions.times import base_name, ts_literal, utc
from shoal.operators import normalize as norm
from shoal.plans.daily import csv_source_rows
from shoal.plans.ingest import hourly_ingest as run_hourly_ingest
from shoal.plans.ingest import parsed_records, unknown_keys
from shoal.schemas import EVENT_COLUMNS
from shoal.session import work_dir
from shoal.sources import pulls
from shoal.sources.csv_exports import export_counts, export_header_drift, read_exports, write_hourly_exports
from shoal.sources.store import materialize
from shoal.sources.tables import read_table

DAY = "2022-10-06"
CSV_DAY = "2022-09-29"


def _day_window(day: str):
    start = utc(f"{day}T00:00:00Z")
    return start, start + timedelta(days=1)


def _pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pull_files")


def _day_records(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    start, end = _day_window(day)
    return pulls.records_of(pulls.select_window(_pulls(spark, data_dir), start, end))


def _pos(df: DataFrame):
    return F.col("pos").cast("bigint").alias("pos")


def pull_window_scan(spark, data_dir, start="2022-10-06T00:00:00Z", end="2022-10-07T00:00:00Z") -> DataFrame:
    """Pull files whose file-name pull time is in ``[start, end)``: ``path, pull_time``.

    The folder is ignored; names that are not exact pull times are never
    selected.  Only the ``path`` column is read.
    """
    return pulls.pull_window_scan(_pulls(spark, data_dir), start, end)


def json_array_scan(spark, data_dir, start="2022-10-06T00:00:00Z", end="2022-10-07T00:00:00Z") -> DataFrame:
    """One row per array element of each readable file in the window:
    ``path, pos, n_keys, record`` (the element as JSON text)."""
    chosen = pulls.select_window(_pulls(spark, data_dir), start, end)
    rows = pulls.element_texts(chosen)
    return rows.select("path", _pos(rows), F.size(F.array_distinct(F.map_keys("rec"))).alias("n_keys"), "record")


def malformed_file_quarantine(spark, data_dir) -> DataFrame:
    """Every unreadable .json pull file with its reason: 'name', 'json' or 'shape'."""
    return pulls.quarantine(_pulls(spark, data_dir))


def source_file_column(spark, data_dir, day=DAY) -> DataFrame:
    """Each record of the day's files with ``file``, its file's base name."""
    recs = _day_records(spark, data_dir, day)
    return recs.select("path", _pos(recs), base_name(F.col("path")).alias("file"))


def strip_key_marker(spark, data_dir, day=DAY) -> DataFrame:
    """Each record's keys without '$' (the later key wins): ``path, pos, key, value``."""
    recs = _day_records(spark, data_dir, day)
    return recs.select("path", _pos(recs), F.explode(norm.strip_key_marker(F.col("rec"))).alias("key", "value"))


def rename_event_time(spark, data_dir, day=DAY) -> DataFrame:
    """Each record's event-time text, from ``timestamp`` when present, else ``event_time``."""
    recs = _day_records(spark, data_dir, day)
    return recs.select(
        "path", _pos(recs), norm.event_time_text(norm.strip_key_marker(F.col("rec"))).alias("event_time_text")
    )


def schema_union(spark, data_dir, day=DAY) -> DataFrame:
    """Union of the day's record keys: ``key_name, n_records, known``."""
    recs = _day_records(spark, data_dir, day)
    keys = recs.select(F.explode(norm.record_keys(norm.strip_key_marker(F.col("rec")))).alias("key_name"))
    known = F.col("key_name").isin(*[F.lit(c) for c in EVENT_COLUMNS])
    return keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("n_records")).withColumn("known", known)


def fill_missing_fields(spark, data_dir, day=DAY) -> DataFrame:
    """16 value slots per record: ``path, pos, column_name, value`` (NULL when
    absent, JSON null or empty)."""
    fields = norm.fill_missing_fields(_day_records(spark, data_dir, day))
    slots = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in EVENT_COLUMNS])
    return fields.select("path", _pos(fields), F.inline(slots))


def normalize_user_id(spark, data_dir, id_digits=DEFAULT_ID_DIGITS) -> DataFrame:
    """Each distinct raw device id of every readable file with its user id."""
    recs = pulls.records_of(_pulls(spark, data_dir))
    raw = F.try_element_at(norm.strip_key_marker(F.col("rec")), F.lit("distinct_id"))
    ids = recs.select(raw.alias("raw_id")).where(F.col("raw_id").isNotNull()).distinct()
    return ids.select("raw_id", user_id(F.col("raw_id"), id_digits).alias("distinct_id"))


def typed_events(spark, data_dir, day=DAY) -> DataFrame:
    """Each record's typed id, event time and coordinates; no record dropped."""
    typed = norm.typed_events(norm.fill_missing_fields(_day_records(spark, data_dir, day)))
    return typed.select(
        "path", _pos(typed), "distinct_id", "event_time", "geoip_latitude", "geoip_longitude"
    )


def required_field_rejects(spark, data_dir, day=DAY) -> DataFrame:
    """Records lacking a user id or a readable event time: ``path, pos, reason``."""
    start, end = _day_window(day)
    parsed = parsed_records(_pulls(spark, data_dir), start, end)
    return norm.rejected(parsed).select("path", _pos(parsed), "reason")


def hourly_ingest(spark, data_dir, start="2022-10-06T23:00:00Z", end="2022-10-07T00:00:00Z") -> DataFrame:
    """Ingest one pull window: typed rows, rejects, quarantine, unknown keys and
    one CSV export per non-empty hour, all written to a job folder.  Returns the
    accepted rows (16 columns)."""
    out = work_dir(spark, "hourly-ingest")
    return run_hourly_ingest(spark, _pulls(spark, data_dir), start, end, out).rows


def _day_rows(spark, data_dir, day):
    start, end = _day_window(day)
    return norm.accepted(parsed_records(_pulls(spark, data_dir), start, end))


def stamp_load_time(spark, data_dir, day=DAY, runtime="2022-10-07T00:00:00Z") -> DataFrame:
    """The day's accepted rows, each stamped ``dl_updated_at = runtime``."""
    rows = _day_rows(spark, data_dir, day).select(*EVENT_COLUMNS)
    return norm.stamp_load_time(rows, runtime)


def unknown_key_report(spark, data_dir) -> DataFrame:
    """Per pull date, record keys with no event-table column: ``pull_date, key_name, n_records``."""
    return unknown_keys(_pulls(spark, data_dir))


def ingest_summary(spark, data_dir) -> DataFrame:
    """Per pull date: files read, files quarantined, records accepted and rejected.

    One pass: each named file is classified, its records exploded (an empty or
    unreadable file keeps one row with no record) and typed, then everything
    is counted per pull date.
    """
    files = pulls.with_pull_time(_pulls(spark, data_dir)).where(
        pulls.is_json_name(F.col("path")) & F.col("pull_time").isNotNull()
    )
    checked = pulls.classify(files).select(
        "path", "pull_time", "status", F.posexplode_outer("records").alias("pos", "rec")
    )
    fields = norm.fill_missing_fields(checked, keep=["path", "pull_time", "status", "pos", "rec"])
    typed = norm.with_reject_reason(norm.typed_events(fields))
    has_rec = F.col("rec").isNotNull()
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    return typed.groupBy(F.to_date("pull_time").alias("pull_date")).agg(
        F.count(F.when(first_row, 1)).alias("n_files"),
        F.count(F.when(first_row & F.col("status").isin("json", "shape"), 1)).alias("n_quarantined"),
        F.count(F.when(has_rec & F.col("reason").isNull(), 1)).alias("n_records"),
        F.count(F.when(has_rec & F.col("reason").isNotNull(), 1)).alias("n_rejected"),
    )


def _all_accepted(spark, data_dir) -> DataFrame:
    return norm.accepted(parsed_records(_pulls(spark, data_dir)))


def lateness_profile(spark, data_dir) -> DataFrame:
    """Accepted records per pull date by days between event date and pull date."""
    rows = _all_accepted(spark, data_dir)
    pull_date = F.to_date("pull_time")
    return rows.groupBy(
        pull_date.alias("pull_date"),
        F.datediff(pull_date, F.to_date("event_time")).cast("int").alias("lateness_days"),
    ).agg(F.count(F.lit(1)).alias("n_records"))


def approx_lateness_quantiles(spark, data_dir, accuracy=10000) -> DataFrame:
    """Per pull date, approximate p50, p95 and p99 of lateness in seconds.

    ``percentile_approx`` keeps a bounded summary per group, so the rank error
    is at most ``1/accuracy`` of the day's records whatever its size.
    """
    rows = _all_accepted(spark, data_dir)
    late = (F.unix_micros("pull_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(late, [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy(F.to_date("pull_time").alias("pull_date")).agg(
        q.alias("q"), F.count(F.lit(1)).alias("n_records")
    )
    return out.select(
        "pull_date",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p95"),
        F.col("q")[2].cast("double").alias("p99"),
        "n_records",
    )


def _accepted_with_raw_id(spark, data_dir) -> DataFrame:
    files = pulls.with_pull_time(_pulls(spark, data_dir))
    recs = pulls.records_of(files)
    fields = norm.fill_missing_fields(recs)
    typed = norm.with_reject_reason(
        norm.typed_events(fields.withColumn("raw_id", F.col("distinct_id")))
    )
    return norm.accepted(typed)


def dau_all_digits(spark, data_dir) -> DataFrame:
    """Daily users counted on four-digit ids next to the count on full device ids."""
    rows = _accepted_with_raw_id(spark, data_dir)
    every_digit = F.regexp_replace(device_digits(F.col("raw_id")), r"^0+(?=.)", "")
    return rows.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count_distinct("distinct_id").alias("cnt_4"), F.count_distinct(every_digit).alias("cnt_all")
    )


def id_truncation_collisions(spark, data_dir) -> DataFrame:
    """User ids reached by two or more device ids (all ASCII digits of the raw id)."""
    rows = _accepted_with_raw_id(spark, data_dir)
    per_device = rows.groupBy("distinct_id", device_digits(F.col("raw_id")).alias("device")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_device.groupBy("distinct_id")
        .agg(F.count(F.lit(1)).alias("n_devices"), F.sum("n").cast("bigint").alias("n_records"))
        .where(F.col("n_devices") >= 2)
    )


def pull_gaps(spark, data_dir, start="2022-10-01T00:00:00Z", end="2022-12-01T00:00:00Z") -> DataFrame:
    """Pull hours of ``[start, end)`` with no file named as a pull time in them."""
    lo, hi = utc(start), utc(end)
    n_hours = int((hi - lo).total_seconds() // 3600)
    hours = spark.range(n_hours).select(
        (ts_literal(lo) + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour_start")
    )
    present = (
        pulls.with_pull_time(_pulls(spark, data_dir).select("path"))
        .where(pulls.is_json_name(F.col("path")) & F.col("pull_time").isNotNull())
        .select(F.date_trunc("hour", "pull_time").alias("hour_start"))
        .distinct()
    )
    return hours.join(present, "hour_start", "left_anti")


def late_landed_files(spark, data_dir) -> DataFrame:
    """Files that landed after the scheduled run of their pull window.

    Each run's window is expanded to the dates it covers, so files meet their
    run through an equi-join on pull date instead of a range join.
    """
    runs = read_table(spark, data_dir, "load_runs").where(
        (F.col("kind") == "scheduled") & (F.col("source") == "pull_files")
    )
    last = F.to_date(F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND"))
    run_days = runs.select(
        "window_start", "window_end", "runtime", F.explode(F.sequence(F.to_date("window_start"), last)).alias("pull_date")
    )
    files = (
        pulls.with_pull_time(_pulls(spark, data_dir).select("path", "landed_at"))
        .where(pulls.is_json_name(F.col("path")) & F.col("pull_time").isNotNull())
        .withColumn("pull_date", F.to_date("pull_time"))
    )
    hit = files.join(F.broadcast(run_days), "pull_date").where(
        (F.col("pull_time") >= F.col("window_start"))
        & (F.col("pull_time") < F.col("window_end"))
        & (F.col("landed_at") > F.col("runtime"))
    )
    hours = (F.unix_micros("landed_at") - F.unix_micros("runtime")) / F.lit(3_600_000_000.0)
    return hit.select("path", "pull_time", "landed_at", hours.alias("hours_late"))


def hourly_csv_export(spark, data_dir, day=DAY) -> DataFrame:
    """Write the day's rows as one CSV export per non-empty pull hour, then read
    the exports back: ``hour_start, n_rows``."""
    dest = work_dir(spark, "hourly-csv")
    write_hourly_exports(_day_rows(spark, data_dir, day), dest)
    return export_counts(read_exports(spark, dest))


def batch_publish(spark, data_dir, day=DAY, times=2) -> DataFrame:
    """Publish the day's hourly exports to one destination ``times`` times; each
    publish replaces an hour's earlier copy.  Returns what the destination holds."""
    dest = work_dir(spark, "published")
    rows = _day_rows(spark, data_dir, day)
    for _ in range(times):
        write_hourly_exports(rows, dest, replace=True)
    return export_counts(read_exports(spark, dest))


def day_csv_scan(spark, data_dir, day=CSV_DAY) -> DataFrame:
    """All old CSV exports of one day, typed and matched by header name.

    Every row is written to the job's folder, with a reason where it is damaged or
    lacks a user id or a readable time; the accepted rows (16 columns) are
    returned, repeats kept.
    """
    start, end = _day_window(day)
    rows = csv_source_rows(read_table(spark, data_dir, "hourly_csv"), start, end)
    rows = materialize(rows, f"{work_dir(spark, 'day-csv')}/rows")
    return rows.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def csv_header_drift(spark, data_dir) -> DataFrame:
    """Per old CSV export: event columns its header lacks, and extra columns."""
    return export_header_drift(read_table(spark, data_dir, "hourly_csv"))


def union_batches(spark, data_dir, day=DAY, csv_day=CSV_DAY) -> DataFrame:
    """JSON-pull rows of ``day`` and CSV-export rows of ``csv_day`` as one set,
    matched by column name, repeats kept, with their ``source``."""
    start, end = _day_window(csv_day)
    csv = csv_source_rows(read_table(spark, data_dir, "hourly_csv"), start, end)
    csv = norm.accepted(csv).select(*EVENT_COLUMNS).withColumn("source", F.lit("hourly_csv"))
    json_rows = _day_rows(spark, data_dir, day).select(*EVENT_COLUMNS).withColumn("source", F.lit("pull_files"))
    return json_rows.unionByName(csv, allowMissingColumns=True)


# Reference SQL (DuckDB dialect) for the file jobs that need no JSON or CSV
# parsing, at their default parameters.
_PULL_TIME = r"""CASE WHEN regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^\d{8}-\d{6}\.json$')
  THEN try_strptime(substr(regexp_extract(path, '([^/]*)$', 1), 1, 15), '%Y%m%d-%H%M%S') AT TIME ZONE 'UTC' END"""

PULL_WINDOW_SCAN_SQL = f"""
SELECT path, pull_time FROM (SELECT path, {_PULL_TIME} AS pull_time FROM pull_files)
WHERE pull_time >= TIMESTAMPTZ '2022-10-06 00:00:00+00' AND pull_time < TIMESTAMPTZ '2022-10-07 00:00:00+00'
"""

PULL_GAPS_SQL = f"""
WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2022-10-01 00:00:00+00', TIMESTAMPTZ '2022-11-30 23:00:00+00',
                                INTERVAL 1 HOUR)) AS hour_start),
present AS (
  SELECT DISTINCT date_trunc('hour', pull_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start
  FROM (SELECT {_PULL_TIME} AS pull_time FROM pull_files) WHERE pull_time IS NOT NULL)
SELECT hour_start FROM hours WHERE hour_start NOT IN (SELECT hour_start FROM present)
"""

LATE_LANDED_FILES_SQL = f"""
SELECT f.path, f.pull_time, f.landed_at,
       (epoch_us(f.landed_at) - epoch_us(r.runtime)) / 3600000000.0 AS hours_late
FROM (SELECT path, landed_at, {_PULL_TIME} AS pull_time FROM pull_files) f
JOIN load_runs r ON r.kind = 'scheduled' AND r.source = 'pull_files'
  AND f.pull_time >= r.window_start AND f.pull_time < r.window_end
WHERE f.landed_at > r.runtime
"""

CSV_HEADER_DRIFT_SQL = """
WITH h AS (
  SELECT path, string_split(trim(split_part(replace(body, chr(13), ''), chr(10), 1), '"'), '","') AS header
  FROM hourly_csv),
k AS (SELECT ['distinct_id', 'elements', 'event', 'event_time', 'file', 'geoip_city_name',
              'geoip_continent_code', 'geoip_continent_name', 'geoip_country_code', 'geoip_country_name',
              'geoip_latitude', 'geoip_longitude', 'geoip_subdivision_1_code', 'geoip_subdivision_1_name',
              'geoip_time_zone', 'uuid'] AS known)
SELECT path,
       list_sort(list_filter(known, lambda x: NOT list_contains(header, x))) AS missing,
       list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains(known, x)))) AS extra
FROM h, k
"""

"""Hourly ingest: pull files of a window to typed event rows and CSV exports.

One scan parses every selected file once; the classified files and their
parsed records are written to the job's folder (cutting the lineage, so the
bodies are never parsed twice) and every output — accepted rows, rejects,
quarantine, unknown keys, exports — is read from those copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.ids import DEFAULT_ID_DIGITS
from shoal.operators.normalize import normalize, record_keys, strip_key_marker
from shoal.schemas import EVENT_COLUMNS
from shoal.sources.csv_exports import write_hourly_exports
from shoal.sources.store import materialize
from shoal.sources.pulls import checked_files, exploded, misnamed, quarantined, records_of, select_window, with_pull_time


def parsed_records(files: DataFrame, start=None, end=None, id_digits: int | None = DEFAULT_ID_DIGITS) -> DataFrame:
    """Typed rows of every record in the window's readable files, with ``reason``.

    Columns: ``path, pull_time, pos``, the 16 event columns, and ``reason``
    (NULL for an accepted row, else 'distinct_id' or 'event_time').  Without a
    window every file named as a pull time is read.
    """
    chosen = select_window(files, start, end) if start is not None else with_pull_time(files)
    return normalize(records_of(chosen), id_digits)


def unknown_keys(files: DataFrame, start=None, end=None) -> DataFrame:
    """``(pull_date, key_name, n_records)`` for record keys with no table column."""
    chosen = select_window(files, start, end) if start is not None else with_pull_time(files)
    return key_report(records_of(chosen))


def key_report(recs: DataFrame) -> DataFrame:
    """``(pull_date, key_name, n_records)`` of record keys with no table column,
    from exploded records (``pull_time, rec``)."""
    keys = recs.select(
        F.to_date("pull_time").alias("pull_date"), F.explode(record_keys(strip_key_marker(F.col("rec")))).alias("key_name")
    )
    known = [F.lit(c) for c in EVENT_COLUMNS]
    return keys.where(~F.col("key_name").isin(*known)).groupBy("pull_date", "key_name").agg(
        F.count(F.lit(1)).alias("n_records")
    )


@dataclass
class IngestOutput:
    """Where one ingest run left its results."""

    rows: DataFrame
    rejects: DataFrame
    quarantined: DataFrame
    unknown_keys: DataFrame
    exports_path: str


def hourly_ingest(
    spark: SparkSession,
    files: DataFrame,
    start,
    end,
    out_dir: str,
    id_digits: int | None = DEFAULT_ID_DIGITS,
    names: DataFrame | None = None,
) -> IngestOutput:
    """Ingest the pull files of ``[start, end)`` into ``out_dir``.

    Writes: ``records/`` (every parsed record, with reject reasons),
    ``quarantine/`` (unreadable files of the window and .json files whose
    names are not pull times), ``unknown_keys/`` and ``exports/``, one CSV
    export per non-empty pull hour; a repeated run replaces them.  Misnamed files
    are looked for among ``names`` (path), or in ``files`` without it.  Returns
    the accepted rows (16 columns).
    """
    wrong = misnamed(files if names is None else names)
    checked = materialize(checked_files(select_window(files, start, end)).unionByName(wrong), f"{out_dir}/files")
    recs = exploded(checked)
    stored = materialize(normalize(recs, id_digits), f"{out_dir}/records")
    quarantine_rows = materialize(quarantined(checked), f"{out_dir}/quarantine")
    unknown = materialize(key_report(recs), f"{out_dir}/unknown_keys")

    good = stored.where(F.col("reason").isNull())
    write_hourly_exports(good, f"{out_dir}/exports", replace=True)
    return IngestOutput(
        rows=good.select(*EVENT_COLUMNS),
        rejects=stored.where(F.col("reason").isNotNull()).select("path", "pos", "reason"),
        quarantined=quarantine_rows,
        unknown_keys=unknown,
        exports_path=f"{out_dir}/exports",
    )

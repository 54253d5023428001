"""Pull files: selecting them by pull time, validating and splitting their bodies.

A pull file is one JSON array of event objects, named ``YYYYMMDD-HHMMSS.json``
for the time the devices were pulled.  Files arrive as rows of
``(path, body, ...)``, either from a table of landed files or from a whole-file
text scan of a landing folder (:func:`read_landing_folder`).  Every step here
is a per-row expression, so a scan of any size runs without a shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.jsontext import STRICT_OPTIONS, is_strict_json, object_array
from shoal.functions.times import base_name, pull_time, ts_literal, utc
from shoal.sources.tables import spread

# Quarantine reasons, in the order they are tested.
REASON_NAME = "name"
REASON_JSON = "json"
REASON_SHAPE = "shape"


def read_landing_folder(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Pull files under ``root/<day folder>/`` as ``(path, body, modified_at)``.

    With a window, only files named for its days are opened, in whatever folder
    they lie; :func:`select_window` then picks the exact times.

    Each file is read whole, since a JSON array may span many lines; the
    ``wholetext`` flag is passed as an argument so it cannot be overridden.
    """
    names = "*"
    if start is not None:
        first, last = utc(start).date(), utc(end).date()
        names = f"{{{','.join(f'{first + timedelta(days=n):%Y%m%d}' for n in range((last - first).days + 1))}}}*"
    return (
        spark.read.option("pathGlobFilter", names)
        .text(f"{root.rstrip('/')}/*/*", wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("value").alias("body"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    )


def landing_names(spark: SparkSession, root: str) -> DataFrame:
    """``(path)`` of every .json file under ``root/<day folder>/``; no file is opened."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(f"{root.rstrip('/')}/*/*").select("path")


def is_json_name(path: Column) -> Column:
    """Only paths ending in .json are pull files; partial writes (.json.tmp) are not."""
    return path.endswith(".json")


def with_pull_time(files: DataFrame) -> DataFrame:
    """Add ``pull_time`` from the base name; NULL when the name is not a real time."""
    return files.withColumn("pull_time", pull_time(F.col("path")))


def in_window(files: DataFrame, start, end) -> DataFrame:
    """Files whose name's pull time lies in ``[start, end)``, whatever their folder."""
    named = with_pull_time(files)
    return named.where((F.col("pull_time") >= ts_literal(start)) & (F.col("pull_time") < ts_literal(end)))


def select_window(files: DataFrame, start, end) -> DataFrame:
    """The window's files with their bodies, spread over all cores.

    A first look at the paths alone finds the smallest and largest one in the
    window.  As a range on ``path`` they let the scan skip the row groups of
    other days; misplaced files lie within the range, because they take part in it.
    """
    lowest, highest = in_window(files.select("path"), start, end).agg(F.min("path"), F.max("path")).first()
    chosen = files.where(F.col("path").between(lowest, highest) if lowest is not None else F.lit(False))
    return in_window(spread(chosen), start, end)


def misnamed(files: DataFrame) -> DataFrame:
    """The .json files whose names are not pull times, classified like :func:`checked_files` by path alone."""
    named = with_pull_time(files.select("path")).where(is_json_name(F.col("path")) & F.col("pull_time").isNull())
    records = object_array(F.lit(None).cast("string"))
    return named.select("path", "pull_time", F.lit(REASON_NAME).alias("status"), records.alias("records"))


def pull_window_scan(files: DataFrame, start, end) -> DataFrame:
    """``(path, pull_time)`` of the files in the window; bodies are never read."""
    return in_window(files.select("path"), start, end).select("path", "pull_time")


def classify(files: DataFrame) -> DataFrame:
    """Add ``records`` (array of ordered string maps) and ``status`` to each file.

    ``status`` is ``ok`` (records readable; an empty body or ``[]`` gives none),
    or a quarantine reason: ``name`` when the base name is not a pull time,
    ``json`` when the body is not strict JSON, ``shape`` when it is JSON but not
    an array of objects.  The strict-JSON recheck only runs for bodies that did
    not parse as records.
    """
    records = object_array(F.col("body"))
    named = files if "pull_time" in files.columns else with_pull_time(files)
    return named.withColumn(
        "records",
        F.when(F.col("pull_time").isNotNull() & (F.col("body") != ""), records),
    ).withColumn(
        "status",
        F.when(F.col("pull_time").isNull(), F.lit(REASON_NAME))
        .when(F.col("body") == "", F.lit("ok"))
        .when(F.col("records").isNotNull(), F.lit("ok"))
        .when(is_strict_json(F.col("body")), F.lit(REASON_SHAPE))
        .otherwise(F.lit(REASON_JSON)),
    )


def _readable(value: Column) -> Column:
    """``value`` for a readable file, else NULL, which a generator turns into no rows.

    Files are dropped inside the generator rather than by a filter: a filter
    on ``status`` would be pushed below the projection that parses the body
    and parse every body a second time.
    """
    return F.when(F.col("status") == "ok", value)


def quarantine(files: DataFrame) -> DataFrame:
    """``(path, reason)`` for every .json file that cannot be read; one row per file.

    The reason is exploded from a one-element array, not filtered, for the
    reason given in :func:`_readable`.
    """
    return quarantined(checked_files(files))


def checked_files(files: DataFrame) -> DataFrame:
    """The .json files, classified: ``path, pull_time, status, records``."""
    return classify(files.where(is_json_name(F.col("path")))).select("path", "pull_time", "status", "records")


def quarantined(checked: DataFrame) -> DataFrame:
    """``(path, reason)`` of the classified files that cannot be read."""
    reason = F.when(F.col("status") != "ok", F.array("status"))
    return checked.select("path", F.explode(reason).alias("reason"))


def exploded(checked: DataFrame) -> DataFrame:
    """One row per array element of the readable classified files:
    ``path, pull_time, pos, rec``."""
    return checked.select("path", "pull_time", F.posexplode(_readable(F.col("records"))).alias("pos", "rec"))


def records_of(files: DataFrame) -> DataFrame:
    """One row per array element of every readable file, repeats kept.

    Columns: the file's ``path`` and ``pull_time``, the element's 0-based
    ``pos`` and ``rec``, its top-level keys and values as an ordered string map.
    """
    return exploded(checked_files(files))


def element_texts(files: DataFrame) -> DataFrame:
    """Like :func:`records_of`, with each element also as its own JSON text."""
    checked = classify(files.where(is_json_name(F.col("path"))))
    texts = F.from_json(F.col("body"), "array<string>", STRICT_OPTIONS)
    pairs = _readable(F.arrays_zip(F.col("records").alias("rec"), texts.alias("text")))
    return checked.select("path", "pull_time", F.posexplode(pairs).alias("pos", "e")).select(
        "path", "pull_time", "pos", F.col("e.rec").alias("rec"), F.col("e.text").alias("record")
    )


__all__ = [
    "read_landing_folder",
    "select_window",
    "pull_window_scan",
    "classify",
    "quarantine",
    "checked_files",
    "quarantined",
    "exploded",
    "records_of",
    "element_texts",
    "base_name",
]

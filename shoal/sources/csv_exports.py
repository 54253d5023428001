"""Hourly CSV exports: writing, publishing and reading them back.

An export holds one pull hour's normalised records.  Written by Spark, an
export is a folder ``export=output_<start>_<end>`` of part files, each with the
16-column header, every field quoted and quotes doubled.  Exports made by the
old single-machine job are rows ``(path, body)`` whose header is the sorted
union of that hour's keys; :func:`parse_export_bodies` reads those by header
name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.functions.csvtext import csv_fields, csv_rows, is_quoted_row
from shoal.functions.times import EXPORT_TIME_FORMAT, export_start, parse_instant, ts_literal
from shoal.schemas import EVENT_COLUMNS, NUMERIC_COLUMNS, RECORD_SCHEMA

EXPORT_PARTITION = "export"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV options shared by writer and reader: every field quoted, quotes doubled,
# outer spaces kept, values may span lines.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "multiLine": "true",
}

REJECT_SHAPE = "shape"


def export_name(hour_start: Column) -> Column:
    """``output_<start>_<end>`` for the hour beginning at ``hour_start``."""
    end = hour_start + F.expr("INTERVAL 1 HOUR")
    return F.concat(
        F.lit("output_"),
        F.date_format(hour_start, EXPORT_TIME_FORMAT),
        F.lit("_"),
        F.date_format(end, EXPORT_TIME_FORMAT),
    )


def _export_frame(rows: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", F.col("pull_time"))
    return rows.select(*EVENT_COLUMNS, export_name(hour).alias(EXPORT_PARTITION))


def write_hourly_exports(rows: DataFrame, dest: str, replace: bool = False) -> None:
    """Write each pull hour's rows (they need ``pull_time``) as one export folder.

    Hours without rows write nothing.  With ``replace``, an hour already in
    ``dest`` is replaced whole and every other hour is left alone (dynamic
    partition overwrite), so publishing the same hour again never adds copies.
    """
    # An hour's rows meet in one task, unless they are too many for one file.
    frame = _export_frame(rows).hint("rebalance", EXPORT_PARTITION).sortWithinPartitions(EXPORT_PARTITION)
    writer = (
        frame.write.options(**CSV_OPTIONS)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EXPORT_PARTITION)
    )
    writer.mode("overwrite" if replace else "append").csv(dest)


def read_exports(spark: SparkSession, dest: str) -> DataFrame:
    """Every export under ``dest`` with its declared schema and ``export`` name.

    The header is checked against the declared columns, so a file with other
    columns fails loudly instead of shifting values.
    """
    schema = T.StructType([*RECORD_SCHEMA.fields, T.StructField(EXPORT_PARTITION, T.StringType(), True)])
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("basePath", dest)
        .csv(dest)
    )


def export_hour(export: Column) -> Column:
    """The start of the hour an export name stands for."""
    return F.to_timestamp(F.regexp_extract(export, r"^output_(\d{14})_", 1), EXPORT_TIME_FORMAT)


def export_counts(exports: DataFrame) -> DataFrame:
    """``(hour_start, n_rows)``: data rows stored per export."""
    return exports.groupBy(export_hour(F.col(EXPORT_PARTITION)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def select_exports(exports: DataFrame, start, end) -> DataFrame:
    """Export files whose name's start time lies in ``[start, end)``, any host folder."""
    began = export_start(F.col("path"))
    return exports.where((began >= ts_literal(start)) & (began < ts_literal(end)))


def parse_export_bodies(exports: DataFrame) -> DataFrame:
    """Data rows of CSV exports held as ``(path, body)``, matched by header name.

    Returns ``path``, ``line`` (1-based data row), the 16 event columns as text
    (``""`` is NULL, absent columns NULL, extra columns ignored) and ``reason``
    'shape' when a row is not fully quoted or its field count differs from its
    header's.
    """
    rows = exports.select("path", csv_rows(F.col("body")).alias("rows"))
    rows = rows.select(
        "path",
        csv_fields(F.col("rows")[0]).alias("header"),
        F.posexplode(F.slice(F.col("rows"), 2, F.greatest(F.size("rows") - 1, F.lit(0)))).alias("line", "row"),
    )
    fields = csv_fields(F.col("row"))
    rows = rows.select(
        "path",
        (F.col("line") + 1).alias("line"),
        F.when(is_quoted_row(F.col("row")) & (F.size(fields) == F.size("header")), F.map_from_arrays(F.col("header"), fields)).alias("m"),
    )
    cols = [F.nullif(F.try_element_at(F.col("m"), F.lit(c)), F.lit("")).alias(c) for c in EVENT_COLUMNS]
    return rows.select(
        "path", "line", *cols, F.when(F.col("m").isNull(), F.lit(REJECT_SHAPE)).alias("shape_reason")
    )


def typed_export_rows(text_rows: DataFrame) -> DataFrame:
    """Type exported text: bigint id, ISO-8601 instant, double coordinates."""
    typed = {
        "distinct_id": F.col("distinct_id").try_cast("bigint"),
        "event_time": parse_instant(F.col("event_time")),
    }
    for name in NUMERIC_COLUMNS:
        typed[name] = F.col(name).try_cast("double")
    return text_rows.withColumns(typed)


def export_header_drift(exports: DataFrame) -> DataFrame:
    """Per export: event columns its header lacks and extra columns it has."""
    header = csv_fields(csv_rows(F.col("body"))[0])
    known = F.array(*[F.lit(c) for c in EVENT_COLUMNS])
    return exports.select(
        "path",
        F.array_sort(F.array_except(known, header)).alias("missing"),
        F.array_sort(F.array_except(header, known)).alias("extra"),
    )

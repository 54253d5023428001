"""Time parsing and formatting."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as the app writes them: seconds, optional fraction, and a
# zone that is either Z or a +HH:MM / -HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

# Pull files are named for their pull time: YYYYMMDD-HHMMSS.json.
PULL_NAME_PATTERN = r"^(\d{8}-\d{6})\.json$"
PULL_NAME_FORMAT = "yyyyMMdd-HHmmss"

# Hourly CSV exports: output_<start>_<end>.csv with times as yyyyMMddHHmmss.
EXPORT_NAME_PATTERN = r"^output_(\d{14})_(\d{14})\.csv$"
EXPORT_TIME_FORMAT = "yyyyMMddHHmmss"


def parse_instant(text: Column) -> Column:
    """The UTC instant of ISO-8601 text with Z or an offset; NULL otherwise."""
    return F.when(
        text.rlike(ISO_INSTANT_PATTERN),
        F.try_to_timestamp(text, F.lit(ISO_INSTANT_FORMAT)),
    )


def base_name(path: Column) -> Column:
    """The part of a path after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def pull_time(path: Column) -> Column:
    """Pull time named by a file's base name, or NULL when it is not a real time."""
    stem = F.regexp_extract(base_name(path), PULL_NAME_PATTERN, 1)
    return F.when(stem != "", F.try_to_timestamp(stem, F.lit(PULL_NAME_FORMAT)))


def export_start(path: Column) -> Column:
    """Start time named by an hourly export's file name."""
    stem = F.regexp_extract(base_name(path), EXPORT_NAME_PATTERN, 1)
    return F.when(stem != "", F.try_to_timestamp(stem, F.lit(EXPORT_TIME_FORMAT)))


def utc(value: str | datetime) -> datetime:
    """A zone-aware UTC datetime from ISO text or a datetime.

    Naive values are taken as UTC, never as the machine's zone.
    """
    if isinstance(value, datetime):
        dt = value
    else:
        text = value.strip().replace("Z", "+00:00")
        dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def ts_literal(value: str | datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    return F.lit(utc(value).isoformat()).cast("timestamp")

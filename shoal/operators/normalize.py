"""From raw record maps to typed event rows.

Input rows carry ``rec``, a record's top-level keys and values as an ordered
string map (see :mod:`shoal.sources.pulls`), and ``path``, its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.ids import DEFAULT_ID_DIGITS, user_id
from shoal.functions.times import base_name, parse_instant, ts_literal
from shoal.schemas import EVENT_COLUMNS, NUMERIC_COLUMNS, OTHER_FIELDS

REJECT_ID = "distinct_id"
REJECT_TIME = "event_time"


def strip_key_marker(rec: Column) -> Column:
    """Remove every '$' from each top-level key; the later key wins a collision.

    Relies on ``spark.sql.mapKeyDedupPolicy=LAST_WIN`` (see
    :func:`shoal.session.configure`) and on the map keeping the record's key
    order.  Nested keys and values are untouched.
    """
    return F.transform_keys(rec, lambda k, v: F.replace(k, F.lit("$"), F.lit("")))


def event_time_text(clean: Column) -> Column:
    """The event-time text: key ``timestamp`` when present, else key ``event_time``."""
    return F.when(F.map_contains_key(clean, "timestamp"), clean["timestamp"]).otherwise(
        F.try_element_at(clean, F.lit("event_time"))
    )


def record_keys(clean: Column) -> Column:
    """A record's column names: '$'-free keys, ``timestamp`` as ``event_time``, plus ``file``."""
    renamed = F.transform(F.map_keys(clean), lambda k: F.when(k == "timestamp", F.lit("event_time")).otherwise(k))
    return F.array_distinct(F.array_union(renamed, F.array(F.lit("file"))))


def field_text(clean: Column, name: str) -> Column:
    """A column's text: NULL when absent, JSON null or empty; else as written."""
    return F.nullif(F.try_element_at(clean, F.lit(name)), F.lit(""))


def other_fields(clean: Column) -> Column:
    """A record's fields without a table column, by '$'-free name.

    Strings are kept as they are, other values as JSON text.  Null and empty values count as absent.
    """
    known = [*EVENT_COLUMNS, "timestamp"]
    return F.map_filter(clean, lambda name, value: ~name.isin(known) & (value != ""))


def fill_missing_fields(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 16 event columns as text for every record (absent, null and '' are NULL).

    ``file`` is the base name of the record's file, overriding any file key;
    ``event_time`` comes from :func:`event_time_text`.
    """
    keep = keep if keep is not None else [c for c in ("path", "pull_time", "pos", OTHER_FIELDS) if c in records.columns]
    clean = strip_key_marker(F.col("rec"))
    cols = []
    for name in EVENT_COLUMNS:
        if name == "file":
            value = base_name(F.col("path"))
        elif name == "event_time":
            value = F.nullif(event_time_text(F.col("_clean")), F.lit(""))
        else:
            value = field_text(F.col("_clean"), name)
        cols.append(value.alias(name))
    return records.withColumn("_clean", clean).select(*keep, *cols)


def typed_columns(id_digits: int | None = DEFAULT_ID_DIGITS) -> dict[str, Column]:
    """Typed values of the text columns that are not strings in the table."""
    out = {
        "distinct_id": user_id(F.col("distinct_id"), id_digits),
        "event_time": parse_instant(F.col("event_time")),
    }
    for name in NUMERIC_COLUMNS:
        out[name] = F.col(name).try_cast("double")
    return out


def typed_events(fields: DataFrame, id_digits: int | None = DEFAULT_ID_DIGITS) -> DataFrame:
    """Turn text fields into bigint id, UTC timestamp and double coordinates.

    Unreadable values become NULL; no row is dropped here.
    """
    return fields.withColumns(typed_columns(id_digits))


def with_reject_reason(typed: DataFrame) -> DataFrame:
    """Add ``reason``: 'distinct_id' when the id is NULL, else 'event_time' when
    the time is NULL, else NULL for an accepted row."""
    return typed.withColumn(
        "reason",
        F.when(F.col("distinct_id").isNull(), F.lit(REJECT_ID)).when(
            F.col("event_time").isNull(), F.lit(REJECT_TIME)
        ),
    )


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).drop("reason")


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def stamp_load_time(rows: DataFrame, runtime) -> DataFrame:
    """Append ``dl_updated_at``: the run's time, to the second, on every row."""
    stamp = F.date_trunc("second", ts_literal(runtime))
    return rows.withColumn("dl_updated_at", stamp)


def normalize(records: DataFrame, id_digits: int | None = DEFAULT_ID_DIGITS, keep_others: bool = False) -> DataFrame:
    """Records to typed rows with a reject ``reason`` (NULL when accepted).

    With ``keep_others`` the fields without a table column are kept in ``other_fields``.
    """
    if keep_others:
        records = records.withColumn(OTHER_FIELDS, other_fields(strip_key_marker(F.col("rec"))))
    return with_reject_reason(typed_events(fill_missing_fields(records), id_digits))

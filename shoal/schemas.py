"""Table schemas and column lists shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

KEY_COLUMNS = ["distinct_id", "event_time"]

# The ten geo columns, as raw keys lose their '$'.
GEO_COLUMNS = [
    "geoip_city_name",
    "geoip_continent_code",
    "geoip_continent_name",
    "geoip_country_code",
    "geoip_country_name",
    "geoip_latitude",
    "geoip_longitude",
    "geoip_subdivision_1_code",
    "geoip_subdivision_1_name",
    "geoip_time_zone",
]

# The 16 record columns of the event table, in table order (sorted by name).
EVENT_COLUMNS = ["distinct_id", "elements", "event", "event_time", "file", *GEO_COLUMNS, "uuid"]

STORED_COLUMNS = [*EVENT_COLUMNS, "dl_updated_at"]

# A record's fields that the table has no column for, by name.  NULL where a load did not keep them.
OTHER_FIELDS = "other_fields"
TABLE_COLUMNS = [*STORED_COLUMNS, OTHER_FIELDS]

NUMERIC_COLUMNS = {"geoip_latitude", "geoip_longitude"}


def _event_field(name: str) -> T.StructField:
    if name == "distinct_id":
        return T.StructField(name, T.LongType(), True)
    if name == "event_time":
        return T.StructField(name, T.TimestampType(), True)
    if name in NUMERIC_COLUMNS:
        return T.StructField(name, T.DoubleType(), True)
    return T.StructField(name, T.StringType(), True)


RECORD_SCHEMA = T.StructType([_event_field(c) for c in EVENT_COLUMNS])

EVENT_SCHEMA = T.StructType([*RECORD_SCHEMA.fields, T.StructField("dl_updated_at", T.TimestampType(), True)])

EVENT_TABLE_SCHEMA = T.StructType(
    [
        *EVENT_SCHEMA.fields,
        T.StructField(OTHER_FIELDS, T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("event_date", T.DateType(), True),
    ]
)

DAU_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType(), True),
        T.StructField("cnt", T.LongType(), True),
        T.StructField("dl_updated_at", T.TimestampType(), True),
    ]
)

MAU_SCHEMA = T.StructType(
    [
        T.StructField("event_month", T.DateType(), True),
        T.StructField("cnt", T.LongType(), True),
        T.StructField("dl_updated_at", T.TimestampType(), True),
    ]
)

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType(), True),
        T.StructField("period", T.DateType(), True),
        T.StructField("cnt", T.LongType(), True),
        T.StructField("dl_updated_at", T.TimestampType(), True),
    ]
)

# What each load wrote: rows added and replaced per event date, with the load's stamp.
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("dl_updated_at", T.TimestampType(), True),
        T.StructField("event_date", T.DateType(), True),
        T.StructField("n_inserted", T.LongType(), True),
        T.StructField("n_updated", T.LongType(), True),
        T.StructField("stamp_date", T.DateType(), True),
    ]
)

# Every recount of a period: its stored count before (NULL without a stored row) and after.
COUNT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("dl_updated_at", T.TimestampType(), True),
        T.StructField("metric", T.StringType(), True),
        T.StructField("period", T.DateType(), True),
        T.StructField("old_cnt", T.LongType(), True),
        T.StructField("new_cnt", T.LongType(), True),
    ]
)

# The seed row the original warehouse inserted into both metric tables.
SEED_PERIOD = "2022-01-01"
SEED_STAMP = "2022-01-01 00:00:00"

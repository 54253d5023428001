"""Streaming landed pull files into the event and metric tables.

Exact distinct counts with unbounded lateness rule out streaming aggregates
(``count_distinct`` is not supported on streams, and a watermark would drop the
late events this engine exists to count).  So the stream's state is the stored
tables themselves: each micro-batch, in ``foreachBatch``, is normalised,
deduplicated and upserted into the event table, then the days and months it
touched are recounted exactly.  Progress lives in the query's checkpoint, so a
stopped stream restarts where it left off and never loads a file twice.

Two landing formats are read:

- ``log``: a folder of Parquet files whose rows are landed pull files
  ``(path, body, modified_at, landed_at)``, appended in landing order.
- ``files``: raw pull files under ``root/<day folder>/``, each read whole.

Micro-batches run one at a time, which the upsert requires.  Each batch's load
stamp is the later of its newest landing time and every table's latest stamp,
so stamps never go backwards and a retried batch gets the same stamp.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoal.functions.times import utc
from shoal.operators.normalize import accepted, normalize, rejected
from shoal.plans.daily import daily_load, daily_metric_refresh
from shoal.schemas import EVENT_COLUMNS
from shoal.sources.pulls import checked_files, exploded, quarantined, with_pull_time
from shoal.sources.store import EventStore, delete_path, materialize

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

# A file stream skips files whose modification time is older than this
# behind the newest file it has seen; late pulls can be months old.
MAX_FILE_AGE = "36500d"


def landed_files(spark: SparkSession, landing: str, fmt: str = "log", max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed pull files as ``(path, body, modified_at, landed_at)``."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "log":
        return reader.schema(LANDING_SCHEMA).parquet(landing)
    if fmt == "files":
        raw = reader.text(f"{landing.rstrip('/')}/*/", wholetext=True)
        return raw.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("value").alias("body"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    raise ValueError(f"unknown landing format {fmt!r}")


def _latest(df: DataFrame, column: str):
    value = df.agg(F.max(column).alias("m")).first()["m"]
    return utc(value) if value is not None else None


def _write_batch_part(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's side output as its own ``batch_id`` partition.

    A micro-batch may run again after a failure; overwriting only its own
    partition keeps the side output free of duplicates.
    """
    rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


class BatchLoader:
    """The ``foreachBatch`` body: load one micro-batch of landed files."""

    def __init__(self, store: EventStore, refresh_metrics: bool = True):
        self.store = store
        self.refresh_metrics = refresh_metrics
        self.stamps: list[datetime] = []

    def batch_stamp(self, batch: DataFrame) -> datetime | None:
        marks = [
            _latest(batch, "landed_at"),
            _latest(self.store.load_log(), "dl_updated_at"),
            _latest(self.store.dau(), "dl_updated_at"),
            _latest(self.store.mau(), "dl_updated_at"),
        ]
        marks = [m for m in marks if m is not None]
        if not marks:
            return None
        return max(marks).replace(microsecond=0)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        work = f"{self.store.root}/stream/{batch_id}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(f"{work}/files")
        files = spark.read.schema(LANDING_SCHEMA).parquet(f"{work}/files")
        stamp = self.batch_stamp(files)
        if stamp is None:
            return
        checked = materialize(checked_files(with_pull_time(files)), f"{work}/checked")
        _write_batch_part(quarantined(checked), batch_id, f"{self.store.root}/quarantine")
        records = materialize(normalize(exploded(checked)), f"{work}/records")
        _write_batch_part(rejected(records), batch_id, f"{self.store.root}/rejects")
        daily_load(self.store, accepted(records).select(*EVENT_COLUMNS), stamp, f"{work}/load")
        if self.refresh_metrics:
            daily_metric_refresh(self.store, stamp)
        self.stamps.append(stamp)
        delete_path(spark, work)


def start_stream(
    spark: SparkSession,
    landing: str,
    store: EventStore,
    checkpoint: str,
    fmt: str = "log",
    refresh_metrics: bool = True,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, BatchLoader]:
    """Start the stream; with ``available_now`` it loads what has landed and stops."""
    loader = BatchLoader(store, refresh_metrics)
    writer = landed_files(spark, landing, fmt, max_files_per_trigger).writeStream.foreachBatch(loader).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), loader

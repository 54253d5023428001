"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoal.session import configure

# Tasks per core wanted for a parse of file bodies: files differ in size, so a
# few tasks per core even out the slow ones.
TASKS_PER_CORE = 4


def spread(df: DataFrame, tasks_per_core: int = TASKS_PER_CORE) -> DataFrame:
    """Spread the files of one window over all cores before their bodies are parsed.

    A window's files often lie in one row group, which Spark reads as one task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism * tasks_per_core)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, e.g. ``pull_files`` or ``event_history``."""
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

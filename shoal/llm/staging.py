"""Tables a job writes once and reads again, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoal.session import work_dir
from shoal.sources.store import delete_path

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
GROUP_ROWS = "parquet.block.row.count.limit"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Send at most 8 MB at a time to Python workers, so that long texts don't add up in their memory."""
    spark.conf.set(BATCH_BYTES, str(8 << 20))


class Staging:
    """Keeps one run's intermediate tables.

    A written table cuts the lineage: when an executor is lost, later steps read the files again
    instead of repeating the work behind them.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = work_dir(spark, name)

    def keep(self, df: DataFrame, name: str, compression: str = "snappy", large_rows: bool = False) -> DataFrame:
        """Write ``df`` under ``name`` and return the written table.

        Nothing reads the write's shuffle files afterwards, so Spark is asked to delete them at once
        instead of when the session ends.  With ``large_rows`` every row is a row group of its own: Parquet
        holds a whole group in memory, when writing and when reading, and by default one has at least 100 rows.
        """
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(DROP_SHUFFLES, "false")
        self.spark.conf.set(DROP_SHUFFLES, "true")
        try:
            writer = df.write.mode("errorifexists").option("compression", compression)
            (writer.option(GROUP_ROWS, 1) if large_rows else writer).parquet(path)
        finally:
            self.spark.conf.set(DROP_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables of this run that nothing reads any more."""
        for name in names:
            delete_path(self.spark, f"{self.root}/{name}")

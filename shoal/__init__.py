"""shoal: exact user-activity analytics for clickstream pulls, on Spark.

Raw pull files (JSON arrays of events) are scanned, validated, normalised and
deduplicated, then merged into an event table partitioned by event date.  Daily
and monthly active users are kept exact however late an event arrives, by
recounting only the days and months each load touched.
"""

from shoal.session import configure, work_dir

__all__ = ["configure", "work_dir"]

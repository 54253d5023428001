"""Each day's users as bitmaps, from which any range of dates is counted exactly.

Counts of days can't be added up, since a user may come on several days, but sets can be united.  User ids are
small dense numbers, so a bitmap of 32,768 ids (4 KB) holds most days whole, and a range of a year reads a few
hundred of them however many events it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER_SETS_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType(), True),
        T.StructField("bucket", T.LongType(), True),
        T.StructField("users", T.BinaryType(), True),
        T.StructField("event_month", T.DateType(), True),
    ]
)


def daily_sets(user_days: DataFrame) -> DataFrame:
    """``(event_date, bucket, users, event_month)``: one bitmap per day and block of user ids."""
    bucket = F.bitmap_bucket_number("distinct_id").alias("bucket")
    sets = user_days.groupBy("event_date", bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position("distinct_id")).alias("users"))
    return sets.withColumn("event_month", F.trunc("event_date", "month"))


def users_in_ranges(sets: DataFrame, ranges: DataFrame) -> DataFrame:
    """``(start_date, end_date, active_users)`` for each distinct range, both ends included.

    Ranges are unfolded to days, at most one row per calendar day each, so they meet the sets by equal keys
    and only their months are read.  A range without users, or one that ends before it starts, counts 0.
    """
    wanted = ranges.select("start_date", "end_date").distinct()
    days = wanted.where("start_date <= end_date").withColumn("event_date", F.explode(F.sequence("start_date", "end_date")))
    days = days.withColumn("event_month", F.trunc("event_date", "month"))
    united = (
        sets.join(F.broadcast(days), ["event_month", "event_date"])
        .groupBy("start_date", "end_date", "bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("n"))
    )
    counted = united.groupBy("start_date", "end_date").agg(F.sum("n").alias("n"))
    return wanted.join(counted, ["start_date", "end_date"], "left").select(
        "start_date", "end_date", F.coalesce("n", F.lit(0)).alias("active_users")
    )

"""Device monitoring sessions: runs of records with no silence longer than a gap.

Sorting each device's records would put a hot device (a gateway can carry a
third of the feed) in one task. Instead, time is cut into buckets one gap wide:

* inside a bucket all records are less than a gap apart, so a bucket never
  splits a session and only its first time, last time and count matter;
* a bucket continues the session of the bucket right before it when its first
  time is at most a gap after that bucket's last time; any earlier bucket is
  more than a gap away.

Records reduce to (device, bucket) summaries with map-side merged aggregates;
only the summaries, whose number is bounded by time span / gap per device, are
ordered per device to number the sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bucket_summary(events: DataFrame, gap_minutes: int = 10, keys: tuple = ("device",)) -> DataFrame:
    """(keys, bucket, first, last, records) from (keys, timestamp) rows."""
    gap_ms = gap_minutes * 60_000
    return events.groupBy(
        *keys, F.floor(F.unix_millis("timestamp") / F.lit(gap_ms)).alias("bucket")
    ).agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("records"),
    )


def merge_buckets(buckets: DataFrame) -> DataFrame:
    """Combine bucket summaries of the same (device, bucket)."""
    return buckets.groupBy("device", "bucket").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("records").alias("records")
    )


def sessions_from_buckets(buckets: DataFrame, gap_minutes: int = 10, keys: tuple = ("device",)) -> DataFrame:
    """Sessions (keys, session_start, session_end, records) from bucket summaries."""
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    order = Window.partitionBy(*keys).orderBy("bucket")
    starts = (
        buckets.withColumn("prev_bucket", F.lag("bucket").over(order))
        .withColumn("prev_last", F.lag("last").over(order))
        .withColumn(
            "starts",
            F.when(
                F.col("prev_bucket").isNull()
                | (F.col("prev_bucket") != F.col("bucket") - 1)
                | (F.col("first") > F.col("prev_last") + gap),
                1,
            ).otherwise(0),
        )
        .withColumn(
            "session",
            F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    )
    return starts.groupBy(*keys, "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("records").cast("bigint").alias("records"),
    ).drop("session")


def bucket_sessions(buckets: DataFrame, gap_minutes: int = 10, keys: tuple = ("device",)) -> DataFrame:
    """Each (keys, bucket) with the start and end of the session it belongs to.

    One row per non-empty bucket, so the mapping is as large as the bucket summary.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    order = Window.partitionBy(*keys).orderBy("bucket")
    numbered = (
        buckets.withColumn("prev_bucket", F.lag("bucket").over(order))
        .withColumn("prev_last", F.lag("last").over(order))
        .withColumn(
            "starts",
            F.when(
                F.col("prev_bucket").isNull()
                | (F.col("prev_bucket") != F.col("bucket") - 1)
                | (F.col("first") > F.col("prev_last") + gap),
                1,
            ).otherwise(0),
        )
        .withColumn("session", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    per_session = Window.partitionBy(*keys, "session")
    return numbered.select(
        *keys,
        "bucket",
        F.min("first").over(per_session).alias("session_start"),
        F.max("last").over(per_session).alias("session_end"),
    )


def device_sessions(events: DataFrame, gap_minutes: int = 10, keys: tuple = ("device",)) -> DataFrame:
    """Sessions of (keys, timestamp) rows, computed in batch."""
    return sessions_from_buckets(bucket_summary(events, gap_minutes, keys), gap_minutes, keys)


def gaps_between(events: DataFrame, gap_minutes: int, keys: tuple) -> DataFrame:
    """Silences longer than ``gap_minutes`` between consecutive events of each key.

    They are exactly the spaces between consecutive sessions, so only sessions
    (bounded by time span / gap per key) are ordered per key.
    """
    sessions = device_sessions(events, gap_minutes, keys)
    order = Window.partitionBy(*keys).orderBy("session_start")
    return (
        sessions.withColumn("next_start", F.lead("session_start").over(order))
        .where(F.col("next_start").isNotNull())
        .select(*keys, F.col("session_end").alias("last_before"), F.col("next_start").alias("first_after"))
    )

"""How long requests would queue if each channel posted one at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MS = 60_000


def single_poster_starts(posts: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """Add ``start_ms``: when a channel's only poster gets to each post.

    ``posts`` has ``channel``, ``reply_id``, ``received_ms`` and ``busy_ms``, how long the
    post lasts. Posts are taken by ``received_ms``, then ``reply_id``. A poster ends its nth
    post at the greatest, over all posts up to it, of the time one was received plus what that
    post and those after it last. Such a maximum can be taken within blocks of ``block_ms``
    first, so only blocks are sorted, and the few rows that sum them up are added along
    each channel.
    """
    blocks = posts.withColumn("_block", F.expr(f"received_ms div {int(block_ms)}"))
    so_far = Window.partitionBy("channel", "_block").orderBy("received_ms", "reply_id")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    # _work: what the block's posts last, up to this one; _idle_until + _work: its end if nothing waits before the block
    placed = blocks.withColumn("_work", F.sum("busy_ms").over(so_far)).withColumn(
        "_idle_until", F.max(F.col("received_ms") - F.col("_work") + F.col("busy_ms")).over(so_far)
    )
    along = Window.partitionBy("channel").orderBy("_block")
    sums = (
        placed.groupBy("channel", "_block")
        .agg(F.max("_work").alias("_work"), F.max("_idle_until").alias("_idle_until"))
        .withColumn("_before", F.sum("_work").over(along.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_work"))
    )
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    free = F.max(F.col("_idle_until") - F.col("_before")).over(earlier) + F.col("_before")
    entered = sums.select("channel", "_block", free.alias("_free_ms"))
    start = F.greatest("_free_ms", "_idle_until") + F.col("_work") - F.col("busy_ms")
    return placed.join(entered, ["channel", "_block"]).select(*posts.columns, start.alias("start_ms"))


def single_poster_waits(replies: DataFrame, stamps: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """Per channel and hour of receipt: posts, how long they last, their waits and the backlog.

    Posts without an answer time or a receive stamp are left out. ``backlog`` counts the posts
    received by the end of the hour that have not started by then.
    """
    posts = replies.where(F.col("answered_ms").isNotNull()).select(
        "reply_id", "channel", F.greatest(F.col("answered_ms") - F.col("sent_ms"), F.lit(0)).alias("busy_ms")
    )
    stamped = posts.join(stamps.select("reply_id", "received_ms").where(F.col("received_ms").isNotNull()), "reply_id")
    waits = single_poster_starts(stamped, block_ms).withColumn("wait_ms", F.col("start_ms") - F.col("received_ms"))

    def event(time: str, **values):
        hour = F.date_trunc("hour", F.timestamp_millis(time)).alias("hour")
        named = [values.get(c, F.lit(None)).cast("bigint").alias(c) for c in ("posts", "started", "busy_ms", "wait_ms")]
        return F.struct(hour, *named)

    received = event("received_ms", posts=F.lit(1), busy_ms=F.col("busy_ms"), wait_ms=F.col("wait_ms"))
    hours = (
        waits.select("channel", F.inline(F.array(received, event("start_ms", started=F.lit(1)))))
        .groupBy("channel", "hour")
        .agg(
            F.count("posts").alias("posts"),
            F.count("started").alias("started"),
            F.sum("busy_ms").alias("busy_ms"),
            F.avg("wait_ms").alias("mean_wait_ms"),
            F.max("wait_ms").alias("max_wait_ms"),
        )
    )
    by_now = Window.partitionBy("channel").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return (
        hours.withColumn("backlog", F.sum(F.col("posts") - F.col("started")).over(by_now))
        .where(F.col("posts") > 0)
        .drop("started")
    )

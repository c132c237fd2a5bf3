"""Outages of prediction services: runs of failed posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocoline.operators import replies as P
from tocoline.operators import runs as RU

BLOCK_MS = 60_000


def scoring_outages(replies: DataFrame, min_failures: int = 2, block_ms: int = BLOCK_MS) -> DataFrame:
    """Maximal runs of at least ``min_failures`` failed posts to one endpoint.

    A post fails without an answer or with an error status; any other reply shows that the
    service is up. ``outage_end`` is the time of the post that ended the run, NULL if none
    did. ``unanswered`` counts the requests of the outage that never got a usable answer.
    Posts are ordered within blocks of ``block_ms`` only, as a few endpoints get them all.
    """
    posts = P.with_failure_reason(replies).select(
        "endpoint", "reply_id", "sent_ms", *P.REQUEST_KEY, "reason",
        F.expr(f"sent_ms div {int(block_ms)}").alias("block"),
    )
    up = ~F.coalesce(F.col("reason").isin("no_answer", "http_error"), F.lit(False))
    marked = RU.in_pieces(posts, ["endpoint"], "block", ["sent_ms", "reply_id"], up)
    pieces = RU.pieces_of_runs(marked, ["endpoint"], "block", ["sent_ms", "reply_id"])
    numbered = RU.numbered(pieces, ["endpoint"], "block")
    outages = RU.joined_runs(numbered, ["endpoint"]).where(F.col("events") >= min_failures)

    # The failed posts are few beside the others; each finds its run by its piece.
    failed = RU.join_with_nulls(
        marked.where(~F.col("breaks")).select("endpoint", "block", "piece", *P.REQUEST_KEY),
        numbered.select("endpoint", "block", "piece", "run"),
        ["endpoint", "block", "piece"],
    )
    requests = failed.select("endpoint", "run", *P.REQUEST_KEY).distinct()
    answered = posts.where(F.col("reason").isNull()).select(*P.REQUEST_KEY).distinct()
    left = requests.join(answered.withColumn("answered", F.lit(1)).hint("merge"), P.REQUEST_KEY, "left")
    counts = left.groupBy("endpoint", "run").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("answered").isNull()).alias("unanswered")
    )
    return RU.join_with_nulls(outages, counts, ["endpoint", "run"]).select(
        "endpoint",
        F.col("first.reply_id").alias("first_reply_id"),
        F.timestamp_millis("first.sent_ms").alias("outage_start"),
        F.timestamp_millis("ended_by.sent_ms").alias("outage_end"),
        F.col("events").alias("failed_posts"),
        "requests",
        "unanswered",
    )

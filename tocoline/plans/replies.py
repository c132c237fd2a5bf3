"""Jobs over recorded service replies: stamping, result lines, failures and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocoline import configure, work_dir
from tocoline.operators import replies as P
from tocoline.operators import routes as R
from tocoline.sources.tables import read_table

K = P.REQUEST_KEY
PERCENTILE_ACCURACY = 1000  # rank error at most 1/1000 of the group


def replies_table(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "service_replies")


def routes_of(spark: SparkSession, folder: str):
    return R.load_routes(read_table(spark, folder, "channel_routes"))


def stamped_replies(spark: SparkSession, folder: str) -> DataFrame:
    return P.stamp_responses(replies_table(spark, folder), routes_of(spark, folder))


def stamp_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable answer stamped with its arrival clock under the channel's key."""
    return stamped_replies(spark, folder).select(
        "reply_id", *K, "response", "prediction_received_time"
    )


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The job's result line of every stamped answer."""
    lines = P.log_results(stamped_replies(spark, folder), routes_of(spark, folder))
    return lines.select("reply_id", "channel", "line")


def log_results(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the result lines to a text sink (one line per row) and return them.

    Answers are rendered once: the rows are written, and the text is made from them.
    ``output`` defaults to a fresh folder under the session's work folder.
    """
    work = work_dir(spark, "result-lines")
    log_lines(spark, folder).write.parquet(f"{work}/rows")
    lines = spark.read.parquet(f"{work}/rows")
    write_log_lines(lines, output or f"{work}/lines")
    return lines


def write_log_lines(lines: DataFrame, path: str) -> None:
    """Write result lines to a text sink, one line per row."""
    lines.select("line").write.mode("errorifexists").text(path)


def reply_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Answers that would stop the job: none, an HTTP error, or not a JSON object."""
    return (
        P.with_failure_reason(replies_table(spark, folder))
        .where(F.col("reason").isNotNull())
        .select("reply_id", *K, "status", "body", "reason")
    )


def reply_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replies per channel and HTTP status (no answer as its own group)."""
    return (
        replies_table(spark, folder)
        .groupBy("channel", "status")
        .agg(
            F.count(F.lit(1)).alias("replies"),
            F.count_distinct("topic", "partition", "offset").alias("requests"),
            F.count_distinct("endpoint").alias("endpoints"),
        )
    )


def prediction_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Service latency per channel, from request sent to answer received."""
    latency = (F.col("answered_ms") - F.col("sent_ms")).alias("latency_ms")
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        replies_table(spark, folder)
        .where(F.col("answered_ms").isNotNull())
        .select("channel", latency)
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("replies"),
            F.avg("latency_ms").alias("mean_ms"),
            q.alias("q"),
            F.max("latency_ms").alias("max_ms"),
        )
        .select(
            "channel",
            "replies",
            "mean_ms",
            F.col("q")[0].alias("p50_ms"),
            F.col("q")[1].alias("p95_ms"),
            F.col("q")[2].alias("p99_ms"),
            "max_ms",
        )
    )


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Integer scores 0-99 of usable answers, per channel, in buckets of ten."""
    scored = P.accepted_replies(replies_table(spark, folder)).select(
        "channel", P.integer_score(F.col(P.BODY_VARIANT)).alias("score")
    )
    return (
        scored.where(F.col("score").between(0, 99))
        .groupBy("channel", F.floor(F.col("score") / 10).cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("replies"))
    )


def stamp_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Usable answers already holding the stamp key, with the value the stamp overwrites."""
    conflicts = P.stamp_key_conflicts(replies_table(spark, folder), routes_of(spark, folder))
    return conflicts.select("reply_id", "channel", "previous", "stamped")


def duplicate_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Requests answered usefully more than once."""
    return (
        P.accepted_replies(replies_table(spark, folder))
        .groupBy(*K)
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.min("answered_ms").alias("first_answered_ms"),
            F.max("answered_ms").alias("last_answered_ms"),
            F.count_distinct("body").alias("distinct_bodies"),
        )
        .where(F.col("answers") >= 2)
    )


def reply_retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: requests with a failed post, how many recovered, after how many attempts and how long."""
    return P.retry_outcomes(replies_table(spark, folder))


def scoring_throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute and channel: requests posted, usable answers and mean latency."""
    return P.posts_per_minute(replies_table(spark, folder))


def classify_posts(spark: SparkSession, folder: str) -> DataFrame:
    """First posts, retries and posts of records that were received again."""
    return P.classify_posts(replies_table(spark, folder), read_table(spark, folder, "request_stamps"))


def chosen_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Per request key, the answer the job keeps (latest usable one)."""
    return P.chosen_answers(stamped_replies(spark, folder))


# DuckDB SQL stating what reply_status_summary returns.
REPLIES_PER_STATUS_SQL = """
SELECT channel, status, count(*) AS replies,
       count(DISTINCT topic || '/' || "partition" || '/' || "offset") AS requests,
       count(DISTINCT endpoint) AS endpoints
FROM service_replies GROUP BY channel, status
"""

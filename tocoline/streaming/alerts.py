"""Alerts on devices whose answers keep scoring high, updated while answers arrive.

Requests and answers are two streams that may come in any order and far apart. Both are
kept in a table by offset block, where each micro-batch looks for the counterparts of what
it brings, so nothing waits in streaming state. Joined answers are kept in a second table,
and beside it, for each minute, the pieces of runs of high scores. A micro-batch rewrites
both for the days and buckets of devices that it touches; alerts are read by joining the
pieces along each device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tocoline.functions.text import decode_utf8
from tocoline.operators import messages as M
from tocoline.operators import reconcile as X
from tocoline.operators import replies as P
from tocoline.operators import runs as RU
from tocoline.session import path_exists
from tocoline.streaming import tables as TB

BUCKETS = 16
_KEYS = ["device", "channel"]
_LAYOUT = ["day", "bucket"]
_ORDER = ["timestamp", "partition", "offset"]
_OF_REQUEST = ["device", "timestamp", *_LAYOUT]
_OF_ANSWER = ["reply_id", "answered_ms", "score"]


def _requests(records: DataFrame) -> DataFrame:
    """Request keys of keyed records, with their device and Kafka time."""
    keyed = M.input_records(records).where(F.col("key").isNotNull())
    found = X.record_channels(keyed).select(
        "topic", "partition", "offset", F.explode("channels").alias("channel"),
        decode_utf8(F.col("key")).alias("device"), "timestamp",
    )
    return found.withColumns(
        {"day": F.to_date("timestamp"), "bucket": F.pmod(F.xxhash64(*_KEYS), F.lit(BUCKETS)).cast("int")}
    )


def _latest(answers: DataFrame) -> DataFrame:
    """One row per request, with the answer that arrived last."""
    rest = [c for c in answers.columns if c not in P.REQUEST_KEY]
    best = F.max_by(F.struct(*rest), F.struct("answered_ms", "reply_id"))
    return answers.groupBy(*P.REQUEST_KEY).agg(best.alias("a")).select(*P.REQUEST_KEY, "a.*")


def _joined(spark: SparkSession, batch: DataFrame, seen: str, name: str) -> DataFrame:
    """Keep the requests and answers of ``batch`` in ``seen``; pairs of which either is new.

    A repeated micro-batch, known by its ``name``, replaces its own rows.
    """
    rows = TB.with_block(batch.where("partition is not null and offset is not null"))
    layout = ["asked", "partition", TB.BLOCK]
    rows.repartition(*layout).write.mode("overwrite").partitionBy(*layout).parquet(f"{seen}/batch={name}")
    schema = rows.withColumn("batch", F.lit(name)).schema
    new = F.col("batch") == name
    near = TB.touched_blocks(spark, seen, spark.read.schema(schema).parquet(seen).where(new), schema)
    requests = near.where("asked").select(*P.REQUEST_KEY, *_OF_REQUEST, new.alias("new_request"))
    answers = near.where("not asked").select(*P.REQUEST_KEY, *_OF_ANSWER, new.alias("new_answer"))
    either = F.col("new_request") | F.col("new_answer")
    return requests.join(answers, P.REQUEST_KEY).where(either).drop("new_request", "new_answer")


def _stored(spark: SparkSession, answers: str, schema: StructType, touched: DataFrame) -> DataFrame:
    """The ``answers`` kept for the days and buckets of ``touched``."""
    days = [r.day for r in touched.select("day").distinct().collect()]
    kept = spark.read.schema(schema).parquet(answers).where(F.col("day").isin(days))
    return kept.join(F.broadcast(touched), _LAYOUT, "left_semi")


def _replace(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Write the days and buckets that ``rows`` has in place of those of ``table``."""
    # few files a bucket; a bucket that one device fills is split
    TB.replace_parts(spark, table, rows.hint("rebalance", *_LAYOUT), _LAYOUT)


def watch_scores(
    records: DataFrame,
    replies: DataFrame,
    table: str,
    checkpoint: str,
    min_score: int = 80,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the answers of all scored requests, and their runs of high scores, under ``table``.

    ``records`` and ``replies`` are streams of topic records and of service replies.
    Repeating a micro-batch changes nothing.
    """
    spark = records.sparkSession
    score = P.integer_score(F.col(P.BODY_VARIANT))
    answers = P.accepted_replies(replies).select(
        *P.REQUEST_KEY, "reply_id", "answered_ms", F.when(score.between(0, 99), score.cast("int")).alias("score")
    )
    known = _requests(records).withColumn("asked", F.lit(True)).unionByName(
        answers.withColumn("asked", F.lit(False)), allowMissingColumns=True
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        for part in ("answers", "pieces"):
            TB.finish_replacing(spark, f"{table}/{part}", _LAYOUT)
        name = f"{TB.stream_id(spark, checkpoint)}-{batch_id}"
        found = _joined(spark, batch, f"{table}/seen", name).persist()
        try:
            touched = found.select(*_LAYOUT).distinct()
            merged = found
            if path_exists(spark, f"{table}/answers"):
                merged = found.unionByName(_stored(spark, f"{table}/answers", found.schema, touched))
            _replace(spark, _latest(merged), f"{table}/answers")
            stored = _stored(spark, f"{table}/answers", found.schema, touched)
            scored = stored.where(F.col("score").isNotNull()).withColumn("minute", F.date_trunc("minute", "timestamp"))
            keys = [*_KEYS, *_LAYOUT]
            marked = RU.in_pieces(scored, keys, "minute", _ORDER, F.col("score") < min_score)
            pieces = RU.pieces_of_runs(marked, keys, "minute", _ORDER, F.col("score"))
            _replace(spark, pieces, f"{table}/pieces")
        finally:
            found.unpersist()

    writer = known.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def sustained_score_alerts(spark: SparkSession, table: str, min_answers: int = 3) -> DataFrame:
    """Runs of at least ``min_answers`` high scores in a row, as the table stands."""
    pieces = RU.numbered(spark.read.parquet(f"{table}/pieces").drop(*_LAYOUT), _KEYS, "minute")
    return (
        RU.joined_runs(pieces, _KEYS)
        .where(F.col("events") >= min_answers)
        .select(
            "device", "channel", "first.partition", "first.offset", F.col("first.timestamp").alias("alert_start"),
            F.col("last.timestamp").alias("alert_end"), F.col("events").alias("answers"), F.col("peak").alias("max_score"),
        )
    )

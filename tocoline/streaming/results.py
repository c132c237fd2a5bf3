"""One result per message from its separately scored channels, while answers arrive.

Records and answers are one stream of partial results. Each fills in what it knows of its
message in a keyed table, and filling in is the same in any order, so an answer may come
long after its record, or before it, and nothing waits in streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocoline.config import CHANNEL_CODES
from tocoline.functions.text import decode_utf8
from tocoline.operators import archive as A
from tocoline.operators import messages as M
from tocoline.operators import reconcile as X
from tocoline.operators import replies as P
from tocoline.streaming import jobs as SJ
from tocoline.streaming import tables as TB

_ANSWER = "struct<answered_ms:bigint,reply_id:bigint,response:string>"
_KNOWN = ["device", "channels", *CHANNEL_CODES]


def _of_records(records: DataFrame) -> DataFrame:
    """What records tell: device and requested channels; rejected ones keep their bytes."""
    checked = X.with_channels(M.check_messages(M.decode_values(M.input_records(records))))
    return checked.select(
        *A.RECORD_KEY, "timestamp", "error", F.when(F.col("error").isNotNull(), F.col("value")).alias("value"),
        decode_utf8(F.col("key")).alias("device"), "channels",
        *[F.lit(None).cast(_ANSWER).alias(c) for c in CHANNEL_CODES],
    )


def _of_replies(replies: DataFrame, routes) -> DataFrame:
    """What usable answers tell: the stamped answer of their channel."""
    answer = F.struct("answered_ms", "reply_id", "response").cast(_ANSWER)
    return P.stamp_responses(replies, routes).select(
        *A.RECORD_KEY, *[F.when(F.col("channel") == c, answer).alias(c) for c in CHANNEL_CODES]
    )


def _merged(rows: DataFrame) -> DataFrame:
    # The greatest answer is the latest, then that with the greatest id; a missing time is least.
    return rows.groupBy(*A.RECORD_KEY).agg(*[F.max(c).alias(c) for c in _KNOWN])


def collect_results(
    records: DataFrame,
    replies: DataFrame,
    routes,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keep what is known of each message's results under ``table``; see :func:`message_results`.

    ``records`` and ``replies`` are streams of topic records and of service replies. Rejected
    records go to ``quarantine``. Repeating a micro-batch changes nothing.
    """
    spark = records.sparkSession
    known = _of_records(records).unionByName(_of_replies(replies, routes), allowMissingColumns=True)

    def update(batch: DataFrame, batch_id: int) -> None:
        stream = TB.stream_id(spark, checkpoint)
        batch = batch.persist()
        try:
            rejected = batch.where(F.col("error").isNotNull()).select(*SJ.QUARANTINE_COLUMNS)
            rejected.write.mode("overwrite").parquet(SJ.batch_folder(quarantine, stream, batch_id))
            TB.merge_blocks(spark, table, batch.where(F.col("error").isNull()).select(*A.RECORD_KEY, *_KNOWN), _merged)
        finally:
            batch.unpersist()

    writer = known.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return SJ.start(SJ.with_trigger(writer, available_now, interval), name)


def message_results(spark: SparkSession, table: str) -> DataFrame:
    """One row for each message with a request: its channels' answers, and whether all are there."""
    requested = TB.read_keyed(spark, table).where(F.size("channels") > 0)
    answers = [F.when(F.array_contains("channels", c), F.col(c)).alias(c) for c in CHANNEL_CODES]
    found = requested.select(*A.RECORD_KEY, "device", F.size("channels").cast("bigint").alias("requested"), *answers)
    answered = sum(F.col(c).isNotNull().cast("bigint") for c in CHANNEL_CODES)
    complete = F.col("answered") == F.col("requested")
    return found.withColumn("answered", answered).select(
        *A.RECORD_KEY, "device", *[F.col(c)["response"].alias(c) for c in CHANNEL_CODES],
        "requested", "answered", complete.alias("complete"),
        F.when(complete, F.greatest(*[F.col(c)["answered_ms"] for c in CHANNEL_CODES])).alias("completed_ms"),
    )

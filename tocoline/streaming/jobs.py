"""Structured Streaming jobs: the scoring feed, quarantine, counts, sessions, state.

Each job takes a streaming DataFrame of topic records (from
:func:`tocoline.sources.records.read_topic` or a file stream of archived
records), output folders and a checkpoint folder, and returns the started
``StreamingQuery``. Restarting with the same checkpoint resumes where the last
committed micro-batch ended.

Side effects in ``foreachBatch`` are made idempotent: every write of batch
``n`` goes to a place owned by batch ``n`` (a version folder or an
insert-if-absent merge), so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocoline.config import CHANNEL_CODES, INPUT_TOPIC
from tocoline.functions import jsontext as J
from tocoline.functions.text import decode_utf8
from tocoline.operators import messages as M
from tocoline.operators import posting as PO
from tocoline.operators import replies as P
from tocoline.operators import routes as R
from tocoline.operators import scoring as SC
from tocoline.operators import sessions as SS
from tocoline.session import path_exists
from tocoline.streaming import tables as TB

REQUEST_COLUMNS = ["topic", "partition", "offset", *M.PAIR_COLUMNS, "payload"]
REQUEST_KEY = ["topic", "partition", "offset", "channel"]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "timestamp", "error", "value"]


def with_trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start(writer, name: str | None):
    if name:
        writer = writer.queryName(name)
    return writer.start()


def checked_stream(records: DataFrame, topic: str = INPUT_TOPIC) -> DataFrame:
    """Input-topic records of a stream, decoded and validated."""
    return M.check_messages(M.decode_values(M.input_records(records, topic)))


def requests_of_checked(checked: DataFrame, on_error: str, clock: Column | None = None) -> DataFrame:
    parsed = M.parse_checked(M.enforce(checked, on_error))
    return M.build_requests(M.split_channels(M.stamp_received(parsed, clock)))


def batch_folder(table: str, stream: str, batch_id: int) -> str:
    """Where a micro-batch's rows go: apart from those of other streams."""
    return f"{table}/stream={stream}/batch={batch_id}"


def stream_requests_to_table(
    records: DataFrame,
    table: str,
    checkpoint: str,
    on_error: str = "fail",
    quarantine: str | None = None,
    available_now: bool = False,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append scoring requests to a Parquet table, exactly once per record copy.

    ``fail``: a file sink (its commit log makes each micro-batch land once) and a
    rejected record stops the query. ``quarantine``: each micro-batch is validated
    once (persisted), requests go to ``table`` and rejected records to ``quarantine``,
    each into a folder of the checkpoint and batch, overwritten if the batch is replayed.
    """
    checked = checked_stream(records)
    if on_error == "fail":
        out = requests_of_checked(checked, "fail").select(*REQUEST_COLUMNS)
        writer = out.writeStream.format("parquet").option("path", table).option(
            "checkpointLocation", checkpoint
        ).outputMode("append")
        return start(with_trigger(writer, available_now, interval), name)
    if on_error != "quarantine" or quarantine is None:
        raise ValueError("quarantine mode needs a quarantine folder")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stream = TB.stream_id(batch.sparkSession, checkpoint)
        batch = batch.persist()
        try:
            requests_of_checked(batch, "quarantine").select(*REQUEST_COLUMNS).write.mode(
                "overwrite"
            ).parquet(batch_folder(table, stream, batch_id))
            M.rejected(batch).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
                batch_folder(quarantine, stream, batch_id)
            )
        finally:
            batch.unpersist()

    writer = checked.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(with_trigger(writer, available_now, interval), name)


def quarantine_bad_messages(
    records: DataFrame,
    accepted: str,
    quarantine: str,
    checkpoint: str,
    on_error: str = "fail",
    available_now: bool = False,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Split the feed: accepted messages onward, rejected records to a quarantine table.

    In ``fail`` mode the first rejected record stops the query before its
    micro-batch writes anything.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stream = TB.stream_id(batch.sparkSession, checkpoint)
        batch = batch.persist()
        try:
            good = M.parse_checked(M.enforce(batch, on_error))
            stamped = M.stamp_received(good)
            stamped.select(
                "topic", "partition", "offset", "timestamp", "start_time", "component", "kafka_receive_time"
            ).write.mode("overwrite").parquet(batch_folder(accepted, stream, batch_id))
            M.rejected(batch).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
                batch_folder(quarantine, stream, batch_id)
            )
        finally:
            batch.unpersist()

    writer = checked_stream(records).writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    return start(with_trigger(writer, available_now, interval), name)


def requests_per_minute(
    records: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Running count of channel pairs per channel and minute of Kafka time.

    A streaming aggregation in update mode: each micro-batch emits the minutes
    it changed, merged into a versioned table keyed by (stream, minute, channel), which
    :func:`minute_counts` adds up: a new checkpoint counts on beside the old one. No
    watermark, so late records still count in their own minute; the state is one
    counter per minute and channel.
    """
    pairs = M.split_channels(
        M.parse_checked(M.enforce(checked_stream(records), "quarantine")).withColumn(
            "kafka_receive_time", F.lit(None).cast("bigint")
        )
    )
    counts = pairs.groupBy(F.date_trunc("minute", "timestamp").alias("minute"), "channel").agg(
        F.count(F.lit(1)).alias("pairs")
    )
    spark = records.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stream = TB.stream_id(spark, checkpoint)
        rows = batch.withColumn("stream", F.lit(stream)).withColumn("_new", F.lit(1))
        TB.merge_versioned(spark, table, rows, batch_id, _newest_count, stream)

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    return start(with_trigger(writer, available_now, interval), name)


def _newest_count(df: DataFrame) -> DataFrame:
    # Update mode emits the full running count of each changed key: the new row wins.
    newest = F.max_by(F.col("pairs"), F.col("_new"))
    return df.fillna({"_new": 0}).groupBy("stream", "minute", "channel").agg(newest.alias("pairs"))


def minute_counts(spark: SparkSession, table: str) -> DataFrame:
    """Channel pairs per minute and channel, over all streams that counted into ``table``."""
    counts = TB.read_versioned(spark, table)
    return counts.groupBy("minute", "channel").agg(F.sum("pairs").alias("pairs"))


def device_session_buckets(
    records: DataFrame,
    table: str,
    checkpoint: str,
    gap_minutes: int = 10,
    available_now: bool = False,
    interval: str | None = None,
    name: str | None = None,
    seen: str | None = None,
) -> StreamingQuery:
    """Maintain per-device gap-sized time buckets (first, last, count) from a stream.

    Sessions are read from the bucket table with
    :func:`tocoline.operators.sessions.sessions_from_buckets`. Late records
    simply update their bucket. With ``seen`` (a record-keyed table), repeated
    copies of a record count once: each micro-batch inserts its coordinates if
    absent and summarises only the records it saw first, so the cost follows the
    batch and no streaming state grows with the feed. A live topic delivers each
    offset once and needs no ``seen`` table.
    """
    stream = M.input_records(records).where(F.col("key").isNotNull()).select(
        "topic", "partition", "offset", decode_utf8(F.col("key")).alias("device"), "timestamp"
    )
    spark = records.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stream = TB.stream_id(spark, checkpoint)
        if seen is not None:
            tag = f"{stream}-{batch_id}"
            batch = TB.insert_if_absent(spark, seen, batch, ["topic", "partition", "offset"], tag)
        summary = SS.bucket_summary(batch.select("device", "timestamp"), gap_minutes)
        TB.merge_versioned(spark, table, summary, batch_id, SS.merge_buckets, stream)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(with_trigger(writer, available_now, interval), name)


LATEST_STATE_ORDER = ["last_seen", "partition", "offset"]


def latest_state_rows(checked: DataFrame) -> DataFrame:
    """Per accepted record with a key: device, time, coordinates and forwarded readings."""
    parsed = M.parse_checked(checked.where(F.col("error").isNull() & F.col("key").isNotNull()))
    comp = F.col("component")
    readings = [J.last_field(comp, ch, "hr").alias(ch) for ch in CHANNEL_CODES]
    return parsed.select(
        decode_utf8(F.col("key")).alias("device"),
        F.col("timestamp").alias("last_seen"),
        "partition",
        "offset",
        *readings,
        J.last_field(comp, "utrine", "value").alias("uterine"),
        F.col("start_time").alias("kafka_start_time"),
    )


def latest_per_device(rows: DataFrame) -> DataFrame:
    """One row per device: greatest (last_seen, partition, offset)."""
    cols = [c for c in rows.columns if c != "device"]
    best = F.max_by(F.struct(*cols), F.struct(*LATEST_STATE_ORDER))
    return rows.groupBy("device").agg(best.alias("s")).select("device", "s.*")


def device_latest_state(
    records: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Upsert each device's latest accepted message into a keyed state table."""
    spark = records.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = latest_per_device(latest_state_rows(batch))
        TB.merge_versioned(spark, table, rows, batch_id, latest_per_device, TB.stream_id(spark, checkpoint))

    writer = checked_stream(records).writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    return start(with_trigger(writer, available_now, interval), name)


def upsert_scoring_requests_batch(spark: SparkSession, table: str, requests: DataFrame) -> None:
    """Merge one batch of requests: insert keys not yet present, leave present ones."""
    TB.insert_if_absent(spark, table, requests.select(*REQUEST_COLUMNS), REQUEST_KEY)


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


class StoppedByAnswer(RuntimeError):
    """A prediction service gave no usable answer; the message names where each partition stopped."""


def score_monitor_stream(
    records: DataFrame,
    routes,
    results: str,
    lines: str,
    checkpoint: str,
    posts: str | None = None,
    transport_factory=None,
    on_error: str | None = None,
    quarantine: str | None = None,
    on_failure: str = "stop",
    max_posts: int = 1,
    max_in_flight: int = 4,
    available_now: bool = False,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """The whole job: split each micro-batch, post every pair, stamp and log answers.

    A micro-batch's requests are written under ``posts`` (default: beside the checkpoint) once, with their receive stamps,
    and every post is logged there as it ends (see :mod:`tocoline.operators.posting`). A
    repeated micro-batch posts only what has no usable answer yet. Posts with their stamped
    answers go to ``results``, the lines of answers to ``lines``, each in a folder of the
    stream and micro-batch.

    ``on_failure="stop"``: the first record without a usable answer stops the job. Results
    up to it are kept in every partition, and a restart goes on there; requests after it
    may have been posted, and their answers wait in the log. ``"continue"`` carries on.
    ``on_error="fail"`` stops at the first rejected record, before anything is posted;
    ``"quarantine"``, the default if that folder is given, sets them aside there.
    """
    on_error = on_error or ("quarantine" if quarantine else "fail")
    if on_error == "quarantine" and not quarantine:
        raise ValueError("quarantine mode needs a quarantine folder")
    if on_failure not in ("stop", "continue"):
        raise ValueError(f"on_failure must be 'stop' or 'continue', not {on_failure!r}")
    posts = posts or checkpoint.rstrip("/") + "-posts"
    factory = transport_factory or SC.HttpTransport
    enabled = R.enabled_routes(routes)
    spark = records.sparkSession

    def write_requests(batch: DataFrame, path: str, rejects: str) -> None:
        batch = batch.persist()
        try:
            if on_error == "quarantine":
                M.rejected(batch).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(rejects)
            requests = requests_of_checked(batch, on_error).select(*REQUEST_COLUMNS)
            R.route_requests(requests, enabled).write.mode("overwrite").parquet(path)
        finally:
            batch.unpersist()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stream = TB.stream_id(spark, checkpoint)
        written = batch_folder(f"{posts}/requests", stream, batch_id)
        if not path_exists(spark, f"{written}/_SUCCESS"):
            write_requests(batch, written, batch_folder(quarantine or "", stream, batch_id))
        log = batch_folder(f"{posts}/log", stream, batch_id)
        scored = PO.score_with_log(
            spark.read.parquet(written), log, partial(PO.HttpPost, factory), max_posts, max_in_flight, again=True
        )
        outcomes = P.with_outcome(scored, enabled)
        stops = P.stopping_points(outcomes).collect() if on_failure == "stop" else []
        if stops:  # at most one row for each partition of the topic
            outcomes = P.until_failure(outcomes, spark.createDataFrame(stops))
        target = batch_folder(results, stream, batch_id)
        outcomes.write.mode("overwrite").partitionBy("channel").parquet(target)
        answered = spark.read.schema(outcomes.schema).parquet(target).where("outcome = 'answered'")
        P.log_results(answered, enabled).select("line").write.mode("overwrite").text(
            batch_folder(lines, stream, batch_id)
        )
        if stops:
            places = "; ".join(f"{s.topic}/{s.partition}/{s.offset} {s.channel}: {s.outcome}" for s in stops)
            raise StoppedByAnswer(places)

    writer = checked_stream(records).writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    return start(with_trigger(writer, available_now, interval), name)

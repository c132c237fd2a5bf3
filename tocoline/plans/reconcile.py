"""Jobs that reconcile scoring requests with recorded service replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocoline import configure, work_dir
from tocoline.operators import messages as M
from tocoline.operators import monitoring as T
from tocoline.operators import reconcile as X
from tocoline.operators import replies as P
from tocoline.operators import routes as R
from tocoline.plans import scoring as S
from tocoline.sources.tables import read_table


def _tables(spark: SparkSession, folder: str):
    configure(spark)
    records = read_table(spark, folder, "monitor_records")
    replies = read_table(spark, folder, "service_replies")
    return records, replies


def unanswered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that never got a usable answer, as a retry queue."""
    records, replies = _tables(spark, folder)
    keys = X.request_keys(records)
    return X.unanswered_requests(keys, replies)


def channel_answer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and hour: answered, failed-only and never-posted requests."""
    records, replies = _tables(spark, folder)
    keys = X.request_keys(records)
    return X.channel_answer_rate(keys, replies).select(
        "channel", "hour", "requests", "answered", "failed_only", "never_posted"
    )


def orphan_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Replies that match no request of the archive."""
    records, replies = _tables(spark, folder)
    return X.orphan_replies(replies, records)


def end_to_end_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and hour: device start to prediction answer, over the answers kept."""
    records, replies = _tables(spark, folder)
    started = T.with_lag(T.checked(M.input_records(records)))
    return X.end_to_end_latency(replies, started).select(
        "channel", "hour", "answers", "mean_delay_ms", "min_delay_ms", "max_delay_ms"
    )


RESULT_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "channel",
    "payload",
    "endpoint",
    "reply_id",
    "response",
    "prediction_received_time",
    "line",
]


def replayed_results(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """The whole scoring job in batch, answers taken from the recorded replies."""
    _, replies = _tables(spark, folder)
    routes = R.load_routes(read_table(spark, folder, "channel_routes"))
    chosen = P.chosen_answers(P.stamp_responses(replies, routes))
    routed = S.route_requests(spark, folder, on_error)
    return X.replay_scoring(routed, chosen, routes).select(*RESULT_COLUMNS)


def run_replay(
    spark: SparkSession, folder: str, output: str, on_error: str = "quarantine"
) -> DataFrame:
    """Replay and write: results as Parquet partitioned by channel under
    ``output/results``, result lines as text under ``output/lines`` and, with
    ``quarantine``, rejected records with their bytes and error under ``output/rejected``.

    The results are computed once and written; the lines are read back from the
    written results, so the job clock is read once per record.
    """
    if on_error == "quarantine":
        checked = M.check_messages(S.decoded(spark, folder), fields=False)
        rejected = M.rejected(checked).select(*M.COORDINATES, "key", "value", "error")
        rejected.write.mode("errorifexists").parquet(f"{output}/rejected")
    results_path = f"{output}/results"
    replayed_results(spark, folder, on_error).write.mode("errorifexists").partitionBy(
        "channel"
    ).parquet(results_path)
    written = spark.read.parquet(results_path)
    written.select("line").write.mode("errorifexists").text(f"{output}/lines")
    return written.select(*RESULT_COLUMNS)


def replay_recorded_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Run the replay into a fresh folder under the session's shared work folder."""
    return run_replay(spark, folder, work_dir(spark, "replay"))

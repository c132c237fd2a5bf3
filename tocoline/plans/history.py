"""Jobs over whole message histories: the live topic and late uploads together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocoline import configure, work_dir
from tocoline.config import CHANNEL_CODES
from tocoline.operators import archive as A
from tocoline.operators import history as H
from tocoline.operators import messages as M
from tocoline.operators import routes as R
from tocoline.plans.scoring import decoded
from tocoline.sources.tables import read_table


def _history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    output = output or work_dir(configure(spark), "history")
    records, lines = (read_table(spark, folder, t) for t in ("monitor_records", "landed_lines"))
    return H.device_history(H.all_messages(records, lines, f"{output}/messages"))


def device_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every device's messages from topic and uploads, each once, with how often it came.

    Rejected records and lines are set aside under ``messages/rejected=true`` of ``output``
    (default: a fresh work folder).
    """
    columns = ["device", "message", "start_ms", *H.READINGS, "topic_records", "uploaded_lines"]
    return _history(spark, folder, output).select(*columns)


def minute_trends(spark: SparkSession, folder: str) -> DataFrame:
    """The trend table behind a monitoring chart: range and mean of all samples per minute."""
    return H.minute_trends(H.message_samples(_history(spark, folder)))


def contraction_responses(
    spark: SparkSession, folder: str, min_pressure: float = 30, baseline_minutes: int = 10
) -> DataFrame:
    """Each device's contractions and how far the heart rate fell during them."""
    output = work_dir(configure(spark), "samples")
    H.message_samples(_history(spark, folder)).write.parquet(output)  # read twice
    return H.contraction_responses(spark.read.parquet(output), min_pressure, baseline_minutes)


def missed_upload_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring requests for messages that only came by upload, each message once."""
    routes = R.enabled_routes(read_table(spark, folder, "channel_routes"))
    missed = _history(spark, folder).where("topic_records = 0 and uterine is not null")
    channels = F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("hr")) for c in CHANNEL_CODES])
    stamped = M.stamp_received(missed).withColumnRenamed("start_time", "kafka_start_time")
    pairs = stamped.select("*", F.inline(F.filter(channels, lambda c: c["hr"].isNotNull())))
    return R.route_requests(M.build_requests(pairs), routes).select(
        "first_line.file_name", "first_line.line_number", "channel", "device", "hr", "uterine",
        "kafka_start_time", "kafka_receive_time", "payload", "endpoint",
    )


def nearest_uterine_pairs(spark: SparkSession, folder: str, max_distance_ms: int = 60_000) -> DataFrame:
    """Heart-rate readings without a uterine one, paired with the device's nearest in time."""
    checked = M.check_messages(decoded(spark, folder))
    parsed = H.with_readings(M.enforce(checked, "quarantine"))
    kept = parsed.select(*A.RECORD_KEY, "key", "start_time", "start_ms", *H.READINGS)
    return H.nearest_uterine_pairs(A.first_copies(kept), max_distance_ms)

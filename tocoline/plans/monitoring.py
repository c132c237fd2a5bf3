"""Jobs measuring the monitor feed: delays, devices, codes and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocoline import configure
from tocoline.config import INPUT_TOPIC
from tocoline.operators import archive as A
from tocoline.operators import messages as M
from tocoline.operators import monitoring as T
from tocoline.sources.tables import read_table


def input_records(spark: SparkSession, folder: str, topic: str = INPUT_TOPIC) -> DataFrame:
    configure(spark)
    return M.input_records(read_table(spark, folder, "monitor_records"), topic)


def unique_records(spark: SparkSession, folder: str) -> DataFrame:
    records = input_records(spark, folder).select(*A.RECORD_KEY, "key", "value", "timestamp")
    return A.dedupe_records(records).drop("copies")


def checked(spark: SparkSession, folder: str) -> DataFrame:
    return T.checked(input_records(spark, folder))


def ingest_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly Kafka-time minus device start time, with approximate percentiles."""
    return T.ingest_lag_percentiles(checked(spark, folder))


def late_messages(spark: SparkSession, folder: str, late_after_ms: int = 60_000) -> DataFrame:
    """Messages whose device start time is far behind or ahead of Kafka time."""
    return T.late_messages(checked(spark, folder), late_after_ms)


def device_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: records, accepted, with utrine, and pairs per channel."""
    return T.device_completeness(checked(spark, folder))


def top_devices(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The devices sending most messages, with their share of all records."""
    return T.top_devices(unique_records(spark, folder), n)


def distinct_devices_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct devices per hour."""
    return T.distinct_devices_hourly(unique_records(spark, folder))


def device_channel_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day, the share of accepted messages giving each channel's pair."""
    return T.channel_coverage_daily(checked(spark, folder))


def channel_reading_gaps(spark: SparkSession, folder: str, gap_minutes: int = 10) -> DataFrame:
    """Per device and channel, silences between readings longer than ``gap_minutes``."""
    return T.channel_reading_gaps(checked(spark, folder), gap_minutes).select(
        "device", "channel", "last_before", "first_after", "silent_minutes"
    )


def channel_signal_loss(spark: SparkSession, folder: str, gap_minutes: int = 10) -> DataFrame:
    """Channel silences while the device kept sending: a detached transducer, not a monitor off."""
    return T.channel_signal_loss(checked(spark, folder), gap_minutes)


def signal_coincidence(spark: SparkSession, folder: str, max_difference: int = 5) -> DataFrame:
    """Per device and hour, how often two heart-rate channels show the same rate."""
    return T.signal_coincidence(checked(spark, folder), max_difference)


def code_census(spark: SparkSession, folder: str) -> DataFrame:
    """Every component code in accepted messages."""
    return T.code_census(checked(spark, folder)).select("code", "elements", "records", "used")


def reading_shape_census(spark: SparkSession, folder: str) -> DataFrame:
    """JSON kinds of the readings the job forwards, per channel."""
    return T.reading_shape_census(checked(spark, folder))


def numeric_reading_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max and mean of plain numeric readings per channel."""
    return T.numeric_reading_stats(checked(spark, folder))


def reading_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of plain numeric readings per channel."""
    return T.reading_quantiles(checked(spark, folder))


# DuckDB SQL stating what top_devices returns.
TOP_DEVICES_SQL = """
WITH once AS (
  SELECT DISTINCT "partition", "offset", key FROM monitor_records WHERE topic = 'ctg.monitor.raw'
),
d AS (SELECT decode(key) AS device, count(*) AS records FROM once WHERE key IS NOT NULL GROUP BY key)
SELECT row_number() OVER (ORDER BY records DESC, device) AS rank, device, records,
       records / (SELECT count(*) FROM once) AS share
FROM d ORDER BY records DESC, device LIMIT 10
"""

"""Jobs over an archived topic: the scoring path, stage by stage.

Each job takes a session and the folder holding the tables (one
``<name>.parquet`` each) and returns a DataFrame. Audit jobs skip rejected
records (``on_error="quarantine"``); pass ``on_error="fail"`` to stop at the
first one, as the live job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocoline import configure
from tocoline.config import CHANNEL_CODES, INPUT_TOPIC
from tocoline.functions.jsontext import ELEMENT_FIELDS
from tocoline.operators import messages as M
from tocoline.operators import routes as R
from tocoline.sources.tables import read_table

C = M.COORDINATES
PAIRS = C + M.PAIR_COLUMNS


def topic_records(spark: SparkSession, folder: str, topic: str = INPUT_TOPIC) -> DataFrame:
    """Records of the input topic, with the consumer's record schema, repeats kept."""
    configure(spark)
    return M.input_records(read_table(spark, folder, "monitor_records"), topic)


def decoded(spark: SparkSession, folder: str, topic: str = INPUT_TOPIC) -> DataFrame:
    return M.decode_values(topic_records(spark, folder, topic))


def read_topic(spark: SparkSession, folder: str, topic: str = INPUT_TOPIC) -> DataFrame:
    """The input topic's records as a consumer receives them."""
    return topic_records(spark, folder, topic).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )


def decode_values(spark: SparkSession, folder: str) -> DataFrame:
    """Value bytes as UTF-8 text, with record coordinates."""
    return decoded(spark, folder).select(*C, "value_text")


def validate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every input-topic record with its error code, NULL when accepted."""
    return M.validate_messages(decoded(spark, folder)).select(*C, "error")


def accepted_messages(
    spark: SparkSession, folder: str, on_error: str = "quarantine", components: bool = True
) -> DataFrame:
    """Parsed accepted messages, every record column kept."""
    fields = ELEMENT_FIELDS if components else None
    return M.parse_messages(decoded(spark, folder), on_error=on_error, fields=fields)


def parse_messages(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Start time and ordered components of each accepted message."""
    return accepted_messages(spark, folder, on_error).select(*C, "start_time", "component")


def stamped_messages(
    spark: SparkSession, folder: str, on_error: str = "quarantine", components: bool = True
) -> DataFrame:
    return M.stamp_received(accepted_messages(spark, folder, on_error, components))


def stamp_received(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """The job's receive stamp of each accepted message, and any receive time it carried."""
    return stamped_messages(spark, folder, on_error, components=False).select(
        *C, "kafka_receive_time", "incoming_receive_time"
    )


def explode_components(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """One row per component element, in message order."""
    parsed = accepted_messages(spark, folder, on_error).select(*C, "component")
    return M.explode_components(parsed).select(*C, "pos", "code", "hr", "value")


def select_reading(
    spark: SparkSession, folder: str, channel: str = "fhr1", on_error: str = "quarantine"
) -> DataFrame:
    """The last ``channel`` reading of each accepted message."""
    parsed = accepted_messages(spark, folder, on_error).select(*C, "component")
    return M.select_reading(parsed, channel).select(*C, "channel", "hr")


def select_shared_reading(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """The last shared uterine reading of each accepted message."""
    parsed = accepted_messages(spark, folder, on_error).select(*C, "component")
    return M.select_shared_reading(parsed).select(*C, "uterine")


def project_timing(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Start time and receive stamp carried by each accepted message."""
    return stamped_messages(spark, folder, on_error, components=False).select(
        *C, F.col("start_time").alias("kafka_start_time"), "kafka_receive_time"
    )


def filter_complete(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Channel candidates whose own and shared readings were both found."""
    parsed = accepted_messages(spark, folder, on_error).select(*C, "component")
    return M.filter_complete(M.candidates(parsed)).select(*C, "channel", "hr", "uterine")


def split_channels(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """All channel pairs of every accepted message, in one long table."""
    return M.split_channels(stamped_messages(spark, folder, on_error)).select(*PAIRS)


def channel_pairs(
    spark: SparkSession, folder: str, channel: str, on_error: str = "quarantine"
) -> DataFrame:
    """One channel's complete pairs: zero or one per accepted message."""
    return M.split_channels(stamped_messages(spark, folder, on_error), [channel]).select(*PAIRS)


def channel_pairs_fhr1(spark: SparkSession, folder: str) -> DataFrame:
    """The fhr1 channel's pairs."""
    return channel_pairs(spark, folder, "fhr1")


def channel_pairs_fhr2(spark: SparkSession, folder: str) -> DataFrame:
    """The fhr2 channel's pairs."""
    return channel_pairs(spark, folder, "fhr2")


def channel_pairs_fhr3(spark: SparkSession, folder: str) -> DataFrame:
    """The fhr3 channel's pairs."""
    return channel_pairs(spark, folder, "fhr3")


def configured_channel_pairs(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Pairs for every enabled route of the route table, reading the fields it names."""
    routes = R.enabled_routes(read_table(spark, folder, "channel_routes"))
    parsed = M.parse_messages(decoded(spark, folder), on_error=on_error, fields=R.fields_read(routes))
    pairs = R.split_routed(M.stamp_received(parsed), routes)
    return pairs.select(
        *C,
        "channel",
        F.col("hr").alias("reading"),
        F.col("uterine").alias("shared"),
        "kafka_start_time",
        "kafka_receive_time",
    )


def request_rows(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Scoring requests with every record column kept."""
    return M.build_requests(M.split_channels(stamped_messages(spark, folder, on_error), CHANNEL_CODES))


def build_requests(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """The scoring request text of every channel pair (the job's minimum slice)."""
    return request_rows(spark, folder, on_error).select(*PAIRS, "payload")


def route_requests(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Scoring requests with the prediction service address of their channel."""
    routes = R.enabled_routes(read_table(spark, folder, "channel_routes"))
    routed = R.route_requests(request_rows(spark, folder, on_error), routes)
    return routed.select(*C, "channel", "payload", "endpoint")


def backfill_time_range(
    spark: SparkSession,
    folder: str,
    from_ts: str = "2026-03-04 00:00:00",
    to_ts: str = "2026-03-06 00:00:00",
    on_error: str = "quarantine",
) -> DataFrame:
    """Requests rebuilt for records whose Kafka time lies in ``[from_ts, to_ts)`` (UTC).

    The range filter is applied to the records before parsing and reaches the
    Parquet scan; adjacent ranges add up to the union's backfill.
    """
    records = topic_records(spark, folder).where(
        (F.col("timestamp") >= F.to_timestamp(F.lit(from_ts)))
        & (F.col("timestamp") < F.to_timestamp(F.lit(to_ts)))
    )
    decoded_range = M.decode_values(records)
    parsed = M.parse_messages(decoded_range, on_error=on_error)
    return M.build_requests(M.split_channels(M.stamp_received(parsed))).select(*PAIRS, "payload")


def payload_size_stats(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Per channel: number and length (in characters) of request texts, and how many exceed 1000."""
    size = F.char_length("payload")
    return (
        request_rows(spark, folder, on_error)
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.avg(size).alias("mean_chars"),
            F.max(size).cast("int").alias("max_chars"),
            F.sum((size > 1000).cast("bigint")).alias("over_1000"),
        )
    )


# DuckDB SQL stating what read_topic returns.
INPUT_TOPIC_RECORDS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM monitor_records
WHERE topic = 'ctg.monitor.raw'
"""

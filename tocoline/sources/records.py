"""Topic records: the live Kafka source and archived copies of it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tocoline.config import INPUT_TOPIC

# The Kafka source's record schema, declared rather than inferred.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str = "localhost:9092",
    topic: str = INPUT_TOPIC,
    starting_offsets: str = "latest",
    group_id: str | None = None,
    max_offsets_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
    streaming: bool = True,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Subscribe to ``topic`` on a Kafka cluster and return its records.

    By default the stream starts from the latest offsets; a JSON per-partition
    offset map resumes a consumer group instead (see
    :func:`tocoline.operators.archive.starting_offsets_json`), and Spark tracks
    progress in the query checkpoint. ``max_offsets_per_trigger`` bounds each
    micro-batch, which bounds the load on the prediction services.
    ``fail_on_data_loss`` stops the query when offsets it still has to read
    were deleted by retention; turn it off to skip them.
    Needs the spark-sql-kafka package on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true" if fail_on_data_loss else "false")
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*RECORD_COLUMNS)


def read_archive(
    spark: SparkSession,
    path: str,
    topic: str | None = INPUT_TOPIC,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read archived topic records (Parquet with the record schema).

    As a stream, each new file is a new batch; ``topic`` keeps one topic
    (``None`` keeps all). The topic filter reaches the Parquet scan.
    """
    if streaming:
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(path)
    else:
        df = spark.read.schema(RECORD_SCHEMA).parquet(path)
    df = df.select(*RECORD_COLUMNS)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df

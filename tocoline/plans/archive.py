"""Jobs over the archived topic and the commit log: completeness, replay and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocoline import configure
from tocoline.config import INPUT_TOPIC, SCORING_GROUP
from tocoline.functions.text import decode_utf8, is_valid_utf8, replacements_inserted
from tocoline.operators import archive as A
from tocoline.operators import messages as M
from tocoline.operators import reconcile as X
from tocoline.sources.records import read_topic
from tocoline.sources.tables import read_table


def all_records(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "monitor_records")


def input_records(spark: SparkSession, folder: str, topic: str = INPUT_TOPIC) -> DataFrame:
    return M.input_records(all_records(spark, folder), topic)


def commits_table(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "offset_commits")


def dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per topic record with the number of archived copies (all topics)."""
    return A.dedupe_records(all_records(spark, folder)).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "copies"
    )


def drop_retried_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Input-topic records with producer retries collapsed to the lowest offset."""
    return A.drop_retried_messages(input_records(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset runs per topic partition (all topics)."""
    return A.offset_gaps(all_records(spark, folder))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Size and range of every topic partition (all topics)."""
    return A.partition_load(all_records(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each group's latest commit trails the end of each archived partition."""
    return A.consumer_lag(input_records(spark, folder), commits_table(spark, folder))


def offset_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a group backwards."""
    return A.offset_resets(commits_table(spark, folder)).select(
        "group_id", "topic", "partition", "committed_at", "committed_offset", "previous_offset", "rewind"
    )


def resume_from_commits(spark: SparkSession, folder: str, group: str = SCORING_GROUP) -> DataFrame:
    """Input-topic records a group still has to process after its last commits."""
    commits = commits_table(spark, folder)
    return A.resume_from_commits(input_records(spark, folder), commits, group).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "resume_offset"
    )


def resume_stream(
    spark: SparkSession,
    folder: str,
    bootstrap_servers: str,
    group: str = SCORING_GROUP,
    topic: str = INPUT_TOPIC,
) -> DataFrame:
    """A Kafka stream of ``topic`` that starts where ``group`` last committed.

    The commit log gives one offset per partition; partitions without a commit
    start at the earliest offset (needs the spark-sql-kafka package).
    """
    commits = commits_table(spark, folder)
    offsets = A.resume_offsets(commits, group, topic)
    # another group may have committed partitions that this one hasn't
    known = commits.where(F.col("topic") == topic).select("partition").distinct().collect()
    return read_topic(
        spark,
        bootstrap_servers=bootstrap_servers,
        topic=topic,
        starting_offsets=A.starting_offsets_json(offsets, topic, (r.partition for r in known)) if offsets else "earliest",
    )


def restart_loss_window(
    spark: SparkSession,
    folder: str,
    stopped_at: str = "2026-03-05 00:00:00",
    restarted_at: str = "2026-03-05 06:00:00",
) -> DataFrame:
    """Per partition, what a restart from the latest offsets would skip between stop and restart."""
    window = input_records(spark, folder).where(
        (F.col("timestamp") >= F.to_timestamp(F.lit(stopped_at)))
        & (F.col("timestamp") < F.to_timestamp(F.lit(restarted_at)))
    )
    pairs = F.size("channels").cast("bigint").alias("pairs")
    once = A.first_copies(X.record_channels(window).select(*A.RECORD_KEY, pairs))
    return once.groupBy("partition").agg(
        F.count(F.lit(1)).alias("skipped"),
        F.sum("pairs").alias("pairs"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def invalid_utf8_records(spark: SparkSession, folder: str) -> DataFrame:
    """Input-topic records whose value bytes are not well-formed UTF-8."""
    records = input_records(spark, folder)
    return records.where(F.col("value").isNotNull() & ~is_valid_utf8(F.col("value"))).select(
        "topic",
        "partition",
        "offset",
        decode_utf8(F.col("key")).alias("device"),
        F.octet_length("value").alias("value_bytes"),
        replacements_inserted(F.col("value")).alias("replaced"),
    )


def validation_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected input-topic records per partition and error code."""
    checked = M.validate_messages(M.decode_values(input_records(spark, folder)))
    return (
        checked.where(F.col("error").isNotNull())
        .groupBy("partition", "error")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("offset").alias("distinct_offsets"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


# DuckDB SQL stating what dedupe_records returns.
RECORDS_WITH_COPY_COUNTS_SQL = """
SELECT any_value(key) AS key, any_value(value) AS value, topic, "partition", "offset",
       any_value("timestamp") AS "timestamp", any_value(timestampType) AS timestampType,
       count(*) AS copies
FROM monitor_records
GROUP BY topic, "partition", "offset"
"""

# DuckDB SQL stating what drop_retried_messages returns.
RECORDS_WITHOUT_RETRIES_SQL = """
WITH once AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp"
  FROM monitor_records WHERE topic = 'ctg.monitor.raw'
)
SELECT "partition", min("offset") AS "offset", key, value,
       arg_min("timestamp", "offset") AS "timestamp", count(*) - 1 AS retries
FROM once
GROUP BY "partition", key, value
"""

# DuckDB SQL stating what partition_load returns.
PARTITION_LOAD_SQL = """
WITH once AS (
  SELECT topic, "partition", "offset", any_value(key) AS key,
         any_value(coalesce(octet_length(value), 0)) AS len, count(*) AS copies,
         min("timestamp") AS ts
  FROM monitor_records GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", sum(copies)::BIGINT AS rows, count(*) AS records,
       sum(len)::BIGINT AS value_bytes, count(DISTINCT key) AS keys,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM once GROUP BY topic, "partition"
"""

# DuckDB SQL stating what offset_gaps returns.
MISSING_OFFSET_RUNS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM monitor_records),
n AS (
  SELECT topic, "partition", "offset",
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM o
)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

# DuckDB SQL stating what consumer_lag returns.
CONSUMER_LAG_SQL = """
WITH ends AS (
  SELECT "partition", max("offset") + 1 AS end_offset
  FROM monitor_records WHERE topic = 'ctg.monitor.raw' GROUP BY "partition"
),
groups AS (SELECT DISTINCT group_id FROM offset_commits),
ranked AS (
  SELECT group_id, "partition", committed_offset, committed_at,
         row_number() OVER (PARTITION BY group_id, "partition"
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM offset_commits WHERE topic = 'ctg.monitor.raw'
)
SELECT g.group_id, e."partition", e.end_offset, r.committed_offset,
       e.end_offset - coalesce(r.committed_offset, 0) AS lag, r.committed_at AS last_commit_at
FROM groups g CROSS JOIN ends e
LEFT JOIN ranked r ON r.group_id = g.group_id AND r."partition" = e."partition" AND r.rn = 1
"""

# DuckDB SQL stating what offset_resets returns.
BACKWARD_COMMITS_SQL = """
WITH c AS (
  SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM offset_commits
),
l AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                         ORDER BY committed_at, committed_offset) AS previous_offset
  FROM c
)
SELECT group_id, topic, "partition", committed_at, committed_offset, previous_offset,
       previous_offset - committed_offset AS rewind
FROM l WHERE committed_offset < previous_offset
"""

# DuckDB SQL stating what resume_from_commits returns (group ctg-scorer).
RECORDS_AFTER_LAST_COMMIT_SQL = """
WITH ranked AS (
  SELECT "partition", committed_offset,
         row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM offset_commits WHERE group_id = 'ctg-scorer' AND topic = 'ctg.monitor.raw'
)
SELECT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp",
       coalesce(l.committed_offset, 0) AS resume_offset
FROM monitor_records r
LEFT JOIN ranked l ON l."partition" = r."partition" AND l.rn = 1
WHERE r.topic = 'ctg.monitor.raw' AND r."offset" >= coalesce(l.committed_offset, 0)
"""

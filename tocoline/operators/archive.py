"""Archived topic records and consumer-group commits: copies, retries, gaps, positions.

All aggregations here are keyed by record coordinates or topic partitions and
merge map-side, so a hot device key or a large partition costs a share of
tasks, not one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocoline.config import INPUT_TOPIC, SCORING_GROUP

RECORD_KEY = ["topic", "partition", "offset"]
RECORD_FIELDS = ["key", "value", "timestamp", "timestampType"]
# Offsets are grouped in blocks of this many for gap finding, so no task sorts
# more than one block of one partition.
OFFSET_BLOCK = 1 << 20


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) with ``copies``, the rows that shared it."""
    return records.groupBy(*RECORD_KEY).agg(
        *[F.any_value(c).alias(c) for c in RECORD_FIELDS if c in records.columns],
        F.count(F.lit(1)).alias("copies"),
    )


def first_copies(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` made from records, one for each record (and ``keys``) of those that copies gave."""
    return rows.dropDuplicates([*RECORD_KEY, *keys])


def drop_retried_messages(records: DataFrame) -> DataFrame:
    """Collapse producer retries: equal partition, key and value bytes, any offsets.

    Records are first reduced to one per coordinate. Each retry group keeps its
    lowest offset; ``retries`` is the group size minus one. Null keys and null
    values each compare equal to themselves (grouping treats NULL as one value).
    Values are told apart by their SHA-256, and only those kept are fetched.
    """
    digests = records.select(*RECORD_KEY, "key", "timestamp", F.sha2("value", 256).alias("digest"))
    first = F.min_by(F.struct("offset", "timestamp"), F.col("offset"))
    kept = (
        first_copies(digests)
        .groupBy("topic", "partition", "key", "digest")
        .agg(first.alias("first"), (F.count(F.lit(1)) - 1).alias("retries"))
        .select("topic", "partition", "first.*", "retries")
    )
    found = records.select(*RECORD_KEY, "key", "value").join(kept, RECORD_KEY)
    return first_copies(found).select(
        "partition", "offset", "key", "value", "timestamp", "retries"
    )


def distinct_offsets(records: DataFrame) -> DataFrame:
    return records.select("topic", "partition", "offset").distinct()


def offset_gaps(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Runs of offsets missing between each partition's least and greatest archived offset.

    Offsets are cut into blocks. Within a block, each offset's successor comes from
    a window over that block only; across blocks, the next block's least offset
    comes from a window over per-block summaries (one row per block). No task ever
    sorts a whole partition.
    """
    offs = distinct_offsets(records).withColumn("block", F.floor(F.col("offset") / block))
    within = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    inner = (
        offs.withColumn("next_offset", F.lead("offset").over(within))
        .where(F.col("next_offset") > F.col("offset") + 1)
        .select("topic", "partition", "offset", "next_offset")
    )
    blocks = offs.groupBy("topic", "partition", "block").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")
    )
    across = Window.partitionBy("topic", "partition").orderBy("block")
    edges = (
        blocks.withColumn("next_offset", F.lead("first").over(across))
        .where(F.col("next_offset") > F.col("last") + 1)
        .select("topic", "partition", F.col("last").alias("offset"), "next_offset")
    )
    return inner.unionByName(edges).select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Per topic partition: rows, records, value bytes, keys, offset and time ranges."""
    once = records.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value(F.coalesce(F.octet_length("value"), F.lit(0))).alias("value_len"),
        F.any_value("key").alias("key"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return once.groupBy("topic", "partition").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.sum("value_len").cast("bigint").alias("value_bytes"),
        F.count_distinct("key").alias("keys"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def latest_commits(commits: DataFrame, topic: str | None = INPUT_TOPIC) -> DataFrame:
    """Each group's latest commit per partition: greatest committed_at, then offset."""
    if topic is not None:
        commits = commits.where(F.col("topic") == F.lit(topic))
    latest = F.max_by(
        F.struct("committed_offset", "committed_at"), F.struct("committed_at", "committed_offset")
    )
    return (
        commits.groupBy("group_id", "topic", "partition")
        .agg(latest.alias("c"))
        .select(
            "group_id",
            "topic",
            "partition",
            F.col("c.committed_offset").alias("committed_offset"),
            F.col("c.committed_at").alias("last_commit_at"),
        )
    )


def resume_offsets(commits: DataFrame, group: str = SCORING_GROUP, topic: str = INPUT_TOPIC) -> dict:
    """``{partition: offset}`` a group resumes from (its latest commit per partition).

    The Kafka source takes its starting offsets from the driver: one entry per topic
    partition.
    """
    latest = latest_commits(commits.where(F.col("group_id") == F.lit(group)), topic)
    return {r.partition: r.committed_offset for r in latest.collect()}


def starting_offsets_json(
    offsets: dict, topic: str = INPUT_TOPIC, partitions: Iterable[int] = ()
) -> str:
    """The Kafka source's ``startingOffsets`` option for a resume map.

    The source wants every partition named, so those of ``partitions`` without a
    commit start at the earliest record (-2).
    """
    starts = dict.fromkeys(partitions, -2) | offsets
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(starts.items())}})


def resume_from_commits(
    records: DataFrame, commits: DataFrame, group: str = SCORING_GROUP, topic: str = INPUT_TOPIC
) -> DataFrame:
    """Records of ``topic`` at or after their partition's resume offset (0 without a commit)."""
    latest = latest_commits(commits.where(F.col("group_id") == F.lit(group)), topic)
    resume = latest.select("partition", F.col("committed_offset").alias("resume_offset"))
    return (
        records.join(resume, "partition", "left")
        .withColumn("resume_offset", F.coalesce("resume_offset", F.lit(0).cast("bigint")))
        .where(F.col("offset") >= F.col("resume_offset"))
    )


def consumer_lag(records: DataFrame, commits: DataFrame, topic: str = INPUT_TOPIC) -> DataFrame:
    """Per group and archived partition, how far the latest commit trails the end offset."""
    ends = records.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    groups = commits.select(F.collect_set("group_id")).scalar()
    per_group = ends.withColumn("groups", groups).select(
        F.explode("groups").alias("group_id"), "partition", "end_offset"
    )
    latest = latest_commits(commits, topic).drop("topic")
    return (
        per_group.join(latest, ["group_id", "partition"], "left")
        .select(
            "group_id",
            "partition",
            "end_offset",
            "committed_offset",
            F.coalesce(F.col("end_offset") - F.col("committed_offset"), F.col("end_offset")).alias("lag"),
            "last_commit_at",
        )
    )


def offset_resets(commits: DataFrame) -> DataFrame:
    """Commits whose offset is lower than the commit just before them."""
    ordered = Window.partitionBy("group_id", "topic", "partition").orderBy(
        "committed_at", "committed_offset"
    )
    once = commits.select("group_id", "topic", "partition", "committed_at", "committed_offset").distinct()
    return (
        once.withColumn("previous_offset", F.lag("committed_offset").over(ordered))
        .where(F.col("committed_offset") < F.col("previous_offset"))
        .withColumn("rewind", F.col("previous_offset") - F.col("committed_offset"))
    )

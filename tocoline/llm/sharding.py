"""Shards made of virtual slots.

Records are hashed into a fixed number of slots, far more than there will be
shards, and a small stored map says which shard each slot is in. The map is the
only thing that changes when shards are rebalanced or added: each edit moves a few
slots and is stored as a new version.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocoline.session import work_dir

SLOTS = 4096
# Parts in which the rows of a slot are numbered.
SLOT_PARTS = 16


def slot_of(*columns: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from the hash of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slot: str = "virtual_slot", size: str = "size") -> DataFrame:
    """Bytes and rows of each slot that has any: ``virtual_slot``, ``bytes``, ``rows``."""
    return records.groupBy(F.col(slot).alias("virtual_slot")).agg(
        F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")
    )


def balanced_map(loads: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """A first map (shard by slot): the heaviest slot left goes to the lightest shard."""
    heap = [(0, shard) for shard in range(shards)]
    shard_of = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, 0), s)):
        total, shard = heapq.heappop(heap)
        shard_of[slot] = shard
        heapq.heappush(heap, (total + loads.get(slot, 0), shard))
    return shard_of


def rebalanced_map(shard_of: list[int], loads: dict[int, int], shards: int) -> list[int]:
    """The map edited for the present ``loads`` and number of ``shards``, moving few slots.

    The heaviest shard gives the lightest the slot that best halves their gap, until
    none narrows it. If there are new shards, only they receive slots. Shards beyond
    ``shards`` are emptied first.
    """
    shard_of = list(shard_of)
    totals = [0] * shards
    held: list[list[int]] = [[] for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            totals[shard] += loads.get(slot, 0)
            held[shard].append(slot)
        else:
            homeless.append(slot)

    def move(slot: int, shard: int) -> None:
        shard_of[slot] = shard
        totals[shard] += loads.get(slot, 0)
        held[shard].append(slot)

    for slot in sorted(homeless, key=lambda s: (-loads.get(s, 0), s)):
        move(slot, totals.index(min(totals)))
    receiving = [s for s in range(shards) if not held[s]] or range(shards)
    while True:
        heavy = totals.index(max(totals))
        light = min(receiving, key=totals.__getitem__)
        gap = totals[heavy] - totals[light]
        fitting = [s for s in held[heavy] if 0 < loads.get(s, 0) < gap]
        if not fitting:
            return shard_of
        slot = min(fitting, key=lambda s: (abs(2 * loads[s] - gap), s))
        held[heavy].remove(slot)
        totals[heavy] -= loads[slot]
        move(slot, light)


def write_map(spark, path: str, shard_of: list[int], version: int) -> None:
    """Store a version of the map beside the earlier ones; fails if it is there already."""
    rows = [(slot, shard) for slot, shard in enumerate(shard_of)]
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(
        f"{path}/version={version}"
    )


def read_map(spark, path: str, version: int) -> DataFrame:
    """One version of the map: ``virtual_slot``, ``shard``."""
    return spark.read.parquet(f"{path}/version={version}")


def place(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """``records`` (with ``virtual_slot``) with their ``shard`` and ``position`` in it.

    Positions run from 0 without gaps. Rows are numbered inside parts of their virtual
    slot, by ``order``, and shifted by the rows of the shard's earlier parts, so no task
    sorts a whole shard, or a slot that one text fills.
    """
    key = ["virtual_slot", "_part"]
    earlier = Window.partitionBy("shard").orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    parted = records.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(SLOT_PARTS)).cast("int"))
    starts = (
        parted.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(slot_map, "virtual_slot")
        .select(*key, "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*key).orderBy(*order)
    # at most SLOT_PARTS rows per slot
    return (
        parted.withColumn("_row", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), key)
        .withColumn("position", (F.col("_start") + F.col("_row")).cast("long"))
        .drop("_start", "_row", "_part")
    )


def shard_documents(docs: DataFrame, shards: int, *, slots: int = SLOTS) -> DataFrame:
    """All documents in ``shards`` shards whose sizes in bytes are near equal.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text
    and 8 for the id), ``text_crc32``, ``law`` ("bytes"), ``shard``, ``slot`` (place in
    the shard, from 0 without gaps) and ``grown_shard`` (null: under this law a new
    shard takes slots by load). A null text counts as empty. Documents are hashed by their
    text, so equal texts share a shard, and copies can't fall on both sides of a split into
    training and test shards. The slot map is stored in the session's shared folder. No slot
    is split: sizes differ by up to the largest group of equal texts, or else one document.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        slot_of(text, slots=slots).alias("virtual_slot"),
    )
    loads = {r.virtual_slot: r.bytes for r in slot_loads(records).collect()}  # one per slot
    path = work_dir(spark, "slot-map")
    write_map(spark, path, balanced_map(loads, shards, slots), version=1)
    placed = place(records, read_map(spark, path, 1), ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )

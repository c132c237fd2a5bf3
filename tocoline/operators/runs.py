"""Runs of consecutive events of one kind, without sorting all events of a key.

Events either belong to runs or break them. A run is known by the number of breaks
before it, and that number is a sum: breaks in earlier blocks of time, plus breaks
before the event in its own block. So only blocks are sorted, and blocks, which are few,
are added up along each key. Summaries of blocks can be kept and joined again after some
of them changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_pieces(events: DataFrame, keys: Sequence[str], block: str, order: Sequence[str], breaks: Column) -> DataFrame:
    """Add ``breaks`` and ``piece``, the number of breaks before the event in its block.

    Events between two breaks of a block, and the second of these, share a piece. Null
    ``breaks`` are not allowed.
    """
    before = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    marked = events.withColumn("breaks", breaks)
    return marked.withColumn("piece", F.coalesce(F.sum(F.col("breaks").cast("long")).over(before), F.lit(0)))


def pieces_of_runs(
    events: DataFrame, keys: Sequence[str], block: str, kept: Sequence[str], peak: Column | None = None
) -> DataFrame:
    """One row for each piece of :func:`in_pieces`.

    Returns ``keys``, ``block``, ``piece``, ``events`` (how many belong to the run),
    ``first`` and ``last`` of them as structs of ``kept``, which open with the columns that
    order events, and ``ended_by``, such a struct of the event that broke the run, if any did;
    also the greatest ``peak`` of the run's events.
    """
    event = F.struct(*kept)
    inside, ended = F.when(~F.col("breaks"), event), F.when(F.col("breaks"), event)
    return events.groupBy(*keys, block, "piece").agg(
        F.count(inside).alias("events"),
        F.min(inside).alias("first"),
        F.max(inside).alias("last"),
        F.max(ended).alias("ended_by"),
        F.max(F.when(~F.col("breaks"), peak if peak is not None else F.lit(None).cast("int"))).alias("peak"),
    )


def numbered(pieces: DataFrame, keys: Sequence[str], block: str) -> DataFrame:
    """Add ``run``, equal for the pieces of one run; pieces that say nothing of runs are left out."""
    breaks = pieces.groupBy(*keys, block).agg(F.count("ended_by").alias("_breaks"))
    along = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    earlier = breaks.withColumn("_earlier", F.coalesce(F.sum("_breaks").over(along), F.lit(0))).drop("_breaks")
    # the first piece of a block, though without events, may hold what ended the run before it
    some = pieces.where((F.col("events") > 0) | (F.col("piece") == 0))
    joined = join_with_nulls(some, earlier, [*keys, block])
    return joined.withColumn("run", F.col("piece") + F.col("_earlier")).drop("_earlier")


def join_with_nulls(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, null being equal to null."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    return left.join(renamed, same).drop(*(f"_right_{k}" for k in keys))


def joined_runs(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whole runs from :func:`numbered` pieces: ``keys``, ``run``, ``events``, ``first``, ``last``, ``ended_by``, ``peak``."""
    whole = pieces.groupBy(*keys, "run").agg(
        F.sum("events").alias("events"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("ended_by").alias("ended_by"),
        F.max("peak").alias("peak"),
    )
    return whole.where(F.col("events") > 0)

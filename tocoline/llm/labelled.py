"""Bounded samples of labelled documents, for models that are fitted in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is in the fold kept from training: CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, hidden: Column, limit: int
) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` documents with a label of 0 or 1.

    ``hidden`` is a condition on ``doc_id`` for rows whose labels may not be used. The
    sample is the same on every run: the smallest ids by hash. It is bounded by
    ``limit``, so it is broadcast to the scan that fetches the texts.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & ~hidden)
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")

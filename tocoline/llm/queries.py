"""Corpus preparation queries: each takes (spark, folder) and runs over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocoline.llm import (
    collocations,
    decontaminate,
    exact_dedup,
    jaccard_join,
    labelled,
    lexical_search,
    quality,
    repetition,
    sharding,
    token_counts,
    toxicity,
)
from tocoline.llm import repeated_passages as passages
from tocoline.sources.tables import read_table

TOKEN_LIMIT = 4096
SHARDS = 24


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each document that is text of benchmark items."""
    return decontaminate.contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy of its text that stays, the one with the largest id."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"), keep="largest")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out."""
    docs = read_table(spark, folder, "documents")
    hidden = labelled.held_out(F.col("doc_id"), 5, 0)
    sample = labelled.training_sample(
        docs, read_table(spark, folder, "labels"), "toxic", hidden, toxicity.TRAINING_DOCUMENTS
    )
    score = toxicity.toxicity(F.col("text"), toxicity.fit(sample))
    return _predictions(docs, hidden, score)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; a third of the labels is held out."""
    docs = read_table(spark, folder, "documents")
    hidden = labelled.held_out(F.col("doc_id"), 3, 1)
    sample = labelled.training_sample(
        docs, read_table(spark, folder, "labels"), "quality", hidden, quality.TRAINING_DOCUMENTS
    )
    score = quality.quality(F.col("text"), quality.fit(sample))
    return _predictions(docs, hidden, score)


def _predictions(docs: DataFrame, hidden, score) -> DataFrame:
    return docs.select("doc_id", hidden.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece tokens of each document, and whether they exceed a context of 4,096."""
    docs = read_table(spark, folder, "documents")
    count = token_counts.token_count(spark, F.col("text"), tokenizer("piece_bpe_32k.model"))
    return docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        count.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt into 24 shards of near equal bytes."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that documents with smaller ids have."""
    return passages.without_repeats(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"))


def repetitive_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition statistics of each document, and whether it passes the quality rules."""
    docs = read_table(spark, folder, "documents")
    measured = docs.select("doc_id", repetition.repetition(F.col("text")).alias("m"))
    return measured.select("doc_id", "m.*")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.search(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def sticky_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 firmest phrases of two to four words."""
    return collocations.collocations(read_table(spark, folder, "documents"))

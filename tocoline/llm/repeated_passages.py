"""Passages that documents repeat from earlier ones, found by fixed-block anchors.

Every document's words are cut into blocks that don't overlap, and the blocks are
indexed. Any passage of at least 13 words holds a whole block of 7 wherever its
document's blocks happen to begin, so probing the index with every run of 7 words
finds a hit in each repeat. Hits are then extended: the 13-word windows around them
are compared in full, and neighbouring windows that repeat make up a maximal repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tocoline.llm.shared_keys import bucket_count, characters, shared_keys
from tocoline.llm.words import groups, run_hashes, runs_within, word_hashes

WINDOW_WORDS = 13


def _runs(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each group of texts: hash, text and first word (in its text) of every run."""
    for some in groups(texts):
        hashes, counts = word_hashes(texts[some])
        start, text = runs_within(counts, length)
        first = np.cumsum(counts) - counts
        yield run_hashes(hashes, length)[start], text + some.start, start - first[text]


def _concatenated(parts: list[tuple[np.ndarray, ...]], kinds: tuple) -> tuple[np.ndarray, ...]:
    if not parts:
        return tuple(np.zeros(0, kind) for kind in kinds)
    return tuple(np.concatenate(p).astype(kind) for p, kind in zip(zip(*parts), kinds))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The windows of each document that also start in one with a smaller id.

    ``docs`` has ``doc_id`` and ``text``, neither null. Returns ``doc_id`` and
    ``windows``, the hashes of those windows, for documents that have any.
    """
    block = (window + 1) // 2

    def blocks(batch: pa.RecordBatch):
        parts = [(h, text, at % block == 0) for h, text, at in _runs(_texts(batch), block)]
        return _concatenated(parts, (np.uint64, np.int64, bool))

    buckets = bucket_count(characters(docs) // 6)
    mask = np.uint64(0xFFFFFFFF | (buckets - 1) << 32)
    hits = (
        shared_keys(docs, blocks, buckets, firsts=True)
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("hits"))
    )

    def around_hits(batch: pa.RecordBatch):
        """Windows that hold a hit."""
        texts, known = _texts(batch), batch.column("hits")
        parts = []
        for i, text in enumerate(texts):
            hashes, _ = word_hashes([text])
            if len(hashes) < window:
                continue
            keys = (run_hashes(hashes, block) & mask).view(np.int64)
            hit = np.isin(keys, known[i].values.to_numpy())
            seen = np.concatenate([[0], np.cumsum(hit)])
            inside = window - block + 1
            found = run_hashes(hashes, window)[seen[inside:] > seen[:-inside]]
            parts.append((found, np.full(len(found), i), np.ones(len(found), bool)))
        return _concatenated(parts, (np.uint64, np.int64, bool))

    return (
        shared_keys(docs.join(hits, "doc_id"), around_hits, buckets, wide=True)
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("windows"))
    )


def spans(hashes: np.ndarray, repeated: np.ndarray, window: int) -> np.ndarray:
    """Maximal repeats as (first word, word after the last), given a text's word hashes."""
    if len(hashes) < window or not len(repeated):
        return np.zeros((0, 2), int)
    starts = np.flatnonzero(np.isin(run_hashes(hashes, window).view(np.int64), repeated))
    edge = np.zeros(len(hashes) + 1, int)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    covered = np.concatenate([[0], np.cumsum(edge[:-1]) > 0, [0]]).astype(int)
    return np.flatnonzero(np.diff(covered)).reshape(-1, 2)


def without_repeats(docs: DataFrame, *, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the passages that documents with smaller ids have.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``,
    ``repeats`` (first word and word after the last of each maximal repeat) and
    ``kept_sha256``, of the words that stay, joined by single spaces.

    Words are parted by ASCII white space and compared as they are. A word goes if any
    ``window`` consecutive words around it also occur in a document with a smaller id,
    judged on the texts as they came. Null and short texts lose nothing, nor do rows
    without an id; rows with the same id don't repeat each other.
    """
    if docs.schema["doc_id"].dataType != LongType():
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # both joins read the same texts, unrenamed and so filtered, so Spark shuffles them once
    with_id = texts.where("doc_id is not null")
    known = repeated_windows(with_id, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            windows = batch.column("windows")
            for i, text in enumerate(_texts(batch)):
                words, removed = text.split(), []
                n_words = len(words)
                if windows[i].is_valid:
                    hashes, _ = word_hashes([text])
                    removed = spans(hashes, windows[i].values.to_numpy(), window).tolist()
                    for start, end in reversed(removed):
                        del words[start:end]
                kept = hashlib.sha256(b" ".join(words)).hexdigest()
                found.append((n_words, n_words - len(words), removed, kept))
            columns = list(zip(*found)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_words", "n_removed", "repeats", "kept_sha256"],
            )

    without_id = texts.where("doc_id is null").withColumn(
        "windows", F.lit(None).cast("array<bigint>")
    )
    return with_id.join(known, "doc_id", "left").unionByName(without_id).mapInArrow(
        cut,
        "doc_id long, n_words long, n_removed long, repeats array<array<long>>, kept_sha256 string",
    )

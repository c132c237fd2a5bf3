"""Ranked search for the words of given items, by sequential reads of impact-sorted lists.

A document's score for an item is the sum, over the item's terms, of the term's impact
in the document: a rarity weight times a saturated count (BM25 in whole numbers). The
documents are dealt into segments, and each segment lists the documents of every term
by falling impact. Reading all lists of an item from the top, in step, bounds every
document's score: from below by the impacts read, from above by the last impact read of
each list it has not turned up in. Reading goes on until no document with an open score
could still be among the best, so places, ties and scores are exact. The best of all
segments then compete.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tocoline.llm import words

# Bytes of text in a segment, about, and items searched for in one pass over the documents.
SEGMENT_BYTES = 24 << 20
ITEMS = 4096
# Entries of each list read in the first step; each further step reads twice as many.
FIRST_READ = 64

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BYTES = np.arange(256)
_OUTSIDE = (_BYTES < 128) & ~np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyz"))


def _terms(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, pa.BinaryArray]:
    """The text and the number of each term of ``texts``, and the terms by number."""
    data, bounds = words.joined([(t or b"").translate(_LOWER) for t in texts])
    starts, ends = words.word_spans(data, _OUTSIDE)
    codes, terms = words.span_codes(data, _OUTSIDE, starts, ends)
    return np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds))), codes, terms


def _postings(table: pa.Table, wanted: pa.BinaryArray):
    """Document (row), wanted term and count of each pair that occurs, and terms of each document."""
    row, codes, terms = _terms(table.column("text").cast(pa.binary()).to_pylist())
    number = pc.fill_null(pc.index_in(terms, value_set=wanted), -1).to_numpy()[codes]
    pairs = (row * len(wanted) + number)[number >= 0]
    pairs, counts = np.unique(pairs, return_counts=True)
    return *np.divmod(pairs, max(len(wanted), 1)), counts, np.bincount(row, minlength=len(table))


def best(lists: list[tuple[np.ndarray, np.ndarray]], order: np.ndarray, k: int):
    """The ``k`` documents with the greatest sums of impacts, and those sums.

    Each list has distinct documents and their impacts, by falling impact; ``order``
    has each document's place among equal scores. Documents without impact are left out.
    """
    low = np.zeros(len(order), np.int64)
    seen = np.zeros((len(lists), len(order)), bool)
    last = np.array([impacts[0] for _, impacts in lists])
    read, step = 0, FIRST_READ
    while last.any():
        for i, (docs, impacts) in enumerate(lists):
            low[docs[read : read + step]] += impacts[read : read + step]
            seen[i, docs[read : read + step]] = True
            last[i] = impacts[read + step - 1] if read + step < len(docs) else 0
        read, step = read + step, step * 2
        high = low + last.sum() - last @ seen
        least = np.partition(low, -k)[-k] if len(low) >= k else 0
        if not ((high > low) & (high >= least)).any():
            break
    found = np.flatnonzero(low >= max(np.partition(low, -k)[-k] if len(low) >= k else 0, 1))
    found = found[np.lexsort((order[found], -low[found]))][:k]
    return found, low[found]


def _search(docs: DataFrame, items: pa.Table, id_field: T.StructField, k: int) -> DataFrame:
    """The best ``k`` documents of every segment for each of ``items``."""
    item, codes, terms = _terms(items.column("text").cast(pa.binary()).to_pylist())
    asked = [Counter(codes[item == i].tolist()) for i in range(len(items))]
    ids = items.column("item_id").combine_chunks()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms) + 2, np.int64)  # by term; then documents and terms in all
        for table in words.regrouped(batches, SEGMENT_BYTES):
            _, term, _, lengths = _postings(table, terms)
            held[: len(terms)] += np.bincount(term, minlength=len(terms))
            held[len(terms) :] += np.count_nonzero(lengths), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["term", "held"])

    sums = docs.select("text").mapInArrow(count, "term long, held long").groupBy("term")
    totals = dict(sums.agg(F.sum("held")).collect())  # as many rows as the items have terms
    n_docs, n_terms = totals.get(len(terms), 0), max(totals.get(len(terms) + 1, 0), 1)
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(terms))],
        np.int64,
    )

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in words.regrouped(batches, SEGMENT_BYTES):
            row, term, tf, lengths = _postings(table, terms)
            norm = 25 + 75 * lengths * n_docs // n_terms
            impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[row]))
            falling = np.lexsort((-impact, term))
            row, impact = row[falling], impact[falling]
            ends = np.searchsorted(term[falling], np.arange(len(terms) + 1))
            doc_ids = table.column("doc_id").combine_chunks()
            order = np.empty(len(table), np.int64)
            order[pc.array_sort_indices(doc_ids, null_placement="at_start")] = np.arange(len(table))
            for i, wanted in enumerate(asked):
                spans = [(slice(ends[t], ends[t + 1]), n) for t, n in wanted.items() if ends[t] < ends[t + 1]]
                found, scores = best([(row[s], n * impact[s]) for s, n in spans], order, k)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(np.full(len(found), i))), doc_ids.take(pa.array(found)), pa.array(scores)],
                    ["item_id", "doc_id", "score"],
                )

    schema = T.StructType([id_field, docs.schema["doc_id"], T.StructField("score", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(rank, schema)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank by
    rising ``doc_id``, nulls first. Terms are runs of ASCII letters, digits and all other
    characters beyond ASCII, in lower case for A-Z. Null and empty texts have no terms:
    such documents are never found and such items find nothing. Texts that share an
    ``item_id`` are one item, repeated rows of it one text; repeated documents each
    rank. The items' texts are held in memory, ``ITEMS`` at a time.
    """
    asked = items.groupBy("item_id").agg(F.concat_ws(" ", F.array_sort(F.collect_set("text"))).alias("text"))
    blocks = -(-asked.count() // ITEMS) or 1
    parts = [
        _search(docs, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).toArrow(), items.schema["item_id"], k)
        for b in range(blocks)
    ]
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = reduce(DataFrame.unionAll, parts).withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")

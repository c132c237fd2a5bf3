"""Which documents share a key, for far more keys than documents.

Every Arrow batch of documents first settles its own keys: of the documents that
share one, only the smallest id is sent on. Keys travel packed, one row for each
batch and bucket of the key space, and each bucket is sorted by itself. So a key
that a third of all documents hold costs a bucket one entry a batch, and a bucket's
size is set by the number of buckets, which follows the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocoline.llm.words import sliced

# Keys sorted together, about, and bytes of documents that settle their keys together.
BUCKET_KEYS = 600_000
BATCH_BYTES = 8 << 20

# Gives the keys (unsigned 64-bit) of a batch, the row of each, and whether it is
# indexed: only keys that some document indexes are shared.
KeysOf = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]

_PACKED = "bucket long, keys binary, docs binary, indexed binary"
_FOUND = "doc_id long, key long, first_id long"


def bucket_count(keys: int) -> int:
    """Buckets, a power of two, for about ``keys`` keys."""
    return 1 << max(4, (keys // BUCKET_KEYS).bit_length())


def _holders(keys: np.ndarray, docs: np.ndarray, indexed: np.ndarray):
    """Distinct (key, doc) sorted, with the smallest doc and the indexing of each key."""
    order = np.lexsort((docs, keys))
    keys, docs, indexed = keys[order], docs[order], indexed[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    first = docs[starts][group]
    any_indexed = np.logical_or.reduceat(indexed, starts)[group] if len(keys) else indexed
    distinct = new.copy()
    distinct[1:] |= docs[1:] != docs[:-1]
    return keys[distinct], docs[distinct], first[distinct], any_indexed[distinct], new[distinct]


def shared_keys(
    docs: DataFrame,
    keys_of: KeysOf,
    buckets: int,
    *,
    wide: bool = False,
    firsts: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Documents with a key that a document with a smaller id has as well.

    ``docs`` has ``doc_id`` (long, not null) and what ``keys_of`` reads. Returns
    ``doc_id``, ``key`` and ``first_id``, the smallest id known to hold the key: that
    of the batch or of all documents. With ``firsts``, the documents with the smallest
    ids are returned too where others hold the key.

    Keys are compared, and returned, by their lowest 32 bits and the bucket's; with
    ``wide`` by all 64. Shorter keys take half the room and suit searches whose hits are
    checked afterwards.
    """
    mask = np.uint64((1 << 64) - 1 if wide else 0xFFFFFFFF | (buckets - 1) << 32)

    def rows(docs, keys, first) -> pa.RecordBatch:
        columns = [pa.array(docs), pa.array(keys.view(np.int64)), pa.array(first)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "first_id"])

    def packed(bucket: int, *parts: np.ndarray) -> dict:
        names = ("keys", "docs", "indexed")
        return {"bucket": bucket} | {n: p.tobytes() for n, p in zip(names, parts)}

    schema = pa.schema(
        [("bucket", pa.int64()), *((n, pa.binary()) for n in ("keys", "docs", "indexed"))]
    )

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, batch_bytes):
            yield settled(batch)

    def settled(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, row, indexed = keys_of(batch)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        keys, held, first, indexed, new = _holders(keys & mask, ids[row], indexed)
        single = np.ones(len(new), bool)
        single[:-1] = new[1:]
        shared = ~new | (firsts & ~single)
        out = []
        if shared.any():  # known already: passed on through a bucket of its own
            parts = (keys[shared], held[shared], first[shared])
            out.append(packed(-1 - int(ids[0]) % buckets, *parts))
        keys, held, indexed = keys[new], held[new], indexed[new]
        bucket = ((keys >> np.uint64(32)) & np.uint64(buckets - 1)).astype(np.int64)
        order = np.lexsort((held, bucket))  # runs of equal ids compress well
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        keys = keys if wide else keys.astype(np.uint32)
        for b in np.flatnonzero(np.diff(ends)).tolist():
            some = order[ends[b] : ends[b + 1]]
            out.append(packed(b, keys[some], held[some], np.packbits(indexed[some])))
        return pa.RecordBatch.from_pylist(out, schema)

    def match(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = key[0].as_py()
        if bucket < 0:
            for batch in batches:
                for row in batch.to_pylist():
                    yield rows(
                        np.frombuffer(row["docs"], np.int64),
                        np.frombuffer(row["keys"], np.uint64),
                        np.frombuffer(row["indexed"], np.int64),
                    )
            return
        parts = [row for batch in batches for row in batch.to_pylist()]

        docs = [np.frombuffer(p["docs"], np.int64) for p in parts]
        flags = [
            np.unpackbits(np.frombuffer(p["indexed"], np.uint8), count=len(d)).astype(bool)
            for p, d in zip(parts, docs)
        ]
        keys = [np.frombuffer(p["keys"], np.uint64 if wide else np.uint32) for p in parts]
        keys, held, first, indexed, new = _holders(*map(np.concatenate, (keys, docs, flags)))
        single = np.ones(len(new), bool)
        single[:-1] = new[1:]
        shared = indexed & (~new | (firsts & ~single))
        keys = keys[shared].astype(np.uint64)
        if not wide:
            keys |= np.uint64(bucket << 32)
        yield rows(held[shared], keys, first[shared])

    return docs.mapInArrow(settle, _PACKED).groupBy("bucket").applyInArrow(match, _FOUND)


def characters(docs: DataFrame) -> int:
    """Characters of all texts, to choose a number of buckets by."""
    return docs.agg(F.sum(F.length("text"))).first()[0] or 0

"""Hashes of words and of runs of words, for many texts at once.

Words are runs of bytes other than ASCII white space. Hashes are 64 bits and the
same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed together up to this many bytes; a longer text is hashed alone.
GROUP_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power(base: int, length: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... modulo 2^64."""
    if len(_powers.get(base, ())) < length:
        factors = np.full(max(length, GROUP_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:length]


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with every bit depending on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts``, a line feed around each, and where each text starts.

    The second has one entry more than ``texts``: where another would start.
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    return data, np.cumsum([1, *(len(t) + 1 for t in texts)])


def word_spans(data: np.ndarray, outside: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes not marked in ``outside``, which has the first and last."""
    edges = np.flatnonzero(np.diff(outside[data]))  # words begin and end in turn
    return edges[::2] + 1, edges[1::2] + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes of each span."""
    sums = np.cumsum(_VALUES[data] * _power(_BASE, len(data)))
    return mixed((sums[ends - 1] - sums[starts - 1]) * _power(_INVERSE, len(data))[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the number of words of each text."""
    data, bounds = joined(texts)
    starts, ends = word_spans(data)
    return span_hashes(data, starts, ends), np.diff(np.searchsorted(starts, bounds))


def span_codes(
    data: np.ndarray, outside: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.BinaryArray]:
    """A number for each span of :func:`word_spans`, and the distinct words by number."""
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    inside = data[~outside[data]]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(inside)]
    coded = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def sliced(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices of about ``size`` bytes; a larger row is alone."""
    for batch in batches:
        step = max(1, batch.num_rows * size // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def regrouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rows of ``batches`` in tables of about ``size`` bytes of ``text``; a longer text is alone."""
    held: list[pa.RecordBatch] = []
    filled = 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        part = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(lengths)]
        for start, end in zip(edges, edges[1:]):
            held.append(batch.slice(start, end - start))
            filled += int(lengths[start:end].sum())
            if filled >= size:
                yield pa.Table.from_batches(held)
                held, filled = [], 0
    if held:
        yield pa.Table.from_batches(held)


def groups(texts: list[bytes]) -> Iterator[slice]:
    """Slices of ``texts`` of about ``GROUP_BYTES``."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > GROUP_BYTES:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words, by start; runs may cross texts."""
    n = max(len(hashes) - length + 1, 0)
    h = np.full(n, length, np.uint64)
    for i in range(length):
        h = h * np.uint64(_BASE) + hashes[i : i + n]
    return mixed(h)


def runs_within(counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start (among all words) and text of each run of ``length`` words inside one text."""
    each = np.maximum(counts - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), each)
    first = np.cumsum(counts) - counts
    return first[text] + np.arange(len(text)) - (np.cumsum(each) - each)[text], text

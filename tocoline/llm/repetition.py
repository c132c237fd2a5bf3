"""Quality rules on repetition: how much of a text is copies of itself.

Menus, boilerplate and generated text repeat lines and runs of words. For several run
lengths, the characters inside runs that occur twice or more are measured as a share of
all characters in words; longer runs have lower limits. Runs are compared by rolling
64-bit hashes, for about a megabyte of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tocoline.llm import words

# A text fails with a greater share of its characters inside repeated runs of so many words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# A text fails with a greater share of lines, or of characters in lines, that occurred before.
LINE_LIMIT = 0.30
LINE_CHARS_LIMIT = 0.20
LEAST_WORDS = 50
# A text fails with a greater share of its words in repeated runs of three.
SHORT_RUN = 3
SHORT_RUN_LIMIT = 0.50

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80  # bytes of a character after its first
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_SHARES = ["dup_line_chars", *(f"dup_{n}_words" for n in RUN_LIMITS)]
SCHEMA = ", ".join(
    [*(f"{c} long" for c in _COUNTS), *(f"{c} double" for c in _SHARES), "base_failed boolean, kept boolean"]
)


def _characters(text: bytes) -> int:
    return len(text.decode("utf-8", "replace"))


def _lines(text: bytes) -> tuple[int, int, float]:
    """Lines with a word, those among them that occurred before, and the latter's share of characters."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    seen: set[bytes] = set()
    again = [line for line in lines if line in seen or seen.add(line)]
    if not again:
        return len(lines), 0, 0.0
    return len(lines), len(again), sum(map(_characters, again)) / sum(map(_characters, lines))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _inside(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``length`` words from one of ``starts``."""
    steps = np.bincount(starts, minlength=total + length)
    return np.cumsum(steps[:total] - np.concatenate([np.zeros(length, int), steps])[:total]) > 0


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The columns of :data:`SCHEMA` for each of ``texts`` (UTF-8)."""
    data, bounds = words.joined(texts)
    starts, ends = words.word_spans(data)
    firsts = np.searchsorted(starts, bounds)
    counts, total = np.diff(firsts), len(starts)
    text_of = np.repeat(np.arange(len(texts)), counts)
    before = np.concatenate([[0], np.cumsum(~_CONTINUES[data])])
    chars = before[ends] - before[starts]
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])[bounds]

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[firsts])

    hashes = words.span_hashes(data, starts, ends)
    at, text = words.runs_within(counts, SHORT_RUN)
    salts = words.mixed(np.arange(1, len(texts) + 1, dtype=np.uint64))
    again = _repeated(words.run_hashes(hashes, SHORT_RUN)[at] ^ salts[text])
    at, text = at[again], text[again]  # longer repeated runs start at these words too
    lines = np.array([_lines(t) for t in texts]).reshape(-1, 3)
    out = {
        "n_words": counts,
        "word_chars": per_text(chars),
        "n_symbols": np.diff(symbols),
        "n_lines": lines[:, 0].astype(np.int64),
        "n_dup_lines": lines[:, 1].astype(np.int64),
        "n_repeat_words": per_text(_inside(at, SHORT_RUN, total)),
        "dup_line_chars": lines[:, 2],
    }
    failed = (counts < LEAST_WORDS) | (out["n_repeat_words"] > SHORT_RUN_LIMIT * counts)
    kept = (out["n_dup_lines"] <= LINE_LIMIT * out["n_lines"]) & (lines[:, 2] <= LINE_CHARS_LIMIT)
    for length, limit in RUN_LIMITS.items():
        fits = at + length <= firsts[text + 1]
        at, text = at[fits], text[fits]
        again = _repeated(words.run_hashes(hashes, length)[at] ^ salts[text])
        at, text = at[again], text[again]
        share = per_text(chars * _inside(at, length, total)) / np.maximum(out["word_chars"], 1)
        out[f"dup_{length}_words"] = share
        kept &= share <= limit
    return out | {"base_failed": failed, "kept": kept & ~failed}


def repetition(text: Column) -> Column:
    """Repetition of ``text`` as a struct of :data:`SCHEMA`; null counts as empty.

    Words are runs of characters other than ASCII white space, and a line counts if it
    has one. ``base_failed`` marks texts of under 50 words or with more than half of them
    in repeated runs of three; ``kept`` those that pass all rules. Texts without words
    fail. Each row is measured by itself, so repeated rows get equal results.
    """

    @F.arrow_udf(f"struct<{SCHEMA}>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.cast(pa.binary()).to_pylist()
            parts = [measure(texts[some]) for some in words.groups(texts)] or [measure([])]
            columns = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
            yield pa.StructArray.from_arrays(
                [pa.array(columns[f.split()[0]]) for f in SCHEMA.split(", ")],
                [f.split()[0] for f in SCHEMA.split(", ")],
            )

    return measured(F.coalesce(text, F.lit("")))

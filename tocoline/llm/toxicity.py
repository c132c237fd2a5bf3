"""Toxic documents and their offending sentences, learnt from document labels alone.

Multiple-instance learning: every sentence has a probability of being toxic, from a
logistic model over hashed words, and a document is toxic if any sentence is (the
noisy-or of the sentences). The fit moves the sentence model so that the documents'
probabilities match their labels; the sentences that explain a toxic document are
found on the way.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 15_000
BUCKETS = 1 << 18

_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
_WORD = re.compile(r"\w+")


# A word is itself and its beginnings, which inflected forms share.
_BEGINNINGS = (4, 5)
_PARTS = 1 + len(_BEGINNINGS)


class _Buckets(dict):
    """Hash buckets by word, remembered up to a number of words."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= 300_000:
            self.clear()
        parts = (word, *(f"{word[:n]}-{n}" for n in _BEGINNINGS))
        buckets = self[word] = tuple(zlib.crc32(part.encode()) % BUCKETS for part in parts)
        return buckets


_buckets = _Buckets()


def sentence_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed parts of a text's words, and the number in each sentence that has any."""
    words: list[int] = []
    lengths = []
    for sentence in _SENTENCE.findall(text.lower()):
        found = _WORD.findall(sentence)
        if found:
            words.extend(chain.from_iterable(map(_buckets.__getitem__, found)))
            lengths.append(len(found) * _PARTS)
    return np.array(words, np.int32), np.array(lengths, np.int32)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by bucket
    bias: float

    def sentences(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each sentence."""
        if not len(lengths):
            return np.zeros(0)
        starts = np.cumsum(lengths) - lengths
        return _sigmoid(np.add.reduceat(self.weights[words], starts, dtype=float) + self.bias)

    def document(self, text: str) -> float:
        """Probability that any sentence is toxic; a text without words counts as a
        sentence without any."""
        each = self.sentences(*sentence_words(text))
        return float(1 - np.prod(1 - each)) if len(each) else float(_sigmoid(np.array(self.bias)))


def fit(sample: DataFrame, **settings: float) -> ToxicityModel:
    """A model for ``sample`` (``text``, ``label``), which must be of bounded size.

    Executors hash the words; the driver gets four bytes for each. ``settings`` are
    those of :func:`fit_hashed`.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            coded = [sentence_words(text) for text in rows.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([words.tobytes() for words, _ in coded], pa.binary()),
                    pa.array([lengths.tobytes() for _, lengths in coded], pa.binary()),
                    rows.column(1).cast(pa.int32()),
                ],
                ["words", "lengths", "label"],
            )

    rows = sample.mapInArrow(hashed, "words binary, lengths binary, label int").toArrow()
    rows = rows.sort_by([("words", "ascending"), ("label", "ascending")])
    documents = [
        (np.frombuffer(w.as_py(), np.int32), np.frombuffer(n.as_py(), np.int32), y.as_py())
        for w, n, y in zip(*(rows.column(c) for c in ("words", "lengths", "label")))
        if n.as_py()
    ]
    return fit_hashed(documents, **settings)


def fit_hashed(
    documents: list[tuple[np.ndarray, np.ndarray, int]],
    *,
    steps: int = 1500,
    batch: int = 128,
    rate: float = 0.5,
    sparsity: float = 0.03,
) -> ToxicityModel:
    """Fit to documents given as hashed words, sentence lengths and label.

    AdaGrad over the documents' log-loss, in a fixed order and ``steps`` batches (few
    documents are gone through 40 times at most), with an L1 penalty of
    ``sparsity`` for each batch: a word keeps a weight only if documents call for it
    again and again, so rare words can't stand for the labels of a few texts.
    """
    model = ToxicityModel(np.zeros(BUCKETS), -5.0)
    if not documents:
        return model
    seen, seen_bias = np.ones(BUCKETS), 1.0
    order = np.random.default_rng(7)
    batches = -(-len(documents) // batch)
    for _ in range(min(40, -(-steps // batches))):
        for some in np.array_split(order.permutation(len(documents)), batches):
            words = np.concatenate([documents[i][0] for i in some])
            lengths = np.concatenate([documents[i][1] for i in some])
            counts = np.array([len(documents[i][1]) for i in some])
            label = np.array([documents[i][2] for i in some], float)
            each = model.sentences(words, lengths)
            none = np.add.reduceat(np.log1p(-each.clip(max=1 - 1e-12)), np.cumsum(counts) - counts)
            toxic = -np.expm1(none)
            # slope of the log-loss by each sentence's logit
            factor = np.where(label > 0, -(1 - toxic) / toxic.clip(1e-9), 1.0)
            slope = each * np.repeat(factor, counts)
            by_word = np.bincount(words, np.repeat(slope, lengths), BUCKETS)
            seen += by_word**2
            step = rate / np.sqrt(seen)
            moved = model.weights - step * by_word
            model.weights = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
            seen_bias += slope.sum() ** 2
            model.bias -= rate * slope.sum() / np.sqrt(seen_bias)
    model.weights = model.weights.astype(np.float32)
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that ``text`` is toxic; null counts as empty.

    The model is sent with the function: one number for each of ``BUCKETS``.
    """

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.document, texts.to_pylist()), pa.float64())

    return scores(F.coalesce(text, F.lit("")))


def offending_sentences(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """The sentences that ``model`` finds toxic: ``doc_id``, ``start``, ``sentence``, ``score``.

    ``start`` is the sentence's first character in the text, from 0. Texts that are
    null or have no such sentence give no row.
    """
    kind = "array<struct<start:int,sentence:string,score:double>>"

    @F.arrow_udf(kind)
    def located(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            spans = [s for s in _SENTENCE.finditer(text) if _WORD.search(s[0])]
            each = [model.document(s[0]) for s in spans]
            found.append(
                [
                    {"start": s.start(), "sentence": s[0], "score": p}
                    for s, p in zip(spans, each)
                    if p >= least
                ]
            )
        fields = [("start", pa.int32()), ("sentence", pa.string()), ("score", pa.float64())]
        return pa.array(found, pa.list_(pa.struct(fields)))

    found = docs.select("doc_id", located(F.coalesce("text", F.lit(""))).alias("found"))
    return found.select("doc_id", F.inline("found"))

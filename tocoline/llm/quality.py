"""Text quality by a factorisation machine.

Features are hashed words, statistics of the text's structure and its metadata.
Besides a weight, every feature has a short vector, and each pair of features
interacts by the product of theirs. The sum over all pairs is half the difference
between the square of the sum and the sum of the squares, so a text is scored in
time linear in its features.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 15_000
BUCKETS = 1 << 16
FACTORS = 6

_TOKEN = re.compile(r"\w+|[^\w\s]+")
# Steps into which each statistic is cut; each step is a feature of its own.
_STEPS = 16


def _statistics(text: str, tokens: list[str], counts: Counter) -> list[float]:
    """Structure and metadata as numbers between 0 and 1."""
    n, chars = max(len(tokens), 1), max(len(text), 1)
    words = [t for t in counts if t[0].isalnum()]
    held = sum(counts[w] for w in words)
    lines = text.count("\n") + 1
    return [
        len(counts) / n,  # variety
        max(counts.values(), default=0) / n,  # the commonest token's share
        held / n,  # words among tokens
        sum(counts[w] for w in words if w.isupper()) / max(held, 1),
        sum(counts[w] for w in words if w.istitle()) / max(held, 1),
        sum(counts[w] for w in words if w[0].isdigit()) / max(held, 1),
        min(sum(len(w) * counts[w] for w in words) / max(held, 1) / 16, 1.0),
        text.count(" ") / chars,
        min(np.log1p(lines) / 8, 1.0),
        min(n / lines / 200, 1.0),  # tokens a line
        min(np.log1p(len(text)) / 14, 1.0),  # length, the one metadatum of a bare text
    ]


STATISTICS = 11
FEATURES = BUCKETS + STATISTICS * _STEPS


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text, each once, and their values.

    The words' values have a length of 1 together, as have the statistics'.
    """
    tokens = _TOKEN.findall(text)
    counts = Counter(tokens)
    hashed: dict[int, float] = {}
    for token, count in counts.items():
        bucket = zlib.crc32(token.lower().encode()) % BUCKETS
        hashed[bucket] = hashed.get(bucket, 0.0) + count
    numbers = np.fromiter(hashed, np.int32, len(hashed))
    values = np.sqrt(np.fromiter(hashed.values(), np.float32, len(hashed)) / max(len(tokens), 1))
    steps = np.minimum(np.array(_statistics(text, tokens, counts)) * _STEPS, _STEPS - 1).astype(int)
    structure = BUCKETS + np.arange(STATISTICS) * _STEPS + steps
    return (
        np.concatenate([numbers, structure]).astype(np.int32),
        np.concatenate([values, np.full(STATISTICS, STATISTICS**-0.5)]).astype(np.float32),
    )


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # by feature
    vectors: np.ndarray  # by feature and factor

    def logit(self, numbers: np.ndarray, values: np.ndarray) -> float:
        shares = self.vectors[numbers] * values[:, None]
        pairs = (shares.sum(0) ** 2).sum() - (shares**2).sum()
        return float(self.bias + self.weights[numbers] @ values + pairs / 2)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.logit(*features(text)), -30, 30))))


def fit(sample: DataFrame, *, passes: int = 8, batch: int = 64, rate: float = 0.1) -> FactorisationMachine:
    """A model for ``sample`` (``text``, ``label``), which must be of bounded size.

    Executors extract the features. AdaGrad over the log-loss, in a fixed order.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [features(text) for text in rows.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([numbers.tobytes() for numbers, _ in found], pa.binary()),
                    pa.array([values.tobytes() for _, values in found], pa.binary()),
                    rows.column(1).cast(pa.int32()),
                ],
                ["numbers", "amounts", "label"],
            )

    rows = sample.mapInArrow(extracted, "numbers binary, amounts binary, label int").toArrow()
    rows = rows.sort_by([(c, "ascending") for c in ("numbers", "amounts", "label")])
    documents = [
        (np.frombuffer(i.as_py(), np.int32), np.frombuffer(x.as_py(), np.float32), y.as_py())
        for i, x, y in zip(*(rows.column(c) for c in ("numbers", "amounts", "label")))
    ]
    random = np.random.default_rng(7)
    model = FactorisationMachine(
        0.0,
        np.zeros(FEATURES, np.float32),
        random.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32),
    )
    if not documents:
        return model
    seen, seen_vectors = np.full(FEATURES, 1e-2), np.full((FEATURES, FACTORS), 1e-2)
    for _ in range(passes):
        for some in np.array_split(random.permutation(len(documents)), -(-len(documents) // batch)):
            numbers = np.concatenate([documents[i][0] for i in some])
            values = np.concatenate([documents[i][1] for i in some])
            counts = np.array([len(documents[i][0]) for i in some])
            label = np.array([documents[i][2] for i in some], float)
            starts = np.cumsum(counts) - counts
            shares = model.vectors[numbers] * values[:, None]
            sums = np.add.reduceat(shares, starts)
            pairs = (sums**2).sum(1) - np.add.reduceat((shares**2).sum(1), starts)
            linear = np.add.reduceat(model.weights[numbers] * values, starts)
            logit = np.clip(model.bias + linear + pairs / 2, -30, 30)
            slope = 1 / (1 + np.exp(-logit)) - label
            model.bias -= rate * float(slope.mean())
            used, place = np.unique(numbers, return_inverse=True)
            each = np.repeat(slope, counts) * values
            by_weight = np.bincount(place, each)
            seen[used] += by_weight**2
            model.weights[used] -= rate * by_weight / np.sqrt(seen[used])
            others = np.repeat(sums, counts, axis=0) - shares
            by_vector = np.stack(
                [np.bincount(place, each * others[:, f]) for f in range(FACTORS)], axis=1
            )
            seen_vectors[used] += by_vector**2
            model.vectors[used] -= rate * by_vector / np.sqrt(seen_vectors[used])
    return model


def quality(text: Column, model: FactorisationMachine) -> Column:
    """The probability (0 to 1) that ``text`` is of good quality; null counts as empty.

    The model is sent with the function: ``FACTORS`` + 1 numbers for each feature.
    """

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.score, texts.to_pylist()), pa.float64())

    return scores(F.coalesce(text, F.lit("")))

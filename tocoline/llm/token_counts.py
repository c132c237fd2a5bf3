"""Token counts of texts with a SentencePiece model, inside Arrow functions.

Only lengths leave the Python workers. Texts are encoded in groups of about equal
bytes, and a long text is cut where no piece of the vocabulary can span the cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Texts are encoded together up to this many characters; longer ones are cut.
BATCH_CHARS = 1 << 18

_SPACE = "▁"  # how pieces write a space


def spaces_open_pieces(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece has a space after another character, so texts can be cut there."""
    return all(
        _SPACE not in model.id_to_piece(i).lstrip(_SPACE) for i in range(model.get_piece_size())
    )


def cut(text: str, limit: int) -> Iterator[str]:
    """Parts of ``text`` whose token counts add up to its own.

    A part ends before a space that follows another character, at the first such
    place after ``limit`` characters; the space is left out, as the model opens
    every text with one. Text without such a place stays whole.
    """
    start = 0
    while len(text) - start > limit:
        at = text.find(" ", start + limit)
        while at > 0 and text[at - 1] in (" ", _SPACE):
            at = text.find(" ", at + 1)
        if at < 0 or at + 1 == len(text):
            break
        yield text[start:at]
        start = at + 1
    yield text[start:]


def count_tokens(
    texts: list[str], model: sentencepiece.SentencePieceProcessor, limit: int, cuts: bool
) -> list[int]:
    """Tokens of each text, encoding at most about ``limit`` characters at once."""
    counts = [0] * len(texts)
    owners: list[int] = []
    parts: list[str] = []
    size = 0

    def flush() -> None:
        for owner, ids in zip(owners, model.encode(parts, num_threads=1)):
            counts[owner] += len(ids)
        owners.clear()
        parts.clear()

    for i, text in enumerate(texts):
        for part in cut(text, limit) if cuts else [text]:
            if parts and size + len(part) > limit:
                flush()
                size = 0
            owners.append(i)
            parts.append(part)
            size += len(part)
    if parts:
        flush()
    return counts


def token_count(
    spark: SparkSession, text: Column, model_file: str, *, batch_chars: int = BATCH_CHARS
) -> Column:
    """Number of tokens (long) of ``text``, without begin or end tokens; null counts as empty.

    ``model_file`` is read once, on the driver, and broadcast: a vocabulary is a few MB
    and does not grow with the data.
    """
    with open(model_file, "rb") as f:
        proto = spark.sparkContext.broadcast(f.read())
    loaded: list = []

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not loaded:
            model = sentencepiece.SentencePieceProcessor(model_proto=proto.value)
            # texts are cut only if the model opens each with the space that the cut drops
            opens = model.encode("a a") == 2 * model.encode("a")
            loaded.extend((model, opens and spaces_open_pieces(model)))
        model, cuts = loaded
        for batch in batches:
            yield pa.array(count_tokens(batch.to_pylist(), model, batch_chars, cuts), pa.int64())

    return counts(F.coalesce(text, F.lit("")))

"""Byte and text helpers for record keys and values (all built-in expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT = "�"
# U+FFFD encoded as UTF-8 and read back one character per byte (ISO-8859-1).
_REPLACEMENT_AS_LATIN1 = "ï¿½"


def decode_utf8(binary: Column) -> Column:
    """Decode bytes as UTF-8, one U+FFFD per maximal ill-formed subpart."""
    return F.make_valid_utf8(binary.cast("string"))


def is_valid_utf8(binary: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(binary.cast("string"))


def _count(text: Column, needle: str) -> Column:
    return (F.char_length(text) - F.char_length(F.replace(text, F.lit(needle), F.lit("")))) / F.lit(
        len(needle)
    )


def replacements_inserted(binary: Column) -> Column:
    """How many U+FFFD characters decoding inserts (genuine U+FFFD in the bytes not counted)."""
    decoded = _count(decode_utf8(binary), REPLACEMENT)
    genuine = _count(F.decode(binary, "ISO-8859-1"), _REPLACEMENT_AS_LATIN1)
    return (decoded - genuine).cast("int")

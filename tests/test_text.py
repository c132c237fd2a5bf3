"""UTF-8 decoding of record bytes: one replacement per maximal ill-formed subpart."""

from __future__ import annotations

from pyspark.sql import functions as F

from tocoline.functions.text import decode_utf8, is_valid_utf8, replacements_inserted

# Made-up byte strings: valid text, truncated, overlong, surrogate, out of range, and a genuine U+FFFD.
CASES = [
    b"ok", b"\xe2\x82", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xff",
    b"a\xe2\x82\xacb", b"\xef\xbf\xbd\xff", b"\xf0\x9f\x98", b"\xe1\x80\xe2\xf0\x91\x92\xf1\xbf\x41", b"",
    "Geburtshilfe Süd".encode(), b"\x00\xef\xbb\xbf{}",
]


def test_decoding_follows_the_unicode_practice(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "b binary")
    rows = df.select(
        "b", decode_utf8(F.col("b")).alias("d"), is_valid_utf8(F.col("b")).alias("v"),
        replacements_inserted(F.col("b")).alias("n"),
    ).collect()
    for r in rows:
        raw = bytes(r["b"])
        expected = raw.decode("utf-8", "replace")
        assert r["d"] == expected
        try:
            raw.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert r["v"] == valid
        assert r["n"] == expected.count("�") - raw.count(b"\xef\xbf\xbd")

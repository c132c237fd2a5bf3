"""Blocked gap finding against a plain scan of sorted offsets (made-up offsets)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tocoline.operators import archive as A


def _brute(offsets):
    out = set()
    for (topic, partition), values in offsets.items():
        values = sorted(set(values))
        for a, b in zip(values, values[1:]):
            if b > a + 1:
                out.add((topic, partition, a + 1, b - 1, b - a - 1))
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from(["t1", "t2"]), st.integers(0, 2)),
        st.lists(st.integers(0, 60), min_size=1, max_size=25),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 7),
)
def test_gaps_across_blocks(spark, offsets, block):
    rows = [(t, p, o) for (t, p), values in offsets.items() for o in values + values[:2]]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = {tuple(r) for r in A.offset_gaps(df, block).collect()}
    assert got == _brute(offsets)

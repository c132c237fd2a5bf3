"""Laws of the channel split on generated messages (all made up for the test)."""

from __future__ import annotations

import collections
import json

import rules_oracle as rules
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tocoline.operators import messages as M

READINGS = st.one_of(
    st.integers(min_value=-5, max_value=300),
    st.floats(min_value=-1e3, max_value=1e9, allow_nan=False, allow_infinity=False),
    st.text(max_size=4),
    st.none(),
    st.lists(st.integers(min_value=0, max_value=250), max_size=5),
    st.dictionaries(st.sampled_from(["bpm", "q", "a"]), st.integers(0, 9), max_size=2),
)
CODES = st.sampled_from(["fhr1", "fhr2", "fhr3", "utrine", "uterine", "FHR1", " fhr2", "mhr", "spo2"])


@st.composite
def components(draw):
    out = []
    for code in draw(st.lists(CODES, max_size=7)):
        field = "value" if code in ("utrine", "uterine", "spo2") else "hr"
        out.append({"code": code, field: draw(READINGS)})
    return out


def _frame(spark, messages):
    rows = [(0, i, json.dumps({"kafka_start_time": 1000 + i, "component": c})) for i, c in enumerate(messages)]
    return spark.createDataFrame(rows, "partition int, offset bigint, value_text string").withColumn(
        "topic", F.lit("ctg.monitor.raw")
    )


def _pairs(df, channels=("fhr1", "fhr2", "fhr3")):
    stamped = M.stamp_received(M.parse_messages(df, on_error="fail"), F.lit(7).cast("bigint"))
    rows = M.split_channels(stamped, channels).select("offset", "channel", "hr", "uterine").collect()
    return collections.Counter(tuple(r) for r in rows)


@settings(max_examples=12, deadline=None)
@given(st.lists(components(), min_size=1, max_size=8))
def test_split_laws(spark, messages):
    df = _frame(spark, messages)
    pairs = _pairs(df)

    # Same pairs as the plain statement of the rules.
    expected = collections.Counter()
    for i, c in enumerate(messages):
        text = json.dumps({"kafka_start_time": 1000 + i, "component": c})
        for ch, hr, ut, _ in rules.pairs(text):
            expected[(i, ch, hr, ut)] += 1
    assert pairs == expected

    # At most one pair per message and channel.
    assert all(n == 1 for n in pairs.values())
    per_channel = collections.Counter((o, ch) for o, ch, _, _ in pairs)
    assert all(n == 1 for n in per_channel.values())

    # The split equals the union of the single-channel splits.
    union = collections.Counter()
    for ch in ("fhr1", "fhr2", "fhr3"):
        union += _pairs(df, (ch,))
    assert union == pairs

    # Repartitioning the input changes nothing.
    assert _pairs(df.repartition(3)) == pairs


@settings(max_examples=8, deadline=None)
@given(st.lists(components(), min_size=1, max_size=6), st.lists(st.sampled_from(["mhr", "spo2", "FHR1"]), max_size=3))
def test_unknown_codes_change_nothing(spark, messages, extra):
    noisy = [c + [{"code": code, "hr": 1, "value": 2} for code in extra] for c in messages]
    assert _pairs(_frame(spark, noisy)) == _pairs(_frame(spark, messages))

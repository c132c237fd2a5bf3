"""Bucketed sessionization against sorting every device's records."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tocoline.operators import sessions as SS
from test_streams import _brute_sessions

BASE = dt.datetime(2026, 3, 2)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "GW"]), st.integers(min_value=0, max_value=6 * 3600)),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([1, 10, 30]),
)
def test_bucketed_sessions_equal_sorted_sessions(spark, events, gap):
    rows = [(d, BASE + dt.timedelta(seconds=s)) for d, s in events]
    df = spark.createDataFrame(rows, "device string, timestamp timestamp")
    got = {tuple(r) for r in SS.device_sessions(df, gap).select(
        "device", "session_start", "session_end", "records").collect()}
    assert got == _brute_sessions(rows, gap)


def test_gap_boundary_is_inclusive(spark):
    # Exactly one gap apart stays in one session; one second more splits it.
    rows = [("d", BASE), ("d", BASE + dt.timedelta(minutes=10)), ("d", BASE + dt.timedelta(minutes=20, seconds=1))]
    df = spark.createDataFrame(rows, "device string, timestamp timestamp")
    got = sorted(tuple(r) for r in SS.device_sessions(df, 10).select("session_start", "records").collect())
    assert got == [(BASE, 2), (BASE + dt.timedelta(minutes=20, seconds=1), 1)]

"""Each step from an accepted message to a channel's pair, against the plain-Python rules."""

from __future__ import annotations

import collections
import time

import pytest
import rules_oracle as rules

from tocoline.plans import monitoring, scoring

CHANNELS = ("fhr1", "fhr2", "fhr3")


def _decoded(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


@pytest.fixture(scope="module")
def accepted(spark, odd):
    """(coordinates, text, device, day) of each accepted row of the topic, copies included."""
    return [
        ((r.topic, r.partition, r.offset), _decoded(r.value), _decoded(r.key), r.timestamp.date())
        for r in scoring.topic_records(spark, odd).collect()
        if rules.validate(_decoded(r.value)) is None
    ]


def _last(text, code, field):
    """The reading (``hr`` or ``value``) of the last component with this code."""
    found = [c for c in rules.parse(text)[1] or [] if c[0] == code]
    return found[-1][1 if field == "hr" else 2] if found else None


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_readings_of_each_message(spark, odd, accepted):
    own = collections.Counter((*at, "fhr1", _last(text, "fhr1", "hr")) for at, text, *_ in accepted)
    shared = collections.Counter((*at, _last(text, "utrine", "value")) for at, text, *_ in accepted)
    assert {r[-1] for r in own} > {None}
    assert _rows(scoring.select_reading(spark, odd)) == own
    assert _rows(scoring.select_shared_reading(spark, odd)) == shared


def test_timing_carries_the_start_time_and_one_receive_stamp(spark, odd, accepted):
    before = time.time() * 1000 - 1
    got = scoring.project_timing(spark, odd).collect()
    starts = collections.Counter((*at, rules.parse(text)[0]) for at, text, *_ in accepted)
    assert collections.Counter(tuple(r[:4]) for r in got) == starts
    assert all(before <= r.kafka_receive_time <= time.time() * 1000 for r in got)


def test_only_complete_candidates_become_pairs(spark, odd, accepted):
    expected = collections.Counter(
        (*at, channel, hr, uterine)
        for at, text, *_ in accepted
        for channel, hr, uterine, _ in rules.pairs(text)
    )
    assert _rows(scoring.filter_complete(spark, odd)) == expected
    columns = ["topic", "partition", "offset", "channel", "hr", "uterine"]
    for job, channel in zip(
        (scoring.channel_pairs_fhr1, scoring.channel_pairs_fhr2, scoring.channel_pairs_fhr3), CHANNELS
    ):
        own = {row: n for row, n in expected.items() if row[3] == channel}
        assert own and _rows(job(spark, odd).select(*columns)) == own


def test_daily_coverage_counts_each_record_once(spark, odd, accepted):
    days = collections.defaultdict(list)
    for at, text, device, day in {a[0]: a for a in accepted}.values():
        with_pair = {p[0] for p in rules.pairs(text)}
        shared = _last(text, "utrine", "value") is not None
        days[device, day].append([shared, *(c in with_pair for c in CHANNELS)])
    got = {tuple(r[:2]): r[2:] for r in monitoring.device_channel_coverage_daily(spark, odd).collect()}
    assert got.keys() == days.keys()
    for key, flags in days.items():
        shares = [sum(column) / len(flags) for column in zip(*flags)]
        assert got[key][0] == len(flags)
        assert list(got[key][1:]) == pytest.approx(shares)

"""Posts over time, first and repeated posts, and channels that show the same heart rate."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import json
import math

import pytest
import rules_oracle as rules

from tocoline.operators import monitoring as T
from tocoline.operators import replies as P
from tocoline.plans import monitoring, replies


def test_posts_per_minute_equal_a_direct_count(spark, odd):
    minutes = collections.defaultdict(list)
    for r in replies.replies_table(spark, odd).collect():
        minutes[r.sent_ms // 60_000, r.channel].append(r)
    got = replies.scoring_throughput_per_minute(spark, odd)
    got = {(int(r.minute.timestamp()) // 60, r.channel): r[2:] for r in got.collect()}
    assert got.keys() == minutes.keys()
    for key, posts in minutes.items():
        waits = [r.answered_ms - r.sent_ms for r in posts if r.answered_ms is not None]
        usable = sum(rules.reply_accepted(r.status, r.body) for r in posts)
        assert got[key][:2] == (len(posts), usable)
        assert got[key][2] == (pytest.approx(sum(waits) / len(waits)) if waits else None)


def test_kinds_of_posts(spark):
    # made-up posts of two requests: (reply, offset, sent, stamp of the record's receipt)
    posts = [
        (1, 7, 100, 50),
        (2, 7, 200, 50),
        (3, 7, 300, 90),
        (4, 7, 300, 90),
        (5, 7, 400, None),
        (6, 7, 500, 95),
        (7, 7, 600, 50),
        (8, 9, 100, None),
        (9, 9, 200, None),
    ]
    sent = spark.createDataFrame(
        [(i, "t", 0, offset, "fhr1", ms) for i, offset, ms, _ in posts],
        "reply_id long, topic string, partition int, offset long, channel string, sent_ms long",
    )
    stamps = spark.createDataFrame(
        [(i, stamp) for i, _, _, stamp in posts if stamp], "reply_id long, received_ms long"
    )
    got = {r.reply_id: (r.attempt, r.kind) for r in P.classify_posts(sent, stamps).collect()}
    kinds = ["first", "retry", "repost", "retry", "unknown", "unknown", "retry", "first", "unknown"]
    assert got == dict(zip(range(1, 10), zip([1, 2, 3, 4, 5, 6, 7, 1, 2], kinds)))


def test_every_post_has_one_kind(spark, odd):
    got = replies.classify_posts(spark, odd).collect()
    assert sorted(r.reply_id for r in got) == sorted(
        r.reply_id for r in replies.replies_table(spark, odd).collect()
    )
    assert all((r.attempt == 1) == (r.kind == "first") for r in got)


def _rate(reading):
    value = None if reading is None else json.loads(reading)
    samples = value if isinstance(value, list) else [value]
    numbers = [x for x in samples if isinstance(x, (int, float)) and not isinstance(x, bool)]
    rate = math.floor(sum(numbers) / len(numbers) + 0.5) if numbers else 0
    return rate if rate > 0 else None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_coincident_rates_equal_a_direct_count(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = collections.defaultdict(list)
    for r in monitoring.unique_records(spark, folder).collect():
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        if rules.validate(text) is not None:
            continue
        last = {code: hr for code, hr, _ in rules.parse(text)[1] or []}
        device = None if r.key is None else bytes(r.key).decode("utf-8", "replace")
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        for a, b in itertools.combinations(T.RATE_CODES, 2):
            rates = _rate(last.get(a)), _rate(last.get(b))
            if None not in rates:
                expected[device, hour, a, b].append(abs(rates[0] - rates[1]) <= 5)
    got = {tuple(r[:4]): tuple(r[4:]) for r in monitoring.signal_coincidence(spark, folder).collect()}
    assert expected and got == {k: (len(v), sum(v), sum(v) / len(v)) for k, v in expected.items()}


def test_rates_of_made_up_readings(spark):
    # made-up messages: numbers, samples, text and no signal; the second row is a copy
    def message(*readings):
        return json.dumps(
            {
                "kafka_start_time": 1,
                "component": [{"code": f"fhr{i}", "hr": r, "value": 0} for i, r in enumerate(readings, 1)],
            }
        ).encode()

    rows = [
        (1, message(140, [144.4, 144.6, "9", None], "140")),
        (1, message(140, [144.4, 144.6, "9", None], "140")),
        (2, message(140, 146, 0)),
        (3, message([], {}, 140)),
    ]
    at = dt.datetime(2026, 3, 2, 10, 30, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [("t", 0, offset, b"d", value, at) for offset, value in rows],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp",
    )
    got = T.signal_coincidence(T.checked(records)).collect()
    assert [tuple(r[2:]) for r in got] == [("fhr1", "fhr2", 2, 1, 0.5)]

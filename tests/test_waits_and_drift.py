"""Queues of single posters, drift from day to day and results per message, against direct counts."""

from __future__ import annotations

import json
import shutil
from collections import defaultdict

import pytest
import rules_oracle as rules
from pyspark.sql import functions as F
from tocoline.operators import queues as Q
from tocoline.plans import scoring

HOUR = 3_600_000


def plain_waits(replies, stamps):
    received = {s.reply_id: s.received_ms for s in stamps}
    posts = defaultdict(list)
    for r in replies:
        if r.answered_ms is not None and received.get(r.reply_id) is not None:
            posts[r.channel].append((received[r.reply_id], r.reply_id, max(r.answered_ms - r.sent_ms, 0)))
    out = {}
    for channel, found in posts.items():
        free, started = None, []
        for at, _, busy in sorted(found):
            start = at if free is None else max(at, free)
            free = start + busy
            started.append((at, start, busy))
        for hour in {at // HOUR for at, _, _ in started}:
            mine = [(start - at, busy) for at, start, busy in started if at // HOUR == hour]
            waits = [w for w, _ in mine]
            backlog = sum(at // HOUR <= hour < start // HOUR for at, start, _ in started)
            out[channel, hour] = (len(mine), sum(b for _, b in mine), sum(waits) / len(mine), max(waits), backlog)
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("slower", [1, 2000])
def test_waits_equal_one_queue_per_channel(spark, request, which, slower):
    folder = request.getfixturevalue(which)
    replies = spark.read.parquet(f"{folder}/service_replies.parquet")
    # services made slower, so that queues last for hours
    replies = replies.withColumn("answered_ms", F.expr(f"sent_ms + (answered_ms - sent_ms) * {slower}"))
    stamps = spark.read.parquet(f"{folder}/request_stamps.parquet")
    expected = plain_waits(replies.collect(), stamps.collect())
    assert slower == 1 or any(v[4] for v in expected.values())
    for block in (1000, 60_000, 7 * HOUR):
        rows = Q.single_poster_waits(replies, stamps, block).withColumn("hour", F.unix_millis("hour") / HOUR).collect()
        got = {(r.channel, int(r.hour)): (r.posts, r.busy_ms, r.mean_wait_ms, r.max_wait_ms, r.backlog) for r in rows}
        assert len(rows) == len(expected) and got.keys() == expected.keys()
        for key, values in got.items():
            assert values == pytest.approx(expected[key])


def chosen(spark, folder):
    """Messages by record, with their pairs, and each request's latest usable answer."""
    messages = {
        (r.topic, r.partition, r.offset): (r, rules.pairs(r.value_text))
        for r in scoring.decoded(spark, folder).join(
            scoring.topic_records(spark, folder).select("topic", "partition", "offset", F.col("key").alias("k"), F.col("timestamp").alias("at")),
            ["topic", "partition", "offset"],
        ).collect()
        if rules.validate(r.value_text) is None
    }
    answers = {}
    for r in spark.read.parquet(f"{folder}/service_replies.parquet").collect():
        if rules.failure_reason(r.status, r.body) is None:
            key = (r.topic, r.partition, r.offset, r.channel)
            rank = (r.answered_ms is not None, r.answered_ms or 0, r.reply_id)
            answers[key] = max(answers.get(key, (rank, r)), (rank, r), key=lambda a: a[0])
    return messages, {k: r for k, (_, r) in answers.items()}


def plain_number(text):
    value = json.loads(text)
    return float(value) if type(value) in (int, float) else None

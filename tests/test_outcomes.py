"""Stopping at failed answers, posting with a log, and outages, against plain statements of the rules."""

from __future__ import annotations

import os
import sys
from collections import defaultdict

import pytest
import rules_oracle as rules
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tocoline.config import DEFAULT_ROUTES
from tocoline.operators import outages as O
from tocoline.plans import scoring
from tocoline.sources.records import read_archive
from tocoline.streaming import jobs as SJ

KEY = ["topic", "partition", "offset", "channel"]
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def recorded(spark, folder):
    """Requests of the archive, replies by request in order of sending, and stamp keys."""
    records = scoring.decoded(spark, folder).select("topic", "partition", "offset", "value_text").collect()
    requests = {
        (r.topic, r.partition, r.offset, pair[0])
        for r in records
        if rules.validate(r.value_text) is None
        for pair in rules.pairs(r.value_text)
    }
    replies = defaultdict(list)
    for r in sorted(spark.read.parquet(f"{folder}/service_replies.parquet").collect(), key=lambda r: (r.sent_ms, r.reply_id)):
        replies[r.topic, r.partition, r.offset, r.channel].append(r)
    return requests, replies, {r.channel: r.stamp_key for r in DEFAULT_ROUTES}


def outcome(reply, stamps):
    if reply is None:
        return "no_answer", None, None
    reason = rules.failure_reason(reply.status, reply.body)
    text = None if reason else rules.stamp(reply.body, stamps[reply.channel], reply.answered_ms)
    return reason or "answered", reply.reply_id, text


def test_a_partition_without_failures_gives_everything(spark):
    from tocoline.operators import replies as P

    rows = [("t", 0, i, "fhr1", "answered" if i != 3 else "http_error") for i in range(6)]
    rows += [("t", 1, i, "fhr1", "answered") for i in range(4)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, channel string, outcome string")
    kept = P.until_failure(df, P.stopping_points(df)).collect()
    assert sorted((r.partition, r.offset) for r in kept) == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3)]


class Service:
    """Made-up prediction service that notes each post and may be told, by files, to fail or to kill its task."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, body, headers):
        number = int(body.split(",")[0].strip("["))
        if number % 7 == 3 and os.path.exists(f"{self.folder}/deadly"):
            raise RuntimeError("the task dies")
        with open(f"{self.folder}/{number}", "a") as f:
            f.write(".")
        if number % 7 == 5 and os.path.exists(f"{self.folder}/down"):
            return 503, "busy"
        return 200, '{"score":1}'


def run_stream(spark, tmp_path, service, **options):
    from functools import partial

    stream = read_archive(spark, str(tmp_path / "source"), streaming=True, max_files_per_trigger=2)
    names = ("results", "lines", "checkpoint", "posts")
    query = SJ.score_monitor_stream(
        stream, DEFAULT_ROUTES, *(str(tmp_path / n) for n in names),
        transport_factory=partial(Service, str(service)), available_now=True, **options,
    )
    SJ.run_until_done(query)


def posts_of(service):
    return {int(p.name): len(p.read_text()) for p in service.iterdir() if p.name.isdigit()}


def plain_outages(replies, min_failures):
    answered = {tuple(r[k] for k in KEY) for r in replies if rules.failure_reason(r.status, r.body) is None}
    out = []
    by_endpoint = defaultdict(list)
    for r in sorted(replies, key=lambda r: (r.sent_ms, r.reply_id)):
        by_endpoint[r.endpoint].append(r)
    for endpoint, posts in by_endpoint.items():
        run = []
        for r in [*posts, None]:
            if r is not None and rules.failure_reason(r.status, r.body) in ("no_answer", "http_error"):
                run.append(r)
                continue
            if len(run) >= min_failures:
                keys = {tuple(x[k] for k in KEY) for x in run}
                end = None if r is None else r.sent_ms
                out.append((endpoint, run[0].reply_id, run[0].sent_ms, end, len(run), len(keys), len(keys - answered)))
            run = []
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_outages_equal_a_sorted_list(spark, request, which):
    replies = spark.read.parquet(f"{request.getfixturevalue(which)}/service_replies.parquet")
    rows = replies.collect()
    for least, block in ((1, 1000), (2, 60_000), (2, 86_400_000)):
        found = O.scoring_outages(replies, least, block)
        found = found.withColumns({c: F.unix_millis(c) for c in ("outage_start", "outage_end")})
        assert sorted(map(tuple, found.collect()), key=repr) == plain_outages(rows, least)

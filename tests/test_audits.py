"""Audit and reconciliation jobs against direct Python counts over whole tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
import rules_oracle as rules

from tocoline.plans import archive, monitoring, reconcile, replies, scoring

STAMP_KEYS = {c: f"Prediction_Received_{c.upper()}_Time" for c in ("fhr1", "fhr2", "fhr3", "fhr4")}


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _epoch_ms(ts):
    return int((_utc(ts) - dt.datetime(1970, 1, 1)).total_seconds() * 1000 // 1)


@pytest.fixture(scope="module")
def world(spark, odd):
    records = archive.all_records(spark, odd).collect()
    raw_replies = replies.replies_table(spark, odd).collect()
    unique = {}
    for r in records:
        unique[(r.topic, r.partition, r.offset)] = r
    accepted = {}
    for key, r in unique.items():
        if key[0] == "ctg.monitor.raw" and rules.validate(_text(r.value)) is None:
            accepted[key] = r
    pairs = {}
    for key, r in accepted.items():
        for ch, *_ in rules.pairs(_text(r.value)):
            pairs[key + (ch,)] = r
    by_key = collections.defaultdict(list)
    for r in raw_replies:
        by_key[(r.topic, r.partition, r.offset, r.channel)].append(r)
    return {"records": records, "unique": unique, "accepted": accepted, "pairs": pairs,
            "replies": raw_replies, "by_key": by_key}


def _ok(r):
    return rules.reply_accepted(r.status, r.body)


def test_unanswered_requests(spark, odd, world):
    expected = {}
    for key in world["pairs"]:
        tries = world["by_key"].get(key, [])
        if any(_ok(r) for r in tries):
            continue
        last = max(tries, key=lambda r: (r.sent_ms, r.reply_id)) if tries else None
        expected[key] = (len(tries), last.status if last else None, last.sent_ms if last else None)
    got = {tuple(r[:4]): tuple(r[4:]) for r in reconcile.unanswered_requests(spark, odd).collect()}
    assert got == expected


def test_channel_answer_rate(spark, odd, world):
    expected = collections.Counter()
    for key, rec in world["pairs"].items():
        hour = _utc(rec.timestamp).replace(minute=0, second=0, microsecond=0)
        tries = world["by_key"].get(key, [])
        state = "answered" if any(_ok(r) for r in tries) else "failed_only" if tries else "never_posted"
        expected[(key[3], hour, "requests")] += 1
        expected[(key[3], hour, state)] += 1
    got = collections.Counter()
    for r in reconcile.channel_answer_rate(spark, odd).collect():
        for field in ("requests", "answered", "failed_only", "never_posted"):
            if r[field]:
                got[(r.channel, _utc(r.hour), field)] += r[field]
    assert got == expected


def test_orphan_replies(spark, odd, world):
    expected = {}
    for r in world["replies"]:
        key = (r.topic, r.partition, r.offset, r.channel)
        if key in world["pairs"]:
            continue
        expected[r.reply_id] = "no_record" if key[:3] not in world["unique"] else "no_pair"
    got = {r.reply_id: r.reason for r in reconcile.orphan_replies(spark, odd).collect()}
    assert got == expected


def _chosen(world):
    chosen = {}
    for key, tries in world["by_key"].items():
        ok = [r for r in tries if _ok(r)]
        if ok:
            chosen[key] = max(ok, key=lambda r: (r.answered_ms if r.answered_ms is not None else -1, r.reply_id))
    return chosen


def test_end_to_end_latency(spark, odd, world):
    groups = collections.defaultdict(list)
    for key, reply in _chosen(world).items():
        rec = world["accepted"].get(key[:3])
        if rec is None:
            continue
        start, _ = rules.parse(_text(rec.value))
        if not start.lstrip("-").isdigit():
            continue
        hour = _utc(rec.timestamp).replace(minute=0, second=0, microsecond=0)
        # An answer without an arrival time counts, with no delay.
        delay = None if reply.answered_ms is None else reply.answered_ms - int(start)
        groups[(key[3], hour)].append(delay)
    got = {(r.channel, _utc(r.hour)): r for r in reconcile.end_to_end_latency(spark, odd).collect()}
    assert set(got) == set(groups)
    for k, rows in groups.items():
        g = got[k]
        delays = [d for d in rows if d is not None]
        assert g.answers == len(rows)
        assert (g.min_delay_ms, g.max_delay_ms) == (min(delays), max(delays))
        assert math.isclose(g.mean_delay_ms, sum(delays) / len(delays), rel_tol=1e-12)


def test_duplicate_answers_and_scores(spark, odd, world):
    expected = {}
    scores = collections.Counter()
    for key, tries in world["by_key"].items():
        ok = [r for r in tries if _ok(r)]
        for r in ok:
            _, body = rules.loads_first(r.body)
            present, score = rules.get(body, "score")
            if present and isinstance(score, rules._Num) and score.is_integer and 0 <= int(score.text) <= 99:
                scores[(r.channel, int(score.text) // 10)] += 1
        if len(ok) >= 2:
            answered = [r.answered_ms for r in ok if r.answered_ms is not None]
            expected[key] = (len(ok), min(answered), max(answered), len({r.body for r in ok}))
    got = {tuple(r[:4]): tuple(r[4:]) for r in replies.duplicate_answers(spark, odd).collect()}
    assert got == expected
    hist = {(r.channel, r.bucket): r.replies for r in replies.score_histogram(spark, odd).collect()}
    assert hist == dict(scores)


def test_stamp_key_conflicts(spark, odd, world):
    expected = {}
    for r in world["replies"]:
        if not _ok(r):
            continue
        _, body = rules.loads_first(r.body)
        present, value = rules.get(body, STAMP_KEYS[r.channel])
        if present:
            expected[r.reply_id] = (r.channel, rules.render(value), r.answered_ms)
    got = {r.reply_id: (r.channel, r.previous, r.stamped) for r in replies.stamp_key_conflicts(spark, odd).collect()}
    assert got == expected


def _lags(world):
    out = {}
    for key, rec in world["accepted"].items():
        start, _ = rules.parse(_text(rec.value))
        if start.lstrip("-").isdigit():
            out[key] = (rec, _epoch_ms(rec.timestamp) - int(start))
    return out


def test_late_messages_and_ingest_lag(spark, odd, world):
    lags = _lags(world)
    expected = {}
    for key, (rec, lag) in lags.items():
        if lag > 60_000 or lag < 0:
            expected[(key[1], key[2])] = (_text(rec.key), lag, "late" if lag > 60_000 else "ahead")
    got = {(r.partition, r.offset): (r.device, r.lag_ms, r.kind) for r in monitoring.late_messages(spark, odd).collect()}
    assert got == expected

    hours = collections.defaultdict(list)
    for rec, lag in lags.values():
        hours[_utc(rec.timestamp).replace(minute=0, second=0, microsecond=0)].append(lag)
    got = {_utc(r.hour): r for r in monitoring.ingest_lag_percentiles(spark, odd).collect()}
    assert set(got) == set(hours)
    for h, values in hours.items():
        values.sort()
        n = len(values)
        g = got[h]
        assert (g.records, g.max_lag_ms) == (n, values[-1])
        for q, v in ((0.5, g.p50_ms), (0.95, g.p95_ms), (0.99, g.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9


def test_distinct_devices_within_five_percent(spark, odd, world):
    hours = collections.defaultdict(set)
    counts = collections.Counter()
    for (topic, _, _), r in world["unique"].items():
        if topic == "ctg.monitor.raw" and r.key is not None:
            h = _utc(r.timestamp).replace(minute=0, second=0, microsecond=0)
            hours[h].add(bytes(r.key))
            counts[h] += 1
    got = {_utc(r.hour): r for r in monitoring.distinct_devices_hourly(spark, odd).collect()}
    assert set(got) == set(hours)
    for h, keys in hours.items():
        assert got[h].records == counts[h]
        assert abs(got[h].devices - len(keys)) <= 0.05 * len(keys)


def test_validation_summary_and_invalid_utf8(spark, odd, world):
    expected = collections.defaultdict(lambda: [0, set(), None, None])
    for r in world["records"]:
        if r.topic != "ctg.monitor.raw":
            continue
        error = rules.validate(_text(r.value))
        if error is None:
            continue
        e = expected[(r.partition, error)]
        e[0] += 1
        e[1].add(r.offset)
        e[2] = r.timestamp if e[2] is None else min(e[2], r.timestamp)
        e[3] = r.timestamp if e[3] is None else max(e[3], r.timestamp)
    got = {(r.partition, r.error): (r.records, r.distinct_offsets, r.first_seen, r.last_seen)
           for r in archive.validation_error_summary(spark, odd).collect()}
    assert got == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in expected.items()}

    bad = []
    for r in world["records"]:
        if r.topic == "ctg.monitor.raw" and r.value is not None:
            raw = bytes(r.value)
            try:
                raw.decode("utf-8")
            except UnicodeDecodeError:
                text = raw.decode("utf-8", "replace")
                bad.append((r.partition, r.offset, _text(r.key), len(raw),
                            text.count("�") - raw.count(b"\xef\xbf\xbd")))
    got = sorted(tuple(r[1:]) for r in archive.invalid_utf8_records(spark, odd).collect())
    assert got == sorted(bad)


def test_restart_loss_window_and_backfill_law(spark, odd, world):
    lo, hi = dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 5, 6)
    expected = collections.defaultdict(lambda: [set(), 0])
    for key, r in world["unique"].items():
        if key[0] == "ctg.monitor.raw" and lo <= _utc(r.timestamp) < hi:
            expected[key[1]][0].add(key[2])
            if key in world["accepted"]:
                expected[key[1]][1] += len(rules.pairs(_text(r.value)))
    got = {r.partition: (r.skipped, r.pairs, r.first_offset, r.last_offset)
           for r in archive.restart_loss_window(spark, odd, "2026-03-05 00:00:00", "2026-03-05 06:00:00").collect()}
    assert got == {p: (len(o), n, min(o), max(o)) for p, (o, n) in expected.items()}

    cols = ["topic", "partition", "offset", "channel", "hr", "uterine", "kafka_start_time"]

    def backfill(a, b):
        return collections.Counter(tuple(r) for r in scoring.backfill_time_range(spark, odd, a, b).select(*cols).collect())

    whole = backfill("2026-03-01 00:00:00", "2026-03-11 00:00:00")
    parts = backfill("2026-03-01 00:00:00", "2026-03-05 12:00:00") + backfill("2026-03-05 12:00:00", "2026-03-11 00:00:00")
    assert whole == parts == collections.Counter(tuple(r) for r in scoring.build_requests(spark, odd).select(*cols).collect())


def test_payload_sizes(spark, odd):
    rows = scoring.build_requests(spark, odd).select("channel", "payload").collect()
    per = collections.defaultdict(list)
    for r in rows:
        per[r.channel].append(len(r.payload))
    got = {r.channel: r for r in scoring.payload_size_stats(spark, odd).collect()}
    assert set(got) == set(per)
    for ch, lengths in per.items():
        g = got[ch]
        assert (g.requests, g.max_chars, g.over_1000) == (len(lengths), max(lengths), sum(x > 1000 for x in lengths))
        assert math.isclose(g.mean_chars, sum(lengths) / len(lengths), rel_tol=1e-12)


def _within_rank(values, v, q):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_service_latency_percentiles(spark, odd, world):
    per = collections.defaultdict(list)
    for r in world["replies"]:
        if r.answered_ms is not None:
            per[r.channel].append(r.answered_ms - r.sent_ms)
    got = {r.channel: r for r in replies.prediction_latency_percentiles(spark, odd).collect()}
    assert set(got) == set(per)
    for ch, values in per.items():
        values.sort()
        g = got[ch]
        assert (g.replies, g.max_ms) == (len(values), values[-1])
        assert math.isclose(g.mean_ms, sum(values) / len(values), rel_tol=1e-12)
        for q, v in ((0.5, g.p50_ms), (0.95, g.p95_ms), (0.99, g.p99_ms)):
            assert _within_rank(values, v, q)


def test_numeric_reading_stats_and_quantiles(spark, odd, world):
    per = collections.defaultdict(list)
    for rec in world["accepted"].values():
        _, comps = rules.parse(_text(rec.value))
        last = {}
        for code, hr, value in comps or []:
            if code in ("fhr1", "fhr2", "fhr3"):
                last[code] = hr
            if code == "utrine":
                last[code] = value
        for ch, text in last.items():
            ok, v = rules.loads_first(text)
            if isinstance(v, rules._Num):
                per[ch].append(float(v.text))
    stats = {r.channel: r for r in monitoring.numeric_reading_stats(spark, odd).collect()}
    quants = {r.channel: r for r in monitoring.reading_quantiles(spark, odd).collect()}
    assert set(stats) == set(per) == set(quants)
    for ch, values in per.items():
        values.sort()
        s, q = stats[ch], quants[ch]
        assert (s.readings, s.min_reading, s.max_reading) == (len(values), values[0], values[-1])
        assert math.isclose(s.mean_reading, sum(values) / len(values), rel_tol=1e-9)
        assert q.readings == len(values)
        for p, v in ((0.1, q.p10), (0.5, q.p50), (0.9, q.p90)):
            assert _within_rank(values, v, p)


def test_channel_reading_gaps(spark, odd, world):
    times = collections.defaultdict(list)
    for key, rec in world["accepted"].items():
        if rec.key is None:
            continue
        _, comps = rules.parse(_text(rec.value))
        codes = {c[0] for c in comps or [] if (c[1] if c[0] != "utrine" else c[2]) is not None}
        for ch in ("fhr1", "fhr2", "fhr3", "utrine"):
            if ch in codes:
                times[(_text(rec.key), ch)].append(_utc(rec.timestamp))
    expected = set()
    for k, ts in times.items():
        ts.sort()
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 600:
                expected.add((*k, a, b))
    got = {(r.device, r.channel, _utc(r.last_before), _utc(r.first_after))
           for r in monitoring.channel_reading_gaps(spark, odd).collect()}
    assert got == expected


def test_channel_signal_loss(spark, odd, world):
    device_times = collections.defaultdict(list)
    for rec in world["accepted"].values():
        if rec.key is not None:
            device_times[_text(rec.key)].append(_utc(rec.timestamp))
    for ts in device_times.values():
        ts.sort()
    gaps = {(r.device, r.channel, _utc(r.last_before), _utc(r.first_after))
            for r in monitoring.channel_reading_gaps(spark, odd).collect()}
    expected = set()
    for device, ch, a, b in gaps:
        inside = [t for t in device_times[device] if a <= t <= b]
        if all((y - x).total_seconds() <= 600 for x, y in zip(inside, inside[1:])):
            expected.add((device, ch, a, b))
    got = {(r.device, r.channel, _utc(r.last_before), _utc(r.first_after))
           for r in monitoring.channel_signal_loss(spark, odd).collect()}
    assert got == expected


def test_a_group_resumes_from_its_commits(spark, small, monkeypatch):
    import json

    asked = {}
    monkeypatch.setattr(archive, "read_topic", lambda spark, **options: asked.update(options))
    archive.resume_stream(spark, small, "broker:9092")
    offsets = json.loads(asked["starting_offsets"])[asked["topic"]]
    commits = spark.read.parquet(f"{small}/offset_commits.parquet").collect()
    of_topic = [c for c in commits if c.topic == asked["topic"]]
    last = {}
    for c in sorted((c for c in of_topic if c.group_id == "ctg-scorer"), key=lambda c: (c.committed_at, c.committed_offset)):
        last[str(c.partition)] = c.committed_offset
    assert asked["bootstrap_servers"] == "broker:9092"
    assert offsets == {str(c.partition): last.get(str(c.partition), -2) for c in of_topic}

"""Message histories and what is drawn from them, against plain statements of the rules."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
import rules_oracle as rules

from tocoline.operators import history as H
from tocoline.plans import history, scoring

SPACE = " \t\r\n"


def texts(components):
    """Last reading of each channel and the uterine one."""
    found = {}
    for code, hr, value in components or []:
        if code in rules.CHANNELS:
            found[code] = hr
        if code == "utrine":
            found["uterine"] = value
    return tuple(found.get(c) for c in (*rules.CHANNELS, "uterine"))


def integer(start):
    value = int(start) if start.lstrip("-").isdigit() and start.isascii() else None
    return value if value is not None and -(2**63) <= value < 2**63 else None


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def plain(spark, folder):
    """(device, message) to its records, lines, start time and readings."""
    out = defaultdict(lambda: (set(), set()))
    for r in scoring.decoded(spark, folder).select("key", "value_text", "partition", "offset").collect():
        if rules.validate(r.value_text) is None:
            device = None if r.key is None else bytes(r.key).decode("utf-8", "replace")
            out[device, r.value_text.strip(SPACE)][0].add((r.partition, r.offset))
    for r in spark.read.parquet(f"{folder}/landed_lines.parquet").collect():
        text = r.line.removeprefix("﻿").strip(SPACE)
        if text and rules.validate(text) is None:
            parts = r.file_name.split("/")
            out[parts[-2] if len(parts) > 1 else None, text][1].add((r.file_name, r.line_number))
    return {k: (*v, *rules.parse(k[1])) for k, v in out.items()}


def test_history_has_each_message_once(spark, folder, plain):
    expected = {
        (d, m, integer(start), *texts(comps), len(records), len(lines))
        for (d, m), (records, lines, start, comps) in plain.items()
    }
    rows = [tuple(r) for r in history.device_history(spark, folder).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def numbers(text):
    _, value = rules.loads_first(text)
    values = value if isinstance(value, list) and not isinstance(value, rules._Obj) else [value]
    return [float(v.text) for v in values if isinstance(v, rules._Num)]


def plain_samples(plain):
    """(device, channel, minute) to the samples of each message."""
    out = defaultdict(list)
    for (device, _), (_, _, start, comps) in plain.items():
        if integer(start) is None:
            continue
        for channel, text in zip((*rules.CHANNELS, "utrine"), texts(comps)):
            if text is not None and (found := numbers(text)):
                out[device, channel, integer(start) // 60_000].append(found)
    return out


def at(minute):
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=minute)


def test_trends_are_over_all_samples(spark, folder, plain):
    got = {(r.device, r.channel, r.minute.astimezone(timezone.utc)): r for r in history.minute_trends(spark, folder).collect()}
    expected = plain_samples(plain)
    assert set(got) == {(d, c, at(m)) for d, c, m in expected}
    for (device, channel, minute), messages in expected.items():
        every = [x for found in messages for x in found]
        row = got[device, channel, at(minute)]
        assert (row.messages, row.samples, row.min_value, row.max_value) == (len(messages), len(every), min(every), max(every))
        assert math.isclose(row.mean_value, sum(every) / len(every), rel_tol=1e-9)


def test_contractions(spark, folder, plain):
    peaks, rates = defaultdict(dict), defaultdict(list)
    for (device, channel, minute), messages in plain_samples(plain).items():
        every = [x for found in messages for x in found]
        if device is not None and channel == "utrine" and max(every) >= 30:
            peaks[device][minute] = max(every)
        elif device is not None and channel != "utrine":
            rates[device, channel, minute] = [x for x in every if x > 0]
    expected = {}
    for device, strong in peaks.items():
        for start in strong:
            if start - 1 in strong:
                continue
            end = start
            while end in strong:
                end += 1
            for channel in rules.CHANNELS:
                before = [x for m in range(start - 10, start) for x in rates[device, channel, m]]
                during = [x for m in range(start, end) for x in rates[device, channel, m]]
                if before and during:
                    peak = max(strong[m] for m in range(start, end))
                    expected[device, at(start), channel] = (end - start, peak, min(during), sum(before) / len(before))
    got = {(r.device, r.start_minute.astimezone(timezone.utc), r.channel): r for r in history.contraction_responses(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, (minutes, peak, lowest, baseline) in expected.items():
        assert (got[key].minutes, got[key].peak, got[key].lowest) == (minutes, peak, lowest)
        assert math.isclose(got[key].baseline, baseline, rel_tol=1e-9)


def test_missed_uploads_are_requested_once(spark, folder, plain):
    expected = set()
    for (device, _), (records, lines, start, comps) in plain.items():
        *rates, uterine = texts(comps)
        if not records and uterine is not None:
            first = min(lines, key=lambda x: (x[0].encode(), x[1]))
            expected |= {(*first, c, device, hr, uterine, start) for c, hr in zip(rules.CHANNELS, rates) if hr is not None}
    rows = history.missed_upload_requests(spark, folder).collect()
    assert sorted((tuple(r)[:7] for r in rows), key=repr) == sorted(expected, key=repr)
    for r in rows:
        assert r.payload == f"[{r.hr}, {r.uterine}, kafkaStartTime : {r.kafka_start_time}, kafkaEndTime : {r.kafka_receive_time}]"


@pytest.mark.parametrize("distance", [60_000, 5_000_000])
def test_nearest_uterine_reading(spark, folder, distance):
    by_key = defaultdict(dict)
    for r in scoring.decoded(spark, folder).select("topic", "key", "value_text", "partition", "offset").collect():
        if r.key is not None and rules.validate(r.value_text) is None:
            start, comps = rules.parse(r.value_text)
            if integer(start) is not None:
                by_key[bytes(r.key)][r.topic, r.partition, r.offset] = (integer(start), start, texts(comps))
    expected = set()
    for records in by_key.values():
        donors = [(ms, p, o, t[3]) for (_, p, o), (ms, _, t) in records.items() if t[3] is not None]
        for place, (ms, start, found) in records.items():
            near = [d for d in donors if abs(d[0] - ms) <= distance]
            if found[3] is None and near:
                donor = min(near, key=lambda d: (abs(d[0] - ms), d[0], -d[1], -d[2]))
                expected |= {
                    (*place, c, hr, donor[3], start, donor[1], donor[2], abs(donor[0] - ms))
                    for c, hr in zip(rules.CHANNELS, found) if hr is not None
                }
    got = [tuple(r) for r in history.nearest_uterine_pairs(spark, folder, distance).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_device_folder(spark):
    names = ["uploads/2026/03/03/CTG-1/b.jsonl", "b.jsonl", "/b.jsonl", "d/b.jsonl"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(H.folder_device("n")).collect()
    assert [r[0] for r in rows] == ["CTG-1", None, None, "d"]

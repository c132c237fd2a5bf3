"""Stream jobs against their batch counterparts, with a stop and restart midway."""

from __future__ import annotations

import collections

import pytest

PAIR_TEXT = ["topic", "partition", "offset", "channel", "hr", "uterine", "kafka_start_time"]


def _multiset(df, cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def _brute_sessions(rows, gap_minutes):
    by_device = collections.defaultdict(list)
    for device, ts in rows:
        by_device[device].append(ts)
    out = set()
    gap = gap_minutes * 60
    for device, times in by_device.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                out.add((device, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.add((device, start, prev, n))
    return out


def test_kafka_source_is_declared_with_the_record_schema(spark):
    from tocoline.sources.records import RECORD_COLUMNS, read_topic

    try:
        df = read_topic(spark, "broker:9092", starting_offsets="earliest")
    except Exception as error:  # the Kafka connector is an optional package
        assert "kafka" in str(error).lower()
    else:
        assert df.columns == RECORD_COLUMNS


class _Echo:
    """Made-up prediction service: answers {"score": <length of the request text>}."""

    def __call__(self, url, body, headers):
        return 200, '{"score":%d}' % len(body)

"""The Spark jobs against a plain-Python statement of the rules, on whole tables."""

from __future__ import annotations

import rules_oracle as rules
import pytest

from tocoline.plans import replies as RP
from tocoline.plans import scoring as S

STAMP_KEYS = {
    "fhr1": "Prediction_Received_FHR1_Time",
    "fhr2": "Prediction_Received_FHR2_Time",
    "fhr3": "Prediction_Received_FHR3_Time",
    "fhr4": "Prediction_Received_FHR4_Time",
}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_validation_parse_and_pairs_match_the_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    texts = {
        (r.partition, r.offset): r.value_text
        for r in S.decode_values(spark, folder).collect()
    }
    errors = {(r.partition, r.offset): r.error for r in S.validate_messages(spark, folder).collect()}
    assert errors == {k: rules.validate(t) for k, t in texts.items()}

    parsed = {
        (r.partition, r.offset): (r.start_time, None if r.component is None else [tuple(c) for c in r.component])
        for r in S.parse_messages(spark, folder).collect()
    }
    expected = {k: rules.parse(t) for k, t in texts.items() if rules.validate(t) is None}
    assert parsed == expected

    pairs = sorted(
        (r.partition, r.offset, r.channel, r.hr, r.uterine, r.kafka_start_time)
        for r in S.split_channels(spark, folder).collect()
    )
    records = S.decoded(spark, folder).select("partition", "offset", "value_text").collect()
    expected_pairs = sorted(
        (r.partition, r.offset, *p)
        for r in records
        if rules.validate(r.value_text) is None
        for p in rules.pairs(r.value_text)
    )
    assert pairs == expected_pairs


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stamped_answers_and_failures_match_the_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = {r.reply_id: r for r in RP.replies_table(spark, folder).collect()}
    got = {r.reply_id: r.response for r in RP.stamp_responses(spark, folder).collect()}
    expected = {
        i: rules.stamp(r.body, STAMP_KEYS[r.channel], r.answered_ms)
        for i, r in raw.items()
        if rules.reply_accepted(r.status, r.body)
    }
    assert got == expected
    failures = {r.reply_id: r.reason for r in RP.reply_failures(spark, folder).collect()}
    assert failures == {
        i: rules.failure_reason(r.status, r.body) for i, r in raw.items() if rules.failure_reason(r.status, r.body)
    }


def test_log_lines_start_with_the_channel_label(spark, small):
    lines = RP.log_results(spark, small).collect()
    assert lines
    for r in lines:
        assert r.line.startswith(r.channel.upper() + " response data: {")


def _unique_texts(spark, folder):
    from tocoline.plans import monitoring

    rows = monitoring.unique_records(spark, folder).collect()
    out = []
    for r in rows:
        text = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
        key = None if r["key"] is None else bytes(r["key"]).decode("utf-8", "replace")
        out.append((key, text))
    return out


def test_device_completeness_matches_the_rules(spark, odd):
    from tocoline.plans import monitoring

    expected = {}
    for device, text in _unique_texts(spark, odd):
        row = expected.setdefault(device, [0, 0, 0, 0, 0, 0])
        row[0] += 1
        if rules.validate(text) is None:
            row[1] += 1
            _, comps = rules.parse(text)
            if comps and any(c[0] == "utrine" for c in comps):
                row[2] += 1
            for ch, *_ in rules.pairs(text):
                row[3 + ["fhr1", "fhr2", "fhr3"].index(ch)] += 1
    got = {r[0]: list(r[1:]) for r in monitoring.device_completeness(spark, odd).collect()}
    assert got == expected


def test_code_census_and_reading_shapes_match_the_rules(spark, odd):
    import collections

    from tocoline.plans import monitoring

    elements, records, shapes = collections.Counter(), collections.Counter(), {}
    for _, text in _unique_texts(spark, odd):
        if rules.validate(text) is not None:
            continue
        _, comps = rules.parse(text)
        for code in {c[0] for c in comps or []}:
            records[code] += 1
        for c in comps or []:
            elements[c[0]] += 1
        last = {}
        for code, hr, value in comps or []:
            if code in ("fhr1", "fhr2", "fhr3"):
                last[code] = hr
            if code == "utrine":
                last[code] = value
        for ch, reading in last.items():
            ok, v = rules.loads_first(reading)
            kind = (
                "null" if v is None else "boolean" if isinstance(v, bool) else "string" if isinstance(v, str)
                else "object" if isinstance(v, rules._Obj) else "array" if isinstance(v, list)
                else "integer" if v.is_integer else "decimal"
            )
            n, longest = shapes.get((ch, kind), (0, 0))
            shapes[(ch, kind)] = (n + 1, max(longest, len(reading)))
    census = {r["code"]: (r["elements"], r["records"]) for r in monitoring.code_census(spark, odd).collect()}
    assert census == {c: (elements[c], records[c]) for c in elements}
    got = {(r["channel"], r["kind"]): (r["readings"], r["max_chars"]) for r in monitoring.reading_shape_census(spark, odd).collect()}
    assert got == shapes


def test_retry_outcomes_match_a_direct_count(spark, odd):
    import collections

    raw = RP.replies_table(spark, odd).collect()
    by_key = collections.defaultdict(list)
    for r in raw:
        by_key[(r.topic, r.partition, r.offset, r.channel)].append(r)
    expected = collections.defaultdict(lambda: [0, 0, 0, [], []])
    for key, rows in by_key.items():
        ok = [r for r in rows if rules.reply_accepted(r.status, r.body)]
        bad = [r for r in rows if not rules.reply_accepted(r.status, r.body)]
        if not bad:
            continue
        e = expected[key[3]]
        e[0] += 1
        if ok:
            first = min(ok, key=lambda r: (r.sent_ms, r.reply_id))
            e[1] += 1
            e[3].append(1 + sum(b.sent_ms < first.sent_ms for b in bad))
            first_fail = min(b.sent_ms for b in bad)
            if first.sent_ms > first_fail and first.answered_ms is not None:
                e[4].append(first.answered_ms - first_fail)
        else:
            e[2] += 1
    got = {r.channel: r for r in RP.reply_retry_outcomes(spark, odd).collect()}
    assert set(got) == set(expected)
    for ch, e in expected.items():
        g = got[ch]
        assert (g.requests_with_failure, g.recovered, g.never_recovered) == (e[0], e[1], e[2])
        assert abs(g.mean_attempts_to_answer - sum(e[3]) / len(e[3])) < 1e-9
        assert abs(g.mean_recovery_ms - sum(e[4]) / len(e[4])) < 1e-6

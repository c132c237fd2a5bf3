"""Posting requests through an injected transport (no network)."""

from __future__ import annotations

import sys

import pytest
from pyspark import cloudpickle

from tocoline.config import DEFAULT_ROUTES
from tocoline.operators import replies as P


class Recorder:
    """Made-up service: answers {"score": <body length>} or fails for marked bodies."""

    def __call__(self, url, body, headers):
        assert headers["Content-Type"] == "application/json"
        if "boom" in body:
            raise ConnectionError("no route to host")
        if "list" in body:
            return 200, "[1]"
        if "busy" in body:
            return 503, '{"error":"busy"}'
        return 200, '{"score":%d,"url":"%s"}' % (len(body), url)


# Ship this module's made-up service to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_long_arrays_of_decimals_take_linear_time(spark):
    import time

    seconds = []
    for n in (4_000, 4_000, 32_000):  # the first run warms up
        numbers = ",".join(f"{i}.9999999999999998e23" for i in range(1, n + 1))
        rows = [(1, "fhr1", 200, '{"a":[%s,"x,9.9999999999999998E23"]}' % numbers, 3)]
        df = spark.createDataFrame(rows, "reply_id long, channel string, status int, body string, answered_ms long")
        start = time.monotonic()
        text = P.stamp_responses(df, DEFAULT_ROUTES).first()["response"]
        seconds.append(time.monotonic() - start)
        written, _, rest = text.removeprefix('{"a":[').partition(',"')
        assert written.startswith("2.0E23,") and rest.startswith('x,9.9999999999999998E23"],')
        assert [float(w) for w in written.split(",")] == [float(n) for n in numbers.split(",")]
    assert seconds[2] < 30 * max(seconds[1], 0.2)


def test_answer_stamp_replaces_an_existing_key_in_place(spark):
    # Made-up answers of a service.
    rows = [
        (1, "fhr1", 200, '{"Prediction_Received_FHR1_Time":1,"s":"ok"}', 3000),
        (2, "fhr3", 200, '{"z": 1.0, "a": {"y": "x", "b": [1]}, "n": null}', 3000),
        (3, "fhr2", 200, "{}", 3000),
        (4, "fhr1", 200, "[1]", 3000),
        (5, "fhr1", 500, '{"score":7}', 3000),
        (6, "fhr2", 200, '{"m":{"a":1,"b":2,"a":3},"score":1,"score":4}', 3000),
        (7, "fhr3", 200, '{"m":{"n":{"x":[1,{"y":1,"y":2}],"x":0}},"s":"é\\u0007"}', 3000),
    ]
    df = spark.createDataFrame(rows, "reply_id long, channel string, status int, body string, answered_ms long")
    lines = {r["reply_id"]: r["line"] for r in P.log_results(P.stamp_responses(df, DEFAULT_ROUTES), DEFAULT_ROUTES).collect()}
    assert lines == {
        1: 'FHR1 response data: {"Prediction_Received_FHR1_Time":3000,"s":"ok"}',
        2: 'FHR3 response data: {"z":1.0,"a":{"y":"x","b":[1]},"n":null,"Prediction_Received_FHR3_Time":3000}',
        3: 'FHR2 response data: {"Prediction_Received_FHR2_Time":3000}',
        6: 'FHR2 response data: {"m":{"a":3,"b":2},"score":4,"Prediction_Received_FHR2_Time":3000}',
        7: 'FHR3 response data: {"m":{"n":{"x":0}},"s":"é\\u0007","Prediction_Received_FHR3_Time":3000}',
    }
    reasons = {r["reply_id"]: r["reason"] for r in P.with_failure_reason(df).select("reply_id", "reason").collect()}
    assert reasons[4] == "not_an_object" and reasons[5] == "http_error"


def test_repeated_keys_and_long_decimals_at_any_depth(spark):
    # answers made up for this test
    cases = {
        '{"a":{"b":{"d":{"c":1,"c":2}}}}': '{"a":{"b":{"d":{"c":2}}}}',
        '{"a":[[{"b":[{"c":{"x":1,"y":{},"x":{"z":0,"z":[]}}}]}]]}': '{"a":[[{"b":[{"c":{"x":{"z":[]},"y":{}}}]}]]}',
        '{"a":2e23,"b":[2e23,-2e23],"c":{"d":2.82879384806159E17}}': '{"a":2.0E23,"b":[2.0E23,-2.0E23],"c":{"d":2.82879384806159E17}}',
        '{"a":{"s":"1.9999999999999998E23","t":"x:","u":"{,\\"}","é":null}}': '{"a":{"s":"1.9999999999999998E23","t":"x:","u":"{,\\"}","é":null}}',
        '{"a":1.2345678901234568E-5,"b":[],"c":[{}]}': '{"a":1.2345678901234568E-5,"b":[],"c":[{}]}',
    }
    rows = [(i, "fhr1", 200, body, 3) for i, body in enumerate(cases)]
    df = spark.createDataFrame(rows, "reply_id long, channel string, status int, body string, answered_ms long")
    found = P.stamp_responses(df, DEFAULT_ROUTES).orderBy("reply_id").collect()
    stamp = ',"Prediction_Received_FHR1_Time":3}'
    assert [r["response"] for r in found] == [text[:-1] + stamp for text in cases.values()]


def test_decimals_are_the_shortest_that_read_back_equal(spark):
    import json
    import random

    r = random.Random(3)
    numbers = [float(f"{r.randrange(1, 10 ** r.randrange(1, 18))}e{r.randrange(-40, 40)}") for _ in range(1500)]
    numbers += [r.uniform(1e17, 1e18) for _ in range(500)]
    df = spark.createDataFrame(
        [(1, "fhr1", 200, json.dumps({"a": numbers}), 3)],
        "reply_id long, channel string, status int, body string, answered_ms long",
    )
    text = P.stamp_responses(df, DEFAULT_ROUTES).first()["response"]
    written = text[text.index("[") + 1 : text.index("]")].split(",")

    def digits(number: str) -> int:
        return len(number.lower().split("e")[0].replace(".", "").strip("-0"))

    assert [float(w) for w in written] == numbers
    assert [w for w, n in zip(written, numbers) if digits(w) > digits(repr(n))] == []

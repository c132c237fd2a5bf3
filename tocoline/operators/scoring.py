"""Posting scoring requests to the prediction services.

The only Python on executors: ``mapInPandas`` hands each task Arrow batches of
routed requests; the task keeps one transport (one HTTP connection per service)
and a bounded pool of requests in flight, and returns status, body and the
clock right after each answer arrived.

Spark may run a task again after a failure, so a request can be posted more
than once (at least once). Filter and prune before this step: nothing is
pushed through it.
"""

from __future__ import annotations

import http.client
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tocoline.operators.replies import failure_reason

# A transport posts one body: (url, body, headers) -> (status, text).
Transport = Callable[[str, str, dict], tuple]
HEADERS = {"Content-Type": "application/json"}

SCORED_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("sent_ms", T.LongType()),
    T.StructField("answered_ms", T.LongType()),
]


class HttpTransport:
    """HTTP POST with a timeout, reusing one connection per host and thread."""

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout
        self._connections: dict = {}

    def _connection(self, scheme: str, netloc: str):
        import threading

        key = (threading.get_ident(), scheme, netloc)
        conn = self._connections.get(key)
        if conn is None:
            cls = http.client.HTTPSConnection if scheme == "https" else http.client.HTTPConnection
            conn = cls(netloc, timeout=self.timeout)
            self._connections[key] = conn
        return key, conn

    def __call__(self, url: str, body: str, headers: dict) -> tuple:
        parts = urlsplit(url)
        target = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
        for again in (True, False):
            key, conn = self._connection(parts.scheme, parts.netloc)
            kept_open = conn.sock is not None
            try:
                conn.request("POST", target, body=body.encode("utf-8"), headers=headers)
                response = conn.getresponse()
                return response.status, response.read().decode("utf-8", "replace")
            except Exception as error:
                conn.close()
                self._connections.pop(key, None)
                # the service may have closed an idle connection before this request
                closed = isinstance(error, (http.client.RemoteDisconnected, ConnectionError))
                if not (again and kept_open and closed):
                    raise

    def close(self) -> None:
        for conn in self._connections.values():
            conn.close()
        self._connections.clear()


def score_requests(
    routed: DataFrame,
    transport_factory: Callable[[], Transport] = HttpTransport,
    max_in_flight: int = 4,
    on_failure: str = "record",
    url: str = "endpoint",
    payload: str = "payload",
) -> DataFrame:
    """Add ``status``, ``body``, ``sent_ms`` and ``answered_ms`` by posting each payload.

    A connection failure gives NULL status, body and answer time. With
    ``on_failure="fail"`` it fails the task, as does an error status or a body that is not
    a JSON object. Errors of the transport's own code always surface. The load on the
    services is bounded by the number of tasks times ``max_in_flight``.
    ``transport_factory`` must be importable on executors (ship the package with
    ``addPyFile`` or as a wheel).
    """
    schema = T.StructType(list(routed.schema.fields) + SCORED_FIELDS)
    headers = dict(HEADERS)

    # Self-contained (standard library and closure only) so tasks need nothing
    # but the transport factory importable.
    def run(batches: Iterator) -> Iterator:
        import time as clock
        from concurrent.futures import ThreadPoolExecutor
        from http.client import HTTPException

        transport = transport_factory()

        def post(item):
            target, body = item
            sent = clock.time_ns() // 1_000_000
            try:
                status, text = transport(target, body, dict(headers))
            except (OSError, HTTPException):
                return None, None, sent, None
            return status, text, sent, clock.time_ns() // 1_000_000

        try:
            with ThreadPoolExecutor(max_workers=max(1, max_in_flight)) as pool:
                for pdf in batches:
                    results = list(pool.map(post, zip(pdf[url], pdf[payload])))
                    pdf = pdf.copy()
                    pdf["status"] = [r[0] for r in results]
                    pdf["body"] = [r[1] for r in results]
                    pdf["sent_ms"] = [r[2] for r in results]
                    pdf["answered_ms"] = [r[3] for r in results]
                    pdf["status"] = pdf["status"].astype("Int32")
                    pdf["sent_ms"] = pdf["sent_ms"].astype("Int64")
                    pdf["answered_ms"] = pdf["answered_ms"].astype("Int64")
                    yield pdf
        finally:
            close = getattr(transport, "close", None)
            if close is not None:
                close()

    scored = routed.mapInPandas(run, schema)
    if on_failure == "record":
        return scored
    reason = failure_reason(F.col("status"), F.col("body"))
    stop = F.raise_error(F.concat(F.lit("failed answer from "), F.col(url), F.lit(": "), reason))
    return scored.where(F.when(reason.isNull(), F.lit(True)).otherwise(stop.cast("boolean")))

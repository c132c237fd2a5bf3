"""Versioned tables under several streams, resume offsets, and the HTTP transport."""

from __future__ import annotations

import http.client
import json

from tocoline.operators import archive as A
from tocoline.operators import scoring as SC


def test_resume_names_every_partition():
    offsets = json.loads(A.starting_offsets_json({0: 7}, "t", [0, 1, 2]))
    assert offsets == {"t": {"0": 7, "1": -2, "2": -2}}


class FakeConnection:
    """Stands in for an HTTP connection; closes once after its first answer."""

    made: list[FakeConnection] = []

    def __init__(self, netloc: str, timeout: float):
        self.sock, self.targets = None, []
        self.made.append(self)

    def request(self, method: str, target: str, body: bytes, headers: dict) -> None:
        if self.targets:
            raise http.client.RemoteDisconnected("closed while idle")
        self.sock = object()
        self.targets.append(target)

    def getresponse(self):
        return self

    status = 200

    def read(self) -> bytes:
        return b"{}"

    def close(self) -> None:
        self.sock = None


def test_transport_keeps_the_query_and_reopens(monkeypatch):
    monkeypatch.setattr(http.client, "HTTPConnection", FakeConnection)
    transport = SC.HttpTransport()
    for _ in range(2):
        assert transport("http://service/predict?model=2", "{}", {}) == (200, "{}")
    assert [c.targets for c in FakeConnection.made] == [["/predict?model=2"]] * 2

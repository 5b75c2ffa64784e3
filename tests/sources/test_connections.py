"""Tests for HTTP connections using mock sockets. The URL and all responses are synthetic."""

import io
from datetime import timedelta
from email.utils import format_datetime
from unittest import mock

import pyarrow as pa
import pytest

from obslake.functions.instants import now
from obslake.sources.connections import ConnectionPool, Response
from obslake.sources.provider import LiveProvider

URL = "http://provider.invalid/current"
HUNG_UP = b""


def answer(status: int, body: str = "", header: str = "Server: none") -> bytes:
    return f"HTTP/1.1 {status} X\r\n{header}\r\nContent-Length: {len(body)}\r\n\r\n{body}".encode()


@pytest.fixture
def network(monkeypatch):
    """Provide a function that queues responses in order and returns a list tracking the opened sockets."""

    def stub_responses(*responses: bytes) -> list[mock.Mock]:
        remaining, sockets = iter(responses), []

        def connect(*args) -> mock.Mock:
            sockets.append(
                socket := mock.Mock(makefile=lambda mode: io.BytesIO(next(remaining)))
            )
            return socket

        monkeypatch.setattr("socket.create_connection", connect)
        return sockets

    monkeypatch.setenv("no_proxy", "*")
    return stub_responses


def test_each_thread_reuses_one_connection(network):
    sockets = network(answer(503), *[answer(200, "{}")] * 40)
    provider = LiveProvider(URL, "made-up-key", backoff_seconds=0, threads=2)
    batches = list(
        provider._ask_all([pa.record_batch({"location_name": ["Town"] * 20})] * 2)
    )
    assert [
        status for batch in batches for status in batch["http_status"].to_pylist()
    ] == [200] * 40
    assert len(sockets) <= 2 and all(socket.close.called for socket in sockets)


def test_only_reused_connections_reconnect_after_server_disconnect(network):
    sockets = network(answer(200, "a"), HUNG_UP, answer(200, "b"), HUNG_UP, HUNG_UP)
    pool = ConnectionPool()
    assert [pool.get(URL, 10).body for _ in range(2)] == ["a", "b"]
    with pytest.raises(ConnectionError):
        pool.get(URL, 10)
    assert len(sockets) == 3


def test_follows_redirects_and_returns_http_errors_as_responses(network):
    sockets = network(
        answer(302, header="Location: /moved?q=1"),
        answer(429, "slow down", "Retry-After: 5"),
    )
    assert ConnectionPool().get(URL, 10) == Response(429, "slow down", retry_after=5)
    assert sockets[0].sendall.call_args.args[0].startswith(b"GET /moved?q=1 ")


def test_retry_after_accepts_http_date(network):
    network(
        answer(
            503,
            header=f"Retry-After: {format_datetime(now() + timedelta(minutes=2), usegmt=True)}",
        )
    )
    assert ConnectionPool().get(URL, 10).retry_after == pytest.approx(120, abs=5)

"""HTTP GET over persistent (keep-alive) connections."""

import http.client
import threading
from email.utils import mktime_tz, parsedate_tz
from typing import NamedTuple
from urllib.parse import SplitResult, urljoin, urlsplit
from urllib.request import getproxies, proxy_bypass

from obslake.functions.instants import now

_REDIRECTS = (301, 302, 303, 307, 308)
_MAX_REDIRECTS = 5


class Response(NamedTuple):
    status: int | None
    body: str | None
    retry_after: float = 0


class ConnectionPool:
    """Pool of one connection per thread and host, tunnelled through the environment's proxy if configured."""

    def __init__(self):
        self._open: dict[tuple, http.client.HTTPConnection] = {}

    def get(self, url: str, timeout: float) -> Response:
        """Send a GET request, following redirects. HTTP error statuses are returned rather than raised."""
        for _ in range(_MAX_REDIRECTS + 1):
            response, body = self._exchange(urlsplit(url), timeout)
            if response.status not in _REDIRECTS or not response.getheader("Location"):
                return Response(
                    response.status,
                    body.decode(errors="replace"),
                    _parse_retry_after(response.getheader("Retry-After")),
                )
            url = urljoin(url, response.getheader("Location"))
        raise http.client.HTTPException("too many redirects")

    def close(self) -> None:
        while self._open:
            self._open.popitem()[1].close()

    def _exchange(
        self, url: SplitResult, timeout: float
    ) -> tuple[http.client.HTTPResponse, bytes]:
        key = threading.get_ident(), url.scheme, url.netloc
        pooled_connection = self._open.pop(key, None)
        connection = pooled_connection or _connect(url, timeout)
        try:
            connection.request("GET", f"{url.path or '/'}?{url.query}")
            response = connection.getresponse()
            body = response.read()
        except (OSError, http.client.HTTPException) as exc:
            connection.close()
            # A server may close an idle connection at any time, so reconnect instead of failing the fetch.
            if pooled_connection and isinstance(exc, ConnectionError):
                return self._exchange(url, timeout)
            raise
        self._open[key] = connection
        return response, body


def _connect(url: SplitResult, timeout: float) -> http.client.HTTPConnection:
    connection_cls = (
        http.client.HTTPConnection
        if url.scheme == "http"
        else http.client.HTTPSConnection
    )
    proxy = getproxies().get(url.scheme)
    if not proxy or proxy_bypass(url.netloc):
        return connection_cls(url.netloc, timeout=timeout)
    connection = connection_cls(urlsplit(proxy).netloc or proxy, timeout=timeout)
    connection.set_tunnel(url.netloc)
    return connection


def _parse_retry_after(retry_after: str | None) -> float:
    """Parse a Retry-After header, given as seconds or an HTTP date, into a delay in seconds."""
    if (retry_after or "").strip().isdecimal():
        return int(retry_after)
    retry_at = parsedate_tz(retry_after)
    return max(mktime_tz(retry_at) - now().timestamp(), 0) if retry_at else 0

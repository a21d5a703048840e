"""Request destinations: a real HTTP endpoint and a fake for dry runs without network access."""

from __future__ import annotations

import http.client
import json
import ssl
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import NamedTuple, Protocol
from urllib.parse import urlsplit, urlunsplit

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_MINUTES_PER_DAY = 1_440
_CONNECTION_CLOSED_ERRORS = (
    BrokenPipeError,
    ConnectionAbortedError,
    ConnectionResetError,
    ssl.SSLEOFError,
)


class Request(NamedTuple):
    """A single delivery attempt. ``attempt`` is 1-based; ``as_of`` is the rows' arrival time in epoch seconds."""

    body: str
    attempt: int
    as_of: int | None


PostFn = Callable[[Request], int]


class Endpoint(Protocol):
    """A picklable description of a destination. Each sender task connects once."""

    def connect(self) -> AbstractContextManager[PostFn]:
        """Yield a function that posts a request and returns its HTTP status, or raises ``OSError`` on no response."""


@dataclass(frozen=True)
class HttpEndpoint:
    """Posts JSON to ``url`` over one keep-alive connection per task, reconnecting if the server has closed it.

    Push URLs and headers usually contain an API key, so neither is shown in ``repr`` or stored in receipts.
    """

    url: str = field(repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0

    def __post_init__(self) -> None:
        if urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError("an endpoint needs an http or https URL")

    @contextmanager
    def connect(self) -> Iterator[PostFn]:
        url = urlsplit(self.url)
        connection_cls = (
            http.client.HTTPSConnection
            if url.scheme == "https"
            else http.client.HTTPConnection
        )
        target = urlunsplit(("", "", url.path or "/", url.query, ""))
        headers = {"Content-Type": "application/json", **self.headers}

        def post(request: Request, allow_reconnect: bool = True) -> int:
            is_reused = connection.sock is not None
            try:
                connection.request("POST", target, request.body.encode(), headers)
                response = connection.getresponse()
                response.read()
            except (OSError, http.client.HTTPException) as error:
                # A closed connection reconnects automatically on the next request.
                connection.close()
                if (
                    allow_reconnect
                    and is_reused
                    and isinstance(error, _CONNECTION_CLOSED_ERRORS)
                ):
                    return post(request, allow_reconnect=False)
                raise ConnectionError(type(error).__name__) from error
            return response.status

        with closing(
            connection_cls(url.hostname, url.port, timeout=self.timeout_seconds)
        ) as connection:
            yield post


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


@dataclass(frozen=True)
class FakeEndpoint:
    """Simulates a dashboard endpoint without opening a connection.

    Returns 400 if the body is not a strict JSON array. Otherwise ``replies`` maps the UTC minute of day of
    ``as_of`` to the status of each attempt; None simulates a connection failure. Unlisted minutes return 200.
    """

    replies: Mapping[int, tuple[int | None, ...]] = field(default_factory=dict)

    @classmethod
    def from_schedule(cls, schedule_df: DataFrame) -> FakeEndpoint:
        """Build an endpoint from recorded responses: one row per ``minute_of_day`` with statuses for three attempts."""
        valid_df = schedule_df.filter(
            col("minute_of_day").between(0, _MINUTES_PER_DAY - 1)
        )
        rows = valid_df.select(
            "minute_of_day", "first_status", "second_status", "third_status"
        ).collect()
        return cls({minute: tuple(statuses) for minute, *statuses in rows})

    def connect(self) -> AbstractContextManager[PostFn]:
        decoder = json.JSONDecoder(parse_constant=_reject_json_constant)

        def post(request: Request) -> int:
            try:
                is_array = isinstance(decoder.decode(request.body), list)
            except ValueError:
                is_array = False
            return (
                self._scheduled_status(request) if is_array else HTTPStatus.BAD_REQUEST
            )

        return nullcontext(post)

    def _scheduled_status(self, request: Request) -> int:
        statuses = (
            None
            if request.as_of is None
            else self.replies.get(request.as_of // 60 % _MINUTES_PER_DAY)
        )
        if statuses is None:
            return HTTPStatus.OK
        status = statuses[min(request.attempt, len(statuses)) - 1]
        if status is None:
            raise ConnectionError("no answer")
        return status

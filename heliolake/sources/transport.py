"""HTTP transports and a retrying client. Runs on executors and imports nothing from the package."""

import gzip
import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any, NamedTuple

import pyarrow as pa

# Flush buffered results to Spark once their response bodies total this many characters.
_FLUSH_SIZE = 16 * 2**20


class RequestAttempt(NamedTuple):
    """A single attempt at a request. ``request`` is the full input row."""

    url: str
    params: Mapping[str, str]
    attempt: int
    request: Mapping[str, Any]


class Response(NamedTuple):
    """An HTTP response with either a success or an error status."""

    status: int
    body: str | None = None


class RequestResult(NamedTuple):
    """The final result of a request. ``fetched_at`` is taken just before the last attempt.

    ``earlier`` holds the status and timestamp of each previous attempt.
    """

    attempts: int
    waited_s: float
    status: int | None
    body: str | None
    error: str | None
    fetched_at: datetime
    earlier: tuple[tuple[int | None, datetime], ...] = ()


_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
RESULT_SCHEMA = pa.schema(
    {
        "attempts": pa.int32(),
        "waited_s": pa.float64(),
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
        "fetched_at": _UTC_TIMESTAMP,
        "earlier": pa.list_(
            pa.struct({"status": pa.int32(), "fetched_at": _UTC_TIMESTAMP})
        ),
    }
)

# A transport raises OSError when it receives no response.
Transport = Callable[[RequestAttempt], Response]


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends GET requests over HTTP or HTTPS."""

    timeout_s: float = 30.0

    def __call__(self, call: RequestAttempt) -> Response:
        if urllib.parse.urlsplit(call.url or "").scheme not in ("http", "https"):
            raise ConnectionError(f"not a web address: {call.url}")
        query = urllib.parse.urlencode(call.params)
        request = urllib.request.Request(
            f"{call.url}?{query}" if query else call.url,
            headers={"Accept": "application/json", "Accept-Encoding": "gzip"},
        )
        try:
            with self._open(request) as response:
                content = response.read()
                if response.headers.get("Content-Encoding") == "gzip":
                    content = gzip.decompress(content)
                return Response(
                    response.status, content.decode("utf-8", errors="replace")
                )
        except (http.client.HTTPException, EOFError, zlib.error) as exc:
            raise ConnectionError(f"broken answer: {exc!r}") from exc

    def _open(self, request: urllib.request.Request) -> Any:
        try:
            return urllib.request.urlopen(request, timeout=self.timeout_s)
        except urllib.error.HTTPError as error_response:
            return error_response


def replay_statuses(call: RequestAttempt) -> Response:
    """Respond to the nth attempt with the nth entry of the request's recorded ``statuses``."""
    statuses = call.request["statuses"]
    if call.attempt > len(statuses) or statuses[call.attempt - 1] is None:
        raise ConnectionError("no answer")
    return Response(statuses[call.attempt - 1])


def replay_recording(call: RequestAttempt) -> Response:
    """Return this attempt's response from the request's ``recording``, or raise if there is none."""
    for entry in call.request["recording"] or ():
        if entry["attempt"] == call.attempt and entry["status"] is not None:
            return Response(entry["status"], entry["body"])
    raise ConnectionError("no answer")


def skip_wait(seconds: float) -> None:
    """No-op replacement for ``time.sleep`` when there is no live service to back off from."""


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class Caller:
    """Sends requests through a transport, retrying any non-200 result with exponential backoff."""

    transport: Transport = HttpTransport()
    max_attempts: int = 5
    first_wait_s: float = 1.0
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], datetime] = wall_clock

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")

    def send(self, request: Mapping[str, Any]) -> RequestResult:
        """Send a request until it succeeds or hits ``max_attempts``. Failures are returned as results.

        If ``trailing_s`` is set, each attempt requests that many seconds up to its own timestamp.
        """
        result = self._attempt(request, 1)
        while (
            result.status != http.HTTPStatus.OK and result.attempts < self.max_attempts
        ):
            backoff_s = self.first_wait_s * 2 ** (result.attempts - 1)
            self.sleep(backoff_s)
            result = self._attempt(request, result.attempts + 1)._replace(
                waited_s=result.waited_s + backoff_s,
                earlier=(*result.earlier, (result.status, result.fetched_at)),
            )
        return result

    def send_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send requests sequentially and append their results as columns.

        After a request succeeds, consecutive requests with the same ``answer_key`` are dropped.
        """
        last_success_key = None
        for batch in batches:
            results, buffered_chars = {}, 0
            for index, request in enumerate(batch.to_pylist()):
                if request["answer_key"] == last_success_key:
                    continue
                results[index] = result = self.send(request)
                if result.status == http.HTTPStatus.OK:
                    last_success_key = request["answer_key"]
                buffered_chars += len(result.body or "")
                if buffered_chars >= _FLUSH_SIZE:
                    yield _append_result_columns(batch, results)
                    results, buffered_chars = {}, 0
            if results:
                yield _append_result_columns(batch, results)

    def _attempt(self, request: Mapping[str, Any], attempt: int) -> RequestResult:
        now = self.clock()
        params = {param["name"]: param["value"] for param in request["params"]}
        if lookback_s := request.get("trailing_s"):
            for name, timestamp in (
                ("start", now - timedelta(seconds=lookback_s)),
                ("end", now),
            ):
                params[name] = f"{timestamp.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        try:
            status, body = self.transport(
                RequestAttempt(request["url"], params, attempt, request)
            )
        except OSError as exc:
            return RequestResult(attempt, 0.0, None, None, repr(exc), now)
        return RequestResult(attempt, 0.0, status, body, None, now)


def _append_result_columns(
    batch: pa.RecordBatch, results: Mapping[int, RequestResult]
) -> pa.RecordBatch:
    output_batch = batch.take(list(results))
    for field, values in zip(RESULT_SCHEMA, zip(*results.values())):
        output_batch = output_batch.append_column(field, pa.array(values, field.type))
    return output_batch

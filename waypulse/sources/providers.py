"""Connections to the map, route, flow, weather and news providers."""

import json
import math
import os
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, as_completed
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from functools import partial
from http.client import HTTPException
from itertools import islice
from pathlib import Path
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.operators.answers import HTTP_RATE_LIMITED, join_responses
from waypulse.operators.keyed import first_per_key
from waypulse.operators.redaction import MASK
from waypulse.sources.rate_limits import RateLimit, TokenBucket
from waypulse.workspace import materialize

# Route and flow requests share one provider and its quota. Every other request kind has its own provider.
PROVIDER_BY_KIND = {"route": "traffic", "flow": "traffic"}

# Key columns that identify a request of each kind. News requests are keyed by subject.
_KEY_COLUMNS_BY_KIND = {
    "map": ["run_id"],
    "route": ["road_id"],
    "flow": ["poll_id", "point_idx"],
    "weather": ["poll_id"],
}
_RESPONSE_SCHEMA = "url string, status int, body string, fetched_at timestamp"
_RESPONSE_ARROW_TYPE = pa.struct(
    {
        "url": pa.string(),
        "status": pa.int32(),
        "body": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
    }
)
_CALLS_PER_BATCH = 100


class _Response(NamedTuple):
    url: str
    status: int | None
    body: str | None
    fetched_at: int


class Connection(Protocol):
    """Executes provider calls, backing off from a provider for ``pause_s`` seconds after an HTTP 429."""

    pause_s: float

    def __call__(self, calls: DataFrame) -> DataFrame:
        """Return the executed calls with ``url``, ``status``, ``body`` and ``fetched_at``; null if no response."""


def provider() -> Column:
    """Return the provider name for each request's ``kind``."""
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, name)
            for kind, name in PROVIDER_BY_KIND.items()
        ),
        "kind",
    )


def request_key() -> Column:
    """Build the string key that identifies a request in both request and response tables."""
    ids = [
        F.when(F.col("kind") == kind, F.concat_ws("/", *columns))
        for kind, columns in _KEY_COLUMNS_BY_KIND.items()
    ]
    return F.concat_ws("/", "kind", F.coalesce(*ids, "subject"))


def create_replay_connection(responses: DataFrame) -> Connection:
    """Create a connection that replays the first recorded response, if any, for each request attempt."""
    keyed_df = responses.select(
        request_key().alias("request_key"),
        "attempt",
        "call_id",
        "url",
        "status",
        "body",
        "fetched_at",
    )
    deduplicated_df = materialize(
        first_per_key(keyed_df, ["request_key", "attempt"], ["call_id"]).drop("call_id")
    )
    return _Replay(deduplicated_df)


@dataclass(frozen=True)
class _Replay:
    recorded: DataFrame
    pause_s: float = 0.0

    def __call__(self, calls: DataFrame) -> DataFrame:
        return join_responses(calls, self.recorded, ["request_key", "attempt"])


def http_get(url: str, timeout_s: float) -> tuple[int, str]:
    """Send an HTTP GET and return its status and body, including for error statuses."""
    try:
        with urlopen(url, timeout=timeout_s) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as response:
        return response.code, response.read().decode(errors="replace")


@dataclass(frozen=True)
class Endpoint:
    """The endpoint for one request kind. ``url`` is a template with ``{request}`` and, optionally, ``{key}``.

    The API key is read on the executors from the environment variable ``key_variable``, so that
    it never appears in query plans, logs or tables.
    """

    url: str
    key_variable: str | None = None
    timeout_s: float = 30.0


@dataclass(frozen=True)
class HttpConnection:
    """Calls live providers from ``connections`` Spark tasks, each sending concurrent requests.

    Each provider is rate limited by its entry in ``limits``, defaulting to ``calls_per_second``. A task skips calls
    to a provider while backing off from it. If Spark retries a task, its calls are sent again.
    """

    endpoints: Mapping[str, Endpoint]
    calls_per_second: float = 5.0
    connections: int = 4
    pause_s: float = 60.0
    get: Callable[[str, float], tuple[int, str]] = http_get
    limits: Mapping[str, RateLimit] = field(default_factory=dict)

    def __call__(self, calls: DataFrame) -> DataFrame:
        schema = f"{calls.schema.toNullable().toDDL()}, {_RESPONSE_SCHEMA}"
        return calls.repartition(self.connections, "request_key").mapInArrow(
            self._call_all, schema
        )

    def _call_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_index = TaskContext.get().partitionId()
        workers = {}
        with ExitStack() as stack:
            for name in {PROVIDER_BY_KIND.get(kind, kind) for kind in self.endpoints}:
                limit = self.limits.get(name, RateLimit(self.calls_per_second))
                workers[name] = stack.enter_context(
                    closing(
                        _ProviderWorker(
                            limit, task_index, self.connections, self.pause_s
                        )
                    )
                )
            for batch in batches:
                indexed_requests = enumerate(
                    zip(batch["kind"].to_pylist(), batch["request"].to_pylist())
                )
                future_to_index = {
                    workers[PROVIDER_BY_KIND.get(kind, kind)].submit(
                        partial(self._call, kind, request)
                    ): row_index
                    for row_index, (kind, request) in indexed_requests
                }
                completed = (
                    (future_to_index.pop(future), future.result())
                    for future in as_completed(future_to_index)
                )
                while chunk := list(islice(completed, _CALLS_PER_BATCH)):
                    row_indices, results = zip(*chunk)
                    responses = pa.array(results, _RESPONSE_ARROW_TYPE)
                    columns = [
                        *batch.take(pa.array(row_indices)).columns,
                        *responses.flatten(),
                    ]
                    output_batch = pa.record_batch(
                        columns, [*batch.schema.names, *_RESPONSE_ARROW_TYPE.names]
                    )
                    yield output_batch.filter(responses.is_valid())

    def _call(self, kind: str, request: str) -> _Response:
        endpoint = self.endpoints[kind]
        api_key = (
            quote(os.environ[endpoint.key_variable], safe="")
            if endpoint.key_variable
            else ""
        )
        request = quote(request, safe=",:")
        try:
            status, body = self.get(
                endpoint.url.format(request=request, key=api_key), endpoint.timeout_s
            )
        except (OSError, HTTPException):
            status, body = None, None
        if api_key and body:
            body = body.replace(api_key, MASK)
        return _Response(
            endpoint.url.format(request=request, key=MASK),
            status,
            body,
            time.time_ns() // 1000,
        )


class _ProviderWorker:
    """A rate-limited thread pool for one provider in one task, so that providers do not block each other."""

    def __init__(
        self, limit: RateLimit, task_index: int, num_tasks: int, pause_s: float
    ) -> None:
        self._tokens = TokenBucket(limit, task_index, num_tasks)
        self._threads = ThreadPoolExecutor(max(limit.in_flight // num_tasks, 1))
        self._pause_s = pause_s
        self._paused_until = -math.inf

    def submit(self, request_fn: Callable[[], _Response]) -> Future:
        """Schedule a call under the rate limit. The future resolves to None if the provider is paused by then."""
        return self._threads.submit(self._make, request_fn)

    def close(self) -> None:
        """Cancel the calls that have not started."""
        self._paused_until = math.inf
        self._threads.shutdown(wait=False, cancel_futures=True)

    def _make(self, request_fn: Callable[[], _Response]) -> _Response | None:
        if time.monotonic() < self._paused_until:
            return None
        self._tokens.take()
        if time.monotonic() < self._paused_until:
            return None
        response = request_fn()
        if response.status == HTTP_RATE_LIMITED:
            self._paused_until = time.monotonic() + self._pause_s
        return response


def read_connection(path: str) -> HttpConnection:
    """Load a connection from a local JSON config file containing the fields of :class:`HttpConnection`."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    endpoints = {
        kind: Endpoint(**endpoint) for kind, endpoint in config.pop("endpoints").items()
    }
    limits = {
        name: RateLimit(**limit) for name, limit in config.pop("limits", {}).items()
    }
    return HttpConnection(endpoints, limits=limits, **config)

"""Live and recorded weather providers. Both return each planned fetch with the result of its final attempt."""

import http.client
import math
import random
import time
import urllib.parse
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from obslake.errors import MissingApiKeyError
from obslake.functions.bodies import is_valid_json
from obslake.functions.instants import now
from obslake.operators.picking import top_n_per_key
from obslake.schemas import RESPONSE_SCHEMA, FETCH_KEY, record
from obslake.sources.connections import ConnectionPool, Response

# Retry policy. An attempt that gets no response also counts as a transient failure.
MAX_ATTEMPTS = 3
TIMEOUT_SECONDS = 10
BACKOFF_SECONDS = 2
# If Retry-After exceeds this limit, the fetch is deferred to the next run.
MAX_WAIT_SECONDS = 300
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)

# Placeholder API key used in sample configuration files.
PLACEHOLDER_KEY = "your_actual_api_key_here"

_ARROW_RESPONSE_SCHEMA = pa.schema(
    {
        "attempts": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


def _is_transient() -> Column:
    return isnull("http_status") | col("http_status").isin(*TRANSIENT_STATUSES)


def _with_outcome(
    responses_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Add `outcome`: 'ok' or an error category. Error messages are never used because they can leak the API key."""
    status = col("http_status")
    outcome = (
        when(status.isNull(), "no_answer")
        .when(_is_transient() & (col("attempts") < max_attempts), "deferred")
        .when(_is_transient(), "retries_exhausted")
        .when(status == 404, "not_found")
        .when(status >= 400, "http_error")
        .when(is_valid_json(col("body")), "ok")
        .otherwise("bad_body")
    )
    return responses_df.withColumn("outcome", outcome)


class Provider(Protocol):
    def fetch(self, planned_df: DataFrame) -> DataFrame:
        """Return the planned fetches with attempts, fetched_at, http_status, body and outcome added."""


@dataclass(frozen=True)
class RecordedProvider:
    """Replays responses from a table of recorded attempts, for backfills and retry policy analysis."""

    responses: DataFrame

    def final_attempts(self) -> DataFrame:
        """Return the recorded attempt at which the retry policy stops for each run and location.

        Outcomes are computed before the shuffle, so response bodies are shuffled only if the caller uses them.
        """
        attempt = col("attempt")
        is_final = attempt.between(1, MAX_ATTEMPTS) & (
            (attempt == MAX_ATTEMPTS) | ~_is_transient()
        )
        candidates_df = self.responses.where(is_final).withColumnsRenamed(
            {"attempt": "attempts", "responded_at": "fetched_at"}
        )
        final_df = top_n_per_key(
            _with_outcome(candidates_df), FETCH_KEY, ["attempts"], 1
        )
        return final_df.select(*FETCH_KEY, *RESPONSE_SCHEMA.names, "outcome")

    def fetch(self, planned_df: DataFrame) -> DataFrame:
        joined_df = planned_df.join(self.final_attempts(), FETCH_KEY, "left")
        return joined_df.fillna({"attempts": MAX_ATTEMPTS, "outcome": "no_answer"})


@dataclass(frozen=True)
class LiveProvider:
    """Calls the provider's HTTP API from the executors, with at most `tasks` * `threads` concurrent requests.

    `requests_per_second` keeps the average cluster-wide rate, including retries, below the provider's rate limit.
    Each thread uses a persistent connection unless a custom `transport` is given.

    The API key is shipped only in the task closure and never appears in a column or query plan. Error messages are
    discarded because they can contain the URL. Every action on the result resends the requests, so materialize it first.
    """

    url: str
    api_key: str | None = field(repr=False)
    max_attempts: int = MAX_ATTEMPTS
    backoff_seconds: float = BACKOFF_SECONDS
    tasks: int | None = None
    threads: int = 4
    requests_per_second: float | None = None
    transport: Callable[[str, float], Response] | None = None

    @property
    def key_state(self) -> str | None:
        """The API key status: 'set', 'placeholder', or None if it is missing."""
        if not self.api_key:
            return None
        return "placeholder" if self.api_key == PLACEHOLDER_KEY else "set"

    def fetch(self, planned_df: DataFrame) -> DataFrame:
        if self.key_state != "set":
            raise MissingApiKeyError(
                "the provider's access key is missing or still the placeholder"
            )
        cores = planned_df.sparkSession.sparkContext.defaultParallelism
        # Cap the task count by the rate limit, since extra tasks would only increase each task's throttling delay.
        num_tasks = self.tasks or math.ceil(
            min(cores, self.requests_per_second or cores)
        )
        repartitioned_df = planned_df.repartition(num_tasks, *planned_df.columns)
        responses_df = repartitioned_df.mapInArrow(
            replace(self, tasks=num_tasks)._ask_all,
            record(planned_df.schema, RESPONSE_SCHEMA),
        )
        return _with_outcome(responses_df, self.max_attempts)

    def ask(self, location_name: str) -> dict[str, int | str | datetime | None]:
        """Fetch one location, retrying transient failures with exponential backoff and honoring Retry-After."""
        if self.transport is None:
            with closing(ConnectionPool()) as connections:
                return replace(self, transport=connections.get).ask(location_name)
        query = urllib.parse.urlencode(
            {"q": location_name, "appid": self.api_key, "units": "metric"}
        )
        for attempt in range(1, self.max_attempts + 1):
            self._pace()
            try:
                response = self.transport(f"{self.url}?{query}", TIMEOUT_SECONDS)
            except (OSError, ValueError, http.client.HTTPException):
                response = Response(None, None)
            is_final = response.status not in (None, *TRANSIENT_STATUSES)
            if (
                is_final
                or attempt == self.max_attempts
                or response.retry_after > MAX_WAIT_SECONDS
            ):
                break
            time.sleep(
                max(self.backoff_seconds * 2 ** (attempt - 1), response.retry_after)
            )
        return {
            "attempts": attempt,
            "fetched_at": now(),
            "http_status": response.status,
            "body": response.body,
        }

    def _pace(self) -> None:
        """Throttle this thread to its share of the rate limit, with jitter to avoid synchronized requests."""
        if self.requests_per_second:
            mean_delay = (self.tasks or 1) * self.threads / self.requests_per_second
            time.sleep(random.uniform(0, 2 * mean_delay))

    def _ask_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(ConnectionPool()) as connections, ThreadPoolExecutor(
            self.threads
        ) as pool:
            fetch_location = replace(
                self, transport=self.transport or connections.get
            ).ask
            for batch in batches:
                responses = list(
                    pool.map(fetch_location, batch["location_name"].to_pylist())
                )
                response_batch = pa.RecordBatch.from_pylist(
                    responses, _ARROW_RESPONSE_SCHEMA
                )
                yield pa.record_batch(
                    batch.columns + response_batch.columns,
                    batch.schema.names + response_batch.schema.names,
                )

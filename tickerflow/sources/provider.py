"""Calling the quote provider from Spark tasks.

Requests are data: a table of (request_id, symbol, function, bar_interval,
output_size).  ``fetch_raw_responses`` spreads them over a fixed number of
tasks (the provider's concurrency budget), and each task calls an injected
``fetch`` function with bounded retries, exponential backoff and a per-task
pacing that keeps the whole job under the provider's rate limit.  Every
attempt is returned as a raw response row; callers store those rows before
parsing them, so a re-executed task never forces a second parse of a
different answer.

``fetch(request: dict, attempt: int) -> dict`` returns ``http_status``,
``error`` (None on success), ``metadata`` (dict) and ``bars`` (list of
dicts).  Credentials belong inside ``fetch``; none are handled here.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tickerflow.schemas import SUPPORTED_INTERVALS

log = logging.getLogger(__name__)

#: Bars that a task collects before it hands its responses on.
HELD_BARS = 10_000

RAW_RESPONSE_SCHEMA = (
    "request_id bigint, attempt int, received_at timestamp, http_status int, error string, "
    "metadata map<string,string>, "
    "bars array<struct<dateTime: timestamp_ntz, open: double, high: double, low: double, close: double, "
    "volume: bigint>>"
)


def served_interval(requested: str | None) -> str:
    """The provider serves unsupported intervals as one-minute bars."""
    if requested in SUPPORTED_INTERVALS:
        return requested
    log.warning("unsupported bar interval %r; requesting 1min", requested)
    return "1min"


def _responses(batches: Iterable[pa.RecordBatch], fetch: Callable[[dict, int], dict], max_attempts: int,
               backoff_seconds: float, min_call_gap: float, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Every attempt of every request.  One request at a time is unpacked, and
    responses are handed on as soon as they hold ``HELD_BARS`` bars."""
    out, bars = [], 0
    last_call = 0.0
    for batch in batches:
        for k in range(batch.num_rows):
            request = batch.slice(k, 1).to_pylist(maps_as_pydicts="lossy")[0]
            if request.get("function") == "TIME_SERIES_INTRADAY":
                request["bar_interval"] = served_interval(request.get("bar_interval"))
            for attempt in range(max_attempts):
                wait = last_call + min_call_gap - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last_call = time.monotonic()
                try:
                    reply = fetch(request, attempt)
                except Exception as exc:  # the provider client failed; record and retry
                    reply = {"http_status": 599, "error": f"{type(exc).__name__}: {exc}"}
                status = int(reply.get("http_status") or 599)
                metadata = reply.get("metadata")
                out.append({
                    "request_id": request["request_id"],
                    "attempt": attempt,
                    "received_at": reply.get("received_at") or dt.datetime.now(dt.timezone.utc),
                    "http_status": status,
                    "error": reply.get("error"),
                    "metadata": None if metadata is None else list(metadata.items()),
                    "bars": reply.get("bars"),
                })
                bars += 1 + len(reply.get("bars") or ())
                if bars >= HELD_BARS:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, bars = [], 0
                if status == 200:
                    break
                if attempt + 1 < max_attempts and backoff_seconds > 0:
                    time.sleep(backoff_seconds * (2 ** attempt))
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)


def fetch_raw_responses(requests: DataFrame, fetch: Callable[[dict, int], dict], max_attempts: int = 4,
                        backoff_seconds: float = 1.0, calls_per_second: float | None = None,
                        parallelism: int = 4) -> DataFrame:
    """Every attempt of every request as a raw response row.

    ``parallelism`` tasks run at once at most, each pacing its calls at
    ``calls_per_second / parallelism``.
    """
    min_gap = parallelism / calls_per_second if calls_per_second else 0.0

    schema = to_arrow_schema(T.StructType.fromDDL(RAW_RESPONSE_SCHEMA))

    def run(batches):
        return _responses(batches, fetch, max_attempts, backoff_seconds, min_gap, schema)

    columns = ["request_id", "symbol", "function", "bar_interval", "output_size"]
    extra = [c for c in requests.columns if c not in columns]
    return requests.select(*columns, *extra).repartition(parallelism, "request_id").mapInArrow(
        run, RAW_RESPONSE_SCHEMA
    )


def store_raw_responses(raw: DataFrame, path: str) -> None:
    """Append raw responses, partitioned by receive date."""
    raw.withColumn("received_date", F.to_date("received_at")).write.mode("append") \
        .partitionBy("received_date").parquet(path)

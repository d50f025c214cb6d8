"""Distributed API fetching: map a DataFrame of requests to a DataFrame of responses.

Requests are distributed evenly across tasks, which retry and split them independently.
Every evaluation calls the service again, so materialize a result that is read more than once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aeromart.sources.service import (
    MONITORING,
    RetryPolicy,
    Request,
    Service,
    ServiceError,
)

OK, SPLIT, FAILED = "ok", "split", "failed"

_RANGE_RESPONSE_SCHEMA = """
    source_key string, source_type string, station_id bigint, window_start date, window_end date,
    fetch_start date, fetch_end date, depth int, outcome string, attempts int, error string,
    fetched_at timestamp, body string
"""
_DOCUMENT_RESPONSE_SCHEMA = """
    endpoint string, document_id bigint, api_type string, attempts int, error string, body string
"""
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_BATCH = 4 << 20
_ROWS_PER_BATCH = 1_000


def fetch_windows(
    windows: DataFrame,
    service: Service,
    policy: RetryPolicy = RetryPolicy(),
    *,
    connections: int | None = None,
) -> DataFrame:
    """Fetch each window's padded range, bisecting on retriable failures while it is long enough.

    Returns one row per requested range. A window's ``ok`` and ``failed`` ranges cover its padded
    range exactly once. ``connections`` is the number of concurrent requests.
    """
    requests = windows.withColumns({"endpoint": F.lit(MONITORING), "depth": F.lit(0)})
    return _execute_requests(
        requests,
        partial(_fetch_range, service, policy),
        _RANGE_RESPONSE_SCHEMA,
        connections,
    )


def fetch_documents(
    requests: DataFrame, service: Service, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Fetch catalog documents, retrying all failures, including invalid JSON responses."""
    return _execute_requests(
        requests,
        partial(_fetch_document, service, policy),
        _DOCUMENT_RESPONSE_SCHEMA,
        None,
    )


def _fetch_range(
    service: Service, policy: RetryPolicy, window: Request
) -> Iterator[dict]:
    pending = [dict(window)]
    while pending:
        request = pending.pop()
        body, error, attempts = policy.ask(service, request)
        days = (request["fetch_end"] - request["fetch_start"]).days + 1
        outcome = FAILED if error else OK
        if error and error.retriable and days > policy.shortest_split_days:
            outcome = SPLIT
            mid = request["fetch_start"] + timedelta(days // 2)
            child = request | {"depth": request["depth"] + 1}
            pending += [
                child | {"fetch_start": mid},
                child | {"fetch_end": mid - timedelta(1)},
            ]
        yield request | {
            "outcome": outcome,
            "attempts": attempts,
            "error": error and str(error),
            "fetched_at": datetime.now(timezone.utc),
            "body": body,
        }


def _fetch_document(
    service: Service, policy: RetryPolicy, request: Request
) -> Iterator[dict]:
    def fetch_json(request: Request) -> str:
        try:
            body = service(request)
            json.loads(body.removeprefix("\N{BYTE ORDER MARK}"))
        except (ServiceError, ValueError) as error:
            raise ServiceError(str(error), retriable=True) from error
        return body

    body, error, attempts = policy.ask(fetch_json, request)
    yield {**request, "attempts": attempts, "error": error and str(error), "body": body}


def _execute_requests(
    requests: DataFrame,
    fetch: Callable[[Request], Iterable[dict]],
    schema_ddl: str,
    connections: int | None,
) -> DataFrame:
    """Run ``fetch`` on each request, buffering only a few megabytes of input and output per task.

    An Arrow batch byte limit already set on the session is not overridden.
    """
    spark = requests.sparkSession
    schema = StructType.fromDDL(schema_ddl)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _BYTES_PER_BATCH)
    num_partitions = connections or spark.sparkContext.defaultParallelism
    return requests.repartition(num_partitions).mapInArrow(
        partial(_fetch_batches, fetch, to_arrow_schema(schema)), schema
    )


def _fetch_batches(
    fetch: Callable[[Request], Iterable[dict]],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield response batches projected to ``schema``, deserializing one request at a time."""
    responses = []
    buffered_size = 0
    columns = schema.names
    for batch in batches:
        for row_index in range(batch.num_rows):
            for response in fetch(*batch.slice(row_index, 1).to_pylist()):
                responses.append({name: response.get(name) for name in columns})
                buffered_size += len(response["body"] or "")
                if (
                    buffered_size > _BYTES_PER_BATCH
                    or len(responses) == _ROWS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(responses, schema)
                    responses, buffered_size = [], 0
    if responses:
        yield pa.RecordBatch.from_pylist(responses, schema)

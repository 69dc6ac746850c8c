"""Fetch recent bars from a quote vendor, with one request per poll and ticker, and parse the responses.

A valid response has status 200 and the JSON body {bars: [{time, open, high, low, close, volume}]}.
"""

import sys
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from quotemill.folders import materialize
from quotemill.functions.columns import (
    with_sql_columns,
    with_column_no_pushdown,
    struct,
)
from quotemill.functions.json_text import (
    quote_high_precision_numbers,
    is_json_object,
    nan_as_null,
    parse_object_array,
)
from quotemill.functions.tickers import parse_ticker_array
from quotemill.functions.times import parse_local_time
from quotemill.schemas import OHLCV, columns_ddl
from quotemill.session import repartition_if_small
from quotemill.sources.object_files import resolve_filesystem

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Called with the keyword arguments run_id, ticker, lookback and bar_size. Returns the HTTP status and the body, and
# raises if the vendor can't be reached.
Fetch = Callable[..., tuple[int, bytes | None]]

CALL_KEY = ("run_id", "ticker")

_REQUEST_COLUMNS = (*CALL_KEY, "lookback", "bar_size")
_BAR_TYPE = f"STRUCT<{columns_ddl(('time', *OHLCV), 'STRING')}>"
_REPLIES_PER_BATCH = 100


class Vendor(Protocol):
    def replies(self, requests: DataFrame) -> DataFrame:
        """Return (run_id, ticker, status, body, error) for each request. The status is null if no response arrived."""


@dataclass(frozen=True)
class LiveVendor:
    """Runs up to `connections` concurrent requests, retrying failed or throttled ones with exponential backoff."""

    fetch: Fetch
    attempts: int = 3
    pause_seconds: float = 1.0
    connections: int = 16

    def replies(self, requests: DataFrame) -> DataFrame:
        """Fetch and materialize the responses, so that each is fetched once and parsing can use all cores."""
        schema = f"{requests.schema.toDDL()}, status INT, body BINARY, error STRING"
        responses = materialize(
            requests.repartition(self.connections).mapInArrow(
                partial(_fetch_batches, self), schema
            )
        )
        return repartition_if_small(responses, "ticker").selectExpr(
            *CALL_KEY, "status", "CAST(body AS STRING) AS body", "error"
        )


@dataclass(frozen=True)
class RecordedVendor:
    """Replays a table of recorded responses. Rows with the same run and ticker are treated as duplicates."""

    recording: DataFrame

    def replies(self, requests: DataFrame) -> DataFrame:
        responses = (
            repartition_if_small(self.recording, "run_id")
            .select(*CALL_KEY, "status", "body")
            .dropDuplicates(list(CALL_KEY))
        )
        return with_sql_columns(
            responses.join(requests.select(*CALL_KEY), list(CALL_KEY), "right"),
            error="CAST(NULL AS STRING)",
        )


@dataclass(frozen=True)
class UrlFetcher:
    """Fetches from an HTTP URL or a file path, given as a template with fields such as {ticker} and {lookback}."""

    template: str
    timeout_seconds: float = 30

    def __call__(self, **params) -> tuple[int, bytes | None]:
        url = self.template.format(
            **{name: quote(str(value), safe="") for name, value in params.items()}
        )
        try:
            if url.startswith(("http://", "https://")):
                with urlopen(url, timeout=self.timeout_seconds) as response:
                    return response.status, response.read()
            filesystem, path = resolve_filesystem(url)
            with filesystem.open_input_stream(path) as stream:
                return HTTPStatus.OK, stream.read()
        except FileNotFoundError:
            return HTTPStatus.NOT_FOUND, None
        except HTTPError as exc:
            return exc.code, None


def explode_tickers(runs: DataFrame) -> DataFrame:
    """Explode each run's ticker list into rows with a 1-based position `pos`, keeping duplicates."""
    explode_expr = f"posexplode({parse_ticker_array('tickers')}) AS (pos, ticker)"
    return with_sql_columns(
        runs.selectExpr("run_id", "lookback", "bar_size", explode_expr), pos="pos + 1"
    )


def fetch_quotes(runs: DataFrame, vendor: Vendor) -> DataFrame:
    """Fetch one row per run and distinct ticker: status, error, outcome, and the raw `records` if the outcome is `ok`.

    The other outcomes are `timeout`, `refused`, `garbled` and `empty`. Bar timestamps are in the market's local time.
    """
    responses = vendor.replies(
        explode_tickers(runs).select(*_REQUEST_COLUMNS).distinct()
    )
    is_parseable = (
        f"status = {HTTPStatus.OK} AND {is_json_object('body', non_finite=True)}"
    )
    document_expr = f"IF({is_parseable}, {quote_high_precision_numbers(nan_as_null('body'), OHLCV)}, NULL)"
    bars_expr = parse_object_array(
        "document", "bars ARRAY<{element}>", "bars", _BAR_TYPE, non_finite=True
    )
    record_expr = struct(
        f"{parse_local_time('bar.time')} AS bar_time",
        *(f"bar.{name} AS {name}" for name in OHLCV),
    )
    parsed_df = with_column_no_pushdown(
        with_column_no_pushdown(responses, "document", document_expr),
        "records",
        f"transform({bars_expr}, bar -> {record_expr})",
    )
    outcome_expr = f"""CASE
        WHEN status IS NULL THEN 'timeout'
        WHEN status != {HTTPStatus.OK} THEN 'refused'
        WHEN records IS NULL OR exists(records, record -> record.bar_time IS NULL) THEN 'garbled'
        WHEN size(records) = 0 THEN 'empty' ELSE 'ok' END"""
    classified_df = with_sql_columns(parsed_df, outcome=outcome_expr)
    return classified_df.selectExpr(
        *CALL_KEY,
        "status",
        "error",
        "outcome",
        "IF(outcome = 'ok', records, array()) AS records",
    )


def _fetch_batches(
    vendor: LiveVendor, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _REPLIES_PER_BATCH):
            requests = batch.slice(offset, _REPLIES_PER_BATCH)
            statuses, bodies, errors = zip(
                *(_fetch_with_retries(vendor, row) for row in requests.to_pylist()),
                strict=True,
            )
            response_columns = [
                pa.array(statuses, pa.int32()),
                pa.array(bodies, pa.binary()),
                pa.array(errors, pa.string()),
            ]
            yield pa.record_batch(
                [*requests.columns, *response_columns],
                [*requests.column_names, "status", "body", "error"],
            )


def _fetch_with_retries(
    vendor: LiveVendor, params: dict
) -> tuple[int | None, bytes | None, str | None]:
    """Return the response or the last failure. Exceptions are caught so that one ticker can't abort the poll."""
    for attempt in range(vendor.attempts):
        if attempt:
            time.sleep(vendor.pause_seconds * 2 ** (attempt - 1))
        try:
            (status, body), error = vendor.fetch(**params), None
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if (
            status
            and status != HTTPStatus.TOO_MANY_REQUESTS
            and status < HTTPStatus.INTERNAL_SERVER_ERROR
        ):
            break
    return status, body, error

"""Test helpers for comparing results and building small input datasets."""

import json
import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from math import isclose
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.queries.catalog import QUERIES
from quotemill.queries.snapshot import TABLES
from quotemill.schemas import FEATURES
from quotemill.session import BLOCK_ROWS, BROADCAST_ROWS

# Low thresholds force small inputs through the large-data code paths: block splitting, salting and shuffle joins.
LARGE_DATA_SETTINGS = {
    BLOCK_ROWS: 30,
    BROADCAST_ROWS: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_COLUMNS_FILE = Path(__file__).with_name("result_columns.txt")
RESULT_COLUMNS = dict(
    line.split(": ") for line in _COLUMNS_FILE.read_text().splitlines()
)

START = datetime(2026, 1, 1)
HEADER = "date,open,high,low,close,volume,Name"


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_query(name: str, spark, folder: str, **options) -> DataFrame:
    """A named query's result, whose columns must have the names, order and types listed in result_columns.txt."""
    result_df = QUERIES[name](spark, folder, **options)
    assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_COLUMNS[name]
    return result_df


def assert_rows_equal(
    df: DataFrame, expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that `df` has exactly the expected rows, ignoring row order and columns not in `df`."""
    columns = sorted(df.columns, key=lambda name: dict(df.dtypes)[name] == "double")

    def to_sorted_tuples(rows):
        values = (tuple(row[name] for name in columns) for row in rows)
        return sorted(values, key=lambda row: [(value is None, value) for value in row])

    actual_rows = to_sorted_tuples(collect_rows(df))
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        for name, left, right in zip(columns, actual_row, expected_row, strict=True):
            use_tolerance = isinstance(left, float) and right is not None
            is_equal = (
                isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
                if use_tolerance
                else left == right
            )
            assert (
                is_equal
            ), f"{name} differs in {columns}:\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark, overrides: dict):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def checked_in_parallel(request, check):
    """Run `check(name)` in a thread pool for each selected test in the module, since small queries leave cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(check, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def make_df(spark, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet snapshot with the given rows and return its path. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def make_staged_quote(
    ticker: str,
    date: datetime,
    close,
    volume: int = 1000,
    source: str = "api",
    loaded_at=START,
) -> dict:
    close = Decimal(f"{close:.4f}")
    prices = {
        "open": close + Decimal("0.25"),
        "high": close + 1,
        "low": close,
        "close": close,
    }
    return {
        "ticker": ticker,
        "quote_date": date,
        "source": source,
        **prices,
        "volume": volume,
        "loaded_at": loaded_at,
    }


def make_quote_series(
    ticker: str, num_days: int, first_day: int = 0, **overrides
) -> list[dict]:
    """Generate daily staged quotes with random prices, deterministic for the same arguments."""
    rng = random.Random(f"{ticker} {first_day} {overrides.get('source')}")
    return [
        make_staged_quote(
            ticker,
            day(first_day + n),
            100 + rng.uniform(-5, 5),
            rng.randrange(500, 5000),
            **overrides,
        )
        for n in range(num_days)
    ]


def csv_text(quotes: list[dict]) -> str:
    columns = ("quote_date", "open", "high", "low", "close", "volume", "ticker")
    return (
        "\n".join(
            [
                HEADER,
                *(",".join(str(quote[name]) for name in columns) for quote in quotes),
            ]
        )
        + "\n"
    )


def payload_text(quotes: list[dict]) -> str:
    records = [{**to_posted_quote(quote), "Name": quote["ticker"]} for quote in quotes]
    return json.dumps({"record_count": len(records), "records": records}, indent=2)


def reply_text(quotes: list[dict], utc_offset: str = "-04:00") -> str:
    bars = [
        {**to_posted_quote(quote), "time": quote["quote_date"].isoformat() + utc_offset}
        for quote in quotes
    ]
    return json.dumps({"bars": bars})


def to_posted_quote(quote: dict) -> dict:
    prices = {name: float(quote[name]) for name in ("open", "high", "low", "close")}
    return {
        "ticker": quote["ticker"],
        "date": str(quote["quote_date"]),
        **prices,
        "volume": quote["volume"],
    }


def make_request(
    request_id: int,
    quotes: list,
    endpoint: str = "ingest",
    received_at: datetime | None = None,
) -> dict:
    body = json.dumps({"data": {"quotes": quotes}})
    return {
        "request_id": request_id,
        "received_at": received_at or day(request_id),
        "endpoint": endpoint,
        "body": body,
    }


def make_raw_object(key: str, body: str, modified_at: datetime = START) -> dict:
    return {"object_key": key, "modified_at": modified_at, "body": body}


def make_model_artifact(
    model_id: int = 1, trained_at: datetime = START, threshold: float = 1.5
) -> dict:
    """Build a model artifact with random weights."""
    rng = random.Random(model_id)
    layer_sizes = (8, 6, 3, 6, 8)

    def make_random_vector(size):
        return [rng.uniform(-0.6, 0.6) for _ in range(size)]

    return {
        "model_id": model_id,
        "trained_at": trained_at,
        "features": list(FEATURES),
        "means": [0.0, 0.04, 0.5, 1.0, 0.01, 0.0, 1.0, 1.0],
        "scales": [0.04, 0.01, 0.1, 0.5, 0.01, 0.04, 0.01, 0.03],
        "weights": [
            [
                make_random_vector(layer_sizes[layer + 1])
                for _ in range(layer_sizes[layer])
            ]
            for layer in range(4)
        ],
        "biases": [make_random_vector(size) for size in layer_sizes[1:]],
        "threshold": threshold,
        "contamination": 0.01,
        "training_size": 100,
    }

"""Expected results of deterministic queries on a snapshot, from SQL where available and brute force otherwise."""

import json

import duckdb
from quotemill.queries.snapshot import TABLES
from quotemill.queries.statements import load_statement
from tests.support import table

_REJECTION_REASONS = ("missing", "type", "price", "ohlc", "range", "duplicate")
_UNSCORED = {"score": None, "is_anomaly": None}


def run_sql(snapshot_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{snapshot_dir}/{name}.parquet')"
            )
        result = conn.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]

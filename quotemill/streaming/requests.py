"""Streaming jobs for posted requests.

Ticker history is stored in tables rather than per-key streaming state, which would cause skew by sending all quotes
for a high-volume ticker through one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.folders import materialize
from quotemill.functions.columns import with_sql_columns
from quotemill.lake import Lake
from quotemill.operators.documents import flatten
from quotemill.operators.hot import HAS_HISTORY
from quotemill.operators.joins import join_lookup
from quotemill.operators.ranking import first_per_key
from quotemill.operators.recent_points import POINT_COLUMNS, histories
from quotemill.plans.hot import ingest_requests
from quotemill.schemas import INGEST, KEY
from quotemill.sources.keyed_table import KeyedTable
from quotemill.sources.posted_batches import extract_accepted_quotes, read_requests
from quotemill.streaming import runner

_ARRIVAL_ORDER_TYPE = "STRUCT<received_at TIMESTAMP_NTZ, request_id BIGINT, pos INT>"
TICKER_HISTORY_SCHEMA = f"""
    ticker STRING,
    history ARRAY<STRUCT<quote_date TIMESTAMP_NTZ, source STRING, close DOUBLE, volume BIGINT, posted {_ARRIVAL_ORDER_TYPE}>>"""


def ingest(
    lake: Lake, requests: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Validate, archive, score and upsert each request once, according to its endpoint's rules."""
    model = lake.models.current()
    return runner.start(
        lake,
        "ingest",
        requests,
        lambda batch, _: ingest_requests(lake, batch, model=model),
        trigger_interval,
    )


def history_table(lake: Lake) -> KeyedTable:
    return lake.side_table("ticker_history", TICKER_HISTORY_SCHEMA, ("ticker",))


def seed_histories(lake: Lake, documents: DataFrame) -> None:
    """Initialize `history_table` with the latest data points from flattened documents."""
    history_table(lake).rewrite(
        lambda _: histories(
            with_sql_columns(documents, posted=f"CAST(NULL AS {_ARRIVAL_ORDER_TYPE})"),
            "posted",
        )
    )


def keep_histories(
    lake: Lake, requests: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's most recent data points in `history_table`, which is seeded from Curated.

    Only quotes for tickers that can be scored are included. Each point records when it was posted, so the latest
    version of a date is kept even if requests are duplicated or arrive out of order.
    """
    table = history_table(lake)
    if table.is_empty():
        seed_histories(lake, flatten(lake.curated.read()))

    def merge_histories(existing_df: DataFrame, points: DataFrame) -> DataFrame:
        affected_histories = materialize(
            existing_df.filter(HAS_HISTORY).join(
                points.select("ticker").distinct(), "ticker", "left_semi"
            )
        )
        eligible_points = join_lookup(
            points,
            affected_histories.select("ticker"),
            ["ticker"],
            spread_by=["posted"],
        )
        combined_points = eligible_points.unionByName(
            affected_histories.selectExpr("ticker", "inline(history)")
        )
        return histories(first_per_key(combined_points, KEY, "posted DESC"), "posted")

    def apply_batch(batch: DataFrame, _: int) -> None:
        quotes = with_sql_columns(
            extract_accepted_quotes(read_requests(batch)), source=f"'{INGEST}'"
        )
        points = materialize(
            quotes.selectExpr(
                "ticker",
                *POINT_COLUMNS,
                "struct(received_at, request_id, pos) AS posted",
            )
        )
        table.update(lambda existing_df: merge_histories(existing_df, points))

    return runner.start(lake, "keep_histories", requests, apply_batch, trigger_interval)

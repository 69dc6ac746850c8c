"""Streaming jobs for typed quotes and vendor bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.columns import struct
from quotemill.lake import Lake
from quotemill.operators.feed import DELIVERY_ORDER, sound_bars
from quotemill.operators.ranking import first_per_key
from quotemill.plans.curated import repair_curated
from quotemill.plans.staging import as_staged
from quotemill.schemas import KEY, OHLCV, PRICES, columns_ddl
from quotemill.sources.keyed_table import KeyedTable
from quotemill.streaming import runner

FIRST_SEEN_SCHEMA = f"""
    ticker STRING, quote_date TIMESTAMP_NTZ, run_id BIGINT, fetched_at TIMESTAMP_NTZ,
    {columns_ddl(PRICES, "DOUBLE")}, volume BIGINT"""


def keep_curated_current(
    lake: Lake, quotes: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stage incoming quotes, then recompute and rescore the documents whose windows include them."""
    model = lake.models.current()

    def apply_batch(batch: DataFrame, _: int) -> None:
        lake.staging.insert_derived(
            first_per_key(as_staged(batch), KEY, "loaded_at"), batch
        )
        repair_curated(lake, model)

    return runner.start(
        lake, "keep_curated_current", quotes, apply_batch, trigger_interval
    )


def first_seen_table(lake: Lake) -> KeyedTable:
    return lake.side_table(
        "first_seen_bars", FIRST_SEEN_SCHEMA, ("ticker", "quote_date")
    )


def keep_first_seen(
    lake: Lake, bars: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep the earliest fetched valid version of each bar in `first_seen_table`, even if it arrives out of order."""
    earliest_bar_expr = expr(f"min({struct(*DELIVERY_ORDER, *OHLCV)}) AS bar")
    first_seen_df = (
        sound_bars(bars).groupBy("ticker", "quote_date").agg(earliest_bar_expr)
    )
    table = first_seen_table(lake)
    updates = first_seen_df.select("ticker", "quote_date", "bar.*")
    return runner.start(
        lake,
        "keep_first_seen",
        updates,
        lambda batch, _: table.upsert(batch),
        trigger_interval,
        "update",
    )

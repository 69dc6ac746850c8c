"""Technical indicators over quote series.

A series is the quotes for one ticker and source in date order. Sources are never mixed, since they can be years apart.
Windows are row-based and end at the current row. They all share one shuffle and one sort, and Catalyst prunes any
that the caller doesn't select.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotemill.functions.columns import all_not_null, with_sql_columns
from quotemill.functions.tickers import TICKER_HASH
from quotemill.operators.blocks import BLOCK, LAST_BLOCK, OWN, Blocks, split_into_blocks
from quotemill.schemas import INDICATORS, KEY, PRICES, SERIES_KEY

SERIES_WINDOW = f"PARTITION BY ticker, source, {BLOCK} ORDER BY quote_date"

# Prices have four decimal places, so they are integers when expressed in ticks.
_TICKS_PER_UNIT = 10_000


@dataclass(frozen=True)
class Windows:
    """Window sizes in rows. Relative volume uses the volatility window."""

    ma_short: int = 5
    ma_long: int = 20
    volatility: int = 20
    rsi: int = 14

    def __post_init__(self):
        if min(self.ma_short, self.ma_long, self.rsi) < 1 or self.volatility < 2:
            raise ValueError(
                "Windows need at least one row, and the volatility at least two."
            )

    @property
    def warm_up(self) -> int:
        """Number of preceding rows required to compute all indicators."""
        return max(self.ma_short - 1, self.ma_long - 1, self.volatility, self.rsi)


STANDARD_WINDOWS = Windows()
GENERIC_INDICATOR_NAMES = (
    "daily_return",
    "ma_short",
    "ma_long",
    "volatility",
    "rsi",
    "volume_ratio",
    "hl_range",
    "gap",
)


def series_lag(expr: str) -> str:
    return f"lag({expr}) OVER ({SERIES_WINDOW})"


def rolling_aggregate(agg_expr: str, window_size: int, skip: int = 0) -> str:
    """Build a window aggregate over `window_size` rows, ending `skip` rows before the current row."""
    return f"{agg_expr} OVER ({SERIES_WINDOW} ROWS BETWEEN {window_size + skip - 1} PRECEDING AND {skip} PRECEDING)"


def gain_ratio(gains: str, losses: str) -> str:
    """Build the expression gains / (gains + losses), which evaluates to 1 when there are no losses."""
    return f"IF({losses} = 0, 1D, try_divide({gains}, {gains} + {losses}))"


def build_series_blocks(quotes: DataFrame, lead_in: int) -> Blocks:
    """Split quote series into blocks for `series_lag` and `rolling_aggregate`.

    Their results are correct on `_own` rows for lookbacks of up to `lead_in` rows.
    """
    return split_into_blocks(quotes, SERIES_KEY, "quote_date", lead_in)


def partition_by_series(
    quotes: DataFrame, lead_in: int, num_buckets: int = 1, **flag_tables: DataFrame
) -> DataFrame:
    """Split quotes as in `build_series_blocks` and repartition them, optionally into ticker buckets for writing.

    Each entry in `flag_tables` adds a boolean column indicating whether that table contains the quote's key. Its keys
    are unioned with the quotes and matched in the same shuffle and sort, avoiding the extra shuffle of a join.
    """
    df = with_sql_columns(quotes, _mark="0")
    flag_exprs = {}
    for index, (name, table) in enumerate(flag_tables.items(), start=1):
        keys_df = table.filter(all_not_null(KEY)).selectExpr(*KEY, f"{index} AS _mark")
        df = df.unionByName(keys_df, allowMissingColumns=True)
        flag_exprs[name] = (
            f"bool_or(_mark = {index}) OVER ({SERIES_WINDOW} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
        )
    blocks = split_into_blocks(
        df, SERIES_KEY, "quote_date", lead_in, counted="_mark = 0"
    )
    df = (
        blocks.in_buckets(TICKER_HASH, num_buckets)
        if num_buckets > 1
        else blocks.shuffled()
    )
    return with_sql_columns(df, **flag_exprs).filter("_mark = 0").drop("_mark")


def drop_lookback_rows(df: DataFrame) -> DataFrame:
    return df.filter(OWN).drop(BLOCK, LAST_BLOCK, OWN)


def with_indicators(
    quotes: DataFrame,
    windows: Windows = STANDARD_WINDOWS,
    num_buckets: int = 1,
    **flag_tables: DataFrame,
) -> DataFrame:
    """Add indicators to every quote. They are null for an incomplete window, a zero divisor or a null input."""
    return drop_lookback_rows(
        compute_block_indicators(
            partition_by_series(quotes, windows.warm_up, num_buckets, **flag_tables),
            windows,
        )
    )


def with_rolling_sums(df: DataFrame, /, **sum_specs: tuple[str, int]) -> DataFrame:
    """Add rolling integer sums ending at the current row, each specified as (expression, window size).

    A cumulative sum of values entering minus values leaving the window is exact and costs the same for any window size.
    """
    delta_exprs = {
        name: f"({expr}) - lag({expr}, {n}, 0) OVER ({SERIES_WINDOW})"
        for name, (expr, n) in sum_specs.items()
    }
    total_exprs = {
        name: f"sum({name}) OVER ({SERIES_WINDOW} ROWS UNBOUNDED PRECEDING)"
        for name in sum_specs
    }
    return with_sql_columns(with_sql_columns(df, **delta_exprs), **total_exprs)


def compute_block_indicators(
    df: DataFrame, windows: Windows = STANDARD_WINDOWS
) -> DataFrame:
    """Add the indicators under their generic names, plus `previous_close` and `mean_volume`.

    `is_warm` indicates whether a row has enough history, and `is_complete` whether all eight indicators are non-null.
    """
    input_columns = df.columns
    df = with_sql_columns(
        df,
        previous_close=series_lag("close"),
        _seen=f"row_number() OVER ({SERIES_WINDOW})",
    )
    df = with_sql_columns(df, _close="double(close)", _before="double(previous_close)")
    df = with_sql_columns(
        df,
        daily_return="try_divide(_close, _before) - 1",
        _ticks=_to_ticks("_close"),
        _change=f"{_to_ticks('_close')} - {_to_ticks('_before')}",
    )
    # Sum the high and low 32 bits of the volume separately, since a few large values would overflow.
    df = with_rolling_sums(
        df,
        _short=("_ticks", windows.ma_short),
        _long=("_ticks", windows.ma_long),
        _gains=("greatest(_change, 0)", windows.rsi),
        _losses=("greatest(-_change, 0)", windows.rsi),
        _returns=("int(daily_return IS NOT NULL)", windows.volatility),
        _volume_high=("shiftright(volume, 32)", windows.volatility),
        _volume_low=(f"volume & {2**32 - 1}", windows.volatility),
    )
    volume_sum = f"(_volume_high * {2**32}D + _volume_low)"
    df = with_sql_columns(
        df,
        _deviation=rolling_aggregate("stddev_samp(daily_return)", windows.volatility),
        mean_volume=f"IF(_seen >= {windows.volatility}, {volume_sum} / {windows.volatility}, NULL)",
        is_warm=f"_seen > {windows.warm_up}",
    )
    return df.selectExpr(
        *input_columns,
        "previous_close",
        "daily_return",
        f"IF(_seen >= {windows.ma_short}, _short / {windows.ma_short * _TICKS_PER_UNIT}, NULL) AS ma_short",
        f"IF(_seen >= {windows.ma_long}, _long / {windows.ma_long * _TICKS_PER_UNIT}, NULL) AS ma_long",
        f"IF(_returns = {windows.volatility}, _deviation, NULL) AS volatility",
        f"IF(_seen > {windows.rsi}, 100 * {gain_ratio('_gains', '_losses')}, NULL) AS rsi",
        "mean_volume",
        "try_divide(volume, mean_volume) AS volume_ratio",
        "try_divide(double(high) - double(low), _close) AS hl_range",
        "try_divide(double(open) - _before, _before) AS gap",
        "is_warm",
        f"is_warm AND _returns = {windows.volatility} AND _close != 0 AND {volume_sum} != 0 AS is_complete",
    )


def _to_ticks(price: str) -> str:
    return f"bigint(rint({price} * {_TICKS_PER_UNIT}))"


def document_columns(*extra_columns: str) -> list[str]:
    """Return expressions projecting a quote with standard indicators to a flat document with storage column names."""
    prices = (f"double({name}) AS {name}" for name in PRICES)
    indicators = (
        f"{generic_name} AS {stored_name}"
        for generic_name, stored_name in zip(
            GENERIC_INDICATOR_NAMES, INDICATORS, strict=True
        )
    )
    return [*KEY, *prices, "volume", *indicators, *extra_columns]


def select_complete_documents(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return flat documents for the quotes whose eight standard indicators are all non-null."""
    return df.filter("is_complete").selectExpr(*document_columns(*extra_columns))


def build_documents(
    quotes: DataFrame, num_buckets: int = 1, **flag_tables: DataFrame
) -> DataFrame:
    """Build flat documents from staged quotes, partitioned and flagged as in `partition_by_series`."""
    return select_complete_documents(
        with_indicators(quotes, STANDARD_WINDOWS, num_buckets, **flag_tables),
        *flag_tables,
    )

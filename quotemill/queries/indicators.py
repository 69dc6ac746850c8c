"""Technical indicators for staged quotes. Unless noted, queries return one row per quote, with nulls during window warm-up."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import series_reports
from quotemill.operators.indicators import (
    GENERIC_INDICATOR_NAMES,
    Windows,
    with_indicators,
)
from quotemill.queries.snapshot import Snapshot
from quotemill.schemas import KEY

SLOW_WINDOWS = Windows(ma_short=10, ma_long=50, volatility=30, rsi=21)


def returns_ranges_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the return and opening gap relative to the previous close, and the high-low range."""
    return _select_indicators(spark, folder, "daily_return", "gap", "hl_range")


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 5- and 20-period simple moving averages of the close."""
    return _select_indicators(spark, folder, "ma_short AS ma_5", "ma_long AS ma_20")


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sample standard deviation of the last 20 returns."""
    return _select_indicators(spark, folder, "volatility AS volatility_20")


def relative_strength_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-period RSI: gains as a percentage of the sum of absolute close-to-close changes."""
    return _select_indicators(spark, folder, "rsi AS rsi_14")


def relative_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20-period mean volume and the ratio of the current volume to that mean."""
    return _select_indicators(
        spark, folder, "mean_volume AS mean_volume_20", "volume_ratio"
    )


def indicators_custom_windows(
    spark: SparkSession, folder: str, windows: Windows = SLOW_WINDOWS
) -> DataFrame:
    """Compute all eight indicators with custom window lengths, keeping only quotes for which all are defined."""
    return (
        with_indicators(Snapshot(spark, folder).quotes(), windows)
        .filter("is_complete")
        .select(*KEY, *GENERIC_INDICATOR_NAMES)
    )


def indicator_drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per series, counting the quotes that produce no document by reason."""
    return series_reports.drop_audit(Snapshot(spark, folder).quotes())


def rsi_extreme_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per streak in which a series' RSI stays above 70 or below 30."""
    return series_reports.rsi_spells(Snapshot(spark, folder).quotes())


def _select_indicators(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return with_indicators(Snapshot(spark, folder).quotes()).selectExpr(*KEY, *columns)

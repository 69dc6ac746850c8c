"""Queries that load, validate and export Staging."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.folders import create_session_dir
from quotemill.operators import feed, series_reports
from quotemill.plans import staging
from quotemill.queries.raw import clean_quotes
from quotemill.queries.snapshot import Snapshot
from quotemill.schemas import API, KEY, OHLCV
from quotemill.session import create_small_frame


def load_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Load both Raw sources and return Staging, with `inserted` marking the rows added by the load."""
    lake = Snapshot(spark, folder).lake("raw_objects", "staged_quotes")
    staging.load_staging(lake)
    return lake.staging.read().selectExpr(
        *KEY, *OHLCV, "object_key IS NOT NULL AS inserted"
    )


def staging_load_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts for three loads: one that stops after the vendor source, the resumed load, and a no-op rerun."""
    lake = Snapshot(spark, folder).lake("raw_objects", "staged_quotes")
    rows = [
        (run_no, source, stats.offered, stats.inserted, stats.ignored, stats.rows_after)
        for run_no, sources in enumerate((API, "both", "both"), start=1)
        for source, stats in staging.load_staging(
            lake, sources, allow_empty=True
        ).items()
    ]
    schema = "run_no INT, source STRING, offered BIGINT, inserted BIGINT, ignored BIGINT, rows_after BIGINT"
    return create_small_frame(spark, rows, schema)


def staging_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest version of each vendor bar and return Staging with each row's merge outcome."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("staged_quotes")
    outcomes = staging.merge_latest_bars(lake, snapshot.table("feed_bars"))
    merged = lake.staging.read().join(outcomes, list(KEY), "left")
    return merged.selectExpr(*KEY, *OHLCV, "coalesce(outcome, 'unchanged') AS outcome")


def staging_sorted_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export Staging sorted by ticker, source and date, and return the exported rows with their row numbers."""
    return staging.export_sorted(
        Snapshot(spark, folder).quotes(), f"{create_session_dir(spark)}/export"
    )


def staging_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize Staging's rows, tickers, date coverage and null values, per source and overall."""
    return series_reports.validation(Snapshot(spark, folder).quotes())


def approx_distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct tickers in Staging per source and month, per source, and overall."""
    return series_reports.approximate_ticker_counts(Snapshot(spark, folder).quotes())


def partial_bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars revised by the vendor, for which an insert-only load would keep the incomplete first version."""
    return feed.revisions(Snapshot(spark, folder).table("feed_bars"))


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report discrepancies between the file source and the vendor on overlapping dates."""
    return series_reports.source_overlap(Snapshot(spark, folder).quotes())


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than four days, which row-based windows silently span."""
    return series_reports.calendar_holes(Snapshot(spark, folder).quotes())


def daily_bars_from_intraday(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each series into daily bars."""
    return series_reports.daily_bars(Snapshot(spark, folder).quotes())


def zone_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each series across zones, reporting pending Raw quotes, conflicts, staged rows and documents."""
    return series_reports.reconciliation(
        clean_quotes(spark, folder), Snapshot(spark, folder).quotes()
    )

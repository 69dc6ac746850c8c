"""Streaming queries that replay a snapshot's history in `periods` batches, stopping the stream after each."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.recent_points import explode_histories
from quotemill.queries.snapshot import Snapshot, read_curated_documents
from quotemill.schemas import API, INDICATORS, INGEST, KEY, OHLCV, PREFIXES
from quotemill.streaming import counters, payloads, quotes, requests
from quotemill.streaming.backfill import (
    DEFAULT_PERIODS,
    backfill_objects,
    backfill_rows,
)

_SCORED_COLUMNS = (*INDICATORS, "score", "is_anomaly")


def stream_api_to_staging(
    spark: SparkSession, folder: str, periods: int = DEFAULT_PERIODS
) -> DataFrame:
    """Stream vendor payloads into Staging and return its vendor rows, each with its payload's object key."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("staged_quotes")
    backfill_objects(
        lake, snapshot.objects(API), PREFIXES[API], payloads.load_staging, periods
    )
    return lake.staging.read(source=API).selectExpr(*KEY, *OHLCV, "object_key")


def stream_hourly_refresh(
    spark: SparkSession, folder: str, periods: int = DEFAULT_PERIODS
) -> DataFrame:
    """Refresh Staging and Curated hourly from new payloads and return inserted documents with their refresh hour."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.curated_lake("model_artifacts")
    backfill_objects(
        lake, snapshot.objects(API), PREFIXES[API], payloads.refresh_hourly, periods
    )
    inserted_df = read_curated_documents(lake).filter(
        f"origin = '{payloads.REFRESH_ORIGIN}'"
    )
    return inserted_df.selectExpr(
        *KEY, "computed_at AS refresh_hour", "close", "volume", *_SCORED_COLUMNS
    )


def stream_feed_first_seen(
    spark: SparkSession, folder: str, periods: int = DEFAULT_PERIODS
) -> DataFrame:
    """Deduplicate overlapping polls and return the first valid version of each bar."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake()
    backfill_rows(
        lake, snapshot.table("feed_bars"), "fetched_at", quotes.keep_first_seen, periods
    )
    return quotes.first_seen_table(lake).read()


def stream_cleaning_audit(
    spark: SparkSession, folder: str, periods: int = DEFAULT_PERIODS
) -> DataFrame:
    """Count valid and rejected quotes in incoming objects by day, source and outcome."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake()
    backfill_rows(
        lake,
        snapshot.table("raw_objects"),
        "modified_at",
        counters.count_cleaning_outcomes,
        periods,
    )
    return counters.audit_table(lake).read()


def stream_curated_scores(
    spark: SparkSession, folder: str, periods: int = DEFAULT_PERIODS
) -> DataFrame:
    """Update Curated as quotes are staged, correcting for late data, and return the final scored documents."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("model_artifacts")
    backfill_rows(
        lake, snapshot.quotes(), "loaded_at", quotes.keep_curated_current, periods
    )
    return read_curated_documents(lake).selectExpr(*KEY, *_SCORED_COLUMNS)


def stream_hot_ingest(
    spark: SparkSession, folder: str, periods: int = DEFAULT_PERIODS
) -> DataFrame:
    """Process requests to both hot-path endpoints as one stream and return the written documents."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.curated_lake("model_artifacts")
    backfill_rows(
        lake, snapshot.table("hot_requests"), "received_at", requests.ingest, periods
    )
    written_df = read_curated_documents(lake, INGEST)
    return written_df.selectExpr(
        *KEY, "request_id", "origin", "close", "volume", *_SCORED_COLUMNS
    )


def stream_ticker_history(
    spark: SparkSession, folder: str, periods: int = DEFAULT_PERIODS
) -> DataFrame:
    """Maintain each ticker's 20 latest points as quotes are posted and return the final points."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake()
    requests.seed_histories(lake, snapshot.documents())
    backfill_rows(
        lake,
        snapshot.table("hot_requests"),
        "received_at",
        requests.keep_histories,
        periods,
    )
    return explode_histories(requests.history_table(lake).read())


def stream_hot_hourly_counts(
    spark: SparkSession, folder: str, periods: int = DEFAULT_PERIODS
) -> DataFrame:
    """Count accepted and rejected requests by hour and endpoint as they arrive."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake()
    backfill_rows(
        lake,
        snapshot.table("hot_requests"),
        "received_at",
        counters.count_requests,
        periods,
    )
    return counters.request_count_table(lake).read()

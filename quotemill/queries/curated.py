"""Queries that build, refresh and inspect Curated."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.folders import scratch_scope
from quotemill.functions.times import timestamp_literal
from quotemill.operators import anomaly_reports
from quotemill.operators.load_history import first_computable_documents
from quotemill.operators.ranking import first_per_key
from quotemill.operators.recent_points import NEWEST_FIRST, histories, explode_histories
from quotemill.operators.repair import staleness
from quotemill.plans import curated
from quotemill.plans.reporting import count_rows_by_source, count_by_labels
from quotemill.queries.snapshot import Snapshot, read_curated_documents
from quotemill.schemas import INDICATORS, KEY, OHLCV
from quotemill.session import create_small_frame

# Query defaults: an unnormalized ticker list, as a user might type it, and the cutoff between earlier and new loads.
WATCH_LIST = " xqz-idx, ,MWXWKH,nwnkww ,MWXWKH,UNLISTED"
NEW_SINCE = datetime(2026, 3, 1)


def build_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Build Curated from Staging and return the stored documents with their eight indicators."""
    return rebuild_selected_tickers(spark, folder, tickers=None)


def rebuild_selected_tickers(
    spark: SparkSession, folder: str, tickers: str | None = WATCH_LIST
) -> DataFrame:
    """Build Curated for only the given comma-separated tickers and return the stored documents."""
    lake = Snapshot(spark, folder).lake("staged_quotes")
    curated.build_curated(lake, tickers)
    return read_curated_documents(lake).selectExpr(*KEY, *OHLCV, *INDICATORS)


def curated_load_replay(
    spark: SparkSession, folder: str, new_since: datetime = NEW_SINCE
) -> DataFrame:
    """Return per-source counts for three builds: before the new quotes arrive, after they arrive, and a no-op rerun."""
    lake = Snapshot(spark, folder).lake("staged_quotes")
    quotes = lake.staging.read()
    sources = [source for (source,) in count_by_labels(quotes, "source")]
    rows = []
    for run_no, input_quotes in enumerate(
        (quotes.filter(f"loaded_at < {timestamp_literal(new_since)}"), quotes, quotes),
        start=1,
    ):
        with scratch_scope(spark):
            result = curated.insert_documents(lake, input_quotes)
            counts = count_rows_by_source(
                offered=result.offered,
                inserted=result.inserted,
                stored=lake.curated.read(),
            )
        for source in sources:
            candidate_count, inserted_count, stored_count = (
                counts[source, name] for name in ("offered", "inserted", "stored")
            )
            rows.append(
                (
                    run_no,
                    source,
                    candidate_count,
                    inserted_count,
                    candidate_count - inserted_count,
                    stored_count,
                )
            )
    schema = "run_no INT, source STRING, offered BIGINT, inserted BIGINT, duplicates BIGINT, documents_after BIGINT"
    return create_small_frame(spark, rows, schema)


def curated_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an insert-only refresh after every load and return each document with the load time that produced it."""
    return first_computable_documents(Snapshot(spark, folder).quotes()).selectExpr(
        *KEY, "computed_at", *INDICATORS
    )


def stale_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find series whose insert-only documents differ from a full rebuild, indicating that a repair is needed."""
    snapshot = Snapshot(spark, folder)
    return staleness(
        first_computable_documents(snapshot.quotes()), snapshot.documents()
    )


def curated_late_repair(
    spark: SparkSession, folder: str, new_since: datetime = NEW_SINCE
) -> DataFrame:
    """Repair a Curated zone built before the new quotes and return the inserted, replaced and deleted documents."""
    lake = Snapshot(spark, folder).lake("staged_quotes")
    quotes = lake.staging.read()
    is_new = f"loaded_at >= {timestamp_literal(new_since)}"
    curated.insert_documents(lake, quotes.filter(f"NOT {is_new}"))
    return curated.recompute_affected_documents(
        lake, quotes, quotes.filter(is_new)
    ).selectExpr(*KEY, "outcome", *INDICATORS)


def curated_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of Curated, summary statistics for two indicators and one sample document."""
    return anomaly_reports.curated_validation(Snapshot(spark, folder).documents())


def latest_document_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest quote for each ticker in Curated."""
    return first_per_key(
        Snapshot(spark, folder).documents().select(*KEY, *OHLCV),
        ["ticker"],
        NEWEST_FIRST,
    )


def recent_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's last 20 Curated points, the initial history for hot scoring."""
    return explode_histories(histories(Snapshot(spark, folder).documents()))

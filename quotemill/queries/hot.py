"""Queries that validate, archive, score and ingest posted batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.folders import materialize
from quotemill.functions.columns import with_sql_columns
from quotemill.operators import hot
from quotemill.operators.indicators import build_documents
from quotemill.operators.joins import semi_join
from quotemill.operators.recent_points import POINT_COLUMNS, histories
from quotemill.plans.hot import MODES, archive_batches, ingest_requests, replay_archives
from quotemill.queries.snapshot import Snapshot, read_curated_documents
from quotemill.schemas import FEATURES, INDICATORS, INGEST, KEY, OHLCV
from quotemill.session import run_concurrently
from quotemill.sources import posted_batches


def hot_validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each request as accepted, malformed, empty or invalid. One invalid quote rejects the whole request."""
    return _load_batches(spark, folder).select(
        "request_id", "status", "quote_count", "bad_quotes"
    )


def hot_field_errors(spark: SparkSession, folder: str) -> DataFrame:
    """List the quotes and fields that failed validation in each invalid request."""
    return posted_batches.extract_field_errors(_load_batches(spark, folder))


def hot_parse_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed quotes from accepted requests."""
    return _load_accepted_quotes(spark, folder).select(
        "request_id", "pos", "received_at", "endpoint", "ticker", "quote_date", *OHLCV
    )


def hot_archive_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every accepted request in the Raw zone and return one row per archive."""
    return archive_batches(
        Snapshot(spark, folder).lake(), materialize(_load_batches(spark, folder))
    )


def hot_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute model features for each posted quote using its ticker's last 20 Curated points."""
    features = hot.features_against(*_load_quotes_and_histories(spark, folder))
    return features.select("request_id", "pos", "ticker", "quote_date", *FEATURES)


def hot_scores_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Score each posted quote using only the history before its own date, to avoid look-ahead bias."""
    snapshot = Snapshot(spark, folder)
    scored = hot.score_as_of(
        *run_concurrently(
            spark,
            lambda: materialize(_load_accepted_quotes(spark, folder)),
            lambda: materialize(snapshot.documents().select("ticker", *POINT_COLUMNS)),
            snapshot.model,
        )
    )
    quote_columns = ("request_id", "pos", "ticker", "quote_date")
    return scored.select(
        *quote_columns, "history_points", "history_end", "score", "is_anomaly"
    )


def hot_ingest_sequential(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all requests quote by quote and return the written documents. Each quote's history includes earlier quotes."""
    return _run_ingest(spark, folder, "sequential")


def hot_ingest_batched(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all requests batch by batch and return the written documents. Quotes in a batch share the same history."""
    return _run_ingest(spark, folder, "batched")


def hot_request_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each accepted request when all requests are ingested in batched mode."""
    (scored,) = _score_by_mode(spark, folder, "batched")
    return hot.receipts(scored).drop("object_key")


def hot_mode_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sequential and batched scores where they can differ: after another quote with the same ticker and request."""
    return hot.mode_disagreement(
        *_score_by_mode(spark, folder, "sequential", "batched")
    )


def replay_hot_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the hot documents from the batches archived in Raw and return the written documents."""
    lake = Snapshot(spark, folder).curated_lake("raw_objects", "model_artifacts")
    replay_archives(lake, ties_by_key=True)
    written = read_curated_documents(lake, INGEST)
    return written.selectExpr(
        *KEY, "object_key", "close", "volume", "score", "is_anomaly"
    )


def _load_batches(spark: SparkSession, folder: str) -> DataFrame:
    return posted_batches.read_requests(Snapshot(spark, folder).table("hot_requests"))


def _load_accepted_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return posted_batches.extract_accepted_quotes(_load_batches(spark, folder))


def _load_quotes_and_histories(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted quotes and their usable histories. Indicators are computed only for those quotes' tickers."""
    quotes = materialize(_load_accepted_quotes(spark, folder))
    staged_quotes = semi_join(
        Snapshot(spark, folder).quotes(), quotes, ["ticker"], spread_by=["quote_date"]
    )
    return quotes, materialize(
        histories(build_documents(staged_quotes)).filter(hot.HAS_HISTORY)
    )


def _score_by_mode(spark: SparkSession, folder: str, *modes: str) -> list[DataFrame]:
    """Score all accepted quotes in order under each mode, without creating a lake."""
    snapshot = Snapshot(spark, folder)
    (quotes, initial_histories), model = run_concurrently(
        spark, lambda: _load_quotes_and_histories(spark, folder), snapshot.model
    )

    def score_quotes(mode: str) -> DataFrame:
        return materialize(
            hot.score_in_turn(
                with_sql_columns(quotes, origin=MODES[mode]), initial_histories, model
            )
        )

    return run_concurrently(spark, *(partial(score_quotes, mode) for mode in modes))


def _run_ingest(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    lake = snapshot.curated_lake("model_artifacts")
    ingest_requests(lake, snapshot.table("hot_requests"), mode)
    written = read_curated_documents(lake, INGEST)
    return written.selectExpr(
        *KEY, "request_id", *OHLCV, *INDICATORS, "score", "is_anomaly"
    )

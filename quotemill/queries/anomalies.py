"""Queries that score Curated with stored models and report on the scores."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import anomaly_reports
from quotemill.operators.scoring import score_documents
from quotemill.operators.training import CONTAMINATION
from quotemill.plans import scoring
from quotemill.queries.curated import WATCH_LIST
from quotemill.queries.snapshot import Snapshot, read_curated_documents
from quotemill.schemas import KEY
from quotemill.sources.model_store import model_history

CONTAMINATIONS = tuple(map(Decimal, ("0.005", "0.01", "0.02", "0.05")))


def score_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored documents with the current model and return their anomaly fields."""
    lake = Snapshot(spark, folder).curated_lake("model_artifacts")
    scoring.score_curated(lake)
    return read_curated_documents(lake).selectExpr(
        *KEY, "score", "threshold", "is_anomaly"
    )


def rescore_selected_tickers(
    spark: SparkSession, folder: str, tickers: str = WATCH_LIST
) -> DataFrame:
    """Score Curated with the oldest model, rescore the given tickers and return every document with its model ID."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.curated_lake(
        "model_artifacts", model=model_history(snapshot.table("model_artifacts"))[0]
    )
    scoring.score_curated(lake, tickers)
    return read_curated_documents(lake).selectExpr(
        *KEY, "model_id", "score", "threshold", "is_anomaly"
    )


def scoring_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current model's scored and flagged document counts and its mean, median and maximum score."""
    snapshot = Snapshot(spark, folder)
    model = snapshot.model()
    summary = anomaly_reports.scoring_summary(
        score_documents(snapshot.documents(), model)
    )
    return summary.selectExpr(f"{model.model_id}L AS model_id", "*")


def anomaly_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact threshold and flagged document count for several contamination rates."""
    return anomaly_reports.exact_thresholds(
        Snapshot(spark, folder).scored_documents(), CONTAMINATIONS
    )


def approx_anomaly_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the threshold for 1% contamination and count the documents it flags."""
    return anomaly_reports.approximate_threshold(
        Snapshot(spark, folder).scored_documents(), CONTAMINATION
    )


def top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most anomalous quotes."""
    return anomaly_reports.worst_documents(Snapshot(spark, folder).scored_documents())


def top_anomalous_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequently flagged tickers."""
    return anomaly_reports.most_flagged_tickers(
        Snapshot(spark, folder).scored_documents()
    )


def market_wide_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which several tickers are anomalous at once, as in a flash crash."""
    return anomaly_reports.find_market_wide_anomalies(
        Snapshot(spark, folder).scored_documents()
    )


def split_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Find price drops of 50-60%, which suggest an unadjusted stock split, and report whether the model flags them."""
    snapshot = Snapshot(spark, folder)
    return anomaly_reports.find_suspected_stock_splits(
        snapshot.quotes(), snapshot.model()
    )


def anomaly_feature_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's share of the reconstruction error for every anomaly."""
    snapshot = Snapshot(spark, folder)
    return anomaly_reports.feature_contributions(snapshot.features(), snapshot.model())


def model_version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Report the anomaly flags that each stored model adds and removes compared with the previous version."""
    snapshot = Snapshot(spark, folder)
    return anomaly_reports.compare_models(
        snapshot.features(), model_history(snapshot.table("model_artifacts"))
    )


def feature_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's monthly drift relative to the current model's scaler."""
    snapshot = Snapshot(spark, folder)
    return anomaly_reports.feature_drift(snapshot.features(), snapshot.model())


def training_serving_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the hot path's RSI and relative volume calculations would change each document's score."""
    snapshot = Snapshot(spark, folder)
    return anomaly_reports.serving_skew(snapshot.quotes(), snapshot.model())

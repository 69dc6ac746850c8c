"""Feature engineering and model training queries."""

from dataclasses import astuple
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from quotemill.folders import materialize
from quotemill.functions.columns import with_sql_columns
from quotemill.operators.anomaly_reports import feature_quantiles
from quotemill.operators.sampling import sample
from quotemill.operators.scoring import (
    fit_scaler,
    compute_scaler_statistics,
    standardization_exprs,
)
from quotemill.operators.training import SAMPLE_SIZE
from quotemill.plans import scoring, training
from quotemill.queries.snapshot import Snapshot, read_curated_documents
from quotemill.schemas import KEY
from quotemill.session import create_small_frame

QUANTILE_PROBABILITIES = tuple(map(Decimal, ("0.01", "0.25", "0.50", "0.75", "0.99")))

_TRAINED_MODEL_SCHEMA = """
    features ARRAY<STRING>, means ARRAY<DOUBLE>, scales ARRAY<DOUBLE>,
    weights ARRAY<ARRAY<ARRAY<DOUBLE>>>, biases ARRAY<ARRAY<DOUBLE>>,
    threshold DOUBLE, contamination DOUBLE, training_size BIGINT,
    epochs INT, mean_error DOUBLE, median_error DOUBLE, max_error DOUBLE, flagged BIGINT"""
_LEARNING_CURVE_SCHEMA = """
    epoch INT, row_count BIGINT, holdout_count BIGINT, train_error DOUBLE, holdout_error DOUBLE, is_best BOOLEAN"""


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight scale-invariant features of every document that can be scored."""
    return Snapshot(spark, folder).features()


def training_sample(
    spark: SparkSession, folder: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a deterministic uniform sample of the documents' features."""
    return sample(materialize(Snapshot(spark, folder).features()), size)


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and scale of each feature over all documents."""
    return compute_scaler_statistics(Snapshot(spark, folder).features())


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a scaler on all documents and return their standardized features."""
    features_df = materialize(Snapshot(spark, folder).features())
    scaler, _ = fit_scaler(features_df)
    return with_sql_columns(features_df, **standardization_exprs(scaler))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five approximate quantiles of each feature per source."""
    return feature_quantiles(Snapshot(spark, folder).features(), QUANTILE_PROBABILITIES)


def train_autoencoder(spark: SparkSession, folder: str) -> DataFrame:
    """Train on a sample of Curated and return one row with the stored artifact and its errors on the sample."""
    result = training.train_model(Snapshot(spark, folder).curated_lake())
    model = result.model
    model_params = (
        model.features,
        model.means,
        model.scales,
        model.weights,
        model.biases,
    )
    metadata = (
        model.threshold,
        model.contamination,
        model.training_size,
        len(result.epochs),
    )
    return create_small_frame(
        spark,
        [(*model_params, *metadata, *astuple(result.errors))],
        _TRAINED_MODEL_SCHEMA,
    )


def train_on_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all of Curated with early stopping, store the best epoch's model and return the learning curve."""
    result = training.train_model(
        Snapshot(spark, folder).curated_lake(), sample_size=None
    )
    counts = (result.model.training_size, result.holdout_count)
    learning_curve = [
        (
            epoch.number,
            *counts,
            epoch.train_error,
            epoch.holdout_error,
            epoch.number == result.best_epoch,
        )
        for epoch in result.epochs
    ]
    return create_small_frame(spark, learning_curve, _LEARNING_CURVE_SCHEMA)


def autoencoder_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Train the current model for twenty more full-batch gradient steps, store it and return the loss per step."""
    model, losses = training.warm_start(
        Snapshot(spark, folder).curated_lake("model_artifacts")
    )
    steps = [
        (step_no, model.training_size, loss) for step_no, loss in enumerate(losses)
    ]
    return create_small_frame(
        spark, steps, "step_no INT, row_count BIGINT, loss DOUBLE"
    )


def retrain_and_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly model refresh (train, store, rescore) and return each document's old and new scores."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.curated_lake("model_artifacts", model=snapshot.model())
    old_df = read_curated_documents(lake).selectExpr(
        *KEY, "score AS old_score", "is_anomaly AS old_is_anomaly"
    )
    training.train_model(lake)
    scoring.score_curated(lake)
    new_df = read_curated_documents(lake).selectExpr(
        *KEY, *(f"{c} AS new_{c}" for c in ("score", "threshold", "is_anomaly"))
    )
    return old_df.join(new_df, list(KEY))

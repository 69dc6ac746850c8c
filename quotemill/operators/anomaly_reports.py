"""Reports on flattened documents, their features and their anomaly scores."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.folders import materialize
from quotemill.functions.columns import with_sql_columns, double, struct
from quotemill.model import Model
from quotemill.operators.hot import RSI_RETURNS, relative_volume
from quotemill.operators.indicators import (
    STANDARD_WINDOWS,
    select_complete_documents,
    compute_block_indicators,
    drop_lookback_rows,
    build_series_blocks,
    gain_ratio,
    rolling_aggregate,
    with_indicators,
)
from quotemill.operators.quantiles import exact_quantiles
from quotemill.operators.ranking import top_rows
from quotemill.operators.recent_points import HISTORY_LENGTH
from quotemill.operators.scoring import (
    IS_SCORABLE,
    RECONSTRUCTED_COLUMNS,
    STANDARDIZED_COLUMNS,
    score_documents,
    standardization_exprs,
    with_reconstruction,
    with_score,
)
from quotemill.schemas import FEATURES, KEY

# Round scores to six decimals so that floating-point summation error doesn't affect the ranking.
ANOMALY_ORDER = ("-round(score, 6)", "ticker", "source", "quote_date")

_SKETCH_ACCURACY = 10_000
_MODELS_PER_SCAN = 4


def curated_validation(documents: DataFrame) -> DataFrame:
    """Return one row with document and ticker counts, volatility and RSI stats, and the first document as a sample."""
    sample_struct = struct(
        "ticker AS witness_ticker",
        "quote_date AS witness_date",
        "source AS witness_source",
        "close AS witness_close",
        "volatility_20 AS witness_volatility",
        "rsi_14 AS witness_rsi",
    )
    series_stats = documents.groupBy("ticker", "source").agg(
        expr("count(*) AS documents"),
        expr("sum(volatility_20) AS volatility_sum"),
        expr("max(volatility_20) AS max_volatility"),
        expr("sum(rsi_14) AS rsi_sum"),
        expr("min(quote_date) AS quote_date"),
        *(
            expr(f"min_by({name}, quote_date) AS {name}")
            for name in ("close", "volatility_20", "rsi_14")
        ),
    )
    summary = series_stats.selectExpr(
        "coalesce(sum(documents), 0) AS documents",
        "count(DISTINCT ticker) AS tickers",
        "sum(volatility_sum) / sum(documents) AS mean_volatility",
        "max(max_volatility) AS max_volatility",
        "sum(rsi_sum) / sum(documents) AS mean_rsi",
        f"min({sample_struct}) AS witness",
    )
    return summary.selectExpr("* EXCEPT (witness)", "witness.*")


def worst_documents(scored_df: DataFrame, limit: int = 10) -> DataFrame:
    anomalies = scored_df.filter("is_anomaly").selectExpr(
        *KEY, "score", "daily_return", "volume_ratio"
    )
    return top_rows(anomalies, ANOMALY_ORDER, limit)


def most_flagged_tickers(scored_df: DataFrame, limit: int = 10) -> DataFrame:
    anomaly_counts = (
        scored_df.filter("is_anomaly")
        .groupBy("ticker")
        .agg(expr("count(*) AS anomalies"))
    )
    return top_rows(anomaly_counts, ("-anomalies", "ticker"), limit)


def scoring_summary(scored_df: DataFrame) -> DataFrame:
    """Return one row with document, scored and anomaly counts, and the mean, exact median and maximum score."""
    scores = materialize(scored_df.select("score", "is_anomaly"))
    (median,) = exact_quantiles(scores, "score", [Decimal("0.5")])
    return scores.selectExpr(
        "count(*) AS documents",
        "count(score) AS scored",
        "count_if(is_anomaly) AS anomalies",
        "try_divide(count_if(is_anomaly), count(score)) AS anomaly_share",
        "avg(score) AS mean_score",
        f"{double(median)} AS median_score",
        "max(score) AS max_score",
    )


def exact_thresholds(
    scored_df: DataFrame, contamination_rates: Sequence[Decimal]
) -> DataFrame:
    """For each contamination rate, return the exact (1 - rate) quantile threshold and the count of scores above it."""
    scores = materialize(scored_df.select("score"))
    thresholds = exact_quantiles(
        scores, "score", [1 - rate for rate in contamination_rates]
    )
    threshold_structs = (
        struct(
            f"CAST({rate} AS DECIMAL(4,3)) AS contamination",
            *_threshold_aggregates(threshold),
        )
        for rate, threshold in zip(contamination_rates, thresholds, strict=True)
    )
    return scores.selectExpr(f"inline(array({', '.join(threshold_structs)}))")


def approximate_threshold(scored_df: DataFrame, contamination: float) -> DataFrame:
    """Estimate the threshold from one sketch (rank error up to about 0.01%) and count the scores above it exactly."""
    scores = materialize(scored_df.select("score"))
    (threshold,) = scores.selectExpr(
        f"approx_percentile(score, {1 - contamination}, {_SKETCH_ACCURACY})"
    ).first()
    return scores.selectExpr(*_threshold_aggregates(threshold)).select(
        "scored", "threshold", "flagged"
    )


def _threshold_aggregates(threshold: float | None) -> tuple[str, ...]:
    threshold_literal = double(threshold)
    return (
        f"{threshold_literal} AS threshold",
        "count(score) AS scored",
        f"count_if(score > {threshold_literal}) AS flagged",
    )


def feature_quantiles(
    features: DataFrame, probabilities: Sequence[Decimal]
) -> DataFrame:
    """Compute approximate quantiles per source and feature using mergeable sketches."""
    probabilities_expr = (
        f"array({', '.join(f'CAST({p} AS DECIMAL(3,2))' for p in probabilities)})"
    )
    sketches = ", ".join(
        f"'{name}', approx_percentile({name}, {probabilities_expr}, {_SKETCH_ACCURACY // 2})"
        for name in FEATURES
    )
    profiles = features.groupBy("source").agg(
        expr("count(*) AS row_count"), expr(f"map({sketches}) AS profile")
    )
    per_feature_df = profiles.selectExpr(
        "source", "row_count", "explode(profile) AS (feature, estimates)"
    )
    quantiles = per_feature_df.selectExpr(
        "*",
        f"inline(arrays_zip({probabilities_expr}, estimates)) AS (probability, estimate)",
    )
    return quantiles.select("source", "feature", "probability", "row_count", "estimate")


def find_market_wide_anomalies(scored_df: DataFrame, min_tickers: int = 2) -> DataFrame:
    """Return the days on which at least `min_tickers` tickers have an anomaly."""
    ticker_days = (
        scored_df.filter("score IS NOT NULL")
        .groupBy(expr("CAST(quote_date AS DATE) AS quote_day"), "ticker")
        .agg(expr("max(score) AS score"), expr("bool_or(is_anomaly) AS flagged"))
    )
    daily_stats = ticker_days.groupBy("quote_day").agg(
        expr("count(*) AS tickers"),
        expr("count_if(flagged) AS flagged_tickers"),
        expr("count_if(flagged) / count(*) AS flagged_share"),
        expr(f"min({struct(*ANOMALY_ORDER[:2])}).ticker AS worst_ticker"),
        expr("max(score) AS worst_score"),
    )
    return daily_stats.filter(f"flagged_tickers >= {min_tickers}")


def find_suspected_stock_splits(quotes: DataFrame, model: Model) -> DataFrame:
    """Return scored documents that closed 50 to 60 percent below the previous staged quote."""
    price_drops = with_indicators(quotes).filter(
        "previous_close > 0 AND close BETWEEN 0.4 * previous_close AND 0.5 * previous_close"
    )
    scored_df = score_documents(
        select_complete_documents(
            price_drops, "previous_close", "close AS staged_close"
        ),
        model,
    )
    return scored_df.selectExpr(
        *KEY,
        "previous_close",
        "staged_close AS close",
        "daily_return",
        "gap",
        "volume_ratio",
        "score",
        "is_anomaly",
    )


def feature_contributions(features: DataFrame, model: Model) -> DataFrame:
    """Return the standardized value, reconstruction and share of reconstruction error per anomaly and feature."""
    anomalies = with_reconstruction(features, model).filter(
        f"score > {double(model.threshold)}"
    )
    stack_args = ", ".join(
        f"'{n}', {z}, {y}"
        for n, z, y in zip(
            FEATURES, STANDARDIZED_COLUMNS, RECONSTRUCTED_COLUMNS, strict=True
        )
    )
    unpivoted_df = anomalies.selectExpr(
        *KEY,
        "score",
        f"stack({len(FEATURES)}, {stack_args}) AS (feature, standardized, reconstructed)",
    )
    error_share_expr = (
        f"try_divide(pow(standardized - reconstructed, 2), score * {len(FEATURES)})"
    )
    return with_sql_columns(unpivoted_df, error_share=error_share_expr).drop("score")


def feature_drift(features: DataFrame, model: Model) -> DataFrame:
    """Return the z-score mean and standard deviation per source, month and feature, using the model's scaler."""
    moments = ", ".join(
        f"struct('{name}' AS feature, count(*) AS row_count, avg({name}) AS mean_z, stddev_pop({name}) AS std_z)"
        for name in FEATURES
    )
    standardized_df = with_sql_columns(
        features,
        quote_month="trunc(CAST(quote_date AS DATE), 'MONTH')",
        **standardization_exprs(model.scaler),
    )
    monthly_stats = standardized_df.groupBy("source", "quote_month").agg(
        expr(f"array({moments}) AS moments")
    )
    return monthly_stats.selectExpr("source", "quote_month", "inline(moments)")


def compare_models(features: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return each model's anomaly count and the flags gained and lost relative to the previous model.

    `models` must be ordered oldest first. They are scored in batches, one scan per batch, to keep query plans small.
    """
    if len(models) > _MODELS_PER_SCAN:
        features = materialize(features)
    batch_results = (
        _compare_model_batch(
            features,
            models[start - 1] if start else None,
            models[start : start + _MODELS_PER_SCAN],
        )
        for start in range(0, len(models), _MODELS_PER_SCAN)
    )
    return reduce(DataFrame.unionByName, batch_results)


def _compare_model_batch(
    features: DataFrame, baseline_model: Model | None, models: Sequence[Model]
) -> DataFrame:
    all_models = [baseline_model, *models]
    for index, model in enumerate(all_models):
        if model:
            model_columns = {f"score_{index}": "score", f"flag_{index}": "is_anomaly"}
            features = with_sql_columns(with_score(features, model), **model_columns)
    summary_structs = []
    for index, (previous_model, model) in enumerate(
        zip(all_models, models, strict=False), start=1
    ):
        old_flag = f"flag_{index - 1}"
        new_flag = f"flag_{index}"
        null_literal = "CAST(NULL AS BIGINT)"
        summary_struct = struct(
            f"{model.model_id}L AS model_id",
            f"{f'{previous_model.model_id}L' if previous_model else null_literal} AS previous_model_id",
            "count(*) AS scored",
            f"count_if({new_flag}) AS anomalies",
            f"avg(score_{index}) AS mean_score",
            f"{f'count_if({new_flag} AND NOT {old_flag})' if previous_model else null_literal} AS gained",
            f"{f'count_if({old_flag} AND NOT {new_flag})' if previous_model else null_literal} AS lost",
        )
        summary_structs.append(summary_struct)
    return features.selectExpr(f"inline(array({', '.join(summary_structs)}))")


def serving_skew(quotes: DataFrame, model: Model) -> DataFrame:
    """Compare each document's batch score with its score under the hot path's RSI and relative volume definitions."""
    indicators = with_sql_columns(
        compute_block_indicators(
            build_series_blocks(quotes, STANDARD_WINDOWS.warm_up).shuffled()
        ),
        gains=rolling_aggregate("sum(greatest(daily_return, 0))", RSI_RETURNS),
        losses=rolling_aggregate("sum(greatest(-daily_return, 0))", RSI_RETURNS),
        earlier_volume=rolling_aggregate("sum(double(volume))", HISTORY_LENGTH, skip=1),
    )
    documents = select_complete_documents(
        drop_lookback_rows(indicators), "gains", "losses", "earlier_volume"
    ).filter(IS_SCORABLE)
    hot_features = with_sql_columns(
        score_documents(documents, model),
        batch="struct(rsi_norm, volume_ratio, score, is_anomaly)",
        rsi_norm=gain_ratio("gains", "losses"),
        volume_ratio=relative_volume("volume", "earlier_volume"),
    )
    return with_score(hot_features, model).selectExpr(
        *KEY,
        "batch.rsi_norm AS batch_rsi_norm",
        "rsi_norm AS hot_rsi_norm",
        "batch.volume_ratio AS batch_volume_ratio",
        "volume_ratio AS hot_volume_ratio",
        "batch.score AS batch_score",
        "score AS hot_score",
        "batch.is_anomaly != is_anomaly AS flag_differs",
    )

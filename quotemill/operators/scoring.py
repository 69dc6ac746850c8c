"""Model features and anomaly scores.

The network is evaluated as column arithmetic with its weights as literals, so scoring runs in generated JVM code with
no join, shuffle or Python worker. Batch jobs, the hot path and streams all score through this module.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from quotemill.functions.columns import (
    all_not_null,
    with_sql_columns,
    with_column_no_pushdown,
    double,
    break_codegen_stage,
    struct,
)
from quotemill.functions.times import timestamp_literal, utc_now
from quotemill.model import Model, Scaler
from quotemill.schemas import FEATURES, KEY

IS_SCORABLE = "(ma_5 != 0 AND ma_20 != 0)"

STANDARDIZED_COLUMNS = tuple(f"_z{index}" for index in range(len(FEATURES)))
RECONSTRUCTED_COLUMNS = tuple(f"_y{index}" for index in range(len(FEATURES)))


def with_features(documents: DataFrame) -> DataFrame:
    """Add the three model features that are not indicators. Ratios make the model independent of the price level."""
    return with_sql_columns(
        documents,
        rsi_norm="rsi_14 / 100",
        ma_ratio=f"IF({IS_SCORABLE}, try_divide(ma_5, ma_20), NULL)",
        price_to_ma20=f"IF({IS_SCORABLE}, try_divide(close, ma_20), NULL)",
    )


def extract_features(documents: DataFrame) -> DataFrame:
    """Return the key and eight features of each scorable document."""
    return with_features(documents.filter(IS_SCORABLE)).selectExpr(*KEY, *FEATURES)


def compute_scaler_statistics(features: DataFrame) -> DataFrame:
    """Compute each feature's row count, mean and scale (population standard deviation, or 1 for a constant feature)."""
    entries = (
        struct(
            f"{index} AS feature_no",
            f"'{name}' AS feature",
            "count(*) AS row_count",
            f"IF(min({name}) = max({name}), min({name}), avg({name})) AS feature_mean",
            f"IF(min({name}) = max({name}), 1D, stddev_pop({name})) AS feature_scale",
        )
        for index, name in enumerate(FEATURES, start=1)
    )
    return features.selectExpr(f"inline(array({', '.join(entries)}))")


def fit_scaler(features: DataFrame) -> tuple[Scaler, int]:
    """Fit a scaler and return it with the row count. Empty input produces an identity scaler."""
    stats = compute_scaler_statistics(features).collect()
    scaler = Scaler(
        [row.feature_mean or 0.0 for row in stats],
        [row.feature_scale or 1.0 for row in stats],
    )
    return scaler, stats[0].row_count


def standardization_exprs(scaler: Scaler) -> dict[str, str]:
    """Map each feature to the SQL expression that standardizes it."""
    parameters = zip(FEATURES, scaler.means, scaler.scales, strict=True)
    return {
        name: f"({name} - {double(mean)}) / {double(scale)}"
        for name, mean, scale in parameters
    }


def with_reconstruction(features: DataFrame, model: Model) -> DataFrame:
    """Add the network's inputs (`STANDARDIZED_COLUMNS`), outputs (`RECONSTRUCTED_COLUMNS`) and their MSE (`score`)."""
    # Non-nullable inputs keep null checks out of the generated code; the score is set to null at the end instead.
    inputs = (
        f"coalesce({expr}, 0D)" for expr in standardization_exprs(model.scaler).values()
    )
    df = break_codegen_stage(
        with_sql_columns(
            features.drop("score"),
            **dict(zip(STANDARDIZED_COLUMNS, inputs, strict=True)),
        )
    )
    *hidden_layers, output_layer = zip(model.weights, model.biases, strict=True)
    input_columns, hidden_columns = STANDARDIZED_COLUMNS, []
    for index, layer in enumerate(hidden_layers):
        activations = {
            f"_h{index}_{unit}": f"greatest({expr}, 0D)"
            for unit, expr in enumerate(_linear_layer_exprs(input_columns, *layer))
        }
        df, input_columns = with_sql_columns(df, **activations), tuple(activations)
        hidden_columns += input_columns
    df = with_sql_columns(
        df,
        **dict(
            zip(
                RECONSTRUCTED_COLUMNS,
                _linear_layer_exprs(input_columns, *output_layer),
                strict=True,
            )
        ),
    )
    squared_error = " + ".join(
        f"({z} - {y}) * ({z} - {y})"
        for z, y in zip(STANDARDIZED_COLUMNS, RECONSTRUCTED_COLUMNS, strict=True)
    )
    score = f"IF({all_not_null(FEATURES)}, ({squared_error}) / {len(FEATURES)}, NULL)"
    return with_column_no_pushdown(df.drop(*hidden_columns), "score", score)


def _linear_layer_exprs(
    inputs: tuple[str, ...], weights: list[list[float]], biases: list[float]
) -> list[str]:
    """Build SQL expressions for a layer's pre-activation outputs."""
    terms = [
        [f"{name} * {double(weight)}" for weight in row]
        for name, row in zip(inputs, weights, strict=True)
    ]
    return [
        " + ".join(unit_terms)
        for unit_terms in zip(map(double, biases), *terms, strict=True)
    ]


def with_score(
    features: DataFrame, model: Model, scored_at: datetime | None = None
) -> DataFrame:
    """Add or replace the anomaly columns. All are null if any feature is null. NaN scores are never flagged."""
    metadata_exprs = {
        "threshold": double(model.threshold),
        "scored_at": timestamp_literal(scored_at or utc_now()),
        "model_id": f"{model.model_id}L",
    }
    return with_sql_columns(
        with_reconstruction(features, model).drop(
            *STANDARDIZED_COLUMNS, *RECONSTRUCTED_COLUMNS
        ),
        is_anomaly=f"score > {double(model.threshold)} AND score != double('nan')",
        **{
            name: f"IF(score IS NULL, NULL, {expr})"
            for name, expr in metadata_exprs.items()
        },
    )


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """Add the feature and anomaly columns to flat documents."""
    return with_score(with_features(documents), model)

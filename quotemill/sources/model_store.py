"""Model storage, one row per model. Training adds a row and scoring reads one; they share no other state."""

import json
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, from_json, lit

from quotemill.errors import ModelError
from quotemill.functions.columns import with_sql_columns
from quotemill.functions.times import timestamp_literal, utc_now
from quotemill.model import Model
from quotemill.schemas import MODELS
from quotemill.sources.keyed_table import DELETED_COLUMN, KeyedTable

_NO_MODEL_MESSAGE = "No model is stored. Train one first."


class ModelStore:
    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, MODELS, ["model_id"])
        self._last_read: tuple[int, Model] | None = None

    def is_empty(self) -> bool:
        return self.table.is_empty()

    def current(self) -> Model:
        manifest = self.table.manifest()
        if self._last_read is None or self._last_read[0] != manifest.version:
            self._last_read = manifest.version, current_model(self.table.read(manifest))
        return self._last_read[1]

    def current_if_any(self) -> Model | None:
        return None if self.is_empty() else self.current()

    def add(self, model: Model) -> Model:
        """Store a model as current and return the stored copy. The previous model stays active until the commit."""
        artifact = from_json(
            lit(json.dumps(asdict(replace(model, trained_at=None)))), MODELS
        )

        def build_model_row(existing_df: DataFrame) -> DataFrame:
            metadata_df = existing_df.selectExpr(
                "coalesce(max(model_id), 0) + 1 AS next_id",
                f"greatest(max(trained_at), {timestamp_literal(utc_now())}) AS next_time",
            )
            model_df = metadata_df.withColumn("artifact", artifact).select(
                "next_id", "next_time", "artifact.*"
            )
            return with_sql_columns(
                model_df, model_id="next_id", trained_at="next_time"
            )

        return current_model(self.table.update(build_model_row).drop(DELETED_COLUMN))


def current_model(models_df: DataFrame) -> Model:
    """Return the most recently trained model."""
    latest = models_df.orderBy(desc("trained_at"), desc("model_id")).first()
    if latest is None:
        raise ModelError(_NO_MODEL_MESSAGE)
    return Model(**latest.asDict())


def model_history(models_df: DataFrame) -> list[Model]:
    """Return all models, oldest first. Collecting is safe: each training run stores only about 170 numbers."""
    models = [Model(**row.asDict()) for row in models_df.collect()]
    if not models:
        raise ModelError(_NO_MODEL_MESSAGE)
    return sorted(models, key=lambda model: (model.trained_at, model.model_id))

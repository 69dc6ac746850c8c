"""Convert curated documents between the nested storage schema and the flat schema used for processing."""

from pyspark.sql import DataFrame

from quotemill.functions.columns import struct
from quotemill.schemas import INDICATORS, KEY, OHLCV

METADATA_FIELDS = ("origin", "computed_at", "request_id", "object_key")
ANOMALY_FIELDS = ("score", "is_anomaly", "threshold", "scored_at", "model_id")


def nest_documents(flat_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Nest flat columns into the storage schema's structs. The anomaly struct is null when there is no score."""
    available_columns = set(flat_df.columns)

    def build_struct(field_names: tuple[str, ...]) -> str:
        return struct(
            *(
                name if name in available_columns else f"NULL AS {name}"
                for name in field_names
            )
        )

    return flat_df.selectExpr(
        *KEY,
        f"{struct(*OHLCV)} AS ohlcv",
        f"{struct(*INDICATORS)} AS features",
        f"{build_struct(METADATA_FIELDS)} AS metadata",
        (
            f"IF(score IS NULL, NULL, {build_struct(ANOMALY_FIELDS)}) AS anomaly"
            if "score" in available_columns
            else "NULL AS anomaly"
        ),
        *extra_columns,
    )


def flatten(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand struct fields into top-level columns. Fields unused downstream are pruned from the Parquet scan."""
    return documents.selectExpr(
        *KEY, "ohlcv.*", "features.*", "metadata.*", "anomaly.*", *extra_columns
    )

"""Structured Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession

# By default Spark ignores files over a week older than the newest it has seen, such as restored files.
_MAX_FILE_AGE = "1000000d"


def stream_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet", **options
) -> DataFrame:
    """Stream each file in the directory once, regardless of its age on arrival."""
    return spark.readStream.load(
        path, file_format, schema, maxFileAge=_MAX_FILE_AGE, **options
    )

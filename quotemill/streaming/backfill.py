"""Backfill a streaming job by replaying historical data one period at a time, resuming the query for each."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.folders import create_session_dir
from quotemill.functions.times import timestamp_literal
from quotemill.lake import Lake
from quotemill.sources.file_streams import stream_files

StartStream = Callable[[Lake, DataFrame], StreamingQuery]

DEFAULT_PERIODS = 2


def backfill_rows(
    lake: Lake,
    df: DataFrame,
    time_column: str,
    start_stream: StartStream,
    num_periods: int = DEFAULT_PERIODS,
) -> None:
    """Replay a table through a stream as Parquet files, in `time_column` order."""
    input_dir = create_session_dir(lake.spark)
    stream = stream_files(lake.spark, input_dir, df.schema.toDDL())
    for period_df in _split_into_periods(df, time_column, num_periods):
        period_df.write.mode("append").parquet(input_dir)
        _run_stream_to_completion(lake, stream, start_stream)


def backfill_objects(
    lake: Lake,
    objects: DataFrame,
    prefix: str,
    start_stream: StartStream,
    num_periods: int = DEFAULT_PERIODS,
) -> None:
    """Restore historical objects to the Raw zone, oldest first, and stream them from the directory `prefix`.

    Restoring a file resets its modification time, so the stream uses each object's original `modified_at` instead.
    """
    stream = (
        lake.raw.stream(prefix)
        .drop("modified_at")
        .join(objects.select("object_key", "modified_at"), "object_key")
    )
    for period_df in _split_into_periods(objects, "modified_at", num_periods):
        lake.raw.put(period_df)
        _run_stream_to_completion(lake, stream, start_stream)


def _run_stream_to_completion(
    lake: Lake, stream: DataFrame, start_stream: StartStream
) -> None:
    start_stream(lake, stream).awaitTermination()


def _split_into_periods(
    df: DataFrame, time_column: str, num_periods: int
) -> list[DataFrame]:
    """Split the rows into at most `num_periods` consecutive time ranges with roughly equal row counts."""
    percentiles = ", ".join(
        f"{index}D / {num_periods}" for index in range(1, num_periods)
    )
    boundaries = (
        df.selectExpr(
            f"approx_percentile({time_column}, array({percentiles}), 100)"
        ).first()[0]
        if percentiles
        else None
    )
    predicates = [
        "true",
        *(
            f"{time_column} > {timestamp_literal(boundary)}"
            for boundary in sorted(set(boundaries or ()))
        ),
        "false",
    ]
    return [
        df.filter(f"{after_start} AND NOT {after_end}")
        for after_start, after_end in pairwise(predicates)
    ]

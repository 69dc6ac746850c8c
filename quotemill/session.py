"""Spark session setup, library configuration and parallelism helpers."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_ROWS = "spark.quotemill.blockRows"
BROADCAST_ROWS = "spark.quotemill.broadcastRows"
BUCKET_BYTES = "spark.quotemill.bucketBytes"
STATE_PARTITIONS = "spark.quotemill.statePartitions"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A job or micro-batch generates more classes than the default cache holds, and would recompile them on every run.
    "spark.sql.codegen.cache.maxEntries": 2000,
    # Let each task write a zone's few source partitions concurrently to avoid sorting by source first.
    "spark.sql.maxConcurrentOutputFileWriters": 5,
}

_DEFAULTS = {BLOCK_ROWS: 32_768, BROADCAST_ROWS: 200_000, BUCKET_BYTES: 128 << 20}


def open_session(app_name: str = "quotemill") -> SparkSession:
    """Get or create a session for the CLI. Master, memory and the shared directory come from the cluster config."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS row) WHERE false"
    )


def create_small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` to parallelize parsing. Only inputs with fewer partitions than cores are shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 0 < df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark steps concurrently and return their results. A failure is raised after all finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]

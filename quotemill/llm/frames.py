"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from quotemill.folders import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Above this limit, each task processes several groups sequentially, which takes longer but uses no extra memory.
_MAX_TASKS = 100_000


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing a scratch table to the shared directory, and clean up upstream shuffle files.

    Checkpointing an aggregate before joining it back to its input also enables skew join handling: Spark splits a
    hot join key across tasks only if both sides come directly from a shuffle.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Catalyst would inline it in lambdas and rerun it per element."""
    return transform(array(value), lambda x: body(x))[0]


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes. Nulls are treated as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def partition_count(total_size: float, partition_size: int) -> int:
    return max(1, ceil(total_size / partition_size))


def hash_partition_id(num_partitions: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a deterministic id in [0, num_partitions), so retried tasks partition rows identically."""
    return pmod(xxhash64(*keys), lit(num_partitions)).cast("int")


def task_count(df: DataFrame, target_tasks: int) -> int:
    """Return a bounded task count based on the workload. Spark would size tasks by shuffle bytes alone."""
    return max(
        min(target_tasks, _MAX_TASKS), df.sparkSession.sparkContext.defaultParallelism
    )


def group_by_partition(
    df: DataFrame, num_tasks: int, partition_col: str
) -> GroupedData:
    """Group rows by partition id. Ids are assigned to tasks round-robin, since hashing would spread them unevenly."""
    return df.repartitionById(task_count(df, num_tasks), partition_col).groupBy(
        partition_col
    )


def document_key() -> Column:
    """Build the composite key that distinguishes documents with duplicate or null ids (`document_key` in results)."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def wrap_with_document_key(documents: DataFrame) -> DataFrame:
    """Return (document_key, row), nesting the original columns in the `row` struct to avoid name collisions."""
    return documents.select(
        document_key().alias("document_key"), struct("*").alias("row")
    )


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join the documents with `excluded_df` on `document_key`, preserving all original columns."""
    return (
        wrap_with_document_key(documents)
        .join(excluded_df.select("document_key"), "document_key", "left_anti")
        .select("row.*")
    )

"""Helpers that collect row counts and small samples to the driver for job logs."""

from collections import Counter
from functools import reduce
from logging import Logger

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from quotemill.lake import Lake

_MAX_LOGGED_EXAMPLES = 10


def format_row(row: Row) -> str:
    return ", ".join(f"{name}={value}" for name, value in row.asDict().items())


def count_by_labels(df: DataFrame, *label_exprs: str) -> Counter:
    """Count rows grouped by low-cardinality SQL expressions, keyed by the tuple of their values."""
    counts = df.groupBy(*map(expr, label_exprs)).count()
    return Counter({tuple(values): count for *values, count in counts.collect()})


def count_rows_by_source(**tables: DataFrame) -> Counter:
    """Count the rows of several tables by (source, table name) in a single job."""
    labeled = (
        table.selectExpr("source", f"'{name}' AS label")
        for name, table in tables.items()
    )
    return count_by_labels(reduce(DataFrame.union, labeled), "source", "label")


def warn_if_any_rows(
    log: Logger, message: str, df: DataFrame, name_column: str, reason_column: str
) -> None:
    """If `df` is not empty, log a warning with its row count and the name and reason of a few example rows."""
    if count := df.count():
        examples = (
            f"{row[0]} ({row[1]})"
            for row in df.select(name_column, reason_column)
            .orderBy(name_column)
            .take(_MAX_LOGGED_EXAMPLES)
        )
        log.warning("%s: %d, such as %s", message, count, ", ".join(examples))


def record_skipped(lake: Lake, log: Logger, message: str, objects: DataFrame) -> None:
    """Upsert all (object_key, status) rows into the lake's skipped objects table and log a few examples."""
    if not objects.isEmpty():
        warn_if_any_rows(
            log,
            message,
            lake.skipped_objects.upsert(objects.hint("rebalance")),
            "object_key",
            "status",
        )


def record_unread_objects(lake: Lake, log: Logger, objects: DataFrame) -> None:
    record_skipped(lake, log, "Skipped objects", filter_unread_objects(objects))


def filter_unread_objects(objects: DataFrame) -> DataFrame:
    """Return objects whose `status` shows they produced no rows, excluding posted batch archives, which never produce any."""
    return objects.filter("status NOT IN ('read', 'archive')")

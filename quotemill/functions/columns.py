"""Helpers for adding computed columns to a DataFrame."""

from collections.abc import Iterable
from math import isfinite

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_sql_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_column_no_pushdown(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add an expensive column and block predicate pushdown for downstream filters on it.

    Catalyst pushes a filter below a projection by inlining every expression it depends on, once per reference.
    It doesn't push filters through a generator, so the value is wrapped in a one-element array and exploded.
    """
    return df.selectExpr("*", f"explode(array({sql})) AS {name}")


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows.

    Spark fuses consecutive operators into one Java method, and the JVM never JIT-compiles methods over 8000 bytes.
    A generator with a lambda can't be fused, and this one emits each row exactly once.
    """
    return df.selectExpr(
        "*", "explode(filter(array(true), keep -> keep)) AS _stage"
    ).drop("_stage")


def all_not_null(columns: Iterable[str]) -> str:
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def struct(*fields: str) -> str:
    return f"struct({', '.join(fields)})"


def string(value: str) -> str:
    """Build a SQL string literal, escaping every non-alphanumeric character to prevent SQL injection."""
    return (
        "'"
        + "".join(char if char.isalnum() else f"\\U{ord(char):08X}" for char in value)
        + "'"
    )


def is_one_of(column: str, values: Iterable[str]) -> str:
    literals = ", ".join(map(string, values))
    return f"{column} IN ({literals})" if literals else "false"


def double(value: float | None) -> str:
    """Build a SQL literal that Spark parses back to exactly this double."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return f"({float(value)!r}D)" if isfinite(value) else f"CAST('{value}' AS DOUBLE)"

"""Ranking within groups, any of which may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quotemill.functions.columns import with_sql_columns, struct
from quotemill.operators.blocks import LAST_BLOCK, split_into_blocks


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group by the SQL clause `order_by`, with their 1-based rank in `place`.

    For limits up to 1000, Spark also applies the limit before the shuffle, so a hot key shuffles few rows per task.
    """
    ranked = with_sql_columns(
        df,
        place=f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})",
    )
    return ranked.filter(f"place <= {limit}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    return top_per_key(df, keys, order_by, 1).drop("place")


def top_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` rows overall by the ascending `order_by` expressions, with their 1-based rank in `place`."""
    top_n = df.orderBy(*map(expr, order_by)).limit(limit)
    entry = struct(f"{struct(*order_by)} AS position", f"{struct(*df.columns)} AS row")
    ranked = top_n.selectExpr(
        f"posexplode(sort_array(collect_list({entry}))) AS (place, entry)"
    )
    return ranked.selectExpr("place + 1 AS place", "entry.row.*")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    up_to: str | None = None,
) -> DataFrame:
    """Add `row_no`, the 1-based row number within groups of any size, by the ascending `order_by` expressions.

    Large groups are split into blocks, each numbered from its own offset. `up_to`, an expression that is constant within
    a group, is the highest row number to keep; blocks beyond it are pruned before the shuffle. `df` is scanned
    several times, so it should come from a stored table.
    """
    blocks = split_into_blocks(df, keys, struct(*order_by))
    with_offsets = with_sql_columns(blocks.rows, _offset="0L")
    if blocks.any_cut:
        block_sizes = (
            blocks.rows.filter(f"{LAST_BLOCK} > 0").groupBy(*blocks.partition).count()
        )
        offsets = block_sizes.selectExpr(
            *blocks.partition, f"{blocks.over_earlier_blocks('sum(count)')} AS _offset"
        )
        with_offsets = blocks.rows.join(
            broadcast(offsets), list(blocks.partition), "left"
        )
        with_offsets = with_sql_columns(
            with_offsets, _offset="coalesce(_offset, 0L)"
        ).filter(f"_offset < {up_to}" if up_to else "true")
    window = f"OVER (PARTITION BY {', '.join(blocks.partition)} ORDER BY {', '.join(order_by)})"
    numbered = blocks.shuffled(with_offsets).selectExpr(
        *df.columns, f"_offset + row_number() {window} AS row_no"
    )
    return numbered.filter(f"row_no <= {up_to}") if up_to else numbered


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    value_expr: str,
) -> DataFrame:
    """Add `output_column`, the running maximum of `value_expr` per group, by the ascending `order_by` expressions.

    Over a union of two inputs, this acts as an as-of join. Large groups are split into blocks, each seeded with the
    maximum of the preceding blocks. `df` is scanned several times, so it should come from stored tables.
    """
    blocks = split_into_blocks(df, keys, struct(*order_by))
    window = f"OVER (PARTITION BY {', '.join(blocks.partition)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    result = with_sql_columns(
        blocks.shuffled(), **{output_column: f"max({value_expr}) {window}"}
    )
    if blocks.any_cut:
        block_maxima = (
            blocks.rows.filter(f"{LAST_BLOCK} > 0")
            .groupBy(*blocks.partition)
            .agg(expr(f"max({value_expr}) AS _peak"))
        )
        preceding_maxima = block_maxima.selectExpr(
            *blocks.partition, f"{blocks.over_earlier_blocks('max(_peak)')} AS _carried"
        )
        result = result.join(
            broadcast(preceding_maxima), list(blocks.partition), "left"
        )
        result = with_sql_columns(
            result, **{output_column: f"greatest({output_column}, _carried)"}
        )
    return result.select(*df.columns, output_column)

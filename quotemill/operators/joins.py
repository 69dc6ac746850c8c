"""Joins between a large table and one that is usually, but not always, small enough to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from quotemill.folders import materialize
from quotemill.functions.columns import with_sql_columns, is_one_of
from quotemill.functions.times import timestamp_literal
from quotemill.operators.ranking import top_per_key
from quotemill.session import BLOCK_ROWS, BROADCAST_ROWS, get_setting

# Salt only the most frequent keys to bound the broadcast size; any other key accounts for under 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 10_000

_MAX_IN_LIST_VALUES = 500
_SMALL_BATCH_ROWS = 2_000


@dataclass(frozen=True)
class BatchScope:
    """The tickers and date range predicate covering a small batch of quotes. Unrestricted for larger batches."""

    tickers: frozenset[str] | None = None
    dates: str = "true"

    @property
    def is_small(self) -> bool:
        return self.tickers is not None

    def fit(self, df: DataFrame) -> DataFrame:
        """Coalesce a batch-sized DataFrame to one partition if the batch is small, avoiding downstream shuffles."""
        return df.coalesce(1) if self.is_small else df


def get_batch_scope(quotes: DataFrame) -> BatchScope:
    """Return the scope of a materialized batch, reading only enough rows to tell whether it is small."""
    limit = min(_SMALL_BATCH_ROWS, get_setting(quotes.sparkSession, BLOCK_ROWS))
    head_rows = quotes.select("ticker", "quote_date").coalesce(1).take(limit + 1)
    if len(head_rows) > limit:
        return BatchScope()
    dates = sorted(row.quote_date for row in head_rows)
    date_filter = (
        f"quote_date BETWEEN {timestamp_literal(dates[0])} AND {timestamp_literal(dates[-1])}"
        if dates
        else "false"
    )
    return BatchScope(frozenset(row.ticker for row in head_rows), date_filter)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Inner join with a materialized lookup table that has one row per key, spreading skewed keys across tasks.

    A small lookup table is broadcast, so `df` is not shuffled. Otherwise, skewed keys are salted with a hash of the
    `spread_by` columns, and only their lookup rows are replicated. `num_partitions` sets the shuffle partition count,
    for data that compresses so well that Spark's byte-based sizing would give each task too many rows.
    """

    def maybe_repartition(side_df: DataFrame, *salt_columns: str) -> DataFrame:
        return (
            side_df.repartition(num_partitions, *join_keys, *salt_columns)
            if num_partitions
            else side_df
        )

    can_broadcast, pruning_filter = plan_join_side(lookup_df, join_keys)
    df = df.filter(pruning_filter)
    if can_broadcast:
        return df.join(broadcast(lookup_df), list(join_keys))

    block_rows = get_setting(df.sparkSession, BLOCK_ROWS)
    salt_count_expr = (
        f"CAST(least(ceil(count / {block_rows}), {_MAX_SALTS}) AS INT) AS _salts"
    )
    key_counts = maybe_repartition(df).groupBy(*join_keys).count()
    skewed_keys = (
        key_counts.filter(f"count > {block_rows}")
        .orderBy(desc("count"))
        .limit(_MAX_SALTED_KEYS)
    )
    salt_counts = broadcast(
        materialize(skewed_keys.selectExpr(*join_keys, salt_count_expr))
    )
    salt_expr = (
        f"CAST(pmod(xxhash64({', '.join(spread_by)}), coalesce(_salts, 1)) AS INT)"
    )
    salted_df = with_sql_columns(
        df.join(salt_counts, list(join_keys), "left"), _salt=salt_expr
    )
    replicated_df = with_sql_columns(
        lookup_df.join(salt_counts, list(join_keys), "left"),
        _salt="explode(sequence(0, coalesce(_salts, 1) - 1))",
    )
    salted_df, replicated_df = (
        maybe_repartition(side_df.drop("_salts"), "_salt")
        for side_df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"]).drop("_salt")


def semi_join(
    df: DataFrame,
    keys_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Return the rows of `df` whose join key appears in `keys_df`, using `join_lookup`."""
    return join_lookup(
        df, materialize(keys_df.select(*join_keys).distinct()), join_keys, spread_by
    )


def prune_for_join(
    batch_df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Prune `existing_df` for a join with the materialized `batch_df`. `join_keys` must be unique in `existing_df`.

    For a small batch, only matching rows are kept and broadcast, so `existing_df` is scanned but not shuffled.
    """
    can_broadcast, pruned_df = prune_to_batch(batch_df, existing_df, join_keys)
    return broadcast(pruned_df) if can_broadcast else pruned_df


def prune_to_batch(
    batch_df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> tuple[bool, DataFrame]:
    """Return whether `batch_df` can be broadcast, and the rows `prune_for_join` keeps, for use outside a join."""
    can_broadcast, pruning_filter = plan_join_side(batch_df, join_keys)
    pruned_df = existing_df.filter(pruning_filter)
    return can_broadcast, (
        pruned_df.join(
            broadcast(batch_df.select(*join_keys)), list(join_keys), "left_semi"
        )
        if can_broadcast
        else pruned_df
    )


def anti_join(
    batch_df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch_df` whose join key is not in `existing_df`."""
    return batch_df.join(
        prune_for_join(batch_df, existing_df, join_keys), list(join_keys), "left_anti"
    )


def select_incremental_rows(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], lead_in: int
) -> DataFrame:
    """For each group in `changes`, return rows from its earliest changed quote_date on, plus `lead_in` lookback rows.

    This is all the input a rolling window needs to recompute the changed dates.
    """
    start_dates = materialize(
        changes.groupBy(*keys).agg(F.min("quote_date").alias("_since"))
    )
    affected_df = join_lookup(df, start_dates, keys, spread_by=["quote_date"])
    lookback_df = top_per_key(
        affected_df.filter("quote_date < _since"),
        keys,
        "quote_date DESC, source DESC",
        lead_in,
    )
    return (
        affected_df.filter("quote_date >= _since")
        .unionByName(lookback_df.drop("place"))
        .drop("_since")
    )


def plan_join_side(df: DataFrame, join_keys: Sequence[str]) -> tuple[bool, str]:
    """Return whether a narrow, materialized table can be broadcast, and a pruning filter for the other join side.

    The filter never drops a matching row. If the first join key, or failing that the `source` key, has few distinct
    string values, the filter lists them so the other side's scan can skip row groups that contain none.
    """
    broadcast_limit = get_setting(df.sparkSession, BROADCAST_ROWS)
    for column in (key for key in join_keys if key in (join_keys[0], "source")):
        value_counts = df.groupBy(column).count().take(_MAX_IN_LIST_VALUES + 1)
        if len(value_counts) <= _MAX_IN_LIST_VALUES and all(
            isinstance(value, str) for value, _ in value_counts
        ):
            return sum(
                count for _, count in value_counts
            ) <= broadcast_limit, is_one_of(
                column, (value for value, _ in value_counts)
            )
    return df.count() <= broadcast_limit, "true"

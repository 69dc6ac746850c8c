"""Split large ordered groups into blocks so window functions don't process a whole skewed group in one task.

Block boundaries come from a hash sample of each group, so blocks are roughly equal in size regardless of how rows are
distributed over time. Sampling only determines the boundaries; every row is assigned to a block.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quotemill.functions.columns import with_sql_columns
from quotemill.session import BLOCK_ROWS, get_setting

BLOCK = "_block"
LAST_BLOCK = "_last_block"
OWN = "_own"

# Block size scales with the input to cap the number of boundaries at roughly this value. Any table with one row per
# boundary, or per block of a split group, is therefore safe to broadcast.
MAX_BOUNDARIES = 250_000

# Minimum number of sampled rows per block, as an absolute count and as a multiple of the lookback length.
_SAMPLES_PER_BLOCK = 64
_BLOCK_TO_LOOKBACK_RATIO = 8

# Rows-per-task thresholds: when to use another core, when to add another task per core, and when a task is at capacity.
_FEW_ROWS = 5_000
_MANY_ROWS = 100_000
_FULL_ROWS = 2_000_000
_TASKS_PER_CORE = 4

# A full bucket of documents is too large for one task to sort in memory.
_TASKS_PER_BUCKET = 4


@dataclass(frozen=True)
class Blocks:
    """Rows annotated with their `_block` index (zero-based within each group) and their group's `_last_block`.

    `_own` is false for lookback rows, which are copied into a block to provide window history for its first rows.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    any_cut: bool
    tasks: int

    @property
    def partition(self) -> tuple[str, ...]:
        return (*self.keys, BLOCK)

    def shuffled(self, df: DataFrame | None = None) -> DataFrame:
        """Repartition the rows, or a derived `df`, by block. Spark would otherwise reuse a partitioning by group."""
        df = self.rows if df is None else df
        return df.repartition(
            self.tasks, *(self.partition if self.any_cut else self.keys)
        )

    def in_buckets(self, group_hash: str, num_buckets: int) -> DataFrame:
        """Like `shuffled`, but groups starting in the same partition share `group_hash` modulo `num_buckets`.

        A large group's remaining blocks go to subsequent partitions round-robin. Block indices are offset by the
        group's first partition ID.
        """
        num_partitions = num_buckets * max(
            _TASKS_PER_BUCKET, -(-self.tasks // num_buckets)
        )
        offset_exprs = {
            name: f"{name} + int(coalesce({group_hash} % {num_partitions}, 0))"
            for name in (BLOCK, LAST_BLOCK)
        }
        return with_sql_columns(self.rows, **offset_exprs).repartitionById(
            num_partitions, BLOCK
        )

    def over_earlier_blocks(self, agg_expr: str) -> str:
        """Build a running aggregate over a group's preceding blocks, for a table with one row per block."""
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{agg_expr} OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {BLOCK} {frame})"


def split_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_expr: str,
    lead_in: int = 0,
    counted: str = "true",
) -> Blocks:
    """Split each group of `keys` into contiguous ranges of `order_expr`.

    Each block also gets copies of at least `lead_in` preceding rows as lookback. Ties stay in the same block, and nulls
    sort first. Group sizes are computed eagerly; if none exceeds the block size, each group becomes a single block.
    Rows failing the `counted` predicate are assigned by sort order but don't count toward block size or lookback.
    """
    keys = tuple(keys)
    group_counts = df.filter(counted).groupBy(*keys).count()
    total_rows, max_group_rows = group_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    block_rows = max(
        get_setting(df.sparkSession, BLOCK_ROWS),
        total_rows // MAX_BOUNDARIES + 1,
        lead_in,
    )
    tasks = _task_count(total_rows, df.sparkSession.sparkContext.defaultParallelism)
    if max_group_rows <= block_rows:
        return groups_as_blocks(df, keys, tasks)

    stride = max(
        1, block_rows // max(_SAMPLES_PER_BLOCK, _BLOCK_TO_LOOKBACK_RATIO * lead_in)
    )
    samples_per_block = -(-block_rows // stride)
    max_group_boundaries = 2 * max_group_rows // block_rows
    keyed_df = with_sql_columns(df, _order=order_expr)
    boundaries = _compute_block_boundaries(
        keyed_df.filter(counted),
        keys,
        stride,
        samples_per_block,
        lead_in,
        max_group_boundaries,
    )
    assigned_df = _assign_block(
        keyed_df.join(broadcast(boundaries), list(keys), "left"), max_group_boundaries
    )
    lookback_condition = f"get(_lead_ins, {BLOCK}) <= _order" if lead_in else "false"
    replicated_df = assigned_df.selectExpr(
        *df.columns,
        f"{BLOCK} AS _home",
        f"coalesce(array_size(_cuts), 0) AS {LAST_BLOCK}",
        f"explode(IF({lookback_condition}, array({BLOCK}, {BLOCK} + 1), array({BLOCK}))) AS {BLOCK}",
    )
    return Blocks(
        with_sql_columns(replicated_df, **{OWN: f"{BLOCK} = _home"}).drop("_home"),
        keys,
        any_cut=True,
        tasks=tasks,
    )


def groups_as_blocks(df: DataFrame, keys: Sequence[str], tasks: int) -> Blocks:
    """Treat each group as a single block, for input known to have no oversized groups."""
    return Blocks(
        with_sql_columns(df, **{BLOCK: "0", LAST_BLOCK: "0", OWN: "true"}),
        tuple(keys),
        any_cut=False,
        tasks=tasks,
    )


def _task_count(num_rows: int, num_cores: int) -> int:
    """Choose enough tasks to use all cores and sort in memory.

    Window cost scales with row count, whereas Spark sizes partitions by bytes. Always use at least two tasks: a single
    partition satisfies every required distribution, so all downstream steps would run in that one task.
    """
    parallelism_tasks = min(num_cores, num_rows // _FEW_ROWS)
    load_balancing_tasks = num_cores * min(
        _TASKS_PER_CORE, num_rows // (num_cores * _MANY_ROWS)
    )
    return min(
        MAX_BOUNDARIES,
        max(2, parallelism_tasks, load_balancing_tasks, num_rows // _FULL_ROWS),
    )


def _compute_block_boundaries(
    df: DataFrame,
    keys: tuple[str, ...],
    stride: int,
    samples_per_block: int,
    lead_in: int,
    max_group_boundaries: int,
) -> DataFrame:
    """Return block and lookback start values per large group. A lag of n sampled rows spans at least n input rows."""
    group_columns = ", ".join(keys)
    window = f"OVER (PARTITION BY {group_columns} ORDER BY _order)"
    sampled_df = df.filter(
        f"_order IS NOT NULL AND pmod(xxhash64({group_columns}, _order), {stride}) = 0"
    )
    numbered_df = sampled_df.selectExpr(
        *keys,
        f"row_number() {window} - 1 AS passed",
        f"struct(_order AS start, lag(_order, {lead_in}) {window} AS lead_in) AS cut",
    )
    boundaries = numbered_df.filter(
        f"passed BETWEEN 1 AND {max_group_boundaries * samples_per_block} AND passed % {samples_per_block} = 0"
    )
    group_boundaries = boundaries.groupBy(*keys).agg(
        expr("sort_array(collect_list(cut)) AS cuts")
    )
    return group_boundaries.selectExpr(
        *keys, "cuts.start AS _cuts", "cuts.lead_in AS _lead_ins"
    )


def _assign_block(df: DataFrame, max_group_boundaries: int) -> DataFrame:
    """Count the boundaries at or before each row by binary search, using one projection per step."""
    df = with_sql_columns(df, **{BLOCK: "0"})
    for power in reversed(range(max_group_boundaries.bit_length())):
        candidate_block = f"{BLOCK} + {2**power}"
        df = with_sql_columns(
            df,
            **{
                BLOCK: f"IF(get(_cuts, {candidate_block} - 1) <= _order, {candidate_block}, {BLOCK})"
            },
        )
    return df

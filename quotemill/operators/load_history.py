"""Compute the documents produced by a sequence of insert-only refreshes in one pass instead of one per load.

A document is fixed at the first load after which it can be computed. For most rows that is their own load, when their
window is already final, so the regular indicator windows apply. A row is *pending* (`_waits`) only if its window has a
late-arriving quote, in which case it needs a point-in-time view of its series. Window functions and joins select the
rows that can ever fall in such a window. Python arranges only those rows into segments, and the indicator windows run
again over each segment.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.folders import materialize
from quotemill.functions.columns import with_sql_columns
from quotemill.operators.blocks import BLOCK, LAST_BLOCK, OWN, Blocks, split_into_blocks
from quotemill.operators.indicators import (
    STANDARD_WINDOWS,
    select_complete_documents,
    compute_block_indicators,
    drop_lookback_rows,
    build_series_blocks,
    rolling_aggregate,
)
from quotemill.operators.ranking import first_per_key, top_per_key
from quotemill.schemas import KEY, OHLCV, SERIES_KEY

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WARM_UP = STANDARD_WINDOWS.warm_up
_NEVER = np.iinfo(np.int64).max
_QUOTE_COLUMNS = (*KEY, *OHLCV, "loaded_at")


def first_computable_documents(quotes: DataFrame) -> DataFrame:
    """Build flat documents, each as of `computed_at`, the first load at which it could be computed.

    `quotes` must have a `loaded_at` column. It is scanned several times, so it should come from a stored table.
    """
    blocks = build_series_blocks(quotes.selectExpr(*_QUOTE_COLUMNS), _WARM_UP)
    has_late_quote = f"{rolling_aggregate('max(loaded_at)', _WARM_UP + 1)} > loaded_at"
    rows = with_sql_columns(
        blocks.shuffled(),
        _waits=f"{has_late_quote} AND {rolling_aggregate('count(*)', _WARM_UP + 1)} > {_WARM_UP}",
    )
    in_order = with_sql_columns(
        drop_lookback_rows(compute_block_indicators(rows)).filter("NOT _waits"),
        computed_at="loaded_at",
    )

    cells = waiting_cells(rows, blocks)
    schema = with_sql_columns(cells.rows, computed_at="loaded_at").schema.toNullable()
    is_cell_start = f"row_number() OVER (PARTITION BY {', '.join(cells.partition)} ORDER BY quote_date) = 1"
    segments = with_sql_columns(cells.shuffled(), _opens=is_cell_start).mapInArrow(
        _expand_cell_batches, schema
    )
    segments = with_sql_columns(segments, **{BLOCK: "struct(_target, computed_at)"})
    candidates = drop_lookback_rows(
        compute_block_indicators(segments.repartition(cells.tasks, *SERIES_KEY, BLOCK))
    )
    resolved = first_per_key(
        select_complete_documents(candidates, "computed_at"), KEY, "computed_at"
    )
    return select_complete_documents(in_order, "computed_at").unionByName(resolved)


def waiting_cells(rows: DataFrame, blocks: Blocks) -> Blocks:
    """Group each `_target` block's pending rows and all their possible lookback rows into roughly block-sized cells.

    A row loaded far ahead of its predecessors can have the whole series pass through its window. Each target's rows
    are therefore split again by load time, and each cell also gets copies of the rows still visible from earlier cells.
    """
    descending_window = (
        f"PARTITION BY {', '.join(blocks.partition)} ORDER BY quote_date DESC ROWS"
    )
    next_rows = (
        f"OVER ({descending_window} BETWEEN {_WARM_UP} PRECEDING AND 1 PRECEDING)"
    )
    rows = with_sql_columns(
        rows.filter(OWN),
        _hidden_at=f"IF(count(*) {next_rows} = {_WARM_UP}, max(loaded_at) {next_rows}, NULL)",
        _leads_in=f"max(_waits) OVER ({descending_window} {_WARM_UP} PRECEDING)",
        _since=f"min(IF(_waits, loaded_at, NULL)) OVER ({descending_window} UNBOUNDED PRECEDING)",
    )
    visible = rows.filter(
        "_leads_in OR (_since < _hidden_at AND loaded_at < _hidden_at)"
    )
    visible = visible.selectExpr(
        *_QUOTE_COLUMNS, f"{BLOCK} AS _target", "_waits", "true AS _is_near"
    )
    if blocks.any_cut:
        visible = visible.unionByName(
            _replicate_lookback_rows(rows.filter(f"{LAST_BLOCK} > 0"))
        )

    cells = split_into_blocks(
        materialize(visible), (*SERIES_KEY, "_target"), "loaded_at"
    )
    if not cells.any_cut:
        return cells
    earlier = cells.rows.filter(f"{BLOCK} < {LAST_BLOCK}")
    lookback = earlier.filter("_is_near").unionByName(
        _latest_warm_up_rows(earlier.filter("NOT _is_near"), cells.partition)
    )
    replicated = with_sql_columns(
        with_sql_columns(
            lookback, **{BLOCK: f"explode(sequence({BLOCK} + 1, {LAST_BLOCK}))"}
        ),
        **{OWN: "false"},
    )
    return Blocks(
        cells.rows.unionByName(replicated), cells.keys, any_cut=True, tasks=cells.tasks
    )


def _replicate_lookback_rows(rows: DataFrame) -> DataFrame:
    """Replicate rows to later blocks whose pending rows may need them. Only block summaries are grouped per series."""
    summaries = rows.groupBy(*SERIES_KEY, BLOCK).agg(
        F.min("_since").alias("opens"), F.min("_hidden_at").alias("closes")
    )
    schema = with_sql_columns(summaries, _target=BLOCK).schema.toNullable()
    visibility = materialize(
        summaries.groupBy(*SERIES_KEY).applyInArrow(_compute_block_visibility, schema)
    )
    replicated = with_sql_columns(
        rows.join(visibility, [*SERIES_KEY, BLOCK]),
        loaded_at="greatest(loaded_at, opens)",
    )
    visible = replicated.filter("coalesce(loaded_at < least(_hidden_at, closes), true)")
    visible = visible.selectExpr(
        *_QUOTE_COLUMNS, "_target", "false AS _waits", "false AS _is_near"
    )
    return _latest_warm_up_rows(visible, (*SERIES_KEY, "_target", "loaded_at"))


def _latest_warm_up_rows(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return top_per_key(rows, keys, "quote_date DESC", _WARM_UP).drop("place")


def _to_micros(rows: pa.Table, column: str) -> np.ndarray:
    return rows[column].cast(pa.int64()).fill_null(_NEVER).to_numpy()


def _compute_block_visibility(summaries: pa.Table) -> pa.Table:
    """Compute the interval during which each block is visible to each later target block.

    It runs from the target's first pending load (`opens`) until a block between the two has a full window (`closes`).
    """
    summaries = summaries.sort_by(BLOCK)
    open_times = _to_micros(summaries, "opens")
    close_times = _to_micros(summaries, "closes")
    intervals = []
    for target in range(len(summaries)):
        source, visible_until = target - 1, _NEVER
        while source >= 0 and open_times[target] < visible_until:
            intervals.append((source, target, visible_until))
            source, visible_until = source - 1, min(visible_until, close_times[source])
    sources, targets, end_times = np.array(intervals, np.int64).reshape(-1, 3).T
    visibility = (
        summaries.select([*SERIES_KEY, BLOCK])
        .take(sources)
        .append_column("opens", summaries["opens"].take(targets))
    )
    visibility = visibility.append_column(
        "closes", pa.array(end_times, pa.timestamp("us"), mask=end_times == _NEVER)
    )
    return visibility.append_column("_target", summaries[BLOCK].take(targets))


def _expand_cell_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand sorted cells into segments. `_opens` marks the first row of each cell.

    Most cells are tiny, so many are processed at once.
    """
    buffered = []
    for batch in batches:
        cell_starts = np.flatnonzero(batch["_opens"])
        if len(cell_starts) and (buffered or cell_starts[-1]):
            yield from _build_segments(
                pa.Table.from_batches([*buffered, batch[: cell_starts[-1]]])
            ).to_batches()
            buffered = [batch[cell_starts[-1] :]]
        else:
            buffered.append(batch)
    if buffered:
        yield from _build_segments(pa.Table.from_batches(buffered)).to_batches()


def _build_segments(cells: pa.Table) -> pa.Table:
    columns = (
        _to_micros(cells, "loaded_at"),
        cells[OWN].to_numpy(),
        cells["_waits"].to_numpy(),
        cells["close"].cast(pa.float64()).to_numpy() == 0,
        cells["volume"].to_numpy().astype(np.float64),
    )
    segments = [np.empty((3, 0), np.int64)]
    for start, stop in pairwise(
        [*np.flatnonzero(cells["_opens"].to_numpy()), len(cells)]
    ):
        segments.append(
            _compute_cell_segments(*(column[start:stop] for column in columns))
        )
        segments[-1][0] += start
    row_indices, owned_flags, load_times = np.concatenate(segments, axis=1)
    segment_rows = cells.take(row_indices).set_column(
        cells.column_names.index(OWN), OWN, pa.array(owned_flags > 0)
    )
    return segment_rows.drop_columns("_opens").append_column(
        "computed_at", pa.array(load_times, pa.timestamp("us"))
    )


def _compute_cell_segments(
    load_times: np.ndarray,
    is_owned: np.ndarray,
    is_pending: np.ndarray,
    is_zero_close: np.ndarray,
    volumes: np.ndarray,
) -> np.ndarray:
    """Build one segment per load, which owns the pending rows that become computable then and includes their windows.

    A row is evaluated at its own load and retried at every load that changes its window. Returns a (3, n) array of row
    indices, ownership flags and segment load times.
    """
    load_times = np.maximum(load_times, load_times.min(where=is_owned, initial=_NEVER))
    pending_by_load = defaultdict(list)
    segments = [np.empty((3, 0), np.int64)]
    for row in np.flatnonzero(is_pending.astype(bool) & ~is_zero_close):
        pending_by_load[load_times[row]].append(row)
    for load_time in np.unique(load_times[load_times < _NEVER]):
        if load_time not in pending_by_load:
            continue
        rows = np.sort(pending_by_load.pop(load_time))
        windows = _windows_as_of(load_times, load_time, rows)
        is_full = windows[:, 0] >= 0
        is_computable = (
            is_full
            & ~is_zero_close[windows].any(axis=1)
            & (volumes[windows[:, 1:]].sum(axis=1) != 0)
        )
        row_indices = np.unique(windows[is_computable])
        segments.append(
            np.stack(
                [
                    row_indices,
                    np.isin(row_indices, rows[is_computable]),
                    np.full(len(row_indices), load_time),
                ]
            )
        )
        for start, row in zip(
            windows[~is_computable, 0].clip(0), rows[~is_computable], strict=True
        ):
            lookback_times = load_times[start:row]
            pending_by_load[
                lookback_times.min(where=lookback_times > load_time, initial=_NEVER)
            ].append(row)
    return np.concatenate(segments, axis=1)


def _windows_as_of(load_times: np.ndarray, as_of: int, rows: np.ndarray) -> np.ndarray:
    """Return the window indices for each of the sorted `rows` as of a load time, left-padded with -1.

    Scans back only as far as needed.
    """
    lookback = 2 * _WARM_UP
    while (
        lookback < rows[0]
        and np.count_nonzero(load_times[rows[0] - lookback : rows[0]] <= as_of)
        < _WARM_UP
    ):
        lookback *= 4
    start = max(0, rows[0] - lookback)
    loaded_indices = np.append(
        np.full(_WARM_UP, -1),
        start + np.flatnonzero(load_times[start : rows[-1] + 1] <= as_of),
    )
    return loaded_indices[
        np.searchsorted(loaded_indices, rows)[:, None] + np.arange(-_WARM_UP, 1)
    ]

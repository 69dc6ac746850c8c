"""Ticker history for hot-path scoring: the latest points across all sources, ordered by date and then source."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.functions.columns import with_sql_columns, struct
from quotemill.operators.blocks import (
    BLOCK,
    LAST_BLOCK,
    Blocks,
    split_into_blocks,
    groups_as_blocks,
)
from quotemill.operators.ranking import first_per_key, top_per_key

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HISTORY_LENGTH = 20
POINT_COLUMNS = ("quote_date", "source", "close", "volume")
NEWEST_FIRST = "quote_date DESC, source DESC"


def histories(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Collect each ticker's latest points into a `history` array, oldest first."""
    latest = top_per_key(
        documents.selectExpr("ticker", *POINT_COLUMNS, *extra_columns),
        ["ticker"],
        NEWEST_FIRST,
        HISTORY_LENGTH,
    )
    return latest.groupBy("ticker").agg(
        expr(
            f"sort_array(collect_list({struct(*POINT_COLUMNS, *extra_columns)})) AS history"
        )
    )


def explode_histories(ticker_histories: DataFrame) -> DataFrame:
    """Explode each history into one row per point, with a 1-based `point_no`."""
    points = ticker_histories.selectExpr(
        "ticker", "posexplode(history) AS (place, point)"
    )
    return points.selectExpr(
        "ticker", "place + 1 AS point_no", *(f"point.{name}" for name in POINT_COLUMNS)
    )


def with_history_as_of(
    lookups: DataFrame, points: DataFrame, is_small: bool = False
) -> DataFrame:
    """Add the ticker's `history` to each lookup, as of the lookup's `turn`.

    Both inputs have an event ordering column, `turn`. Nulls sort first, and no lookup may share a `turn` with a point.
    Points are upserted into the history in that order, keyed by date and source. Both inputs are scanned several times.

    The history after a range of events depends only on the prior history and the latest points in that range. A hot
    ticker's events are therefore split into blocks and replayed in parallel, each from its initial history.
    Set `is_small` when there are known to be few lookups, to replay them in a single task.
    """
    columns = [name for name in lookups.columns if name != "turn"]
    events = lookups.selectExpr(
        "ticker", "turn", f"{struct(*columns)} AS lookup"
    ).unionByName(
        points.selectExpr("ticker", "turn", f"{struct(*POINT_COLUMNS)} AS point"),
        allowMissingColumns=True,
    )
    blocks = (
        groups_as_blocks(events, ["ticker"], tasks=1)
        if is_small
        else split_into_blocks(events, ["ticker"], "turn")
    )
    events = blocks.rows
    if blocks.any_cut:
        events = events.unionByName(
            _get_initial_block_points(blocks), allowMissingColumns=True
        )
    return _replay_events(blocks.shuffled(events)).selectExpr("lookup.*", "history")


def _get_initial_block_points(blocks: Blocks) -> DataFrame:
    """Compute the initial history of each block after the first by replaying only the latest points of earlier blocks."""
    earlier_events = blocks.rows.filter(f"{BLOCK} < {LAST_BLOCK}")
    recency_rank = f"dense_rank() OVER (PARTITION BY ticker, {BLOCK} ORDER BY point.quote_date DESC, point.source DESC)"
    ranked = with_sql_columns(
        earlier_events.filter("point IS NOT NULL").select(
            "ticker", BLOCK, "turn", "point"
        ),
        age=recency_rank,
    )
    latest_points = first_per_key(
        ranked.filter(f"age <= {HISTORY_LENGTH}"), ["ticker", BLOCK, "age"], "turn DESC"
    )
    later_blocks = (
        earlier_events.select("ticker", LAST_BLOCK)
        .distinct()
        .selectExpr("ticker", f"explode(sequence(1, {LAST_BLOCK})) AS n")
    )
    events = later_blocks.selectExpr(
        "ticker", "2 * n AS turn", "n AS lookup"
    ).unionByName(
        latest_points.selectExpr("ticker", f"2 * {BLOCK} + 1 AS turn", "point"),
        allowMissingColumns=True,
    )
    initial_histories = _replay_events(
        with_sql_columns(events, **{BLOCK: "0"}).repartition("ticker")
    )
    return initial_histories.selectExpr(
        "ticker", f"lookup AS {BLOCK}", "explode(history) AS point"
    )


def _replay_events(events: DataFrame) -> DataFrame:
    """Resolve the lookups in (ticker, _block, turn, lookup, point) events that are already partitioned by block."""
    ordered = events.sortWithinPartitions("ticker", BLOCK, "turn")
    output_schema = events.selectExpr(
        "ticker", "lookup", "array(point) AS history"
    ).schema
    return ordered.select("ticker", BLOCK, "lookup", "point").mapInArrow(
        _resolve_lookups, output_schema
    )


def _resolve_lookups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve lookups in sorted events batch by batch, prepending each batch's final history to the next batch."""
    carryover = []
    for batch in filter(len, batches):
        events = pa.concat_batches([*carryover, batch])
        is_lookup = events["point"].is_null()
        history_indices = _latest_point_indices(
            events, np.append(np.flatnonzero(is_lookup), len(events) - 1)
        )
        result_indices = history_indices[:-1]
        final_indices = history_indices[-1]
        carryover = [events.take(final_indices[final_indices >= 0])]
        offsets = np.append(0, np.cumsum((result_indices >= 0).sum(axis=1)))
        history = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()),
            events["point"].take(result_indices[result_indices >= 0]),
        )
        yield events.select(["ticker", "lookup"]).filter(is_lookup).append_column(
            "history", history
        )


def _latest_point_indices(
    events: pa.RecordBatch, query_indices: np.ndarray
) -> np.ndarray:
    """Return the indices of the latest points in each query row's block as of that row, oldest first, padded with -1.

    Points are ranked by block, date, source and `turn`. The newest history slot holds the running maximum of the ranks.
    The lower rank of each comparison moves to the next older slot, unless it has the same key and is overwritten.
    """
    points = events["point"]
    block_ids = _assign_run_ids(events["ticker"], events[BLOCK])
    keys = pa.record_batch(
        {
            "block": block_ids,
            "date": points.field("quote_date"),
            "source": points.field("source"),
        }
    )
    ranked = keys.append_column("row", pa.array(np.arange(len(events)))).filter(
        points.is_valid()
    )
    ranked = ranked.sort_by([(name, "ascending") for name in ranked.column_names])
    row_by_rank = np.append(ranked["row"], -1)
    key_by_rank = np.append(
        _assign_run_ids(*ranked.select(keys.column_names).columns), -1
    )

    candidate_ranks = np.full(len(events), -1)
    history_indices = np.empty((len(query_indices), HISTORY_LENGTH), np.int64)
    candidate_ranks[row_by_rank[:-1]] = np.arange(len(ranked))
    for slot in reversed(range(HISTORY_LENGTH)):
        running_max = np.maximum.accumulate(candidate_ranks)
        history_indices[:, slot] = row_by_rank[running_max[query_indices]]
        displaced_ranks = np.minimum(candidate_ranks, np.append(-1, running_max[:-1]))
        candidate_ranks = np.where(
            key_by_rank[displaced_ranks] == key_by_rank[running_max],
            -1,
            displaced_ranks,
        )
    return np.where(
        block_ids[history_indices] == block_ids[query_indices, None],
        history_indices,
        -1,
    )


def _assign_run_ids(*columns: pa.Array) -> np.ndarray:
    """Assign an ID to each run of consecutive rows that are equal in all columns."""
    codes = np.stack(
        [
            pc.dictionary_encode(column, null_encoding="encode").indices
            for column in columns
        ]
    )
    return np.cumsum(np.diff(codes, prepend=-1).any(axis=0))

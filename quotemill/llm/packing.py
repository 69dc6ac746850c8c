"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Based on Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006). The algorithm counts the open context
windows (bins) at each fill level and places each piece at the level that minimises the sum of the squared counts. This
keeps gaps of all sizes available, so most pieces can fill a window exactly.

Pieces are hash-partitioned into partitions of bounded size (the `lane` column) and processed in hash order. The result
therefore depends on the documents and the partition count, but not on the cluster, row order or task retries.

A null or empty text produces only the end token. Duplicate rows and rows with a null id are packed like any others.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from quotemill.llm.arrays import (
    binary_column,
    flatten_bytes,
    flatten_values,
    lengths_to_offsets,
    concat_ranges,
)
from quotemill.llm.frames import (
    hash_partition_id,
    group_by_partition,
    partition_count,
    sum_column,
)
from quotemill.llm.tokens import map_token_ids

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_TOKEN_DTYPE = np.dtype("<u4")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    length: int = 1024,
    end_id: int = 0,
    max_padding: int = 8,
    lane_bytes: int = 16 << 20,
) -> DataFrame:
    """Pack documents and return one row per piece: doc_id, start, length, doc_tokens, ids, sequence_id and offset.

    `ids` holds the piece's tokens as little-endian unsigned 32-bit integers. A document longer than `length` fills
    whole sequences first. Windows with more than `max_padding` free tokens at the end of a partition are filled with
    pieces split from the emptiest windows; with `max_padding=length`, documents are split only if they exceed `length`.
    Each partition holds about `lane_bytes` of text. Columns other than doc_id and text are ignored.
    """
    if length < 1:
        raise ValueError("Sequences must hold at least one token.")
    num_partitions = partition_count(
        sum_column(documents, coalesce(octet_length("text"), lit(0)) + 64), lane_bytes
    )
    pieces = map_token_ids(
        documents,
        tokenizer_file,
        lambda batch: _split_into_pieces(batch, length, end_id),
        _PIECE_SCHEMA,
    )
    hashed_pieces = pieces.withColumn("arrival", xxhash64(*pieces.columns)).withColumn(
        "lane", hash_partition_id(num_partitions, "arrival")
    )
    return group_by_partition(hashed_pieces, num_partitions, "lane").applyInArrow(
        lambda partition: _pack_partition(
            partition, num_partitions, length, max_padding
        ),
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, its pieces' doc_ids and offsets, n_tokens and the padded `ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        rpad(
            token_ids,
            length * _TOKEN_DTYPE.itemsize,
            lit(np.array(pad_id, _TOKEN_DTYPE).tobytes()),
        ).alias("ids"),
    )


def pack_sum_of_squares(sizes: list[int], length: int) -> list[list[int]]:
    """Pack items one at a time in input order, and return the item indices in each window."""
    windows_by_level = [[] for _ in range(length + 1)]
    windows = []
    # Change in the sum of squares when a window leaves or enters a level. Empty and full windows are not counted.
    leave_delta = np.full(length + 1, np.inf)
    enter_delta = np.ones(length + 1)
    leave_delta[0] = enter_delta[length] = 0
    for item, size in enumerate(sizes):
        total_delta = leave_delta[: length - size + 1] + enter_delta[size:]
        level = length - size - int(total_delta[::-1].argmin())
        if level:
            window = windows_by_level[level].pop()
        else:
            windows.append(window := [])
        window.append(item)
        windows_by_level[level + size].append(window)
        for changed_level in (level, level + size):
            if 0 < changed_level < length:
                count = len(windows_by_level[changed_level])
                leave_delta[changed_level], enter_delta[changed_level] = (
                    1 - 2 * count if count else np.inf
                ), 2 * count + 1
    return windows


def _split_into_pieces(
    batch: pa.RecordBatch, length: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = flatten_values(batch["ids"])
    doc_tokens = np.diff(offsets) + 1
    piece_counts = -(-doc_tokens // length)
    rows = np.repeat(np.arange(len(batch)), piece_counts)
    starts = concat_ranges(0, piece_counts) * length
    sizes = np.minimum(doc_tokens[rows] - starts, length)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "length": sizes,
            "doc_tokens": doc_tokens[rows],
            "ids": binary_column(
                np.insert(ids.astype(_TOKEN_DTYPE), offsets[1:], end_id),
                lengths_to_offsets(sizes),
            ),
        }
    )


def _pack_partition(
    partition: pa.Table, num_partitions: int, length: int, max_padding: int
) -> pa.Table:
    hash_order = np.argsort(np.asarray(partition["arrival"]))
    sizes = np.asarray(partition["length"])[hash_order].tolist()
    windows = [
        [(item, 0, sizes[item]) for item in window]
        for window in pack_sum_of_squares(sizes, length)
    ]
    placements = []
    for window_id, window in enumerate(_fill_windows(windows, length, max_padding)):
        offset = 0
        for item, item_offset, size in window:
            placements.append((hash_order[item], item_offset, size, window_id, offset))
            offset += size
    rows, item_offsets, sizes, window_ids, offsets = np.array(placements, np.int64).T
    data, row_offsets = flatten_bytes(partition["ids"])
    ids = data.view(_TOKEN_DTYPE)
    starts = row_offsets[rows] // _TOKEN_DTYPE.itemsize + item_offsets
    token_slices = [
        ids[start : start + size]
        for start, size in zip(starts.tolist(), sizes.tolist(), strict=True)
    ]
    return pa.table(
        {
            "doc_id": partition["doc_id"].take(rows),
            "start": np.asarray(partition["start"])[rows] + item_offsets,
            "length": sizes,
            "doc_tokens": partition["doc_tokens"].take(rows),
            "ids": binary_column(
                np.concatenate(token_slices), lengths_to_offsets(sizes)
            ),
            "sequence_id": window_ids * num_partitions + partition["lane"][0].as_py(),
            "offset": offsets,
        }
    )


def _fill_windows(
    windows: list[list[tuple]], length: int, max_padding: int
) -> Iterator[list[tuple]]:
    """Yield windows of (item, item offset, size), compacted so all but one have at most `max_padding` free tokens."""

    def free_space(window: list[tuple]) -> int:
        return length - sum(size for _, _, size in window)

    yield from (window for window in windows if free_space(window) <= max_padding)
    underfilled = sorted(
        (window for window in windows if free_space(window) > max_padding),
        key=free_space,
    )
    num_closed = 0
    while num_closed < len(underfilled):
        window = underfilled[num_closed]
        gap = free_space(window)
        while gap > max_padding and underfilled[-1] is not window:
            source_window = underfilled[-1]
            item, item_offset, size = source_window.pop()
            window.append((item, item_offset, min(size, gap)))
            if size > gap:
                source_window.append((item, item_offset + gap, size - gap))
            elif not source_window:
                underfilled.pop()
            gap -= size
        yield window
        num_closed += 1

"""Exact substring deduplication across documents using run-length Burrows-Wheeler indexes.

A byte is a duplicate if it lies in a window of `window` bytes that also occurs in a document with a smaller doc_id.
Anchors (see `anchors`) route each window to the shard that indexes the earliest document with the same anchor. The
window is streamed through that index and marked as a duplicate if its matching statistic reaches the window length.

An unmatched window may still occur in a third document. Only these windows go through further passes, which use the
whole window as the anchor, until each is matched or confirmed as the earliest occurrence. Hashes are used only for
routing, so a collision costs an extra pass but the result stays exact.

Null text is treated as empty. Documents with a null doc_id are neither deduplicated nor used as match sources. Rows
that share a doc_id never match each other, and each is evaluated on its own text.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    greatest,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from quotemill.llm.anchors import SEGMENT_SCHEMA, AnchorSelector, slice_segments
from quotemill.llm.arrays import flatten_bytes, slice_by_weight, run_offsets
from quotemill.llm.frames import (
    document_key,
    group_by_partition,
    wrap_with_document_key,
    let,
    partition_count,
    checkpoint_to_scratch,
    text_bytes,
)
from quotemill.llm.run_index import RunIndex
from quotemill.session import empty_frame

_SPAN_SCHEMA = "start long, stop long, source_id long"
_SHARDS_PER_BLOCK = 4
_BYTES_PER_ANCHOR = 10
_STREAM_BATCH_BYTES = 2 << 20


def find_repeated_spans(
    documents: DataFrame, window: int = 50, block_bytes: int = 6 << 20
) -> DataFrame:
    """Return (document_key, start, stop, source_id) for byte spans that also occur in earlier documents.

    Spans within a document may overlap. `source_id` is an earlier document that contains the span's first window.
    `block_bytes` sets how much text a task holds in memory at once and does not affect which bytes are covered.
    """
    if window < 8:
        raise ValueError("The window must have at least 8 bytes.")
    keyed_documents = documents.select(
        document_key().alias("key"), text_bytes().alias("bytes")
    )
    pending = keyed_documents.select(
        "key.*", lit(0).cast("long").alias("start"), "bytes"
    )
    pending = pending.filter(col("doc_id").isNotNull() & (length("bytes") >= window))
    spans = empty_frame(
        documents.sparkSession, f"doc_id long, text_hash long, {_SPAN_SCHEMA}"
    )
    for seed in count():
        segment_count, total_bytes = pending.agg(
            F.count("*"), F.sum(length("bytes"))
        ).first()
        if not segment_count:
            break
        anchor_bytes = window if seed else max(8, window * 2 // 3 // 8 * 8)
        estimated_anchors = (
            (total_bytes - segment_count * (window - 1))
            * 2
            / (window - anchor_bytes + 2)
        )
        block_count = partition_count(
            max(total_bytes, estimated_anchors * _BYTES_PER_ANCHOR), block_bytes
        )
        routed = AnchorSelector(
            window, anchor_bytes, seed, block_count, block_count * _SHARDS_PER_BLOCK
        ).route(pending)
        match_results = group_by_partition(routed, block_count, "shard").applyInArrow(
            lambda shard: _match_shard(shard, window),
            f"{SEGMENT_SCHEMA}, source_id long",
        )
        is_matched = col("source_id").isNotNull()
        derived_columns = {
            "stop": col("start") + length("bytes"),
            "bytes": when(~is_matched, col("bytes")),
        }
        match_results = checkpoint_to_scratch(
            match_results.withColumns(derived_columns)
        )
        spans = spans.unionByName(
            match_results.filter(is_matched).select(spans.columns)
        )
        pending = match_results.filter(~is_matched).select(pending.columns)
    return spans.select(
        struct("doc_id", "text_hash").alias("document_key"),
        "start",
        "stop",
        "source_id",
    )


def remove_repeats(documents: DataFrame, **options: int) -> DataFrame:
    """Return each row's doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and `kept` (remaining bytes).

    Options are passed to `find_repeated_spans`. Columns other than doc_id and text are ignored.
    """
    spans = col("spans")
    run_start_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).stop)
    )
    result = _with_spans(documents, options).select(
        col("row.doc_id"),
        length(text_bytes("row.text")).cast("long").alias("n_bytes"),
        size(run_start_spans).cast("long").alias("n_spans"),
        _remaining_bytes(whole_characters=False).cast("binary").alias("kept"),
    )
    return result.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        "n_spans",
        "kept",
    )


def strip_repeats(documents: DataFrame, **options: int) -> DataFrame:
    """Remove duplicate spans from `text`, preserving all input columns.

    A multi-byte character is removed entirely if any of its bytes is removed. Documents left with no text are dropped,
    while those that were already null or empty pass through unchanged.
    """
    is_unchanged = size("spans") == 0
    text = when(is_unchanged, col("row.text")).otherwise(
        _remaining_bytes(whole_characters=True)
    )
    retained = F.filter(
        array(col("row").withField("text", text)),
        lambda row: is_unchanged | (row["text"] != ""),
    )
    return _with_spans(documents, options).select(inline(retained))


def _with_spans(documents: DataFrame, options: dict) -> DataFrame:
    span = struct("start", "stop")
    spans = (
        find_repeated_spans(documents, **options)
        .groupBy("document_key")
        .agg(collect_set(span).alias("spans"))
    )
    joined = wrap_with_document_key(documents).join(
        spans.withColumn("spans", sort_array("spans")), "document_key", "left"
    )
    return joined.select("row", coalesce("spans", array()).alias("spans"))


def _remaining_bytes(whole_characters: bool) -> Column:
    """Concatenate the parts of `row.text` outside the sorted `spans`. Spans never nest, so their ends are sorted too."""

    def concat_gaps(data: Column) -> Column:
        def align_to_char_boundary(offset: Column, step: int) -> Column:
            if not whole_characters:
                return offset
            candidate_offsets = sequence(offset, offset + 3 * step)
            return F.filter(
                candidate_offsets,
                lambda i: ~substring(data, i + 1, 1).between(b"\x80", b"\xbf"),
            )[0]

        def extract_gap(start: Column, stop: Column) -> Column:
            start = align_to_char_boundary(start.cast("int"), 1)
            stop = align_to_char_boundary(stop.cast("int"), -1)
            return substring(data, start + 1, greatest(stop - start, lit(0))).cast(
                "string"
            )

        gap_starts = concat(array(lit(0).cast("long")), col("spans.stop"))
        gap_stops = concat(col("spans.start"), array(length(data).cast("long")))
        return array_join(zip_with(gap_starts, gap_stops, extract_gap), "")

    return let(text_bytes("row.text"), concat_gaps)


def _match_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index a shard's source segments and split the remaining segments into runs of matched and unmatched windows.

    Every indexed window comes from the earliest document containing its anchor, so any match is to an earlier document.
    """
    sources = shard.filter(shard["is_source"])
    candidates = shard.filter(pc.invert(shard["is_source"]))
    index = RunIndex(*flatten_bytes(sources["bytes"]))
    source_ids = np.asarray(sources["doc_id"])
    batches = list(
        slice_by_weight(
            np.asarray(pc.binary_length(candidates["bytes"])), _STREAM_BATCH_BYTES
        )
    ) or [slice(0, 0)]
    return pa.concat_tables(
        _match(candidates[batch], index, source_ids, window) for batch in batches
    )


def _match(
    segments: pa.Table, index: RunIndex, source_ids: np.ndarray, window: int
) -> pa.Table:
    data, offsets = flatten_bytes(segments["bytes"])
    lengths, positions = index.matching_statistics(data, offsets, window)
    row_of_byte = np.repeat(np.arange(len(segments), dtype=np.int32), np.diff(offsets))
    run_bounds = run_offsets(row_of_byte, lengths == window)
    starts = run_bounds[:-1]
    rows = row_of_byte[run_bounds[:-1]]
    stops = np.minimum(run_bounds[1:] + window - 1, offsets[rows + 1])
    has_window = stops - starts >= window
    rows = rows[has_window]
    starts = starts[has_window]
    stops = stops[has_window]
    matched_ids = source_ids.take(index.string_at(positions[starts]), mode="clip")
    source_id = pa.array(matched_ids, mask=lengths[starts] < window)
    return pa.table(
        slice_segments(segments, rows, starts, stops) | {"source_id": source_id}
    )

"""Partition text so that each byte window is co-located with the earliest document that may also contain it.

A window's anchor is its minimizer: the minimum hash of its shorter substrings. Equal windows have equal anchors, and
adjacent windows usually share one. Each text block reports its distinct anchors, each anchor bucket picks the lowest
doc_id per anchor as the source, and the blocks then emit only the text whose anchors occur in multiple documents.
Anchors are shuffled as one packed row per block and bucket, so even an anchor that occurs in every document costs
only one entry per block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, sequence, when

from quotemill.llm.arrays import (
    binary_column,
    find_sorted,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
    scramble,
)
from quotemill.llm.frames import hash_partition_id, group_by_partition

SEGMENT_SCHEMA = "doc_id long, text_hash long, start long, bytes binary"

_REPORT_SCHEMA = "bucket int, block int, tags binary, sources binary, holders binary"
_DOCS_PER_SALT = 128
_HASH_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class AnchorSelector:
    window: int
    anchor_bytes: int
    seed: int
    blocks: int
    shards: int

    def route(self, segments: DataFrame) -> DataFrame:
        """Return the sub-segments with shared anchors, adding the `shard` and `is_source` columns.

        Documents with a hot anchor are salted across several shards, and its source is replicated to each of them.
        """
        blocks = segments.withColumn(
            "block", hash_partition_id(self.blocks, "doc_id", "text_hash")
        )
        by_block = group_by_partition(blocks, self.blocks, "block")
        reports = by_block.applyInArrow(
            lambda block: self._report(block), _REPORT_SCHEMA
        )
        resolved_df = group_by_partition(reports, self.blocks, "bucket").applyInArrow(
            lambda bucket: _resolve_anchor_sources(bucket), _REPORT_SCHEMA
        )
        shared_segments = by_block.cogroup(
            group_by_partition(resolved_df, self.blocks, "block")
        ).applyInArrow(
            lambda block, resolved: self._cut(block, resolved),
            f"{SEGMENT_SCHEMA}, source long, lanes int",
        )
        is_source = col("doc_id") == col("source")
        doc_salt = array(hash_partition_id(col("lanes"), "doc_id", "text_hash"))
        salt = explode(
            when(is_source, sequence(lit(0), col("lanes") - 1)).otherwise(doc_salt)
        )
        shard = (hash_partition_id(self.shards, "source") + col("lane")) % self.shards
        return shared_segments.withColumn("lane", salt).select(
            *segments.columns, is_source.alias("is_source"), shard.alias("shard")
        )

    def _report(self, block: pa.Table) -> pa.Table:
        rows, _, _, anchors = self._anchored_runs(*flatten_bytes(block["bytes"]))
        order = np.argsort(anchors)
        anchors = anchors[order]
        doc_ids = np.asarray(block["doc_id"])[rows[order]]
        runs = run_offsets(anchors)
        sources = np.minimum.reduceat(doc_ids, runs[:-1])
        max_doc_ids = np.maximum.reduceat(doc_ids, runs[:-1])
        holders = np.where(sources == max_doc_ids, 1, np.diff(runs))
        anchors = anchors[runs[:-1]]
        offsets = run_offsets(anchors >> 32)
        buckets = anchors[offsets[:-1]] >> 32
        return _pack_reports(
            buckets,
            np.full(len(buckets), block["block"][0].as_py()),
            offsets,
            anchors,
            sources,
            holders,
        )

    def _cut(self, block: pa.Table, resolved: pa.Table) -> pa.Table:
        resolved = resolved.sort_by("bucket")
        tag_offsets, tags, sources, holders = _unpack_reports(resolved)
        shared_anchors = (
            np.repeat(
                np.asarray(resolved["bucket"]).astype(np.uint64) << 32,
                np.diff(tag_offsets),
            )
            | tags
        )
        data, offsets = flatten_bytes(block["bytes"])
        rows, starts, stops, anchors = self._anchored_runs(data, offsets)
        match_idx = find_sorted(shared_anchors, anchors)
        rows, starts, stops, match_idx = (
            values[match_idx >= 0] for values in (rows, starts, stops, match_idx)
        )

        # Round salt counts up to powers of two so adjacent anchors usually match and their windows stay in one segment.
        target_salts = 2 ** np.ceil(
            np.log2(np.maximum(holders[match_idx] / _DOCS_PER_SALT, 1))
        )
        num_salts = np.minimum(target_salts, self.shards).astype(np.int32)
        sources = sources[match_idx]
        merged_runs = run_offsets(
            rows, sources, num_salts, starts - lengths_to_offsets(stops - starts)[:-1]
        )
        first = merged_runs[:-1]
        last = merged_runs[1:] - 1
        columns = slice_segments(
            block, rows[first], starts[first], stops[last] + self.window - 1
        )
        return pa.table(columns | {"source": sources[first], "lanes": num_salts[first]})

    def _anchored_runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (row, start, stop, anchor) for each run of windows sharing an anchor, encoded as bucket << 32 | tag."""
        num_windows = len(data) - self.window + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[offsets[1:] - self.window + 1] = True
        starts, hashes = [], []
        for pos in range(0, num_windows, _HASH_BATCH_SIZE):
            minima = self._least_hashes(
                data[pos : pos + _HASH_BATCH_SIZE + self.window - 1]
            )
            changes = np.flatnonzero(
                np.append(True, minima[1:] != minima[:-1])
                | is_boundary[pos : pos + len(minima)]
            )
            starts.append(changes + pos)
            hashes.append(scramble(minima[changes]))
        starts = np.concatenate(starts)
        hashes = np.concatenate(hashes)
        rows = np.searchsorted(offsets, starts, "right") - 1
        anchors = (hashes >> 32) % self.blocks << 32 | hashes & 0xFFFFFFFF
        in_bounds = starts + self.window <= offsets[rows + 1]
        return (
            rows[in_bounds],
            starts[in_bounds],
            np.append(starts[1:], num_windows)[in_bounds],
            anchors[in_bounds],
        )

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        word_hashes = scramble(
            np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) + self.seed
        )
        count = len(data) - self.anchor_bytes + 1
        hashes = word_hashes[self.anchor_bytes - 8 :].copy()
        for shift in range(0, self.anchor_bytes - 8, 8):
            hashes *= 0x9E3779B97F4A7C15 + 2 * self.seed
            hashes += word_hashes[shift : shift + count]
        span = 1
        target_span = self.window - self.anchor_bytes + 1
        while span < target_span:
            step = min(span, target_span - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span += step
        return hashes


def slice_segments(
    segments: pa.Table, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> dict:
    """Return the columns of sub-segments. `starts` and `stops` index into the concatenated bytes of all segments."""
    data, offsets = flatten_bytes(segments["bytes"])
    view = memoryview(data)
    slices = [
        view[start:stop].tobytes()
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]
    return {
        "doc_id": np.asarray(segments["doc_id"])[rows],
        "text_hash": np.asarray(segments["text_hash"])[rows],
        "start": np.asarray(segments["start"])[rows] + starts - offsets[rows],
        "bytes": pa.array(slices, pa.binary()),
    }


def _resolve_anchor_sources(reports: pa.Table) -> pa.Table:
    """Return each block's shared anchors, with their source doc_id and total count (`holders`) across all blocks."""
    offsets, tags, sources, holders = _unpack_reports(reports)
    order = np.argsort(tags)
    runs = run_offsets(tags[order])
    anchor_idx = np.empty(len(tags), np.int64)
    anchor_idx[order] = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
    sources = np.minimum.reduceat(sources[order], runs[:-1])[anchor_idx]
    holders = np.add.reduceat(holders[order], runs[:-1])[anchor_idx]
    shared = np.flatnonzero(holders > 1)
    report_keys = np.asarray(reports["bucket"]), np.asarray(reports["block"])
    return _pack_reports(
        *report_keys,
        np.searchsorted(shared, offsets),
        tags[shared],
        sources[shared],
        holders[shared],
    )


def _pack_reports(buckets, blocks, offsets, tags, sources, holders) -> pa.Table:
    columns = {
        "bucket": buckets.astype(np.int32),
        "block": blocks.astype(np.int32),
        "tags": binary_column(tags.astype(np.uint32), offsets),
        "sources": binary_column(sources, offsets),
        "holders": binary_column(holders.astype(np.float32), offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _unpack_reports(reports: pa.Table) -> tuple[np.ndarray, ...]:
    tags, offsets = flatten_bytes(reports["tags"])
    sources = flatten_bytes(reports["sources"])[0]
    holders = flatten_bytes(reports["holders"])[0]
    return (
        offsets // 4,
        tags.view(np.uint32),
        sources.view(np.int64),
        holders.view(np.float32),
    )

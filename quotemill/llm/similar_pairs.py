"""Executor-side steps of near-duplicate detection: sketch-based candidate filtering and exact Jaccard verification."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from quotemill.llm import set_sketch
from quotemill.llm.arrays import (
    flatten_bytes,
    flatten_values,
    split_batches_by_bytes,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    run_offsets,
)

SKETCH_SCHEMA = "document_key struct<doc_id: long, text_hash: long>, n_shingles long, digest binary, registers binary"
CANDIDATE_SCHEMA = "cell long, lefts array<long>, rights array<long>, nodes array<long>"
EDGE_SCHEMA = "left long, right long"

_SCREEN_BATCH_SIZE = 1 << 15
_VERIFY_BATCH_SIZE = 1 << 14

# Pairs estimated up to this many standard errors below the threshold still go to exact verification.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    The number of bands, each of `band_registers` registers, is chosen so that a pair exactly at the threshold shares no
    band with probability at most `miss_rate`. The false negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_registers: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 1 <= self.band_registers <= 8
        ):
            raise ValueError(
                "Shingles need a word, bands 1 to 8 registers, and the threshold must lie in (0, 1]."
            )

    @property
    def bands(self) -> int:
        return ceil(
            log(self.miss_rate)
            / log(max(1 - self.threshold**self.band_registers, self.miss_rate))
        )

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            sets = set_sketch.shingle_sets(batch["text"], self.shingle_words)
            yield pa.record_batch(
                {
                    "document_key": batch["document_key"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "registers": [
                        row.tobytes() for row in set_sketch.sketch(sets, self.registers)
                    ],
                }
            )

    def screen(self, members: pa.Table) -> pa.Table:
        """Find candidate pairs in the given tiles and return one row per cell (a pair of text blocks)."""
        members = members.sort_by(
            [("bucket", "ascending"), ("tile", "ascending"), ("probes", "descending")]
        )
        left, right = self._likely_pairs(members)
        nodes = np.asarray(members["node"])
        blocks = np.asarray(members["block"]).astype(np.int64)
        cells = np.minimum(blocks[left], blocks[right]) << 32 | np.maximum(
            blocks[left], blocks[right]
        )
        cell_order = np.argsort(cells)
        groups = [
            cell_order[start:stop]
            for start, stop in pairwise(run_offsets(cells[cell_order]))
        ]
        list_type = pa.list_(pa.int64())
        return pa.table(
            {
                "cell": pa.array([cells[group[0]] for group in groups], pa.int64()),
                "lefts": pa.array([nodes[left[group]] for group in groups], list_type),
                "rights": pa.array(
                    [nodes[right[group]] for group in groups], list_type
                ),
                "nodes": pa.array(
                    [
                        np.union1d(nodes[left[group]], nodes[right[group]])
                        for group in groups
                    ],
                    list_type,
                ),
            }
        )

    def confirm(self, candidates: pa.Table, texts: pa.Table) -> pa.Table:
        """Verify a cell's candidate pairs by exact Jaccard similarity and return edges between components.

        Pairs already in the same connected component are skipped.
        """
        texts = texts.sort_by("node")
        sets = set_sketch.shingle_sets(
            texts["text"].combine_chunks(), self.shingle_words
        )
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = lengths_to_offsets(sizes)
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        nodes = np.asarray(texts["node"])
        components = np.asarray(texts["component"])
        left, right = (
            np.searchsorted(nodes, flatten_values(candidates[side])[0])
            for side in ("lefts", "rights")
        )
        left_order = np.argsort(left)
        threshold = Fraction(self.threshold).limit_denominator()

        labels = components.copy()
        in_source = np.zeros(len(unique_shingles), bool)
        for start, stop in pairwise(run_offsets(left[left_order])):
            source = left[left_order[start]]
            pending = right[left_order[start:stop]]
            in_source[shingle_ids[offsets[source] : offsets[source + 1]]] = True
            while len(pending := pending[labels[pending] != labels[source]]):
                targets, pending = np.split(
                    pending,
                    [next(slice_by_weight(sizes[pending], _VERIFY_BATCH_SIZE)).stop],
                )
                is_shared = in_source[
                    shingle_ids[concat_ranges(offsets[targets], sizes[targets])]
                ]
                overlap = np.add.reduceat(
                    is_shared, lengths_to_offsets(sizes[targets])[:-1], dtype=np.int64
                )
                is_match = (
                    overlap * threshold.denominator
                    >= (sizes[source] + sizes[targets] - overlap) * threshold.numerator
                )
                if is_match.any():
                    labels_to_merge = labels[np.append(targets[is_match], source)]
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
            in_source[shingle_ids[offsets[source] : offsets[source + 1]]] = False
        edges = np.unique(
            np.stack([components, labels])[:, components != labels], axis=1
        )
        return pa.table({"left": edges[0], "right": edges[1]})

    def _likely_pairs(self, members: pa.Table) -> np.ndarray:
        """Return candidate pairs by comparing each probe row with the rows after it in its tile.

        To avoid duplicates, a pair is only emitted for its first matching band.
        """
        registers = flatten_bytes(members["registers"])[0].reshape(
            len(members), self.registers
        )
        band_keys = np.zeros((len(members), self.bands, 8), np.uint8)
        band_keys[:, :, : self.band_registers] = registers.reshape(
            len(members), self.bands, -1
        )
        band_keys = band_keys.view(np.uint64)[:, :, 0]
        bands, components, sizes = (
            np.asarray(members[name]) for name in ("band", "component", "n_shingles")
        )
        tile_offsets = run_offsets(
            np.asarray(members["bucket"]), np.asarray(members["tile"])
        )
        probes = np.flatnonzero(np.asarray(members["probes"]))
        pair_counts = (
            np.repeat(tile_offsets[1:], np.diff(tile_offsets))[probes] - probes - 1
        )
        min_estimate = self.threshold - _STANDARD_ERRORS * sqrt(
            self.threshold * (1 - self.threshold) / self.registers
        )

        candidates = [np.empty((2, 0), np.int32)]
        for chunk in slice_by_weight(pair_counts, _SCREEN_BATCH_SIZE):
            pairs = np.stack(
                [
                    np.repeat(probes[chunk], pair_counts[chunk]),
                    concat_ranges(probes[chunk] + 1, pair_counts[chunk]),
                ]
            )
            pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]
            pairs = pairs[
                :,
                (band_keys[pairs[0]] == band_keys[pairs[1]]).argmax(axis=1)
                == bands[pairs[0]],
            ]
            estimates = set_sketch.estimate_similarity(*registers[pairs], *sizes[pairs])
            candidates.append(pairs[:, estimates >= min_estimate].astype(np.int32))
        return np.concatenate(candidates, axis=1)

"""Shingling, SetSketch construction and joint estimation of Jaccard similarity.

Based on Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog" (2021). Register i of a set is
floor(1 - log_b(x)), clipped to one byte, where x is the minimum i-th exponentially distributed hash of its elements.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from quotemill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    scramble,
)

_BASE, _RATE = 1.1, 20.0
_HASH_BATCH_SIZE = 1024
_BISECTION_STEPS = 10


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than `shingle_size` words
    yields one shingle. A null text or one without words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = np.asarray(pc.binary_length(tokens.flatten())) > 0
    word_counts = np.bincount(
        np.asarray(pc.list_parent_indices(tokens))[is_word], minlength=len(texts)
    )
    words = tokens.flatten().cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes[
        np.asarray(words.indices)[is_word]
    ]
    shingles = padded[: offsets[-1]]
    for shift in range(1, shingle_size):
        shingles = scramble(shingles) + padded[shift : shift + offsets[-1]]
    sets = []
    for (start, stop), word_count in zip(pairwise(offsets), word_counts, strict=True):
        sorted_shingles = np.sort(
            shingles[start : stop - shingle_size + 1 if word_count else start]
        )
        sets.append(sorted_shingles[run_offsets(sorted_shingles)[:-1]])
    return sets


def sketch(sets: list[np.ndarray], register_count: int) -> np.ndarray:
    """Compute one row of SetSketch registers per set. An empty set yields all zeros."""
    multipliers = (
        scramble(np.arange(1, register_count + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    min_hashes = np.full((len(sets), register_count), 2**32 - 1, np.uint32)
    for row, elements in zip(min_hashes, sets, strict=True):
        seeds = (elements >> 16).astype(np.uint32)[:, None] | 1
        for start in range(0, len(seeds), _HASH_BATCH_SIZE):
            np.minimum(
                row,
                (seeds[start : start + _HASH_BATCH_SIZE] * multipliers).min(axis=0),
                out=row,
            )
    exponential = -np.log1p(-(min_hashes + 0.5) / 2**32) / _RATE
    return (
        np.floor(1 - np.log(exponential) / np.log(_BASE)).clip(0, 255).astype(np.uint8)
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood estimate of the Jaccard similarity for each pair of sketches.

    The estimate uses the counts of greater, lesser and equal registers. The log-likelihood is concave, so its maximum
    is found by bisection on its derivative.
    """
    n_greater = np.count_nonzero(left > right, axis=1)
    n_less = np.count_nonzero(left < right, axis=1)
    n_equal = left.shape[1] - n_greater - n_less
    u = left_sizes / (left_sizes + right_sizes)
    v = right_sizes / (left_sizes + right_sizes)
    low = np.zeros(len(u))
    high = np.minimum(u / v, v / u)
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        (p_greater, slope_greater), (p_less, slope_less) = _exceedance_probability(
            u, v, mid
        ), _exceedance_probability(v, u, mid)
        equal_term = n_equal * (slope_greater + slope_less) / (1 - p_greater - p_less)
        is_increasing = (
            equal_term
            > n_greater * slope_greater / p_greater + n_less * slope_less / p_less
        )
        low = np.where(is_increasing, mid, low)
        high = np.where(is_increasing, high, mid)
    return high


def _exceedance_probability(
    size: np.ndarray, other_size: np.ndarray, similarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability that a set's register exceeds the other set's, given their relative sizes.

    The second value is its negated derivative with respect to similarity, up to a constant factor.
    """
    log_arg = 1 - (size - other_size * similarity) * (_BASE - 1) / _BASE
    return -np.log(log_arg) / np.log(_BASE), other_size / log_arg

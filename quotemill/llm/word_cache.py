"""Tokenize texts word by word, caching results to avoid re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import binary_column, flatten_values, list_column


class WordCache:
    """Per-task cache of token IDs for up to roughly `capacity` words. The cache is cleared when full."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        capacity: int = 1_000_000,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return the token IDs of each text. `is_word_start` marks bytes never merged with the preceding byte."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_column(data, boundaries).dictionary_encode()
        token_ids, word_offsets = flatten_values(
            self._look_up(words.dictionary).take(words.indices)
        )
        return list_column(
            token_ids, word_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if (
            len(self._words) > self._capacity
            or self._words.nbytes > 32 * self._capacity
        ):
            self._words, self._ids = self._words[:0], self._ids[:0]
        cache_indices = np.array(pc.index_in(words, self._words).fill_null(-1))
        miss_indices = np.flatnonzero(cache_indices < 0)
        if len(miss_indices):
            cache_indices[miss_indices] = len(self._words) + np.arange(
                len(miss_indices)
            )
            new_words = words.take(miss_indices)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words.cast(pa.string()))]
            )
        return self._ids.take(cache_indices)

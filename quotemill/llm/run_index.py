"""Per-shard run-length Burrows-Wheeler transform (BWT) index for computing matching statistics.

Based on Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded space" (2018), and Boucher et al.,
"PHONI: streamed matching statistics with multi-genome references" (2021).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quotemill.llm.arrays import concat_ranges, run_offsets

# Alphabet: the end-of-text sentinel, the string separator, then the 256 byte values.
_END, _BORDER, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9

# Patterns are split into chunks of this size and processed in lockstep, which bounds the Python loop for long patterns.
_CHUNK_SIZE = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. The text must end in a unique smallest symbol."""
    size = len(text)
    prefix_length = 63 // _SYMBOL_BITS
    padded = np.concatenate([text, np.zeros(prefix_length, text.dtype)])
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]
    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        group_offsets = run_offsets(keys[key_order])
        group_sizes = np.diff(group_offsets)
        ranks[order[tied]] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = ranks[order[tied]] * size + ranks[order[tied] + prefix_length]
        prefix_length *= 2
    return order


class RunIndex:
    """Run-length encoded BWT of a collection of byte strings, with the suffix array sampled only at run boundaries."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._text = np.append(
            np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _BORDER),
            np.int16(_END),
        )
        self._string_starts = offsets + np.arange(len(offsets))
        suffixes = suffix_array(self._text)
        bwt = self._text[suffixes - 1]
        run_bounds = run_offsets(bwt)
        self._first_rows = run_bounds[:-1]
        self._last_rows = run_bounds[1:] - 1
        self._symbols = bwt[self._first_rows]
        self._first_samples, self._last_samples = (
            suffixes[self._first_rows],
            suffixes[self._last_rows],
        )

        # A stable sort by symbol puts the runs in the order of their rows after one LF-mapping (backward) step.
        self._by_symbol = np.argsort(self._symbols, kind="stable")
        self._symbol_keys = (
            self._symbols[self._by_symbol].astype(np.int64) * self.run_count
            + self._by_symbol
        )
        run_lengths = np.diff(run_bounds)[self._by_symbol]
        self._steps_back = np.empty(self.run_count, np.int64)
        self._steps_back[self._by_symbol] = (
            np.cumsum(run_lengths) - run_lengths - self._first_rows[self._by_symbol]
        )

    @property
    def run_count(self) -> int:
        return len(self._symbols)

    def string_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._string_starts, positions, "right") - 1

    def matching_statistics(
        self, data: np.ndarray, offsets: np.ndarray, max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (up to `max_length`) and text position of the longest match from each pattern byte."""
        chunk_counts = -(-np.diff(offsets) // _CHUNK_SIZE)
        starts = (
            np.repeat(offsets[:-1], chunk_counts)
            + concat_ranges(0, chunk_counts) * _CHUNK_SIZE
        )
        sizes = np.minimum(
            np.repeat(offsets[1:], chunk_counts) - starts, _CHUNK_SIZE + max_length - 1
        )
        longest_first = np.argsort(-sizes)
        starts = starts[longest_first]
        sizes = sizes[longest_first]

        pattern = data.astype(np.int16) + _FIRST_BYTE
        text_windows = sliding_window_view(
            np.concatenate([self._text, np.zeros(max_length, np.int16)]), max_length
        )
        lengths = np.zeros(len(data), np.int32)
        positions = np.zeros(len(data), np.int32)
        row = np.zeros(len(starts), np.int64)
        length = np.zeros(len(starts), np.int64)
        position = np.full(len(starts), len(self._text) - 1)
        relative_offsets = np.arange(sizes.max(initial=0))[::-1]
        for offset, n_active in zip(
            relative_offsets, np.searchsorted(-sizes, -relative_offsets), strict=True
        ):
            indices = starts[:n_active] + offset
            self._prepend(
                pattern[indices],
                row[:n_active],
                position[:n_active],
                length[:n_active],
                text_windows,
            )
            if offset < _CHUNK_SIZE:
                lengths[indices], positions[indices] = (
                    np.minimum(length[:n_active], max_length),
                    position[:n_active],
                )
        return lengths, positions

    def _prepend(self, symbol, row, position, length, text_windows) -> None:
        """Extend each match one symbol to the left, in place. On a BWT mismatch, first jump to a run boundary."""
        run = np.searchsorted(self._first_rows, row, "right") - 1
        mismatches = np.flatnonzero(self._symbols[run] != symbol)
        if len(mismatches):
            target_symbols = symbol[mismatches].astype(np.int64)
            insertion_points = np.searchsorted(
                self._symbol_keys, target_symbols * self.run_count + run[mismatches]
            )
            prev_run = self._by_symbol[insertion_points - 1]
            next_run = self._by_symbol[insertion_points % self.run_count]
            current_windows = text_windows[position[mismatches]]

            def compute_common_prefix(
                runs: np.ndarray, samples: np.ndarray
            ) -> np.ndarray:
                differs = text_windows[samples[runs]] != current_windows
                differs[:, -1] = True
                return np.where(
                    self._symbols[runs] == target_symbols, differs.argmax(axis=1), -1
                )

            prev_lcp = compute_common_prefix(prev_run, self._last_samples)
            next_lcp = compute_common_prefix(next_run, self._first_samples)
            use_prev = prev_lcp >= next_lcp
            run[mismatches] = np.where(use_prev, prev_run, next_run)
            row[mismatches] = np.where(
                use_prev, self._last_rows[prev_run], self._first_rows[next_run]
            )
            position[mismatches] = np.where(
                use_prev, self._last_samples[prev_run], self._first_samples[next_run]
            )
            length[mismatches] = np.minimum(
                length[mismatches], np.maximum(prev_lcp, next_lcp)
            )
        row += self._steps_back[run]
        position -= 1
        position[position < 0] = len(self._text) - 1
        length += 1

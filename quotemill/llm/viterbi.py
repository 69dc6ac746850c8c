"""Batched Viterbi segmentation: words of equal length are processed together, one character at a time.

At each position, the hashes of all substrings ending there are looked up in the sorted piece keys, and a vectorised
argmax over the matches gives the backpointer. A unigram model maximises the sum of the piece scores. BPE scores only
rank merges, so a BPE transition is valid only if encoding the two pieces' concatenated text yields the same two pieces.
Exactly one path has only valid transitions, and it is the BPE encoding (Berglund and van der Merwe, 2023).
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import (
    flatten_bytes,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from quotemill.llm.piece_model import HASH_BASE, NO_PIECE, PieceModel

_WORD_BATCH_SIZE = 1 << 13
_UNKNOWN_PENALTY = 10.0


def encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    """Encode normalised, non-empty words as token ids."""
    data, _ = flatten_bytes(words)
    characters = (
        np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        + 1
    )
    lengths = np.asarray(pc.utf8_length(words))
    offsets = lengths_to_offsets(lengths)
    length_order = np.argsort(lengths)
    path_ids = np.full(len(characters), NO_PIECE)
    for start, stop in pairwise(
        run_offsets(lengths[length_order], np.arange(len(words)) // _WORD_BATCH_SIZE)
    ):
        char_idx = offsets[length_order[start:stop], None] + np.arange(
            lengths[length_order[start]]
        )
        path_ids[char_idx] = _best_paths(model, characters[char_idx])
    return _emit_ids_with_fallback(model, path_ids, data, offsets)


def _best_paths(model: PieceModel, characters: np.ndarray) -> np.ndarray:
    """Return the id of the piece ending at each character on the best path, for a matrix with one word per row."""
    word_count, length = characters.shape
    word_idx = np.arange(word_count)
    best_scores = np.zeros((word_count, length + 1))
    piece_lengths = np.zeros((word_count, length + 1), np.int64)
    pieces = np.full((word_count, length + 1), model.unknown_id)
    hashes = np.zeros((word_count, model.longest + 1), np.uint64)
    scores = model.scores.copy()
    scores[model.unknown_id] = model.scores[model.key_ids].min() - _UNKNOWN_PENALTY
    for end in range(1, length + 1):
        max_length = min(end, model.longest)
        hashes[:, 1 : max_length + 1] = (
            hashes[:, :max_length] * HASH_BASE + characters[:, end - 1, None]
        )
        ids = model.find(hashes[:, 1 : max_length + 1])
        ids[ids[:, 0] == NO_PIECE, 0] = model.unknown_id
        rows, lookback = np.nonzero(ids != NO_PIECE)
        path_scores = np.full(ids.shape, -np.inf)
        if model.merges is None:
            path_scores[rows, lookback] = (
                best_scores[rows, end - 1 - lookback] + scores[ids[rows, lookback]]
            )
        else:
            is_valid = _is_valid_bpe_pair(
                model, pieces[rows, end - 1 - lookback], ids[rows, lookback]
            )
            path_scores[rows, lookback] = np.where(
                is_valid, best_scores[rows, end - 1 - lookback], -np.inf
            )
        best_idx = max_length - 1 - path_scores[:, ::-1].argmax(axis=1)
        best_scores[:, end], pieces[:, end], piece_lengths[:, end] = (
            path_scores[word_idx, best_idx],
            ids[word_idx, best_idx],
            best_idx + 1,
        )

    path_ids = np.full((word_count, length), NO_PIECE)
    ends = np.full(word_count, length)
    while len(word_idx):
        path_ids[word_idx, ends - 1] = pieces[word_idx, ends]
        ends = ends - piece_lengths[word_idx, ends]
        word_idx = word_idx[ends > 0]
        ends = ends[ends > 0]
    return path_ids


def _is_valid_bpe_pair(
    model: PieceModel, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Check whether BPE builds both pieces of each pair before applying any merge across their boundary."""
    merges = model.merges
    pairs, inverse = np.unique(left * len(model.scores) + right, return_inverse=True)
    left, right = np.divmod(pairs, len(model.scores))
    is_valid = (merges.offsets[left] < merges.offsets[left + 1]) & (
        merges.offsets[right] < merges.offsets[right + 1]
    )
    pending = np.flatnonzero(is_valid)
    left = merges.offsets[left[pending]]
    right = merges.offsets[right[pending]]
    while len(pending):
        left_piece = merges.last[left]
        right_piece = merges.first[right]
        merged_piece = model.find(
            model.hashes[left_piece] * model.shifts[right_piece]
            + model.hashes[right_piece]
        )
        boundary_score = np.where(
            merged_piece == NO_PIECE, -np.inf, model.scores[merged_piece]
        )
        left_score = merges.next_score[left]
        right_score = merges.next_score[right]
        crosses_boundary = (boundary_score > left_score) & (
            boundary_score >= right_score
        )
        is_valid[pending[crosses_boundary]] = False
        is_active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
        left = (left + (left_score >= right_score))[is_active]
        right = (right + (left_score < right_score))[is_active]
        pending = pending[is_active]
    return is_valid[inverse]


def _emit_ids_with_fallback(
    model: PieceModel, path_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Convert the best paths to one list of token ids per word.

    Unknown characters use byte fallback if the model has it. Otherwise each run of them collapses to one unknown id.
    """
    is_unknown = path_ids == model.unknown_id
    counts = (path_ids != NO_PIECE).astype(np.int64)
    if model.byte_ids is None:
        follows_unknown = np.append(False, is_unknown)
        follows_unknown[offsets] = False
        counts[is_unknown & follows_unknown[:-1]] = 0
        ids = np.repeat(path_ids, counts)
    else:
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        counts[is_unknown] = np.diff(byte_offsets)[is_unknown]
        ids = np.repeat(path_ids, counts)
        ids[ids == model.unknown_id] = model.byte_ids[
            data[concat_ranges(byte_offsets[:-1][is_unknown], counts[is_unknown])]
        ]
    return list_column(ids.astype(np.int32), lengths_to_offsets(counts)[offsets])

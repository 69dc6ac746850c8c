"""Parse a SentencePiece model file into lookup arrays for Viterbi search."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import find_sorted, lengths_to_offsets

WORD_BOUNDARY_MARKER = "▁"
HASH_BASE = 0x9E3779B97F4A7C15
NO_PIECE = -1

_HASH_FILTER_BITS = 19

# Piece types, model types and field numbers from the SentencePiece protobuf schema.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _ADDS_PREFIX = 3, 3


@dataclass(frozen=True)
class MergeHistories:
    """The BPE merge states that build each piece from its characters, starting at `offsets[id]`.

    Each state stores its first and last symbol and the score of the next merge (-inf for the final state).
    """

    offsets: np.ndarray
    first: np.ndarray
    last: np.ndarray
    next_score: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """Lookup arrays for a SentencePiece vocabulary.

    `keys` holds the sorted hashes of the matchable pieces and `key_ids` their ids. Other per-piece arrays are indexed
    by id. `surfaces` holds the decoded bytes of all pieces twice: the regular forms, then the start-of-text forms.
    """

    keys: np.ndarray
    key_ids: np.ndarray
    sieve: np.ndarray
    hashes: np.ndarray
    shifts: np.ndarray
    scores: np.ndarray
    longest: int
    unknown_id: int
    byte_ids: np.ndarray | None
    merges: MergeHistories | None
    surfaces: pa.Array
    marks_start_words: bool
    line_breaks_end_words: bool

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or NO_PIECE. A hash filter skips the binary search for most misses."""
        ids = np.full(hashes.shape, NO_PIECE)
        is_candidate = self.sieve[_hash_filter_indices(hashes)]
        key_indices = find_sorted(self.keys, hashes[is_candidate])
        ids[is_candidate] = np.where(
            key_indices < 0, NO_PIECE, self.key_ids[key_indices]
        )
        return ids


def read_model(serialized: bytes) -> PieceModel:
    """Parse a serialized unigram or BPE model. User-defined and unused pieces are not supported."""
    pieces = []
    specs = {_TRAINER: {}, _NORMALIZER: {}}
    for field_number, message in _fields(serialized):
        if field_number == _PIECES:
            pieces.append(dict(_fields(message)))
        elif field_number in specs:
            specs[field_number].update(_fields(message))
    texts = [piece[_TEXT].decode() for piece in pieces]
    types = [piece.get(_TYPE, _NORMAL) for piece in pieces]
    scores = [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    model_type = specs[_TRAINER].get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or not {
        _NORMAL,
        _UNKNOWN,
        _CONTROL,
        _BYTE,
    }.issuperset(types):
        raise ValueError(
            "Only unigram and BPE models without user-defined or unused pieces are supported."
        )

    vocab = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if types[piece_id] == _NORMAL
    }
    byte_ids = {
        int(text[3:5], 16): piece_id
        for piece_id, text in enumerate(texts)
        if types[piece_id] == _BYTE
    }
    hashes = np.array([_hash(text) for text in texts], np.uint64)
    key_ids = np.array(sorted(vocab.values(), key=hashes.__getitem__))
    adds_prefix = bool(specs[_NORMALIZER].get(_ADDS_PREFIX, True))
    start_forms = [
        text.removeprefix(WORD_BOUNDARY_MARKER) if adds_prefix else text
        for text in texts
    ]
    return PieceModel(
        keys=hashes[key_ids],
        key_ids=key_ids,
        sieve=np.bincount(
            _hash_filter_indices(hashes[key_ids]), minlength=2**_HASH_FILTER_BITS
        )
        > 0,
        hashes=hashes,
        shifts=np.array(
            [pow(HASH_BASE, len(text), 2**64) for text in texts], np.uint64
        ),
        scores=np.array(scores),
        longest=max(map(len, vocab)),
        unknown_id=types.index(_UNKNOWN),
        byte_ids=(
            np.array([byte_ids[byte] for byte in range(256)]) if byte_ids else None
        ),
        merges=(
            _build_merge_histories(texts, vocab, scores, types.index(_UNKNOWN))
            if model_type == _BPE
            else None
        ),
        surfaces=pa.array(map(_surface, texts + start_forms, types * 2), pa.binary()),
        marks_start_words=not any(
            WORD_BOUNDARY_MARKER in text.lstrip(WORD_BOUNDARY_MARKER) for text in vocab
        ),
        line_breaks_end_words=bool(byte_ids)
        and not any("\n" in text for text in vocab),
    )


def _hash(text: str) -> int:
    value = 0
    for char in text:
        value = (value * HASH_BASE + ord(char) + 1) % 2**64
    return value


def _hash_filter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes * HASH_BASE >> 64 - _HASH_FILTER_BITS).view(np.int64)


def _surface(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(text[3:5])
    return {
        _NORMAL: text.replace(WORD_BOUNDARY_MARKER, " "),
        _UNKNOWN: " ⁇ ",
        _CONTROL: "",
    }[kind].encode()


def _build_merge_histories(
    texts: list[str], vocab: dict[str, int], scores: list[float], unknown_id: int
) -> MergeHistories:
    scores_by_text = {text: scores[piece_id] for text, piece_id in vocab.items()}

    def iter_merge_states(symbols: list[str]) -> Iterator[tuple]:
        while True:
            pair_scores = [
                scores_by_text.get(left + right, -np.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(pair_scores, default=-np.inf)
            yield vocab.get(symbols[0], unknown_id), vocab.get(
                symbols[-1], unknown_id
            ), best_score
            if best_score == -np.inf:
                break
            i = pair_scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    histories = []
    for text in texts:
        symbols = list(text) if text in vocab else [text]
        states = list(iter_merge_states(symbols))
        histories.append(states if len(symbols) == 1 else [])
    first, last, next_score = zip(
        *(state for states in histories for state in states), strict=True
    )
    return MergeHistories(
        lengths_to_offsets(list(map(len, histories))),
        np.array(first),
        np.array(last),
        np.array(next_score),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size

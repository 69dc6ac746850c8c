"""SentencePiece encoding and decoding of whole documents, without a shuffle.

Token ids match the SentencePiece library for unigram and BPE models. The library is used only to normalize the text,
which is then split into words. Each task tokenizes its distinct words with batched Viterbi search (see `viterbi`).

Nulls are preserved, empty text yields no ids, duplicate rows are kept, and other columns are ignored. As in the
library, decoding turns the word boundary marker ▁ into a space, so text containing it does not round-trip.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from quotemill.llm.arrays import (
    binary_column,
    flatten_bytes,
    split_batches_by_bytes,
    lengths_to_offsets,
    slice_by_weight,
)
from quotemill.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel, read_model
from quotemill.llm.viterbi import encode_words
from quotemill.llm.word_cache import WordCache

_ID_BATCH_SIZE = 1 << 19


def encode_pieces(
    documents: DataFrame, model_file: str, verify: bool = False
) -> DataFrame:
    """Encode each row to (doc_id, ids), without control tokens. The model file is read on the driver.

    With `verify`, the ids are decoded in the same pass, and `round_trips` reports whether the result matches the input.
    """
    serialized = Path(model_file).read_bytes()
    model = read_model(serialized)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = SentencePieceProcessor(model_proto=serialized)
        cache = WordCache(partial(encode_words, model))
        for batch in split_batches_by_bytes(batches, "text"):
            texts = batch["text"]
            data, offsets = flatten_bytes(
                pa.array(
                    [normalizer.normalize(text or "") for text in texts.to_pylist()]
                )
            )
            ids = _propagate_nulls(
                texts, cache.encode(data, offsets, _word_starts(model, data))
            )
            verification = (
                {
                    "round_trips": pc.equal(_decode_ids(model, ids), texts).fill_null(
                        True
                    )
                }
                if verify
                else {}
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids} | verification
            )

    schema = "doc_id long, ids array<int>" + (", round_trips boolean" if verify else "")
    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode, schema
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode (doc_id, ids) rows to (doc_id, text).

    Null and out-of-vocabulary ids decode as the unknown piece. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = read_model(Path(model_file).read_bytes())

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_weight(_lengths(batch["ids"]), _ID_BATCH_SIZE):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "text": _decode_ids(model, batch["ids"][rows]),
                    }
                )

    return encoded.select(col("doc_id").cast("long"), "ids").mapInArrow(
        decode, "doc_id long, text string"
    )


def _word_starts(model: PieceModel, data: np.ndarray) -> np.ndarray:
    """Return a mask of split points that no piece in this model crosses: word marker run starts and line boundaries."""
    is_start = np.zeros(len(data), bool)
    if model.marks_start_words:
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        is_start[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_start[3:] &= ~is_start[:-3]
    if model.line_breaks_end_words:
        is_start[1:] |= (data[1:] == ord("\n")) | (data[:-1] == ord("\n"))
    return is_start


def _decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    vocab_size = len(model.scores)
    offsets = lengths_to_offsets(_lengths(id_lists))
    ids = np.asarray(id_lists.flatten().fill_null(model.unknown_id))
    ids = np.where((ids >= 0) & (ids < vocab_size), ids, model.unknown_id)
    nonempty_indices = np.append(
        np.flatnonzero(np.asarray(pc.binary_length(model.surfaces))[ids]), len(ids)
    )
    first_nonempty = nonempty_indices[np.searchsorted(nonempty_indices, offsets[:-1])]
    ids[first_nonempty[first_nonempty < offsets[1:]]] += vocab_size
    data, piece_offsets = flatten_bytes(model.surfaces.take(ids))
    texts = binary_column(data, piece_offsets[offsets]).to_pylist()
    return _propagate_nulls(
        id_lists,
        pa.array([text.decode(errors="replace") for text in texts], pa.string()),
    )


def _lengths(lists: pa.Array) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists).fill_null(0))


def _propagate_nulls(source: pa.Array, result: pa.Array) -> pa.Array:
    if not source.null_count:
        return result
    return result.take(
        pa.array(np.arange(len(source)), mask=np.asarray(source.is_null()))
    )

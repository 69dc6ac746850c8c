"""Tokenize documents with a Hugging Face `tokenizers` file.

A plain byte-level BPE tokenizer never merges across words, so each task encodes only its distinct words and uses
tiktoken for the ordinary ones, which gives the same ids several times faster. Other tokenizers encode the full texts.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tiktoken import Encoding
from tokenizers import Tokenizer

from quotemill.llm.arrays import flatten_bytes, split_batches_by_bytes
from quotemill.llm.word_cache import WordCache

_ENCODE_BATCH_SIZE = 512
_PUNCTUATION = ".,;:!?"

# The byte-level pre-tokenizer regex, and words whose characters it classifies the same in every Unicode version.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_ORDINARY_WORD = f"^[ 0-9A-Za-zÀ-ɏА-я{_PUNCTUATION}]+$"

# Byte-level tokenizers map non-printable Latin-1 bytes to code points starting at 256.
_CODEPOINT_TO_BYTE = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 256))


def tokenize(
    documents: DataFrame, tokenizer_file: str, special_as_text: bool = False
) -> DataFrame:
    """Return doc_id and token `ids` for each row, without inserting special tokens, truncating or padding.

    A null text yields an empty array. The tokenizer file is read on the driver. As in `tokenizers`, a special token
    that appears literally in a text is encoded as its own id, unless `special_as_text` is set.
    """
    return map_token_ids(
        documents,
        tokenizer_file,
        lambda batch: batch,
        "doc_id long, ids array<int>",
        special_as_text,
    )


def map_token_ids(
    documents: DataFrame,
    tokenizer_file: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    special_as_text: bool = False,
) -> DataFrame:
    """Like `tokenize`, but apply `transform` to each batch in the same pass to avoid a second Python worker."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _merge_ranks(tokenizer_json))
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_bytes(batches, "text"):
            encoder = encoder or _build_encoder(
                *tokenizer_broadcast.value, special_as_text
            )
            yield transform(
                pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": encoder(batch["text"])}
                )
            )

    texts = documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    return texts.mapInArrow(encode, schema)


def _build_encoder(
    tokenizer_json: str, ranks: dict | None, special_as_text: bool
) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text
    if ranks is None:
        return lambda texts: pa.array(
            [_ids(tokenizer, text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )
    encoding = Encoding(
        "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    cache = WordCache(partial(_encode_words, tokenizer, encoding))

    def encode_with_cache(texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        return cache.encode(data, offsets, _word_starts(data))

    return encode_with_cache


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_words(
    tokenizer: Tokenizer, encoding: Encoding, words: pa.Array
) -> pa.ListArray:
    is_ordinary = np.asarray(pc.match_substring_regex(words, _ORDINARY_WORD))
    chunks = []
    for start in range(0, len(words), _ENCODE_BATCH_SIZE):
        batch_slice = slice(start, start + _ENCODE_BATCH_SIZE)
        flagged_words = zip(
            words[batch_slice].to_numpy(zero_copy_only=False),
            is_ordinary[batch_slice].tolist(),
            strict=True,
        )
        ids = [
            encoding.encode_ordinary(word) if ordinary else _ids(tokenizer, word)
            for word, ordinary in flagged_words
        ]
        chunks.append(pa.array(ids, pa.list_(pa.int32())))
    return pa.concat_arrays(chunks)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer always splits, regardless of wider context."""
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    # Non-ASCII whitespace starts with C2 or E1 to E3, so any other leading byte starts a visible character.
    starts_visible_char = is_visible_ascii | (data > 0xC2) & (
        (data < 0xE1) | (data > 0xE3)
    )
    ends_line = (data[1:] == ord("\n")) & is_visible_ascii[:-1]
    is_punctuation = np.logical_or.reduce(
        [data == byte for byte in _PUNCTUATION.encode()]
    )
    is_start = np.zeros(len(data), bool)
    is_start[:-1] = (data[:-1] == ord(" ")) & starts_visible_char[1:]
    is_start[1:] |= ends_line | is_punctuation[1:] & (
        (data[:-1] | 0x20) - ord("a") < 26
    )
    is_start[2:] |= ends_line[:-1] & starts_visible_char[2:]
    return is_start


def _merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Return tiktoken merge ranks (token bytes to id), or None if they may not reproduce the tokenizer's output.

    The outputs match if no token crosses a `_word_starts` boundary, ids increase in merge order, and each token's bytes
    encode back to that single token.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_bpe = (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and all(map(_is_isolated_token, config["added_tokens"]))
    )
    if not is_plain_bpe:
        return None
    vocabulary = model["vocab"]
    apply_bpe = Tokenizer.from_str(tokenizer_json).model.tokenize
    byte_tokens = [token for token in vocabulary if len(token) == 1]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    is_increasing = all(
        vocabulary[earlier] < vocabulary[later]
        for earlier, later in pairwise(merged_tokens)
    )
    if (
        len(byte_tokens) != 256
        or not is_increasing
        or any(len(apply_bpe(token)) > 1 for token in merged_tokens)
    ):
        return None
    return {
        token.translate(_CODEPOINT_TO_BYTE).encode("latin-1"): vocabulary[token]
        for token in byte_tokens + merged_tokens
    }


def _is_isolated_token(added_token: dict) -> bool:
    """Check that an added token always lies within one word and prevents that word from matching `_ORDINARY_WORD`."""
    has_delimiter = not set(added_token["content"]).isdisjoint(f" \n{_PUNCTUATION}")
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return not (
        has_delimiter
        or is_context_sensitive
        or re.match(_ORDINARY_WORD, added_token["content"])
    )

import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm import queries
from quotemill.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_sum_of_squares,
)
from quotemill.llm.tokens import tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import table

BYTE_BPE_TOKENIZER_FILE = queries.tokenizer_file("byte_bpe_50k.json")


def token_ids(texts, tokenizer_path=BYTE_BPE_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert [piece.offset for piece in sequence] == [
            0,
            *accumulate(piece.length for piece in sequence[:-1]),
        ]
    return [sum(piece.length for piece in sequence) for sequence in sequences.values()]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(14)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 500),
        " a" * 63,
        *(generate_text(rng, rng.randint(1, 5)) for _ in range(400)),
    ]
    return [*enumerate(texts), (None, "no id"), (3, "word"), (3, "another")]


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(sizes):
    def sum_of_squares(levels):
        return sum(
            count**2 for level, count in Counter(levels).items() if 0 < level < 12
        )

    bins = pack_sum_of_squares(sizes, 12)
    bin_by_item = {item: i for i, items in enumerate(bins) for item in items}
    levels = [0] * (len(bins) + 1)
    for item, size in enumerate(sizes):
        feasible_bins = [i for i, level in enumerate(levels) if level + size <= 12]
        candidates = [
            [*levels[:i], levels[i] + size, *levels[i + 1 :]] for i in feasible_bins
        ]
        levels[bin_by_item[item]] += size
        assert levels in candidates and sum_of_squares(levels) == min(
            map(sum_of_squares, candidates)
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokenize_matches_full_text_encoding(spark, name):
    rng = random.Random(15)
    tokenizer_path = queries.tokenizer_file(name)
    fragments = [
        *"   \n\n\t\r\x1c\x85\xa0  　aé漢😀1.,!s'",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)),
    ]
    assert collect_sorted_tuples(
        tokenize(documents(spark, enumerate(texts)), tokenizer_path)
    ) == list(enumerate(token_ids(texts, tokenizer_path)))


@pytest.mark.parametrize("max_padding", [0, 64])
def test_every_token_is_packed_exactly_once(spark, rows, max_padding):
    options = {"length": 64, "max_padding": max_padding, "lane_bytes": 50_000}
    pieces = pack_documents(
        documents(spark, rows), BYTE_BPE_TOKENIZER_FILE, **options
    ).collect()
    packed = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded = zip(rows, token_ids(text for _, text in rows), strict=True)
    assert packed == Counter(
        (row[0], len(ids) + 1, *indexed_token)
        for row, ids in encoded
        for indexed_token in enumerate([*ids, 0])
    )
    assert max(get_sequence_lengths(pieces)) == 64
    if max_padding:
        assert (
            all(piece.start % 64 == 0 for piece in pieces)
            and np.mean(get_sequence_lengths(pieces)) > 60
        )
    else:
        assert sum(length < 64 for length in get_sequence_lengths(pieces)) <= 3


def test_packing_is_independent_of_input_order_and_partitioning(spark, rows):
    input_dfs = documents(spark, rows), documents(spark, rows[::-1]).coalesce(1)
    first_df, second_df = (
        pack_documents(df, BYTE_BPE_TOKENIZER_FILE, 64) for df in input_dfs
    )
    assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df)


def test_sequences_are_padded_to_target_length(spark):
    docs_df = documents(spark, [(1, "one two"), (2, None)])
    pieces_df = pack_documents(
        docs_df, BYTE_BPE_TOKENIZER_FILE, length=8, end_id=7, max_padding=0
    )
    [sequence] = assemble_sequences(pieces_df, length=8, pad_id=70_000).collect()
    tokens_by_doc = {1: [*token_ids(["one two"])[0], 7], 2: [7]}
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *sum(map(tokens_by_doc.get, sequence.doc_ids), []),
        *[70_000] * 4,
    ]
    assert pack_documents(documents(spark, []), BYTE_BPE_TOKENIZER_FILE).isEmpty()


def test_packed_pieces_query_has_valid_checksums_and_low_padding(spark, folder):
    texts = {row["doc_id"]: row["text"] for row in table(folder, "documents")}
    tokens_by_doc = {
        doc_id: np.array([*ids, 0], "<u4")
        for doc_id, ids in zip(texts, token_ids(texts.values()), strict=True)
    }
    pieces = queries.packed_pieces(spark, folder).collect()
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
    assert (
        sum(get_sequence_lengths(pieces)) == sum(map(len, tokens_by_doc.values()))
        and np.mean(get_sequence_lengths(pieces)) > 1016
    )

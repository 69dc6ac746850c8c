import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import anchors, queries
from quotemill.llm.arrays import flatten_bytes
from quotemill.llm.repeats import remove_repeats, find_repeated_spans, strip_repeats
from quotemill.llm.run_index import RunIndex, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import table

small_alphabet_bytes = st.lists(
    st.sampled_from(b"ab\x00\xff"), min_size=1, max_size=300
).map(bytes)


def brute_force_repeats(rows, window=50):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for start in range(0 if doc_id is None else len(data) - window + 1):
            if first_doc_by_window[data[start : start + window]] < doc_id:
                removed_mask[start : start + window] = True
        span_count = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        results.append(
            (
                doc_id,
                len(data),
                removed_mask.sum(),
                span_count,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return sort_rows(results)


def make_repetitive_corpus():
    rng = random.Random(1)
    original = generate_text(rng, 12)
    passage = generate_text(rng, 2)
    long_text = generate_text(rng, 2500)
    texts = [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(30)]
    texts += [
        f"{generate_text(rng, 1)} {passage} {generate_text(rng, 1)}" for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[70_000:],
        "ab" * 900,
        "ba" * 40,
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
    ]
    rng.shuffle(texts)
    unrelated_text = generate_text(rng, 3)
    edge_case_rows = [
        (None, original),
        (None, unrelated_text),
        (900, unrelated_text),
        (900, unrelated_text),
        (900, unrelated_text + "!"),
        (-5, passage),
    ]
    return [*enumerate(texts), *edge_case_rows]


@given(small_alphabet_bytes)
def test_suffixes_are_sorted(data):
    text = [*(byte + 1 for byte in data), 0]
    assert suffix_array(np.array(text, np.int16)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(small_alphabet_bytes, max_size=3),
    st.lists(small_alphabet_bytes, min_size=1, max_size=3),
    st.integers(1, 20),
)
def test_matching_statistics_return_longest_match_and_position(
    texts, patterns, max_length
):
    index = RunIndex(*flatten_bytes(pa.array(texts, pa.binary())))
    lengths, positions = index.matching_statistics(
        *flatten_bytes(pa.array(patterns)), max_length
    )
    suffixes = [
        pattern[start : start + max_length]
        for pattern in patterns
        for start in range(len(pattern))
    ]
    for suffix, length, position in zip(suffixes, lengths, positions, strict=True):
        assert length == sum(
            any(suffix[:size] in text for text in texts)
            for size in range(1, len(suffix) + 1)
        )
        assert b"|".join(texts)[position : position + length] == suffix[:length]


def test_duplicate_texts_add_at_most_two_runs():
    text = generate_text(random.Random(2), 40)
    baseline_runs, runs_with_duplicates = (
        RunIndex(*flatten_bytes(pa.array([text] * copies))).run_count
        for copies in (1, 50)
    )
    assert runs_with_duplicates <= baseline_runs + 2


@pytest.mark.parametrize("options", [{}, {"window": 9, "block_bytes": 200_000}])
def test_remove_repeats_matches_brute_force(spark, options):
    rows = make_repetitive_corpus()
    assert collect_sorted_tuples(
        remove_repeats(documents(spark, rows), **options)
    ) == brute_force_repeats(rows, options.get("window", 50))


def test_hash_collisions_do_not_change_results(spark, monkeypatch):
    original_scramble = anchors.scramble
    monkeypatch.setattr(
        anchors, "scramble", lambda values: original_scramble(values) >> 52
    )
    rows = [row for row in make_repetitive_corpus()[:60] if len(row[1] or "") < 1000]
    assert collect_sorted_tuples(
        remove_repeats(documents(spark, rows))
    ) == brute_force_repeats(rows)


def test_each_span_references_an_earlier_source_document(spark):
    texts = dict(make_repetitive_corpus()[:80])
    spans = find_repeated_spans(documents(spark, texts.items())).collect()
    assert spans
    for (doc_id, _), start, _, source_id in spans:
        assert (
            source_id < doc_id
            and texts[doc_id].encode()[start : start + 50] in texts[source_id].encode()
        )


def test_frequent_passage_is_distributed_across_shards(spark):
    select_exprs = (
        "id AS doc_id",
        "id AS text_hash",
        "0L AS start",
        "binary(sha2('', 256)) AS bytes",
    )
    duplicates_df = spark.range(5000).selectExpr(*select_exprs)
    shard_counts = (
        anchors.AnchorSelector(50, 32, seed=0, blocks=4, shards=16)
        .route(duplicates_df)
        .groupBy("shard")
        .count()
        .collect()
    )
    assert len(shard_counts) == 16 and max(count for _, count in shard_counts) < 500


def test_strip_repeats_preserves_utf8_boundaries_and_columns(spark):
    shared = "s" * 30 + "t" * 30
    rows = [
        (1, f"é{shared}é"),
        (2, f"aĩ{shared}èb"),
        (3, f"é{shared}é"),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    stripped_df = strip_repeats(docs_df)
    assert stripped_df.columns == docs_df.columns
    assert collect_sorted_tuples(stripped_df.select("doc_id", "text")) == [
        rows[0],
        (2, "ab"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(remove_repeats(documents(spark, []))) == []


def test_repeated_passages_query_matches_brute_force(spark, data_root):
    folder = str(data_root / "sf0.001")
    expected = brute_force_repeats(
        [(row["doc_id"], row["text"]) for row in table(folder, "documents")]
    )
    expected_hashed = [(*row[:4], sha256(row[4]).hexdigest()) for row in expected]
    assert (
        collect_sorted_tuples(queries.repeated_passages(spark, folder))
        == expected_hashed
    )

import random
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest

from quotemill.llm import noisy_or, queries
from quotemill.llm.toxicity import (
    drop_toxic,
    offending_sentences,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    collect_sorted_tuples,
    words,
)
from tests.support import table

# Made-up words that stand in for insults.
INSULTS = ["xqoth", "yxxwib", "Qujax", "wozzq"]


def make_labelled_texts(rng, count):
    """Yield (text, toxic sentence or None) pairs. Every fifth text has one toxic sentence among benign ones."""
    for i in range(count):
        toxic_sentence = (
            " ".join([*words(rng, 3), rng.choice(INSULTS), *words(rng, 3)])
            if i % 5 == 0
            else None
        )
        yield f"{generate_text(rng, rng.randint(1, 8))}\n{toxic_sentence or words(rng, 1)[0]}! {generate_text(rng, 3)}", toxic_sentence


@pytest.fixture(scope="module")
def training(spark):
    examples = list(make_labelled_texts(random.Random(16), 1500))
    docs_df = documents(
        spark,
        [
            *enumerate(text for text, _ in examples),
            (None, "xqoth"),
            (2000, None),
            (2001, ""),
        ],
    )
    labels = [
        (doc_id, int(toxic_sentence is not None))
        for doc_id, (_, toxic_sentence) in enumerate(examples)
    ]
    edge_case_labels = [*labels[:9], (None, 1), (3, None), (2000, 1), (2001, 1)]
    return docs_df, make_df(spark, labels + edge_case_labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_model_trained_on_document_labels_finds_unseen_toxic_sentences(spark, model):
    held_out = list(make_labelled_texts(random.Random(17), 300))
    flagged_df = offending_sentences(
        documents(spark, enumerate(text for text, _ in held_out)), model
    )
    expected = [
        (doc_id, toxic_sentence)
        for doc_id, (_, toxic_sentence) in enumerate(held_out)
        if toxic_sentence
    ]
    assert collect_sorted_tuples(flagged_df.select("doc_id", "sentence")) == expected


def test_document_length_does_not_affect_classification(spark, model):
    long_text = generate_text(random.Random(18), 3000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (20, long_text),
        (20, long_text),
        (20, f"{long_text} «XQOTH»"),
    ]
    docs_df = documents(spark, rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        map(tuple, filtered_df.select("doc_id", "text").collect()), key=repr
    ) == sorted(rows[:-1], key=repr)
    assert (
        collect_sorted_tuples(
            score_toxicity(docs_df, model)
            .filter("doc_id < 3")
            .select("score", "offending")
        )
        == [(0.0, [])] * 3
    )


def test_benign_sentence_scores_do_not_accumulate_with_uncertain_model(spark, model):
    sentence = "Kalo minu peso. "
    docs_df = documents(
        spark,
        enumerate([sentence, sentence * 200_000, sentence * 200_000 + INSULTS[0]]),
    )
    scored_df = score_toxicity(docs_df, replace(model, bias=-4.0)).select(
        "doc_id", "is_toxic", "score"
    )
    short_result, long_result, toxic_result = (
        row[1:] for row in collect_sorted_tuples(scored_df)
    )
    assert short_result == long_result and not long_result[0] and toxic_result[0]


def test_noisy_or_combines_high_probabilities_with_max_of_low_ones():
    probabilities = np.array([0.4, 0.4, 0.01, 0.02, 0.03])
    doc_indices = np.array([0, 0, 0, 0, 2])
    assert noisy_or.combine_hazards(
        -np.log1p(-probabilities), doc_indices, 3
    ) == pytest.approx([1 - 0.6 * 0.6 * 0.98, 0, 0.03])


def test_training_is_deterministic_with_sample_limits(training):
    docs_df, labels_df = training
    sample_limits = {"sample_rows": 400, "sample_bytes": 150_000}
    first_model, second_model = (
        train_toxicity(df, labels_df, **sample_limits)
        for df in (docs_df, docs_df.coalesce(1))
    )
    assert np.array_equal(first_model.weights, second_model.weights) and len(
        first_model.weights
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(2001, 1)]])
def test_model_without_usable_training_data_flags_no_documents(spark, training, labels):
    untrained_model = train_toxicity(
        training[0], make_df(spark, labels, "doc_id long, toxic int")
    )
    assert (
        score_toxicity(training[0], untrained_model)
        .filter("is_toxic OR NOT score BETWEEN 0 AND 1")
        .isEmpty()
    )
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()


def test_toxicity_scores_query_predicts_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, folder).collect()
    }
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    held_out = [
        row for row in table(folder, "labels") if scores[row["doc_id"]].held_out
    ]
    outcomes = [(row["toxic"], scores[row["doc_id"]].predicted) for row in held_out]
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives > 9 * false_negatives and true_positives > 9 * false_positives

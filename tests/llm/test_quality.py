import random

import duckdb
import numpy as np
import pytest

from quotemill.llm import queries
from quotemill.llm.quality import (
    ABSTAIN,
    AGAINST,
    FOR,
    RULES,
    Rule,
    drop_low_quality,
    fit_vote_model,
    score_quality,
    compute_text_signals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import table

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_counts(docs_df):
    conn = duckdb.connect()
    conn.register("documents", docs_df.toArrow())
    return collect_sorted_tuples(
        conn.sql(queries.statement("base_quality_counts")).to_arrow_table()
    )


def make_mixed_quality_corpus():
    """Return clean documents (IDs below 200) followed by deliberately corrupted ones."""
    rng = random.Random(4)
    clean_texts = [generate_text(rng, 12) for _ in range(260)]
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:30] * 40,
    ]
    return list(
        enumerate(
            clean_texts[:200]
            + [corruptions[i % 3](text) for i, text in enumerate(clean_texts[200:])]
        )
    )


def test_base_counts_match_sql_on_edge_cases(spark):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b c d",
        "x\nx\n x\n\n\n \n \nx\r\n#*$%&|<>",
        generate_text(rng, 4000),
    ]
    texts += ["".join(rng.choices("ab \n", k=rng.randrange(200))) for _ in range(100)]
    docs_df = documents(
        spark, [*enumerate(texts), (None, "no id"), (3, "word"), (3, "word")]
    )
    assert collect_sorted_tuples(
        score_quality(docs_df).select(BASE_COLUMNS)
    ) == base_counts(docs_df)


def test_vote_model_estimates_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(6)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random((20_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((20_000, 5)) < accuracies), FOR, AGAINST)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_vote_model(
        make_df(spark, [(row,) for row in votes.tolist()], "votes array<int>"), 5
    )
    assert [model.accuracy(rule) for rule in range(5)] == pytest.approx(
        accuracies, abs=0.02
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_drops_low_quality_documents_despite_noisy_rule(spark):
    docs_df = documents(spark, make_mixed_quality_corpus())
    noisy_rule = Rule("coin", "n_letters % 2 = 0", "true")
    filtered_df = drop_low_quality(docs_df, rules=(*RULES, noisy_rule))
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(200)
    ]


@pytest.mark.parametrize(
    ("ids", "verdict"), [(range(200), True), (range(200, 260), False), (range(0), None)]
)
def test_single_class_corpus_is_classified_correctly(spark, ids, verdict):
    rows = [row for row in make_mixed_quality_corpus() if row[0] in ids]
    assert collect_sorted_tuples(
        score_quality(documents(spark, rows)).select("kept")
    ) == [(verdict,)] * len(ids)


def test_text_signals_plan_has_no_python_udf_or_shuffle(spark, folder):
    plan = (
        compute_text_signals(queries.table(spark, folder, "documents"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_quality_verdicts_query_matches_base_counts_and_labels(spark, folder):
    verdicts_df = queries.quality_verdicts(spark, folder)
    assert collect_sorted_tuples(verdicts_df.select(BASE_COLUMNS)) == base_counts(
        queries.table(spark, folder, "documents")
    )
    predictions = dict(
        verdicts_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = [row for row in table(folder, "labels") if row["doc_id"] in predictions]
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in labels]) > 0.98
    )

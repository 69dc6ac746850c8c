"""Weakly supervised quality filtering using only built-in DataFrame functions.

Each rule votes for a document, votes against it, or abstains. No labels are needed: expectation-maximization (EM)
estimates each rule's vote probabilities on good and bad documents (Dawid and Skene, 1979), and each document is scored
by its posterior probability of being good. Unlike in an all-must-pass filter, an unreliable rule can be outvoted.

The text is scanned once. EM runs on the counts of distinct vote patterns (at most 3 ** number of rules), and only two
numbers per rule and vote are collected to the driver.

Words are split on ASCII whitespace. Null text has no words and fails like any other short text. Duplicate rows are
counted separately, and only the doc_id and text columns are read.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from quotemill.functions.columns import double
from quotemill.llm.frames import (
    document_key,
    let,
    checkpoint_to_scratch,
    exclude_documents,
)

AGAINST, ABSTAIN, FOR = 0, 1, 2

_SPACE = r"\x20\x09-\x0D"

# Priors: every rule's three vote probabilities on good and bad documents, and the fraction of good documents.
_ON_GOOD = (0.001, 0.099, 0.9)
_ON_BAD = (0.25, 0.1, 0.65)
_GOOD_SHARE = 0.8

# Prior strength as a document pseudo-count. Keeps the "bad" class from drifting on a small or entirely clean corpus.
_PRIOR_WEIGHT = 20.0


@dataclass(frozen=True)
class Rule:
    """A labeling rule with two SQL predicates over `compute_text_signals` columns. Abstains if neither is true."""

    name: str
    votes_against: str
    votes_for: str

    def vote(self) -> Column:
        return (
            when(expr(self.votes_against), AGAINST)
            .when(expr(self.votes_for), FOR)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.25 * n_words", "n_symbols < 0.1 * n_words"),
    Rule("letters", "n_letters < 0.75 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule(
        "letterless_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.1 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.2 * n_letters"),
    Rule(
        "exclamations",
        "n_exclamations > 0.25 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
        "word_chars < 10 * n_words",
    ),
    Rule(
        "repeated_words",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.3 * n_words",
    ),
    Rule("stutter", "n_stutters > 0.2 * n_words", "n_stutters < 0.1 * n_words"),
    Rule(
        "repeated_lines", "n_dup_lines > 0.5 * n_lines", "n_dup_lines < 0.3 * n_lines"
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """Dawid-Skene parameters: the fraction of good documents and each rule's class-conditional vote probabilities."""

    good_share: float
    on_good: tuple[tuple[float, ...], ...]
    on_bad: tuple[tuple[float, ...], ...]

    def accuracy(self, rule_index: int) -> float:
        """Return a rule's estimated accuracy, excluding abstentions."""
        good_probs = self.on_good[rule_index]
        bad_probs = self.on_bad[rule_index]
        p_correct = (
            self.good_share * good_probs[FOR]
            + (1 - self.good_share) * bad_probs[AGAINST]
        )
        p_incorrect = (
            self.good_share * good_probs[AGAINST]
            + (1 - self.good_share) * bad_probs[FOR]
        )
        return p_correct / (p_correct + p_incorrect)

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior_per_rule = log(self.good_share / (1 - self.good_share)) / len(
            self.on_good
        )
        weight_literals = (
            ", ".join(
                double(prior_per_rule + log(p_good / p_bad))
                for p_good, p_bad in zip(*probs, strict=True)
            )
            for probs in zip(self.on_good, self.on_bad, strict=True)
        )
        weights = expr(
            f"array({', '.join(f'array({literals})' for literals in weight_literals)})"
        )
        vote_weights = zip_with(
            weights, votes, lambda rule_weights, vote: rule_weights[vote]
        )
        return 1 / (
            1
            + exp(-aggregate(vote_weights, lit(0.0), lambda acc, weight: acc + weight))
        )


def compute_text_signals(documents: DataFrame) -> DataFrame:
    """Return each row's document_key and the text statistics used by the rules.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    `n_repeat_words` counts words covered by a word trigram that occurs more than once in the text, and `n_stutters`
    counts words equal to the previous word.
    """
    text = coalesce(col("text"), lit(""))

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    signals = documents.select(
        document_key().alias("document_key"),
        let(regexp_extract_all(text, lit(f"[^{_SPACE}]+"), 0), _word_counts).alias(
            "words"
        ),
        let(lines, _line_counts).alias("lines"),
        _counts_struct(
            n_symbols=count_chars("#*$%&|<>"),
            n_letters=count_chars(r"\p{L}\p{M}"),
            n_capitals=count_chars(r"\p{Lu}"),
            n_exclamations=count_chars("!"),
            n_letterless_words=regexp_count(
                text, lit(rf"(?<![^{_SPACE}])[^\p{{L}}{_SPACE}]++(?![^{_SPACE}])")
            ),
        ).alias("signs"),
    )
    return signals.select("document_key", "words.*", "lines.*", "signs.*")


def fit_vote_model(
    votes: DataFrame, rule_count: int, max_steps: int = 50, tolerance: float = 1e-3
) -> VoteModel:
    """Fit the model to the `votes` array column with EM, until all vote probabilities converge within `tolerance`."""
    pattern_counts = checkpoint_to_scratch(votes.groupBy("votes").count()).coalesce(1)
    model = VoteModel(_GOOD_SHARE, (_ON_GOOD,) * rule_count, (_ON_BAD,) * rule_count)
    for _ in range(max_steps):
        prev_model = model
        model = _em_step(model, pattern_counts)
        pairs = zip(
            prev_model.on_good + prev_model.on_bad,
            model.on_good + model.on_bad,
            strict=True,
        )
        if all(
            abs(old - new) < tolerance
            for pair in pairs
            for old, new in zip(*pair, strict=True)
        ):
            break
    return model


def score_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's doc_id, `compute_text_signals` columns, base_failed, votes, quality_probability and kept.

    A document fails the base filter if it has fewer than `min_words` words or more than half of them are repeated.
    It is kept if it passes the base filter and its probability is at least `min_probability`. Documents that fail the
    base filter are excluded from model fitting.
    """
    base_failed = (col("n_words") < min_words) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    with_votes = checkpoint_to_scratch(compute_text_signals(documents)).select(
        "document_key.doc_id",
        "*",
        base_failed.alias("base_failed"),
        array(*map(Rule.vote, rules)).alias("votes"),
    )
    model = fit_vote_model(with_votes.filter("NOT base_failed"), len(rules))
    scored = with_votes.withColumn("quality_probability", model.posterior(col("votes")))
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """Drop the documents that `score_quality` rejects, preserving all input columns."""
    return exclude_documents(
        documents, score_quality(documents, **options).filter("NOT kept")
    )


def _em_step(model: VoteModel, pattern_counts: DataFrame) -> VoteModel:
    """Run one EM iteration: compute expected good and bad counts per vote pattern, then re-estimate the model."""
    expected = pattern_counts.withColumn(
        "good", col("count") * model.posterior(col("votes"))
    )
    rule_votes = expected.select(
        posexplode("votes").alias("rule", "vote"), "good", expr("count - good AS bad")
    )
    good_counts, bad_counts = ([[0.0] * 3 for _ in model.on_good] for _ in range(2))
    for rule_index, vote, n_good, n_bad in (
        rule_votes.groupBy("rule", "vote").sum("good", "bad").collect()
    ):
        good_counts[rule_index][vote], bad_counts[rule_index][vote] = n_good, n_bad
    return VoteModel(
        good_share=_smoothed_probabilities(
            (sum(good_counts[0]), sum(bad_counts[0])), (_GOOD_SHARE, 1 - _GOOD_SHARE)
        )[0],
        on_good=tuple(
            _smoothed_probabilities(counts, _ON_GOOD) for counts in good_counts
        ),
        on_bad=tuple(_smoothed_probabilities(counts, _ON_BAD) for counts in bad_counts),
    )


def _smoothed_probabilities(
    counts: Sequence[float], priors: Sequence[float]
) -> tuple[float, ...]:
    total = sum(counts) + _PRIOR_WEIGHT
    return tuple(
        (count + _PRIOR_WEIGHT * prior) / total
        for count, prior in zip(counts, priors, strict=True)
    )


def _counts_struct(**counts: Column) -> Column:
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _line_counts(lines: Column) -> Column:
    return _counts_struct(
        n_lines=size(lines), n_dup_lines=size(lines) - size(array_distinct(lines))
    )


def _word_counts(words: Column) -> Column:
    return _counts_struct(
        n_words=size(words),
        word_chars=length(array_join(words, "")),
        n_repeat_words=when(size(words) > 3, _count_repeated_words(words)).otherwise(0),
        n_stutters=size(F.filter(words, lambda word, i: word == get(words, i - 1))),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams, found by sorting the trigrams and comparing adjacent entries."""

    def build_trigram(i: Column) -> Column:
        return struct(
            concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("words"),
            i.alias("at"),
        )

    def find_duplicate_starts(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (trigram.words == get(trigrams, i - 1).words) | (
                trigram.words == get(trigrams, i + 1).words
            )

        return sort_array(F.filter(trigrams, is_duplicate).at)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(3))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    trigrams = sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram))
    return let(let(trigrams, find_duplicate_starts), count_covered_words)

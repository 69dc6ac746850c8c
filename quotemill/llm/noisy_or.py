"""Noisy-OR sentence model for toxicity: feature extraction, scoring and training from document labels.

A sentence is toxic with probability sigmoid(bias + the weights of its words and their stems), and a document is toxic
if any of its sentences is. Weights are sparse and non-negative, so benign text cannot offset toxic text. Only the
highest-scoring weak sentence in a document contributes, so length alone does not make a document toxic.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import (
    binary_column,
    find_sorted,
    flatten_bytes,
    concat_ranges,
    run_offsets,
    scramble,
)

_STEM_BYTES = range(4, 9)

# Maximum number of feature selection rounds, and the approximate number of false positives allowed per round.
_SCREENINGS, _CHANCE_FEATURES = 4, 1.0
_LEARNING_RATES, _FIRST_BIAS = (0.2, 0.04), -7.0
_LASSO, _RIDGE = 0.0025, 0.01

# Assumed fraction of incorrect labels, so that a few mislabelled documents cannot determine a weight.
_LABEL_NOISE = 0.002

# A sentence is weak if its toxicity probability is below 0.05.
_WEAK_HAZARD_THRESHOLD = -np.log1p(-0.05)


class Sentences(NamedTuple):
    """Tokenized sentences for a batch of texts. Each has at least one word, and words index the rows of `features`."""

    text: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    word_offsets: np.ndarray
    words: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SentenceModel:
    """Logistic sentence model, stored as sorted feature hashes, their weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def hazards(self, sentences: Sentences) -> np.ndarray:
        """Return -log(1 - p) for each sentence, where p is its toxicity probability."""
        word_weights = np.append(self.weights, 0.0)[
            find_sorted(self.features, sentences.features)
        ].sum(axis=1)
        return np.logaddexp(
            0,
            self.bias
            + np.add.reduceat(
                word_weights[sentences.words], sentences.word_offsets[:-1]
            ),
        )

    def scores(self, sentences: Sentences, num_texts: int) -> np.ndarray:
        return combine_hazards(self.hazards(sentences), sentences.text, num_texts)


def combine_hazards(
    hazards: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the noisy-OR of each text's sentences, counting only the highest-scoring of its weak sentences."""
    is_weak = hazards < _WEAK_HAZARD_THRESHOLD
    max_weak_hazards = np.zeros(num_texts)
    np.maximum.at(max_weak_hazards, text_idx[is_weak], hazards[is_weak])
    return 1 - np.exp(
        -max_weak_hazards
        - np.bincount(text_idx[~is_weak], hazards[~is_weak], num_texts)
    )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences at newlines and `.!?`. Words are runs of ASCII alphanumerics and non-ASCII bytes."""
    data, offsets = flatten_bytes(texts)
    is_word = (data > 0x7F) | ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word[1:] & is_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word & ~continues_word[:-1])
    stops = np.flatnonzero(is_word & ~continues_word[1:]) + 1

    is_break = np.append(
        (data == ord("\n"))
        | (data == ord("."))
        | (data == ord("!"))
        | (data == ord("?")),
        True,
    )
    is_break[offsets] = True
    word_offsets = np.searchsorted(starts, np.flatnonzero(is_break))
    word_offsets = word_offsets[run_offsets(word_offsets)[:-1]]
    sentence_starts = starts[word_offsets[:-1]]
    sentence_stops = stops[word_offsets[1:] - 1]
    text_idx = np.searchsorted(offsets, sentence_starts, "right") - 1

    words = binary_column(
        data[is_word], np.append(0, np.cumsum(stops - starts))
    ).dictionary_encode()
    normalized_words = pc.utf8_lower(
        pc.utf8_trim(words.dictionary.cast(pa.string()), "«»‹›“”„‘’‚¿¡…–— ")
    )
    features = _word_features(normalized_words)
    text_starts = offsets[text_idx]
    return Sentences(
        text_idx,
        sentence_starts - text_starts,
        sentence_stops - text_starts,
        word_offsets,
        np.asarray(words.indices),
        features,
    )


def fit(batches: list[tuple[Sentences, np.ndarray]], steps: int) -> SentenceModel:
    """Fit the model to batches of (sentences, document labels).

    Feature selection alternates with weight fitting. Each selection round excludes documents that the model already
    flags, so that rare kinds of toxicity can be detected once the common kinds are explained.
    """
    features = np.empty(0, np.uint64)
    model = _fit_weights(batches, features, steps)
    for iteration in range(_SCREENINGS):
        unflagged = [
            model.scores(sentences, len(labels)) <= (0.5 if iteration else 1)
            for sentences, labels in batches
        ]
        expanded_features = np.union1d(features, _select_features(batches, unflagged))
        if len(expanded_features) == len(features):
            break
        features, model = expanded_features, _fit_weights(
            batches, expanded_features, steps
        )
    return model


def _fit_weights(
    batches: list[tuple[Sentences, np.ndarray]], features: np.ndarray, steps: int
) -> SentenceModel:
    """Maximise the penalised likelihood of the document labels.

    Weights are trained with 50% dropout on the candidate sentences. Otherwise one known insult would explain a
    document's label, and its other insults would never be learned. The bias and a global scale are then fitted
    without dropout, so that benign sentences do not compensate for the dropped ones.
    """
    labels = np.concatenate([batch_labels for _, batch_labels in batches])
    doc_idx, rows, columns, featureless_counts = _find_candidate_sentences(
        batches, features
    )
    lasso = _LASSO * np.sqrt(len(labels))
    rng = np.random.default_rng(0)

    def compute_gradients(
        weight_sums: np.ndarray, bias: float, keep_mask: np.ndarray | bool
    ) -> tuple[np.ndarray, float]:
        """Return the loss gradients with respect to each candidate sentence's logit and to the bias."""
        hazards = np.logaddexp(0, bias + weight_sums) * keep_mask
        baseline_hazard = np.logaddexp(0, bias)
        doc_hazards = (
            np.bincount(doc_idx, hazards, len(labels))
            + featureless_counts * baseline_hazard
        )
        p_clean = (1 - 2 * _LABEL_NOISE) * np.exp(-doc_hazards)
        hazard_grad = p_clean * (
            (1 - labels) / (_LABEL_NOISE + p_clean)
            - labels / (1 - _LABEL_NOISE - p_clean)
        )
        logit_grad = hazard_grad[doc_idx] * -np.expm1(-hazards)
        return (
            logit_grad,
            logit_grad.sum()
            - hazard_grad @ featureless_counts * np.expm1(-baseline_hazard),
        )

    def compute_weight_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        weight_sums = np.bincount(rows, weights[columns], len(doc_idx))
        logit_grad, bias_grad = compute_gradients(
            weight_sums, bias, rng.random(len(weight_sums)) < 0.5
        )
        return np.append(
            np.bincount(columns, logit_grad[rows], len(features))
            + lasso
            + _RIDGE * weights,
            bias_grad,
        )

    weights, bias = _optimize_adam(
        compute_weight_gradient, np.zeros(len(features)), _FIRST_BIAS, steps
    )
    fitted_weight_sums = np.bincount(rows, weights[columns], len(doc_idx))

    def compute_scale_gradient(scale: np.ndarray, bias: float) -> np.ndarray:
        logit_grad, bias_grad = compute_gradients(
            scale * fitted_weight_sums, bias, True
        )
        return np.array([logit_grad @ fitted_weight_sums, bias_grad])

    scale, bias = _optimize_adam(compute_scale_gradient, np.ones(1), bias, steps)
    return SentenceModel(features[weights > 0], scale * weights[weights > 0], bias)


def _optimize_adam(
    gradient_fn: Callable, weights: np.ndarray, bias: float, steps: int
) -> tuple[np.ndarray, float]:
    """Optimise the weights and bias with Adam, clipping the weights to be non-negative."""
    params = np.append(weights, bias)
    first_moment = np.zeros(len(params))
    second_moment = np.zeros(len(params))
    for step, learning_rate in enumerate(np.linspace(*_LEARNING_RATES, steps), 1):
        gradient = gradient_fn(params[:-1], params[-1])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        params -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params[:-1] = params[:-1].clip(0)
    return params[:-1], float(params[-1])


def _word_features(words: pa.Array) -> np.ndarray:
    """Hash each word and its prefix stems. A stem's hash is 0 unless the stem is shorter than the word."""
    data, offsets = flatten_bytes(words)
    lengths = np.diff(offsets)[:, None]
    positional_hashes = scramble(
        (concat_ranges(1, lengths[:, 0]) << 8 | data).astype(np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(positional_hashes)])
    prefix_lengths = np.hstack(
        [lengths, np.where(lengths > _STEM_BYTES, _STEM_BYTES, 0)]
    )
    hashes = (
        prefix_sums[offsets[:-1, None] + prefix_lengths]
        - prefix_sums[offsets[:-1, None]]
    )
    hashes[:, 0] = scramble(hashes[:, 0])
    return hashes


def _select_features(
    batches: list[tuple[Sentences, np.ndarray]], doc_masks: list[np.ndarray]
) -> np.ndarray:
    """Select the features significantly associated with toxic documents, correcting for multiple comparisons.

    By the Chernoff bound, a feature reaches a log-likelihood ratio of s by chance with probability at most exp(-s).
    """
    masked_batches = [
        (sentences, mask & (labels >= 0.5), mask)
        for (sentences, labels), mask in zip(batches, doc_masks)
    ]
    base_rate = sum(is_toxic.sum() for _, is_toxic, _ in masked_batches) / max(
        1, sum(mask.sum() for mask in doc_masks)
    )
    if not 0 < base_rate < 1:
        return np.empty(0, np.uint64)
    hashes, doc_freqs = map(
        np.concatenate,
        zip(
            *(
                _document_frequencies(sentences, is_toxic)
                for sentences, is_toxic, _ in masked_batches
            )
        ),
    )
    features, feature_idx = np.unique(hashes, return_inverse=True)
    toxic_counts = np.bincount(feature_idx, doc_freqs)
    total_counts = np.zeros(len(features))
    for sentences, _, mask in masked_batches:
        hashes, doc_freqs = _document_frequencies(sentences, mask)
        feature_idx = find_sorted(features, hashes)
        total_counts[feature_idx[feature_idx >= 0]] += doc_freqs[feature_idx >= 0]
    rate = (toxic_counts / total_counts).clip(1e-9, 1 - 1e-9)
    llr = toxic_counts * np.log(rate / base_rate) + (
        total_counts - toxic_counts
    ) * np.log((1 - rate) / (1 - base_rate))
    frequency_rank = len(total_counts) - np.searchsorted(
        np.sort(total_counts), total_counts
    )
    return features[
        (rate > base_rate)
        & (llr > np.log(frequency_rank / _CHANCE_FEATURES))
        & (features != 0)
    ]


def _document_frequencies(
    sentences: Sentences, doc_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of the documents selected by `doc_mask`, and their document frequencies in that subset."""
    features, feature_idx = np.unique(sentences.features, return_inverse=True)
    doc_idx = np.repeat(sentences.text, np.diff(sentences.word_offsets))
    words = sentences.words[doc_mask[doc_idx]]
    doc_idx = doc_idx[doc_mask[doc_idx]]
    pair_keys = np.sort(
        feature_idx[words] * len(doc_mask) + doc_idx[:, None], axis=None
    )
    doc_freqs = np.bincount(
        pair_keys[run_offsets(pair_keys)[:-1]] // len(doc_mask), minlength=len(features)
    )
    return features[doc_freqs > 0], doc_freqs[doc_freqs > 0]


def _find_candidate_sentences(
    batches: list[tuple[Sentences, np.ndarray]], features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the document index of each sentence containing a feature, the sentence and feature indices of each
    occurrence, and the number of featureless sentences in each document."""
    doc_idx = []
    rows = []
    columns = []
    num_docs = 0
    num_sentences = 0
    for sentences, labels in batches:
        feature_idx = find_sorted(features, sentences.features)
        word_positions = np.flatnonzero((feature_idx >= 0).any(axis=1)[sentences.words])
        feature_idx = feature_idx[sentences.words[word_positions]]
        sentence_idx = (
            np.searchsorted(sentences.word_offsets, word_positions, "right") - 1
        )
        doc_idx.append(sentences.text + num_docs)
        rows.append(sentence_idx[np.nonzero(feature_idx >= 0)[0]] + num_sentences)
        columns.append(feature_idx[feature_idx >= 0])
        num_docs = num_docs + len(labels)
        num_sentences = num_sentences + len(sentences.text)
    doc_idx, rows, columns = map(np.concatenate, (doc_idx, rows, columns))
    candidates, rows = np.unique(rows, return_inverse=True)
    return (
        doc_idx[candidates],
        rows,
        columns,
        np.bincount(np.delete(doc_idx, candidates), minlength=num_docs),
    )

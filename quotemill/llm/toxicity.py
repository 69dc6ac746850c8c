"""Toxicity detection with multiple-instance learning: the model learns sentence scores from document-level labels.

The model (see `noisy_or`) is trained on a bounded sample of the labelled documents, and then scores every sentence of
every text without a shuffle. Scores depend only on the text.

A null text or one without words has no sentences and scores 0. Rows with a null id or label are excluded from training.
Training texts are deduplicated and their labels averaged.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    inline,
    octet_length,
    struct,
    substring,
    transform,
    xxhash64,
)

from quotemill.llm import noisy_or
from quotemill.llm.arrays import split_batches_by_bytes, list_column, slice_by_weight
from quotemill.llm.frames import document_key, let, text_bytes, exclude_documents
from quotemill.llm.noisy_or import SentenceModel
from quotemill.session import create_small_frame

_SCORE_SCHEMA = (
    "score double, offending array<struct<start: long, stop: long, score: double>>"
)
_SPLIT_BATCH_BYTES = 1 << 20


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_bytes: int = 32 << 20,
    steps: int = 300,
) -> SentenceModel:
    """Fit the model to `labels` (doc_id, toxic) on a sample of at most `sample_rows` texts and `sample_bytes` bytes.

    The texts with the smallest hashes are sampled, so sampling is deterministic. Training runs in a single task. If
    there are no labels, the model scores every text 0.
    """
    texts = documents.select("doc_id", xxhash64("text").alias("lot"), "text")
    sizes = texts.select("doc_id", "lot", octet_length("text").alias("size")).filter(
        col("size") <= sample_bytes
    )
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("double")).dropna().distinct()
    )
    aggregations = avg("toxic").alias("toxic"), F.max("size").alias("size")
    labelled = sizes.join(valid_labels, "doc_id").groupBy("lot").agg(*aggregations)
    candidates = labelled.orderBy("lot").limit(sample_rows).collect()
    selected_rows = [
        row[:2]
        for row, total_bytes in zip(
            candidates, accumulate(row.size for row in candidates)
        )
        if total_bytes <= sample_bytes
    ]
    if not selected_rows:
        return SentenceModel(np.empty(0, np.uint64), np.empty(0), -np.inf)

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = noisy_or.fit(_labelled_sentences(pa.Table.from_batches(batches)), steps)
        arrays = {
            "features": [model.features.tobytes()],
            "weights": [model.weights.tobytes()],
        }
        yield pa.record_batch(arrays | {"bias": [model.bias]})

    sample_labels = broadcast(
        create_small_frame(
            documents.sparkSession, selected_rows, "lot long, toxic double"
        )
    )
    sample = (
        texts.join(sample_labels, "lot")
        .dropDuplicates(["lot"])
        .select("lot", "text", "toxic")
    )
    (model_row,) = (
        sample.repartition(1)
        .mapInArrow(fit, "features binary, weights binary, bias double")
        .collect()
    )
    return SentenceModel(
        np.frombuffer(model_row.features, np.uint64),
        np.frombuffer(model_row.weights),
        model_row.bias,
    )


def score_toxicity(
    documents: DataFrame, model: SentenceModel, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id, score, is_toxic, offending and document_key for each row. Other columns are ignored.

    `offending` lists the UTF-8 byte ranges and scores of the sentences that reach the threshold on their own. If a
    document reaches it only through several lower-scoring sentences, the highest-scoring one is listed.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            yield pa.record_batch(
                {"document_key": batch["document_key"]}
                | _score_texts(batch["text"], model, threshold)
            )

    texts = documents.select(document_key().alias("document_key"), "text")
    scored = texts.mapInArrow(
        score_batches,
        f"document_key struct<doc_id: long, text_hash: long>, {_SCORE_SCHEMA}",
    )
    is_toxic = (col("score") >= threshold).alias("is_toxic")
    return scored.select(
        "document_key.doc_id", "score", is_toxic, "offending", "document_key"
    )


def offending_sentences(
    documents: DataFrame, model: SentenceModel, threshold: float = 0.5
) -> DataFrame:
    """Return one (doc_id, start, score, sentence) row per flagged sentence, for review."""
    toxic_docs = (
        score_toxicity(documents, model, threshold)
        .filter("is_toxic")
        .dropDuplicates(["document_key"])
    )
    texts = documents.select(document_key().alias("document_key"), "text").join(
        toxic_docs, "document_key"
    )

    def extract_sentence(data, span):
        sentence = substring(data, span.start + 1, span.stop - span.start).cast(
            "string"
        )
        return struct(
            span.start.alias("start"),
            span.score.alias("score"),
            sentence.alias("sentence"),
        )

    spans = let(
        text_bytes(),
        lambda data: transform("offending", lambda span: extract_sentence(data, span)),
    )
    return texts.select("doc_id", inline(spans))


def drop_toxic(
    documents: DataFrame, model: SentenceModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below the threshold, preserving all columns."""
    return exclude_documents(
        documents, score_toxicity(documents, model, threshold).filter("is_toxic")
    )


def _labelled_sentences(
    sample: pa.Table,
) -> list[tuple[noisy_or.Sentences, np.ndarray]]:
    hash_order = np.argsort(np.asarray(sample["lot"]))
    sizes = np.asarray(pc.binary_length(sample["text"]))[hash_order]
    chunks = (
        sample.take(hash_order[rows])
        for rows in slice_by_weight(sizes, _SPLIT_BATCH_BYTES)
    )
    return [
        (noisy_or.split_sentences(chunk["text"]), np.array(chunk["toxic"]))
        for chunk in chunks
    ]


def _score_texts(texts: pa.Array, model: SentenceModel, threshold: float) -> dict:
    sentences = noisy_or.split_sentences(texts)
    hazards = model.hazards(sentences)
    doc_scores = noisy_or.combine_hazards(hazards, sentences.text, len(texts))
    sentence_scores = 1 - np.exp(-hazards)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, sentences.text, sentence_scores)
    is_flagged = (doc_scores >= threshold)[sentences.text] & (
        sentence_scores >= np.minimum(max_scores, threshold)[sentences.text]
    )
    fields = [
        sentences.starts[is_flagged],
        sentences.stops[is_flagged],
        sentence_scores[is_flagged],
    ]
    offsets = np.searchsorted(sentences.text[is_flagged], np.arange(len(texts) + 1))
    spans = pa.StructArray.from_arrays(fields, ["start", "stop", "score"])
    return {"score": doc_scores, "offending": list_column(spans, offsets)}

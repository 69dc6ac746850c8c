"""Named queries for the corpus operators. Each takes (spark, data_dir) and runs on full Parquet tables in data_dir."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, sha2, struct

from quotemill.folders import create_session_dir
from quotemill.llm import (
    near_duplicates,
    packing,
    page_archive,
    quality,
    repeats,
    search,
    sharding,
    toxicity,
    warc,
)
from quotemill.llm.frames import checkpoint_to_scratch, text_bytes
from quotemill.llm.sentence_pieces import encode_pieces
from quotemill.llm.similar_pairs import Similarity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def statement(name: str) -> str:
    """Load a plain DuckDB query from `sql/`. The query expects views named after the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 50-byte substring that occurs in an earlier document."""
    deduplicated = repeats.remove_repeats(
        table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared directory, read them back, and list each page's record."""
    archive_dir = create_session_dir(spark)
    page_archive.archive_pages(table(spark, data_dir, "pages"), archive_dir)
    return page_archive.list_pages(warc.read_chunks(spark, archive_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the weighted-vote quality filter."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = quality.score_quality(table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a minimum similarity of 0.85."""
    similarity = Similarity(shingle_words=3, threshold=0.85)
    return near_duplicates.near_duplicate_groups(
        table(spark, data_dir, "documents"), similarity
    ).drop("document_key")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(
        table(spark, data_dir, "documents"),
        tokenizer_file("piece_bpe_32k.model"),
        verify=True,
    )
    return encoded.select(
        "doc_id", "ids", array_size("ids").alias("n_pieces"), "round_trips"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards balanced by byte size. `slot` is its position within the shard."""
    documents = table(spark, data_dir, "documents")
    slot_map = sharding.rebalance(
        documents,
        sharding.SlotMapStore(spark, create_session_dir(spark)),
        shard_count=24,
    )
    record = struct(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    assignments = sharding.assign_positions(
        checkpoint_to_scratch(sharding.assign_shards(documents, slot_map, record)),
        slot_map,
    )
    return assignments.selectExpr(
        "record.*",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS INT) AS grown_shard",
        "virtual_slot",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the sequence and offset of each document chunk."""
    chunks = packing.pack_documents(
        table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json")
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. Training excludes the 20% holdout set."""
    documents = table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(
        documents, table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = col("is_toxic").cast("int").alias("predicted")
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "offending"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector whose id is divisible by 50."""
    vectors = search.quantize(table(spark, data_dir, "embeddings"))
    return search.search_top_k(
        search.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for evaluation. A null doc_id is never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)

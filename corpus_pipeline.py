"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents` and `labels` tables. Every stage except
the last returns the remaining documents with all input columns, regardless of their names. Null and empty texts are
dropped by the first stage and passed through by the others. A document with a null id is filtered as usual but never
treated as a duplicate. Identical rows are deduplicated, and empty input produces empty output. Usage:

    python corpus_pipeline.py FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from quotemill.folders import new_scratch_path, scratch_scope
from quotemill.llm import near_duplicates, packing, quality, repeats, toxicity
from quotemill.llm.queries import is_held_out, table, tokenizer_file
from quotemill.session import open_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a weighted vote of the quality rules, including null and empty texts."""
    return quality.drop_low_quality(docs)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. The model trains on the source table, including documents that earlier stages dropped."""
    labels = table(spark, sf_dir, "labels").filter(~is_held_out())
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity(table(spark, sf_dir, "documents"), labels)
    )


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document, and recompute `n_chars`."""
    return repeats.strip_repeats(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1024-token sequence."""
    chunks = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_first_copies),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "folder", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the padded sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(
        run(open_session("corpus-pipeline"), arguments.folder)
    ).write.parquet(arguments.output)

import random
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from quotemill.llm.cli import main
from quotemill.llm.queries import tokenizer_file
from tests.llm.corpus import (
    apply_random_edits,
    make_df,
    generate_text,
    collect_sorted_tuples,
)

DOCUMENT_SCHEMA = "doc_id long, text string"
TEXTS = [(doc_id, generate_text(random.Random(doc_id), 15)) for doc_id in range(60)]


@pytest.fixture
def new_paths(tmp_path):
    return (str(tmp_path / str(i)) for i in count())


@pytest.fixture
def stored(spark, new_paths):
    def write_parquet(rows, schema=DOCUMENT_SCHEMA) -> str:
        make_df(spark, rows, schema).write.parquet(path := next(new_paths))
        return path

    return write_parquet


@pytest.fixture
def run(spark, new_paths):
    def run_command(command, input_path, *options) -> str:
        main([command, input_path, output_path := next(new_paths), *options])
        return output_path

    return run_command


def test_filter_commands_can_be_chained(spark, stored, run):
    rng = random.Random(125)
    unique_text = generate_text(rng, 15)
    dirty_rows = [
        (100, None),
        (101, apply_random_edits(rng, TEXTS[0][1], 1)),
        (102, f"{unique_text}+{TEXTS[1][1][:400]}"),
    ]
    path = stored(TEXTS + dirty_rows)
    for command in ("drop-low-quality", "drop-near-duplicates", "strip-repeats"):
        path = run(command, path)
    assert collect_sorted_tuples(spark.read.parquet(path).select("doc_id", "text")) == [
        *TEXTS,
        (102, f"{unique_text}+"),
    ]


def test_drops_toxic_documents_and_lists_offending_sentences(spark, stored, run):
    # A made-up word stands in for an insult.
    path = stored(
        [
            (doc_id, text if doc_id % 3 else f"{text} You xqoth.")
            for doc_id, text in TEXTS
        ]
    )
    label_options = "--labels", stored(
        [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in TEXTS],
        "doc_id long, toxic int",
    )
    filtered_df = spark.read.parquet(run("drop-toxic", path, *label_options))
    assert collect_sorted_tuples(filtered_df.select("doc_id", "text")) == [
        (doc_id, text) for doc_id, text in TEXTS if doc_id % 3
    ]
    sentences_df = spark.read.parquet(run("offending-sentences", path, *label_options))
    assert collect_sorted_tuples(
        sentences_df.selectExpr("doc_id", "sentence LIKE '%xqoth%'")
    ) == [(doc_id, True) for doc_id, _ in TEXTS[::3]]


def test_encode_decode_round_trip(spark, stored, run):
    model_options = "--model", tokenizer_file("piece_bpe_32k.model")
    assert (
        collect_sorted_tuples(
            spark.read.parquet(
                run(
                    "decode",
                    run("encode", stored(TEXTS), *model_options),
                    *model_options,
                )
            )
        )
        == TEXTS
    )


def test_packed_sequences_have_configured_length(spark, stored, run):
    options = "--tokenizer", tokenizer_file("byte_bpe_50k.json"), "--length", "128"
    sequences = spark.read.parquet(run("pack", stored(TEXTS), *options)).collect()
    assert {len(sequence.ids) for sequence in sequences} == {128 * 4}
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == dict(
        TEXTS
    ).keys()


def test_shards_contain_each_document_exactly_once(spark, stored, run, tmp_path):
    shards_df = spark.read.parquet(
        run("shard", stored(TEXTS), "--shards", "3", "--maps", str(tmp_path / "maps"))
    )
    assert (
        collect_sorted_tuples(shards_df.select("record.doc_id", "record.text")) == TEXTS
    )
    assert collect_sorted_tuples(shards_df.select("shard").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_reads_archived_pages_in_chunks(spark, stored, run):
    pages_path = stored(
        [(1, "http://a.example/", "<p>abc</p>")],
        "page_id long, url string, html string",
    )
    chunks_df = spark.read.parquet(
        run("read-archives", run("archive-pages", pages_path), "--chunk-bytes", "6")
    )
    assert collect_sorted_tuples(chunks_df.select("chunk_no", "data")) == [
        (0, b"<p>abc"),
        (1, b"</p>"),
    ]


def test_top_matches_supports_separate_query_table(spark, stored, run):
    schema = "vec_id long, embedding array<double>"
    vectors_path = stored([(1, [1.0, 0.0]), (2, [0.0, 1.0])], schema)
    queries_path = stored([(9, [0.25, 0.5])], schema)
    matches_df = spark.read.parquet(
        run("top-matches", vectors_path, "--queries", queries_path, "--top", "1")
    )
    assert collect_sorted_tuples(matches_df) == [(9, 1, 2, 128 * 256)]


def test_formats_emails_as_chat(spark, stored, run):
    # Synthetic emails.
    emails = [(1, 1, "user", "Tea?"), (2, 2, "assistant", "> Tea?\nYes.")]
    path = stored(emails, "message_id long, sent_at long, role string, text string")
    [chat] = spark.read.parquet(run("format-chats", path)).collect()
    assert chat.messages == [("user", "Tea?"), ("assistant", "Yes.")]


def test_does_not_overwrite_existing_output(spark, stored):
    path = stored(TEXTS)
    with pytest.raises(AnalysisException, match="already exists"):
        main(["encode", path, path, "--model", tokenizer_file("piece_bpe_32k.model")])
    assert (
        collect_sorted_tuples(spark.read.parquet(path).select("doc_id", "text"))
        == TEXTS
    )

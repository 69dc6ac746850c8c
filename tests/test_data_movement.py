"""Tests for shuffle and write volume, which determine job cost on a large data lake."""

import json
import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from quotemill import schemas
from quotemill.operators import past_pages
from quotemill.operators.indicators import build_documents
from quotemill.operators.load_history import first_computable_documents
from quotemill.plans import curated
from quotemill.queries.snapshot import Snapshot, read_curated_documents
from quotemill.session import BUCKET_BYTES
from quotemill.streaming import runner
from tests.support import (
    make_model_artifact,
    assert_rows_equal,
    day,
    make_df,
    make_raw_object,
    collect_rows,
    make_quote_series,
    settings,
    write_snapshot,
)

DOCUMENT_COLUMN_PATTERN = "features|gap"
FEED_RUN = {
    "run_id": 1,
    "started_at": day(80),
    "tickers": "A",
    "lookback": "5d",
    "bar_size": "1d",
}


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet, whether as table parts or scratch data."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.fixture
def in_buckets(spark, as_if_large):
    with settings(spark, {BUCKET_BYTES: 16_000}):
        yield


def count_shuffles(dfs: list[DataFrame], column_pattern: str) -> int:
    """Count the shuffles in the physical plans that have an input column matching the pattern."""
    with redirect_stdout(StringIO()) as plans:
        for df in dfs:
            df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans.getvalue())
    return sum(
        bool(re.search(rf"\b({column_pattern})#", columns))
        for columns in exchange_inputs
    )


def make_snapshot(spark, folder, **tables) -> Snapshot:
    quotes = [
        *make_quote_series("A", 70),
        *make_quote_series("B", 25),
        *make_quote_series("C", 25, source="dataset"),
    ]
    return Snapshot(
        spark,
        write_snapshot(
            folder,
            staged_quotes=quotes,
            model_artifacts=[make_model_artifact()],
            **tables,
        ),
    )


def test_as_of_pages_write_only_requested_depth_and_partition_by_row_count(
    spark, tmp_path, written, monkeypatch, as_if_large
):
    lake = make_snapshot(spark, tmp_path).curated_lake()
    read_request = {
        "endpoint": "curated",
        "received_at": day(0),
        "ticker": "A",
        "page_limit": 3,
    }
    requests_df = make_df(
        spark,
        [{"read_id": read_id, **read_request} for read_id in range(40)],
        schemas.READ_REQUESTS,
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(past_pages, "_TASK_ROWS", 10, raising=False)
    pages_df = past_pages.get_curated_pages_as_of(
        requests_df, read_curated_documents(lake), lake.hot_journal.read()
    )
    assert [df.count() for df in written if {"place", "gap"} <= set(df.columns)] == [3]
    assert pages_df.rdd.getNumPartitions() == 12
    expected = [
        (read_id, rank, day(70 - rank)) for read_id in range(40) for rank in (1, 2, 3)
    ]
    assert (
        sorted(map(tuple, pages_df.select("read_id", "place", "quote_date").collect()))
        == expected
    )


def test_revise_merges_changes_and_skips_unaffected_parts(spark, tmp_path, in_buckets):
    table = make_snapshot(spark, tmp_path).curated_lake().curated
    table.upsert(table.read(tickers=["B"]).selectExpr("*", "true AS _deleted"))
    (unaffected_part,) = (
        part for part in table.manifest().parts if part.source == "dataset"
    )
    table.revise(lambda df: df, lambda df: not df.filter("source = 'api'").isEmpty())
    assert [part == unaffected_part for part in table.manifest().parts] == [True, False]
    assert dict(table.read().groupBy("ticker").count().collect()) == {"A": 50, "C": 5}


def test_stream_coalesces_small_files_into_few_partitions(spark, lake, monkeypatch):
    lake.raw.put(
        make_df(
            spark,
            [make_raw_object(f"in/{i}", "x") for i in range(40)],
            schemas.RAW_OBJECTS,
        )
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    batch_stats = []

    def record_batch_stats(batch_df: DataFrame, _: int) -> None:
        batch_stats.append((batch_df.count(), batch_df.rdd.getNumPartitions()))

    listing_parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4m", listing_parallelism_key: 2}
    ):
        runner.start(
            lake, "note", lake.raw.stream("in"), record_batch_stats, None
        ).awaitTermination()
    assert batch_stats == [(40, 4)]


def test_series_with_late_quotes_are_batched_into_shared_python_calls(spark, capsys):
    quotes = [quote for ticker in "ABCDEF" for quote in make_quote_series(ticker, 21)]
    for late_quote in quotes[5::21]:
        late_quote["loaded_at"] = day(40)
    quotes_df = make_df(spark, quotes, schemas.STAGED_QUOTES)
    rebuilt_rows = collect_rows(build_documents(quotes_df))
    expected = [{**row, "computed_at": day(40)} for row in rebuilt_rows]
    documents_df = first_computable_documents(quotes_df)
    documents_df.explain()
    assert "FlatMapGroups" not in capsys.readouterr().out
    for batch_size in (8, 50):
        with settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            assert_rows_equal(documents_df.select("*"), expected)


def test_repeated_load_counts_existing_documents_without_shuffling_them(
    spark, tmp_path, written, as_if_large
):
    lake = make_snapshot(spark, tmp_path).lake("staged_quotes")
    quotes_df = lake.staging.read()
    results = [
        curated.insert_documents(lake, df)
        for df in (quotes_df.filter("month(quote_date) = 1"), quotes_df, quotes_df)
    ]
    assert [
        (result.offered.count(), result.inserted.count()) for result in results
    ] == [(21, 21), (60, 39), (60, 0)]
    assert count_shuffles(written, DOCUMENT_COLUMN_PATTERN) == 0
    assert_rows_equal(
        lake.curated.read().select(*schemas.KEY, "features.*"),
        collect_rows(build_documents(quotes_df)),
    )

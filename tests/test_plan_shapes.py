"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest

from quotemill.folders import materialize
from quotemill.functions.columns import with_sql_columns
from quotemill.functions.tickers import filter_tickers
from quotemill.operators.indicators import build_documents
from quotemill.operators.joins import anti_join
from quotemill.queries.catalog import QUERIES
from quotemill.queries.snapshot import Snapshot, read_curated_documents
from quotemill.schemas import KEY
from quotemill.session import BLOCK_ROWS, BROADCAST_ROWS
from tests.support import settings


@pytest.fixture
def snapshot(spark, data_root):
    return Snapshot(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan(spark, capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(
        spark, static_plan_conf | {"spark.sql.maxMetadataStringLength": 1000}
    ):
        yield capture_plan


def test_indicators_and_scores_use_one_shuffle_one_sort_and_no_python_udfs(
    snapshot, plan
):
    plan_text = plan(snapshot.scored_documents())
    assert (
        plan_text.count("Exchange"),
        plan_text.count("Sort ["),
        plan_text.count("FileScan"),
    ) == (1, 1, 1)
    assert not re.search("Python|Arrow|Pandas|Join", plan_text)


def test_splitting_long_series_does_not_reshuffle_quotes(spark, snapshot, plan):
    with settings(spark, {BLOCK_ROWS: 100}):
        plan_text = plan(snapshot.documents())
    quotes_plan = plan_text[: plan_text.index("BroadcastExchange")]
    assert re.findall(r"Exchange hashpartitioning\((\D+)", quotes_plan) == ["ticker#"]
    assert re.search(r"hashpartitioning\(ticker#\d+, source#\d+, _block", quotes_plan)


def test_indicator_scan_prunes_columns_and_pushes_down_ticker_filter(
    spark, snapshot, plan
):
    read_schema = "ReadSchema: struct<ticker:string,quote_date:timestamp_ntz,source:string,close:decimal(14,4)>"
    assert read_schema in plan(QUERIES["moving_averages"](spark, snapshot.folder))
    assert "PushedFilters: [In(ticker, [A,B])]" in plan(
        build_documents(filter_tickers(snapshot.quotes(), "b,a"))
    )


def test_reports_prune_unused_nested_fields(snapshot, plan):
    plan_text = plan(
        read_curated_documents(snapshot.curated_lake())
        .where("is_anomaly")
        .select("ticker")
    )
    assert (
        "ReadSchema: struct<ticker:string,anomaly:struct<is_anomaly:boolean>>"
        in plan_text
    )
    assert "EqualTo(anomaly.is_anomaly,true)" in plan_text


def test_hot_path_upserts_add_no_join_to_curated_reads(snapshot, plan):
    curated = snapshot.curated_lake().curated
    curated.upsert(with_sql_columns(curated.read().limit(1), source="'ingest'"))
    assert "Join" not in plan(curated.read())


@pytest.mark.parametrize(
    "name",
    ["clean_quotes", "recent_history", "serve_curated_pages", "serve_raw_listings"],
)
def test_per_key_limits_apply_before_shuffle(spark, snapshot, plan, name):
    assert re.search(
        "WindowGroupLimit .* Partial", plan(QUERIES[name](spark, snapshot.folder))
    )


def test_anti_join_avoids_shuffle_for_small_batch_and_broadcast_for_large_batch(
    spark, snapshot, plan
):
    batch_df = materialize(snapshot.quotes().limit(5))
    plan_text = plan(anti_join(batch_df, snapshot.quotes(), KEY))
    assert "hashpartitioning" not in plan_text
    assert re.search(r"staged_quotes.*PushedFilters: .*(In|EqualTo)\(ticker", plan_text)
    with settings(spark, {BROADCAST_ROWS: 4}):
        assert "Broadcast" not in plan(anti_join(batch_df, snapshot.quotes(), KEY))


@pytest.mark.parametrize(
    "name",
    [
        "top_anomalies",
        "serve_curated_pages",
        "model_version_comparison",
        "clean_quotes",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, snapshot, plan, name):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        plan(QUERIES[name](spark, snapshot.folder), "codegen"),
    )
    assert 0 < max(map(int, method_sizes)) < 8000

"""Tests for posted requests, request replay, incremental refreshes and pagination on a populated lake."""

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from quotemill import schemas
from quotemill.model import Model
from quotemill.operators import paging
from quotemill.operators.recent_points import histories
from quotemill.plans import curated
from quotemill.schemas import KEY
from quotemill.session import BLOCK_ROWS
from tests.support import (
    LARGE_DATA_SETTINGS,
    make_model_artifact,
    day,
    make_df,
    run_query,
    make_quote_series,
    settings,
)


@pytest.fixture
def built(spark, lake):
    lake.staging.insert_absent(
        make_df(
            spark,
            make_quote_series("A", 70) + make_quote_series("B", 21),
            schemas.STAGING,
        )
    )
    curated.insert_missing_curated(lake)
    lake.models.add(Model(**make_model_artifact()))
    return lake


def test_as_of_scoring_does_not_use_map_in_arrow(spark, data_root, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", pytest.fail)
    assert not run_query(
        "hot_scores_as_of", spark, str(data_root / "sf0.001")
    ).isEmpty()


def test_deep_pagination_collects_only_requested_rows(spark, capsys):
    quotes = make_quote_series("A", 3000)
    with settings(spark, {BLOCK_ROWS: 200}):
        page_df = paging.staging_page(
            make_df(spark, quotes, schemas.STAGING), limit=3, offset=2500
        )
    page_df.explain()
    assert "TakeOrderedAndProject(limit=3," in capsys.readouterr().out
    assert [datetime.fromisoformat(row.quote_date) for row in page_df.collect()] == [
        day(499),
        day(498),
        day(497),
    ]


def test_identical_requests_are_distributed_across_partitions(spark):
    read_requests = [
        {"read_id": read_id, "endpoint": "staging", "page_limit": 1}
        for read_id in range(900)
    ]
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"}):
        quotes_df = make_df(spark, make_quote_series("A", 5), schemas.STAGING)
        pages_df = paging.staging_pages(
            make_df(spark, read_requests, schemas.READ_REQUESTS), quotes_df
        )
        partition_sizes = [
            row["count"]
            for row in pages_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 300

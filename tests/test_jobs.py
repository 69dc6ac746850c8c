"""Tests for batch job output, reported statistics and input validation."""

import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotemill import schemas
from quotemill.errors import EmptyInputError, ModelError, RequestError
from quotemill.lake import Lake
from quotemill.model import Model
from quotemill.operators import paging
from quotemill.operators.documents import flatten
from quotemill.plans import curated, monitoring
from quotemill.queries.snapshot import read_curated_documents
from quotemill.schemas import INDICATORS, KEY
from tests import brute_force as plain
from tests.support import (
    make_model_artifact,
    assert_rows_equal,
    day,
    make_df,
    make_raw_object,
    collect_rows,
    make_quote_series,
    make_staged_quote,
)


def put(lake, **bodies):
    objects = [
        make_raw_object(key.replace("__", "/"), body) for key, body in bodies.items()
    ]
    lake.raw.put(make_df(lake.spark, objects, schemas.RAW_OBJECTS))


def stage_quotes(lake, quotes):
    lake.staging.upsert(make_df(lake.spark, quotes, schemas.STAGING))


@pytest.fixture
def built(lake):
    """Return a lake with curated documents for two tickers and a model."""
    stage_quotes(lake, make_quote_series("A", 60) + make_quote_series("B", 45))
    curated.insert_missing_curated(lake)
    lake.models.add(Model(**make_model_artifact()))
    return lake


def test_build_raises_on_empty_input_or_insufficient_history(lake):
    with pytest.raises(EmptyInputError, match="no rows"):
        curated.build_curated(lake)
    stage_quotes(lake, make_quote_series("A", 20))
    with pytest.raises(EmptyInputError, match="enough history"):
        curated.build_curated(lake)


def test_build_reconciles_row_counts_and_preserves_existing_documents(lake):
    stage_quotes(
        lake,
        make_quote_series("A", 25)
        + make_quote_series("B", 30)
        + [make_staged_quote("B", day(30), 0)]
        + make_quote_series("C", 3),
    )
    assert curated.build_curated(lake, " a,") == curated.CuratedBuildStats(
        25, 20, 0, already_present=0, inserted=5
    )
    initial_rows = collect_rows(lake.curated.read())
    assert curated.build_curated(lake, " , ") == curated.CuratedBuildStats(
        59, 43, 1, already_present=5, inserted=10
    )
    assert collect_rows(lake.curated.read().filter("ticker = 'A'")) == initial_rows
    assert (initial_rows[0]["metadata"]["origin"], initial_rows[0]["anomaly"]) == (
        "staging",
        None,
    )
    assert tuple(initial_rows[0]["features"]) == INDICATORS


@pytest.mark.usefixtures("at_both_sizes")
def test_incremental_build_and_repair_handle_late_and_revised_quotes(lake):
    rng = random.Random(5)
    quotes = make_quote_series("A", 150) + make_quote_series("B", 30)
    revised_quotes = [{**quote, "volume": 1} for quote in rng.sample(quotes, 3)]
    batches = [
        quotes[::2],
        quotes[1::2] + [make_staged_quote("A", day(99.5), 0)],
        revised_quotes,
    ]
    quotes_by_key, expected = {}, []
    for batch in batches:
        stage_quotes(lake, batch)
        quotes_by_key |= {plain.key_of(quote): quote for quote in batch}
        curated.build_curated_incremental(lake)
        expected += plain.filter_new_rows(
            plain.documents(list(quotes_by_key.values())), expected
        )
        assert_rows_equal(
            read_curated_documents(lake).select(*KEY, *INDICATORS), expected
        )
    curated.repair_curated(lake)
    assert_rows_equal(
        read_curated_documents(lake).select(*KEY, *INDICATORS),
        plain.documents(list(quotes_by_key.values())),
    )

    version = lake.curated.manifest().version
    curated.repair_curated(lake)
    assert (
        curated.build_curated_incremental(lake).isEmpty()
        and lake.curated.manifest().version == version
    )


@pytest.mark.parametrize(
    "flaw",
    [
        {"features": list(reversed(schemas.FEATURES))},
        {"means": [0.0] * 7},
        {"scales": [0.0] * 8},
        {"means": [float("nan")] * 8},
        {"weights": make_model_artifact()["weights"][::-1]},
        {"biases": make_model_artifact()["biases"][:3]},
    ],
)
def test_rejects_invalid_model_artifact(flaw):
    with pytest.raises(ModelError):
        Model(**make_model_artifact() | flaw)


def test_new_model_becomes_current_and_round_trips(spark, lake, tmp_path):
    make_df(
        spark, [make_model_artifact(7, trained_at=day(100_000))], schemas.MODELS
    ).write.parquet(str(tmp_path / "models"))
    lake.models.table.adopt(str(tmp_path / "models"))
    model = Model(**make_model_artifact(3))
    lake.models.add(model)
    assert Lake(spark, lake.root).models.current() == replace(
        model, model_id=8, trained_at=day(100_000)
    )
    assert lake.models.table.read().count() == 2


@pytest.mark.parametrize(
    "options", [{"limit": 0}, {"limit": 1001}, {"offset": -1}, {"source": "ingest"}]
)
def test_rejects_invalid_page_options(lake, options):
    with pytest.raises(RequestError):
        paging.staging_page(lake.staging.read(), **options)


def test_monitoring_reports_other_zones_when_one_is_corrupt(built):
    healthy_statuses = {
        "raw": "empty",
        "staging": "ok",
        "curated": "ok",
        "model": "ok",
        "overall": "ok",
    }
    assert monitoring.check_health(built) == healthy_statuses
    for file in Path(built.staging.path).rglob("*.parquet"):
        file.write_text("made-up damage: this is no Parquet file")
    statuses = monitoring.check_health(built)
    assert statuses["staging"].startswith("error") and (
        statuses["curated"],
        statuses["overall"],
    ) == ("ok", "degraded")
    stats = {
        (row.zone, row.metric): row.amount
        for row in monitoring.lake_stats(built).collect()
    }
    assert (
        stats["raw", "objects"],
        stats["staging", "error"],
        stats["curated", "documents"],
    ) == (0, None, 65)

"""Tests for reports on a data lake that contains only a model."""

import pytest

from quotemill.queries.catalog import QUERIES
from tests.support import make_model_artifact, collect_rows, write_snapshot

EXPECTED_SUMMARIES = {
    "cleaning_audit": (12, {"rows_before": 0, "dropped": 0, "rows_after": 0}),
    "staging_load_replay": (5, {"offered": 0, "rows_after": 0}),
    "staging_validation": (1, {"scope": "all", "row_count": 0, "first_date": None}),
    "approx_distinct_tickers": (1, {"scope": "all", "row_count": 0, "tickers": 0}),
    "curated_validation": (
        1,
        {"documents": 0, "tickers": 0, "mean_rsi": None, "witness_ticker": None},
    ),
    "scaler_fit": (8, {"row_count": 0, "feature_mean": None, "feature_scale": None}),
    "scoring_summary": (
        1,
        {"model_id": 1, "documents": 0, "anomaly_share": None, "median_score": None},
    ),
    "anomaly_thresholds": (4, {"threshold": None, "scored": 0, "flagged": 0}),
    "approx_anomaly_threshold": (1, {"threshold": None, "scored": 0, "flagged": 0}),
    "model_version_comparison": (1, {"scored": 0, "gained": None}),
    "lake_stats": (8, {"amount": 0}),
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("empty"), model_artifacts=[make_model_artifact()]
    )


@pytest.mark.parametrize("name", EXPECTED_SUMMARIES)
def test_summaries_have_zero_counts_and_null_statistics(spark, empty, name):
    expected_count, expected_row = EXPECTED_SUMMARIES[name]
    assert (
        collect_rows(QUERIES[name](spark, empty).select(*expected_row))
        == [expected_row] * expected_count
    )

"""Tests that single-pass reconstruction of insert-only refreshes matches refreshing after every load."""

import random

import pytest

from quotemill.operators import load_history
from quotemill.operators.load_history import first_computable_documents
from quotemill.schemas import STAGED_QUOTES
from quotemill.session import BLOCK_ROWS
from tests import brute_force as plain
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    make_quote_series,
    settings,
    make_staged_quote,
)


def test_late_quote_completes_history_without_changing_existing_documents(spark):
    late_quotes = [
        make_staged_quote(ticker, day(5.5), 500, loaded_at=day(9))
        for ticker in ("SHORT", "FULL")
    ]
    quotes = (
        make_quote_series("SHORT", 20) + make_quote_series("FULL", 21) + late_quotes
    )
    documents_df = first_computable_documents(make_df(spark, quotes, STAGED_QUOTES))
    actual = documents_df.selectExpr(
        "ticker", "quote_date", "computed_at", "ma_20 > 110"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        ("FULL", day(19), day(9), True),
        ("FULL", day(20), day(0), False),
        ("SHORT", day(19), day(9), True),
    ]


@pytest.mark.usefixtures("at_both_sizes")
def test_random_load_orders_with_zero_closes_and_halts(spark):
    rng, quotes = random.Random(7), []
    for ticker_id in range(80):
        drift = rng.choice([-0.3, 0, 0.1, 1])
        jitter = rng.choice([1, 3, 40])
        zero_close_rate = rng.choice([0, 0.02])
        halt_rate = rng.choice([0, 0.93])
        for n in range(rng.randrange(15, 140)):
            close = 0 if rng.random() < zero_close_rate else rng.uniform(5, 6)
            volume = 0 if rng.random() < halt_rate else rng.choice([-2, 1, 1, 5])
            loaded_at = day(n * drift // 1 + rng.randrange(jitter))
            quotes.append(
                make_staged_quote(
                    f"T{ticker_id}", day(n), close, volume, loaded_at=loaded_at
                )
            )
    documents_df = first_computable_documents(make_df(spark, quotes, STAGED_QUOTES))
    assert_rows_equal(documents_df, plain.replay_incremental_loads(quotes))


@pytest.mark.parametrize("has_outrider", [False, True])
def test_python_processes_only_out_of_order_series_in_bounded_partitions(
    spark, monkeypatch, has_outrider
):
    quotes = [
        {**quote, "loaded_at": day(n // 10)}
        for n, quote in enumerate(make_quote_series("A", 6000))
    ]
    if has_outrider:
        quotes[-1]["loaded_at"] = day(0)
    cell_sizes = []
    original_waiting_cells = load_history.waiting_cells

    def waiting_cells_spy(*args):
        cells = original_waiting_cells(*args)
        cell_sizes.extend(
            row["count"]
            for row in cells.rows.groupBy(*cells.partition).count().collect()
        )
        return cells

    monkeypatch.setattr(load_history, "waiting_cells", waiting_cells_spy)
    with settings(spark, {BLOCK_ROWS: 400}):
        documents_df = first_computable_documents(make_df(spark, quotes, STAGED_QUOTES))
    expected = plain.documents(quotes)
    if has_outrider:
        expected[-1] = plain.build_document(quotes[:20] + quotes[-1:]) | {
            "loaded_at": day(1)
        }
    assert_rows_equal(
        documents_df.withColumnRenamed("computed_at", "loaded_at"), expected
    )
    assert bool(cell_sizes) == has_outrider and max(cell_sizes, default=0) < 4 * 400

"""Tests for the operators that mitigate data skew by distributing hot keys across tasks."""

import random
from collections import Counter

import numpy as np
import pytest

from quotemill.operators.blocks import BLOCK, OWN, split_into_blocks
from quotemill.operators.joins import join_lookup, select_incremental_rows, anti_join
from quotemill.operators.ranking import number_rows, top_rows
from quotemill.operators.recent_points import with_history_as_of
from quotemill.schemas import SERIES_KEY, STAGED_QUOTES
from quotemill.session import BLOCK_ROWS
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    collect_rows,
    make_quote_series,
    settings,
)


def create_skewed_df(spark, num_rows):
    """Create a DataFrame where one key has a third of the rows, nearly all in a narrow part of its `t` range."""
    return spark.range(num_rows).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS k", "IF(id < 300, -id * 1000000000, id) AS t"
    )


def test_small_groups_are_not_split(spark):
    blocks = split_into_blocks(create_skewed_df(spark, 3000), ["k"], "t", lead_in=20)
    assert not blocks.any_cut
    assert blocks.rows.filter(f"{BLOCK} = 0 AND {OWN}").count() == 3000


def test_hot_key_is_split_evenly_despite_skewed_sort_values(spark):
    with settings(spark, {BLOCK_ROWS: 2000}):
        blocks = split_into_blocks(
            create_skewed_df(spark, 150_000), ["k"], "t", lead_in=20
        )
    block_sizes = [
        row["count"] for row in blocks.rows.groupBy("k", BLOCK).count().collect()
    ]
    assert max(block_sizes) < 3000
    assert sum(block_sizes) < 1.1 * 150_000


@pytest.mark.parametrize(("block_rows", "lead_in"), [(1, 20), (25, 1), (700, 20)])
def test_blocks_are_contiguous_and_include_full_lookback(spark, block_rows, lead_in):
    df = spark.range(4000).selectExpr("0 AS k", "id")
    with settings(spark, {BLOCK_ROWS: block_rows}):
        split_rows = collect_rows(split_into_blocks(df, ["k"], "id", lead_in).rows)
    assert sorted(row["id"] for row in split_rows if row[OWN]) == list(range(4000))
    for block_id in {row[BLOCK] for row in split_rows}:
        members = sorted(
            (row["id"], row[OWN]) for row in split_rows if row[BLOCK] == block_id
        )
        first_owned_id = next(row_id for row_id, is_owned in members if is_owned)
        assert [row_id for row_id, _ in members] == list(
            range(members[0][0], members[-1][0] + 1)
        )
        assert members[0][0] <= max(0, first_owned_id - lead_in)


@pytest.mark.usefixtures("at_both_sizes")
def test_rows_are_numbered_across_blocks(spark):
    df = spark.range(2000).selectExpr(
        "id % 2 AS k", "id", "IF(id % 2 = 0, 777, 5) AS depth"
    )
    expected = [{"id": n, "row_no": (1999 - n) // 2 + 1} for n in range(2000)]
    assert_rows_equal(number_rows(df, ["k"], ["-id"]).select("id", "row_no"), expected)
    expected_top_rows = [
        row for row in expected if row["row_no"] <= (5 if row["id"] % 2 else 777)
    ]
    assert_rows_equal(
        number_rows(df, ["k"], ["-id"], up_to="depth").select("id", "row_no"),
        expected_top_rows,
    )


def test_top_rows_ranks_input_smaller_than_limit(spark):
    assert_rows_equal(
        top_rows(spark.range(2), ["-id"], 10),
        [{"place": 1, "id": 1}, {"place": 2, "id": 0}],
    )
    assert_rows_equal(top_rows(spark.range(0), ["-id"], 10), [])


@pytest.mark.usefixtures("as_if_large")
def test_join_distributes_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    lookup_df = spark.range(-1, 100).selectExpr("id AS k", "2 * id AS doubled")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(
            create_skewed_df(spark, 9000), lookup_df, ["k"], spread_by=["t"]
        )
        rows = collect_rows(joined_df.selectExpr("*", "spark_partition_id() AS task"))
    assert sorted(row["t"] for row in rows) == sorted(
        r["t"] for r in collect_rows(create_skewed_df(spark, 9000)) if r["k"] < 100
    )
    assert all(row["doubled"] == 2 * row["k"] for row in rows)
    assert (
        max(Counter(row["task"] for row in rows if row["k"] == -1).values()) < 3000 / 3
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_anti_join_returns_unmatched_keys(spark):
    assert_rows_equal(
        anti_join(spark.range(5), spark.range(2, 100), ["id"]), [{"id": 0}, {"id": 1}]
    )


def test_anti_join_filter_handles_special_characters_in_keys(spark):
    special_strings = (
        "",
        "it's",
        "a\\",
        "\\u0041",
        "${env:HOME}",
        "%_",
        "\n",
        "é\U0001f4c8",
        "') OR ('1",
    )
    keys = [{"k": value} for value in special_strings]
    existing_df = make_df(spark, keys, "k STRING")
    assert_rows_equal(
        anti_join(
            make_df(spark, [*keys, {"k": "new"}], "k STRING"), existing_df, ["k"]
        ),
        [{"k": "new"}],
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_incremental_rows_include_lookback_before_watermark(spark):
    quotes_df = make_df(
        spark, make_quote_series("A", 50) + make_quote_series("B", 50), STAGED_QUOTES
    )
    watermarks_df = make_df(
        spark, make_quote_series("A", 2, first_day=40), STAGED_QUOTES
    )
    assert_rows_equal(
        select_incremental_rows(quotes_df, watermarks_df, SERIES_KEY, lead_in=3),
        make_quote_series("A", 50)[37:],
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_history_is_preserved_across_block_and_arrow_batch_boundaries(spark):
    rng = random.Random(0)
    events = [
        {
            "ticker": rng.choice("AAAB"),
            "turn": seq_no,
            "quote_date": day(rng.randrange(10) + seq_no // 20),
        }
        | {
            "source": rng.choice(["api", "ingest"]),
            "close": float(seq_no),
            "volume": 1,
            "asks": rng.random() < 0.4,
        }
        for seq_no in range(800)
    ]
    closes_by_ticker = {"A": {}, "B": {}}
    expected = []
    for event in events:
        closes = closes_by_ticker[event["ticker"]]
        if event["asks"]:
            expected.append(
                {
                    "asked": event["turn"],
                    "closes": [closes[key] for key in sorted(closes)[-20:]],
                }
            )
        else:
            closes[event["quote_date"], event["source"]] = event["close"]
    schema = "ticker STRING, turn INT, quote_date TIMESTAMP_NTZ, source STRING, close DOUBLE, volume LONG, asks BOOLEAN"
    events_df = make_df(spark, events, schema)
    lookups_df = events_df.filter("asks").selectExpr("ticker", "turn", "turn AS asked")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result_df = with_history_as_of(lookups_df, events_df.filter("NOT asks"))
        assert_rows_equal(
            result_df.selectExpr("asked", "history.close AS closes"), expected
        )

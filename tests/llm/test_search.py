import math
from operator import mul

import duckdb
import numpy as np
import pytest

from quotemill.llm import queries
from quotemill.llm.metric_tree import MetricTree, bulk_load_pages
from quotemill.llm.search import build_index, quantize, search_top_k
from tests.llm.corpus import make_df, sort_rows, collect_sorted_tuples


def make_embeddings_df(spark, rows):
    return make_df(spark, rows, "vec_id long, embedding array<double>")


def brute_force_knn(rows, is_query, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    neighbors = []
    for query_id, query in {
        (vec_id, tuple(vector)) for vec_id, vector in vectors if is_query(vec_id)
    }:
        ranked = sorted(
            (-sum(map(mul, query, candidate)), vec_id)
            for vec_id, candidate in vectors
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(neighbors)


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 3), (3, 2), (8, 1000), (40, 10**7), (4, 10**9)]
)
def test_metric_tree_returns_exact_top_k(dimensions, spread):
    rng = np.random.default_rng(19)
    ids = rng.permutation(700)
    vectors = rng.integers(-spread, spread, (700, dimensions))
    _, neighbor_ids, scores = MetricTree(bulk_load_pages(ids, vectors, 5)).search(
        vectors[:60], 7, None
    )
    dot_products = vectors[:60] @ vectors.T
    top_k_indices = np.array([np.lexsort((ids, -row))[:7] for row in dot_products])
    assert (neighbor_ids == ids[top_k_indices].ravel()).all() and (
        scores == np.take_along_axis(dot_products, top_k_indices, 1).ravel()
    ).all()


def test_ties_between_duplicate_vectors_break_by_lowest_id():
    rng = np.random.default_rng(24)
    ids = rng.permutation(9000)
    vectors = rng.integers(0, 50, (9000, 8))
    vectors[::3] = 60
    _, neighbor_ids, _ = MetricTree(bulk_load_pages(ids, vectors, 32)).search(
        vectors[:900], 5, ids[:900]
    )
    lowest_ids = sorted(ids[::3])[:6]
    assert neighbor_ids.tolist() == [
        neighbor_id
        for query_id in ids[:900]
        for neighbor_id in [vec_id for vec_id in lowest_ids if vec_id != query_id][:5]
    ]


def test_stored_distances_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(20)
    vectors = np.repeat(rng.integers(-200, 200, (40, 32)), 200, axis=0) + rng.integers(
        -9, 9, (8000, 32)
    )
    tree = MetricTree(bulk_load_pages(np.arange(8000), vectors, 32))
    tree.search(vectors[::80], 5, None)
    assert tree.products_computed < 0.25 * 100 * 8000


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(21)
    edge_case_vectors = [[], [9.0], [0.0] * 6, [1.0] * 9]
    rows = list(
        enumerate(
            [
                *rng.normal(size=(400, 6)).tolist(),
                *[[0.5] * 6] * 200,
                *edge_case_vectors,
            ]
        )
    )
    rows += [rows[10], (20, [-1.0] * 6)]
    invalid_rows = [
        (700, None),
        (710, [1.0, None]),
        (720, [math.nan]),
        (730, [math.inf]),
        (740, [1e30]),
        (None, [99.0]),
    ]
    vectors_df = quantize(make_embeddings_df(spark, rows + invalid_rows))
    index = build_index(vectors_df, shard_rows=150, page_size=4)
    neighbors_df = search_top_k(
        index, vectors_df.filter("vec_id % 10 = 0 OR vec_id > 600"), 5, block_rows=20
    )
    assert collect_sorted_tuples(neighbors_df) == brute_force_knn(
        rows, lambda vec_id: vec_id % 10 == 0 or vec_id > 600, 5
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0])], [(0, []), (1, [])]]
)
def test_returns_all_neighbors_when_fewer_than_k(spark, rows):
    vectors_df = quantize(make_embeddings_df(spark, rows))
    assert collect_sorted_tuples(
        search_top_k(build_index(vectors_df), vectors_df, 5)
    ) == brute_force_knn(rows, lambda vec_id: True, 5)


def test_nearest_vectors_query_matches_sql(spark, folder):
    conn = duckdb.connect()
    conn.read_parquet(f"{folder}/embeddings.parquet").create_view("embeddings")
    expected = conn.sql(queries.statement("nearest_vectors")).to_arrow_table()
    result = queries.nearest_vectors(spark, folder).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert collect_sorted_tuples(result) == collect_sorted_tuples(expected)

import random
from itertools import combinations

import numpy as np
import pytest

from quotemill.llm import queries, set_sketch
from quotemill.llm.components import connected_components
from quotemill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from quotemill.llm.similar_pairs import Similarity
from quotemill.session import create_small_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import table


def least_reachable(num_nodes, edges):
    parent = list(range(num_nodes))

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return [find(node) for node in range(num_nodes)]


def brute_force_clusters(rows, shingle_size, threshold_pct):
    rows, shingle_sets = sort_rows(rows), []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
            }
        )
    eligible_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    pairs = combinations(eligible_indices, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    cluster_ids = [rows[i][0] for i in least_reachable(len(rows), edges)]
    labeled_rows = zip(rows, shingle_sets, cluster_ids, strict=True)
    return sort_rows(
        (doc_id, len(shingles), cluster_id, doc_id == cluster_id)
        for (doc_id, _), shingles, cluster_id in labeled_rows
    )


def make_near_duplicate_corpus():
    """Generate variants above and below the threshold, chained edits, exact duplicates and a pair at the threshold."""
    rng = random.Random(7)
    original = generate_text(rng, 15)
    long_text = generate_text(rng, 3000)
    edit_chain = [generate_text(rng, 12)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    tokens = [f"n{i}" for i in range(22)]
    texts = (
        [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(150)]
        + edit_chain
        + [generate_text(rng, 4)] * 40
    )
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "TWO\twords",
        long_text,
        apply_random_edits(rng, long_text, 100),
        "É",
        "é",
    ]
    texts += [
        " ".join(tokens),
        " ".join(tokens[:19]),
        " ".join(tokens[4:]),
        *(generate_text(rng, 5) for _ in range(50)),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, original),
        (5, original),
        (5, original),
        (5, "another text"),
    ]


def test_merged_sketches_equal_sketch_of_union():
    left, right = np.random.default_rng(8).integers(0, 2**64, (2, 3000), np.uint64)
    input_sketches, union_sketch, empty_sketch = np.split(
        set_sketch.sketch([left, right, np.union1d(left, right), left[:0]], 64), [2, 3]
    )
    assert (
        set_sketch.merge(*input_sketches) == union_sketch
    ).all() and not empty_sketch.any()


@pytest.mark.parametrize(
    ("shared", "left_only", "right_only"),
    [(850, 75, 75), (300, 0, 700), (17, 1, 2), (0, 50, 50)],
)
def test_jaccard_estimate_has_low_bias_and_variance(shared, left_only, right_only):
    unions = np.random.default_rng(9).integers(
        0, 2**64, (300, shared + left_only + right_only), np.uint64
    )
    sides = unions[:, : left_only + shared], unions[:, left_only:]
    sketches = [set_sketch.sketch(list(side), 180) for side in sides]
    sizes = [np.full(300, side.shape[1]) for side in sides]
    errors = (
        set_sketch.estimate_similarity(*sketches, *sizes) - shared / unions.shape[1]
    )
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.03


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(10)
    edges = (
        [(node, node + 1) for node in range(12)]
        + [(199, node) for node in range(150, 199)]
        + [(20, 20)]
    )
    edges += [(rng.randrange(30, 140), rng.randrange(30, 140)) for _ in range(60)]
    expected = [
        (node, root)
        for node, root in enumerate(least_reachable(200, edges))
        if node != root
    ]
    assert (
        collect_sorted_tuples(
            connected_components(create_small_frame(spark, edges * 2, "a long, b long"))
        )
        == expected
    )


def test_groups_match_brute_force_with_small_tiles_and_blocks(spark):
    rows = make_near_duplicate_corpus()
    groups_df = near_duplicate_groups(
        documents(spark, rows), Similarity(3, 0.85), tile_rows=16, block_bytes=40_000
    )
    assert collect_sorted_tuples(
        groups_df.drop("document_key")
    ) == brute_force_clusters(rows, 3, 85)


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [row for row in make_near_duplicate_corpus() if row[0] != 5] + [
        (-1, "twice the very same row")
    ] * 2
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id")) == sort_rows(
        {row[:1] for row in brute_force_clusters(rows, 5, 80) if row[3]}
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_near_copies_query_matches_brute_force(spark, data_root):
    snapshot_dir = str(data_root / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in table(snapshot_dir, "documents")]
    assert collect_sorted_tuples(
        queries.near_copies(spark, snapshot_dir)
    ) == brute_force_clusters(rows, 3, 85)

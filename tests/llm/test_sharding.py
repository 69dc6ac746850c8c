import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from quotemill.errors import WriteConflictError
from quotemill.llm import queries
from quotemill.llm.sharding import (
    SlotMapStore,
    assign_shards,
    assign_positions,
    rebalance,
    record_size,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import table


@pytest.fixture(scope="module")
def rows():
    """Return a skewed corpus where a third of the rows share one text and some other texts appear twice."""
    rng = random.Random(13)
    texts = [generate_text(rng, rng.randint(1, 6)) for _ in range(3000)]
    return [
        *enumerate(
            texts + texts[:500] + [generate_text(rng, 4)] * 1750 + EDGE_CASE_TEXTS
        ),
        (None, None),
        (1, "x"),
        (1, "x"),
    ]


def get_shard_sizes(assigned_df):
    sizes_df = assigned_df.select("shard", record_size("record.text").alias("size"))
    return [
        size for _, size in collect_sorted_tuples(sizes_df.groupBy("shard").sum("size"))
    ]


def assert_contiguous_positions(shard_positions):
    positions_by_shard = defaultdict(list)
    for shard, position in shard_positions:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_are_balanced_and_only_oversized_group_is_split(spark, tmp_path, rows):
    docs_df = documents(spark, rows)
    slot_map = rebalance(docs_df, SlotMapStore(spark, str(tmp_path)), 10)
    assigned_df = assign_shards(docs_df, slot_map)
    positioned_rows = collect_sorted_tuples(
        assign_positions(assigned_df, slot_map).select(
            "record.doc_id", "record.text", "shard", "position"
        )
    )
    assert [row[:2] for row in positioned_rows] == sort_rows(rows)
    assert_contiguous_positions(row[2:] for row in positioned_rows)
    assert len(sizes := get_shard_sizes(assigned_df)) == 10 and max(sizes) < 1.01 * min(
        sizes
    )
    shard_count_by_text = Counter(
        text for text, _ in {row[1:3] for row in positioned_rows}
    )
    assert [count for count in shard_count_by_text.values() if count > 1] == [10]


def test_rebalance_limits_data_movement_and_retains_old_versions(spark, tmp_path, rows):
    docs_df = documents(spark, rows)
    store = SlotMapStore(spark, str(tmp_path))
    initial_map, rerun_map, scaled_up_map, scaled_down_map = (
        rebalance(docs_df, store, count) for count in (10, 10, 11, 9)
    )
    assert (
        store.versions() == [1, 2, 3, 4]
        and store.read(1) == initial_map
        and rerun_map.shard_of_slot == initial_map.shard_of_slot
    )
    before, after = (
        collect_sorted_tuples(assign_shards(docs_df, slot_map).select("lot", "shard"))
        for slot_map in (initial_map, scaled_up_map)
    )
    assert sum(old != new for old, new in zip(before, after, strict=True)) < 0.1 * len(
        rows
    )
    for slot_map in (scaled_up_map, scaled_down_map):
        sizes = get_shard_sizes(assign_shards(docs_df, slot_map))
        assert len(sizes) == slot_map.shard_count and max(sizes) < 1.02 * min(sizes)
    with pytest.raises(WriteConflictError):
        store.publish(scaled_down_map)


def test_write_shards_preserves_full_records(spark, tmp_path, rows):
    docs_df = documents(spark, rows)
    write_shards(
        docs_df,
        rebalance(docs_df, SlotMapStore(spark, str(tmp_path / "maps")), 4),
        str(tmp_path / "shards"),
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")).select("record.*")
    ) == collect_sorted_tuples(docs_df)


def test_rebalance_distributes_slots_evenly_for_empty_input(spark, tmp_path):
    empty_df = documents(spark, [])
    slot_map = rebalance(empty_df, SlotMapStore(spark, str(tmp_path)), 4, slot_count=64)
    assert Counter(slot_map.shard_of_slot) == dict.fromkeys(range(4), 16)
    assert assign_positions(assign_shards(empty_df, slot_map), slot_map).isEmpty()


def test_balanced_shards_query_assigns_every_document(spark, folder):
    result_df = queries.balanced_shards(spark, folder)
    encoded = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in table(folder, "documents")
    ]
    expected = sort_rows(
        (doc_id, len(data) + 8, crc32(data), "bytes", None) for doc_id, data in encoded
    )
    assert (
        collect_sorted_tuples(
            result_df.select("doc_id", "size", "text_crc32", "law", "grown_shard")
        )
        == expected
    )
    assert_contiguous_positions(
        collect_sorted_tuples(result_df.select("shard", "slot"))
    )
    shards, sizes = zip(
        *collect_sorted_tuples(result_df.groupBy("shard").sum("size")), strict=True
    )
    assert shards == tuple(range(24)) and max(sizes) < 1.01 * min(sizes)

"""Size-balanced sharding over fixed virtual slots, using only built-in DataFrame functions.

Each record's text is hashed into one of several thousand slots, and a small, versioned map assigns slots to shards.
Rebalancing updates that map, so only records in reassigned slots move. Identical texts share a slot unless their total
size exceeds the target shard size. The map lists these skewed texts, and their records are salted by doc_id.

A record's size is the UTF-8 byte length of its text (0 if null) plus 8 bytes for its id. Duplicate rows each count, and
a null id is hashed like any other. Only one aggregate per slot is collected to the driver.
"""

import heapq
import json
import re
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from quotemill.errors import WriteConflictError
from quotemill.folders import HadoopDirectory
from quotemill.llm.frames import (
    hash_partition_id,
    partition_count,
    checkpoint_to_scratch,
    sum_column,
)

_ID_BYTES = 8


@dataclass(frozen=True)
class SlotMap:
    version: int
    shard_count: int
    shard_of_slot: list[int]
    spread_texts: list[int]


class SlotMapStore:
    """Versioned slot map storage, with one immutable file per version in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopDirectory(spark, path)

    def versions(self) -> list[int]:
        return sorted(
            int(name[1:-5])
            for name in self._folder.names()
            if re.fullmatch(r"v\d+\.json", name)
        )

    def read(self, version: int) -> SlotMap:
        return SlotMap(**json.loads(self._folder.read_text(f"v{version}.json")))

    def latest(self) -> SlotMap | None:
        versions = self.versions()
        return self.read(versions[-1]) if versions else None

    def publish(self, slot_map: SlotMap) -> None:
        temp_name = f".{uuid4().hex}"
        final_name = f"v{slot_map.version}.json"
        self._folder.write_text(temp_name, json.dumps(asdict(slot_map)))
        if self._folder.exists(final_name) or not self._folder.rename(
            temp_name, final_name
        ):
            raise WriteConflictError(
                f"Another job has stored version {slot_map.version} of the slot map."
            )


def record_size(text_col: str = "text") -> Column:
    return coalesce(octet_length(text_col), lit(0)).cast("long") + _ID_BYTES


def rebalance(
    documents: DataFrame, store: SlotMapStore, shard_count: int, slot_count: int = 8192
) -> SlotMap:
    """Compute slot sizes and publish the next version of the slot map, minimising data movement between shards.

    `slot_count` only applies to the first version. It should be at least a few dozen times the largest expected shard
    count.
    """
    previous = store.latest() or SlotMap(0, 0, [-1] * slot_count, [])
    slot_count = len(previous.shard_of_slot)
    if not 0 < shard_count <= slot_count:
        raise ValueError(f"The number of shards must be from 1 to {slot_count}.")
    records = checkpoint_to_scratch(
        documents.select(*_hash_columns(), record_size().alias("size"))
    )
    target_size = sum_column(records, col("size")) / shard_count
    # Safe to collect: fewer than shard_count groups can exceed the target shard size.
    skewed_groups = (
        records.groupBy("text_hash")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > target_size)
        .collect()
    )
    skewed_hashes = sorted(
        {*previous.spread_texts, *(group.text_hash for group in skewed_groups)}
    )
    slot_sizes = dict(
        records.groupBy(_slot(slot_count, skewed_hashes)).sum("size").collect()
    )
    slot_to_shard = _reassign_slots(previous.shard_of_slot, slot_sizes, shard_count)
    slot_map = SlotMap(previous.version + 1, shard_count, slot_to_shard, skewed_hashes)
    store.publish(slot_map)
    return slot_map


def assign_shards(
    documents: DataFrame, slot_map: SlotMap, record: Column | None = None
) -> DataFrame:
    """Assign each row to a shard without a shuffle, returning (shard, virtual_slot, lot, record).

    `record` defaults to a struct of the whole row. `lot` is a hash used as the sort key within a slot.
    """
    hashed = documents.select(
        *_hash_columns(), (struct("*") if record is None else record).alias("record")
    )
    slot = _slot(len(slot_map.shard_of_slot), slot_map.spread_texts)
    return hashed.select(
        _array_literal(slot_map.shard_of_slot)[slot].alias("shard"),
        slot.alias("virtual_slot"),
        "lot",
        "record",
    )


def assign_positions(assigned: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add a contiguous, zero-based `position` within each shard to a materialised result of `assign_shards`.

    To avoid numbering a whole shard or a skewed slot in one task, slots are split into sub-partitions (`lane`) of about
    the mean slot row count, each numbered from its own offset. There are at most twice as many lanes as slots, which
    bounds the size of the broadcast.
    """
    slot_count = len(slot_map.shard_of_slot)
    row_counts = dict(assigned.groupBy("virtual_slot").count().collect())
    mean_rows = partition_count(sum(row_counts.values()), slot_count)
    lane_counts = _array_literal(
        [
            partition_count(row_counts.get(slot, 0), mean_rows)
            for slot in range(slot_count)
        ]
    )
    with_lane = assigned.withColumn(
        "lane", hash_partition_id(lane_counts[col("virtual_slot")], lit("lane"), "lot")
    )
    lane_keys = ["shard", "virtual_slot", "lane"]
    running_total = F.sum("count").over(
        Window.partitionBy("shard").orderBy("virtual_slot", "lane")
    )
    offsets = (
        with_lane.groupBy(lane_keys)
        .count()
        .select(*lane_keys, (running_total - col("count")).alias("offset"))
    )
    numbered = with_lane.withColumn(
        "place", row_number().over(Window.partitionBy(lane_keys).orderBy("lot")) - 1
    )
    position = (col("offset") + col("place")).alias("position")
    return numbered.join(broadcast(offsets), lane_keys).select(
        *assigned.columns, position
    )


def write_shards(documents: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet table of (virtual_slot, record), partitioned by shard. Large shards span multiple tasks."""
    assigned = assign_shards(documents, slot_map).drop("lot")
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _hash_columns() -> tuple[Column, Column]:
    return xxhash64("text").alias("text_hash"), xxhash64(
        col("doc_id").cast("long"), "text"
    ).alias("lot")


def _slot(slot_count: int, skewed_hashes: list[int]) -> Column:
    return hash_partition_id(
        slot_count,
        when(col("text_hash").isin(skewed_hashes), col("lot")).otherwise(
            col("text_hash")
        ),
    )


def _array_literal(values: list[int]) -> Column:
    return from_json(lit(json.dumps(values)), "array<int>")


def _reassign_slots(
    slot_to_shard: list[int], slot_sizes: dict[int, int], shard_count: int
) -> list[int]:
    """Greedily move unassigned and excess slots, largest first, to the least loaded shard.

    A slot is excess if its shard still reaches the target size without it.
    """
    target_size = sum(slot_sizes.values()) / shard_count
    assignments = [
        shard if 0 <= shard < shard_count else slot % shard_count
        for slot, shard in enumerate(slot_to_shard)
    ]
    loads, unassigned = [0] * shard_count, []
    largest_first = sorted(slot_sizes, key=lambda slot: (-slot_sizes[slot], slot))
    for slot in largest_first:
        if 0 <= slot_to_shard[slot] < shard_count:
            loads[slot_to_shard[slot]] += slot_sizes[slot]
    for slot in largest_first:
        shard = slot_to_shard[slot]
        if not 0 <= shard < shard_count:
            unassigned.append(slot)
        elif loads[shard] - slot_sizes[slot] >= target_size:
            loads[shard] -= slot_sizes[slot]
            unassigned.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned:
        load, assignments[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_sizes[slot], assignments[slot]))
    return assignments

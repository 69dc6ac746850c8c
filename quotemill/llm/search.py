"""Exact top-k search by integer inner product, using M-trees stored as a table of pages.

Vectors are hash-partitioned into shards of bounded size, with one tree per shard (see `metric_tree`). Query blocks are
replicated to every tree, and only each tree's top k results per query are shuffled for the final ranking.

A vector is excluded if it or its id is null, if any component is null or non-finite, or if its norm is large enough
for a score to overflow 64 bits. Vectors with fewer dimensions are treated as zero-padded. Duplicate indexed rows are
separate candidates, while duplicate queries are deduplicated.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.frames import (
    hash_partition_id,
    group_by_partition,
    partition_count,
    checkpoint_to_scratch,
)
from quotemill.llm.metric_tree import (
    PAGE_SCHEMA,
    MetricTree,
    as_matrix,
    bulk_load_pages,
)

_MAX_SQUARED_NORM = 2.0**62
_QUERY_BATCH_SIZE = 2048


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return (vec_id, vector) for the valid embeddings, quantizing each component x to floor(scale * x)."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid = embeddings.where(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def build_index(
    vectors: DataFrame, shard_rows: int = 16_384, page_size: int = 32
) -> DataFrame:
    """Index (vec_id, vector) rows as M-tree pages with a `shard` column. The result can be saved and searched later."""
    if page_size < 2:
        raise ValueError("A page must hold at least two entries.")

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        pages = bulk_load_pages(
            np.asarray(shard["vec_id"]), as_matrix(shard["vector"]), page_size
        )
        return pages.append_column("shard", pa.repeat(shard["shard"][0], len(pages)))

    shard_count = partition_count(vectors.count(), shard_rows)
    sharded = vectors.select(
        "vec_id",
        "vector",
        hash_partition_id(shard_count, "vec_id", "vector").alias("shard"),
    )
    schema = from_arrow_schema(PAGE_SCHEMA).add("shard", "integer")
    return checkpoint_to_scratch(
        group_by_partition(sharded, shard_count, "shard").applyInArrow(
            build_shard_tree, schema
        )
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the top k matches of each (vec_id, vector) query.

    Ties are broken by ascending vec_id. With `exclude_self`, a query does not match rows with its own id. Distinct
    queries that share an id are ranked independently.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")

    def search_shard(pages: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(pages):
            tree = MetricTree(pages)
            for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
                batch = query_block[start : start + _QUERY_BATCH_SIZE]
                excluded_ids = np.asarray(batch["query_id"]) if exclude_self else None
                rows, ids, scores = tree.search(
                    as_matrix(batch["vector"], tree.dimensions), k, excluded_ids
                )
                results.append(np.stack([rows + start, ids, scores]))
        rows, ids, scores = np.concatenate(results, axis=1)
        query_keys = {
            name: query_block[name].take(rows) for name in ("query_id", "vector_hash")
        }
        return pa.table(query_keys | {"vec_id": ids, "score": scores})

    distinct_queries = checkpoint_to_scratch(
        queries.selectExpr(
            "vec_id AS query_id", "vector", "xxhash64(vector) AS vector_hash"
        ).distinct()
    )
    shard_count = (index.agg(F.max("shard")).first()[0] or 0) + 1
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    block_count = max(
        partition_count(distinct_queries.count(), block_rows),
        ceil(parallelism / shard_count),
    )
    cell_count = shard_count * block_count
    replicated_index = index.withColumn(
        "cell", explode(sequence("shard", lit(cell_count - 1), lit(shard_count)))
    )
    first_cell = hash_partition_id(block_count, "query_id", "vector_hash") * shard_count
    replicated_queries = distinct_queries.withColumn(
        "cell", explode(sequence(first_cell, first_cell + shard_count - 1))
    )
    cogrouped = group_by_partition(replicated_index, cell_count, "cell").cogroup(
        group_by_partition(replicated_queries, cell_count, "cell")
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vector_hash long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "vector_hash").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .where(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

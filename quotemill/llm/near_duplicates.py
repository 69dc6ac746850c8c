"""Near-duplicate detection with SetSketch: LSH banding, likelihood screening, then verification on full shingle sets.

Only the connected components are needed, so a pair is compared only while its nodes are in different components:

1. Identical shingle sets are deduplicated into one node.
2. In each LSH bucket, the most central member (the pivot) is compared with the others. This connects nearly all of a
   near-duplicate group at linear rather than quadratic cost.
3. If a bucket still spans several components, members outside the largest one are compared with all other members, in
   tiles of bounded size. No pair that shares a band is missed, regardless of bucket size.

Documents with a null id or no words are never matched. Rows with the same id but different texts are treated as
different documents. Only the doc_id and text columns are read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from quotemill.llm.components import connected_components
from quotemill.llm.frames import (
    hash_partition_id,
    document_key,
    group_by_partition,
    wrap_with_document_key,
    partition_count,
    checkpoint_to_scratch,
    task_count,
    sum_column,
)
from quotemill.llm.similar_pairs import (
    CANDIDATE_SCHEMA,
    EDGE_SCHEMA,
    SKETCH_SCHEMA,
    Similarity,
)

# Minimum bytes that a text counts towards its block. This bounds the number of pairs per cell when texts are tiny.
_MIN_WEIGHT = 1024

_BATCHES_PER_TASK = 16


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_rows: int = 1024,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest doc_id in the group), kept and document_key for each row.

    A document is kept if its doc_id equals its component_id or is null. `tile_rows` and `block_bytes` limit the
    sketches and texts that a task compares at once, and do not affect the result.
    """
    texts = documents.select(document_key().alias("document_key"), "text")
    sketches = checkpoint_to_scratch(
        texts.mapInArrow(similarity.sketch, SKETCH_SCHEMA).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    doc_id = col("document_key.doc_id")
    is_eligible = doc_id.isNotNull() & (col("n_shingles") > 0)
    min_id_aggs = F.min("node").alias("node"), F.min(doc_id).alias("first_id")
    distinct_sets = checkpoint_to_scratch(
        sketches.filter(is_eligible).groupBy("digest").agg(*min_id_aggs)
    )

    nodes = sketches.join(distinct_sets, "node", "left_semi").drop("digest")
    collisions = _find_colliding_buckets(nodes, similarity)
    candidate_nodes, num_blocks = _build_candidate_nodes(
        collisions, sketches, texts, block_bytes
    )
    members = checkpoint_to_scratch(
        collisions.join(candidate_nodes.select("node", "centrality"), "node")
    )
    pivots = members.groupBy("bucket").agg(
        max_by("node", struct("centrality", "node")).alias("pivot")
    )
    members = members.join(checkpoint_to_scratch(pivots), "bucket").selectExpr(
        "bucket", "band", "node", "node = pivot AS probes"
    )

    def find_edges(bucket_members: DataFrame, labelled_nodes: DataFrame) -> DataFrame:
        return _verify_candidate_pairs(
            _screen_candidate_pairs(
                bucket_members, labelled_nodes, similarity, tile_rows
            ),
            labelled_nodes,
            similarity,
            num_blocks,
        )

    pivot_components = connected_components(
        find_edges(members, candidate_nodes.withColumn("component", col("node")))
    )
    labelled_nodes = _with_component(candidate_nodes, pivot_components)
    unresolved_members = _mark_probe_members(
        members.filter("NOT probes").join(
            labelled_nodes.select("node", "component"), "node"
        )
    )
    components = connected_components(
        find_edges(unresolved_members, labelled_nodes).union(pivot_components)
    )

    labelled_sets = checkpoint_to_scratch(_with_component(distinct_sets, components))
    min_doc_ids = checkpoint_to_scratch(
        labelled_sets.groupBy("component").agg(F.min("first_id").alias("least_id"))
    )
    rows = sketches.join(
        labelled_sets.join(min_doc_ids, "component").select("digest", "least_id"),
        "digest",
        "left",
    )
    component_id = when(is_eligible, col("least_id")).otherwise(doc_id)
    is_canonical = doc_id.eqNullSafe(component_id)
    return rows.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        "document_key",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep each group's lowest-id document, with all columns. Rows with the same id and text are deduplicated."""
    duplicate_keys = (
        near_duplicate_groups(documents, similarity)
        .filter("NOT kept")
        .select("document_key")
    )
    canonical_docs = wrap_with_document_key(documents).join(
        duplicate_keys, "document_key", "left_anti"
    )
    return canonical_docs.dropDuplicates(["document_key"]).select("row.*")


def _find_colliding_buckets(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (bucket, band, node, size) for each member of an LSH bucket that has more than one node."""
    width = similarity.band_registers
    bands = sequence(lit(0), lit(similarity.bands - 1))
    buckets = transform(
        bands,
        lambda band: xxhash64(band, substring("registers", band * width + 1, width)),
    )
    banded = nodes.select("node", posexplode(buckets).alias("band", "bucket"))
    colliding_buckets = checkpoint_to_scratch(
        banded.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return checkpoint_to_scratch(banded.join(colliding_buckets, "bucket"))


def _build_candidate_nodes(
    collisions: DataFrame, sketches: DataFrame, texts: DataFrame, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return the colliding nodes with their sketch, text, centrality and block, along with the number of blocks.

    Nodes with the same largest bucket are likely to be compared, so they are co-located in as few blocks as possible.
    """
    largest_bucket = F.max(struct("size", "bucket")).alias("home")
    node_stats = collisions.groupBy("node").agg(
        largest_bucket, F.sum("size").alias("centrality")
    )
    enriched_nodes = (
        node_stats.join(sketches, "node")
        .join(texts, "document_key")
        .dropDuplicates(["document_key"])
    )
    candidate_nodes = checkpoint_to_scratch(
        enriched_nodes.withColumn(
            "weight", greatest(octet_length("text"), lit(_MIN_WEIGHT))
        )
    )
    num_blocks = partition_count(
        sum_column(candidate_nodes, col("weight")), block_bytes
    )
    salt = hash_partition_id(
        ceil(col("home.size") * col("weight") / block_bytes), "node"
    )
    return (
        candidate_nodes.withColumn(
            "block", (hash_partition_id(num_blocks, "home.bucket") + salt) % num_blocks
        ),
        num_blocks,
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _mark_probe_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, marking those outside the largest as probes."""
    members = checkpoint_to_scratch(members)
    component_counts = members.groupBy("bucket", "component").count()
    largest_component = max_by("component", struct("count", "component")).alias(
        "largest"
    )
    unresolved_buckets = checkpoint_to_scratch(
        component_counts.groupBy("bucket")
        .agg(largest_component, count("*").alias("components"))
        .filter("components > 1")
    )
    return members.join(unresolved_buckets, "bucket").selectExpr(
        "bucket", "band", "node", "component != largest AS probes"
    )


def _screen_candidate_pairs(
    members: DataFrame,
    candidate_nodes: DataFrame,
    similarity: Similarity,
    tile_rows: int,
) -> DataFrame:
    """Compare each probe with every other member of its bucket in exactly one tile, and keep the likely matches.

    Each bucket is split into strips, with the probe strips first. A tile pairs a probe strip with itself or with a
    later strip.
    """
    members = checkpoint_to_scratch(members)
    sides = {"probing": col("probes"), "resting": ~col("probes")}
    strip_counts = (
        ceil(count_if(side) / tile_rows).cast("int").alias(name)
        for name, side in sides.items()
    )
    bucket_stats = checkpoint_to_scratch(
        members.groupBy("bucket").agg(*strip_counts, count("*").alias("size"))
    )
    num_batches = partition_count(
        sum_column(bucket_stats, expr("size * probing")), 2 * tile_rows
    )
    member_sketches = members.join(bucket_stats, "bucket").join(
        candidate_nodes.select("node", "component", "block", "n_shingles", "registers"),
        "node",
    )
    tiled = member_sketches.select(
        "bucket",
        "band",
        "node",
        "component",
        "block",
        "n_shingles",
        "registers",
        inline(_assign_tiles()),
    ).withColumn("batch", hash_partition_id(num_batches, "bucket", "tile"))
    grouped = group_by_partition(
        tiled, partition_count(num_batches, _BATCHES_PER_TASK), "batch"
    )
    return checkpoint_to_scratch(
        grouped.applyInArrow(lambda batch: similarity.screen(batch), CANDIDATE_SCHEMA)
    )


def _assign_tiles() -> Column:
    """Return a member's tiles and its probe flag in each. Of two probe strips, only the earlier is the probe side."""
    probe_strips = col("probing")
    non_probe_strips = col("resting")
    is_probe = col("probes")
    strip = when(is_probe, hash_partition_id(probe_strips, "node")).otherwise(
        probe_strips + hash_partition_id(non_probe_strips, "node")
    )
    paired_strips = sequence(
        lit(0),
        when(is_probe, probe_strips + non_probe_strips).otherwise(probe_strips) - 1,
    )

    def build_tile(paired_strip: Column) -> Column:
        tile_id = shiftleft(least(strip, paired_strip).cast("long"), 32) + greatest(
            strip, paired_strip
        )
        return struct(tile_id.alias("tile"), (strip <= paired_strip).alias("probes"))

    return transform(paired_strips, build_tile)


def _verify_candidate_pairs(
    candidate_pairs: DataFrame,
    candidate_nodes: DataFrame,
    similarity: Similarity,
    num_blocks: int,
) -> DataFrame:
    """Shuffle each referenced text once per cell, verify the pairs, and return the edges between components."""
    nodes_by_cell = candidate_pairs.groupBy("cell").agg(
        array_distinct(flatten(collect_list("nodes"))).alias("nodes")
    )
    referenced_nodes = nodes_by_cell.select("cell", explode("nodes").alias("node"))
    texts = referenced_nodes.join(
        candidate_nodes.select("node", "component", "text"), "node"
    )
    pairs = candidate_pairs.select(col("cell").alias("pair_cell"), "lefts", "rights")
    num_tasks = task_count(texts, num_blocks)
    texts_by_cell = texts.repartition(num_tasks, "cell").groupBy("cell")
    cells = (
        pairs.repartition(num_tasks, "pair_cell")
        .groupBy("pair_cell")
        .cogroup(texts_by_cell)
    )
    return cells.applyInArrow(
        lambda cell_pairs, cell_texts: similarity.confirm(cell_pairs, cell_texts),
        EDGE_SCHEMA,
    )

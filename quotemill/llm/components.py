"""Connected components via alternating large-star/small-star (Kiveris et al., 2014), never collecting a group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from quotemill.llm.frames import checkpoint_to_scratch


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list. The component id is its minimum node, which has no row."""
    node_cols = pairs.columns
    edges = checkpoint_to_scratch(
        pairs.select(
            greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
        ).filter("high > low")
    )
    while not _is_star_forest(edges):
        edges = _small_star_step(_large_star_step(edges))
    return edges.selectExpr("high AS node", "low AS component")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = checkpoint_to_scratch(
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return checkpoint_to_scratch(
        edges.join(min_neighbours, "low", "left")
        .selectExpr("high", "coalesce(least, low) AS low")
        .distinct()
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = checkpoint_to_scratch(
        edges.groupBy("high").agg(F.min("low").alias("least"))
    )
    return checkpoint_to_scratch(
        edges.join(min_neighbours, "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_leaf)")
    return (
        nodes.groupBy("node")
        .agg(expr("max(is_leaf) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomark.llm.stages import make_checkpointer, with_group_minimum

EDGES_PER_TASK = 200_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.unionByName(
        edges.select(F.col("root").alias("node"), F.col("node").alias("root"))
    )
    return (
        with_group_minimum(symmetric_edges, "root", F.col("node"), "smallest")
        .filter(F.col("node") > F.col("root"))
        .select("node", F.least("root", "smallest").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        with_group_minimum(edges, "node", F.col("root"), "smallest")
        .select(source_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints = edges.select("node", F.lit(1).alias("below")).union(
        edges.select("root", F.lit(0))
    )
    is_unconverged = (F.sum("below") > 0) & (F.count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .count()
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` to the smallest id in its component (`root`), given a checkpointed two-column edge list.

    Root nodes are omitted from the output. No step collects a whole component or adjacency list in one task.
    """
    endpoints = F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias(
        "root"
    )
    checkpoint = make_checkpointer(pairs, EDGES_PER_TASK)
    edges = checkpoint(
        pairs.select(*endpoints).filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_large_star(checkpoint(_small_star(edges))))
    return edges

"""Scalable connected components implemented with DataFrame operations.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Neither step increases the edge count, and long paths
shrink geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from demandflow.operators.scaling import salted_lookup_join
from demandflow.storage import RollingMaterializer


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable from it.

    Edges (`source`, `target`) are treated as undirected and deduplicated. Self-loops and edges with
    a null endpoint are ignored, so nodes with no other edges are omitted. Each step is materialized
    to shared storage, and joins are salted to handle skew from high-degree nodes.
    """
    materializer = RollingMaterializer()
    graph_df = materializer.store(
        edges_df.filter(col("source") != col("target"))
        .select(
            greatest("source", "target").alias("child"),
            least("source", "target").alias("parent"),
        )
        .distinct()
    )
    while not _is_star_forest(graph_df):
        graph_df = materializer.store(
            _small_star(materializer.store(_large_star(graph_df)))
        )
    roots_df = graph_df.select("parent", "parent").distinct()
    return graph_df.union(roots_df).toDF("node", "component")


def _get_min_parents(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy("child").agg(F.min("parent")).toDF(node_col, "lowest")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    joined_df = salted_lookup_join(
        edges_df, _get_min_parents(edges_df, "parent"), ["parent"]
    )
    return joined_df.select(
        "child", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined_df = salted_lookup_join(
        edges_df, _get_min_parents(edges_df, "child"), ["child"]
    )
    child = when(col("parent") == col("lowest"), col("child")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("child"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints_df = edges_df.unpivot([], ["child", "parent"], "role", "node")
    violates_star = bool_or(col("role") == "child") & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )

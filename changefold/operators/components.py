"""Connected components by alternating large-star and small-star passes.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and a chain of n nodes needs about log(n) passes rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from changefold.session import checkpoint


def connected_components(input_edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each node to the smallest node in its component, returning ``node`` and ``component``.

    Isolated nodes and the smallest node of each component are omitted. Edges with a null endpoint are ignored.
    """
    edges = input_edges.where(col(src) != col(dst)).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = checkpoint(edges.distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))).distinct())
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _with_min_neighbour(edges: DataFrame, node: str, neighbour: str) -> DataFrame:
    """Add each node's minimum neighbour as ``least``.

    High-degree nodes are common. The minimum is aggregated map-side, and Spark can split skewed join partitions.
    """
    return edges.join(
        checkpoint(edges.groupBy(node).agg(F.min(neighbour).alias("least"))), node
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(
        _symmetrize_edges(edges), "node", "neighbour"
    ).where("neighbour > node")
    return larger_neighbours.select(
        col("neighbour").alias("high"), least("node", "least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _with_min_neighbour(edges, "high", "low").select(
        new_high.alias("high"), col("least").alias("low")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    return degrees.where("least < node and degree > 1").isEmpty()

"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypulse.llm.documents import store
from waypulse.workspace import get_shuffle_partitions


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the smallest id in its component.

    ``pairs`` has two id columns, in either order; self-loops, nulls and duplicates are ignored. Each iteration is
    materialized in the shared folder, and a component of n nodes takes at most O(log^2 n) iterations.
    """
    valid_pairs = pairs.toDF("one", "other").filter("one != other")
    edges = store(
        valid_pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS neighbour"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("neighbour", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    larger_neighbours = _with_smallest_neighbour(symmetric_edges).filter(
        "neighbour > node"
    )
    return larger_neighbours.select(
        F.col("neighbour").alias("node"), F.least("node", "smallest").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("neighbour") == F.col("smallest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return (
        _with_smallest_neighbour(edges)
        .select(child.alias("node"), F.col("smallest").alias("neighbour"))
        .distinct()
    )


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's ``smallest`` neighbour. Salting avoids skew on hub nodes: the window sees one row per salt."""
    salted = edges.withColumn(
        "salt", F.pmod(F.xxhash64("neighbour"), get_shuffle_partitions(edges))
    )
    partial_mins = salted.groupBy("node", "salt").agg(
        F.min("neighbour").alias("smallest")
    )
    node_mins = partial_mins.withColumn(
        "smallest", F.min("smallest").over(Window.partitionBy("node"))
    )
    return salted.join(node_mins, ["node", "salt"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other edge."""
    nodes = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, is_leaf)"
    )
    return (
        nodes.groupBy("node")
        .agg(F.expr("any(is_leaf) AND count(*) > 1 AS inner"))
        .filter(F.col("inner"))
        .isEmpty()
    )

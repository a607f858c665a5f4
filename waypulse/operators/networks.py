"""Group road ways into networks using connected components."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.operators.discovery import filter_road_ways
from waypulse.operators.skew import salted_join
from waypulse.workspace import materialize

# Number of Arrow batches a task processes at a time: two million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 200


def find_road_networks(ways: DataFrame) -> DataFrame:
    """Group ways that share a node into ``(way_id, network_id, network_ways)``; a network's id is its lowest way id."""
    road_ways = (
        filter_road_ways(ways)
        .select("way_id", F.array_compact("nodes").alias("nodes"))
        .where(F.size("nodes") > 0)
    )
    way_nodes = road_ways.select(
        F.explode("nodes").alias("vertex"), F.col("way_id").alias("root")
    )
    roots = connected_components(_overlaps(way_nodes)).withColumnRenamed(
        "vertex", "way_id"
    )
    members = materialize(
        road_ways.join(roots, "way_id", "left").selectExpr(
            "way_id", "coalesce(root, way_id) AS root"
        )
    )
    networks = members.groupBy("root").agg(
        F.min("way_id").alias("network_id"), F.count("*").alias("network_ways")
    )
    return salted_join(members, networks, ["root"], ["way_id"]).drop("root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, root)`` for each endpoint of the edges ``(a, b)``; connected vertices have the same root.

    In each iteration, every task contracts its local edges to their roots, and roots that share a
    vertex form the edges of the next, smaller graph. Roots are chosen by a hash with a new salt each
    time, so the number of iterations is logarithmic in the path length. Edges are range-partitioned,
    which co-locates neighbouring ids and spreads high-degree vertices across partitions.
    """
    edges = materialize(edges)
    root_mappings = []
    while not edges.isEmpty():
        partitioned = edges.repartitionByRange("a", "b")
        find_roots = partial(_find_roots_by_chunk, salt=len(root_mappings))
        memberships = materialize(
            partitioned.mapInPandas(find_roots, "vertex bigint, root bigint")
        )
        root_mappings.append(
            memberships.groupBy("vertex").agg(F.min("root").alias("root"))
        )
        edges = materialize(_overlaps(memberships))

    roots = root_mappings.pop() if root_mappings else edges.toDF("vertex", "root")
    for mapping in reversed(root_mappings):
        resolved = salted_join(
            mapping,
            materialize(roots.toDF("root", "later_root")),
            ["root"],
            ["vertex"],
            "left",
        )
        roots = resolved.select(
            "vertex", F.coalesce("later_root", "root").alias("root")
        )
    return roots


def _overlaps(memberships: DataFrame) -> DataFrame:
    """Build edges between roots that share a vertex, linking each to the minimum root instead of linking all pairs."""
    root_bounds = memberships.groupBy("vertex").agg(
        F.min("root").alias("a"), F.max("root").alias("highest")
    )
    joined = salted_join(
        memberships,
        root_bounds.where("a < highest").drop("highest"),
        ["vertex"],
        ["root"],
    )
    return joined.where("a < root").selectExpr("a", "root AS b").distinct()


def _find_roots_by_chunk(
    batches: Iterator[pd.DataFrame], salt: int
) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        yield _find_local_roots(pd.concat(chunk).to_numpy(), salt)


def _find_local_roots(edges: np.ndarray, salt: int) -> pd.DataFrame:
    """Map each vertex of ``edges`` to the lowest-hash vertex in its component, using hooking and pointer jumping."""
    vertices = pd.unique(edges.ravel())
    vertices = vertices[np.argsort(pd.util.hash_array(vertices ^ salt))]
    endpoints = pd.Index(vertices).get_indexer(edges.ravel()).reshape(-1, 2)
    parent = np.arange(len(vertices))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pd.DataFrame({"vertex": vertices, "root": vertices[parent]})

"""Partition a road network into spatial tiles with similar node counts, regardless of road density."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waypulse.functions.geo import to_ecef
from waypulse.operators.history import MAX_BROADCAST_KEYS
from waypulse.workspace import materialize, get_shuffle_partitions

ENDPOINT_COLUMNS = ["start_node", "end_node"]
# ``profile`` and ``metric`` index into an edge's ``costs``: the trip profile's cost and the cost to minimize.
SEARCH_KEY = [*ENDPOINT_COLUMNS, "profile", "metric"]

# Networks with more edges per node than this get fewer nodes per tile.
_EDGES_PER_NODE = 8


@dataclass(frozen=True)
class Tiles:
    """A network's ``nodes`` and ``edges``, each assigned to a ``tile``. An edge between two tiles appears in both.

    Each edge has the node, tile and ECEF position of both endpoints: ``a_node``, ``a_tile``, ``a``, and likewise ``b``.
    """

    nodes: DataFrame
    edges: DataFrame
    count: int
    nodes_per_tile: int

    @classmethod
    def of_segments(
        cls, segments: DataFrame, edge_cols: Sequence[str], nodes_per_tile: int
    ) -> "Tiles":
        """Build tiles from a stored segments table, keeping ``edge_cols`` as edge attributes."""
        segments = segments.where("a_node != b_node")
        endpoints = segments.selectExpr(
            "stack(2, a_node, a_lat, a_lon, b_node, b_lat, b_lon) AS (node, lat, lon)"
        )
        nodes = endpoints.distinct().withColumn("place", _z_order("lat", "lon"))
        return cls._cut(
            materialize(nodes),
            segments.select("a_node", "b_node", *edge_cols),
            nodes_per_tile,
        )

    def of_edges(self, edges: DataFrame) -> "Tiles":
        """Build new tiles for a different set of edges over a subset of these nodes."""
        edges = materialize(edges)
        used_nodes = self.nodes.join(
            edges.selectExpr("explode(array(a_node, b_node)) AS node"),
            "node",
            "left_semi",
        )
        return self._cut(materialize(used_nodes), edges, self.nodes_per_tile)

    @classmethod
    def _cut(cls, nodes: DataFrame, edges: DataFrame, nodes_per_tile: int) -> "Tiles":
        num_tiles = math.ceil(
            max(nodes.count(), edges.count() / _EDGES_PER_NODE, 1) / nodes_per_tile
        )
        nodes = materialize(
            nodes.repartitionByRange(num_tiles, "place", "node").withColumn(
                "tile", F.spark_partition_id()
            )
        )
        for end in ("a", "b"):
            endpoints = nodes.select("node", "tile", to_ecef("lat", "lon")).toDF(
                f"{end}_node", f"{end}_tile", end
            )
            edges = edges.join(endpoints, f"{end}_node")
        edges = edges.withColumn(
            "tile", F.expr("explode(array_distinct(array(a_tile, b_tile)))")
        )
        return cls(nodes, materialize(edges), num_tiles, nodes_per_tile)

    def run(
        self,
        func: Callable,
        requests: DataFrame,
        passthrough_cols: Sequence[str],
        results: str,
        searches_per_shard: int,
    ) -> DataFrame:
        """Apply ``func(requests, edges, schema)`` to each tile that has requests.

        The output schema is ``passthrough_cols`` followed by the fields in the ``results`` DDL string. A hot tile is
        split into shards of about ``searches_per_shard`` searches, with its edges replicated to each shard.
        """
        search_hash = F.xxhash64(*SEARCH_KEY)
        shard_counts = requests.groupBy("tile").agg(
            F.floor(
                F.approx_count_distinct(search_hash) / searches_per_shard + 1
            ).alias("shards")
        )
        shard_counts = (
            F.broadcast(shard_counts)
            if self.count <= MAX_BROADCAST_KEYS
            else materialize(shard_counts)
        )
        sharded_inputs = (
            requests.join(shard_counts, "tile").withColumn(
                "shard", F.pmod(search_hash, "shards")
            ),
            self.edges.join(shard_counts, "tile").withColumn(
                "shard", F.expr("explode(sequence(0L, shards - 1))")
            ),
        )
        # The work is compute-heavy for its data size, so partitions must not be coalesced by size.
        grouped_requests, grouped_edges = (
            df.drop("shards")
            .repartition(get_shuffle_partitions(df), "tile", "shard")
            .groupBy("tile", "shard")
            for df in sharded_inputs
        )
        spark_schema = StructType(
            [
                *requests.select(*passthrough_cols).schema.toNullable(),
                *StructType.fromDDL(results),
            ]
        )
        arrow_schema = to_arrow_schema(spark_schema)
        return grouped_requests.cogroup(grouped_edges).applyInArrow(
            lambda shard_requests, shard_edges: (
                func(shard_requests, shard_edges, arrow_schema)
                if len(shard_requests)
                else arrow_schema.empty_table()
            ),
            spark_schema,
        )


def to_cost_matrix(edges: pa.Table) -> np.ndarray:
    """Return a matrix with one row of ``costs`` per edge. NaN costs become infinite, making the edge impassable."""
    costs = edges["costs"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.where(np.isnan(costs), np.inf, costs).reshape(len(edges), -1)


def to_point_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one ``(x, y, z)`` row per ECEF point."""
    return np.column_stack([axis.to_numpy() for axis in column.flatten()])


def _z_order(lat_col: str, lon_col: str) -> Column:
    """Interleave the bits of both coordinates into a Z-order (Morton) code, so nearby points tend to sort together."""
    spread_bits_sql = "bigint(conv(bin(floor(({} + 180) / 360 * 16777215)), 4, 10))"
    return F.expr(
        f"2 * {spread_bits_sql.format(lat_col)} + {spread_bits_sql.format(lon_col)}"
    )

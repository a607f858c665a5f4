"""A write-once spatial index of road segments, sorted by cell key so that queries scan only the cells they cover."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.operators.cell_keys import (
    get_covering_cells,
    cell_key_at_level,
    get_key_ranges,
    find_segments_in_cells,
    with_cell_key,
)
from waypulse.operators.history import in_ranges, merge_ranges
from waypulse.operators.spatial import PLACE_KEY, join_to_runs, build_way_segments
from waypulse.sources import folders
from waypulse.sources.datasets import empty_table
from waypulse.workspace import materialize

# Maximum number of query cells to push down as a scan filter. Above this, only the join filters segments.
MAX_LISTED_CELLS = 100_000

_SEGMENT_SCHEMA = "cell_key bigint, level int, way_id bigint, a_lat double, a_lon double, d_lat double, d_lon double"
# One partition per 11-degree cell, or per coarser cell for the few segments that need one.
_TILE_LEVEL = 5
_ROW_GROUP_BYTES = 8 * 1024 * 1024
_MAX_RANGES = 64
_LEVELS_FILE = "_levels.json"


@dataclass(frozen=True)
class MapIndex:
    """A road segment index stored at ``path``."""

    spark: SparkSession
    path: str

    def build(self, ways: DataFrame, nodes: DataFrame) -> "MapIndex":
        """Build the index and publish it atomically. ``path`` must not already exist."""
        column_names = [column.split()[0] for column in _SEGMENT_SCHEMA.split(",")]
        segments = materialize(
            with_cell_key(build_way_segments(ways, nodes)).select(*column_names)
        )
        tiled_df = segments.withColumn("tile", cell_key_at_level(_TILE_LEVEL))
        sorted_df = tiled_df.repartitionByRange(
            "tile", "cell_key", "way_id"
        ).sortWithinPartitions("tile", "cell_key")

        def write_index(staging_dir: str) -> None:
            sorted_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
                "tile"
            ).parquet(staging_dir)
            levels = segments.agg(F.sort_array(F.collect_set("level"))).first()[0]
            folders.write_text(
                self.spark, f"{staging_dir}/{_LEVELS_FILE}", json.dumps(levels)
            )

        folders.publish(self.spark, self.path, write_index)
        return self

    def ways_within_radius(self, runs: DataFrame) -> DataFrame:
        """Return ``(run_id, way_id, distance_m)`` for road ways within ``radius_m`` of each run's ``(lat, lon)``."""
        if (
            levels_json := folders.read_text(self.spark, f"{self.path}/{_LEVELS_FILE}")
        ) is None:
            raise ValueError(f"{self.path} holds no map index")
        levels = json.loads(levels_json)
        cells = materialize(
            get_covering_cells(runs.select(*PLACE_KEY).distinct(), levels)
        )
        cell_rows = (
            cells.select("search_level", "level", "cell_key")
            .distinct()
            .take(MAX_LISTED_CELLS + 1)
        )
        segments = self._read(
            list(get_key_ranges(cell_rows, levels))
            if len(cell_rows) <= MAX_LISTED_CELLS
            else None
        )
        nearby_segments = find_segments_in_cells(
            cells, segments, cells.agg(F.collect_set("search_level")).first()[0]
        )
        way_distances = nearby_segments.groupBy(*PLACE_KEY, "way_id").agg(
            F.min("distance_m").alias("distance_m")
        )
        return join_to_runs(runs, way_distances).select(
            "run_id", "way_id", "distance_m"
        )

    def _read(self, ranges: Sequence[tuple[int, int]] | None) -> DataFrame:
        """Read a superset of the segments with cell keys in ``ranges``. Each range must stay within one level."""
        tiles = [
            int(name.partition("=")[2])
            for name in folders.children(self.spark, self.path, "tile=")
        ]
        if ranges is not None:
            tile_ranges = {tuple(map(_get_tile_key, bounds)) for bounds in ranges}
            tiles = [
                tile
                for tile in tiles
                if any(start <= tile <= end for start, end in tile_ranges)
            ]
        if not tiles:
            return empty_table(self.spark, _SEGMENT_SCHEMA)
        segments = self.spark.read.schema(_SEGMENT_SCHEMA).parquet(
            *(f"{self.path}/tile={tile}" for tile in tiles)
        )
        return (
            segments.filter(
                in_ranges("cell_key", merge_ranges(ranges, most=_MAX_RANGES))
            )
            if ranges
            else segments
        )


def _get_tile_key(key: int) -> int:
    return key >> max(key.bit_length() - 1 - 2 * _TILE_LEVEL, 0)

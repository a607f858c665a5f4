"""Spatial joins that find the road ways near given places in a stored map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.functions.geo import METRES_PER_DEGREE, longitude_difference
from waypulse.functions.json import eval_once
from waypulse.operators.discovery import (
    merge_roads,
    with_road_name,
    filter_road_ways,
    with_way_endpoints,
)
from waypulse.operators.skew import salted_join
from waypulse.workspace import materialize

PLACE_KEY = ["lat", "lon", "radius_m"]

# Cell heights in degrees. Each place uses the finest grid on which its radius spans only a few cells,
# which limits row fan-out for both small and very large radii.
_GRID_CELL_SIZES = [0.01, 0.15, 2.5, 45.0]
_CELLS_PER_RADIUS = 5
_CELL_KEY = ["grid", "cell_row", "cell_column"]
ROUNDING_MARGIN = 1e-9
PLACES_PER_SALT = 200


def build_way_segments(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``way_id`` and the endpoints ``a_*`` and ``b_*`` for each pair of consecutive nodes with coordinates."""
    node_pairs = F.expr("arrays_zip(nodes, slice(nodes, 2, size(nodes)))")
    segments = (
        filter_road_ways(ways)
        .filter(F.size("nodes") > 1)
        .select("way_id", F.inline(node_pairs).alias("a_node", "b_node"))
    )
    for end in ("b", "a"):
        endpoint_coords = nodes.selectExpr(
            f"node_id AS {end}_node", f"lat AS {end}_lat", f"lon AS {end}_lon"
        )
        segments = segments.join(endpoint_coords, f"{end}_node")
    return segments


def join_nearby_segments(places: DataFrame, segments: DataFrame) -> DataFrame:
    """Join each place ``(lat, lon, radius_m)`` to the segments within its radius, adding ``distance_m``.

    Distance uses a planar approximation centred on the place. Places and segments are equi-joined on the
    grid cells they cover, so a pair appears once per shared cell; callers should take the minimum distance.
    """
    radius_deg = (
        F.least(F.col("radius_m") / METRES_PER_DEGREE, F.lit(360.0)) + ROUNDING_MARGIN
    )
    cell_size = F.coalesce(
        *(
            F.when(radius_deg <= _CELLS_PER_RADIUS * size, size)
            for size in _GRID_CELL_SIZES
        ),
        F.lit(_GRID_CELL_SIZES[-1]),
    )
    valid_places = places.filter(
        F.col("radius_m").between(0, float("inf"))
    ).withColumns({"reach": radius_deg, "grid": cell_size})
    place_boxes = valid_places.selectExpr(
        *places.columns,
        "grid",
        "lat - reach AS south",
        "lat + reach AS north",
        "lon - least(reach / cos(radians(lat)), 180) AS west",
        "lon + least(reach / cos(radians(lat)), 180) AS east",
    )
    place_cells = materialize(_explode_to_cells(place_boxes, "lon", "place_x"))
    grids_in_use = F.lit(
        place_cells.agg(F.collect_set("grid")).first()[0] or _GRID_CELL_SIZES[:1]
    )
    segment_cells = _explode_to_cells(
        _split_segments_into_boxes(
            segments.withColumn("grid", F.explode(grids_in_use))
        ),
        "a_lon",
        "segment_x",
    )

    pairs = salted_join(
        place_cells, segment_cells, _CELL_KEY, PLACE_KEY, rows_per_salt=PLACES_PER_SALT
    )
    pairs_with_offset = pairs.withColumn(
        "degrees_east", F.col("segment_x") - F.col("place_x")
    )
    return filter_within_radius(pairs_with_offset, [*places.columns, *segments.columns])


def filter_within_radius(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` and ``distance_m`` for the pairs whose segment is within the place's radius.

    ``degrees_east`` is the longitude offset from the place to the start of the segment.
    """
    pairs = pairs.selectExpr(
        "*",
        # In floating point the cosine at a pole is not exactly 0.
        "if(abs(lat) < 90, cos(radians(lat)), 0) AS east_scale",
        "degrees_east * east_scale AS x",
        "a_lat - lat AS y",
        "d_lon * east_scale AS dx",
        "least(1, greatest(0, try_divide(-(x * dx + y * d_lat), dx * dx + d_lat * d_lat))) AS along",
        "x + along * dx AS nearest_x",
        "y + along * d_lat AS nearest_y",
        f"sqrt(nearest_x * nearest_x + nearest_y * nearest_y) * {METRES_PER_DEGREE}D AS distance_m",
    )
    distances = pairs.select(*columns, eval_once("distance_m").alias("distance_m"))
    return distances.filter(F.col("distance_m") <= F.col("radius_m"))


def ways_within_radius(runs: DataFrame, ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(run_id, way_id, distance_m)`` for the road ways that pass within each run's radius."""
    nearby_ways = find_ways_near_places(runs, build_way_segments(ways, nodes))
    return salted_join(runs, nearby_ways, PLACE_KEY, ["run_id"]).select(
        "run_id", "way_id", "distance_m"
    )


def find_roads_near_places(
    runs: DataFrame, ways: DataFrame, nodes: DataFrame, segments: DataFrame
) -> DataFrame:
    """For each distinct place in ``runs``, merge the ways with a segment in its radius into named roads."""
    named_ways = with_way_endpoints(
        with_road_name(ways).select("way_id", "road_name", "nodes"), nodes
    )
    return merge_roads(
        find_ways_near_places(runs, segments).join(named_ways, "way_id"), PLACE_KEY
    )


def join_to_runs(runs: DataFrame, place_results: DataFrame) -> DataFrame:
    """Join per-place results back to every run at that place."""
    return salted_join(runs, place_results, PLACE_KEY, ["run_id"]).drop(*PLACE_KEY)


def find_ways_near_places(runs: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the ways within each place's radius and their ``distance_m``, deduplicating places across runs."""
    nearby_segments = join_nearby_segments(
        runs.select(*PLACE_KEY).distinct(),
        segments.select("way_id", "a_lat", "a_lon", "b_lat", "b_lon"),
    )
    return nearby_segments.groupBy(*PLACE_KEY, "way_id").agg(
        F.min("distance_m").alias("distance_m")
    )


def _split_segments_into_boxes(segments: DataFrame) -> DataFrame:
    """Split segments into bounding boxes no larger than a cell, so a long segment only covers cells along its path."""
    with_deltas = segments.withColumns(
        {
            "d_lat": F.col("b_lat") - F.col("a_lat"),
            "d_lon": longitude_difference(F.col("b_lon"), F.col("a_lon")),
        }
    )
    with_piece_count = with_deltas.withColumn(
        "pieces", F.expr("greatest(1, ceil(greatest(abs(d_lat), abs(d_lon)) / grid))")
    )
    return with_piece_count.withColumn(
        "piece", F.expr("explode(sequence(1, pieces))")
    ).selectExpr(
        *with_deltas.columns,
        "a_lat + (d_lat * piece - greatest(d_lat, 0)) / pieces AS south",
        "a_lat + (d_lat * piece - least(d_lat, 0)) / pieces AS north",
        "a_lon + (d_lon * piece - greatest(d_lon, 0)) / pieces AS west",
        "a_lon + (d_lon * piece - least(d_lon, 0)) / pieces AS east",
    )


def _explode_to_cells(
    boxes: DataFrame, lon_col: str, shifted_lon_col: str
) -> DataFrame:
    """Explode each bounding box into one row per grid cell it intersects.

    Grid rows have fewer columns towards the poles and wrap around the globe. ``lon_col`` is shifted by the
    same multiple of 360 degrees as the cell, so longitudes within a cell can be subtracted directly.
    """
    cell_rows = (
        "sequence(floor(greatest(south, -90) / grid), floor(least(north, 90) / grid))"
    )
    return (
        boxes.withColumn("cell_row", F.explode(F.expr(cell_rows)))
        .withColumn(
            "width",
            F.expr(
                "greatest(1, floor(360 / grid * cos(radians((cell_row + 0.5D) * grid))))"
            ),
        )
        .withColumn(
            "unwrapped",
            F.expr(
                "explode(sequence(floor(west / 360 * width), floor(east / 360 * width)))"
            ),
        )
        .withColumn("cell_column", F.pmod("unwrapped", "width"))
        .withColumn(
            shifted_lon_col, F.expr(f"{lon_col} - 360 * floor(unwrapped / width)")
        )
        .drop("south", "north", "west", "east", "width", "unwrapped")
    )

"""Quadtree cell keys for indexing each map segment once and finding the cells that cover a radius search.

Level 0 is a single 360-degree cell, and each further level halves a cell along both axes. A key is a Morton code with
a leading 1 and two bits per level, so a cell's descendants form a contiguous key range at each level. A segment is
assigned to the cell containing its south-west corner, at the finest level whose cells are at least as large as the
segment. It therefore extends at most one cell further north and east.
"""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.geo import METRES_PER_DEGREE, longitude_difference
from waypulse.operators.skew import salted_join
from waypulse.operators.spatial import (
    PLACE_KEY,
    PLACES_PER_SALT,
    ROUNDING_MARGIN,
    filter_within_radius,
)

# Cells of about 600 m.
FINEST_LEVEL = 16

# Near a pole a circle spans many columns. Limit its cells to this many levels finer than its longitude radius.
_SEARCH_REFINEMENT = 4
# Shift-to-mask pairs that spread 16 bits across the even bits of a 32-bit integer.
_MORTON_MASKS = {8: 0x00FF00FF, 4: 0x0F0F0F0F, 2: 0x33333333, 1: 0x55555555}


def with_cell_key(segments: DataFrame) -> DataFrame:
    """Add each segment's extent (``d_lat``, ``d_lon``), ``level`` and ``cell_key``."""
    extent = {
        "d_lat": F.col("b_lat") - F.col("a_lat"),
        "d_lon": longitude_difference(F.col("b_lon"), F.col("a_lon")),
    }
    with_level = segments.withColumns(extent).withColumn(
        "level", _level_for_size("greatest(abs(d_lat), abs(d_lon))")
    )
    corner = {
        "row": _row("a_lat + least(d_lat, 0)"),
        "column": _grid_column_sql("a_lon + least(d_lon, 0)"),
    }
    return _with_morton_key(
        with_level.withColumns(
            {name: F.expr(index_sql) for name, index_sql in corner.items()}
        )
    )


def get_covering_cells(places: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Pair each place with every cell that may hold a segment within its radius, directly or in a descendant.

    Returns a few cells at the place's radius-based ``search_level`` and at each coarser level in ``levels``.
    """
    search_areas = places.filter(F.col("radius_m").between(0, float("inf"))).selectExpr(
        "*",
        f"least(radius_m / {METRES_PER_DEGREE}D, 360) + {ROUNDING_MARGIN} AS north",
        "least(north / cos(radians(lat)), 180) AS east",
    )
    search_level = F.least(
        _level_for_size("north / 2"), _level_for_size("east") + _SEARCH_REFINEMENT
    )
    coarser_levels = F.filter(
        F.lit(list(levels)).cast("array<int>"),
        lambda level: level < F.col("search_level"),
    )
    first_column = f"{_grid_column_sql('lon - east')} - 1"
    last_column = _grid_column_sql("lon + east")
    cells = (
        search_areas.withColumn("search_level", search_level)
        .withColumn(
            "level", F.explode(F.array_append(coarser_levels, F.col("search_level")))
        )
        .withColumn(
            "row",
            F.expr(
                f"explode(sequence(greatest({_row('lat - north')} - 1, 0), {_row('lat + north')}))"
            ),
        )
        .withColumn(
            "last",
            F.expr(f"least({last_column}, {first_column} + shiftleft(1, level) - 1)"),
        )
        .withColumn("column", F.expr(f"explode(sequence({first_column}, last))"))
    )
    return _with_morton_key(cells).select(
        *places.columns, "search_level", "level", "cell_key"
    )


def get_key_ranges(
    cells: Iterable[tuple[int, int, int]], levels: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield inclusive key ranges for ``(search_level, level, cell_key)`` cells from :func:`get_covering_cells`."""
    for search_level, level, key in cells:
        for depth in (
            target - level
            for target in levels
            if target == level or target > level == search_level
        ):
            yield key << 2 * depth, (key + 1 << 2 * depth) - 1


def find_segments_in_cells(
    cells: DataFrame, segments: DataFrame, search_levels: Sequence[int]
) -> DataFrame:
    """Join covering cells to segments, returning ``(lat, lon, radius_m, way_id, distance_m)`` per in-radius match."""
    replicated = segments.withColumn(
        "search_level", F.explode(F.lit(list(search_levels)).cast("array<int>"))
    )
    keyed_segments = replicated.withColumn(
        "cell_key", cell_key_at_level("search_level")
    ).drop("level")
    join_keys = ["search_level", "cell_key"]
    candidates = salted_join(
        cells, keyed_segments, join_keys, PLACE_KEY, rows_per_salt=PLACES_PER_SALT
    )
    lon_offset = longitude_difference(F.col("a_lon"), F.col("lon"))
    return filter_within_radius(
        candidates.withColumn("degrees_east", lon_offset), [*PLACE_KEY, "way_id"]
    )


def cell_key_at_level(level: int | str) -> Column:
    """Return the ancestor of ``cell_key`` at ``level``, or the key itself if it is at that level or coarser."""
    return F.expr(f"shiftright(cell_key, 2 * greatest(level - {level}, 0))")


def _level_for_size(degrees: str) -> Column:
    """Return the finest level whose cells are at least ``degrees`` wide."""
    return F.expr(
        f"int(greatest(floor(log2(360 / greatest({degrees}, {360 / 2**FINEST_LEVEL}D))), 0))"
    )


def _row(lat: str) -> str:
    return f"floor((least(greatest({lat}, -90), 90) + 90) / 360 * shiftleft(1, level))"


def _grid_column_sql(lon: str) -> str:
    return f"floor(({lon} + 180) / 360 * shiftleft(1, level))"


def _with_morton_key(cells: DataFrame) -> DataFrame:
    """Interleave the bits of ``row`` and ``column`` into ``cell_key``, wrapping ``column`` at the antimeridian."""
    cells = cells.withColumn("column", F.expr("pmod(column, shiftleft(1, level))"))
    for shift, mask in _MORTON_MASKS.items():
        spread_bits = {
            name: F.expr(f"(`{name}` | `{name}` << {shift}) & {mask}")
            for name in ("row", "column")
        }
        cells = cells.withColumns(spread_bits)
    return cells.withColumn(
        "cell_key", F.expr("shiftleft(1L, 2 * level) | `row` << 1 | column")
    ).drop("row", "column")

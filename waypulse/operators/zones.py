"""Density-based clustering of closures and severe congestion into risk zones that can span roads.

Space is partitioned into cubes small enough that all sites in a cube are neighbours. If a cube has enough incidents,
all of its sites are risky, and zones are connected components of cubes. Sites are compared pairwise only when the
bounding box of a cube's sites is inconclusive, which avoids an all-pairs comparison at dense junctions.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.geo import chord_distance_m, arc_to_chord_m, to_ecef
from waypulse.operators.congestion import is_blocked, filter_valid_coordinates
from waypulse.operators.keyed import first_per_key
from waypulse.operators.networks import connected_components
from waypulse.operators.skew import salted_join
from waypulse.workspace import materialize

_SITE_KEY = ["latitude", "longitude"]
_MIN_RADIUS_M = 1e-6
_SITES_PER_SALT = 200


def find_risk_zones(
    traffic: DataFrame, radius_m: float = 500.0, min_incidents: int = 5
) -> DataFrame:
    """Return each site with closed or severe readings, its ``incidents``, and its zone's id, incident and road counts.

    A site is risky if there are at least ``min_incidents`` within ``radius_m``, including its own. Risky sites
    transitively connected within that radius form one zone, identified by its lowest ``traffic_id``. Other sites
    have null zone columns.
    """
    grouped_incidents = (
        filter_valid_coordinates(traffic)
        .filter(is_blocked())
        .groupBy(*_SITE_KEY, "road_id")
    )
    road_incidents = materialize(
        grouped_incidents.agg(
            F.count("*").alias("incidents"), F.min("traffic_id").alias("site")
        )
    )
    grid = _Grid(max(radius_m, _MIN_RADIUS_M))
    sites = road_incidents.groupBy(*_SITE_KEY).agg(
        F.sum("incidents").alias("incidents"), F.min("site").alias("site")
    )
    sites = materialize(
        sites.withColumn("at", to_ecef(*_SITE_KEY)).withColumn("cube", grid.cube())
    )

    risky_sites = materialize(
        sites.join(_find_safe_sites(sites, grid, min_incidents), "site", "left_anti")
    )
    components = connected_components(_find_connected_cubes(risky_sites, grid)).toDF(
        "cube", "zone"
    )
    site_zones = salted_join(risky_sites, components, ["cube"], ["site"], "left")
    site_zones = materialize(
        site_zones.selectExpr(*_SITE_KEY, "site", "coalesce(zone, cube) AS zone")
    )
    zone_stats = (
        road_incidents.join(site_zones.drop("site"), _SITE_KEY)
        .groupBy("zone")
        .agg(
            F.min("site").alias("zone_id"),
            F.sum("incidents").alias("zone_incidents"),
            F.count_distinct("road_id").alias("zone_roads"),
        )
    )
    enriched_sites = sites.join(
        salted_join(site_zones.drop(*_SITE_KEY), zone_stats, ["zone"], ["site"]),
        "site",
        "left",
    )
    return enriched_sites.select(
        *_SITE_KEY, "incidents", "zone_id", "zone_incidents", "zone_roads"
    )


class _Grid:
    """A grid of cubes whose diagonal is just under the radius, so a site's neighbours are at most two cubes away."""

    def __init__(self, radius_m: float):
        self.reach = arc_to_chord_m(F.lit(radius_m))
        self._side = self.reach * (0.999 / math.sqrt(3))

    def cube(self, offsets: Column | None = None) -> Column:
        """Return the hashed id of the cube containing the point ``at``, optionally shifted by ``offsets``."""
        indices = [F.floor(F.col("at")[axis] / self._side) for axis in "xyz"]
        return F.xxhash64(
            *(
                indices
                if offsets is None
                else (index + offsets[i] for i, index in enumerate(indices))
            )
        )

    def cubes_in_reach(self, query_sites: DataFrame, sites: DataFrame) -> DataFrame:
        """Join each query site to every cube (``near``) whose bounding box of ``sites`` intersects its radius.

        ``all_near`` is true when the entire bounding box is within the radius.
        """
        bounds = [
            agg_func(f"at.{axis}").alias(f"{agg_func.__name__}_{axis}")
            for axis in "xyz"
            for agg_func in (F.min, F.max)
        ]
        boxes = sites.groupBy(F.col("cube").alias("near")).agg(
            *bounds, F.sum("incidents").alias("in_cube")
        )
        offsets_sql = ", ".join(
            f"array{offsets}" for offsets in product(range(-2, 3), repeat=3)
        )
        probes = query_sites.withColumn(
            "offsets", F.expr(f"explode(array({offsets_sql}))")
        )
        probes = probes.select(
            "site", "cube", "at", self.cube(F.col("offsets")).alias("near")
        )
        min_distance, max_distance = (
            F.sqrt(
                F.expr(
                    " + ".join(
                        f"pow(greatest({deltas_sql.format(axis)}), 2)" for axis in "xyz"
                    )
                )
            )
            for deltas_sql in (
                "min_{0} - at.{0}, at.{0} - max_{0}, 0",
                "at.{0} - min_{0}, max_{0} - at.{0}",
            )
        )
        matches = salted_join(probes, boxes, ["near"], ["site"]).filter(
            min_distance <= self.reach
        )
        nearby_cubes = matches.withColumns(
            {"gap": min_distance, "all_near": max_distance <= self.reach}
        )
        return materialize(
            nearby_cubes.select(
                "site", "cube", "at", "near", "in_cube", "gap", "all_near"
            )
        )

    def sites_in_reach(self, nearby_cubes: DataFrame, sites: DataFrame) -> DataFrame:
        """Join each row of ``nearby_cubes`` to that cube's sites within the radius, adding their ``incidents``."""
        other_sites = sites.selectExpr("cube AS near", "at AS other", "incidents")
        pairs = salted_join(
            nearby_cubes, other_sites, ["near"], ["site"], rows_per_salt=_SITES_PER_SALT
        )
        return pairs.filter(chord_distance_m(F.col("at"), F.col("other")) <= self.reach)


def _find_safe_sites(sites: DataFrame, grid: _Grid, min_incidents: int) -> DataFrame:
    sparse_cubes = (
        sites.groupBy("cube")
        .sum("incidents")
        .filter(F.col("sum(incidents)") < min_incidents)
    )
    nearby_cubes = grid.cubes_in_reach(
        salted_join(sites, sparse_cubes.select("cube"), ["cube"], ["site"]), sites
    )
    full_cube_counts = nearby_cubes.filter("all_near").selectExpr(
        "site", "in_cube AS incidents"
    )
    incident_counts = full_cube_counts.union(
        grid.sites_in_reach(nearby_cubes.filter("NOT all_near"), sites).select(
            "site", "incidents"
        )
    )
    return (
        incident_counts.groupBy("site")
        .sum("incidents")
        .filter(F.col("sum(incidents)") < min_incidents)
    )


def _find_connected_cubes(risky_sites: DataFrame, grid: _Grid) -> DataFrame:
    """Return an edge ``(a, b)`` for each pair of cubes with risky sites within the radius of each other.

    The site nearest to the other cube's bounding box is checked first, and the rest only if it has no neighbour there.
    """
    candidates = grid.cubes_in_reach(risky_sites, risky_sites).filter("cube < near")
    nearest_candidates = first_per_key(candidates, ["cube", "near"], ["gap", "site"])
    initial_edges = materialize(
        grid.sites_in_reach(nearest_candidates, risky_sites)
        .select("cube", "near")
        .distinct()
    )
    fallback_matches = grid.sites_in_reach(
        candidates.join(initial_edges, ["cube", "near"], "left_anti"), risky_sites
    )
    return initial_edges.union(fallback_matches.select("cube", "near").distinct()).toDF(
        "a", "b"
    )

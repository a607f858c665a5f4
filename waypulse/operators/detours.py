"""Route recommendations that avoid ways likely to be slow or closed in the weather at departure."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.geo import chord_distance_m, to_ecef
from waypulse.functions.time import ceil_time, floor_time, timestamp_literal, micros
from waypulse.operators.congestion import filter_valid_coordinates, with_weather_kind
from waypulse.operators.keyed import first_per_key, last_per_key
from waypulse.operators.networks import connected_components
from waypulse.operators.pace import (
    compute_base_paces,
    aggregate_pace_by_location,
    compute_way_paces,
)
from waypulse.operators.routing import Router, measure_segments
from waypulse.operators.skew import salted_join
from waypulse.operators.spatial import join_nearby_segments
from waypulse.operators.tiling import ENDPOINT_COLUMNS
from waypulse.workspace import materialize, run_concurrently

SNAP_RADIUS_M = 500.0
MAX_WEATHER_AGE = timedelta(hours=3)

# Side length, in degrees, of a grid cell assumed to have uniform weather.
_REGION_DEGREES = 0.1
_SECOND = timedelta(seconds=1)
_ROUTE_KEY = [*ENDPOINT_COLUMNS, "weather"]


def trips_from_roads(roads: DataFrame, departs_at: datetime) -> DataFrame:
    """Build one trip per road, from its start to its end, using ``road_id`` as the trip id."""
    trips = roads.select(
        "road_id",
        "start_lat",
        "start_lon",
        "end_lat",
        "end_lon",
        timestamp_literal(departs_at),
    )
    return trips.toDF(
        "trip_id", "origin_lat", "origin_lon", "dest_lat", "dest_lon", "departs_at"
    )


def recommend_routes(
    trips: DataFrame,
    segments: DataFrame,
    traffic: DataFrame,
    weather: DataFrame,
    snap_radius_m: float = SNAP_RADIUS_M,
    max_weather_age: timedelta = MAX_WEATHER_AGE,
) -> DataFrame:
    """Find each trip's lowest-effort route for the weather at departure and compare it with the shortest route.

    A way's effort is its length divided by the pace observed on it in ``traffic`` under the same weather,
    i.e. its free-flow equivalent in metres. ``advice`` is ``detour`` if the two routes differ in effort and
    ``direct`` if they do not. It is ``off_map`` if an endpoint is more than ``snap_radius_m`` from every
    road way, and ``no_route`` only if the endpoints are in different connected components.
    """
    spark = trips.sparkSession
    segments, location_paces = run_concurrently(
        spark,
        lambda: materialize(measure_segments(segments)),
        lambda: aggregate_pace_by_location(traffic, weather),
    )
    departures = with_weather_at_departure(trips, weather, max_weather_age)
    base_factors = compute_base_paces(location_paces).select(
        "weather", _cost_factor("base_pace").alias("usual_factor")
    )
    departures = salted_join(
        departures, base_factors, ["weather"], ["trip_id"], "left"
    ).fillna({"usual_factor": 1.0})
    weighted_segments, snapped = run_concurrently(
        spark,
        lambda: _with_cost_factors(segments, location_paces),
        lambda: snap_to_network(departures, segments, snap_radius_m),
    )
    # Without this filter, a search for an unreachable destination would traverse its entire connected component.
    connected = snapped.filter("start_network = end_network")
    routed = salted_join(
        snapped,
        _find_easiest_and_shortest_routes(connected, weighted_segments),
        _ROUTE_KEY,
        ["trip_id"],
        "left",
    )
    advice = (
        F.when(F.isnull("start_node") | F.isnull("end_node"), "off_map")
        .when(F.isnull("effort_m"), "no_route")
        .when(F.round(F.col("shortest_effort_m") - F.col("effort_m"), 3) > 0, "detour")
        .otherwise("direct")
    )
    metric_columns = ["route_m", "effort_m", "shortest_m", "shortest_effort_m"]
    return routed.select(
        "trip_id",
        advice.alias("advice"),
        "weather",
        "weather_at",
        *metric_columns,
        "route_nodes",
    )


def with_weather_at_departure(
    trips: DataFrame, weather: DataFrame, max_age: timedelta
) -> DataFrame:
    """As-of join each trip to the latest known ``weather`` in its origin region, reported at ``weather_at``.

    These are ``unknown`` and null if no report falls within ``max_age`` before departure, at one-second precision.
    """
    known_weather = with_weather_kind(filter_valid_coordinates(weather)).filter(
        F.col("weather") != "unknown"
    )
    report_keys = {
        "region": _region_key("latitude", "longitude"),
        "second": ceil_time("recorded_at", _SECOND),
    }
    reports = known_weather.withColumns(report_keys).selectExpr(
        "region", "second", "recorded_at AS weather_at", "weather"
    )
    reports = last_per_key(reports, ["region", "second"], ["weather_at", "weather"])
    trip_keys = {
        "region": _region_key("origin_lat", "origin_lon"),
        "second": floor_time("departs_at", _SECOND),
    }
    keyed_trips = trips.withColumns(trip_keys)
    # Replicate each report to its own period and the next, so a window partition spans a bounded number of seconds.
    period = max(max_age, _SECOND)
    report_periods = F.array(
        floor_time("second", period),
        ceil_time(F.timestamp_micros(F.unix_micros("second") + 1), period),
    )
    lookups = (
        keyed_trips.select("region", "second")
        .distinct()
        .withColumn("period", floor_time("second", period))
    )
    timeline = reports.withColumn("period", F.explode(report_periods)).unionByName(
        lookups, allowMissingColumns=True
    )
    window = Window.partitionBy("region", "period").orderBy("second")
    latest = F.max(
        F.when(F.isnotnull("weather"), F.struct("weather_at", "weather"))
    ).over(window)
    matched = (
        timeline.withColumn("latest", latest)
        .filter(F.isnull("weather"))
        .select("region", "second", "latest.*")
    )
    fresh = matched.filter(
        F.unix_micros("second") - F.unix_micros("weather_at") <= micros(max_age)
    )
    joined = salted_join(keyed_trips, fresh, ["region", "second"], ["trip_id"], "left")
    return materialize(joined.drop("region", "second").fillna({"weather": "unknown"}))


def snap_to_network(
    trips: DataFrame, segments: DataFrame, radius_m: float
) -> DataFrame:
    """Add each endpoint's nearest node among segments within the radius and its connected component, or nulls."""
    endpoints = trips.selectExpr(
        "stack(2, origin_lat, origin_lon, dest_lat, dest_lon) AS (latitude, longitude)"
    )
    locations = (
        filter_valid_coordinates(endpoints)
        .toDF("lat", "lon")
        .distinct()
        .withColumn("radius_m", F.lit(float(radius_m)))
    )

    def build_candidate(end: str) -> Column:
        fields = (
            F.col(f"{end}_{suffix}").alias(name)
            for suffix, name in (("node", "vertex"), ("lat", "y"), ("lon", "x"))
        )
        return F.struct(
            chord_distance_m(F.col("at"), F.col(end)).alias("distance"), *fields
        )

    nearby_segments = join_nearby_segments(
        locations.withColumn("at", to_ecef("lat", "lon")), segments
    )
    candidates = nearby_segments.select(
        "lat",
        "lon",
        F.inline(F.array(F.least(build_candidate("a"), build_candidate("b")))),
    )
    components = connected_components(segments.selectExpr("a_node AS a", "b_node AS b"))
    nearest = materialize(
        first_per_key(candidates, ["lat", "lon"], ["distance", "vertex"])
    )
    nearest = materialize(salted_join(nearest, components, ["vertex"], ["lat", "lon"]))
    for input_prefix, output_prefix in (("origin", "start"), ("dest", "end")):
        join_keys = [f"{input_prefix}_lat", f"{input_prefix}_lon"]
        output_columns = [
            f"{output_prefix}_{name}" for name in ("node", "lat", "lon", "network")
        ]
        nodes = nearest.select("lat", "lon", "vertex", "y", "x", "root").toDF(
            *join_keys, *output_columns
        )
        trips = salted_join(trips, nodes, join_keys, ["trip_id"], "left")
    return materialize(trips)


def _with_cost_factors(segments: DataFrame, location_paces: DataFrame) -> DataFrame:
    factors = F.map_from_entries(
        F.collect_list(F.struct("weather", _cost_factor("pace")))
    ).alias("factors")
    way_factors = (
        compute_way_paces(location_paces, segments).groupBy("way_id").agg(factors)
    )
    return materialize(segments.drop("a", "b").join(way_factors, "way_id", "left"))


def _find_easiest_and_shortest_routes(
    trips: DataFrame, weighted_segments: DataFrame
) -> DataFrame:
    """Return the lowest-effort route's nodes and totals, and the shortest route's totals, per endpoints and weather."""
    routes = Router(weighted_segments).beside_shortest(
        trips.withColumnRenamed("weather", "profile")
    )
    formatted = routes.withColumn("route_nodes", F.expr("array_join(path, ',')")).drop(
        "path"
    )
    return formatted.withColumnRenamed("profile", "weather")


def _cost_factor(pace_column: str) -> Column:
    """Return the inverse pace, rounded so that floating-point summation order cannot affect route selection."""
    return F.round(1 / F.col(pace_column), 6)


def _region_key(lat: str, lon: str) -> Column:
    return F.xxhash64(
        F.floor(F.col(lat) / _REGION_DEGREES), F.floor(F.col(lon) / _REGION_DEGREES)
    )

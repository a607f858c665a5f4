"""Build provider requests. Access keys are not included; the connection adds them at call time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.geo import format_coordinates
from waypulse.functions.text import format_decimal
from waypulse.operators.readings import POINT_KEY
from waypulse.operators.skew import salted_join

MAX_JITTER_DEGREES = 0.0005
MAP_QUERY = 'way(around:%s, %s, %s) ["highway"]'


def build_map_requests(runs: DataFrame) -> DataFrame:
    """Return ``(kind, run_id, request)`` with a query for the roads within each valid run's search radius."""
    query = F.format_string(
        MAP_QUERY, *(format_decimal(name) for name in ("radius_m", "lat", "lon"))
    )
    return runs.select(F.lit("map").alias("kind"), "run_id", query.alias("request"))


def build_route_requests(roads: DataFrame) -> DataFrame:
    """Return ``(kind, road_id, request)`` for the route from each road's start to its end."""
    endpoints = F.concat_ws(
        ":",
        format_coordinates("start_lat", "start_lon"),
        format_coordinates("end_lat", "end_lon"),
    )
    return roads.select(
        F.lit("route").alias("kind"), "road_id", endpoints.alias("request")
    )


def build_point_requests(
    points: DataFrame, flow_coordinates: tuple[str, str] = ("latitude", "longitude")
) -> DataFrame:
    """Add ``kind`` and ``request``: a flow request per sampling point, plus a weather request at each route's first."""
    kinds = F.when(F.col("sample_no") == 1, F.lit(["flow", "weather"])).otherwise(
        F.lit(["flow"])
    )
    request = F.when(F.col("kind") == "flow", format_coordinates(*flow_coordinates))
    return points.withColumn("kind", F.explode(kinds)).withColumn(
        "request", request.otherwise(format_coordinates("latitude", "longitude"))
    )


def jitter_points(polls: DataFrame, points: DataFrame, seed: int = 0) -> DataFrame:
    """Return each poll's sampling points with jittered ``query_lat`` and ``query_lon`` coordinates.

    Varying the coordinates slightly on each poll bypasses the provider's cache. The offsets are
    derived from a hash of the row key, so a retried task produces the same requests.
    """

    def add_jitter(axis: str) -> Column:
        return F.col(axis) + F.xxhash64(F.lit(seed), F.lit(axis), *POINT_KEY) * (
            MAX_JITTER_DEGREES / 2**63
        )

    planned_points = salted_join(
        polls.select("poll_id", "road_id"), points, ["road_id"], ["poll_id"]
    )
    return planned_points.withColumns(
        {"query_lat": add_jitter("latitude"), "query_lon": add_jitter("longitude")}
    )

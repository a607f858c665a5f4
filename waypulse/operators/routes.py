"""Parse each road's route and select sampling points along it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.geo import chord_distance_m, arc_to_chord_m, to_ecef, geodesic_m
from waypulse.functions.json import with_numeric_json_struct
from waypulse.operators.answers import get_latest_responses

ROUTE_RESPONSE_SCHEMA = """
    routes array<struct<legs: array<struct<
        summary: struct<lengthInMeters: double>, points: array<struct<latitude: double, longitude: double>>
    >>>>"""

# Aim for about ten samples per route, with the interval clamped between 250 m and 2 km.
SAMPLES_PER_ROUTE = 10
MIN_INTERVAL_M = 250.0
MAX_INTERVAL_M = 2000.0


def sampling_interval(length_m: Column) -> Column:
    """Return the sampling interval in metres for a route length. A null length is treated as 0."""
    return F.least(
        F.greatest(length_m / SAMPLES_PER_ROUTE, F.lit(MIN_INTERVAL_M)),
        F.lit(MAX_INTERVAL_M),
    )


def parse_latest_routes(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the first leg of each road's latest route response into ``points``, ``length_m`` and ``interval_m``.

    ``status`` is ok, no_points or no_route; all three columns are null for no_route. Use ``extra_columns`` to
    include the response's ``fetched_at`` and ``call_id``.
    """
    parsed_df = with_numeric_json_struct(
        get_latest_responses(responses, "route", "road_id"),
        "answer",
        "body",
        ROUTE_RESPONSE_SCHEMA,
    )
    legs = parsed_df.selectExpr(
        "road_id",
        *extra_columns,
        """explode_outer(filter(
            array(get(get(answer.routes, 0).legs, 0)),
            leg -> exists(leg.points, p -> p.latitude IS NULL OR p.longitude IS NULL) IS NOT TRUE
        )) AS leg""",
    )
    routes = legs.selectExpr(
        "road_id",
        *extra_columns,
        "CASE WHEN leg IS NULL THEN 'no_route' WHEN size(leg.points) > 0 THEN 'ok' ELSE 'no_points' END AS status",
        "if(leg IS NULL, NULL, coalesce(leg.points, array())) AS points",
        "if(leg IS NULL, NULL, coalesce(try_cast(leg.summary.lengthInMeters AS bigint), 0)) AS length_m",
    )
    return routes.withColumn(
        "interval_m",
        F.when(F.isnotnull("length_m"), sampling_interval(F.col("length_m"))),
    )


def extract_routes(roads: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each road's route ``status`` (no_answer without a response), ``point_count``, length and interval."""
    routes = parse_latest_routes(responses).withColumn(
        "point_count", F.array_size("points")
    )
    road_routes = roads.join(routes, "road_id", "left").fillna({"status": "no_answer"})
    return road_routes.select(
        "road_id", "status", "point_count", "length_m", "interval_m"
    )


def with_downsampled_points(routes: DataFrame) -> DataFrame:
    """Downsample each route's ``points``, recording each point's original index as ``point_idx``.

    Keep the first point, then each point at least ``interval_m`` from the last one kept, measured directly
    rather than along the route. Each choice depends on the previous one, so this is a fold over the array.
    """

    def to_indexed_point(point: Column, index: Column) -> Column:
        position = to_ecef(point["latitude"], point["longitude"])
        return F.struct(
            index.alias("point_idx"), point.alias("degrees"), position.alias("at")
        )

    def append_if_far_enough(acc: Column, point: Column) -> Column:
        is_far_enough = chord_distance_m(
            F.element_at(acc, -1)["at"], point["at"]
        ) >= F.col("least_chord_m")
        return F.when(is_far_enough, F.concat(acc, F.array(point))).otherwise(acc)

    indexed_routes = routes.withColumns(
        {
            "points": F.transform("points", to_indexed_point),
            "least_chord_m": arc_to_chord_m(F.col("interval_m")),
        }
    )
    sampled_points = F.aggregate(
        "points", F.slice("points", 1, 1), append_if_far_enough
    )
    flatten_sql = "transform(points, p -> struct(p.point_idx, p.degrees.latitude, p.degrees.longitude))"
    typed_points = F.expr(flatten_sql).cast(
        "array<struct<point_idx: int, latitude: double, longitude: double>>"
    )
    return (
        indexed_routes.withColumn("points", sampled_points)
        .withColumn("points", typed_points)
        .drop("least_chord_m")
    )


def downsample_routes(routes: DataFrame) -> DataFrame:
    """Explode each route's ``points`` into one row per point selected by :func:`with_downsampled_points`."""
    route_columns = [name for name in routes.columns if name != "points"]
    points = with_downsampled_points(routes).select(
        *route_columns, F.posexplode("points").alias("position", "point")
    )
    return points.selectExpr(*route_columns, "point.*", "position + 1 AS sample_no")


def build_sampling_points(roads: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ``(road_id, point_idx, sample_no, latitude, longitude, interval_m)`` for roads with a route."""
    points = downsample_routes(parse_latest_routes(responses)).join(
        roads.select("road_id"), "road_id"
    )
    return points.select(
        "road_id", "point_idx", "sample_no", "latitude", "longitude", "interval_m"
    )


def compute_point_distances(routes: DataFrame) -> DataFrame:
    """Compute the segment and cumulative distances in metres for every route point except the first."""
    route_window = Window.partitionBy("road_id").orderBy("point_idx")
    points = routes.select(
        "road_id", F.posexplode("points").alias("point_idx", "point")
    ).select(
        "road_id",
        "point_idx",
        to_ecef("point.latitude", "point.longitude").alias("here"),
    )
    segments = points.withColumn("before", F.lag("here").over(route_window)).filter(
        F.col("point_idx") > 0
    )
    distances = segments.select(
        "road_id", "point_idx", geodesic_m("before", "here").alias("distance_m")
    )
    return distances.withColumn("along_m", F.sum("distance_m").over(route_window))

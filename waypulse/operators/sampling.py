"""Build speed, congestion and weather samples at points along each poll's road."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.functions.geo import map_link
from waypulse.operators.answers import join_responses
from waypulse.operators.key_filter import split_by_bloom_filter
from waypulse.operators.messages import poll_status
from waypulse.operators.quality import to_quarantine_records
from waypulse.operators.readings import (
    FLOW_VALUE_COLUMNS,
    POINT_KEY,
    first_flow_answers,
    poll_weather,
    parse_flow_responses,
)
from waypulse.operators.routes import parse_latest_routes, downsample_routes
from waypulse.operators.skew import salted_join
from waypulse.sources.schemas import WEATHER_VALUE_COLUMNS
from waypulse.workspace import estimate_input_bytes, materialize

COORDINATE_DECIMALS = 6
# Minimum poll input size at which filtering unplanned flow responses at scan time justifies materializing the points.
BACKLOG_BYTES = 16 * 1024 * 1024

SAMPLE_COLUMNS = [
    *POINT_KEY,
    "road_id",
    "road_name",
    "latitude",
    "longitude",
    *FLOW_VALUE_COLUMNS,
    "mapurl",
    *WEATHER_VALUE_COLUMNS,
    "traffic_condition",
    "recorded_at",
]


def sample_polls(
    polls: DataFrame,
    roads: DataFrame,
    responses: DataFrame,
    points: DataFrame | None = None,
) -> DataFrame:
    """Return one row per poll and planned point, or a single row for a poll with no points.

    ``status`` is ok for a valid sample. Otherwise it gives the failure reason for the poll (unreadable,
    unknown_road, no_route) or the point (no_answer, failed_call, no_speed).

    Routes are downsampled once per road unless ``points`` is provided. Weather is joined once per poll, and only
    flow responses for planned points are parsed. For a backlog, a Bloom filter also drops most other responses
    before the shuffle.
    """
    points = (
        downsample_routes(parse_latest_routes(responses)) if points is None else points
    ).select(
        "road_id",
        "point_idx",
        map_link("latitude", "longitude").alias("mapurl"),
        F.round("latitude", COORDINATE_DECIMALS).alias("latitude"),
        F.round("longitude", COORDINATE_DECIMALS).alias("longitude"),
    )
    road_points = roads.select("road_id", "road_name").join(points, "road_id", "left")
    polls_with_weather = polls.join(
        poll_weather(responses).drop("attempt"), "poll_id", "left"
    )
    planned_points = salted_join(
        polls_with_weather,
        road_points,
        ["road_id"],
        ["poll_id"],
        "left",
        keys_from=polls,
    )
    if estimate_input_bytes(polls) >= BACKLOG_BYTES:
        planned_points = materialize(planned_points)
        responses = split_by_bloom_filter(
            responses, planned_points.select(*POINT_KEY)
        ).likely
    return parse_flow_responses(
        join_responses(planned_points, first_flow_answers(responses), POINT_KEY)
    ).withColumns(
        {
            "status": poll_status()
            .when(F.isnull("point_idx"), "no_route")
            .otherwise(F.col("status")),
            # Offset by one microsecond per point to keep (road_id, recorded_at) unique and stable across replays.
            "recorded_at": F.timestamp_micros(
                F.unix_micros("sent_at") + F.col("point_idx")
            ),
        }
    )


def get_accepted_samples(samples: DataFrame) -> DataFrame:
    """Return the rows from :func:`sample_polls` that have a valid reading."""
    return samples.filter(F.col("status") == "ok").select(*SAMPLE_COLUMNS)


def get_rejected_samples(samples: DataFrame) -> DataFrame:
    """Return the failed polls and points from :func:`sample_polls` as quarantine records."""
    return to_quarantine_records(
        samples.filter(F.col("status") != "ok"), "poll", POINT_KEY, "status", "payload"
    )


def summarize_poll_outcomes(samples: DataFrame) -> DataFrame:
    """Return each poll's planned and sampled point counts, with an ``outcome`` explaining any difference."""
    is_sampled = F.col("status") == "ok"
    poll_error = F.when(F.isnull("point_idx"), F.col("status")).alias("fault")
    poll_counts = samples.groupBy("poll_id", "road_id", poll_error).agg(
        F.count("point_idx").alias("planned"),
        F.count_if(is_sampled).alias("sampled"),
        F.bool_or(is_sampled & F.isnotnull("weather_conditions")).alias("has_weather"),
    )
    coverage = F.when(F.col("sampled") == 0, "no_samples").when(
        F.col("sampled") < F.col("planned"), "incomplete"
    )
    outcome = F.coalesce("fault", coverage.otherwise("complete")).alias("outcome")
    return poll_counts.select(
        "poll_id", "road_id", outcome, "planned", "sampled", "has_weather"
    )

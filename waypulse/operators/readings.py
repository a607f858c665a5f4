"""Parse speed and weather readings from provider responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.json import (
    is_json_object,
    with_json_variant,
    with_numeric_json_struct,
    with_json_struct,
)
from waypulse.operators.answers import CALL_ORDER, HTTP_OK, MAX_ATTEMPTS
from waypulse.operators.keyed import first_per_key

POINT_KEY = ["poll_id", "point_idx"]

FLOW_RESPONSE_SCHEMA = """
    flowSegmentData struct<
        currentSpeed: int, freeFlowSpeed: int, currentTravelTime: int, freeFlowTravelTime: int, roadClosure: boolean
    >"""
# Output column names for the flow response fields, in schema order.
FLOW_VALUE_COLUMNS = [
    "current_speed",
    "free_flow_speed",
    "current_travel_time",
    "free_flow_travel_time",
    "road_closure",
]

WEATHER_RESPONSE_SCHEMA = (
    "current struct<condition: struct<text: string>, temp_c: double, humidity: double>"
)

# Minimum ratio of speed to free-flow speed per congestion class, least congested first. Severe has no minimum.
_MIN_SPEED_RATIOS = {"Free Flow": 1.0, "Moderate": 0.5, "Heavy": 0.3}
CONGESTION_CLASSES = [*_MIN_SPEED_RATIOS, "Severe"]
CONGESTED_CLASSES = ["Heavy", "Severe"]


def classify_congestion(speed: Column, free_flow_speed: Column) -> Column:
    """Return the congestion class for a speed relative to the free-flow speed, or null if either is null."""
    matches = [
        F.when(speed >= ratio * free_flow_speed, name)
        for name, ratio in _MIN_SPEED_RATIOS.items()
    ]
    return F.coalesce(*matches, F.when(speed < free_flow_speed, CONGESTION_CLASSES[-1]))


def first_flow_answers(responses: DataFrame) -> DataFrame:
    """Return the ``call_id``, ``body`` and ``succeeded`` flag of the earliest flow call for each point."""
    calls = responses.filter(
        (F.col("kind") == "flow") & F.isnotnull("poll_id") & F.isnotnull("point_idx")
    )
    results = calls.select(
        *POINT_KEY,
        *CALL_ORDER,
        F.col("status").eqNullSafe(HTTP_OK).alias("succeeded"),
        "body",
    )
    return first_per_key(results, POINT_KEY, CALL_ORDER).drop("fetched_at")


def parse_flow_responses(responses: DataFrame) -> DataFrame:
    """Replace the response columns with a parsed reading and its ``status``: ok, no_answer, failed_call or no_speed.

    The reading columns are null unless the status is ok.
    """
    passthrough_columns = [
        name
        for name in responses.columns
        if name not in ("call_id", "succeeded", "body")
    ]
    parsed_df = with_numeric_json_struct(
        responses, "answer", "if(succeeded, body, NULL)", FLOW_RESPONSE_SCHEMA
    )
    base_columns = [*passthrough_columns, "call_id", "succeeded"]
    classified_df = (
        parsed_df.select(*base_columns, "answer.flowSegmentData.*")
        .toDF(*base_columns, *FLOW_VALUE_COLUMNS)
        .fillna({"road_closure": False})
        .withColumn(
            "traffic_condition",
            classify_congestion(F.col("current_speed"), F.col("free_flow_speed")),
        )
    )
    return classified_df.selectExpr(
        *passthrough_columns,
        """CASE WHEN traffic_condition IS NOT NULL THEN 'ok' WHEN succeeded THEN 'no_speed'
                WHEN call_id IS NOT NULL THEN 'failed_call' ELSE 'no_answer' END AS status""",
        *(
            f"if(traffic_condition IS NOT NULL, {name}, NULL) AS {name}"
            for name in FLOW_VALUE_COLUMNS
        ),
        "traffic_condition",
    )


def with_weather_report(calls: DataFrame) -> DataFrame:
    """Add ``report``, the parsed weather response body, and ``is_good``, true for HTTP 200 with a JSON object."""
    parsed_df = with_json_variant(
        calls, "report", f"if(kind = 'weather' AND status = {HTTP_OK}, body, NULL)"
    )
    return parsed_df.withColumn("is_good", is_json_object("report"))


def poll_weather(responses: DataFrame) -> DataFrame:
    """Return each poll's weather from its first valid response, or nulls if none. Missing fields get defaults."""
    calls = responses.filter(
        (F.col("kind") == "weather")
        & F.isnotnull("poll_id")
        & F.col("attempt").between(1, MAX_ATTEMPTS)
    )
    reports = with_json_struct(
        with_weather_report(calls), "report", "report", WEATHER_RESPONSE_SCHEMA
    )
    weather = F.struct(
        "attempt",
        "call_id",
        F.coalesce("report.current.condition.text", F.lit("Unknown")).alias(
            "weather_conditions"
        ),
        F.coalesce("report.current.temp_c", F.lit(0.0)).alias("temperature"),
        F.coalesce("report.current.humidity", F.lit(0.0)).alias("humidity"),
    )
    first_valid = F.min(F.when(F.isnotnull("report"), weather)).alias("weather")
    return (
        reports.groupBy("poll_id")
        .agg(first_valid)
        .select("poll_id", "weather.*")
        .drop("call_id")
    )

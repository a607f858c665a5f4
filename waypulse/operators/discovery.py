"""Road discovery: derive one road per name from user-entered coordinates and map elements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.json import with_numeric_json_struct
from waypulse.functions.text import null_if_empty, parse_decimal, strip
from waypulse.operators.answers import (
    join_responses,
    get_latest_responses,
    get_successful_responses,
)
from waypulse.operators.keyed import last_per_key

# Default search centre and radius for runs that do not specify them.
DEFAULT_LATITUDE = "28.60507059568563"
DEFAULT_LONGITUDE = "77.44698311030206"
DEFAULT_RADIUS_M = 500.0

MAP_RESPONSE_SCHEMA = """
    elements array<struct<
        type: string, id: bigint, lat: double, lon: double, nodes: array<bigint>, tags: map<string, string>
    >>"""


def fill_run_defaults(runs: DataFrame) -> DataFrame:
    """Fill null latitude, longitude and radius values with their defaults, each independently."""
    defaults = {
        "latitude": DEFAULT_LATITUDE,
        "longitude": DEFAULT_LONGITUDE,
        "radius_m": DEFAULT_RADIUS_M,
    }
    return runs.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def validate_coordinates(runs: DataFrame) -> DataFrame:
    """Add each run's ``status`` (valid, missing or invalid) and, if valid, ``lat`` and ``lon``."""
    lat_text = strip("latitude")
    lon_text = strip("longitude")
    parsed = fill_run_defaults(runs).withColumns(
        {"lat": parse_decimal(lat_text), "lon": parse_decimal(lon_text)}
    )
    is_valid = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return parsed.withColumns(
        {
            "status": F.when(is_valid, "valid")
            .when((lat_text == "") | (lon_text == ""), "missing")
            .otherwise("invalid"),
            "lat": F.when(is_valid, F.col("lat")),
            "lon": F.when(is_valid, F.col("lon")),
        }
    )


def valid_runs(runs: DataFrame) -> DataFrame:
    """Return ``(run_id, lat, lon, radius_m)`` for runs with valid coordinates."""
    return (
        validate_coordinates(runs)
        .filter(F.col("status") == "valid")
        .select("run_id", "lat", "lon", "radius_m")
    )


def parse_map_responses(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each run's latest map response ``elements``, or its rejection reason (``refusal``) and ``evidence``."""
    joined = join_responses(
        validate_coordinates(runs),
        get_latest_responses(responses, "map", "run_id"),
        ["run_id"],
    )
    is_valid = F.col("status") == "valid"
    rejection_reason = (
        F.when(~is_valid, F.concat("status", F.lit("_coordinates")))
        .when(F.col("call_id").isNull(), "no_answer")
        .when(F.col("answer").isNull(), "unreadable_answer")
    )
    evidence = F.when(~is_valid, F.to_json(F.struct("latitude", "longitude"))).when(
        F.isnull("answer"), F.col("body")
    )
    return with_numeric_json_struct(
        joined, "answer", "if(status = 'valid', body, NULL)", MAP_RESPONSE_SCHEMA
    ).select(
        "run_id",
        "requested_at",
        rejection_reason.alias("refusal"),
        evidence.alias("evidence"),
        "answer.elements",
    )


def split_map_elements(responses: DataFrame) -> DataFrame:
    """Explode each map response into nodes and ways, deduplicating by type and id and keeping the last occurrence."""
    parsed = with_numeric_json_struct(
        get_successful_responses(responses, "map", "run_id"),
        "answer",
        "body",
        MAP_RESPONSE_SCHEMA,
    )
    elements = _explode_elements(parsed, ["call_id", "run_id"], "answer.elements")
    valid_elements = elements.filter(
        F.col("type").isin("node", "way") & F.col("id").isNotNull()
    )
    # A response's elements come from one row and are already in the same partition, so no shuffle is needed.
    recency = F.row_number().over(
        Window.partitionBy("call_id", "type", "id").orderBy(F.desc("position"))
    )
    return (
        valid_elements.withColumn("recency", recency)
        .filter(F.col("recency") == 1)
        .drop("position", "recency")
    )


def filter_road_ways(ways: DataFrame) -> DataFrame:
    """Keep ways that have a ``highway`` tag, regardless of its value."""
    return ways.filter(F.map_contains_key("tags", "highway"))


def with_road_name(ways: DataFrame) -> DataFrame:
    """Return road ways with a ``road_name`` from their name or else their route number; drop those with neither."""
    tags = F.col("tags")
    name = F.coalesce(
        null_if_empty(tags["name"]),
        F.concat(F.lit("Highway "), null_if_empty(tags["ref"])),
    )
    return (
        filter_road_ways(ways)
        .withColumn("road_name", name)
        .filter(F.col("road_name").isNotNull())
    )


def with_way_endpoints(
    ways: DataFrame, nodes: DataFrame, scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the id and coordinates of each way's first and last node; drop ways that lack either node.

    ``scope_columns`` are additional join keys for the node lookup, such as ``run_id``.
    """
    for end, index in (("start", 1), ("end", -1)):
        endpoints = nodes.selectExpr(
            *scope_columns,
            f"node_id AS {end}_node",
            f"lat AS {end}_lat",
            f"lon AS {end}_lon",
        )
        ways = ways.withColumn(f"{end}_node", F.try_element_at("nodes", F.lit(index)))
        ways = ways.join(endpoints, [*scope_columns, f"{end}_node"])
    return ways


def merge_roads(ways: DataFrame, scope_columns: Sequence[str]) -> DataFrame:
    """Merge ways into one road per name and ``scope_columns``, from their minimum start to their maximum end.

    Coordinates are compared by latitude, then longitude, so both endpoints are real nodes. Ties between
    nodes at the same coordinates are broken by the lowest id.
    """
    # Bitwise NOT reverses the id order, so max() breaks ties by the lowest id.
    merged = ways.groupBy(*scope_columns, "road_name").agg(
        F.count("*").alias("ways"),
        F.min(F.struct("start_lat", "start_lon", "start_node")).alias("start"),
        F.max(
            F.struct("end_lat", "end_lon", F.bitwise_not("end_node").alias("end_node"))
        ).alias("end"),
    )
    roads = merged.select(*scope_columns, "road_name", "ways", "start.*", "end.*")
    return roads.withColumn("end_node", F.bitwise_not("end_node"))


def roads_from_responses(responses: DataFrame) -> DataFrame:
    """Build each run's roads from the ``elements`` returned by :func:`parse_map_responses`."""
    run_columns = ["run_id", "requested_at"]
    elements = _explode_elements(responses, run_columns, "elements")
    nodes = elements.filter(F.col("type") == "node").selectExpr(
        "run_id", "id AS node_id", "position", "lat", "lon"
    )
    valid_nodes = last_per_key(nodes, ["run_id", "node_id"], ["position"]).dropna(
        subset=["lat", "lon"]
    )
    ways = with_road_name(elements.filter(F.col("type") == "way")).select(
        *run_columns, "road_name", "nodes"
    )
    return merge_roads(with_way_endpoints(ways, valid_nodes, ["run_id"]), run_columns)


def _explode_elements(
    responses: DataFrame, keep_columns: Sequence[str], elements_column: str
) -> DataFrame:
    exploded = responses.select(
        *keep_columns, F.posexplode(elements_column).alias("position", "element")
    )
    return exploded.select(*keep_columns, "position", "element.*")

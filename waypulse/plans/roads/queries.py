"""Queries over road and map data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.jobs.roads import discover_roads, onboard_roads, validate_road_messages
from waypulse.operators import discovery, messages, spatial
from waypulse.operators.networks import find_road_networks
from waypulse.sources.datasets import read_table, read_tables, stream_table
from waypulse.sources.map_index import MapIndex
from waypulse.sources.schemas import ROAD_COORDINATES
from waypulse.sources.store import Store
from waypulse.sources.topics import Outbox
from waypulse.streaming.ingest import ingest_roads
from waypulse.workspace import materialize, create_scratch_dir


def coordinate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each discovery run's coordinates as valid, missing or invalid, after applying defaults."""
    runs = discovery.validate_coordinates(read_table(spark, data_dir, "discovery_runs"))
    return runs.select("run_id", "status", "lat", "lon", "radius_m")


def map_elements_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the recorded map responses into one row per node or way."""
    return discovery.split_map_elements(
        read_table(spark, data_dir, "provider_responses")
    ).selectExpr(
        "call_id",
        "type AS element_type",
        "id AS element_id",
        "run_id",
        "lat",
        "lon",
        "array_join(nodes, ',') AS node_ids",
        *(f"tags['{tag}'] AS {tag}" for tag in ("highway", "name", "ref")),
    )


def named_way_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road name and the start and end coordinates of each road way in the stored map."""
    ways, nodes = read_tables(spark, data_dir, "map_ways", "map_nodes")
    return discovery.with_way_endpoints(discovery.with_road_name(ways), nodes).select(
        "way_id", "road_name", *ROAD_COORDINATES
    )


def ways_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the road ways in the stored map that pass within each valid run's radius."""
    return spatial.ways_within_radius(*_read_runs_and_map(spark, data_dir))


def ways_from_map_index(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Find the road ways within each valid run's radius using a spatial index, building one if no path is given."""
    runs, ways, nodes = _read_runs_and_map(spark, data_dir)
    index = (
        index
        or MapIndex(spark, f"{create_scratch_dir(spark, 'map')}/index")
        .build(ways, nodes)
        .path
    )
    return MapIndex(spark, index).ways_within_radius(runs)


def road_discovery_from_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the named roads around each valid run from the stored map, without calling a provider."""
    runs, ways, nodes = _read_runs_and_map(spark, data_dir)
    roads = spatial.find_roads_near_places(
        runs, ways, nodes, spatial.build_way_segments(ways, nodes)
    )
    return spatial.join_to_runs(runs, roads).select(
        "run_id", "road_name", "ways", *ROAD_COORDINATES
    )


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group road ways into connected components, to find networks with no route between them."""
    return find_road_networks(read_table(spark, data_dir, "map_ways"))


def road_discovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the roads in each run's recorded map response as one message, and read them back from the topic."""
    outbox = discover_roads(spark, data_dir, create_scratch_dir(spark, "discovery"))
    return messages.decode_published_roads(outbox.read(messages.ROAD_TOPIC))


def road_message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the road messages and validate each road against the roads table's constraints."""
    items = validate_road_messages(
        spark, data_dir, create_scratch_dir(spark, "road-messages")
    )
    return items.select(
        "message_id", "item_no", "status", "road_name", *ROAD_COORDINATES
    )


def road_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the road names that would violate the roads table's unique constraint."""
    topic_messages, roads = read_tables(spark, data_dir, "topic_messages", "roads")
    return messages.find_road_name_conflicts(
        messages.decode_road_messages(topic_messages), roads
    )


def road_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the road topic into the roads table and return all roads, flagging inserted rows with ``is_new``."""
    store = Store(spark, create_scratch_dir(spark, "road-ingest"), base=data_dir)
    ingest_roads(
        stream_table(spark, data_dir, "topic_messages"), store
    ).awaitTermination()
    new_roads = store.roads.added().drop("load").withColumn("is_new", F.lit(True))
    return (
        store.roads.initial().withColumn("is_new", F.lit(False)).unionByName(new_roads)
    )


def road_onboarding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover roads from user-entered coordinates, store the new ones and publish their first poll messages."""
    store = Store(spark, create_scratch_dir(spark, "onboarding"), base=data_dir)
    discovered_roads = onboard_roads(store, data_dir)
    discovery_summary = discovered_roads.groupBy("road_name").agg(
        F.min_by("run_id", F.struct("sent_at", "run_id")).alias("run_id"),
        F.count("*").alias("runs"),
    )
    polls = (
        Outbox(spark, store.location)
        .read(messages.POLL_TOPIC)
        .selectExpr("message_key AS road_id", "payload")
    )
    onboarded_roads = (
        store.roads.added().join(discovery_summary, "road_name").join(polls, "road_id")
    )
    return onboarded_roads.select(
        "road_name", "run_id", *ROAD_COORDINATES, "runs", "road_id", "payload"
    )


def _read_runs_and_map(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    runs, ways, nodes = read_tables(
        spark, data_dir, "discovery_runs", "map_ways", "map_nodes"
    )
    return discovery.valid_runs(runs), ways, nodes

"""Encode and decode the two message types: discovered roads and road poll requests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.json import (
    is_json_object,
    json_field,
    with_json_variant,
    with_json_struct,
)
from waypulse.functions.time import timestamp_literal
from waypulse.operators.quality import MAX_NAME_LENGTH, to_quarantine_records
from waypulse.operators.skew import salted_join
from waypulse.sources.schemas import ROAD_COORDINATES

ROAD_TOPIC = "road-topic"
POLL_TOPIC = "traffic-topic"
ROAD_ITEM_SCHEMA = (
    "name string, start_lat double, start_lon double, end_lat double, end_lon double"
)
POLL_SCHEMA = "road_id bigint"


def encode_road_messages(roads: DataFrame, topic: str = ROAD_TOPIC) -> DataFrame:
    """Build one message per run, timestamped ``requested_at``, with a JSON array of its roads sorted by name."""
    road = F.struct(F.col("road_name").alias("name"), *ROAD_COORDINATES)
    per_run = roads.groupBy(
        F.col("run_id").alias("message_key"), F.col("requested_at").alias("sent_at")
    )
    return per_run.agg(
        F.to_json(F.sort_array(F.collect_list(road))).alias("payload")
    ).withColumn("topic", F.lit(topic))


def decode_published_roads(messages: DataFrame) -> DataFrame:
    """Decode each run's roads from messages produced by :func:`encode_road_messages`."""
    roads = F.inline(
        F.from_json("payload", f"array<struct<{ROAD_ITEM_SCHEMA}>>")
    ).alias("road_name", *ROAD_COORDINATES)
    return messages.select(F.col("message_key").alias("run_id"), roads)


def decode_road_messages(messages: DataFrame, topic: str = ROAD_TOPIC) -> DataFrame:
    """Explode messages into one row per item and validate each against the roads table constraints.

    A payload is a single road object or an array of them; an invalid item does not affect the others.
    Any other payload produces one row with ``item_no`` 0. The road columns are populated when
    ``status`` is ``ok``; otherwise ``payload`` holds the rejected text.
    """
    deduplicated = (
        messages.filter(F.col("topic") == topic)
        .drop("topic", "topic_partition", "topic_offset")
        .distinct()
    )
    object_as_array = F.when(is_json_object("document"), F.array("document"))
    parsed = with_json_variant(deduplicated, "document", "payload").withColumn(
        "items",
        object_as_array.otherwise(json_field("document", "$", "array<variant>")),
    )
    metadata_columns = [name for name in deduplicated.columns if name != "payload"]
    items = (
        parsed.filter(F.isnull("items") | (F.size("items") > 0))
        .select(
            *metadata_columns,
            F.when(F.isnull("items"), F.col("payload")).alias("payload"),
            "items",
        )
        .select(
            *metadata_columns,
            "payload",
            F.posexplode_outer("items").alias("position", "item"),
        )
    )
    fields = {
        "road_name": F.col("road.name"),
        **{name: F.col(f"road.{name}") for name in ROAD_COORDINATES},
    }
    status = (
        F.when(F.isnull("position"), "unreadable")
        .when(F.isnull("road_name"), "no_name")
        .when(F.length("road_name") > MAX_NAME_LENGTH, "name_too_long")
        .when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in ROAD_COORDINATES)),
            "no_coordinates",
        )
        .otherwise("ok")
    )
    return (
        with_json_struct(items, "road", "item", ROAD_ITEM_SCHEMA)
        .withColumns(fields)
        .withColumn("status", status)
        .selectExpr(
            *metadata_columns,
            "coalesce(position + 1, 0) AS item_no",
            "status",
            *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in fields),
            "if(status = 'ok', NULL, coalesce(payload, to_json(item))) AS payload",
        )
    )


def get_rejected_roads(items: DataFrame) -> DataFrame:
    """Return quarantine records for the invalid items from :func:`decode_road_messages`."""
    rejected = items.filter(F.col("status") != "ok")
    return to_quarantine_records(
        rejected, "road_message", ["message_id", "item_no"], "status", "payload"
    )


def find_road_name_conflicts(items: DataFrame, roads: DataFrame) -> DataFrame:
    """Find duplicate names across decoded items and stored roads, and count their coordinate variants."""
    incoming = items.filter(F.col("status") == "ok").select(
        "road_name", *ROAD_COORDINATES, "message_id"
    )
    stored = roads.select("road_name", *ROAD_COORDINATES, "road_id")
    occurrences = incoming.unionByName(stored, allowMissingColumns=True)
    variants = occurrences.groupBy("road_name", *ROAD_COORDINATES).agg(
        F.min("road_id").alias("road_id"),
        F.count("message_id").alias("incoming"),
        F.min("message_id").alias("message_id"),
        F.count("*").alias("occurrences"),
    )
    name_stats = variants.groupBy("road_name").agg(
        F.min("road_id").alias("stored_road_id"),
        F.sum("incoming").alias("incoming"),
        F.min("message_id").alias("first_message_id"),
        F.count("*").alias("variants"),
        F.sum("occurrences").alias("occurrences"),
    )
    return name_stats.filter(F.col("occurrences") > 1).drop("occurrences")


def roads_to_poll(roads: DataFrame, limit: int | None = None) -> DataFrame:
    """Return all roads, or the ``limit`` roads with the lowest ids to stay within a provider's quota."""
    return roads if limit is None else roads.orderBy("road_id").limit(limit)


def encode_polls(
    roads: DataFrame, sent_at: datetime | Column, topic: str = POLL_TOPIC
) -> DataFrame:
    """Build one ``{"road_id": N}`` message per road."""
    return roads.select(
        F.lit(topic).alias("topic"),
        F.col("road_id").alias("message_key"),
        (
            timestamp_literal(sent_at) if isinstance(sent_at, datetime) else sent_at
        ).alias("sent_at"),
        F.concat(
            F.lit('{"road_id": '), F.col("road_id").cast("string"), F.lit("}")
        ).alias("payload"),
    )


def decode_polls(messages: DataFrame, topic: str = POLL_TOPIC) -> DataFrame:
    """Return ``(poll_id, sent_at, payload, road_id)`` per distinct message; ``road_id`` is null if parsing fails."""
    polls = (
        messages.filter(F.col("topic") == topic)
        .selectExpr("message_id AS poll_id", "sent_at", "payload")
        .distinct()
    )
    return with_json_struct(
        with_json_variant(polls, "poll", "payload"), "poll", "poll", POLL_SCHEMA
    ).select(*polls.columns, "poll.road_id")


def poll_status() -> Column:
    """Return the rejection reason for a poll left-joined to its road, or null if the poll is valid."""
    return F.when(F.isnull("road_id"), "unreadable").when(
        F.isnull("road_name"), "unknown_road"
    )


def lookup_roads(polls: DataFrame, roads: DataFrame) -> DataFrame:
    """Left-join polls to stored roads and add a ``status`` of ok, unreadable or unknown_road."""
    return salted_join(polls, roads, ["road_id"], ["poll_id"], "left").select(
        "poll_id",
        "sent_at",
        poll_status().otherwise("ok").alias("status"),
        "road_id",
        "road_name",
        *ROAD_COORDINATES,
    )


def describe_partitions(messages: DataFrame) -> DataFrame:
    """Summarize each topic partition: distinct ``messages``, ``redeliveries``, offset range and latest timestamp."""
    partition_key = ["topic", "topic_partition"]
    delivery_counts = messages.groupBy(
        *partition_key, "message_id", "topic_offset", "sent_at"
    ).count()
    return delivery_counts.groupBy(*partition_key).agg(
        F.count("*").alias("messages"),
        F.sum(F.col("count") - 1).alias("redeliveries"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.max("sent_at").alias("latest_at"),
    )

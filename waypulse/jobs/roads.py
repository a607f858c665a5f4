"""Discover roads from coordinates, load them into the store, and publish their polls."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.operators.discovery import parse_map_responses, roads_from_responses
from waypulse.operators.loading import find_new_roads
from waypulse.operators.messages import (
    ROAD_TOPIC,
    decode_road_messages,
    encode_polls,
    encode_road_messages,
    get_rejected_roads,
    roads_to_poll,
)
from waypulse.operators.quality import to_quarantine_records
from waypulse.sources.datasets import read_table, read_tables, table_path
from waypulse.sources.store import Quarantine, Store
from waypulse.sources.tables import Table
from waypulse.sources.topics import Outbox
from waypulse.workspace import materialize, run_concurrently

_VALID_ROADS_SCHEMA = """
    message_id bigint, item_no int, road_name string, start_lat double, start_lon double, end_lat double,
    end_lon double"""


def discover_roads(spark: SparkSession, data_dir: str, output_dir: str) -> Outbox:
    """Publish one road message per discovery run that found roads, and quarantine the failed runs."""
    responses = materialize(
        parse_map_responses(
            *read_tables(spark, data_dir, "discovery_runs", "provider_responses")
        )
    )
    rejected_runs = to_quarantine_records(
        responses.filter(F.isnotnull("refusal")),
        "discovery_run",
        ["run_id"],
        "refusal",
        "evidence",
    )
    outbox = Outbox(spark, output_dir)
    run_concurrently(
        spark,
        lambda: Quarantine(spark, output_dir).add(rejected_runs),
        lambda: outbox.publish(encode_road_messages(roads_from_responses(responses))),
    )
    return outbox


def validate_road_messages(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write valid road message items to ``valid_roads``, quarantine the rest, and return all items."""
    items = materialize(
        decode_road_messages(read_table(spark, data_dir, "topic_messages"))
    )
    valid_roads = Table(
        spark, table_path(output_dir, "valid_roads"), _VALID_ROADS_SCHEMA
    )
    run_concurrently(
        spark,
        lambda: Quarantine(spark, output_dir).add(get_rejected_roads(items)),
        lambda: valid_roads.append_missing(
            items.filter(F.col("status") == "ok"), ["message_id", "item_no"]
        ),
    )
    return items


def load_roads(
    store: Store,
    messages: DataFrame,
    load_id: str | None = None,
    order: Sequence[str] = ("message_id", "item_no"),
) -> DataFrame:
    """Insert new roads, deduplicated by name (keeping the first by ``order``), and return the decoded items."""
    items = materialize(decode_road_messages(messages))
    run_concurrently(
        store.spark,
        lambda: store.roads.append(
            find_new_roads(items, store.roads.read(), order), number_by=order
        ),
        lambda: store.quarantine.add(get_rejected_roads(items), load_id),
    )
    return items


def publish_polls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    sent_at: datetime,
    limit: int | None = None,
) -> Outbox:
    """Publish one poll per stored road for the ``sent_at`` cycle, optionally only for the first ``limit`` roads."""
    outbox = Outbox(spark, output_dir)
    outbox.publish(
        encode_polls(
            roads_to_poll(read_table(spark, data_dir, "roads"), limit), sent_at
        )
    )
    return outbox


def onboard_roads(store: Store, data_dir: str) -> DataFrame:
    """Discover roads, insert the new ones and publish an initial poll for each; return all discovered roads.

    Each stage is idempotent and reads the previous stage's output, so a rerun completes an
    interrupted pipeline. If several runs find the same road name, the earliest takes precedence.
    """
    outbox = discover_roads(store.spark, data_dir, store.location)
    discovered_roads = load_roads(
        store, outbox.read(ROAD_TOPIC), order=("sent_at", "message_key", "item_no")
    )
    outbox.publish(encode_polls(store.roads.added(), F.col("created_at")))
    return discovered_roads.withColumnRenamed("message_key", "run_id")

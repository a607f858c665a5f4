"""Queries for each stage of the pipeline from polls to stored traffic and weather rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waypulse.jobs.roads import publish_polls
from waypulse.jobs.traffic import backfill_traffic, load_weather, sample_traffic
from waypulse.operators import readings, routes, sampling
from waypulse.operators.congestion import with_weather
from waypulse.operators.messages import (
    POLL_TOPIC,
    decode_polls,
    describe_partitions,
    lookup_roads,
)
from waypulse.plans.defaults import AS_OF
from waypulse.sources.datasets import read_table, read_tables, stream_table
from waypulse.sources.store import Store
from waypulse.streaming.ingest import ingest_traffic, create_recorded_response_source
from waypulse.streaming.topic_tail import read_tail, tail_topics
from waypulse.workspace import create_scratch_dir


def poll_publish_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    limit: int | None = None,
) -> DataFrame:
    """Publish one poll per stored road, and read the messages back."""
    outbox = publish_polls(
        spark, data_dir, create_scratch_dir(spark, "polls"), as_of, limit
    )
    return outbox.read(POLL_TOPIC).selectExpr(
        "message_key AS road_id", "topic", "payload", "sent_at"
    )


def poll_road_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the polls and join them to the roads table, flagging malformed polls and unknown roads."""
    messages, roads = read_tables(spark, data_dir, "topic_messages", "roads")
    return lookup_roads(decode_polls(messages), roads)


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each topic partition to detect idle partitions, hot partitions and frequent redeliveries."""
    return describe_partitions(read_table(spark, data_dir, "topic_messages"))


def topic_tail_stream(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Stream all topics from the beginning and return the latest ``n`` messages per topic."""
    location = create_scratch_dir(spark, "tail")
    tail_topics(
        stream_table(spark, data_dir, "topic_messages"), location, n
    ).awaitTermination()
    return read_tail(spark, location)


def route_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's route length and sampling interval, or the reason it has no usable route."""
    return routes.extract_routes(
        *read_tables(spark, data_dir, "roads", "provider_responses")
    )


def route_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each road's route to its sampling points."""
    return routes.build_sampling_points(
        *read_tables(spark, data_dir, "roads", "provider_responses")
    )


def route_point_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between consecutive route points and the cumulative distance per route, in metres."""
    roads, responses = read_tables(spark, data_dir, "roads", "provider_responses")
    return routes.compute_point_distances(routes.parse_latest_routes(responses)).join(
        roads.select("road_id"), "road_id"
    )


def flow_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse speeds from the recorded flow responses and classify congestion, flagging failed lookups."""
    return readings.parse_flow_responses(
        readings.first_flow_answers(read_table(spark, data_dir, "provider_responses"))
    )


def poll_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each poll's weather from up to three recorded attempts."""
    return readings.poll_weather(read_table(spark, data_dir, "provider_responses"))


def traffic_sampling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report speed, congestion class and weather at each sampled point of every poll."""
    return sample_traffic(spark, data_dir, create_scratch_dir(spark, "sampling")).read()


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each poll's planned points, sampled points and reasons for dropped points."""
    return sampling.summarize_poll_outcomes(_load_attempted_samples(spark, data_dir))


def weather_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert weather for the sampled points, skipping existing keys, and return the stored row for each key."""
    store = Store(spark, create_scratch_dir(spark, "weather"), base=data_dir)
    return load_weather(
        store, sampling.get_accepted_samples(_load_attempted_samples(spark, data_dir))
    )


def traffic_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all polls into the store in one batch and report inserted and skipped rows per road."""
    return backfill_traffic(
        Store(spark, create_scratch_dir(spark, "backfill"), base=data_dir), data_dir
    )


def traffic_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls into the store and return the inserted traffic rows joined to their weather."""
    store = Store(spark, create_scratch_dir(spark, "traffic-ingest"), base=data_dir)
    messages = stream_table(spark, data_dir, "topic_messages")
    ingest_traffic(
        messages, store, create_recorded_response_source(data_dir)
    ).awaitTermination()
    return with_weather(store.traffic.added(), store.weather.read()).drop(
        "load", "has_weather"
    )


def _load_attempted_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    messages, roads, responses = read_tables(
        spark, data_dir, "topic_messages", "roads", "provider_responses"
    )
    return sampling.sample_polls(decode_polls(messages), roads, responses)

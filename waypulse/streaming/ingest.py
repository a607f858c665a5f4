"""Streaming consumers that populate the store: one for discovered roads, one for polls."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waypulse.jobs.fetching import Fetcher
from waypulse.jobs.landed_answers import PollResponses, LandedResponses
from waypulse.jobs.roads import load_roads
from waypulse.jobs.traffic import load_polls
from waypulse.operators.messages import POLL_TOPIC, ROAD_TOPIC, decode_polls
from waypulse.sources.providers import Connection
from waypulse.sources.store import Store
from waypulse.streaming.runner import start_stream
from waypulse.workspace import materialize

# Factory that takes the store and returns a function that fetches the responses for a batch of polls.
ResponseSource = Callable[[Store], Callable[[DataFrame], PollResponses]]


def ingest_roads(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Stream new road names from the road topic into the store's roads table."""
    store.roads.create()
    road_messages = messages.filter(F.col("topic") == ROAD_TOPIC)
    return start_stream(
        road_messages,
        lambda batch, load_id: load_roads(store, batch, load_id),
        store.location,
        "roads",
        every,
    )


def ingest_traffic(
    messages: DataFrame,
    store: Store,
    response_source: ResponseSource,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest polls as weather and traffic rows. Each micro-batch re-reads the roads table to pick up new roads."""
    store, fetch_responses = store.holding(
        "weather_data", "traffic_data"
    ), response_source(store)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        polls = materialize(decode_polls(batch))
        points, responses = fetch_responses(polls)
        load_polls(store, polls, responses, load_id, points)

    return start_stream(
        messages.filter(F.col("topic") == POLL_TOPIC),
        process_batch,
        store.location,
        "traffic",
        every,
    )


def create_recorded_response_source(data_dir: str) -> ResponseSource:
    """Create a source that serves each batch from the ``provider_responses`` landed in ``data_dir`` so far.

    Each route is downsampled once, when it lands, and a batch reads only the files that contain its polls. Points whose
    responses arrive later are quarantined; a backfill loads them.
    """
    return lambda store: LandedResponses(
        store.spark, data_dir, store.location
    ).for_polls


def create_live_response_source(connection: Connection) -> ResponseSource:
    """Create a source that calls the providers. Responses are stored first, so a replay does not repeat requests."""

    def create_fetcher(store: Store) -> Callable[[DataFrame], PollResponses]:
        fetcher = Fetcher(store.spark, store.location, connection)
        return lambda polls: fetcher.fetch_for_polls(polls, store.roads.read())

    return create_fetcher

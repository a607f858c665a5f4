"""Queries over provider API calls."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.functions.labels import label_columns
from waypulse.jobs.fetching import Fetcher, fetch_all
from waypulse.operators import api_usage, redaction, requests
from waypulse.operators.discovery import valid_runs
from waypulse.operators.messages import decode_polls
from waypulse.operators.routes import build_sampling_points
from waypulse.sources.datasets import read_table, read_tables, stream_table
from waypulse.sources.providers import read_connection, create_replay_connection
from waypulse.streaming.api_status import status_table, track_api_status
from waypulse.workspace import create_scratch_dir


def provider_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider requests needed for discovery and for one poll of every road."""
    runs, roads, responses = read_tables(
        spark, data_dir, "discovery_runs", "roads", "provider_responses"
    )
    map_requests = requests.build_map_requests(valid_runs(runs)).selectExpr(
        "kind", "run_id AS key_id", "0 AS point_idx", "request"
    )
    route_requests = requests.build_route_requests(roads).selectExpr(
        "kind", "road_id", "0", "request"
    )
    point_requests = requests.build_point_requests(
        build_sampling_points(roads, responses)
    )
    return map_requests.union(route_requests).union(
        point_requests.select("kind", "road_id", "point_idx", "request")
    )


def flow_request_jitter(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Add jitter to the coordinates of each poll's flow requests to avoid cached responses."""
    messages, roads, responses = read_tables(
        spark, data_dir, "topic_messages", "roads", "provider_responses"
    )
    points = requests.jitter_points(
        decode_polls(messages), build_sampling_points(roads, responses), seed
    )
    return points.select(
        "poll_id", "point_idx", "latitude", "longitude", "query_lat", "query_lon"
    )


def provider_fetch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every poll's weather, with retries, from a connection that replays the recorded calls."""
    responses = read_table(spark, data_dir, "provider_responses")
    fetcher = Fetcher(
        spark,
        create_scratch_dir(spark, "fetch"),
        create_replay_connection(responses.filter(F.col("kind") == "weather")),
    )
    polls = responses.filter(F.isnotnull("poll_id")).select("poll_id").distinct()
    fetcher.fetch(polls.withColumn("kind", F.lit("weather")))
    return fetcher.responses.read().select(
        "poll_id", "attempt", "status", "body", "is_final"
    )


def provider_fetch_live(
    spark: SparkSession,
    data_dir: str,
    providers: str | None = None,
    quota: int | None = None,
) -> DataFrame:
    """Send all requests for the runs and polls. Without a ``providers`` file, replay recorded calls as a dry run."""
    connection = (
        read_connection(providers)
        if providers
        else create_replay_connection(read_table(spark, data_dir, "provider_responses"))
    )
    fetcher = Fetcher(spark, create_scratch_dir(spark, "fetch"), connection, quota)
    return fetch_all(spark, data_dir, fetcher).select(
        "request_key", "attempt", "request", "status", "body", "is_final"
    )


def request_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact access keys from the recorded request URLs."""
    return redaction.redact_requests(read_table(spark, data_dir, "provider_responses"))


def log_key_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log entries that leaked an access key, with the key redacted."""
    entries, responses = read_tables(
        spark, data_dir, "log_entries", "provider_responses"
    )
    lines = entries.select("entry_id", "ts", *label_columns("job"), "line")
    return redaction.redact_leaked_keys(
        lines, redaction.get_known_access_keys(responses)
    ).drop("line")


def api_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's daily usage, consecutive failures and down flag, including days with no calls."""
    return api_usage.daily_status(read_table(spark, data_dir, "provider_responses"))


def api_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List provider outages (five or more consecutive failures) and their recovery times."""
    return api_usage.find_outage_periods(
        read_table(spark, data_dir, "provider_responses")
    )


def api_status_stream(
    spark: SparkSession, data_dir: str, period: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Aggregate the stream of API calls into daily counters per provider and return the counters."""
    location = create_scratch_dir(spark, "api-status")
    track_api_status(
        stream_table(spark, data_dir, "provider_responses"), location, period=period
    ).awaitTermination()
    return (
        status_table(spark, location)
        .read()
        .select("day", "api", "successes", "failures", "is_down")
    )

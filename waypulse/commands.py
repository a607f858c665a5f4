"""CLI commands: thin wrappers that open the given locations and run a batch or streaming job."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.functions.time import timestamp_literal, resolve_time
from waypulse.jobs import (
    catalog,
    database_sync,
    fetching,
    learning,
    logs,
    roads,
    traffic,
    upkeep,
)
from waypulse.operators import congestion
from waypulse.operators.discovery import valid_runs
from waypulse.operators.log_search import LogFilter, logs_in_range
from waypulse.operators.messages import POLL_TOPIC, ROAD_TOPIC
from waypulse.operators.series import STEP, WINDOW, Steps
from waypulse.operators.task_logs import search_lines
from waypulse.operators.views import View, count_by_label
from waypulse.plans.defaults import DASHBOARD_RANGE
from waypulse.plans.registry import discover_queries, parse_parameters
from waypulse.sources import exports, log_files, topics
from waypulse.sources.buckets import BucketedLinks
from waypulse.sources.database import get_configured_database
from waypulse.sources.datasets import read_table, stream_table, table_path
from waypulse.sources.log_store import log_table, read_logs
from waypulse.sources.map_index import MapIndex
from waypulse.sources.providers import read_connection
from waypulse.sources.store import Store
from waypulse.streaming import (
    api_status,
    ingest,
    log_tail,
    road_state,
    topic_tail,
    weather_alerts,
)
from waypulse.streaming import logs as log_streams
from waypulse.streaming.runner import run_periodically

TimeBound = datetime | timedelta

COMMANDS: dict[str, Callable[..., int | None]] = {}


def command(function: Callable[..., int | None]) -> Callable[..., int | None]:
    """Register a function that takes a SparkSession and options as a CLI command."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    file_format: str = "parquet",
    parameters: Sequence[tuple[str, str]] = (),
) -> None:
    """Run a named query, and write its result or show the first rows."""
    query_fn = discover_queries()[name]
    _write_output(
        query_fn(spark, data, **parse_parameters(query_fn, dict(parameters))),
        output,
        file_format,
    )


@command
def preview(spark: SparkSession, table: str, data: str, limit: int = 100) -> None:
    """Show the first rows of a table, ordered by ID."""
    df = read_table(spark, data, table)
    congestion.preview(df, df.columns[0], limit).show(limit)


@command
def export(
    spark: SparkSession, table: str, data: str, output: str, file_format: str = "csv"
) -> None:
    """Export a full table to a new directory."""
    _write_output(read_table(spark, data, table), output, file_format)


@command
def sql(
    spark: SparkSession,
    texts: Sequence[str],
    store: str,
    data: str | None = None,
    schema: str = catalog.STORE_SCHEMA,
    output: str | None = None,
) -> None:
    """Run SQL against the store, or read-only against a data directory, optionally exporting the last result to CSV."""
    if data:
        catalog.attach_store(spark, store, data, schema)
    else:
        catalog.bootstrap_store(spark, store, schema=schema)
    for statement in texts[:-1]:
        catalog.run_sql(spark, statement, schema)
    result_df = catalog.run_sql(spark, texts[-1], schema, csv_path=output)
    if result_df.columns and not output:
        result_df.show(truncate=False)


@command
def bootstrap(
    spark: SparkSession,
    store: str,
    data: str | None = None,
    schema: str = catalog.STORE_SCHEMA,
) -> None:
    """Create the store's schema and tables if they do not exist, then list the tables in the catalog."""
    catalog.bootstrap_store(spark, store, data, schema)
    for schema_name, table_name in catalog.list_tables(spark):
        print(f"{schema_name}.{table_name}")


@command
def fetch(
    spark: SparkSession,
    data: str,
    output: str,
    providers: str,
    quota: int | None = None,
) -> None:
    """Call the live provider APIs for the discovery runs and polls, and store the responses."""
    fetching.fetch_all(
        spark, data, fetching.Fetcher(spark, output, read_connection(providers), quota)
    )


@command
def discover(spark: SparkSession, data: str, output: str) -> None:
    """Publish the roads around each requested coordinate."""
    roads.discover_roads(spark, data, output)


@command
def index_map(spark: SparkSession, data: str, output: str) -> None:
    """Index the map's road segments by cell key, so that searches read only nearby cells."""
    MapIndex(spark, output).build(
        read_table(spark, data, "map_ways"), read_table(spark, data, "map_nodes")
    )


@command
def search_map(
    spark: SparkSession, data: str, index: str, output: str | None = None
) -> None:
    """Search the map index for road ways within the radius of each requested coordinate."""
    _write_output(
        MapIndex(spark, index).ways_within_radius(
            valid_runs(read_table(spark, data, "discovery_runs"))
        ),
        output,
    )


@command
def onboard(
    spark: SparkSession, data: str, store: str, base: str | None = None
) -> None:
    """Discover roads, store the new ones and publish their first polls."""
    roads.onboard_roads(Store(spark, store, base), data)


@command
def publish_polls(
    spark: SparkSession,
    data: str,
    output: str,
    as_of: datetime,
    limit: int | None = None,
) -> None:
    """Publish one poll per stored road for the given time."""
    roads.publish_polls(spark, data, output, as_of, limit)


@command
def sample(spark: SparkSession, data: str, output: str) -> None:
    """Write speed, congestion and weather at the sampled points of every poll."""
    traffic.sample_traffic(spark, data, output)


@command
def backfill(
    spark: SparkSession,
    data: str,
    store: str,
    base: str | None = None,
    output: str | None = None,
) -> None:
    """Load a backlog of polls into the store and output a per-road report."""
    _write_output(traffic.backfill_traffic(Store(spark, store, base), data), output)


@command
def health(spark: SparkSession, data: str, as_of: datetime | None = None) -> int:
    """Check road and traffic data freshness; exit with status 1 if either is stale."""
    report_df = upkeep.check_health(spark, data, as_of or _now())
    report_df.show(truncate=False)
    return 0 if report_df.filter("is_stale").isEmpty() else 1


@command
def audit_links(
    spark: SparkSession,
    store: str,
    base: str | None = None,
    buckets: int = BucketedLinks.buckets,
    output: str | None = None,
) -> None:
    """Update the store's bucketed copy and list orphaned traffic rows whose road or weather record is missing."""
    _write_output(
        BucketedLinks(Store(spark, store, base), f"{store}/buckets", buckets)
        .catch_up()
        .find_orphans(),
        output,
    )


@command
def rewrite(
    spark: SparkSession,
    store: str,
    output: str,
    base: str | None = None,
    road_ids: Sequence[int] = (),
    created_before: datetime | None = None,
) -> None:
    """Write a compacted copy of the store to a new location, excluding retired roads and their traffic."""
    source_store = Store(spark, store, base)
    is_retired = F.col("road_id").isin(list(road_ids))
    if created_before:
        is_retired |= F.col("created_at") < timestamp_literal(created_before)
    upkeep.rewrite_store(
        source_store, Store(spark, output), source_store.roads.read().filter(is_retired)
    )


@command
def archive(spark: SparkSession, data: str, output: str) -> None:
    """Add any missing readings to the daily archive."""
    upkeep.archive_readings(
        read_table(spark, data, "traffic_data"),
        read_table(spark, data, "weather_data"),
        output,
    )


@command
def sync_database(spark: SparkSession, data: str, output: str) -> None:
    """Load the stored tables into the database configured by the spark.waypulse.jdbc.* settings."""
    database_sync.sync_database(get_configured_database(spark), data, output).show(
        truncate=False
    )


@command
def learn_class(
    spark: SparkSession, data: str, output: str, score_from: datetime
) -> None:
    """Train and save the congestion classifier, and write its predictions."""
    _write_output(
        learning.train_congestion_classifier(
            spark, data, f"{output}/model", score_from
        ),
        f"{output}/predictions",
    )


@command
def learn_speed(
    spark: SparkSession, data: str, output: str, score_from: datetime
) -> None:
    """Train and save the speed model, and write its forecasts."""
    _write_output(
        learning.learn_speed(spark, data, f"{output}/model", score_from),
        f"{output}/predictions",
    )


@command
def ship_logs(spark: SparkSession, data: str, output: str) -> None:
    """Batch new log records into push payloads."""
    logs.ship_logs(spark, data, output)


@command
def file_logs(spark: SparkSession, data: str, output: str) -> None:
    """Write new log records as text files per job and component."""
    logs.file_logs(spark, data, output)


@command
def search_logs(
    spark: SparkSession,
    data: str,
    labels: Sequence[tuple[str, str]] = (),
    label_patterns: Sequence[tuple[str, str]] = (),
    contains: Sequence[str] = (),
    line_patterns: Sequence[str] = (),
    start: TimeBound | None = None,
    end: TimeBound | None = None,
    as_of: datetime | None = None,
    output: str | None = None,
) -> None:
    """Search the last 30 days of the log store."""
    matched_df = read_logs(
        spark,
        data,
        LogFilter(dict(labels), dict(label_patterns), contains, line_patterns),
    )
    _write_output(logs_in_range(matched_df, as_of or _now(), start, end), output)


@command
def search_files(
    spark: SparkSession,
    text: str,
    log_folder: str,
    endings: Sequence[str] = (),
    output: str | None = None,
) -> None:
    """Recursively search the files in a directory for lines containing the given text."""
    _write_output(
        search_lines(log_files.read_log_folder(spark, log_folder), text, endings),
        output,
    )


@command
def panel(
    spark: SparkSession,
    data: str,
    by: str,
    job: str | None = None,
    component: str | None = None,
    stage: str | None = None,
    line: str | None = None,
    as_of: datetime | None = None,
    period: timedelta = DASHBOARD_RANGE,
    step: timedelta = STEP,
    window: timedelta = WINDOW,
    output: str | None = None,
) -> None:
    """Count matching log entries over time, with one time series per value of a label."""
    view = View(job, component, stage, line, as_of or _now(), period, step, window)
    _write_output(count_by_label(read_logs(spark, data, view.tests), view, by), output)


@command
def refresh_dashboards(
    spark: SparkSession,
    data: str,
    output: str,
    start: TimeBound = DASHBOARD_RANGE,
    end: TimeBound = timedelta(0),
) -> None:
    """Compute and store all dashboard panels for a time range."""
    now = _now()
    logs.refresh_dashboards(
        spark, data, output, Steps(resolve_time(start, now), resolve_time(end, now))
    )


@command
def refresh_live(
    spark: SparkSession,
    data: str,
    output: str,
    labels: Sequence[tuple[str, str]] = (),
    period: timedelta = logs.LIVE_RANGE,
    as_of: datetime | None = None,
    every: str | None = None,
) -> None:
    """Publish the application dashboard for the last few minutes, optionally filtered by job and component."""
    if unsupported_labels := set(dict(labels)) - {"job", "component"}:
        raise ValueError(
            f"a live dashboard is chosen by job and component, not by {min(unsupported_labels)}"
        )

    def refresh() -> None:
        logs.publish_panels(
            logs.refresh_live(
                log_table(spark, data), as_of or _now(), period, **dict(labels)
            ),
            output,
        )

    if every:
        run_periodically(spark, refresh, output, every).awaitTermination()
    else:
        refresh()


@command
def store_logs(
    spark: SparkSession,
    data: str,
    output: str,
    every: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Stream parsed log entries into a log store that lets searches and panels prune files by job."""
    log_streams.store_entries(
        stream_table(spark, data, "log_entries", batch_size), output, every
    ).awaitTermination()


@command
def ingest_roads(
    spark: SparkSession,
    store: str,
    data: str | None = None,
    kafka: str | None = None,
    base: str | None = None,
    every: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Stream road messages from a data directory or Kafka into the store."""
    messages_df = _read_message_stream(spark, data, kafka, ROAD_TOPIC, batch_size)
    ingest.ingest_roads(
        messages_df, Store(spark, store, base), every
    ).awaitTermination()


@command
def ingest_traffic(
    spark: SparkSession,
    store: str,
    data: str,
    kafka: str | None = None,
    providers: str | None = None,
    base: str | None = None,
    every: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Stream polls into the store, using live provider responses or those recorded in the data directory."""
    target_store = Store(spark, store, base)
    response_source = (
        ingest.create_live_response_source(read_connection(providers))
        if providers
        else ingest.create_recorded_response_source(data)
    )
    # Live readings reflect current conditions, so skip polls published before the stream first started.
    polls_df = _read_message_stream(
        spark, data, kafka, POLL_TOPIC, batch_size, from_latest=bool(providers)
    )
    if providers and not kafka:
        existing_df = read_table(spark, data, "topic_messages")
        polls_df = topics.filter_after_initial_offsets(
            polls_df, existing_df, table_path(store, "live_start")
        )
    ingest.ingest_traffic(
        polls_df, target_store, response_source, every
    ).awaitTermination()


@command
def relay(spark: SparkSession, data: str, kafka: str, output: str) -> None:
    """Forward messages from a data directory to Kafka, checkpointing to the output directory."""
    topics.relay_to_kafka(
        stream_table(spark, data, "topic_messages"), kafka, output
    ).awaitTermination()


@command
def tail(
    spark: SparkSession,
    output: str,
    data: str | None = None,
    kafka: str | None = None,
    limit: int = 10,
    from_latest: bool = False,
    every: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Maintain a view of the latest messages per topic."""
    messages_df = _read_message_stream(
        spark, data, kafka, f"{ROAD_TOPIC},{POLL_TOPIC}", batch_size, from_latest
    )
    existing_df = (
        read_table(spark, data, "topic_messages") if from_latest and not kafka else None
    )
    topic_tail.tail_topics(
        messages_df, output, limit, existing_df, every
    ).awaitTermination()
    topic_tail.read_tail(spark, output).orderBy("topic", "recency").show(2 * limit)


@command
def track_apis(
    spark: SparkSession,
    data: str,
    output: str,
    every: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Maintain daily API counters per provider."""
    responses_df = stream_table(spark, data, "provider_responses", batch_size)
    api_status.track_api_status(responses_df, output, every).awaitTermination()


@command
def track_spots(
    spark: SparkSession,
    data: str,
    output: str,
    every: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Maintain a table of the latest reading per location."""
    readings_df = stream_table(spark, data, "traffic_data", batch_size)
    road_state.track_spots(readings_df, data, output, every).awaitTermination()


@command
def raise_alerts(
    spark: SparkSession,
    data: str,
    output: str,
    every: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Maintain a table of congestion alerts."""
    readings_df = stream_table(spark, data, "traffic_data", batch_size)
    road_state.raise_alerts(readings_df, data, output, every).awaitTermination()


@command
def raise_weather_alerts(
    spark: SparkSession,
    data: str,
    output: str,
    every: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Maintain a table with one alert per road and period of severe weather."""
    weather_df, readings_df = (
        stream_table(spark, data, name, batch_size)
        for name in ("weather_data", "traffic_data")
    )
    weather_alerts.raise_weather_alerts(
        weather_df, readings_df, output, every=every
    ).awaitTermination()


@command
def ingest_pushes(
    spark: SparkSession,
    data: str,
    output: str,
    every: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Stream pushed log entries into a log store."""
    payloads_df = stream_table(spark, data, "log_payloads", batch_size)
    log_streams.ingest_pushes(payloads_df, output, every).awaitTermination()


@command
def ingest_task_logs(
    spark: SparkSession,
    output: str,
    data: str | None = None,
    log_folder: str | None = None,
    every: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Stream scheduler log files from a table or directory tree into a log store."""
    if log_folder:
        files_df = log_files.stream_log_folder(spark, log_folder, batch_size)
    elif data:
        files_df = stream_table(spark, data, "task_log_files", batch_size)
    else:
        raise ValueError("give --data or --log-folder")
    log_streams.ingest_task_logs(files_df, output, every).awaitTermination()


@command
def follow_task_logs(
    spark: SparkSession, log_folder: str, output: str, every: str | None = None
) -> None:
    """Tail log files into a log store, reading only new bytes and handling log rotation."""
    if every:
        log_tail.tail_log_folder(spark, log_folder, output, every).awaitTermination()
    else:
        log_tail.catch_up(spark, log_folder, output)


@command
def track_log_metrics(
    spark: SparkSession,
    data: str,
    output: str,
    every: str | None = None,
    batch_size: int | None = None,
) -> None:
    """Maintain sliding-window line and error counts per stage."""
    entries_df = stream_table(spark, data, "log_entries", batch_size)
    log_streams.track_log_metrics(entries_df, output, every=every).awaitTermination()


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _write_output(
    df: DataFrame, output: str | None, file_format: str = "parquet"
) -> None:
    if not output:
        df.show(truncate=False)
    elif file_format == "csv":
        exports.export_csv(df, output)
    elif file_format == "json":
        exports.export_json(df, output)
    else:
        df.write.parquet(output)


def _read_message_stream(
    spark: SparkSession,
    data: str | None,
    kafka: str | None,
    topic: str,
    batch_size: int | None,
    from_latest: bool = False,
) -> DataFrame:
    if kafka:
        return topics.stream_kafka(
            spark, kafka, topic, "latest" if from_latest else "earliest", batch_size
        )
    if not data:
        raise ValueError("give --data or --kafka")
    return stream_table(spark, data, "topic_messages", batch_size)

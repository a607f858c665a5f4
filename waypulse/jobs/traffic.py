"""Sample polls and load the results as linked weather and traffic rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.operators.history import Span, prune_history, get_time_spans
from waypulse.operators.loading import (
    attach_weather_id,
    find_overlong_weather,
    resolve_weather,
    find_skipped_samples,
)
from waypulse.operators.messages import decode_polls
from waypulse.operators.quality import to_quarantine_records
from waypulse.operators.readings import POINT_KEY
from waypulse.operators.sampling import (
    get_accepted_samples,
    get_rejected_samples,
    sample_polls,
)
from waypulse.sources.datasets import read_tables, table_path
from waypulse.sources.schemas import TRAFFIC_KEY, WEATHER_KEY, WEATHER_VALUE_COLUMNS
from waypulse.sources.store import Quarantine, Store
from waypulse.sources.tables import Table
from waypulse.workspace import materialize, run_concurrently


def sample_traffic(spark: SparkSession, data_dir: str, output_dir: str) -> Table:
    """Write the samples of all polls to ``traffic_samples``, and quarantine the polls and points that failed."""
    messages, roads, responses = read_tables(
        spark, data_dir, "topic_messages", "roads", "provider_responses"
    )
    sample_attempts = materialize(
        sample_polls(decode_polls(messages), roads, responses)
    )
    samples = get_accepted_samples(sample_attempts)
    table = Table(
        spark,
        table_path(output_dir, "traffic_samples"),
        samples.schema.toNullable().toDDL(),
    )
    run_concurrently(
        spark,
        lambda: table.append_missing(samples, POINT_KEY),
        lambda: Quarantine(spark, output_dir).add(
            get_rejected_samples(sample_attempts)
        ),
    )
    return table


def load_weather(store: Store, samples: DataFrame) -> DataFrame:
    """Load only the weather from ``samples``, and return the existing or new weather row for each key."""
    samples = materialize(
        samples.select(*POINT_KEY, *WEATHER_KEY, *WEATHER_VALUE_COLUMNS)
    )
    weather, _ = run_concurrently(
        store.spark,
        lambda: _insert_weather(store, samples, get_time_spans(samples, "recorded_at")),
        lambda: store.quarantine.add(_get_weather_rejects(samples)),
    )
    return weather


def load_polls(
    store: Store,
    polls: DataFrame,
    responses: DataFrame,
    load_id: str | None = None,
    points: DataFrame | None = None,
) -> DataFrame:
    """Sample ``polls``, load their weather and traffic, and return ``sampled`` and ``skipped`` counts per road.

    Traffic is written last, so it never references missing weather. Each write skips existing
    keys, so a rerun completes an interrupted load even if roads or responses were added in the
    meantime. Reads of stored weather and traffic are pruned to the samples' time spans.
    ``load_id`` identifies a micro-batch's rejected records, so a replay does not duplicate them.
    Pass precomputed sampling ``points`` to avoid reading the routes.
    """
    roads = prune_history(store.roads.read(), polls, ["road_id"])
    sample_attempts = materialize(sample_polls(polls, roads, responses, points))
    samples = get_accepted_samples(sample_attempts)
    spans = get_time_spans(samples, "recorded_at")

    def quarantine_and_get_skipped() -> DataFrame:
        existing = prune_history(store.traffic.read(*spans), samples, TRAFFIC_KEY)
        skipped = materialize(find_skipped_samples(samples, existing))
        conflicts = to_quarantine_records(
            skipped.filter(F.col("verdict") != "loaded"),
            "traffic",
            POINT_KEY,
            "verdict",
        )
        store.quarantine.add(
            get_rejected_samples(sample_attempts)
            .union(_get_weather_rejects(samples))
            .union(conflicts),
            load_id,
        )
        return skipped

    weather, skipped = run_concurrently(
        store.spark,
        lambda: _insert_weather(store, samples, spans),
        quarantine_and_get_skipped,
    )
    new_traffic = attach_weather_id(
        samples.join(skipped, POINT_KEY, "left_anti"), weather
    )
    store.traffic.append(new_traffic, number_by=TRAFFIC_KEY)
    return _count_per_road(samples, "sampled").join(
        _count_per_road(skipped, "skipped"), "road_id", "left"
    )


def backfill_traffic(store: Store, data_dir: str) -> DataFrame:
    """Load all polls in ``data_dir`` in one batch, and return load statistics for each stored road."""
    messages, responses = read_tables(
        store.spark, data_dir, "topic_messages", "provider_responses"
    )
    load_counts = load_polls(store, decode_polls(messages), responses)
    traffic_by_road = store.traffic.read().groupBy("road_id")
    traffic_stats = traffic_by_road.agg(
        F.count("*").alias("total_rows"), F.max("recorded_at").alias("latest_at")
    )
    report = (
        store.roads.read()
        .join(load_counts, "road_id", "left")
        .join(traffic_stats, "road_id", "left")
        .fillna(0)
    )
    inserted = (F.col("sampled") - F.col("skipped")).alias("inserted")
    return report.select(
        "road_id", "sampled", inserted, "skipped", "total_rows", "latest_at"
    )


def _count_per_road(rows: DataFrame, count_column: str) -> DataFrame:
    return rows.groupBy("road_id").agg(F.count("*").alias(count_column))


def _insert_weather(store: Store, samples: DataFrame, spans: list[Span]) -> DataFrame:
    existing = prune_history(store.weather.read(*spans), samples, WEATHER_KEY)
    weather = materialize(resolve_weather(samples, existing))
    store.weather.append(weather.filter("is_new"))
    return weather


def _get_weather_rejects(samples: DataFrame) -> DataFrame:
    return to_quarantine_records(
        find_overlong_weather(samples),
        "weather",
        POINT_KEY,
        "violation",
        "weather_conditions",
    )

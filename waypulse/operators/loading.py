"""Select which incoming rows to insert. On a key conflict, the existing row is always kept."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.operators.history import find_new_rows
from waypulse.operators.keyed import first_per_key
from waypulse.operators.quality import TABLE_RULES, validate_columns
from waypulse.operators.readings import FLOW_VALUE_COLUMNS, POINT_KEY
from waypulse.operators.skew import salted_join
from waypulse.sources.schemas import (
    ROAD_COORDINATES,
    TRAFFIC_KEY,
    WEATHER_KEY,
    WEATHER_VALUE_COLUMNS,
)
from waypulse.workspace import materialize

_READING_COLUMNS = ["latitude", "longitude", *FLOW_VALUE_COLUMNS]


def find_new_roads(
    items: DataFrame,
    existing: DataFrame,
    order_by: Sequence[str] = ("message_id", "item_no"),
) -> DataFrame:
    """Return the first valid occurrence, by ``order_by``, of each decoded road whose name is not in ``existing``."""
    valid = items.filter(F.col("status") == "ok").withColumn(
        "created_at", F.col("sent_at")
    )
    deduplicated = first_per_key(
        valid.select("road_name", *ROAD_COORDINATES, "created_at", *order_by),
        ["road_name"],
        order_by,
    )
    return find_new_rows(existing, deduplicated, ["road_name"])


def resolve_weather(samples: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one weather row per location and timestamp in ``samples``, with an ``is_new`` flag.

    An existing row is reused; otherwise the values come from the earliest poll. Samples whose weather
    fails column validation are ignored.
    """
    valid = validate_columns(samples, TABLE_RULES["weather_data"]).filter(
        F.isnull("violation")
    )
    candidates = valid.select(
        *WEATHER_KEY, "poll_id", *WEATHER_VALUE_COLUMNS
    ).unionByName(existing, allowMissingColumns=True)
    # Existing rows take precedence because their poll_id is null, and nulls sort first.
    preferred_row = F.min(
        F.struct("poll_id", "weather_id", *WEATHER_VALUE_COLUMNS)
    ).alias("winner")
    resolved = (
        candidates.groupBy(*WEATHER_KEY)
        .agg(preferred_row, F.count("poll_id").alias("offers"))
        .filter("offers > 0")
    )
    return resolved.select(
        *WEATHER_KEY,
        F.coalesce("winner.weather_id", _new_weather_id()).alias("weather_id"),
        *(f"winner.{name}" for name in WEATHER_VALUE_COLUMNS),
        F.isnull("winner.weather_id").alias("is_new"),
    )


def find_overlong_weather(samples: DataFrame) -> DataFrame:
    """Return the samples that fail the weather table's column validation, with their ``violation``."""
    return validate_columns(samples, TABLE_RULES["weather_data"]).filter(
        F.isnotnull("violation")
    )


def find_skipped_samples(samples: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the key, reading and skip reason (``verdict``) of each sample to exclude from the traffic table.

    The reason is a column rule violation, ``duplicate_key`` if an earlier poll has the same road and timestamp,
    ``loaded`` if an identical reading is already stored, or ``key_exists`` if a different one is.
    """
    validated = validate_columns(samples, TABLE_RULES["traffic_data"]).select(
        *POINT_KEY, *TRAFFIC_KEY, *_READING_COLUMNS, "violation"
    )
    incoming_keys = validated.filter(F.isnull("violation")).select(
        *TRAFFIC_KEY, "poll_id"
    )
    existing_keys = existing.select(
        *TRAFFIC_KEY, F.xxhash64(*_READING_COLUMNS).alias("reading")
    )
    conflicts = (
        incoming_keys.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*TRAFFIC_KEY)
        .agg(
            F.min("poll_id").alias("first_poll"),
            F.min("reading").alias("stored"),
            F.count("*").alias("rivals"),
        )
        .filter(F.isnotnull("first_poll") & (F.col("rivals") > 1))
    )
    skip_reason = (
        F.when(F.isnotnull("violation"), F.col("violation"))
        .when(F.col("poll_id") != F.col("first_poll"), "duplicate_key")
        .when(F.col("stored") == F.xxhash64(*_READING_COLUMNS), "loaded")
        .when(F.isnotnull("stored"), "key_exists")
    )
    joined = salted_join(
        validated, conflicts, TRAFFIC_KEY, ["poll_id"], "left", keys_from=samples
    )
    return joined.select(
        *POINT_KEY, *TRAFFIC_KEY, *_READING_COLUMNS, skip_reason.alias("verdict")
    ).filter(F.isnotnull("verdict"))


def attach_weather_id(samples: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add each sample's ``weather_id`` from :func:`resolve_weather`, or null if its weather failed validation.

    A new row's id is derived from its key, so only the few existing rows need to be joined.
    """
    existing_ids = resolved.filter("NOT is_new").select(*WEATHER_KEY, "weather_id")
    joined = validate_columns(samples, TABLE_RULES["weather_data"]).join(
        existing_ids, WEATHER_KEY, "left"
    )
    weather_id = F.when(
        F.isnull("violation"), F.coalesce("weather_id", _new_weather_id())
    )
    return joined.select(*samples.columns, weather_id.alias("weather_id"))


def cascade_delete(
    roads: DataFrame, traffic: DataFrame, retired: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return roads and traffic after removing the existing roads whose ``road_id`` is in ``retired`` from both."""
    # Adaptive query execution can split a hot road's skewed traffic partition only if this side is materialized.
    deleted_ids = materialize(
        roads.join(retired, "road_id", "left_semi").select("road_id")
    )
    return roads.join(deleted_ids, "road_id", "left_anti"), traffic.join(
        deleted_ids, "road_id", "left_anti"
    )


def _new_weather_id() -> Column:
    """Derive a name-based UUID from the weather key, so that replays produce the same id."""
    digest = F.md5(
        F.concat_ws("/", "latitude", "longitude", F.unix_micros("recorded_at"))
    )
    return F.regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-")

"""Data quality checks for table constraints. Parquet does not enforce constraints, so the jobs must."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.json import to_json_with_nulls
from waypulse.sources.schemas import ROAD_COORDINATES, TRAFFIC_KEY, WEATHER_KEY

MAX_NAME_LENGTH = 255
MAX_CONDITION_LENGTH = 50
# Maps each table's foreign key columns to the tables they reference.
FOREIGN_KEYS = {"traffic_data": {"road_id": "roads", "weather_id": "weather_data"}}


@dataclass(frozen=True)
class TableRules:
    """A table's constraints and defaults. The ``stamped`` column defaults to the insert time when omitted."""

    stamped: str
    unique: Sequence[str]
    required: Sequence[str]
    max_lengths: Mapping[str, int]
    defaults: Mapping[str, object] = field(default_factory=dict)

    def default_sql(self, column: str) -> str | None:
        """Return the SQL expression for a column's default value, or None if it defaults to null."""
        default_exprs = {name: str(value) for name, value in self.defaults.items()}
        return {**default_exprs, self.stamped: "current_timestamp()"}.get(column)

    def violations(self) -> list[Column]:
        """Return one expression per column rule, evaluating to the rule name if violated and null otherwise."""
        null_checks = [
            F.when(F.col(name).isNull(), f"{name}_missing") for name in self.required
        ]
        length_checks = [
            F.when(F.length(name) > limit, f"{name}_too_long")
            for name, limit in self.max_lengths.items()
        ]
        return null_checks + length_checks


TABLE_RULES = {
    "roads": TableRules(
        "created_at",
        ["road_name"],
        ["road_name", *ROAD_COORDINATES],
        {"road_name": MAX_NAME_LENGTH},
    ),
    "weather_data": TableRules(
        "recorded_at",
        WEATHER_KEY,
        ["recorded_at"],
        {"weather_conditions": MAX_CONDITION_LENGTH},
    ),
    "traffic_data": TableRules(
        "recorded_at",
        TRAFFIC_KEY,
        ["recorded_at"],
        {"traffic_condition": MAX_CONDITION_LENGTH},
        {"road_closure": False},
    ),
}


def validate_columns(df: DataFrame, rules: TableRules) -> DataFrame:
    """Fill nulls with defaults and add ``violation``: the first column rule a row violates, or null if valid."""
    filled_df = df.fillna(dict(rules.defaults)) if rules.defaults else df
    return filled_df.withColumn("violation", F.coalesce(*rules.violations()))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their number of ``occurrences``. Keys containing a null are ignored."""
    key_counts = (
        df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .count()
    )
    return key_counts.filter(F.col("count") > 1).withColumnRenamed(
        "count", "occurrences"
    )


def find_orphans(traffic: DataFrame, roads: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row per traffic record and non-null foreign key that has no parent row."""

    def find_unmatched(column: str, parent: DataFrame) -> DataFrame:
        return to_orphan_records(
            traffic.filter(F.col(column).isNotNull()).join(parent, column, "left_anti"),
            column,
        )

    return find_unmatched("road_id", roads).unionByName(
        find_unmatched("weather_id", weather)
    )


def to_orphan_records(traffic: DataFrame, column: str) -> DataFrame:
    """Convert traffic rows with an unmatched foreign key ``column`` to the :func:`find_orphans` output schema."""
    missing_value = F.col(column).cast("string").alias("missing_value")
    return traffic.select(
        "traffic_id", F.lit(column).alias("column_name"), missing_value, "recorded_at"
    )


def audit_table(df: DataFrame, rules: TableRules) -> DataFrame:
    """Return ``(rule, violations)`` for each column rule and the unique key, where only extra rows per key count."""
    names = [f"{name}_missing" for name in rules.required] + [
        f"{name}_too_long" for name in rules.max_lengths
    ]
    violation_counts = df.agg(
        *(F.count(check).alias(name) for name, check in zip(names, rules.violations()))
    )
    extra_rows = F.coalesce(F.sum(F.col("occurrences") - 1), F.lit(0)).alias(
        "violations"
    )
    duplicate_counts = (
        find_duplicate_keys(df, rules.unique)
        .agg(extra_rows)
        .withColumn("rule", F.lit("duplicate_key"))
    )
    return violation_counts.unpivot([], names, "rule", "violations").unionByName(
        duplicate_counts
    )


def to_quarantine_records(
    df: DataFrame,
    source: str,
    keys: Sequence[str],
    reason: Column | str,
    payload: Column | str | None = None,
) -> DataFrame:
    """Convert ``df`` to the quarantine schema. ``payload`` defaults to the whole row serialized as JSON."""
    if payload is None:
        payload = to_json_with_nulls(F.struct(*df.columns))
    return df.select(F.lit(source), F.concat_ws("/", *keys), reason, payload).toDF(
        "source", "record_key", "reason", "payload"
    )

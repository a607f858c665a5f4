"""Expressions for a log entry's ``labels`` map. Empty labels are treated as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_LEVELS = ["ERROR", "CRITICAL"]
SCHEDULER_JOB = "airflow"
# Labels that dashboards filter on. The log store also writes these as top-level columns.
PROMOTED_LABELS = ["job", "component", "stage", "level", "log_level"]


def get_label(name: str) -> Column:
    """Return a label's value, or an empty string if it is missing."""
    return F.coalesce(F.col("labels")[name], F.lit(""))


def promoted_column_name(name: str) -> str:
    """Return the log store column name for a promoted label."""
    return f"label_{name}"


def label_columns(*names: str) -> list[Column]:
    """Return one column per label, aliased to the label name."""
    return [get_label(name).alias(name) for name in names]


def sorted_labels(labels: Column | str = "labels") -> Column:
    """Return non-empty labels as ``(key, value)`` pairs sorted by key. Unlike a map, this can be a grouping key."""
    return F.sort_array(
        F.map_entries(F.map_filter(labels, lambda _, value: value != ""))
    )


def label_set(pairs: Column | str) -> Column:
    """Drop ``(key, value)`` pairs with empty values, then sort the rest and apply :func:`format_labels`."""
    return format_labels(
        F.sort_array(F.filter(pairs, lambda pair: pair["value"] != ""))
    )


def format_labels(pairs: Column | str) -> Column:
    """Format sorted label pairs as ``name=value,name=value``, or as an empty string if there are none."""
    return F.concat_ws(
        ",",
        F.transform(pairs, lambda pair: F.concat_ws("=", pair["key"], pair["value"])),
    )

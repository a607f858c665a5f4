"""Atomic inserts, updates and deletes that enforce the store's constraints.

Only new or modified values are validated: existing violations remain and do not block a change. Comparisons are exact,
and keys or foreign keys containing a null are exempt. Parquet files are immutable, so an update or delete that matches
any row rewrites its table.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.operators.history import (
    find_new_rows,
    prune_history,
    get_time_spans,
    filter_by_time_spans,
)
from waypulse.operators.keyed import POSITION_BITS
from waypulse.operators.quality import FOREIGN_KEYS, TABLE_RULES
from waypulse.sources.store import Store
from waypulse.sources.tables import Table
from waypulse.workspace import materialize, run_concurrently

# Struct column that holds each row's values before an update.
BEFORE_IMAGE_COLUMN = "_before"
# Temporary column that identifies inserted rows until their ids are assigned.
_PLACEHOLDER = "_stand_in"


class ConstraintViolationError(ValueError):
    """Raised when a change is rejected because it would violate a store constraint."""


def insert_rows(store: Store, name: str, rows: DataFrame) -> None:
    """Insert ``rows`` into a table, filling missing ids with numbers above the maximum id, or UUIDs for weather.

    Ids are assigned after validation, so a rejected insert shuffles only its keys.
    """
    table = store.table(name)
    id_column = table.columns[0]
    rows = rows.select(*table.columns)
    placeholder_id = (
        F.expr("uuid()") if name == "weather_data" else F.monotonically_increasing_id()
    )
    rows = materialize(rows.withColumn(_PLACEHOLDER, placeholder_id))
    _check_constraints(
        store,
        name,
        rows,
        table.read(),
        lambda key: F.isnotnull(id_column) if id_column in key else F.lit(True),
    )
    if name == "weather_data":
        table.append(rows.withColumn(id_column, F.coalesce(id_column, _PLACEHOLDER)))
    else:
        table.append(_fill_missing_ids(rows, table))


def update_rows(store: Store, name: str, rows: DataFrame) -> None:
    """Replace stored rows with ``rows``, whose old values are in :data:`BEFORE_IMAGE_COLUMN`. Ids cannot change."""

    def has_changed(columns: Sequence[str]) -> Column:
        return F.expr(
            " OR ".join(
                f"NOT {column} <=> {BEFORE_IMAGE_COLUMN}.{column}" for column in columns
            )
        )

    table = store.table(name)
    id_column = table.columns[0]
    rows = materialize(rows).filter(has_changed(table.columns))
    if rows.isEmpty():
        return
    _raise_on_violations(
        rows.filter(has_changed([id_column])).select(
            f"{BEFORE_IMAGE_COLUMN}.{id_column}"
        ),
        f"{name}.{id_column} cannot change",
    )
    unchanged = table.read().join(rows, id_column, "left_anti")
    _check_constraints(store, name, rows, unchanged, has_changed)
    store.rewrite({name: unchanged.unionByName(rows.drop(BEFORE_IMAGE_COLUMN))})


def delete_rows(store: Store, name: str, rows: DataFrame) -> None:
    """Delete ``rows``. Road deletes cascade to traffic; weather referenced by traffic cannot be deleted."""
    table = store.table(name)
    traffic = store.traffic.read()
    id_column = table.columns[0]
    ids = materialize(rows.select(id_column))
    if ids.isEmpty():
        return
    remaining = {name: table.read().join(ids, id_column, "left_anti")}
    if name != "traffic_data":
        child_rows = (
            prune_history(traffic, ids, [id_column])
            .join(ids, id_column, "left_semi")
            .select(id_column)
        )
        if name == "weather_data":
            _raise_on_violations(
                child_rows, f"traffic_data.{id_column} would refer to no row of {name}"
            )
        elif not child_rows.isEmpty():
            remaining["traffic_data"] = traffic.join(ids, id_column, "left_anti")
    store.rewrite(remaining)


def _fill_missing_ids(rows: DataFrame, table: Table) -> DataFrame:
    """Fill in missing ids without a shuffle by allocating a contiguous id range to each partition."""
    id_column = table.columns[0]
    partition_id = F.shiftright(_PLACEHOLDER, POSITION_BITS).cast("int")
    stats = (
        rows.groupBy(partition_id)
        .agg(F.count("*"), F.count(id_column), F.max(id_column))
        .collect()
    )
    if all(row_count == id_count for _, row_count, id_count, _ in stats):
        return rows
    row_counts = {row[0]: row[1] for row in stats}
    max_id = max(table.highest_id(), *(row[3] or 0 for row in stats))
    if max_id + sum(row_counts.values()) >= 2**63:
        raise ConstraintViolationError(
            f"{id_column} has too few numbers left above {max_id}"
        )
    start_ids = accumulate(
        (row_counts.get(partition, 0) for partition in range(max(row_counts))),
        initial=max_id + 1,
    )
    new_id = (
        F.expr(f"array({', '.join(f'{start_id}L' for start_id in start_ids)})")[
            partition_id
        ]
        + F.col(_PLACEHOLDER) % 2**POSITION_BITS
    )
    return rows.withColumn(id_column, F.coalesce(id_column, new_id))


def _check_constraints(
    store: Store,
    name: str,
    rows: DataFrame,
    existing: DataFrame,
    is_new: Callable[[Sequence[str]], Column],
) -> None:
    """Raise if adding ``rows`` to ``existing`` violates a constraint. Only values matching ``is_new`` are checked."""
    rules = TABLE_RULES[name]
    id_column = store.table(name).columns[0]

    def select_new_values(*columns: str) -> DataFrame:
        return rows.filter(is_new(columns)).select(*columns)

    def check_not_null() -> None:
        required_columns = [id_column, *rules.required]
        null_column = F.coalesce(
            *(
                F.when(F.isnull(column) & is_new([column]), column)
                for column in required_columns
            )
        )
        if violation := rows.select(null_column.alias("column")).dropna().first():
            raise ConstraintViolationError(f"{name}.{violation[0]} must not be null")

    def check_max_length(column: str, limit: int) -> None:
        if not (
            overlong := select_new_values(column).filter(F.length(column) > limit)
        ).isEmpty():
            _raise_on_violations(
                find_new_rows(existing, overlong, [column]),
                f"{name}.{column} takes at most {limit} characters",
            )

    def check_unique(key: Sequence[str]) -> None:
        key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
        if (new_keys := select_new_values(*key).filter(key_not_null)).isEmpty():
            return
        candidates = (
            filter_by_time_spans(
                existing, "recorded_at", *get_time_spans(new_keys, "recorded_at")
            )
            if "recorded_at" in key
            else existing
        )
        existing_keys = (
            prune_history(candidates, new_keys, key)
            .filter(key_not_null)
            .selectExpr(*key, "false AS is_brought")
        )
        grouped_keys = existing_keys.union(
            new_keys.withColumn("is_brought", F.lit(True))
        ).groupBy(*key)
        duplicates = (
            grouped_keys.agg(F.expr("count(*) > 1 AND any(is_brought) AS repeats"))
            .filter("repeats")
            .select(*key)
        )
        _raise_on_violations(
            duplicates, f"the key ({', '.join(key)}) of {name} would not be unique"
        )

    def check_foreign_key(column: str, parent_table: str) -> None:
        referenced_keys = select_new_values(column).dropna().distinct()
        orphans = find_new_rows(
            store.table(parent_table).read(), referenced_keys, [column]
        )
        _raise_on_violations(
            orphans, f"{name}.{column} would refer to no row of {parent_table}"
        )

    run_concurrently(
        store.spark,
        check_not_null,
        *(partial(check_max_length, *rule) for rule in rules.max_lengths.items()),
        *(partial(check_unique, key) for key in ([id_column], rules.unique)),
    )
    if name in FOREIGN_KEYS:
        run_concurrently(
            store.spark,
            *(
                partial(check_foreign_key, *foreign_key)
                for foreign_key in FOREIGN_KEYS[name].items()
            ),
        )


def _raise_on_violations(violations: DataFrame, message: str) -> None:
    if example := violations.select(
        F.to_json(F.struct("*"), {"timeZone": "UTC"})
    ).first():
        raise ConstraintViolationError(f"{message}: {example[0]}")

"""Append-only Parquet output tables that make jobs safe to rerun.

Each table requires a single writer at a time and a file system with atomic directory renames.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType, TimestampType

from waypulse.functions.time import EPOCH, MICROSECOND, micros, utc_day
from waypulse.operators.history import (
    Span,
    in_ranges,
    find_new_rows,
    prune_history,
    filter_by_time_spans,
)
from waypulse.operators.keyed import assign_ids, assign_ids_in_place, last_per_key
from waypulse.sources import folders
from waypulse.sources.datasets import empty_table, literal_path, read_parquet

_ROW_COUNT = "row_count"
_TOTALS_FILE = "_totals.json"
_EARLIEST_TIME = "earliest_time"


@dataclass(frozen=True)
class Table:
    """An append-only table of atomic loads, each stored in a ``load=<number>~<name>`` directory.

    With a ``time_column``, each load is partitioned by UTC day and its name ends in its time range, ``~<start>~<end>``
    to the second, so jobs list and read only the loads they need. ``base`` is an existing Parquet table that
    provides the initial rows; it is never copied or modified. Files are written with a Bloom filter on
    ``lookup_column``, so point lookups skip most of the data.
    ``split_by`` is an additional partition column within each day.
    """

    spark: SparkSession
    path: str
    schema: str
    time_column: str | None = None
    base: str | None = None
    lookup_column: str | None = None
    split_by: str | None = None
    _held_names: list[str] | None = field(default=None, compare=False, repr=False)

    @cached_property
    def columns(self) -> list[str]:
        """The names of the table's columns."""
        return StructType.fromDDL(self.schema).fieldNames()

    def create(self) -> None:
        """Create the table if it does not exist. Raise ``ValueError`` if its layout does not support appends."""
        if self._is_closed(self._names()):
            raise ValueError(
                f"cannot add to {self.path}: it is a single file or partitioned by its own columns"
            )
        folders.make(self.spark, self.path)

    def held(self) -> "Table":
        """Return a copy that caches its directory listing and updates it on append.

        The caller, such as a streaming query, must be the table's only writer.
        """
        return replace(self, _held_names=folders.children(self.spark, self.path))

    def loads(self, *spans: Span) -> list[str]:
        """List load directory names, oldest first, optionally only those that overlap one of the time ``spans``."""
        time_ranges = [
            (_format_utc_second(start), _format_utc_second(end)) for start, end in spans
        ]

        def overlaps_spans(name: str) -> bool:
            *_, load_start, load_end = name.split("~")
            return any(
                load_start <= end and start[: len(load_end)] <= load_end
                for start, end in time_ranges
            )

        return [
            name
            for name in self._names()
            if name.startswith("load=") and (not spans or overlaps_spans(name))
        ]

    def read(self, *spans: Span) -> DataFrame:
        """Read the table, optionally restricted to the time ``spans``."""
        return filter_by_time_spans(
            self.initial(), self.time_column, *spans
        ).unionByName(self.added(*spans).drop("load"))

    def initial(self) -> DataFrame:
        """Read the rows outside any load: the base table and any other data files in the table directory."""
        names = self._names()
        df = (
            read_parquet(self.spark, self.base, self.schema)
            if self.base
            else empty_table(self.spark, self.schema)
        )
        if self._is_closed(names):
            return df.union(read_parquet(self.spark, self.path, self.schema))
        non_load_names = [
            literal_path(name)
            for name in names
            if not name.startswith(("load=", "_", "."))
        ]
        if not non_load_names:
            return df
        reader = self.spark.read.schema(self.schema)
        return df.union(
            reader.parquet(
                *(f"{self.path}/{name}" for name in non_load_names),
                recursiveFileLookup=True,
            )
        )

    def added(self, *spans: Span) -> DataFrame:
        """Read the rows appended by loads, with a ``load`` column that sorts in commit order."""
        return self.read_loads(self.loads(*spans), *spans)

    def read_loads(self, load_dirs: Sequence[str], *spans: Span) -> DataFrame:
        """Like :meth:`added`, but read only the given subset of :meth:`loads`."""
        if not load_dirs:
            return empty_table(self.spark, f"{self.schema}, load string")
        reader = self.spark.read.schema(
            f"{self.schema}, load string, utc_day date"
        ).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{name}" for name in load_dirs))
        if spans:
            df = df.filter(
                in_ranges(
                    "utc_day",
                    ([f"DATE '{bound.date()}'" for bound in span] for span in spans),
                )
            )
        return filter_by_time_spans(df, self.time_column, *spans).select(
            *self.columns, "load"
        )

    def append(
        self, df: DataFrame, load_name: str | None = None, number_by: Sequence[str] = ()
    ) -> list[str]:
        """Append ``df`` as one load, unless a load named ``load_name`` already exists.

        Return a list with the new or existing load's directory name, or an empty list if there are no rows to write.
        If ``number_by``, a unique key of ``df``, is given, the table's first column is populated with new IDs.
        """
        self.create()
        loads = self.loads()
        if committed := [name for name in loads if name.split("~")[1] == load_name]:
            return committed
        with folders.staging(self.spark, self.path) as staging_dir:
            write_fn = self._write_by_day if self.time_column else self._write_whole
            observation = Observation()
            write_fn(df, staging_dir, number_by, observation)
            day_partitions = folders.children(self.spark, staging_dir, "utc_day=")
            if (
                not day_partitions
                and read_parquet(self.spark, staging_dir, self.schema).isEmpty()
            ):
                return []
            metrics = observation.get
            time_bounds = (
                [metrics.pop(_EARLIEST_TIME), metrics[self.time_column]]
                if self.time_column
                else []
            )
            formatted_bounds = [
                _format_utc_second(EPOCH + (bound or 0) * MICROSECOND)
                for bound in time_bounds
            ]
            load_dir = "~".join(
                [
                    f"load={len(loads):09d}",
                    load_name or uuid.uuid4().hex,
                    *formatted_bounds,
                ]
            )
            totals = _merge_totals(self._totals_of_loads(), metrics)
            folders.write_text(
                self.spark, f"{staging_dir}/{_TOTALS_FILE}", json.dumps(totals)
            )
            folders.move(self.spark, staging_dir, f"{self.path}/{load_dir}")
        if self._held_names is not None:
            self._held_names.append(load_dir)
        return [load_dir]

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows of ``df`` whose key is not already in the table."""
        self.append(find_new_rows(self.read(), df, keys))

    def totals(self, time_column: str) -> DataFrame:
        """Return a single row with the row count and the latest timestamp in ``time_column``.

        Metrics are collected at write time and the latest load stores the cumulative totals, so only the
        :meth:`initial` rows are scanned.
        """
        load_totals = self._totals_of_loads()
        latest = F.greatest(
            F.max(time_column),
            F.timestamp_micros(F.lit(load_totals[time_column]).cast("bigint")),
        )
        return self.initial().agg(
            (F.count("*") + load_totals[_ROW_COUNT]).alias(_ROW_COUNT),
            latest.alias(time_column),
        )

    def highest_id(self) -> int:
        """Return the maximum ID in the first column, with a lower bound of 0.

        When scanning the :meth:`initial` rows, Parquet statistics prune row groups with no ID above the loads' maximum.
        """
        id_column = F.col(self.columns[0])
        max_load_id = max(self._totals_of_loads()[self.columns[0]] or 0, 0)
        max_row = (
            self.initial()
            .filter(id_column > max_load_id)
            .select(id_column)
            .orderBy(id_column.desc())
            .first()
        )
        return max_row[0] if max_row else max_load_id

    def _names(self) -> list[str]:
        return (
            folders.children(self.spark, self.path)
            if self._held_names is None
            else self._held_names
        )

    def _measures(self) -> dict[str, Column]:
        id_field, *_ = fields = StructType.fromDDL(self.schema).fields
        id_aggs = (
            {id_field.name: F.max(id_field.name)}
            if isinstance(id_field.dataType, IntegralType)
            else {}
        )
        time_aggs = {
            f.name: F.unix_micros(F.max(f.name))
            for f in fields
            if f.dataType == TimestampType()
        }
        return {_ROW_COUNT: F.count("*"), **id_aggs, **time_aggs}

    def _totals_of_loads(self) -> dict[str, int | None]:
        """Return the cumulative totals stored with the latest load, recomputing them if missing or incomplete."""
        loads, aggs = self.loads(), self._measures()
        if not loads:
            return {**dict.fromkeys(aggs), _ROW_COUNT: 0}
        stored_totals = json.loads(
            folders.read_text(self.spark, f"{self.path}/{loads[-1]}/{_TOTALS_FILE}")
            or "{}"
        )
        if stored_totals.keys() >= aggs.keys():
            return {name: stored_totals[name] for name in aggs}
        return (
            self.read_loads(loads)
            .agg(*(agg.alias(name) for name, agg in aggs.items()))
            .first()
            .asDict()
        )

    def _observed(self, df: DataFrame, observation: Observation) -> DataFrame:
        """Observe metrics in the write stage, so each row is counted once even if upstream stages are rerun."""
        min_time = (
            {_EARLIEST_TIME: F.unix_micros(F.min(self.time_column))}
            if self.time_column
            else {}
        )
        return df.observe(
            observation,
            *(
                agg.alias(name)
                for name, agg in {**self._measures(), **min_time}.items()
            ),
        )

    def _is_closed(self, names: Sequence[str]) -> bool:
        """Return whether the directory listing ``names`` shows a layout that cannot be read alongside loads."""
        if any(name.partition("=")[0] in self.columns for name in names if "=" in name):
            return True
        return len(names) == 1 and folders.is_file(self.spark, self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self.lookup_column:
            return df.write
        writer = df.write.option(
            f"parquet.bloom.filter.enabled#{self.lookup_column}", True
        )
        return writer.option("parquet.bloom.filter.adaptive.enabled", True)

    def _write_whole(
        self,
        df: DataFrame,
        path: str,
        number_by: Sequence[str],
        observation: Observation,
    ) -> None:
        if number_by:
            df = assign_ids(df, self.columns[0], number_by, self.highest_id())
        self._writer(self._observed(df.select(*self.columns), observation)).parquet(
            path
        )

    def _write_by_day(
        self,
        df: DataFrame,
        path: str,
        number_by: Sequence[str],
        observation: Observation,
    ) -> None:
        """Write ``df`` partitioned by UTC day.

        Range partitioning on time and key balances tasks despite timestamp skew and gives each task few days to write.
        The same shuffle and sort are reused to assign IDs, and let readers skip most of a day's files.
        """
        sort_cols = list(
            dict.fromkeys([self.time_column, *(number_by or self.columns[:1])])
        )
        output_df = df.repartitionByRange(*sort_cols).withColumn(
            "utc_day", utc_day(self.time_column)
        )
        partition_cols = ["utc_day", *filter(None, [self.split_by])]
        output_df = output_df.sortWithinPartitions(*partition_cols, *sort_cols)
        if number_by:
            output_df = assign_ids_in_place(
                output_df, self.columns[0], self.highest_id()
            )
        self._writer(
            self._observed(output_df.select(*self.columns, "utc_day"), observation)
        ).partitionBy(*partition_cols).parquet(path)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Upserts write only the changed rows, and reads return the latest row per key.

    To keep reads cheap, a full snapshot is written every ``snapshot_every`` loads, after which earlier loads are no
    longer read. A row whose ``alive`` column is false is a tombstone: it deletes its key and is not carried forward.
    """

    changes: Table
    keys: Sequence[str]
    snapshot_every: int = 50
    alive: str | None = None

    def held(self) -> "KeyedTable":
        """Return a copy with a cached directory listing, for the table's only writer; see :meth:`Table.held`."""
        return replace(self, changes=self.changes.held())

    def read(self) -> DataFrame:
        """Return the latest row per key."""
        return self._current(lambda versions: versions)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows that match ``keys_df`` on the key columns it contains."""
        join_keys = [name for name in self.keys if name in keys_df.columns]
        return self._current(
            lambda df: prune_history(df, keys_df, join_keys).join(
                keys_df, join_keys, "left_semi"
            )
        )

    def upsert(self, df: DataFrame, load_name: str) -> None:
        """Upsert ``df``, which must have one row per key, unless a load named ``load_name`` already exists."""
        df = df.select(*self.changes.columns)
        if len(self._live_loads()) == self.snapshot_every:
            df = df.unionByName(self.read().join(df, list(self.keys), "left_anti"))
        self.changes.append(df, load_name)

    def _live_loads(self) -> list[str]:
        loads = self.changes.loads()
        return loads[(len(loads) - 1) // self.snapshot_every * self.snapshot_every :]

    def _current(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        loads = self._live_loads()
        versions = filter_fn(self.changes.read_loads(loads))
        latest_df = (
            last_per_key(versions, self.keys, ["load"]) if len(loads) > 1 else versions
        )
        return latest_df.filter(self.alive or "true").select(*self.changes.columns)


@dataclass(frozen=True)
class Snapshots:
    """A versioned directory whose contents are replaced in full by publishing the next ``version=<number>``."""

    spark: SparkSession
    path: str

    def current(self) -> str | None:
        """Return the path of the latest version, or None if none has been published."""
        versions = folders.children(self.spark, self.path, "version=")
        return f"{self.path}/{versions[-1]}" if versions else None

    def replace(self, write_fn: Callable[[str], object]) -> str:
        """Publish a new version using ``write_fn`` and return its path. Readers of older versions are unaffected."""
        current_dir = self.current()
        next_version = int(current_dir.rpartition("=")[2]) + 1 if current_dir else 0
        target_dir = f"{self.path}/version={next_version:09d}"
        folders.publish(self.spark, target_dir, write_fn)
        return target_dir


def _format_utc_second(timestamp: datetime) -> str:
    """Format a timestamp as a sortable, path-safe UTC string with second precision."""
    return (EPOCH + micros(timestamp) * MICROSECOND).isoformat()[:19].replace(":", "")


def _merge_totals(
    totals: dict[str, int | None], new_totals: dict[str, int | None]
) -> dict[str, int | None]:
    max_values = {
        name: max({value, new_totals[name]} - {None}, default=None)
        for name, value in totals.items()
    }
    return {**max_values, _ROW_COUNT: totals[_ROW_COUNT] + new_totals[_ROW_COUNT]}

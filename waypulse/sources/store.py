"""Storage for the roads, weather and traffic tables, plus a quarantine table for rejected records."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waypulse.sources import folders
from waypulse.sources.datasets import (
    CARRIED_OVER,
    EDITIONS_DIR,
    current_table_path,
    table_path,
)
from waypulse.sources.schemas import QUARANTINE_SCHEMA, TABLE_SCHEMAS
from waypulse.sources.tables import Snapshots, Table
from waypulse.workspace import run_concurrently

_LAYOUTS = {
    "roads": {},
    "weather_data": {"time_column": "recorded_at", "lookup_column": "weather_id"},
    "traffic_data": {"time_column": "recorded_at"},
}


class Quarantine:
    """Records rejected by the jobs that write to ``location``, with their rejection reasons."""

    def __init__(self, spark: SparkSession, location: str, held: bool = False):
        table = Table(spark, table_path(location, "quarantine"), QUARANTINE_SCHEMA)
        self._table = table.held() if held else table

    def add(self, rejected_df: DataFrame, load_name: str | None = None) -> None:
        """Append ``rejected_df`` idempotently, by ``load_name`` if given, otherwise by skipping existing records."""
        if load_name:
            self._table.append(rejected_df, load_name)
        else:
            self._table.append_missing(rejected_df, ["source", "record_key", "reason"])

    def read(self) -> DataFrame:
        """Return all quarantined records."""
        return self._table.read()


class Store:
    """The roads, weather and traffic tables under ``location``, which can also be read as a data directory.

    If ``base`` points to a data directory, its tables provide the initial rows and the store persists only
    the rows added since. Pass the same ``base`` every time the store is opened.
    """

    def __init__(self, spark: SparkSession, location: str, base: str | None = None):
        self.spark = spark
        self.location = location
        self.base = base
        self.quarantine = Quarantine(spark, location)
        self._held: dict[str, Table] = {}

    @property
    def roads(self) -> Table:
        return self.table("roads")

    @property
    def weather(self) -> Table:
        return self.table("weather_data")

    @property
    def traffic(self) -> Table:
        return self.table("traffic_data")

    def table(self, name: str) -> Table:
        """Return the latest version of a table. A rewritten table is self-contained and no longer reads its base."""
        if name in self._held:
            return self._held[name]
        path = current_table_path(self.spark, self.location, name)
        base = (
            self.base
            and path == table_path(self.location, name)
            and current_table_path(self.spark, self.base, name)
        )
        base = base if base and folders.exists(self.spark, base) else None
        return Table(self.spark, path, TABLE_SCHEMAS[name], base=base, **_LAYOUTS[name])

    def holding(self, *table_names: str) -> "Store":
        """Return a store that caches the directory listings of these tables and the quarantine.

        The caller must be the only writer and add rejected records as named loads; see :meth:`Table.held`.
        """
        store = Store(self.spark, self.location, self.base)
        store.quarantine = Quarantine(self.spark, self.location, held=True)
        store._held = {name: self.table(name).held() for name in table_names}
        return store

    def rewrite(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace the given tables by publishing a new snapshot. Earlier snapshots are unchanged."""

        def write_snapshot(staging_dir: str) -> None:
            snapshot = Store(self.spark, staging_dir)
            write_fns = (
                partial(snapshot.table(name).append, df, CARRIED_OVER)
                for name, df in tables.items()
            )
            run_concurrently(self.spark, *write_fns)

        Snapshots(self.spark, f"{self.location}/{EDITIONS_DIR}").replace(write_snapshot)

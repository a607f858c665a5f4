"""Incrementally index provider responses so that a batch of polls reads only its own responses.

Each file is indexed once after it lands. Its routes are downsampled and upserted into a table with one row per road,
and its range of poll ids is recorded.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.operators.answers import (
    CALL_ORDER,
    HTTP_OK,
    POLL_KINDS,
    get_poll_id_ranges,
)
from waypulse.operators.history import in_ranges
from waypulse.operators.keyed import last_per_key
from waypulse.operators.routes import parse_latest_routes, with_downsampled_points
from waypulse.sources import folders
from waypulse.sources.datasets import read_files, table_path
from waypulse.sources.schemas import TABLE_SCHEMAS
from waypulse.sources.tables import KeyedTable, Table
from waypulse.workspace import materialize, run_concurrently, unique_name

_RESPONSES_SCHEMA = TABLE_SCHEMAS["provider_responses"]
_ROUTE_POINTS_SCHEMA = """
    road_id bigint, fetched_at timestamp, call_id bigint,
    points array<struct<point_idx: int, latitude: double, longitude: double>>"""
_FILE_INDEX_SCHEMA = (
    "path string, first_poll bigint, last_poll bigint, has_other_calls boolean"
)


class PollResponses(NamedTuple):
    """The road sampling ``points`` and provider ``responses`` for a batch of polls."""

    points: DataFrame
    responses: DataFrame


class _FileStats(NamedTuple):
    first_poll: int | None = None
    last_poll: int | None = None
    has_other_calls: bool = False


class LandedResponses:
    """Indexed reader for ``provider_responses`` in ``data_dir``. Derived tables are stored at ``location``.

    As with any file stream source, files must appear atomically and never be modified.
    """

    def __init__(self, spark: SparkSession, data_dir: str, location: str):
        self._spark, self._location = spark, location
        self._root = folders.qualify_path(
            spark, table_path(data_dir, "provider_responses")
        )

    def for_polls(self, polls: DataFrame) -> PollResponses:
        """Return the points and responses available so far for ``polls``, which should be materialized."""
        _, poll_ranges = run_concurrently(
            self._spark, self.catch_up, lambda: get_poll_id_ranges(polls)
        )
        return PollResponses(self.points(polls), self.responses(poll_ranges))

    def catch_up(self) -> None:
        """Index newly landed files. This is idempotent, so reprocessing them after an interruption is safe."""
        if not (new_paths := list(self._unseen(self._root))):
            return
        is_poll_call = F.col("kind").isin(POLL_KINDS)
        poll_id = F.when(is_poll_call, F.col("poll_id"))
        file_stats = (
            self._read(new_paths)
            .groupBy("file")
            .agg(F.min(poll_id), F.max(poll_id), F.bool_or(~is_poll_call))
        )
        stats_by_path = {
            folders.qualify_path(self._spark, unquote(file)): _FileStats(*values)
            for file, *values in file_stats.collect()
        }
        if route_paths := [
            path for path, stats in stats_by_path.items() if stats.has_other_calls
        ]:
            self._thin_new_routes(self._read(route_paths))
        new_entries = {**dict.fromkeys(new_paths, _FileStats()), **stats_by_path}
        index_rows = pa.Table.from_pylist(
            [{"path": path, **stats._asdict()} for path, stats in new_entries.items()]
        )
        self._ledger.append(
            self._spark.createDataFrame(index_rows, _FILE_INDEX_SCHEMA).coalesce(1)
        )
        self._contents.update(new_entries)

    def points(self, roads: DataFrame) -> DataFrame:
        """Return ``(road_id, point_idx, sample_no, latitude, longitude)`` along each road's latest route."""
        routes = self._routes.lookup(roads.select("road_id"))
        exploded = routes.select(
            "road_id", F.posexplode("points").alias("position", "point")
        )
        return exploded.selectExpr("road_id", "point.*", "position + 1 AS sample_no")

    def responses(
        self,
        poll_ranges: Sequence[tuple[int, int]],
        include_other_calls: bool = False,
        schema: str = _RESPONSES_SCHEMA,
    ) -> DataFrame:
        """Read the flow and weather responses in the given poll id ranges and, optionally, all other response kinds."""

        def should_read(stats: _FileStats) -> bool:
            ranges = poll_ranges if stats.first_poll is not None else ()
            overlaps = any(
                max(first, stats.first_poll) <= min(last, stats.last_poll)
                for first, last in ranges
            )
            return overlaps or include_other_calls and stats.has_other_calls

        paths = [path for path, stats in self._contents.items() if should_read(stats)]
        rows = read_files(self._spark, self._root, paths, schema).drop("file")
        is_poll_call = F.col("kind").isin(POLL_KINDS)
        return rows.filter(
            is_poll_call & in_ranges("poll_id", poll_ranges)
            | ~is_poll_call & F.lit(include_other_calls)
        )

    @cached_property
    def _routes(self) -> KeyedTable:
        changelog = Table(
            self._spark,
            table_path(self._location, "route_points"),
            _ROUTE_POINTS_SCHEMA,
        )
        return KeyedTable(changelog.held(), ["road_id"])

    @cached_property
    def _ledger(self) -> Table:
        return Table(
            self._spark,
            table_path(self._location, "landed_responses"),
            _FILE_INDEX_SCHEMA,
        ).held()

    @cached_property
    def _contents(self) -> dict[str, _FileStats]:
        """Statistics for each indexed file and load, similar to a file stream source's metadata log."""
        return {
            path: _FileStats(*values)
            for path, *values in self._ledger.read().collect()
            if path.startswith(self._root)
        }

    def _unseen(self, path: str) -> Iterator[str]:
        """Yield unindexed files and loads. Loads are written atomically, so indexed ones are not listed again."""
        if path in self._contents:
            return
        if path.rpartition("/")[2].startswith("load=") or folders.is_file(
            self._spark, path
        ):
            yield path
            return
        for name in folders.children(self._spark, path):
            if not name.startswith(("_", ".")):
                yield from self._unseen(f"{path}/{name}")

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return read_files(self._spark, self._root, paths, _RESPONSES_SCHEMA)

    def _thin_new_routes(self, responses: DataFrame) -> None:
        """Downsample and upsert routes, parsing only responses newer than the road's stored route."""
        route_responses = responses.filter(
            f"kind = 'route' AND status = {HTTP_OK} AND road_id IS NOT NULL"
        )
        if self._routes.changes.loads():
            projected = route_responses.select(
                "road_id", *CALL_ORDER, "kind", "status", "body"
            )
            sort_key = F.struct(*CALL_ORDER)
            latest = materialize(last_per_key(projected, ["road_id"], CALL_ORDER))
            existing = self._routes.lookup(latest).select(
                "road_id", sort_key.alias("stored")
            )
            route_responses = latest.join(existing, "road_id", "left").filter(
                F.isnull("stored") | (sort_key > F.col("stored"))
            )
        self._routes.upsert(
            with_downsampled_points(parse_latest_routes(route_responses, *CALL_ORDER)),
            unique_name("routes"),
        )

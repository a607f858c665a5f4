"""A copy of the store's traffic and weather tables, bucketed by join key so they join without a shuffle."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.operators import history
from waypulse.operators.quality import to_orphan_records
from waypulse.sources import folders
from waypulse.sources.store import Store
from waypulse.sources.tables import Table
from waypulse.workspace import materialize, run_concurrently, unique_name

# A key is hot once it holds about a quarter of a bucket's rows. The sample is sized so that such a key
# appears about _HOT_LINK_SAMPLE_ROWS times.
_HOT_LINKS_PER_BUCKET = 4
_HOT_LINK_SAMPLE_ROWS = 64
_IS_SALTED_SQL = "NOT link <=> weather_id"


@dataclass(frozen=True)
class BucketedLinks:
    """The bucketed copy at ``location``. Choose ``buckets`` so that each bucket holds a few hundred megabytes.

    Rows are bucketed by ``link``, which is normally the ``weather_id``. Readings with a null or hot ``weather_id``
    are salted to spread them across all buckets.
    """

    store: Store
    location: str
    buckets: int = 64

    def catch_up(self) -> "BucketedLinks":
        """Append the loads missing from the copy, so each row is shuffled once however often it is joined."""
        tables = self.store.weather, self.store.traffic
        run_concurrently(
            self.store.spark, *(partial(self._add, table) for table in tables)
        )
        return self

    def find_orphans(self) -> DataFrame:
        """Like :func:`waypulse.operators.quality.find_orphans`, but for the bucketed copy and the store's roads.

        Road ids and hot keys are counted, then broadcast. Readings are shuffled only if a count exceeds the limit.
        """
        traffic = self._read(self.store.traffic)
        weather = self._read(self.store.weather)
        with_weather_id = traffic.filter(F.isnotnull("weather_id"))
        hot_keys = materialize(
            with_weather_id.filter(_IS_SALTED_SQL).select("weather_id").distinct()
        )
        matched_hot_keys = materialize(
            weather.join(
                _broadcast_if_small(hot_keys), "weather_id", "left_semi"
            ).select("weather_id")
        )
        salted_orphans = with_weather_id.filter(_IS_SALTED_SQL).join(
            _broadcast_if_small(matched_hot_keys), "weather_id", "left_anti"
        )
        unsalted_orphans = with_weather_id.filter("link = weather_id").join(
            weather.hint("merge"), "link", "left_anti"
        )
        road_ids = _broadcast_if_small(self.store.roads.read().select("road_id"))
        road_orphans = traffic.filter(F.isnotnull("road_id")).join(
            road_ids, "road_id", "left_anti"
        )
        return to_orphan_records(road_orphans, "road_id").union(
            to_orphan_records(
                unsalted_orphans.unionByName(salted_orphans), "weather_id"
            )
        )

    def _add(self, table: Table) -> None:
        """Write the table's new loads to a directory named after the total number of loads copied."""
        spark = self.store.spark
        path = self._path(table)
        loads = table.loads()
        copied_load_counts = [
            int(name.partition("=")[2])
            for name in folders.children(spark, path, "loads=")
        ]
        if len(loads) in copied_load_counts:
            return
        df = table.read_loads(loads[max(copied_load_counts, default=0) :]).drop("load")
        df = self._with_link(
            df if copied_load_counts else table.initial().unionByName(df)
        )

        def write_buckets(staging_path: str) -> None:
            writer = (
                df.repartition(self.buckets, "link")
                .write.bucketBy(self.buckets, "link")
                .sortBy("link")
            )
            with self._table_name() as name:
                writer.saveAsTable(name, "parquet", path=staging_path)

        folders.publish(spark, f"{path}/loads={len(loads):09d}", write_buckets)

    def _with_link(self, df: DataFrame) -> DataFrame:
        if "traffic_id" not in df.columns:
            return df.withColumn("link", F.col("weather_id"))
        sample_size = _HOT_LINKS_PER_BUCKET * self.buckets * _HOT_LINK_SAMPLE_ROWS
        sample = df.select("weather_id").sample(
            sample_size / max(df.count(), sample_size), seed=0
        )
        hot_keys = materialize(
            sample.groupBy("weather_id")
            .count()
            .filter(F.col("count") >= _HOT_LINK_SAMPLE_ROWS)
        )
        bucket_key = F.coalesce(
            F.when(F.isnull("count"), F.col("weather_id")),
            F.concat_ws("#", "weather_id", "traffic_id"),
        )
        return df.join(F.broadcast(hot_keys), "weather_id", "left").select(
            *df.columns, bucket_key.alias("link")
        )

    def _read(self, table: Table) -> DataFrame:
        """Read via the catalog, Spark's only source of bucket metadata. The DataFrame keeps it after the table is dropped."""
        spark = self.store.spark
        with self._table_name() as name:
            spark.sql(
                f"CREATE TABLE {name} ({table.schema}, link string) USING parquet OPTIONS (recursiveFileLookup true)"
                f" CLUSTERED BY (link) SORTED BY (link) INTO {self.buckets} BUCKETS LOCATION :path",
                {"path": self._path(table)},
            )
            return spark.table(name)

    def _path(self, table: Table) -> str:
        """Return the copy's path. Rewriting the table or changing the bucket count changes it, forcing a full copy."""
        cache_key = f"{folders.qualify_path(table.spark, table.path)} {table.base} {self.buckets}"
        relative_path = f"{table.path.rpartition('/')[2]}/{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"
        return folders.qualify_path(table.spark, f"{self.location}/{relative_path}")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit. Its data files are kept."""
        name = unique_name("default.bucketed")
        try:
            yield name
        finally:
            self.store.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= history.MAX_BROADCAST_KEYS else keys

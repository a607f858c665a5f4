"""A time-partitioned table for streaming upserts. Each micro-batch lists and reads only the affected periods."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypulse.functions.time import floor_time, micros
from waypulse.operators.history import Span, prune_history, filter_by_time_spans
from waypulse.operators.keyed import last_per_key
from waypulse.sources import folders
from waypulse.sources.datasets import empty_table

_MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class PeriodTable:
    """A merge-on-read keyed table partitioned as ``period=<epoch second>/chain=<number>/load=<number>~<name>``.

    An upsert appends to the latest chain of each affected period, and reads return the latest row per key. After
    ``chain_length`` loads, a period is compacted into a new chain. This bounds the number of loads read per period,
    regardless of how long the stream has run. ``keys`` must functionally determine ``time_column``.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    time_column: str
    period: timedelta = timedelta(days=1)
    chain_length: int = 10

    @cached_property
    def columns(self) -> list[str]:
        """The names of the table's columns."""
        return StructType.fromDDL(self.schema).fieldNames()

    def read(self, *spans: Span) -> DataFrame:
        """Return the latest row per key, optionally restricted to the time ``spans``."""
        periods = [
            int(name.partition("=")[2])
            for name in folders.children(self.spark, self.path, "period=")
        ]
        selected = [
            period
            for period in periods
            if not spans or any(self._overlaps(period, span) for span in spans)
        ]
        return self._current(
            filter_by_time_spans(self._versions(selected), self.time_column, *spans)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows matching the keys in ``keys_df``, which must be materialized."""
        versions = prune_history(
            self._versions(self._periods_of(keys_df)), keys_df, self.keys
        )
        return self._current(versions.join(keys_df, list(self.keys), "left_semi"))

    def upsert(self, df: DataFrame, load_name: str) -> None:
        """Upsert ``df``, which must be materialized and have one row per key.

        Each period is committed atomically, and skipped if its latest load is already named ``load_name``. Replaying
        an interrupted batch therefore writes only the uncommitted periods.
        """
        chains = {period: self._newest_chain(period) for period in self._periods_of(df)}
        loads = {
            period: folders.children(
                self.spark, self._folder(period, chains[period]), "load="
            )
            for period in chains
        }
        pending = [
            period
            for period, names in loads.items()
            if not (names and names[-1].endswith(f"~{load_name}"))
        ]
        if not pending:
            return
        to_compact = [
            period for period in pending if len(loads[period]) >= self.chain_length
        ]
        df = df.select(*self.columns)
        if to_compact:
            df = df.unionByName(
                self._current(self._versions(to_compact)).join(
                    df, list(self.keys), "left_anti"
                )
            )
        rebalanced_df = df.withColumn("period", self._period_start()).hint(
            "rebalance", "period"
        )
        with folders.staging(self.spark, self.path) as staging_dir:
            rebalanced_df.sortWithinPartitions(
                "period", self.time_column
            ).write.partitionBy("period").parquet(staging_dir)
            for period in pending:
                chain, load_number = (
                    (chains[period] + 1, 0)
                    if period in to_compact
                    else (chains[period], len(loads[period]))
                )
                target_dir = (
                    f"{self._folder(period, chain)}/load={load_number:04d}~{load_name}"
                )
                folders.move(self.spark, f"{staging_dir}/period={period}", target_dir)

    def _period_start(self) -> Column:
        return F.unix_seconds(floor_time(self.time_column, self.period))

    def _periods_of(self, df: DataFrame) -> list[int]:
        return sorted(df.agg(F.collect_set(self._period_start())).first()[0])

    def _overlaps(self, period_start: int, span: Span) -> bool:
        start, end = map(micros, span)
        return (
            start <= end
            and start - micros(self.period) < period_start * _MICROS_PER_SECOND <= end
        )

    def _folder(self, period_start: int, chain: int) -> str:
        return f"{self.path}/period={period_start}/chain={chain:09d}"

    def _newest_chain(self, period_start: int) -> int:
        """Return the latest non-empty chain, or 0 if none. An interrupted write may leave a trailing empty chain."""
        chain_dirs = reversed(
            folders.children(self.spark, f"{self.path}/period={period_start}", "chain=")
        )
        chains = (int(name.partition("=")[2]) for name in chain_dirs)
        return next(
            (
                n
                for n in chains
                if not n
                or folders.children(self.spark, self._folder(period_start, n), "load=")
            ),
            0,
        )

    def _versions(self, period_starts: Iterable[int]) -> DataFrame:
        chain_dirs = (
            self._folder(start, self._newest_chain(start)) for start in period_starts
        )
        if not (
            existing_dirs := [
                chain_dir
                for chain_dir in chain_dirs
                if folders.exists(self.spark, chain_dir)
            ]
        ):
            return empty_table(self.spark, f"{self.schema}, load string")
        reader = self.spark.read.schema(
            f"{self.schema}, period bigint, chain int, load string"
        )
        return (
            reader.option("basePath", self.path)
            .parquet(*existing_dirs)
            .drop("period", "chain")
        )

    def _current(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, self.keys, ["load"]).select(*self.columns)

"""Log storage with a layout that supports partition pruning and predicate pushdown on labels.

Filters on the ``labels`` map are not pushed down to Parquet, so the labels that dashboards filter on are promoted to
columns, and each load is partitioned by day and job bucket. Each load also has a stream index that maps promoted
labels to buckets, which Spark uses for dynamic partition pruning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waypulse.functions.labels import PROMOTED_LABELS, get_label, promoted_column_name
from waypulse.functions.time import EPOCH, MICROSECOND, micros
from waypulse.operators.history import Span, filter_by_time_spans
from waypulse.operators.log_search import LogFilter, filter_logs
from waypulse.sources import folders
from waypulse.sources.datasets import read_table, table_path
from waypulse.sources.schemas import TABLE_SCHEMAS
from waypulse.sources.tables import Table

# Large enough that jobs rarely collide. Bucketing bounds the pruning broadcast and avoids escaping job names in paths.
JOB_BUCKETS = 65_536

_PROMOTED_SCHEMA = ", ".join(
    [
        *(f"{promoted_column_name(name)} string" for name in PROMOTED_LABELS),
        "job_bucket int",
    ]
)
_STREAM_INDEX_PATH = "_labels/streams.parquet"


@dataclass(frozen=True)
class LogTable(Table):
    """A ``log_entries`` table that derives its promoted label and job bucket columns automatically."""

    def initial(self) -> DataFrame:
        return super().initial().withColumns(_build_promoted_columns())

    def append(
        self, df: DataFrame, load_name: str | None = None, number_by: Sequence[str] = ()
    ) -> list[str]:
        return super().append(
            df.withColumns(_build_promoted_columns()), load_name, number_by
        )

    def search(self, log_filter: LogFilter, *spans: Span) -> DataFrame:
        """Return the entries matching ``log_filter``, optionally restricted to the time ``spans``.

        Given spans and an exact ``job`` label, only the matching day and bucket partitions are listed.
        """
        loads = self.loads(*spans)
        job = log_filter.labels.get("job")
        if job is not None and spans:
            df = self.read_loads(self._folders(loads, job, spans), *spans)
        elif (
            loads
            and (stream_filter := _build_promoted_label_filter(log_filter))
            != LogFilter()
        ):
            streams = self.spark.read.schema(_PROMOTED_SCHEMA).parquet(
                *(f"{self.path}/{load}/{_STREAM_INDEX_PATH}" for load in loads)
            )
            buckets = (
                filter_logs(streams, stream_filter).select("job_bucket").distinct()
            )
            df = self.read_loads(loads, *spans).join(
                F.broadcast(buckets), "job_bucket", "left_semi"
            )
        else:
            df = self.read_loads(loads, *spans)
        return filter_logs(
            filter_by_time_spans(self.initial(), "ts", *spans).unionByName(
                df.drop("load")
            ),
            log_filter,
        )

    def _folders(
        self, loads: Sequence[str], job: str, spans: Sequence[Span]
    ) -> list[str]:
        bucket = self.spark.sql("VALUES (1)").select(_job_bucket(F.lit(job))).first()[0]
        date_ranges = [
            [(EPOCH + micros(timestamp) * MICROSECOND).date() for timestamp in span]
            for span in spans
        ]
        days = {
            start + timedelta(offset)
            for start, end in date_ranges
            for offset in range((end - start).days + 1)
        }
        candidates = (
            f"{load}/utc_day={day}/job_bucket={bucket}"
            for load in loads
            for day in sorted(days)
        )
        return [
            partition
            for partition in candidates
            if folders.exists(self.spark, f"{self.path}/{partition}")
        ]

    def _write_by_day(
        self,
        df: DataFrame,
        path: str,
        number_by: Sequence[str],
        observation: Observation,
    ) -> None:
        """Write the load with its stream index in the same directory, so both are committed atomically."""
        super()._write_by_day(df, path, number_by, observation)
        written_df = self.spark.read.schema(
            f"{_PROMOTED_SCHEMA}, utc_day date"
        ).parquet(path)
        written_df.drop("utc_day").distinct().write.parquet(
            f"{path}/{_STREAM_INDEX_PATH}"
        )


def log_table(
    spark: SparkSession, location: str, schema: str = TABLE_SCHEMAS["log_entries"]
) -> LogTable:
    """Return the log table at ``location``. ``schema`` may extend the standard log entry columns."""
    return LogTable(
        spark,
        table_path(location, "log_entries"),
        f"{schema}, {_PROMOTED_SCHEMA}",
        "ts",
        split_by="job_bucket",
    )


def read_logs(
    spark: SparkSession, data_dir: str, log_filter: LogFilter = LogFilter()
) -> DataFrame:
    """Read the ``log_entries`` matching ``log_filter``, pruning by label if ``data_dir`` is a log store."""
    table = log_table(spark, data_dir)
    if not table.loads():
        return filter_logs(read_table(spark, data_dir, "log_entries"), log_filter)
    return table.search(log_filter).drop(*_build_promoted_columns())


def _job_bucket(job: Column) -> Column:
    return F.pmod(F.xxhash64(job), JOB_BUCKETS).cast("int")


def _build_promoted_columns() -> dict[str, Column]:
    return {
        **{promoted_column_name(name): get_label(name) for name in PROMOTED_LABELS},
        "job_bucket": _job_bucket(get_label("job")),
    }


def _build_promoted_label_filter(log_filter: LogFilter) -> LogFilter:
    labels, patterns = (
        {name: value for name, value in matchers.items() if name in PROMOTED_LABELS}
        for matchers in (log_filter.labels, log_filter.label_patterns)
    )
    return LogFilter(labels, patterns)

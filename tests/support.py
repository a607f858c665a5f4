"""Test helpers for building small tables and comparing results."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import takewhile
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waypulse.sources.periods import PeriodTable
from waypulse.sources.schemas import TABLE_SCHEMAS
from waypulse.sources.tables import Table

NOON = datetime(2025, 4, 13, 12, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    """Return the timestamp at an offset, such as ``minutes=5``, from ``NOON``."""
    return NOON + timedelta(**offset)


def to_json_text(value: object) -> str | None:
    """Serialize a value to JSON, passing strings and ``None`` through unchanged."""
    return value if value is None or isinstance(value, str) else json.dumps(value)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema or table name. Omitted columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_parquet_file(
    data_dir: Path | str, table: str, rows: Iterable[Mapping | tuple] | pa.Table
) -> None:
    """Append one Parquet file to a table in a data directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
    # Write, then rename, so that a running stream never sees a partially written file.
    pq.write_table(arrow_table, table_dir / "_landing")
    (table_dir / "_landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def split_table(
    data_dir: str, table: str, order_by: str, num_chunks: int = 3
) -> list[pa.Table]:
    """Sort a table in a data directory by a SQL expression and split it into consecutive chunks."""
    rows = run_duckdb_query(data_dir, f"SELECT * FROM {table} ORDER BY {order_by}")
    chunk_size = math.ceil(len(rows) / num_chunks)
    return [rows.slice(start, chunk_size) for start in range(0, len(rows), chunk_size)]


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_sort_key,
    )


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def run_duckdb_query(data_dir: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "**/*.parquet" if path.is_dir() else path
                connection.read_parquet(
                    str(files), hive_partitioning=False
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match on the columns of ``expected``, in any order and within a float tolerance."""
    columns = (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    actual_rows = collect_rows(actual, *columns)
    expected_rows = collect_rows(expected, *columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final physical plan of every action in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return map(executions.apply, reversed(range(executions.size())))

    baseline_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    plans = []
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > baseline_id,
        iter_executions_newest_first(),
    )
    plans.extend(
        reversed([execution.physicalPlanDescription() for execution in new_executions])
    )


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs that the action triggers, across all threads."""

    def run_marker_job() -> int:
        spark.sparkContext.setJobGroup(group_id := uuid.uuid4().hex, "marker")
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)[0]

    start_job_id = run_marker_job()
    action()
    return run_marker_job() - start_job_id - 1


def corrupt_parquet_rows(root: Path | str) -> None:
    """Corrupt the data pages of a Parquet file, or of all files under a directory, leaving statistics intact."""
    for path in [
        path for path in (Path(root), *Path(root).rglob("*.parquet")) if path.is_file()
    ]:
        metadata, content = pq.read_metadata(path).to_dict(), bytearray(
            path.read_bytes()
        )
        for chunk in (
            chunk
            for row_group in metadata["row_groups"]
            for chunk in row_group["columns"]
        ):
            start = chunk["data_page_offset"]
            end = (chunk["dictionary_page_offset"] or start) + chunk[
                "total_compressed_size"
            ]
            content[start:end] = bytes(end - start)
        path.write_bytes(content)
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


@contextmanager
def failing_append(table: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or just after the write to ``table``, and assert that the block raises it."""

    def patch_write(cls: type, method_name: str) -> object:
        original_write = getattr(cls, method_name)

        def failing_write(
            self: Table | PeriodTable, *args: object, **kwargs: object
        ) -> object:
            if not self.path.endswith(f"/{table}.parquet"):
                return original_write(self, *args, **kwargs)
            if after_writing:
                original_write(self, *args, **kwargs)
            raise OSError("stopped for the test")

        return mock.patch.object(cls, method_name, failing_write)

    with patch_write(Table, "append"), patch_write(
        PeriodTable, "upsert"
    ), pytest.raises(Exception, match="stopped for the"):
        yield


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=2e-8)
    return type(got) is type(wanted) and got == wanted


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]

"""Register the store in the Spark catalog and run SQL against it."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypulse.jobs.changes import ConstraintViolationError
from waypulse.jobs.statements import (
    STORE_PROPERTY,
    TABLE_PROPERTY,
    plan_dml,
    resolve_stored_table,
)
from waypulse.operators.quality import TABLE_RULES
from waypulse.sources import folders
from waypulse.sources.datasets import current_table_path, read_table, table_path
from waypulse.sources.exports import export_csv
from waypulse.sources.schemas import STORED_TABLES, TABLE_SCHEMAS
from waypulse.sources.store import Store
from waypulse.workspace import checkpoint, run_concurrently, short_lived_intermediates

STORE_SCHEMA = "roads_traffic"
SYSTEM_SCHEMAS = ["information_schema", "global_temp"]

# The current schema is shared by all threads in a session.
_CURRENT_SCHEMA_LOCK = threading.Lock()


class SqlError(Exception):
    """Raised when a statement submitted to the SQL console cannot be executed."""


def bootstrap_store(
    spark: SparkSession,
    location: str,
    data_dir: str | None = None,
    schema: str = STORE_SCHEMA,
) -> None:
    """Create the schema and its three tables at ``location`` if missing, seeding new tables from ``data_dir``.

    A table is registered only after its data is written, so an interrupted run never leaves a partially loaded
    table that the next run would treat as complete. The ingest jobs can use ``location`` as their store.
    """

    def create_table(name: str) -> None:
        if spark.catalog.tableExists(_quote_identifier(schema, name)):
            return
        table = Store(spark, folders.qualify_path(spark, location)).table(name)
        is_rewritten = table.path != table_path(
            folders.qualify_path(spark, location), name
        )
        is_new = not is_rewritten and all(
            child.startswith("_") for child in folders.children(spark, table.path)
        )
        if is_new and data_dir and folders.exists(spark, table_path(data_dir, name)):
            table.append(read_table(spark, data_dir, name), "bootstrap")
        folders.make(spark, table.path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote_identifier(schema, name)} ({_column_definitions(name)})"
            " USING parquet OPTIONS (recursiveFileLookup true) LOCATION :path"
            f" TBLPROPERTIES ('{STORE_PROPERTY}' = :store, '{TABLE_PROPERTY}' = '{name}')",
            {"path": table.path, "store": folders.qualify_path(spark, location)},
        )

    _create_schema(spark, schema, location)
    run_concurrently(spark, *(partial(create_table, name) for name in STORED_TABLES))


def attach_store(
    spark: SparkSession, location: str, data_dir: str, schema: str = STORE_SCHEMA
) -> None:
    """Register the stored tables in ``data_dir`` as read-only views in ``schema``. New tables go to ``location``."""
    _create_schema(spark, schema, location)
    for name in STORED_TABLES:
        path = folders.qualify_path(spark, current_table_path(spark, data_dir, name))
        if folders.exists(spark, path):
            columns = ", ".join(StructType.fromDDL(TABLE_SCHEMAS[name]).fieldNames())
            parquet_source = _quote_identifier("parquet", path)
            spark.sql(
                f"CREATE VIEW IF NOT EXISTS {_quote_identifier(schema, name)} AS SELECT {columns} FROM {parquet_source}"
            )


def list_tables(spark: SparkSession, pattern: str = "*") -> list[tuple[str, str]]:
    """Return ``(schema, table)`` for each table and view in the non-system schemas matching ``pattern``."""
    schemas = [
        row[0]
        for row in spark.sql(
            "SHOW SCHEMAS LIKE :pattern", {"pattern": pattern}
        ).collect()
    ]
    return [
        (schema, table.tableName)
        for schema in schemas
        if schema not in SYSTEM_SCHEMAS
        for table in spark.sql(f"SHOW TABLES IN {_quote_identifier(schema)}")
        .filter(~F.col("isTemporary"))
        .collect()
    ]


def run_sql(
    spark: SparkSession,
    statement: str,
    schema: str = STORE_SCHEMA,
    args: Mapping[str, object] | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Run a SQL statement in ``schema`` and return the result, also writing it to ``csv_path`` if given.

    Execution is eager, and changes are visible to later statements. An invalid statement raises :class:`SqlError`
    and leaves all tables unchanged. So does an ``INSERT``, ``UPDATE`` or ``DELETE`` that would violate a stored
    table's constraints; :mod:`waypulse.jobs.changes` executes this DML. ``INSERT OVERWRITE`` and scripts that could
    contain it are rejected, because Spark would truncate the target before knowing whether the new rows can be computed.
    """
    try:
        with _current_schema(spark, schema):
            _refresh_stored_tables(spark, schema)
            dml_plan = plan_dml(spark, statement, args or {})
            result_df = (
                spark.range(0).select()
                if dml_plan
                else spark.sql(statement, args and dict(args))
            )
        if dml_plan:
            with short_lived_intermediates(spark):
                dml_plan.make(dml_plan.store, dml_plan.table, dml_plan.rows)
            _refresh_stored_tables(spark, dml_plan.schema)
        if result_df.columns:
            result_df = checkpoint(result_df)
            if csv_path:
                export_csv(result_df, csv_path)
    except (PySparkException, Py4JJavaError, ConstraintViolationError) as error:
        raise SqlError(str(error).strip()) from error
    return result_df


def _refresh_stored_tables(spark: SparkSession, schema: str) -> None:
    """Refresh the catalog to pick up new loads and table versions, even from other or interrupted writers."""
    catalog = spark._jsparkSession.sharedState().externalCatalog()
    for name in STORED_TABLES:
        catalog_table = catalog.tableExists(schema.lower(), name) and catalog.getTable(
            schema.lower(), name
        )
        if catalog_table and (
            stored_table := resolve_stored_table(spark, catalog_table)
        ):
            path = stored_table.store.table(stored_table.table).path
            if (
                path
                != spark._jvm.org.apache.hadoop.fs.Path(
                    catalog_table.location()
                ).toString()
            ):
                spark.sql(
                    f"ALTER TABLE {_quote_identifier(schema, name)} SET LOCATION :path",
                    {"path": path},
                )
            spark.catalog.refreshTable(_quote_identifier(schema, name))


@contextmanager
def _current_schema(spark: SparkSession, schema: str) -> Iterator[None]:
    with _CURRENT_SCHEMA_LOCK:
        previous_schema = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(schema)
        try:
            yield
        finally:
            spark.catalog.setCurrentDatabase(previous_schema)


def _create_schema(spark: SparkSession, schema: str, location: str) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION :path",
        {"path": folders.qualify_path(spark, location)},
    )


def _column_definitions(table: str) -> str:
    def build_column_ddl(name: str, data_type: str) -> str:
        return (
            f"{name} {data_type} DEFAULT {default}"
            if (default := TABLE_RULES[table].default_sql(name))
            else f"{name} {data_type}"
        )

    return ", ".join(
        build_column_ddl(field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(TABLE_SCHEMAS[table])
    )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)

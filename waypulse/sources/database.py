"""JDBC access to the stored tables in a relational database.

Timestamp columns hold UTC without a time zone, so Spark's JVMs should run with ``user.timezone=UTC``.
"""

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from waypulse.operators.history import Span, filter_by_time_spans
from waypulse.operators.quality import FOREIGN_KEYS, TABLE_RULES
from waypulse.sources.schemas import TABLE_SCHEMAS

SETTINGS_PREFIX = "spark.waypulse.jdbc."

# The column used to range-partition each table for parallel JDBC reads.
_PARTITION_COLUMNS = {
    "roads": "road_id",
    "weather_data": "recorded_at",
    "traffic_data": "recorded_at",
}
_JDBC_BATCH_SIZE = 5000
_SQL_TYPES = {"double": "DOUBLE PRECISION", "string": "VARCHAR(1024)"}


@dataclass(frozen=True)
class Database:
    """A database accessed by at most ``connections`` tasks at once. ``options`` holds JDBC options such as credentials."""

    spark: SparkSession
    url: str
    schema: str = "roads_traffic"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def create(self, table: str) -> None:
        """Create a stored table with its key constraints if it does not exist."""
        with suppress(PySparkException, Py4JJavaError):
            self._reader(dbtable=f"{self.schema}.{table}").load()
            return
        # Spark's JDBC writer cannot declare keys, so run the DDL as a reader's session init statement.
        self._reader(
            dbtable="(VALUES (1)) AS one(x)",
            sessionInitStatement=self._definition(table),
        ).load().collect()

    def read(self, table: str, *spans: Span) -> DataFrame:
        """Read a stored table in parallel ranges with its declared schema, filtered to the time ``spans`` if given."""
        partition_column = _PARTITION_COLUMNS[table]
        lower_bound, upper_bound = (
            (f"{ts:%F %T}" for ts in (spans[0][0], spans[-1][1]))
            if spans
            else self._bounds(table, partition_column)
        )
        reader = self._reader(
            dbtable=f"{self.schema}.{table}", fetchsize=_JDBC_BATCH_SIZE
        )
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        return filter_by_time_spans(reader.load(), partition_column, *spans).to(
            StructType.fromDDL(TABLE_SCHEMAS[table])
        )

    def highest_id(self, table: str) -> int | None:
        """Return the maximum id of a table with a numeric primary key, or None if it is empty."""
        max_id = self._bounds(table, StructType.fromDDL(TABLE_SCHEMAS[table]).names[0])[
            1
        ]
        return max_id and int(max_id)

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows in batches, one transaction per connection."""
        writer = df.write.format("jdbc").mode("append").options(**self.options)
        writer.save(
            url=self.url,
            dbtable=f"{self.schema}.{table}",
            batchsize=_JDBC_BATCH_SIZE,
            numPartitions=self.connections,
        )

    def _bounds(self, table: str, column: str) -> tuple[str | None, str | None]:
        query = f'SELECT min("{column}") AS low, max("{column}") AS high FROM {self.schema}.{table}'
        return (
            self._reader(query=query)
            .load()
            .selectExpr("string(low)", "string(high)")
            .first()
        )

    def _definition(self, table: str) -> str:
        table_schema = StructType.fromDDL(TABLE_SCHEMAS[table])
        rules = TABLE_RULES[table]
        required_columns = [table_schema.names[0], *rules.required]
        # Spark can write a null string to Derby only as a CLOB, which cannot be part of a key.
        is_derby = self.url.startswith("jdbc:derby:")
        nullable_types = {**_SQL_TYPES, "string": "CLOB" if is_derby else "TEXT"}
        column_types = {
            name: table_schema[name].dataType.simpleString()
            for name in table_schema.names
        }
        clauses = [
            f'"{name}" '
            + (
                f"{_SQL_TYPES.get(dtype, dtype)} NOT NULL"
                if name in required_columns
                else nullable_types.get(dtype, dtype)
            )
            for name, dtype in column_types.items()
        ]
        unique_columns = list(rules.unique)
        if is_derby and table == "roads":
            # Derby ignores trailing spaces when comparing strings, so add the length to the unique key.
            clauses.append(
                '"name_length" INT GENERATED ALWAYS AS (length("road_name"))'
            )
            unique_columns.append("name_length")
        clauses += [
            f'PRIMARY KEY ("{table_schema.names[0]}")',
            'UNIQUE ("' + '", "'.join(unique_columns) + '")',
        ]
        for foreign_key, parent_table in FOREIGN_KEYS.get(table, {}).items():
            if not (is_derby and column_types[foreign_key] == "string"):
                on_delete = "CASCADE" if parent_table == "roads" else "NO ACTION"
                clauses.append(
                    f'FOREIGN KEY ("{foreign_key}") REFERENCES {self.schema}.{parent_table} ON DELETE {on_delete}'
                )
        return f"CREATE TABLE {self.schema}.{table} ({', '.join(clauses)})"

    def _reader(self, **options: str | int) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, **self.options, **options
        )


def is_configured(spark: SparkSession) -> bool:
    """Return whether a JDBC URL is set in the session config."""
    return spark.conf.get(f"{SETTINGS_PREFIX}url", None) is not None


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.waypulse.jdbc.<option>``: ``url``, ``schema``, ``user``, etc."""
    if not is_configured(spark):
        raise ValueError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    options = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    return Database(
        spark, options.pop("url"), options.pop("schema", Database.schema), options
    )

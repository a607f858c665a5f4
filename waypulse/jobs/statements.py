"""Plan SQL DML statements on store tables with Spark's parser and analyzer, without executing them."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypulse.jobs.changes import (
    BEFORE_IMAGE_COLUMN,
    ConstraintViolationError,
    delete_rows,
    insert_rows,
    update_rows,
)
from waypulse.operators.quality import TABLE_RULES
from waypulse.sources.schemas import TABLE_SCHEMAS
from waypulse.sources.store import Store

# Table properties that map a catalog table to its store and its table name within that store.
STORE_PROPERTY = "waypulse.store"
TABLE_PROPERTY = "waypulse.table"

_UNSUPPORTED_STATEMENTS = (
    "CompoundBody",
    "UnresolvedExecuteImmediate",
    "OverwriteByExpression",
)


class StoredTable(NamedTuple):
    """A ``table`` in a ``store``, registered in the catalog under ``schema``."""

    store: Store
    table: str
    schema: str


class DmlOperation(NamedTuple):
    """A planned DML statement, executed by calling ``make(store, table, rows)``."""

    make: Callable[[Store, str, DataFrame], None]
    store: Store
    table: str
    schema: str
    rows: DataFrame


def plan_dml(
    spark: SparkSession, sql: str, args: Mapping[str, object]
) -> DmlOperation | None:
    """Plan ``sql`` as an insert, update or delete on a store table; return None for any other statement."""
    literals = {
        name: spark._jsparkSession.expression(F.lit(value)._jc)
        for name, value in args.items()
    }
    context = _catalyst(spark).parser.NamedParameterContext(
        spark._jvm.PythonUtils.toScalaMap(literals)
    )
    parsed = (
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parsePlanWithParameters(sql, context)
    )
    for node in _iter_plan_nodes(parsed):
        if (
            node.nodeName() in _UNSUPPORTED_STATEMENTS
            or node.nodeName().startswith("InsertInto")
            and node.overwrite()
        ):
            raise ConstraintViolationError(
                "the console runs no overwrite or script, since one that fails could not be undone"
            )
    statement = parsed.child() if parsed.nodeName() == "UnresolvedWith" else parsed
    if statement.nodeName() in ("UpdateTable", "DeleteFromTable"):
        return _plan_update_or_delete(spark, parsed, statement)
    return _plan_insert(spark, parsed)


def resolve_stored_table(
    spark: SparkSession, catalog_table: JavaObject
) -> StoredTable | None:
    """Resolve ``catalog_table`` to a store table; return None if it does not belong to a store."""
    properties = catalog_table.properties()
    if not properties.contains(STORE_PROPERTY):
        return None
    store = Store(spark, properties.apply(STORE_PROPERTY))
    return StoredTable(
        store, properties.apply(TABLE_PROPERTY), catalog_table.database()
    )


def _plan_insert(spark: SparkSession, parsed: JavaObject) -> DmlOperation | None:
    analyzed = spark._jsparkSession.sessionState().analyzer().execute(parsed)
    inserts = [
        node
        for node in _iter_plan_nodes(analyzed)
        if node.nodeName() == "InsertIntoHadoopFsRelationCommand"
    ]
    if not any(targets := [_resolve_target_table(spark, insert) for insert in inserts]):
        return None
    if len(inserts) > 1:
        raise ConstraintViolationError(
            "an insert into a stored table must be the only one of its statement"
        )
    return DmlOperation(
        insert_rows, *targets[0], _plan_to_df(spark, inserts[0].query())
    )


def _plan_update_or_delete(
    spark: SparkSession, parsed: JavaObject, statement: JavaObject
) -> DmlOperation | None:
    """Build a query for the matched rows and their new values, since Spark cannot UPDATE or DELETE on Parquet."""
    *_, relation = _iter_plan_nodes(
        _plan_to_df(spark, statement.table())._jdf.queryExecution().analyzed()
    )
    if relation.nodeName() != "LogicalRelation" or not (
        target := _resolve_target_table(spark, relation)
    ):
        return None
    catalyst = _catalyst(spark)
    scala_none = spark._jvm.scala.Option.empty()
    to_seq = spark._jvm.PythonUtils.toSeq
    is_update = statement.nodeName() == "UpdateTable"
    condition = statement.condition()
    assignments = _get_assignments(spark, statement, target.table) if is_update else {}
    matched = statement.table()
    if not is_update or condition.isDefined():
        matched = catalyst.plans.logical.Filter(
            condition.get() if is_update else condition, matched
        )
    aliases = (
        catalyst.analysis.UnresolvedAlias(value, scala_none)
        for value in assignments.values()
    )
    query = catalyst.plans.logical.Project(
        to_seq([catalyst.analysis.UnresolvedStar(scala_none), *aliases]), matched
    )
    schema = StructType.fromDDL(TABLE_SCHEMAS[target.table])
    rows = _plan_to_df(
        spark, query if statement is parsed else parsed.withNewChildren(to_seq([query]))
    )
    rows = rows.toDF(*schema.names, *(f"new_{name}" for name in assignments))
    if not is_update:
        return DmlOperation(delete_rows, *target, rows)
    after_image = (
        (
            F.col(f"new_{name}").cast(schema[name].dataType)
            if name in assignments
            else name
        )
        for name in schema.names
    )
    return DmlOperation(
        update_rows,
        *target,
        rows.select(*after_image, F.struct(*schema.names)).toDF(
            *schema.names, BEFORE_IMAGE_COLUMN
        ),
    )


def _get_assignments(
    spark: SparkSession, update: JavaObject, table: str
) -> dict[str, JavaObject]:
    """Return the expressions in an update's SET clause, keyed by column name."""
    assignments = {}
    parser = spark._jsparkSession.sessionState().sqlParser()
    for assignment in _iter_scala_seq(update.assignments()):
        name = assignment.key().nameParts().last().lower()
        value = assignment.value()
        if (
            name in assignments
            or name not in StructType.fromDDL(TABLE_SCHEMAS[table]).names
        ):
            raise ConstraintViolationError(
                f"{name} is no column of {table}, or is set twice"
            )
        is_default = (
            value.nodeName() == "UnresolvedAttribute"
            and value.name().upper() == "DEFAULT"
        )
        assignments[name] = (
            parser.parseExpression(TABLE_RULES[table].default_sql(name) or "NULL")
            if is_default
            else value
        )
    return assignments


def _resolve_target_table(spark: SparkSession, node: JavaObject) -> StoredTable | None:
    return (
        resolve_stored_table(spark, node.catalogTable().get())
        if node.catalogTable().isDefined()
        else None
    )


def _plan_to_df(spark: SparkSession, plan: JavaObject) -> DataFrame:
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, plan
        ),
        spark,
    )


def _catalyst(spark: SparkSession) -> JavaObject:
    return spark._jvm.org.apache.spark.sql.catalyst


def _iter_plan_nodes(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield the plan's nodes in pre-order, without descending into views."""
    yield plan
    for child in _iter_scala_seq(plan.children()) if plan.nodeName() != "View" else ():
        yield from _iter_plan_nodes(child)


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return map(sequence.apply, range(sequence.size()))

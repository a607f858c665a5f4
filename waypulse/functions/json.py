"""Strict parsing of untrusted JSON.

On its own, ``from_json`` accepts trailing content, coerces numbers to strings and nulls an entire
array if one element is invalid. These helpers use ``VARIANT``, which preserves each value's JSON type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_END_SENTINEL = "end_of_document_5f1c9e07"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"
# Variant type name prefixes accepted for each target type.
_ACCEPTED_TYPES = {
    "string": "'STR'",
    "boolean": "'BOO'",
    "int": "'BIG'",
    "bigint": "'BIG'",
    "double": "'BIG', 'DEC', 'DOU'",
}


def eval_once(expression: str) -> Column:
    """Wrap a SQL expression in a generator so that Catalyst does not inline it into every downstream filter."""
    return F.expr(f"explode(array({expression}))")


def with_json_variant(df: DataFrame, output_col: str, json_expr: str) -> DataFrame:
    """Parse the SQL expression ``json_expr`` into the variant column ``output_col``.

    The result is null unless the input is exactly one JSON value. Spark's parser stops after the first
    value, so the input is wrapped in an array whose second element must parse as the end sentinel.

    For duplicate keys, the last value is kept. Spark only exposes this as a session setting, so this
    function sets it on the session of ``df``, even if that session was created elsewhere.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    wrapped_variant = eval_once(
        f"""try_parse_json(concat('[', {json_expr}, ',"{_END_SENTINEL}"]'))"""
    )
    document_expr = f"if(try_variant_get({output_col}, '$[1]', 'string') = '{_END_SENTINEL}', variant_get({output_col}, '$[0]'), NULL)"
    return df.withColumn(output_col, wrapped_variant).withColumn(
        output_col, F.expr(document_expr)
    )


def with_json_struct(
    df: DataFrame, output_col: str, variant_expr: str, schema: str
) -> DataFrame:
    """Cast ``variant_expr`` to the struct column ``output_col``, which is null unless the input is a JSON object.

    A field is null unless its JSON type matches ``schema``: ``"7"`` and ``7.0`` are not valid ints.
    Only map values are coerced from any type.
    """
    struct_type = StructType.fromDDL(schema)
    variant_fields_df = df.withColumn(
        output_col,
        eval_once(f"try_cast({variant_expr} AS {_with_variant_leaves(struct_type)})"),
    )
    return variant_fields_df.withColumn(
        output_col, eval_once(_strict_cast_sql(output_col, struct_type))
    )


def with_numeric_json_struct(
    df: DataFrame, output_col: str, json_expr: str, schema: str
) -> DataFrame:
    """Parse ``json_expr`` into the struct column ``output_col`` when only numbers and booleans need strict typing.

    Twice as fast as :func:`with_json_variant` followed by :func:`with_json_struct`: ``from_json`` is
    already strict about these types, so only the records it rejects are parsed again.
    """
    wrapped_json = (
        f"""concat('{{"documents":[', {json_expr}, '],"{_END_SENTINEL}":true}}')"""
    )
    wrapper_schema = (
        f"documents array<struct<{schema}>>, {_END_SENTINEL} boolean, misfit string"
    )
    is_parsed = (
        f"_fast.misfit IS NULL AND _fast.{_END_SENTINEL} AND size(_fast.documents) = 1"
    )
    fast_path_df = df.withColumn(
        "_fast",
        eval_once(
            f"from_json({wrapped_json}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS})"
        ),
    )
    fallback_df = with_json_struct(
        with_json_variant(
            fast_path_df, output_col, f"if({is_parsed}, NULL, {json_expr})"
        ),
        output_col,
        output_col,
        schema,
    )
    return fallback_df.withColumn(
        output_col, F.expr(f"if({is_parsed}, _fast.documents[0], {output_col})")
    ).drop("_fast")


def json_field(document: Column | str, path: str, schema: str = "variant") -> Column:
    """Extract the value at ``path`` and cast it to ``schema``; any part that cannot be cast becomes null."""
    return F.try_variant_get(document, path, schema)


def is_json_object(document: Column | str) -> Column:
    """Check whether the value is a JSON object, returning false for null."""
    return json_field(document, "$", "struct<_: variant>").isNotNull()


def json_string(document: str, path: str) -> Column:
    """Return the JSON string at ``path``, or null for any other type."""
    return F.when(
        F.schema_of_variant(json_field(document, path)) == "STRING",
        json_field(document, path, "string"),
    )


def to_json_with_nulls(value: Column) -> Column:
    """Serialize ``value`` to compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def _with_variant_leaves(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{field.name}: {_with_variant_leaves(field.dataType)}"
            for field in data_type
        )
        return f"struct<{fields}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_with_variant_leaves(data_type.elementType)}>"
    return data_type.simpleString() if isinstance(data_type, MapType) else "variant"


def _strict_cast_sql(value: str, data_type: DataType) -> str:
    """Build SQL that casts each variant leaf of ``value`` to its declared type, or to null on a type mismatch."""
    if isinstance(data_type, StructType):
        field_casts = {
            field.name: _strict_cast_sql(f"{value}.{field.name}", field.dataType)
            for field in data_type
        }
        fields = ", ".join(f"{sql} AS {name}" for name, sql in field_casts.items())
        return f"if({value} IS NULL, NULL, struct({fields}))"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, element -> {_strict_cast_sql('element', data_type.elementType)})"
    if isinstance(data_type, MapType):
        return value
    target_type = data_type.simpleString()
    type_matches = (
        f"left(schema_of_variant({value}), 3) IN ({_ACCEPTED_TYPES[target_type]})"
    )
    return f"if({type_matches}, try_cast({value} AS {target_type}), NULL)"

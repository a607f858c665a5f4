"""Lossless CSV and JSON exports, and readers for them. An export never overwrites an existing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypulse.sources import folders

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Quotes are doubled as in RFC 4180, whitespace is preserved, and empty strings are written as empty fields.
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable across tasks, so keep them small.
_CSV_ROWS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header. Nulls and empty strings both become empty fields."""
    folders.publish(
        df.sparkSession,
        path,
        df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`export_csv`, failing on malformed rows."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def export_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, including null fields."""
    folders.publish(
        df.sparkSession,
        path,
        df.write.options(**_TIMESTAMP_OPTIONS, ignoreNullFields=False).json,
    )


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`export_json`, adding each record's ``field_count`` for completeness checks."""
    record = F.from_json("value", schema, {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"})
    field_count = F.size(F.json_object_keys("value")).alias("field_count")
    return spark.read.text(path).select(F.inline(F.array(record)), field_count)

"""Lossless reading and writing of CSV directories.

Quoting follows RFC 4180. Null is written as an empty field and the empty string as ``""``.
Whitespace and line breaks are preserved, and nested values are serialized as JSON.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from clickloom.functions.text import quoted
from clickloom.sources.storage import escape_glob, replacing, require_replaceable

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write one CSV file with a header per partition, replacing any previous output."""
    require_replaceable(rows.sparkSession, path, "csv")
    with replacing(rows.sparkSession, path) as write_path:
        nested_as_json(rows).write.options(**_CSV_OPTIONS).csv(write_path)


def nested_as_json(rows: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON strings."""
    return rows.withColumns(
        {f.name: to_json(quoted(f.name)) for f in rows.schema if _is_nested(f)}
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, given the original DataFrame's schema."""
    csv_schema = StructType(
        [StructField(f.name, StringType()) if _is_nested(f) else f for f in schema]
    )
    # Spark reads an empty field as nullValue, then converts nullValue to null. The default would
    # turn empty strings into nulls too, so use a sentinel that does not occur in the data.
    null_sentinel = uuid.uuid4().hex
    df = spark.read.options(**_CSV_OPTIONS).csv(
        escape_glob(path),
        schema=csv_schema,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return df.withColumns(
        {field.name: _from_json(field) for field in schema if _is_nested(field)}
    )


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | MapType | StructType)


def _from_json(field: StructField) -> Column:
    return from_json(quoted(field.name), field.dataType)

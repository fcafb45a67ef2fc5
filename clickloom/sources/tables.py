"""Parquet table I/O. Each table is a ``<name>.parquet`` file or directory in the data directory."""

import posixpath
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.sources.storage import (
    escape_glob,
    exists,
    is_file,
    replacing,
    require_replaceable,
)
from clickloom.vocabulary import TagVocabulary

# Input size limit per micro-batch when processing a backlog. It is independent of cluster size, so
# jobs that depend on batch boundaries produce the same result on every cluster.
BATCH_BYTES = 256 << 30


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_vocabulary(spark: SparkSession, data_dir: str) -> TagVocabulary:
    reader = spark.read.schema("tag string, slot bigint")
    return TagVocabulary.from_table(
        reader.parquet(table_path(data_dir, "tag_vocabulary"))
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it has not been written yet."""
    if not exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(escape_glob(path))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def stream_parquet(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, inferring the schema from its existing files."""
    pattern = escape_glob(path)
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    if is_file(spark, path):
        # The streaming file source accepts a single file only as a glob pattern.
        parent_dir, file_name = posixpath.split(pattern)
        pattern = posixpath.join(parent_dir, f"{{{file_name}}}")
    return reader.options(**batch_limit_options(files_per_batch)).parquet(pattern)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name))


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return file source options that limit micro-batches by file count or, by default, bytes."""
    if files_per_batch is not None:
        return {"maxFilesPerTrigger": files_per_batch}
    return {"maxBytesPerTrigger": BATCH_BYTES}


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, replacing any previous output, and return the written table."""
    spark = rows.sparkSession
    require_replaceable(spark, path, "parquet")
    with replacing(spark, path) as write_path:
        rows.write.parquet(write_path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))

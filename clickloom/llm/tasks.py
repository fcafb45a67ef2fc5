"""Helpers for running Arrow and NumPy code on size-bounded chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.documents import column
from clickloom.operators.shipping import ship_package

Columns = Mapping[str, pa.Array | np.ndarray | list]

CHUNK_BYTES = 2 << 20

# Spark's default Arrow batches of documents are far larger than a chunk, and the JVM and Python each
# hold several copies of a batch. This limit is set to CHUNK_BYTES unless the session already sets it.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_arrow_udf(
    spark: SparkSession,
    input_column: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
) -> Column:
    """Apply ``func`` to each chunk of ``input_column`` and return its output as a struct column."""
    _configure_arrow_batch_size(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch):
                yield _to_record_batch(
                    func(batch[chunk]), arrow_schema
                ).to_struct_array()

    return arrow_udf(process_chunks, spark_schema)(input_column)


def with_arrow_columns(
    df: DataFrame,
    input_column: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Add or replace columns using :func:`apply_arrow_udf`. Only ``input_column`` is sent to Python."""
    result = apply_arrow_udf(df.sparkSession, input_column, func, schema)
    return df.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to the record batches of each partition and cast its output to ``schema``."""
    _configure_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def valid_utf8_text(name: str) -> Column:
    """Cast a column to a string that Python can decode, replacing invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(column(name).cast("string"))


def chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Split an array of strings, bytes or id lists into slices of about :data:`CHUNK_BYTES`."""
    if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return bounded_slices(sizes, CHUNK_BYTES)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is below ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no group is split across batches.

    Groups are buffered in memory, so the caller must ensure that their size is bounded.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, field: pa.Field) -> pa.Array:
        is_arrow = isinstance(values, pa.Array)
        return values.cast(field.type) if is_arrow else pa.array(values, field.type)

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field) for field in schema], schema=schema
    )

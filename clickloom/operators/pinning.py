"""Persistence of intermediate results, so they are computed once and survive executor loss.

Aggregates are *checkpointed*. Row-level tables are *materialized* as Parquet, which takes a sixth
of the space, and their scratch folders are deleted when no longer needed.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from clickloom.functions.text import quoted
from clickloom.sources.storage import ScratchFolder, escape_glob, get_shared_folder

_FIELD_OVERHEAD_BYTES = 16

# Scans can only be split at row group boundaries, so keep row groups small even for large rows.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class SizedTable:
    """A checkpointed DataFrame with its measured size, used to choose an execution strategy."""

    frame: DataFrame
    n_rows: int
    n_bytes: int


def observe(rows: DataFrame, /, **aggregates: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the named SQL aggregates during the next action."""
    observation = Observation()
    columns = [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]
    return rows.observe(observation, *columns), observation


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_size(rows: DataFrame) -> SizedTable:
    """Checkpoint the DataFrame and measure its size in the same pass."""
    row_size_sql = " + ".join(_field_size_sql(field) for field in rows.schema)
    observed_df, observation = observe(
        rows, n_rows="count(*)", n_bytes=f"coalesce(sum({row_size_sql}), 0)"
    )
    return SizedTable(checkpoint(observed_df), **observation.get)


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), read_as: StructType | None = None
) -> DataFrame:
    """Materialize the DataFrame as Parquet files that are kept until the application ends."""
    return _write(
        rows, ScratchFolder(rows.sparkSession), read_as or rows.schema, partition_by
    )


def materialize_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result and then deleting the previous one."""
    previous_folder = None
    for step in steps:
        folder = ScratchFolder(rows.sparkSession)
        result_df = step(rows)
        rows = _write(result_df, folder, result_df.schema, ())
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
    return rows


@contextmanager
def temporarily_stored(
    rows: DataFrame, partition_by: Sequence[str] = (), read_as: StructType | None = None
) -> Iterator[DataFrame]:
    """Materialize the DataFrame as Parquet files that are deleted when the context exits."""
    with ScratchFolder(rows.sparkSession) as folder:
        yield _write(rows, folder, read_as or rows.schema, partition_by)


@contextmanager
def stored_in_parts(
    rows: DataFrame, n_parts: int, rows_per_file: int, read_as: StructType | None = None
) -> Iterator[DataFrame]:
    """Like :func:`temporarily_stored`, but read at least ``n_parts`` partitions without a shuffle.

    Spark sizes input splits by bytes, so a compact table would otherwise have many rows per task.
    """
    spark = rows.sparkSession
    schema = read_as or rows.schema
    options = _SMALL_ROW_GROUPS | {"maxRecordsPerFile": rows_per_file}
    with ScratchFolder(spark) as folder:
        stored_df = _write(rows, folder, schema, (), **options)
        if stored_df.rdd.getNumPartitions() < n_parts:
            reader = _clone_session_with_smaller_splits(spark, n_parts).read
            stored_df = reader.schema(schema).parquet(escape_glob(folder.path))
        yield stored_df


@contextmanager
def scratch_tables() -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows, **options: stack.enter_context(
            temporarily_stored(rows, **options)
        )


def _write(
    rows: DataFrame,
    folder: ScratchFolder,
    schema: StructType,
    partition_by: Sequence[str],
    **options: int,
) -> DataFrame:
    rows.write.options(**options).partitionBy(*partition_by).parquet(
        folder.path, mode="append"
    )
    stored_df = rows.sparkSession.read.schema(schema).parquet(escape_glob(folder.path))
    return stored_df.select(*map(quoted, schema.names)) if partition_by else stored_df


def _clone_session_with_smaller_splits(
    spark: SparkSession, n_parts: int
) -> SparkSession:
    """Clone the session with smaller input splits, leaving the caller's other scans unaffected."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    session.conf.set("spark.sql.files.minPartitionNum", n_parts)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def _field_size_sql(field: StructField) -> str:
    value_sql = quoted(field.name)
    if not isinstance(field.dataType, AtomicType):
        value_sql = f"to_json({value_sql})"
    elif not isinstance(field.dataType, StringType):
        return f"{_FIELD_OVERHEAD_BYTES}L"
    return f"{_FIELD_OVERHEAD_BYTES}L + coalesce(octet_length({value_sql}), 0)"

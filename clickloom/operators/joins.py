"""Skew-safe many-to-one joins against lookup tables of any size."""

from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from clickloom.errors import InputError
from clickloom.operators.parallelism import get_shuffle_parallelism
from clickloom.operators.pinning import SizedTable

JoinType = Literal["inner", "left"]

MAX_BROADCAST_BYTES = 128 << 20

# Keys with fewer rows than this are too small to cause straggler tasks.
HOT_KEY_ROWS = 20_000

_SAMPLED_ROWS_PER_HOT_KEY = 40


def join_by_size(
    df: DataFrame, table: SizedTable, key: str, how: JoinType
) -> DataFrame:
    """Use a broadcast join if the table's measured size allows, otherwise a salted shuffle join."""
    if table.n_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(table.frame), key, how)
    return join_salted(df, table.frame, key, how)


def join_salted(df: DataFrame, table: DataFrame, key: str, how: JoinType) -> DataFrame:
    """Run a shuffle join, salting hot and null keys to distribute their rows across all tasks.

    Only the hot keys' rows in ``table`` are replicated. The salt is based on the source partition
    ID, which is stable across task retries and can also separate identical rows.
    """
    if df.isStreaming:
        raise InputError(
            "hot keys can't be found in a stream; join each micro-batch instead"
        )
    n_salts = get_shuffle_parallelism(df.sparkSession)
    skewed_keys = hot_keys(df, key, n_salts)
    if not skewed_keys and how == "inner":
        return df.join(table, key, how)
    is_hot = col(key).isin(skewed_keys)
    salt = when(is_hot | col(key).isNull(), spark_partition_id() % n_salts).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    salted_df = df.withColumn("_salt", salt)
    return salted_df.join(
        table.withColumn("_salt", all_salts), [key, "_salt"], how
    ).drop("_salt")


def hot_keys(df: DataFrame, key: str, n_tasks: int) -> list[Any]:
    """Return the keys frequent enough to overload one of ``n_tasks`` tasks.

    At most ``n_tasks`` keys can each exceed one task's share of the rows. They are detected by
    sampling, which only affects load balancing and never the join result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    counts_df = df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    hot_df = counts_df.where(col("count") >= HOT_KEY_ROWS * fraction).orderBy(
        desc("count"), key
    )
    return [row[key] for row in hot_df.take(n_tasks)]

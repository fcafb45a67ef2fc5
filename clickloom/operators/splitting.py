"""Train/test splitting."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    count_if,
    expr,
    lit,
    md5,
    substring,
    when,
)

from clickloom.defaults import SPLIT_SEED, TRAIN_PERCENT
from clickloom.operators.frequencies import filter_not_null

TRAIN, TEST = "train", "test"


class Split(NamedTuple):
    """Train and test sets with all input columns. Every row belongs to exactly one set."""

    train: DataFrame
    test: DataFrame

    def labelled(self) -> DataFrame:
        """Union the train and test sets, identifying each in a ``split_part`` column."""
        train_df = self.train.withColumn("split_part", lit(TRAIN))
        return train_df.unionByName(self.test.withColumn("split_part", lit(TEST)))


def split_bucket(key: str, seed: int = SPLIT_SEED) -> Column:
    """Hash the key and seed to a bucket from 0 to 99 that is reproducible on any engine.

    A null key is treated as an empty string.
    """
    digest = md5(concat_ws("", lit(f"{seed}:"), col(key).cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_part(bucket: Column, train_percent: int = TRAIN_PERCENT) -> Column:
    """Assign a bucket to ``train`` or ``test``."""
    return when(bucket < train_percent, TRAIN).otherwise(TEST)


def with_split(
    df: DataFrame, key: str, train_percent: int = TRAIN_PERCENT, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``bucket`` and ``split_part`` columns. Rows with the same key go to the same set."""
    bucketed_df = df.withColumn("bucket", split_bucket(key, seed))
    return bucketed_df.withColumn(
        "split_part", split_part(col("bucket"), train_percent)
    )


def to_train_test(df: DataFrame) -> Split:
    """Split a DataFrame into train and test sets by its ``split_part`` column.

    Don't partition by that column when writing the table. Doing so makes each task sort all its
    rows, and a full-size task then spills several times as many bytes as it writes.
    """
    return Split(*(df.where(col("split_part") == part) for part in (TRAIN, TEST)))


def split_at_random(
    df: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SPLIT_SEED
) -> Split:
    """Randomly split a DataFrame with no key. Reproducible given the same files and settings."""
    return Split(*df.randomSplit([float(train_percent), 100.0 - train_percent], seed))


def compute_leakage(df: DataFrame, id_col: str) -> DataFrame:
    """Summarize train/test leakage of ``id_col`` values, grouped by rows per ID (``n_rows_each``).

    IDs that appear in both sets inflate the test metrics. Requires a 0/1 ``label`` column.
    """
    id_counts_df = (
        filter_not_null(df, id_col)
        .groupBy(id_col)
        .agg(
            count("*").alias("n_rows_each"),
            count_if(col("split_part") == TRAIN).alias("n_train"),
            F.sum("label").alias("n_clicks"),
        )
    )
    return id_counts_df.groupBy("n_rows_each").agg(
        count("*").alias("n_ids"),
        expr("count_if(n_train NOT IN (0, n_rows_each)) AS in_both_parts"),
        expr("count_if(n_clicks NOT IN (0, n_rows_each)) AS with_both_labels"),
    )

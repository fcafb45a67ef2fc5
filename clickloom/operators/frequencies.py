"""Value counts and frequency-based transformations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, desc, isnotnull, lit, when

from clickloom.functions.fields import OTHER
from clickloom.operators.joins import join_by_size
from clickloom.operators.pinning import checkpoint_with_size


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where the column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return df.where(isnotnull(column))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return ``n_rows`` for each distinct value, including null."""
    return df.groupBy(column).agg(count("*").alias("n_rows"))


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the top ``k`` non-null values by ``n_rows``, breaking ties lexicographically."""
    counts = value_counts(filter_not_null(df, column), column)
    return counts.orderBy(desc("n_rows"), col(column).cast("string")).limit(k)


def column_mode(df: DataFrame, column: str) -> Column:
    """Return the most frequent non-null value as a scalar subquery, or null if there is none."""
    return top_values(df, column, 1).select(column).scalar()


def column_mean(df: DataFrame, column: str) -> Column:
    """Return the mean of the non-null values as a scalar subquery, or 0 if there are none."""
    return df.agg(coalesce(avg(column), lit(0.0))).scalar()


def with_frequency(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add the frequency of each row's value as ``output_col``, dropping rows with a null value."""
    df = filter_not_null(df, column)
    counts = value_counts(df, column).withColumnRenamed("n_rows", output_col)
    return join_by_size(df, checkpoint_with_size(counts), column, "inner")


def collapse_rare(value: Column, frequency: Column, min_count: int) -> Column:
    """Return the value as a string if it occurs at least ``min_count`` times, else ``other``."""
    return when(frequency >= min_count, value.cast("string")).otherwise(OTHER)

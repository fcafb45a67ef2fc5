"""Exact data profiling reports for raw impressions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, desc, lit, row_number

from clickloom.functions.fields import TAG_PREFIX, size_label
from clickloom.functions.text import list_text
from clickloom.functions.times import utc_date
from clickloom.operators.cleaning import invalid_value_conditions
from clickloom.operators.frequencies import top_values, value_counts


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``row_share`` per string column and ``category``, including null."""
    total_rows = df.agg(count("*")).scalar()
    unpivoted_df = df.unpivot([], list(columns), "column_name", "category")
    counts_df = unpivoted_df.groupBy("column_name", "category").agg(
        count("*").alias("n_rows")
    )
    return counts_df.withColumn("row_share", col("n_rows") / total_rows)


def top_categories(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return each column's ``k`` most frequent values as strings, with a one-based ``top_rank``."""
    top_k_dfs = [
        top_values(df, column, k).select(
            lit(column).alias("column_name"),
            col(column).cast("string").alias("category"),
            "n_rows",
        )
        for column in columns
    ]
    rank_window = Window.partitionBy("column_name").orderBy(desc("n_rows"), "category")
    rank = row_number().over(rank_window).alias("top_rank")
    return reduce(DataFrame.union, top_k_dfs).select(
        "column_name", rank, "category", "n_rows"
    )


def count_ad_sizes(df: DataFrame) -> DataFrame:
    """Return each distinct raw ad size with its cleaned label and row count."""
    return value_counts(df, "ad_size").select(
        list_text("ad_size").alias("raw_size"),
        size_label("ad_size").alias("size_label"),
        "n_rows",
    )


def count_missing_values(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each field's missing or invalid values per group and UTC date received."""
    is_invalid = invalid_value_conditions()
    has_tag = concat_ws("", lit(","), "interests").contains(f",{TAG_PREFIX}")
    missing_checks = {
        "no_os": is_invalid["os"],
        "no_network": is_invalid["network"],
        "no_time": is_invalid["hour"],
        "no_bidfloor": is_invalid["bidfloor"],
        "no_size": is_invalid["size"],
        "no_tags": ~has_tag,
        "no_type": is_invalid["type"],
        "no_label": is_invalid["label"],
    }
    profile_df = df.groupBy(*by, utc_date("received_at").alias("received_day")).agg(
        count("*").alias("n_rows"),
        *(count_if(check).alias(name) for name, check in missing_checks.items()),
    )
    return profile_df.withColumn("received_day", col("received_day").cast("string"))


def click_rates(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_clicks`` and ``click_rate`` per group from a 0/1 ``label``."""
    counts_df = df.groupBy(*by).agg(
        count("*").alias("n_rows"), F.sum("label").alias("n_clicks")
    )
    return counts_df.withColumn("click_rate", col("n_clicks") / col("n_rows"))

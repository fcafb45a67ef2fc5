"""Approximate aggregations that scan every row but shuffle only fixed-size sketches.

Sketches are merged in two stages. With only one stage, a single task would have to merge a sketch
from every partition, and a large table can have a million partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clickloom.functions.literals import constant
from clickloom.operators.pinning import checkpoint

ALL_PERIODS = "all"

_MERGE_BUCKETS = 256

# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

# A frequent-items sketch that tracks m values has a count error below 3.5/m of the total rows.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str], period_col: str
) -> DataFrame:
    """Compute each column's ``n_values`` and ``approx_distinct``, per period and for ``all``."""

    def build_sketch(column: str) -> Column:
        # Hash first to support doubles, as well as empty strings, which the sketch would skip.
        hashed = when(isnotnull(column), xxhash64(column))
        return _sketch_struct(
            column, count(column), hll_sketch_agg(hashed, _HLL_REGISTER_BITS)
        )

    def merge_sketches(column: str) -> Column:
        return _sketch_struct(
            column, F.sum(f"{column}.n_values"), hll_union_agg(f"{column}.sketch")
        )

    merge_exprs = [merge_sketches(column) for column in columns]
    partials_df = df.groupBy(period_col, _merge_bucket()).agg(
        *map(build_sketch, columns)
    )
    periods_df = checkpoint(
        partials_df.groupBy(col(period_col).cast("string")).agg(*merge_exprs)
    )
    overall_df = periods_df.agg(lit(ALL_PERIODS), *merge_exprs)
    summaries_df = periods_df.union(overall_df).unpivot(
        period_col, list(columns), "column_name", "summary"
    )
    return summaries_df.select(
        "column_name",
        period_col,
        zeroifnull("summary.n_values").alias("n_values"),
        zeroifnull(hll_sketch_estimate("summary.sketch")).alias("approx_distinct"),
    )


def frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.002,
    error: float = 0.001,
) -> DataFrame:
    """Return the ``category`` and ``approx_rows`` of each column's frequent non-null values.

    Includes every value with at least ``min_share`` of the column's rows, and none with less than
    ``min_share - error``. Counts are accurate to within ``error`` times the row count.
    """
    n_tracked = int(2 * _FREQUENT_ITEMS_ERROR_FACTOR / error)
    threshold = min_share - error / 2
    max_candidates = min(n_tracked, int(1 / (min_share - error)) + 1)

    string_cols = [col(column).cast("string").alias(column) for column in columns]
    unpivoted_df = df.unpivot([], string_cols, "column_name", "category").where(
        isnotnull("category")
    )
    partials_df = unpivoted_df.groupBy("column_name", _merge_bucket()).agg(
        count("*").alias("n_values"),
        expr(f"approx_top_k_accumulate(category, {n_tracked}) AS sketch"),
    )
    sketches_df = partials_df.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"),
        expr(f"approx_top_k_combine(sketch, {n_tracked}) AS sketch"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
    candidates_df = sketches_df.select(
        "column_name", "n_values", top_k.alias("category", "approx_rows")
    )
    return candidates_df.where(col("approx_rows") >= col("n_values") * threshold).drop(
        "n_values"
    )


def quantile_splits(
    df: DataFrame, column: str, n_bins: int, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate split points that divide a numeric column into ``n_bins`` equal-frequency bins."""
    probabilities = [split / n_bins for split in range(1, n_bins)]
    splits = constant(
        df.approxQuantile(column, probabilities, rank_error), "array<double>"
    )
    splits_df = df.agg(count(column).alias("n_values")).select("*", posexplode(splits))
    return splits_df.selectExpr("pos + 1 AS split_no", "col AS split_value", "n_values")


def group_quantiles(
    df: DataFrame, group_col: str, column: str, n_quantiles: int
) -> DataFrame:
    """Estimate the medians of ``n_quantiles`` equal-frequency bins per group, as ``quantiles``.

    The rank error is below a quarter of a bin. A value that fills two bins is always included.
    """
    n_fine_bins = 4 * n_quantiles
    fine_quantiles = percentile_approx(
        column, _midpoint_probabilities(n_fine_bins), accuracy=2 * n_fine_bins
    ).alias("fine")
    partials_df = df.groupBy(group_col, _merge_bucket()).agg(
        count(column).alias("n_values"), fine_quantiles
    )
    weighted_df = partials_df.select(
        group_col, "n_values", explode("fine").alias("value")
    )
    quantiles = percentile(
        "value", _midpoint_probabilities(n_quantiles), col("n_values")
    )
    return weighted_df.groupBy(group_col).agg(quantiles.alias("quantiles"))


def _midpoint_probabilities(n_bins: int) -> Column:
    return constant([(i + 0.5) / n_bins for i in range(n_bins)], "array<double>")


def _merge_bucket() -> Column:
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def _sketch_struct(name: str, n_values: Column, sketch: Column) -> Column:
    return struct(n_values.alias("n_values"), sketch.alias("sketch")).alias(name)

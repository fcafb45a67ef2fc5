"""Ranks and running totals within groups of any size.

A standard window function sorts each group in a single task. These operators range-partition each
group, process the ranges in parallel, and exchange only one summary row per range.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_first,
    first,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from clickloom.functions.literals import constant
from clickloom.operators.parallelism import get_shuffle_parallelism
from clickloom.operators.pinning import SizedTable, checkpoint

MAX_ROWS_IN_ONE_TASK = 100_000
MIN_ROWS_PER_RANGE = 50_000

# Use more ranges than tasks so that hash partitioning distributes them evenly.
_RANGES_PER_TASK = 8
_MAX_RANGES = 20_000
_SAMPLED_ROWS_PER_RANGE = 50


def rank_within(
    table: SizedTable, group_col: str, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a zero-based rank within each non-null group. The ordering must have no ties."""
    df = table.frame
    if table.n_rows <= MAX_ROWS_IN_ONE_TASK:
        window = Window.partitionBy(group_col).orderBy(*order_by)
        return df.coalesce(1).withColumn(name, row_number().over(window) - 1)

    # After a global sort, the generated row IDs are consecutive within each partition.
    position_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(group_col, *order_by).withColumns(position_cols))
    ranges_df = sorted_df.groupBy(group_col, "_range").agg(
        count("*").alias("n_rows"), F.max("_serial").alias("last_serial")
    )
    last_rank = (
        F.sum("n_rows").over(Window.partitionBy(group_col).orderBy("_range")) - 1
    )
    offsets_df = ranges_df.select(
        group_col, "_range", (last_rank - col("last_serial")).alias("_shift")
    )
    rank = (col("_serial") + col("_shift")).cast("int")
    return checkpoint(
        sorted_df.join(offsets_df, [group_col, "_range"]).select(
            *df.columns, rank.alias(name)
        )
    )


def sample_range_bounds(df: DataFrame, column: str) -> list[float]:
    """Return ascending bounds that split a numeric column into ranges with similar row counts.

    As in Spark's own sort, the bounds come from a size-limited sample and never affect results.
    """
    values_df = df.select(column).dropna()
    n_rows = values_df.count()
    max_ranges = min(
        _RANGES_PER_TASK * get_shuffle_parallelism(df.sparkSession), _MAX_RANGES
    )
    n_ranges = min(n_rows // MIN_ROWS_PER_RANGE, max_ranges)
    if n_ranges < 2:
        return []
    fraction = min(1.0, _SAMPLED_ROWS_PER_RANGE * n_ranges / n_rows)
    sample = values_df.sample(fraction, seed=0).toArrow()[column].to_numpy()
    probabilities = np.arange(1, n_ranges) / n_ranges
    return np.unique(np.quantile(sample, probabilities, method="lower")).tolist()


def search_sorted(
    df: DataFrame, bounds_col: str, value: str, max_bounds: int, name: str
) -> DataFrame:
    """Add a column counting the elements <= ``value`` in the ascending array ``bounds_col``.

    The binary search is unrolled into one projection per step, so it stays eligible for codegen.
    """
    steps = ["0 AS _found_0"]
    for step, bit in enumerate(reversed(range(max_bounds.bit_length()))):
        position, stride = f"_found_{step}", 1 << bit
        can_advance = f"get({bounds_col}, {position} + {stride - 1}) <= {value}"
        steps.append(
            f"IF({can_advance}, {position} + {stride}, {position}) AS _found_{step + 1}"
        )
    result = col(f"_found_{len(steps) - 1}").alias(name)
    return df.selectExpr("*", *steps).select(*df.columns, result)


def running_totals_descending(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    count_cols: Sequence[str],
    bounds: Sequence[float],
) -> DataFrame:
    """Add a descending cumulative sum ``running_<count>`` and a group total ``total_<count>``.

    ``df`` must have one row per group and non-null ``order_col`` value. Any ascending ``bounds``
    give the same result; those from :func:`sample_range_bounds` balance the load. That function
    returns no bounds for a table that fits in a single task, in which case a plain window is used.
    """
    if not bounds:
        group_window = Window.partitionBy(*by)
        desc_window = group_window.orderBy(desc(order_col))
        return df.select(
            "*",
            *(F.sum(c).over(desc_window).alias(f"running_{c}") for c in count_cols),
            *(F.sum(c).over(group_window).alias(f"total_{c}") for c in count_cols),
        )

    bucketed_df = df.withColumn("_bounds", constant(list(bounds), "array<double>"))
    bucketed_df = search_sorted(
        bucketed_df, "_bounds", order_col, len(bounds), "_range"
    ).drop("_bounds")

    # Prepend an offset row to each range, with the sums of all higher ranges and the group totals.
    ranges_df = bucketed_df.groupBy(*by, "_range").agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )
    range_window = Window.partitionBy(*by).orderBy(desc("_range"))
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = ranges_df.select(
        *by,
        "_range",
        *(F.sum(c).over(full_window).alias(f"total_{c}") for c in count_cols),
        *(F.sum(c).over(preceding_window).alias(c) for c in count_cols),
    )

    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(desc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals_df = bucketed_df.unionByName(offsets_df, allowMissingColumns=True).select(
        *df.columns,
        *(F.sum(c).over(running_window).alias(f"running_{c}") for c in count_cols),
        *(
            first(f"total_{c}").over(running_window).alias(f"total_{c}")
            for c in count_cols
        ),
    )
    return totals_df.where(col(order_col).isNotNull())

"""Statistics fitted for cleaning: frequent OS names, network and ad type modes, and mean bid floor.

Cleaning drops rows with a null ``os``, so they are excluded from these statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from clickloom.defaults import MIN_CATEGORY_ROWS
from clickloom.functions.fields import OTHER, os_name
from clickloom.functions.numbers import safe_divide
from clickloom.operators.columns import require_columns
from clickloom.operators.lookups import (
    InlineLookup,
    Lookup,
    collect_if_small,
    build_joined_lookup,
)
from clickloom.operators.pinning import checkpoint
from clickloom.sources.storage import escape_glob
from clickloom.sources.tables import replace_table

PARTIAL_AGGREGATE_KEYS = ("has_os", "field", "value")
PARTIAL_AGGREGATE_SCHEMA = "has_os boolean, field string, value string, n_rows bigint, floor_sum double, floor_rows bigint"
_TABLE_SCHEMA = (
    "frequent_os string, n_rows bigint, n_dropped bigint,"
    " network_mode string, type_mode string, bidfloor_mean double"
)


@dataclass(frozen=True)
class CleaningStatistics:
    """Statistics that can be fitted once, saved, and applied to any later batch or stream.

    ``table`` has one row per frequent OS, plus a row with a null ``frequent_os`` that holds the
    remaining statistics.
    """

    table: DataFrame = field(repr=False)
    frequent_os: Lookup = field(repr=False)
    n_rows: int = 0
    n_dropped: int = 0
    network_mode: str | None = None
    type_mode: str | None = None
    bidfloor_mean: float = 0.0

    @classmethod
    def fit(cls, df: DataFrame, min_os_rows: int = MIN_CATEGORY_ROWS) -> Self:
        """Fit all statistics in a single pass over four columns."""
        return cls.from_tallies(compute_partial_aggregates(df), min_os_rows)

    @classmethod
    def from_tallies(
        cls, tallies: DataFrame, min_os_rows: int = MIN_CATEGORY_ROWS
    ) -> Self:
        """Build the statistics from the output of :func:`compute_partial_aggregates`."""
        frequent_os = _frequent_os(col("n_rows"), min_os_rows).alias("frequent_os")
        table = tallies.groupBy(frequent_os).agg(
            _sum_over_single_field("n_rows").alias("n_rows"),
            _sum_over_single_field("n_rows", has_os=False).alias("n_dropped"),
            _mode_struct("network", "n_rows")["value"].alias("network_mode"),
            _mode_struct("ad_type", "n_rows")["value"].alias("type_mode"),
            safe_divide(
                _sum_over_single_field("floor_sum"),
                _sum_over_single_field("floor_rows"),
            ).alias("bidfloor_mean"),
        )
        return cls._from_table(checkpoint(table))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls._from_table(
            spark.read.schema(_TABLE_SCHEMA).parquet(escape_glob(path))
        )

    def save(self, path: str) -> None:
        replace_table(self.table, path)

    def rounded(self, decimals: int) -> Self:
        """Return a copy with the mean bid floor rounded."""
        mean = round(self.bidfloor_mean, decimals)
        table = self.table.withColumn("bidfloor_mean", lit(mean))
        return replace(self, table=table, bidfloor_mean=mean)

    def summary(self) -> DataFrame:
        """Return the statistics as a single row, with the frequent OS names comma-separated."""
        return self.table.agg(
            lit(self.n_rows).cast("bigint").alias("n_rows"),
            array_join(sort_array(collect_list("frequent_os")), ",").alias(
                "frequent_os"
            ),
            lit(self.network_mode).cast("string").alias("network_mode"),
            lit(self.type_mode).cast("string").alias("type_mode"),
            lit(self.bidfloor_mean).alias("bidfloor_mean"),
        )

    @classmethod
    def _from_table(cls, table: DataFrame) -> Self:
        rows = collect_if_small(table, "frequent_os")
        if rows is None:
            rows = table.where(isnull("frequent_os")).take(1)
            frequent_os = build_joined_lookup(
                table, "frequent_os", "frequent_os", OTHER
            )
        else:
            os_names = [row.frequent_os for row in rows if row.frequent_os is not None]
            frequent_os = InlineLookup(dict(zip(os_names, os_names)), "string", OTHER)
        scalar_stats = next(
            (row.asDict() for row in rows if row.frequent_os is None), {}
        )
        return cls(table, **(scalar_stats | {"frequent_os": frequent_os}))


def compute_partial_aggregates(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the counts and sums the statistics derive from, which are additive across batches."""
    require_columns(df, ["os", "network", "ad_type", "bidfloor"])
    unpivoted_df = df.withColumns(
        {"has_os": isnotnull("os"), "os": os_name("os")}
    ).unpivot(
        [*by, "has_os", "bidfloor"], ["os", "network", "ad_type"], "field", "value"
    )
    return unpivoted_df.groupBy(*by, *PARTIAL_AGGREGATE_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.sum("bidfloor").alias("floor_sum"),
        F.count("bidfloor").alias("floor_rows"),
    )


def add_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates by summing their measures per key."""
    measure_cols = [
        name for name in tallies.columns if name not in PARTIAL_AGGREGATE_KEYS
    ]
    return tallies.groupBy(*PARTIAL_AGGREGATE_KEYS).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )


def cumulative_statistics_by_day(
    tallies: DataFrame, day_col: str, min_os_rows: int = MIN_CATEGORY_ROWS
) -> DataFrame:
    """Compute cumulative statistics as of the end of each day from daily partial aggregates.

    Running counts never decrease, so the mode to date is the daily top value with the highest
    running count so far, and an OS stays frequent once it reaches the threshold. Each partition of
    either window holds at most one row per day.
    """
    value_window = Window.partitionBy("field", "value").orderBy(day_col)
    running_df = tallies.where("has_os").withColumn(
        "so_far", F.sum("n_rows").over(value_window)
    )
    was_rare = col("so_far") - col("n_rows") < max(min_os_rows, 1)
    newly_frequent = when(was_rare, _frequent_os(col("so_far"), min_os_rows))
    daily_df = running_df.groupBy(day_col).agg(
        collect_list(newly_frequent).alias("newly_frequent"),
        _mode_struct("network", "so_far").alias("network"),
        _mode_struct("ad_type", "so_far").alias("ad_type"),
        *(
            _sum_over_single_field(name).alias(name)
            for name in ("n_rows", "floor_sum", "floor_rows")
        ),
    )
    running_window = Window.orderBy(day_col)
    frequent_os = sort_array(
        flatten(collect_list("newly_frequent").over(running_window))
    )
    mean = safe_divide(
        F.sum("floor_sum").over(running_window),
        F.sum("floor_rows").over(running_window),
    )
    return daily_df.select(
        day_col,
        F.sum("n_rows").over(running_window).alias("n_rows"),
        array_join(frequent_os, ",").alias("frequent_os"),
        F.min("network").over(running_window)["value"].alias("network_mode"),
        F.min("ad_type").over(running_window)["value"].alias("type_mode"),
        mean.alias("bidfloor_mean"),
    )


def _frequent_os(count: Column, min_rows: int) -> Column:
    return when((col("field") == "os") & (count >= min_rows), col("value"))


def _sum_over_single_field(measure_col: str, has_os: bool = True) -> Column:
    """Sum a measure over one field's partial aggregates, so each input row is counted once."""
    return expr(f"sum(IF(field = 'network' AND has_os = {has_os}, {measure_col}, 0))")


def _mode_struct(field_name: str, count_col: str) -> Column:
    """Return a field's mode in a struct that sorts by descending count, then ascending value."""
    predicate = f"has_os AND field = '{field_name}' AND value IS NOT NULL"
    return expr(f"min(IF({predicate}, struct(-{count_col} AS rarity, value), NULL))")

"""Tests for the operators that distribute large tables and skewed keys across tasks."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id

from clickloom.operators import joins, lookups, ordering
from clickloom.operators.parallelism import run_concurrently, ensure_min_partitions
from clickloom.operators.pinning import checkpoint_with_size
from clickloom.plans.catalog import all_queries
from tests.compare import assert_same_rows


@pytest.fixture
def plain_session(spark):
    """Return a session with automatic broadcast joins and AQE (including skew joins) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("hot_key", "how"), [("7", "inner"), ("7", "left"), ("NULL", "left")]
)
def test_salted_join_distributes_hot_key_across_partitions(plain_session, hot_key, how):
    plain_session.conf.set("spark.sql.shuffle.partitions", "32")
    df = plain_session.range(0, 200_000, 1, 32).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id % 3000) AS key"
    )
    dim_df = plain_session.range(2000).selectExpr("id AS key", "id * 2 AS value")
    unsalted_df = df.join(dim_df, "key", how)
    salted_df = joins.join_salted(df, dim_df, "key", how)
    assert max_partition_fraction(unsalted_df) > 0.45
    assert max_partition_fraction(salted_df) < 0.15
    assert_same_rows(
        *(joined.groupBy("key", "value").count() for joined in (salted_df, unsalted_df))
    )


def test_join_by_size_broadcasts_only_small_tables(plain_session, monkeypatch, capsys):
    df = plain_session.range(100).toDF("key")
    sized_table = checkpoint_with_size(df.withColumn("text", repeat(lit("é"), 500)))
    assert sized_table.n_rows == 100
    assert sized_table.n_bytes >= 100_000

    joins.join_by_size(df, sized_table, "key", "inner").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 99_999)
    joins.join_by_size(df, sized_table, "key", "inner").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_only_large_feature_lookups_use_joins(table, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_INLINE_ENTRIES", 10)
    long_text = "x" * 60_000
    entries = [("many", str(n), n) for n in range(50)] + [("many", None, -1)]
    entries += [("few", "a", 1), ("long", long_text, 2)]
    by_feature = lookups.build_feature_lookups(
        table("feature string, category string, n int", entries),
        "n",
        ["many", "few", "long"],
    )
    joined = [
        name
        for name, lookup in by_feature.items()
        if isinstance(lookup, lookups.JoinedLookup)
    ]
    assert joined == ["many", "long"]

    df = table("x string", [("49",), ("a",), (long_text,), (long_text[:-1],), (None,)])
    result = lookups.apply_lookups(
        df, {name: (lookup, col("x")) for name, lookup in by_feature.items()}
    )
    expected = [(49, 0, 0), (-1, 1, 0), (-1, 0, 2), (-1, 0, 0), (-1, 0, 0)]
    assert_same_rows(result.select("many", "few", "long"), expected)


def test_distributed_ranking_matches_single_task_ranking(plain_session, monkeypatch):
    df = plain_session.range(5000).selectExpr(
        "IF(id % 10 = 0, string(id % 7), 'hot') AS g",
        "id % 13 AS n",
        "string(id) AS text",
    )
    sized_table = checkpoint_with_size(df)
    order_by = [desc("n"), col("text")]
    single_task_df = ordering.rank_within(sized_table, "g", order_by, "rank")
    monkeypatch.setattr(ordering, "MAX_ROWS_IN_ONE_TASK", 10)
    assert_same_rows(
        ordering.rank_within(sized_table, "g", order_by, "rank"), single_task_df
    )


@pytest.mark.parametrize("bounds", [[], [0.5], [-math.inf, 0.1, 0.25, 0.26, 0.7, 5.0]])
def test_running_totals_are_independent_of_range_bounds(table, bounds):
    rng = random.Random(0)
    counts = Counter(
        (rng.choice(["a", "b", None]), rng.randrange(100) / 100) for _ in range(900)
    )
    df = table("g string, x double, n bigint", [(*key, n) for key, n in counts.items()])
    groups = defaultdict(dict)
    for (group, x), n in counts.items():
        groups[group][x] = n
    expected = [
        (
            group,
            x,
            n,
            sum(m for y, m in group_counts.items() if y >= x),
            sum(group_counts.values()),
        )
        for group, group_counts in groups.items()
        for x, n in group_counts.items()
    ]
    totals_df = ordering.running_totals_descending(df, ["g"], "x", ["n"], bounds)
    assert_same_rows(totals_df, expected)


@pytest.mark.usefixtures("as_if_huge")
def test_single_group_of_clustered_values_is_distributed_across_partitions(
    plain_session,
):
    df = plain_session.range(50_000).selectExpr(
        "0.3 + pow(id, 3) * 1e-20 AS x", "1L AS n"
    )
    bounds = ordering.sample_range_bounds(df, "x")
    assert (
        max_partition_fraction(
            ordering.running_totals_descending(df, [], "x", ["n"], bounds)
        )
        < 0.3
    )


@pytest.mark.usefixtures("as_if_huge")
def test_results_are_unchanged_after_shuffle_file_loss(spark, plain_session, odd_dir):
    names = [
        "assign_row_ids",
        "clean_os",
        "category_index",
        "recalibrate_scores",
        "area_under_roc",
    ]
    results = [all_queries()[name](plain_session, odd_dir) for name in names]
    expected = [result.collect() for result in results]
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for result, expected_rows in zip(results, expected):
        assert_same_rows(result.collect(), expected_rows)


def test_ensure_min_partitions_repartitions_only_below_default_parallelism(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        ensure_min_partitions(spark.range(0, 100, 1, 1), "id").rdd.getNumPartitions()
        == cores
    )
    partitioned_df = spark.range(0, 100, 1, cores)
    assert ensure_min_partitions(partitioned_df) is partitioned_df


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), range(6)) == list(
        range(6)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])

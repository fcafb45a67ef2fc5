"""Compare sketch estimates with exact counts on the log and edge-case datasets."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickloom.operators import sketches
from clickloom.plans import profiling
from clickloom.sources.tables import table_path
from tests.compare import data_dir


@pytest.fixture(params=["logs", "odd rows"])
def folder(request, odd_dir) -> str:
    return data_dir("sf0.01") if request.param == "logs" else odd_dir


@pytest.fixture
def raw(folder) -> dict[str, list]:
    return pq.read_table(table_path(folder, "impressions")).to_pydict()


def assert_heavy_hitter_estimates(approx_counts: dict[str, int], values: list) -> None:
    exact_counts = Counter(str(value) for value in values if value is not None)
    n = exact_counts.total()
    assert {
        value for value, count in exact_counts.items() if count >= 0.002 * n
    } <= set(approx_counts)
    for value, estimate in approx_counts.items():
        assert exact_counts[value] >= 0.001 * n
        assert abs(estimate - exact_counts[value]) <= 0.001 * n


def test_approx_feature_cardinality(spark, folder, raw):
    estimates = profiling.approx_feature_cardinality(spark, folder).collect()
    values = defaultdict(list)
    for column in ("os", "network", "bidfloor", "interests", "user_id", "publisher_id"):
        for received_at, value in zip(raw["received_at"], raw[column]):
            for period in ("all", str(received_at.date())):
                values[column, period] += [] if value is None else [value]
    assert sorted(row[:2] for row in estimates) == sorted(values)
    for row in estimates:
        assert row.n_values == len(values[row[:2]])
        assert row.approx_distinct == pytest.approx(len(set(values[row[:2]])), rel=0.03)


def test_approx_frequent_values(spark, folder, raw):
    estimates = profiling.approx_frequent_values(spark, folder).collect()
    for column in ("os", "network", "user_id", "publisher_id"):
        approx_counts = {
            row.category: row.approx_rows
            for row in estimates
            if row.column_name == column
        }
        assert_heavy_hitter_estimates(approx_counts, raw[column])


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 400_000, 1, 5).selectExpr(
        "CASE WHEN id % 500 = 1 THEN -1 WHEN id % 1010 = 2 THEN -2 WHEN id % 3 = 0 THEN -3"
        " ELSE id END AS x"
    )
    approx_counts = dict(
        sketches.frequent_values(df, ["x"]).drop("column_name").collect()
    )
    assert set(approx_counts) == {"-1", "-3"}
    assert_heavy_hitter_estimates(approx_counts, df.toArrow()["x"].to_pylist())


def test_approx_bidfloor_splits(spark, folder, raw):
    bid_floors = np.array([floor for floor in raw["bidfloor"] if floor is not None])
    splits = sorted(profiling.approx_bidfloor_splits(spark, folder).collect())
    assert [row.split_no for row in splits] == list(range(1, 32))
    assert splits == sorted(splits, key=lambda row: row.split_value)
    for split_no, value, n in splits:
        assert n == len(bid_floors)
        assert value in bid_floors
        assert (bid_floors < value).sum() <= (split_no / 32 + 0.001) * n + 1
        assert (bid_floors <= value).sum() >= (split_no / 32 - 0.001) * n - 1

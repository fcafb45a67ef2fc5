"""Tests for column selection, row ID generation and train/test splitting."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from clickloom.errors import InputError
from clickloom.operators import columns, splitting
from clickloom.plans.rows import assign_row_ids, random_split_unkeyed
from clickloom.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows, data_dir


def test_column_helpers(table):
    df = table("id int, label string, `a.b` int", [(1, "old", 2)])
    assert columns.select_required(df, ["a.b"]).columns == ["a.b"]
    filled_df = columns.with_missing_columns(df, {"id": lit(0), "IAB1": lit(0)})
    assert filled_df.first().asDict() == {"id": 1, "label": "old", "a.b": 2, "IAB1": 0}
    assert columns.prepend_label(df, lit(True), drop=["id"]).first() == (True, 2)
    assert columns.with_label(df.drop("label")).first().label is None


def test_row_ids_are_stable_and_unique_across_duplicate_rows(spark, odd_dir):
    with_ids_df = assign_row_ids(spark, odd_dir)
    requests_df = read_table(spark, odd_dir, "bid_requests")
    assert_same_rows(
        with_ids_df.drop("generated_id"), requests_df.select(*with_ids_df.columns[1:])
    )
    assert with_ids_df.select("generated_id").distinct().count() == requests_df.count()
    expected_rows = [row for row in with_ids_df.collect() if row.bidfloor == 0.5]
    assert_same_rows(with_ids_df.where("bidfloor = 0.5").repartition(3), expected_rows)


def test_with_row_ids_rejects_existing_column(table):
    with pytest.raises(InputError):
        columns.with_row_ids(table("id int", [(1,)]), "id")


def test_keyed_split_depends_only_on_key(table):
    keys = [None, -3, 0, 2**62, *range(1, 200)]
    df = table("id bigint, other string", [(key, "kept") for key in keys]).repartition(
        5
    )
    train_df, test_df = splitting.to_train_test(splitting.with_split(df, "id"))
    train_keys = [key for key in keys if brute_force.bucket(key) < 80]
    assert_same_rows(
        train_df.select("id", "other"), [(key, "kept") for key in train_keys]
    )
    assert_same_rows(
        test_df.select("id"), [(key,) for key in keys if key not in train_keys]
    )


def test_random_split_is_complete_proportional_and_deterministic(spark):
    input_dir = data_dir("sf0.01")
    split_df = random_split_unkeyed(spark, input_dir)
    requests_df = read_table(spark, input_dir, "bid_requests").select(
        "request_id", "publisher_id"
    )
    assert_same_rows(split_df.drop("split_part"), requests_df)
    assert_same_rows(split_df, random_split_unkeyed(spark, input_dir))
    sizes = Counter(row.split_part for row in split_df.collect())
    assert abs(sizes["train"] - 0.8 * sizes.total()) <= 2.5 * math.sqrt(sizes.total())


def test_random_split_assigns_duplicate_rows_independently(table):
    train_df, test_df = splitting.split_at_random(table("x int", [(1,)] * 2500))
    assert train_df.count() + test_df.count() == 2500
    assert abs(train_df.count() - 2000) <= 125

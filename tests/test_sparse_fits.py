"""Tests for the sparse model on high-cardinality prices, few of which get nonzero weights."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import broadcast

from clickloom.models import logistic, packed
from clickloom.models.base import TrainingSet
from clickloom.models.scorecard import Scorecard
from clickloom.operators import joins, lookups, pinning
from clickloom.vocabulary import TagVocabulary
from tests.compare import to_numpy_by_row_id

N_ROWS = 12_000
PENALTY = 0.05


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def priced(spark):
    """Return cleaned rows, half with a unique price. The rare price 7 is always clicked."""
    df = spark.range(0, N_ROWS, 1, 4).selectExpr(
        "id AS row_id",
        *(
            f"'other' AS {name}"
            for name in ("os", "network", "app_or_site", "hour_of_day")
        ),
        "double(CASE WHEN id < 20 THEN 7 WHEN id % 2 = 0 THEN 1 ELSE id END) AS bidfloor",
        "'320x50' AS ad_size",
        "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN string(id) ELSE 'banner' END AS ad_type",
        "IF(id % 3 = 0, array('IAB1'), array()) AS interests",
        "int(id < 20 OR pmod(hash(id), 100) < IF(id % 7 = 0, 90, IF(id % 3 = 0, 6, 1))) AS label",
    )
    return pinning.materialize(df)


@pytest.fixture(autouse=True)
def too_many_prices_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_INLINE_ENTRIES", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("limit", ["MAX_CACHED_ROWS", "MAX_UNSCREENED_COEFFICIENTS"])
def test_large_fit_avoids_shuffling_rows_and_rare_values(priced, monkeypatch, limit):
    training_set = TrainingSet(priced, TagVocabulary(["IAB1", "IAB2"]))
    unscreened = logistic.fit_sparse_logistic(training_set, PENALTY)

    write_spy = mock.Mock(wraps=pinning._write)
    gradient_spy = mock.Mock(wraps=packed.loss_and_gradient)
    monkeypatch.setattr(logistic, limit, 1000)
    monkeypatch.setattr(pinning, "_write", write_spy)
    monkeypatch.setattr(packed, "loss_and_gradient", gradient_spy)
    screened = logistic.fit_sparse_logistic(training_set, PENALTY)

    [write_call] = write_spy.call_args_list
    assert "hashpartitioning" not in get_executed_plan(write_call.args[0])
    assert max(len(call.args[1]) for call in gradient_spy.call_args_list) < 30
    assert screened.notes["converged"]
    actual, expected = (
        [
            row.asDict()
            for row in model.weights.orderBy("feature", "value_index").collect()
        ]
        for model in (screened, unscreened)
    )
    assert actual == [pytest.approx(row, abs=0.02) for row in expected]
    assert [row["weight"] != 0 for row in actual] == [
        row["weight"] != 0 for row in expected
    ]
    assert screened.lookups["ad_type"].default > 0


@pytest.mark.parametrize("label", [0, 1])
def test_screening_retains_all_values_with_nonzero_weights(
    spark, priced, monkeypatch, label
):
    # Price n has n rows, all labelled with the class that the baseline rows make unlikely.
    baseline_df = spark.range(N_ROWS).selectExpr(
        "double(-(id % 40)) AS bidfloor", f"int(id < {20 if label else 4000}) AS label"
    )
    sizes_expr = "sequence(1, 12)" if label else "sequence(20, 700, 20)"
    rare_prices_df = spark.sql(f"SELECT explode({sizes_expr}) AS n").selectExpr(
        "explode(array_repeat(double(n), n)) AS bidfloor", f"{label} AS label"
    )
    constant_features_df = broadcast(priced.drop("bidfloor", "label").limit(1))
    training_set = TrainingSet(
        pinning.materialize(
            baseline_df.union(rare_prices_df).crossJoin(constant_features_df)
        ),
        TagVocabulary(["X"]),
    )
    penalties = [0.15, 0.1] if label else [0.05, 0.03]

    monkeypatch.setattr(logistic, "MAX_CACHED_ROWS", 1000)
    screened_models = logistic.fit_regularization_path(training_set, penalties, 0.8)
    monkeypatch.setattr(logistic, "_is_worth_screening", lambda *_: False)
    for screened, unscreened in zip(
        screened_models, logistic.fit_regularization_path(training_set, penalties, 0.8)
    ):
        actual, expected = (
            model.lookups["bidfloor"].entries for model in (screened, unscreened)
        )
        assert actual == pytest.approx(expected, abs=1e-3)
        assert 1 < np.count_nonzero(list(actual.values())) < len(actual)


@pytest.mark.parametrize("fallback", [0.0, 0.5])
def test_scoring_joins_only_weights_that_differ_from_fallback(priced, table, fallback):
    weights = {f"{price}.0": 0.0 for price in range(1, N_ROWS // 2)} | {
        "7.0": 2.0,
        None: fallback,
    }
    entries = [("bidfloor", category, weight) for category, weight in weights.items()]
    schema = "feature string, category string, weight double"
    scored_df = Scorecard(table(schema, entries), TagVocabulary(())).with_margin(priced)
    assert ("hashpartitioning" in get_executed_plan(scored_df)) == bool(fallback)
    prices, margins = to_numpy_by_row_id(scored_df, "bidfloor", "margin").T
    assert list(margins) == [weights.get(str(price), fallback) for price in prices]

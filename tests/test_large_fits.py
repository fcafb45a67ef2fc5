"""Tests for fitting models on datasets too large to process with one task per core."""

from unittest import mock

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import (
    array,
    array_union,
    current_timezone,
    lit,
    spark_partition_id,
)

from clickloom.models import base, logistic, packed
from clickloom.models.folds import in_folds
from clickloom.operators.pinning import stored_in_parts
from clickloom.plans import training
from tests import test_logistic, test_selection
from tests.compare import to_numpy_by_row_id

ROWS_PER_TASK = 150


def get_partition_sizes(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def in_small_tasks(spark, history_dir, monkeypatch):
    """Return a query runner that caps rows per task and asserts fit inputs need no shuffle."""
    original_fit, fit_inputs = Estimator.fit, []

    def fit_spy(estimator, df):
        fit_inputs.append(
            (
                df._jdf.queryExecution().executedPlan().toString(),
                get_partition_sizes(df),
            )
        )
        return original_fit(estimator, df)

    def run_query(query, n_fits: int = 1) -> list:
        with monkeypatch.context() as patch:
            patch.setattr(base, "MAX_ROWS_PER_TASK", ROWS_PER_TASK)
            patch.setattr(Estimator, "fit", fit_spy)
            result = sorted(query(spark, history_dir).collect())
        assert len(fit_inputs) == n_fits
        for plan, sizes in fit_inputs:
            assert "Exchange" not in plan
            assert max(sizes) <= ROWS_PER_TASK
        return result

    return run_query


@pytest.fixture
def too_many_to_cache(monkeypatch) -> None:
    monkeypatch.setattr(logistic, "MAX_CACHED_ROWS", 10)
    monkeypatch.setattr(packed, "_BLOCK_ROWS", 100)
    monkeypatch.delattr(logistic, "LogisticRegression")


def test_stored_in_parts_splits_compact_table_and_preserves_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Lima")
    session.conf.set("spark.sql.files.maxPartitionNum", "2")
    original_conf = session.conf.getAll
    with stored_in_parts(
        session.range(0, 4000, 1, 1).selectExpr("7 AS n"), 40, 100
    ) as stored_df:
        sizes = get_partition_sizes(stored_df)
        assert stored_df.select(current_timezone()).first()[0] == "America/Lima"
    assert sum(sizes) == 4000 and max(sizes) <= 100
    assert session.conf.getAll == original_conf


def test_backtest_does_not_shuffle_vectors(spark, history_dir, in_small_tasks):
    actual = in_small_tasks(training.weekly_retrain_backtest, n_fits=2)
    expected = sorted(training.weekly_retrain_backtest(spark, history_dir).collect())
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    roc_aucs = [[row.roc_area for row in rows] for rows in (actual, expected)]
    np.testing.assert_allclose(*roc_aucs, atol=1e-6)


@pytest.mark.usefixtures("too_many_to_cache")
def test_backtest_on_packed_rows_matches_reference(spark, history_dir):
    test_selection.test_weekly_backtest(spark, history_dir)


def test_model_comparison_does_not_shuffle_vectors_or_components(
    in_small_tasks, plain_history
):
    results = in_small_tasks(training.holdout_compare_models, n_fits=3)
    assert [row.test_rows for row in results] == [len(plain_history.test)] * 4


def test_retraining_does_not_shuffle_vectors(spark, history_dir, in_small_tasks):
    actual = in_small_tasks(training.retrain_and_promote)
    expected = sorted(training.retrain_and_promote(spark, history_dir).collect())
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]


def test_weight_export_does_not_shuffle_vectors(spark, history_dir, in_small_tasks):
    actual = in_small_tasks(training.logistic_coefficients)
    expected = sorted(training.logistic_coefficients(spark, history_dir).collect())
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]


@pytest.mark.usefixtures("too_many_to_cache")
def test_cross_validation_packs_each_fold_once_and_matches_reference(
    spark, history_dir, plain_history
):
    design = packed.PackedDesign
    with mock.patch.object(
        design, "pack", autospec=True, side_effect=design.pack
    ) as pack_spy:
        test_selection.test_cross_validation(spark, history_dir, plain_history)
    assert sum(call.args[1].count() for call in pack_spy.call_args_list) == len(
        plain_history.train
    )


@pytest.mark.usefixtures("too_many_to_cache")
def test_category_only_in_held_out_fold_is_scored_as_null(history, monkeypatch):
    monkeypatch.setattr(base, "MAX_ROWS_PER_TASK", 1000)
    template_df = history.rows.drop("bucket", "label", "ad_type").limit(1).checkpoint()
    df = template_df.selectExpr("*", "explode(sequence(0, 1999)) AS n").selectExpr(
        "*",
        "int(n < 400) AS bucket",
        "n % 2 AS label",
        "CASE WHEN n % 2 = 1 THEN NULL WHEN n < 400 THEN 'new' ELSE 'old' END AS ad_type",
    )
    with in_folds(df, history.training.vocabulary, 2) as folds:
        scores = [row.score for row in folds.held_out_scores(1, [0.3]).collect()]
        model = folds.fit(0.3)
    assert len(scores) == 400 and min(scores) == max(scores) > np.log(0.985 / 0.015)
    assert model.lookups["ad_type"]["new"] < 0 < model.lookups["ad_type"].default


def test_sparse_model_does_not_shuffle_vectors(in_small_tasks, plain_history):
    actual = [row.probability for row in in_small_tasks(training.logistic_elastic_net)]
    expected = test_logistic.compute_reference_probabilities(
        plain_history, l1_share=0.8
    )
    np.testing.assert_allclose(actual, expected, atol=test_logistic.TOLERANCE)


@pytest.mark.usefixtures("too_many_to_cache")
def test_sparse_model_on_packed_rows_matches_reference(history, plain_history):
    test_logistic.test_sparse_model(history, plain_history)


def test_main_model_does_not_shuffle_vectors(in_small_tasks, plain_history):
    actual = [row.probability for row in in_small_tasks(training.logistic_onehot)]
    expected = test_logistic.compute_reference_probabilities(plain_history)
    np.testing.assert_allclose(actual, expected, atol=test_logistic.TOLERANCE)


@pytest.mark.usefixtures("too_many_to_cache")
def test_weights_fitted_on_packed_rows_minimise_objective(
    spark, history_dir, plain_history
):
    assert_optimal_weights = (
        test_logistic.test_exported_weights_minimise_the_one_hot_objective
    )
    assert_optimal_weights(spark, history_dir, plain_history)


def test_scaled_model_does_not_shuffle_vectors(spark, history_dir, in_small_tasks):
    actual = in_small_tasks(training.logistic_scaled)
    expected = sorted(training.logistic_scaled(spark, history_dir).collect())
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]


@pytest.mark.usefixtures("too_many_to_cache")
def test_scaled_model_on_packed_rows_matches_reference(
    spark, history_dir, plain_history
):
    test_logistic.test_scaled_model(spark, history_dir, plain_history)


def test_packing_preserves_scaled_model_with_constant_and_null_features(
    history, request
):
    interests = array_union("interests", array(lit("IAB1")))
    constants = {
        "os": lit("ios"),
        "ad_type": lit(None).cast("string"),
        "interests": interests,
    }
    train_df = history.training.rows.withColumns(constants)
    train_set = base.TrainingSet(train_df, history.training.vocabulary)
    expected = to_numpy_by_row_id(
        logistic.fit_scaled_logistic(train_set).score(history.rows), "probability"
    )
    request.getfixturevalue("too_many_to_cache")
    model = logistic.fit_scaled_logistic(train_set)
    actual = to_numpy_by_row_id(model.score(history.rows), "probability")
    np.testing.assert_allclose(actual, expected, atol=1e-3)
    active_features = {row.feature for row in logistic.active_weights(model).collect()}
    assert model.notes["converged"] and not active_features & {
        "os",
        "ad_type",
        "IAB1",
        "IAB26",
    }

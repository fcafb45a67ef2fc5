"""Tests comparing the logistic models with an exact fit on the full, dense design matrix."""

import logging
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from clickloom.models import base, elimination, logistic
from clickloom.models.quasi_newton import minimize
from clickloom.operators import pinning
from clickloom.plans import training
from clickloom.sources.tables import read_vocabulary, table_path
from tests import brute_force, made_up
from tests.compare import to_numpy_by_row_id, data_dir

TOLERANCE = 0.005


def assert_scores(scored_df, expected: np.ndarray, threshold: float) -> None:
    probability, prediction = to_numpy_by_row_id(
        scored_df, "probability", "prediction"
    ).T
    np.testing.assert_allclose(probability, expected, atol=TOLERANCE)
    np.testing.assert_array_equal(prediction, probability > threshold)


def compute_reference_probabilities(dataset, **penalties) -> np.ndarray:
    train, rows = dataset.train, dataset.rows
    return brute_force.fit_predict_one_hot(train, rows, made_up.TAGS, **penalties)


def test_main_model(spark, history_dir, plain_history):
    assert_scores(
        training.logistic_onehot(spark, history_dir),
        compute_reference_probabilities(plain_history),
        0.4955,
    )


@pytest.mark.parametrize(
    ("query", "l1_share"),
    [(training.logistic_onehot, 0.0), (training.logistic_elastic_net, 0.8)],
)
def test_scores_match_reference_on_impression_logs(spark, query, l1_share):
    input_dir = data_dir("sf0.001")
    tags = list(read_vocabulary(spark, input_dir))
    raw_rows = (
        pq.read_table(table_path(input_dir, "impressions"))
        .sort_by("row_id")
        .to_pylist()
    )
    dataset = brute_force.HistoryDataset(raw_rows, tags)
    expected = brute_force.fit_predict_one_hot(
        dataset.train, dataset.rows, tags, l1_share=l1_share
    )
    assert_scores(query(spark, input_dir), expected, 0.4955)


def test_sparse_model(history, plain_history):
    model = logistic.fit_sparse_logistic(history.training)
    assert_scores(
        model.score(history.rows),
        compute_reference_probabilities(plain_history, l1_share=0.8),
        0.4955,
    )
    active = {
        (row.feature, row.category) for row in logistic.active_weights(model).collect()
    }
    assert ("ad_size", "320x480") in active
    train = plain_history.train
    x = plain_history.encoder.one_hot(train)
    y = brute_force.get_labels(train)
    assert len(active) == np.count_nonzero(
        brute_force.ElasticNetLogisticRegression(x, y, 0.0275, 0.8).coefficients
    )


def test_scaled_model(spark, history_dir, plain_history):
    encode_indexes = plain_history.encoder.indexes
    train = plain_history.train
    model = brute_force.ElasticNetLogisticRegression(
        encode_indexes(train), brute_force.get_labels(train), 0.3
    )
    expected = model.probabilities(encode_indexes(plain_history.rows))
    assert_scores(training.logistic_scaled(spark, history_dir), expected, 0.5)


def test_exported_weights_minimise_the_one_hot_objective(
    spark, history_dir, plain_history
):
    exported = training.logistic_coefficients(spark, history_dir).collect()
    by_key = {(row.feature, row.value_index): row for row in exported}
    intercept = by_key.pop(("intercept", 0))
    indexes = plain_history.encoder.numbers
    rows = [
        by_key.pop((name, n))
        for name, index in indexes.items()
        for n in range(len(index) + 1)
    ]
    assert not by_key

    categories = {name: list(index) for name, index in indexes.items()}
    categories["bidfloor"] = [f"{float(price):.6f}" for price in categories["bidfloor"]]
    assert [row.category for row in rows] == [
        c for values in categories.values() for c in (*values, None)
    ]

    x = plain_history.encoder.one_hot(plain_history.train)
    assert [row.train_rows for row in rows] == list(x.sum(axis=0))
    assert (intercept.category, intercept.train_rows) == (None, len(x))

    weights = np.array([row.weight for row in rows])
    assert not weights[np.ptp(x, axis=0) == 0].any()
    reference = brute_force.ElasticNetLogisticRegression(
        x, brute_force.get_labels(plain_history.train), 0.0275
    )
    minimum = reference.objective(reference.coefficients, reference.intercept)
    assert reference.objective(weights, intercept.weight) == pytest.approx(
        minimum, rel=1e-5
    )


def test_fit_reports_convergence_status(history, caplog):
    assert logistic.fit_one_hot_logistic(history.training).notes["converged"]
    with caplog.at_level(logging.WARNING, "clickloom"):
        unconverged_model = logistic.fit_one_hot_logistic(
            history.training, max_iterations=2
        )
    assert unconverged_model.notes == {"iterations": 2, "converged": False}
    assert "without converging" in caplog.text


@pytest.fixture
def too_large_for_a_vector(monkeypatch) -> None:
    monkeypatch.setattr(logistic, "MAX_COEFFICIENTS", 10)
    monkeypatch.setattr(elimination, "MAX_GROUP_ROWS", 100)
    monkeypatch.delattr(logistic, "LogisticRegression")


@pytest.mark.usefixtures("too_large_for_a_vector")
@pytest.mark.parametrize("l1_share", [0.0, 0.8])
def test_large_model_matches_reference_and_writes_rows_once(
    history, plain_history, monkeypatch, l1_share
):
    write_spy = Mock(wraps=pinning._write)
    monkeypatch.setattr(pinning, "_write", write_spy)
    model = logistic.fit_sparse_logistic(history.training, l1_share=l1_share)
    assert model.notes["converged"] and write_spy.call_count == 1
    assert model.weights.count() == history.training.index.table.count()
    assert_scores(
        model.score(history.rows),
        compute_reference_probabilities(plain_history, l1_share=l1_share),
        0.4955,
    )


@pytest.mark.usefixtures("too_large_for_a_vector")
def test_large_fit_reports_non_convergence_at_max_iterations(history):
    unconverged_model = logistic.fit_one_hot_logistic(
        history.training, max_iterations=2
    )
    assert unconverged_model.notes == {"iterations": 2, "converged": False}


def test_stalled_line_search_reports_non_convergence():
    result = minimize(
        lambda point: (1.0, np.ones(2)), np.zeros(2), np.zeros(2), 1e-4, 1000
    )
    assert (result.iterations, result.converged) == (0, False)


def test_rows_per_task_are_bounded_regardless_of_core_count(history, monkeypatch):
    monkeypatch.setattr(base, "MAX_ROWS_PER_TASK", 50)
    df = history.training.in_tasks(history.training.rows.coalesce(1))
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    assert max(sizes) <= 50 and sum(sizes) == history.training.n_rows

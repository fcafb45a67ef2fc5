from datetime import timedelta

import numpy as np
import pytest

from clickloom.models.selection import cross_validate
from clickloom.plans import training
from tests import brute_force, made_up


def expected_roc_auc(train: list[dict], test: list[dict], penalty: float = 0.0275):
    probabilities = brute_force.fit_predict_one_hot(train, test, made_up.TAGS, penalty)
    return pytest.approx(
        brute_force.roc_area(probabilities, brute_force.get_labels(test)), abs=0.002
    )


def test_holdout_model_comparison(spark, history_dir, plain_history):
    metrics = training.holdout_compare_models(spark, history_dir).collect()
    metrics_by_model = {row.model_name: row for row in metrics}
    assert len(metrics_by_model) == 4
    train = plain_history.train
    test = plain_history.test
    y = brute_force.get_labels(test)
    for row in metrics:
        assert (row.test_rows, row.test_clicks) == (len(y), y.sum())
        assert (row.tp + row.fn, row.fp + row.tn) == (y.sum(), len(y) - y.sum())
        assert row.accuracy == pytest.approx((row.tp + row.tn) / len(y))

    onehot_metrics = metrics_by_model["logistic_onehot"]
    y_pred = brute_force.fit_predict_one_hot(train, test, made_up.TAGS) > 0.4955
    assert (onehot_metrics.tp, onehot_metrics.fp) == pytest.approx(
        (y_pred @ y, y_pred @ (1 - y)), abs=1
    )
    assert onehot_metrics.roc_area == expected_roc_auc(train, test)
    random_auc_std = np.sqrt((len(y) + 1) / (12 * y.sum() * (len(y) - y.sum())))
    assert onehot_metrics.roc_area > 0.5 + 2 * random_auc_std

    encode = plain_history.encoder.indexes
    scaled_model = brute_force.ElasticNetLogisticRegression(
        encode(train), brute_force.get_labels(train), 0.3
    )
    expected_auc = brute_force.roc_area(scaled_model.probabilities(encode(test)), y)
    assert metrics_by_model["logistic_scaled"].roc_area == pytest.approx(
        expected_auc, abs=0.002
    )


def test_cross_validation(spark, history_dir, plain_history):
    results = sorted(training.cross_validate_penalty(spark, history_dir).collect())
    assert [row[:3] for row in results] == [
        (candidate, fold, penalty)
        for candidate, penalty in enumerate([0.003, 0.0275, 0.3], start=1)
        for fold in range(3)
    ]
    fold_assignments = [
        (brute_force.bucket(row["row_id"]) % 3, row) for row in plain_history.train
    ]
    for result in results:
        validation_rows = [row for fold, row in fold_assignments if fold == result.fold]
        train_rows = [row for fold, row in fold_assignments if fold != result.fold]
        assert result.fold_rows == len(validation_rows)
        assert result.fold_clicks == brute_force.get_labels(validation_rows).sum()
        assert result.roc_area == expected_roc_auc(
            train_rows, validation_rows, result.penalty
        )
    best_candidate = (
        np.reshape([row.roc_area for row in results], (3, 3)).mean(axis=1).argmax() + 1
    )
    assert [row.chosen for row in results] == [
        row.candidate == best_candidate for row in results
    ]


def test_cross_validation_selects_largest_penalty_when_auc_is_undefined(history):
    no_clicks_df = history.rows.where("label = 0 AND bucket % 3 < 2")
    result = cross_validate(no_clicks_df, history.training.vocabulary, [0.1, 0.5, 0.2])
    assert result.penalty == 0.5
    assert {row.roc_area for row in result.folds.collect()} == {None}
    assert {row.fold_rows for row in result.folds.where("fold = 2").collect()} == {0}


def test_weekly_backtest(spark, history_dir):
    results = sorted(training.weekly_retrain_backtest(spark, history_dir).collect())
    assert [row.week_start for row in results] == ["2024-03-18", "2024-03-25"]
    one_week = timedelta(weeks=1)
    rows_with_week = [
        ((row["received_at"] - made_up.MONDAY) // one_week, row)
        for row in made_up.generate_impressions()
    ]
    for test_week, result in enumerate(results, start=1):
        prior_rows = [row for week, row in rows_with_week if week < test_week]
        train = brute_force.clean_rows(prior_rows, made_up.TAGS)
        test = brute_force.clean_rows(
            [row for week, row in rows_with_week if week == test_week],
            made_up.TAGS,
            prior_rows,
        )
        counts = (len(train), len(test), brute_force.get_labels(test).sum())
        assert result[1:] == (*counts, expected_roc_auc(train, test))

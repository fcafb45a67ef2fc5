import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from clickloom.errors import ConvergenceError
from clickloom.operators import calibration, curves, metrics
from clickloom.operators.calibration import fit_calibration
from clickloom.plans import evaluation
from tests import brute_force, made_up

SCHEMA = "model string, score double, label int"


def make_score_rows(models: dict[str, tuple]) -> list[tuple]:
    return [
        (name, float(score), int(label))
        for name, (scores, labels) in models.items()
        for score, label in zip(scores, labels)
    ]


def test_metrics_and_auc_match_spark_ml(table):
    rng = np.random.default_rng(0)
    scores = rng.random(500).round(2)
    df = metrics.to_labeled_predictions(
        table(SCHEMA, make_score_rows({"m": (scores, rng.random(500) < scores / 2)}))
    )
    actual = metrics.with_metrics(metrics.confusion_counts(df)).first()
    auc_metrics = curves.compute_auc_metrics(curves.build_score_curve(df)).first()

    eval_df = df.selectExpr(
        "score", "double(label) AS label", "double(prediction) AS prediction"
    )
    for name, params in {
        "accuracy": {"metricName": "accuracy"},
        "precision": {"metricName": "precisionByLabel", "metricLabel": 1.0},
        "recall": {"metricName": "truePositiveRateByLabel", "metricLabel": 1.0},
        "weighted_precision": {"metricName": "weightedPrecision"},
        "weighted_recall": {"metricName": "weightedRecall"},
        "weighted_f05": {"metricName": "weightedFMeasure", "beta": 0.5},
        "weighted_f1": {"metricName": "f1"},
    }.items():
        expected = MulticlassClassificationEvaluator(**params).evaluate(eval_df)
        assert actual[name] == pytest.approx(expected)
    for prefix, column in (("", "score"), ("hard_", "prediction")):
        for name, metric in (("roc_area", "areaUnderROC"), ("pr_area", "areaUnderPR")):
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol=column, metricName=metric, numBins=0
            )
            assert auc_metrics[prefix + name] == pytest.approx(
                evaluator.evaluate(eval_df)
            )


def test_best_threshold_breaks_ties_by_highest_score(table):
    df = table(SCHEMA, make_score_rows({"m": ([0.9, 0.8, 0.7, 0.6], [1, 0, 0, 1])}))
    thresholds_df = curves.find_best_thresholds(
        curves.build_score_curve(df), measures={"f1": 1.0}
    )
    assert thresholds_df.collect() == [("f1", 0.9, 1, 1, pytest.approx(2 / 3))]


def test_downsampled_curve_is_accurate_across_score_distributions(table):
    rng = np.random.default_rng(1)
    n_rows = 6000
    signal = rng.random(n_rows)
    labels = rng.random(n_rows) < signal**2
    models = {
        "even": (signal, labels),
        "crowded": (0.5 + signal * 1e-9, labels),
        "one big tie": (np.where(abs(signal - 0.6) < 0.25, 0.6, signal), labels),
        "tie beside the others": (np.where(labels, 0.5, 0.5 + signal * 1e-6), labels),
    }
    curve_df = curves.build_downsampled_curve(
        table(SCHEMA, make_score_rows(models)), "model"
    ).checkpoint()
    auc_by_model = dict(curve_df.groupBy("model").agg(curves.roc_area()).collect())
    all_points = curves.with_roc_rates(curve_df).collect()
    for name, (scores, _) in models.items():
        points = [point for point in all_points if point.model == name]
        assert len(points) <= 1000
        assert auc_by_model[name] == pytest.approx(
            brute_force.roc_area(scores, labels), abs=0.002
        )
        for point in points:
            labels_above = labels[scores >= point.score]
            assert (point.running_clicks, point.running_others) == (
                labels_above.sum(),
                (~labels_above).sum(),
            )
            assert point.true_positive_rate == labels_above.sum() / labels.sum()


def test_approximate_auc_matches_exact_on_edge_case_scores(spark, odd_dir):
    exact = {
        row.model_name: row
        for row in evaluation.area_under_roc(spark, odd_dir).collect()
    }
    for row in evaluation.approx_roc_area(spark, odd_dir).collect():
        expected = exact.pop(row.model_name)
        assert (row.n_rows, row.n_clicks) == (expected.n_rows, expected.n_clicks)
        assert 1 <= row.n_thresholds <= 1000
        has_both_classes = 0 < row.n_clicks < row.n_rows
        assert row.approx_roc_area == (
            pytest.approx(expected.roc_area) if has_both_classes else None
        )
    assert not exact


def fit_platt_scaling(scores, labels) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by nested bisection on the loss derivatives."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels, dtype=bool)
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    centered = scores - np.median(scores)

    def find_root(derivative) -> float:
        low, high = -1e12, 1e12
        for _ in range(80):
            mid = (low + high) / 2
            low, high = (low, mid) if derivative(mid) > 0 else (mid, high)
        return mid

    def residuals(slope: float, intercept: float) -> np.ndarray:
        return brute_force.sigmoid(intercept + slope * centered) - targets

    def fit_intercept(slope: float) -> float:
        return find_root(lambda intercept: residuals(slope, intercept).sum())

    slope = (
        find_root(lambda s: residuals(s, fit_intercept(s)) @ centered)
        if np.ptp(scores)
        else 0.0
    )
    return slope, fit_intercept(slope) - slope * np.median(scores)


def test_calibration_matches_reference_across_score_distributions(table):
    rng = np.random.default_rng(2)
    signal = rng.random(1500)
    labels = rng.random(1500) < signal**4
    models = {
        "ordinary": (signal, labels),
        "reversed": (1 - signal, labels),
        "separable": (signal, signal > 0.98),
        "crowded": (0.5 + signal * 1e-6, labels),
        "crowded with outliers": ([0, 1, *(0.5 + signal * 1e-4)], [0, 1, *labels]),
        "no clicks": (signal, np.zeros(1500)),
        "one score": (np.full(1500, 0.1), labels),
        "one row": ([0.7], [1]),
    }
    fitted = fit_calibration(table(SCHEMA, make_score_rows(models)), "model").collect()
    assert len(fitted) == len(models)
    for row in fitted:
        expected = pytest.approx(
            fit_platt_scaling(*models[row.model]), rel=1e-4, abs=1e-4
        )
        assert (row.slope, row.intercept) == expected, row.model
        assert row.slope == 0 or not row.model.startswith("one")


def test_calibration_raises_on_non_convergence(table, monkeypatch):
    monkeypatch.setattr(calibration, "MAX_PASSES", 1)
    separable_df = table(SCHEMA, [("model", n / 100, int(n > 95)) for n in range(100)])
    with pytest.raises(ConvergenceError, match="1 calibrations"):
        fit_calibration(separable_df, "model")


def test_calibration_matches_reference_on_edge_case_scores(spark, odd_dir):
    score_log = [
        row
        for row in made_up.generate_edge_case_tables()["score_log"]
        if row["score"] is not None
    ]
    fitted = evaluation.recalibrate_scores(spark, odd_dir).collect()
    assert len(fitted) == 4
    for row in fitted:
        samples = [
            (r["score"], bool(r["label"]))
            for r in score_log
            if r["model_name"] == row.model_name
        ]
        scores, labels = zip(*samples)
        assert row[1:] == pytest.approx(
            (len(samples), sum(labels), *fit_platt_scaling(scores, labels)), abs=1e-4
        )


def test_calibration_on_holdout_set(spark, odd_dir):
    score_log = [
        row
        for row in made_up.generate_edge_case_tables()["score_log"]
        if row["model_name"] == "fine"
    ]
    scores = np.array([row["score"] for row in score_log])
    labels = np.array([bool(row["label"]) for row in score_log])
    is_test = np.array([brute_force.bucket(row["row_id"]) >= 80 for row in score_log])
    slope, intercept = fit_platt_scaling(scores[~is_test], labels[~is_test])
    scores, labels = scores[is_test], labels[is_test]
    calibrated_scores = brute_force.sigmoid(intercept + slope * scores)
    squared_errors = (scores - labels) ** 2, (calibrated_scores - labels) ** 2
    means = np.mean([labels, scores, calibrated_scores, *squared_errors], axis=1)

    actual = (
        evaluation.calibration_holdout(spark, odd_dir)
        .where("model_name = 'fine'")
        .first()
    )
    assert actual[1:] == pytest.approx((len(labels), *means), abs=1e-5)

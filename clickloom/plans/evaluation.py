"""Queries that evaluate served models using logged scores and observed outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr

from clickloom.jobs.audits import evaluate_by_segment
from clickloom.operators import curves, metrics
from clickloom.operators.calibration import calibrate, fit_calibration
from clickloom.operators.splitting import to_train_test, with_split
from clickloom.plans import sql
from clickloom.sources.storage import new_work_path
from clickloom.sources.tables import read_table, replace_table

_MODEL = "model_name"
_BY_MODEL = [_MODEL]


def _curve_sql(score: str = "score", by: str = _MODEL, source: str = "outcomes") -> str:
    return f"""(
    SELECT {by}, {score} AS threshold, sum(label) AS clicks, sum(1 - label) AS others,
        sum(clicks) OVER from_top::BIGINT AS tp, sum(others) OVER from_top::BIGINT AS fp,
        sum(clicks) OVER whole::BIGINT AS n_clicks, sum(others) OVER whole::BIGINT AS n_others
    FROM {source} GROUP BY {by}, threshold
    WINDOW whole AS (PARTITION BY {by}), from_top AS (PARTITION BY {by} ORDER BY threshold DESC)
)"""


def _areas_sql(score: str) -> str:
    return f"""(
    WITH points AS (
        SELECT *, {sql.ratio("tp", "n_clicks")} AS tpr, {sql.ratio("fp", "n_others")} AS fpr,
            tp / (tp + fp) AS p
        FROM {_curve_sql(score)}
    ),
    strips AS (
        SELECT *, (fpr - lag(fpr, 1, 0) OVER w) * (tpr + lag(tpr, 1, 0) OVER w) / 2 AS roc_strip,
            (tpr - lag(tpr, 1, 0) OVER w) * (p + lag(p, 1, p) OVER w) / 2 AS pr_strip
        FROM points WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC)
    )
    SELECT model_name, n_clicks + n_others AS n_rows, n_clicks,
        sum(roc_strip) + (1 - max(fpr)) * (1 + max(tpr)) / 2 AS roc_area, sum(pr_strip) AS pr_area
    FROM strips GROUP BY model_name, n_clicks, n_others
)"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted class per model, including cells with a zero count."""
    counts = metrics.confusion_counts(
        _read_labeled_predictions(spark, data_dir), _BY_MODEL
    )
    return metrics.unpivot_confusion_counts(counts, _BY_MODEL)


CONFUSION_MATRIX_SQL = f"""
WITH {sql.OUTCOMES}
SELECT model_name, unnest([1, 0, 1, 0]) AS actual, unnest([1, 1, 0, 0]) AS predicted,
    unnest([tp, fp, fn, tn]) AS n_rows
FROM (SELECT model_name, {sql.CONFUSION_COUNTS} FROM outcomes GROUP BY model_name)
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, click recall, and weighted precision, recall and F-scores per model."""
    counts = metrics.confusion_counts(
        _read_labeled_predictions(spark, data_dir), _BY_MODEL
    )
    return metrics.with_metrics(counts).drop(
        *metrics.CONFUSION_CELLS, "n_clicks", "precision"
    )


CLASSIFICATION_METRICS_SQL = f"""
WITH {sql.OUTCOMES}
SELECT model_name, tp + fp + fn + tn AS n_rows, (tp + tn) / n_rows AS accuracy,
    {sql.ratio("tp", "tp + fn")} AS recall, {sql.weighted_f(0)} AS weighted_precision,
    accuracy AS weighted_recall, {sql.weighted_f(0.5)} AS weighted_f05,
    {sql.weighted_f(1)} AS weighted_f1
FROM (SELECT model_name, {sql.CONFUSION_COUNTS} FROM outcomes GROUP BY model_name)
"""


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC from both its scores and its binary predictions."""
    auc_df = curves.compute_auc_metrics(_model_curves(spark, data_dir), _BY_MODEL)
    return auc_df.select(_MODEL, "n_rows", "n_clicks", "roc_area", "hard_roc_area")


AREA_UNDER_ROC_SQL = f"""
WITH {sql.OUTCOMES}
SELECT model_name, soft.n_rows, soft.n_clicks, soft.roc_area, hard.roc_area AS hard_roc_area
FROM {_areas_sql("score")} AS soft JOIN {_areas_sql("prediction")} AS hard USING (model_name)
"""


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact PR AUC from both its scores and its binary predictions."""
    auc_df = curves.compute_auc_metrics(_model_curves(spark, data_dir), _BY_MODEL)
    return auc_df.select(_MODEL, "pr_area", "hard_pr_area")


AREA_UNDER_PR_SQL = f"""
WITH {sql.OUTCOMES}
SELECT model_name, soft.pr_area, hard.pr_area AS hard_pr_area
FROM {_areas_sql("score")} AS soft JOIN {_areas_sql("prediction")} AS hard USING (model_name)
"""


def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and F0.5 per model at every distinct score threshold."""
    return curves.compute_threshold_metrics(_model_curves(spark, data_dir), _BY_MODEL)


THRESHOLD_CURVES_SQL = f"""
WITH {sql.OUTCOMES}
SELECT model_name, threshold, tp, fp, tp / (tp + fp) AS precision_at,
    {sql.ratio("tp", "n_clicks")} AS recall_at,
    {sql.ratio("2 * precision_at * recall_at", "precision_at + recall_at")} AS f1,
    {sql.ratio("1.25 * precision_at * recall_at", "0.25 * precision_at + recall_at")} AS f05
FROM {_curve_sql()}
"""


def best_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision thresholds that maximise F1 and F0.5 for each model."""
    return curves.find_best_thresholds(_model_curves(spark, data_dir), _BY_MODEL)


BEST_DECISION_THRESHOLD_SQL = f"""
WITH {sql.OUTCOMES},
candidates AS (
    SELECT model_name, unnest(['f1', 'f05']) AS metric, threshold, tp + fp AS n_selected, tp,
        unnest([2 * tp / (n_clicks + n_selected), 5 * tp / (n_clicks + 4 * n_selected)]) AS f_score
    FROM {_curve_sql()}
)
FROM candidates
QUALIFY row_number()
    OVER (PARTITION BY model_name, metric ORDER BY f_score DESC, threshold DESC) = 1
"""


def score_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean score, click rate and cumulative share of clicks per model and score decile."""
    return curves.compute_decile_gains(_model_curves(spark, data_dir), _BY_MODEL)


SCORE_DECILE_GAINS_SQL = f"""
WITH {sql.OUTCOMES},
placed AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY model_name ORDER BY score DESC) - 1)
        // count(*) OVER (PARTITION BY model_name) AS decile
    FROM outcomes
)
SELECT model_name, decile::INT AS decile, count(*) AS n_rows, sum(label)::BIGINT AS n_clicks,
    avg(score) AS mean_score, n_clicks / n_rows AS click_rate,
    coalesce(sum(n_clicks) OVER (PARTITION BY model_name ORDER BY decile)
        / nullif(sum(n_clicks) OVER (PARTITION BY model_name), 0), 0) AS captured_share
FROM placed GROUP BY model_name, decile
"""


def publisher_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and ROC AUC per model and publisher to find where a model ranks poorly."""
    scores = read_table(spark, data_dir, "score_log")
    impressions = read_table(spark, data_dir, "impressions")
    return evaluate_by_segment(scores, impressions, "row_id", "publisher_id")


PUBLISHER_MODEL_QUALITY_SQL = f"""
WITH {sql.OUTCOMES},
matched AS (SELECT outcomes.*, publisher_id FROM outcomes JOIN impressions USING (row_id))
SELECT model_name, publisher_id, n_clicks + n_others AS n_rows, n_clicks,
    sum(IF(threshold > 0.4955, clicks, 0))::BIGINT AS tp,
    sum(IF(threshold > 0.4955, others, 0))::BIGINT AS fp,
    sum(clicks * (n_others - curve.fp + others / 2)) / nullif(n_clicks * n_others, 0) AS roc_area
FROM {_curve_sql(by="model_name, publisher_id", source="matched")} AS curve
GROUP BY model_name, publisher_id, n_clicks, n_others
"""


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration curve per model that maps its inflated scores to click probabilities."""
    return fit_calibration(_read_labeled_predictions(spark, data_dir), _MODEL)


def calibration_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's Brier score on a holdout set before and after calibration."""
    train, test = to_train_test(
        with_split(_read_labeled_predictions(spark, data_dir), "row_id")
    )
    calibrated = calibrate(test, fit_calibration(train, _MODEL), _MODEL)
    return calibrated.groupBy(_MODEL).agg(
        count("*").alias("test_rows"),
        avg("label").alias("click_rate"),
        avg("score").alias("mean_score"),
        avg("probability").alias("mean_probability"),
        expr("avg(pow(score - label, 2)) AS brier_before"),
        expr("avg(pow(probability - label, 2)) AS brier_after"),
    )


def approx_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC from a curve of at most 1,000 points, saved for plotting."""
    curve = curves.build_downsampled_curve(
        _read_labeled_predictions(spark, data_dir), _MODEL
    )
    return (
        replace_table(curves.with_roc_rates(curve), new_work_path(spark, "roc-curves"))
        .groupBy(_MODEL)
        .agg(
            *curves.curve_count_aggregates(),
            count("*").cast("int").alias("n_thresholds"),
            curves.roc_area().alias("approx_roc_area"),
        )
    )


def _read_labeled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.to_labeled_predictions(read_table(spark, data_dir, "score_log"))


def _model_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.build_score_curve(
        _read_labeled_predictions(spark, data_dir), _BY_MODEL
    )

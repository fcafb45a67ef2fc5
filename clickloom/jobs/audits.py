"""Audit reports on saved models' predictions for requests and on previously served scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, struct, when

from clickloom.defaults import CLICK_THRESHOLD
from clickloom.functions.fields import predicted_label, size_label
from clickloom.functions.numbers import safe_divide
from clickloom.models.base import ClickModel
from clickloom.models.scorecard import Scorecard
from clickloom.operators.categories import INTERCEPT, aggregate_by_category
from clickloom.operators.cleaning import FEATURE_COLUMNS, RAW_COLUMNS, clean
from clickloom.operators.columns import prepend_label
from clickloom.operators.curves import compute_ranking_metrics, build_score_curve
from clickloom.operators.joins import join_salted
from clickloom.operators.metrics import (
    unpivot_confusion_counts,
    confusion_counts,
    to_labeled_predictions,
)
from clickloom.operators.pinning import materialize
from clickloom.operators.statistics import CleaningStatistics


def attach_predictions(
    scores_df: DataFrame,
    raw_df: DataFrame,
    key: str,
    threshold: float = CLICK_THRESHOLD,
) -> DataFrame:
    """Join stored scores to raw rows on a unique key, with the predicted label as the first column.

    Returns one row per score. True labels are dropped, and ``ad_size`` is formatted as ``320x50``.
    """
    predictions_df = to_labeled_predictions(scores_df, threshold).drop("label", "score")
    unlabeled_df = raw_df.drop("label").withColumn("ad_size", size_label("ad_size"))
    joined_df = join_salted(predictions_df, unlabeled_df, key, "inner")
    return prepend_label(
        joined_df, predicted_label(col("prediction")), drop=["prediction"]
    )


def evaluate_by_segment(
    scores_df: DataFrame,
    raw_df: DataFrame,
    key: str,
    segment: str,
    threshold: float = CLICK_THRESHOLD,
) -> DataFrame:
    """Compute ranking metrics per model and value of the raw ``segment`` column."""
    group_cols = ["model_name", segment]
    joined_df = join_salted(
        to_labeled_predictions(scores_df), raw_df.select(key, segment), key, "inner"
    )
    curve_df = build_score_curve(
        materialize(joined_df.select(*group_cols, "score", "label")), group_cols
    )
    return compute_ranking_metrics(curve_df, group_cols, threshold)


def forecast_clicks(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate predicted clicks and the distinct users predicted to click for each group."""
    clicking_user = when(col("prediction") == 1, col("user_id"))
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        F.sum("prediction").alias("predicted_clicks"),
        avg("probability").alias("mean_probability"),
        count_distinct(clicking_user).alias("clicking_users"),
    )


def compute_weight_coverage(cleaned_df: DataFrame, model: Scorecard) -> DataFrame:
    """Count, per feature, the categories and rows that have no explicit weight in the model.

    These are scored with the feature's fallback weight, or with 0. A growing share means that the
    model is getting stale.
    """
    counts_df = aggregate_by_category(cleaned_df, FEATURE_COLUMNS, model.vocabulary)
    known_categories_df = model.weights.selectExpr(
        "feature", "category", "true AS is_listed"
    )
    feature_counts_df = counts_df.where(col("feature") != INTERCEPT)
    joined_df = feature_counts_df.join(
        known_categories_df, ["feature", "category"], "left"
    )
    n_fallback_rows = expr("sum(IF(is_listed, 0, n_rows))")
    return joined_df.groupBy("feature").agg(
        count("category").alias("n_categories"),
        (count("category") - count("is_listed")).alias("unlisted_categories"),
        n_fallback_rows.alias("fallback_rows"),
        safe_divide(n_fallback_rows, F.sum("n_rows")).alias("fallback_share"),
    )


def compute_statistics_skew(
    df: DataFrame,
    model: ClickModel,
    batch_stats: CleaningStatistics,
    saved_stats: CleaningStatistics,
) -> DataFrame:
    """Cross-tabulate the labels predicted with batch statistics and with saved statistics.

    Each row is scored twice in one scan, so duplicate rows need no unique join key.
    """
    with_raw_df = df.withColumn("raw", struct(*RAW_COLUMNS))
    scored_df = model.score(clean(with_raw_df, batch_stats, ["raw"])).selectExpr(
        "raw.*", "prediction AS label"
    )
    counts_df = unpivot_confusion_counts(
        confusion_counts(model.score(clean(scored_df, saved_stats)))
    )
    return counts_df.selectExpr(
        "actual = 1 AS batch_label", "predicted = 1 AS saved_label", "n_rows"
    )

"""Confusion matrix counts and classification metrics. A click is the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from clickloom.defaults import CLICK_THRESHOLD
from clickloom.functions.fields import click_label
from clickloom.functions.numbers import binarize, safe_divide
from clickloom.operators.frequencies import filter_not_null

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def to_labeled_predictions(
    scores_df: DataFrame, threshold: float = CLICK_THRESHOLD
) -> DataFrame:
    """Return logged rows with a non-null ``score``, with ``label`` and ``prediction`` as 0/1."""
    return filter_not_null(scores_df, "score").withColumns(
        {
            "label": click_label(col("label")),
            "prediction": binarize(col("score"), threshold),
        }
    )


def confusion_counts(df: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group from ``label`` and ``prediction``."""
    cells = [
        expr(f"count_if(label = {actual} AND prediction = {predicted}) AS {name}")
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return df.groupBy(*by).agg(*cells)


def unpivot_confusion_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the four counts into rows of ``actual``, ``predicted`` and ``n_rows``."""
    cells = ", ".join(
        f"{actual}, {predicted}, {name}"
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts_df.selectExpr(
        *by, f"stack({len(CONFUSION_CELLS)}, {cells}) AS (actual, predicted, n_rows)"
    )


def f_measure(
    true_positives: Column, n_predicted: Column, n_actual: Column, beta: float
) -> Column:
    """Compute the F-beta score, which weights recall ``beta`` times as much as precision."""
    return safe_divide(
        (1.0 + beta**2) * true_positives, beta**2 * n_actual + n_predicted
    )


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add classification metrics to confusion counts. A metric is 0 if its denominator is zero.

    ``precision`` and ``recall`` (the true-positive rate) refer to the click class.
    The ``weighted_`` metrics average over both classes, weighted by support.
    """
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    n_rows = tp + fp + fn + tn
    pos_counts = (tp, tp + fp, tp + fn)
    neg_counts = (tn, tn + fn, tn + fp)

    def weighted_f_measure(beta: float) -> Column:
        pos_term, neg_term = (
            f_measure(*counts, beta) * counts[2] for counts in (pos_counts, neg_counts)
        )
        return safe_divide(pos_term + neg_term, n_rows)

    accuracy = safe_divide(tp + tn, n_rows)
    return counts_df.withColumns(
        {
            "n_rows": n_rows,
            "n_clicks": tp + fn,
            "accuracy": accuracy,
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "weighted_precision": weighted_f_measure(beta=0.0),
            "weighted_recall": accuracy,
            "weighted_f05": weighted_f_measure(beta=0.5),
            "weighted_f1": weighted_f_measure(beta=1.0),
        }
    )

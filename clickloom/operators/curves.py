"""Ranking metrics for click scores: threshold curves, AUC, optimal thresholds and gains.

All operators take rows with a non-null ``score`` and a 0/1 ``label``, or a curve built from them,
and group by the columns in ``by``. Large groups are never sorted in a single task.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    expr,
    signum,
    sort_array,
    struct,
    try_divide,
)

from clickloom.defaults import CLICK_THRESHOLD
from clickloom.functions.numbers import (
    binarize,
    floor_divide,
    fraction_sort_key,
    safe_divide,
)
from clickloom.operators.joins import join_by_size
from clickloom.operators.metrics import f_measure
from clickloom.operators.ordering import (
    sample_range_bounds,
    running_totals_descending,
    search_sorted,
)
from clickloom.operators.pinning import checkpoint_with_size
from clickloom.operators.sketches import group_quantiles

F_MEASURES = {"f1": 1.0, "f05": 0.5}

_COUNT_COLUMNS = ("clicks", "others")


def build_score_curve(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct score, with counts of ``clicks`` and non-clicks (``others``).

    ``running_clicks`` and ``running_others`` are cumulative counts at or above that score, and
    ``total_clicks`` and ``total_others`` are the group totals. The input is scanned more than
    once, so ``df`` should be materialized or cheap to recompute.
    """
    counts = df.groupBy(*by, "score").agg(*_class_counts())
    return running_totals_descending(
        counts, by, "score", _COUNT_COLUMNS, sample_range_bounds(df, "score")
    )


def build_downsampled_curve(
    df: DataFrame, group_col: str, max_points: int = 1000
) -> DataFrame:
    """Build a curve of at most ``max_points`` exact points per non-null group, without a sort.

    Scores are binned with edges just below and above evenly spaced quantiles of the click scores.
    Each bin holds either a single score or a small fraction of the clicks, so the ROC AUC error is
    at most about ``1 / max_points``, regardless of the score distribution.
    """
    n_splits = (max_points - 1) // 2
    quantiles = group_quantiles(df.where("label = 1"), group_col, "score", n_splits)
    splits = quantiles.select(
        group_col, sort_array(array_distinct("quantiles")).alias("cuts")
    )

    joined = join_by_size(
        df.select(group_col, "score", "label"),
        checkpoint_with_size(splits),
        group_col,
        "left",
    )
    binned = search_sorted(joined, "cuts", "score", n_splits, "passed")
    on_boundary = expr("get(cuts, passed - 1) <=> score AS on_cut")
    counts = binned.groupBy(group_col, "passed", on_boundary).agg(
        F.min("score").alias("score"), *_class_counts()
    )
    return running_totals_descending(
        counts.drop("passed", "on_cut"), [group_col], "score", _COUNT_COLUMNS, []
    )


def with_roc_rates(curve: DataFrame) -> DataFrame:
    """Add the false positive rate and true positive rate at each point of a curve."""
    return curve.withColumns(
        {
            "false_positive_rate": safe_divide("running_others", "total_others"),
            "true_positive_rate": safe_divide("running_clicks", "total_clicks"),
        }
    )


def curve_count_aggregates() -> list[Column]:
    """Return aggregate expressions for a curve's total ``n_rows`` and ``n_clicks``."""
    return [expr("sum(clicks + others) AS n_rows"), expr("sum(clicks) AS n_clicks")]


def roc_area() -> Column:
    """Return an aggregate expression for a curve's ROC AUC, null if either class is missing.

    This is the probability that a click scores higher than a non-click, with ties counted as half.
    """
    u_statistic = expr("sum(others * (running_clicks - clicks / 2))")
    return try_divide(u_statistic, expr("double(sum(clicks)) * sum(others)"))


def roc_area_with_fallback() -> Column:
    """Return :func:`roc_area`, defaulting to 0 for groups with no clicks and 1 for only clicks."""
    return coalesce(roc_area(), signum(F.sum("clicks")))


def pr_area() -> Column:
    """Return an aggregate expression for a curve's precision-recall AUC (trapezoidal rule).

    The curve starts at recall 0 with the precision of the highest score. The previous point is
    derived from each row's own counts, so no window function is needed.
    """
    n_selected = expr("running_clicks + running_others")
    precision = col("running_clicks") / n_selected
    prev_precision = try_divide(
        expr("running_clicks - clicks"), n_selected - expr("clicks + others")
    )
    mean_precision = (precision + coalesce(prev_precision, precision)) / 2
    return safe_divide(F.sum(col("clicks") * mean_precision), F.sum("clicks"))


def compute_auc_metrics(
    curve: DataFrame, by: Sequence[str] = (), threshold: float = CLICK_THRESHOLD
) -> DataFrame:
    """Compute ``roc_area`` and ``pr_area`` for the scores and the 0/1 predictions (``hard_*``).

    The prediction curve has at most two points: the rows above the threshold, and the rest.
    """
    score_metrics = curve.groupBy(*by).agg(
        *curve_count_aggregates(),
        roc_area_with_fallback().alias("roc_area"),
        pr_area().alias("pr_area"),
        *_counts_above(threshold),
    )
    above = "tp, fp, tp, fp"
    rest = "n_clicks - tp, n_rows - n_clicks - fp, n_clicks, n_rows - n_clicks"
    hard_points = (
        f"stack(2, {above}, {rest}) AS (clicks, others, running_clicks, running_others)"
    )
    return (
        score_metrics.selectExpr("*", hard_points)
        .where("clicks + others > 0")
        .groupBy(*by, "n_rows", "n_clicks", "roc_area", "pr_area")
        .agg(
            roc_area_with_fallback().alias("hard_roc_area"),
            pr_area().alias("hard_pr_area"),
        )
    )


def compute_threshold_metrics(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F-measures using each score of a curve as the threshold."""
    tp = col("running_clicks")
    fp = col("running_others")
    n_clicks = col("total_clicks")
    return curve.select(
        *by,
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        safe_divide(tp, tp + fp).alias("precision_at"),
        safe_divide(tp, n_clicks).alias("recall_at"),
        *(
            f_measure(tp, tp + fp, n_clicks, beta).alias(name)
            for name, beta in F_MEASURES.items()
        ),
    )


def find_best_thresholds(
    curve: DataFrame, by: Sequence[str] = (), measures: Mapping[str, float] = F_MEASURES
) -> DataFrame:
    """Find the threshold that maximises each F-measure, preferring the highest on ties."""
    tp = col("running_clicks")
    n_clicks = col("total_clicks")
    n_selected = tp + col("running_others")

    def max_fbeta(beta: float) -> Column:
        weight = Fraction(beta**2).limit_denominator(10_000)
        sort_key = fraction_sort_key(
            tp, weight.numerator * n_clicks + weight.denominator * n_selected
        )
        candidate = struct(
            sort_key.alias("share"),
            col("score").alias("threshold"),
            n_selected.alias("n_selected"),
            tp.alias("tp"),
            f_measure(tp, n_selected, n_clicks, beta).alias("f_score"),
        )
        return F.max(candidate)

    # Lowering the threshold without adding a true positive cannot improve the F-measure.
    candidates = curve.where("clicks > 0 OR running_clicks + running_others = others")
    best = candidates.groupBy(*by).agg(
        *(max_fbeta(b).alias(name) for name, b in measures.items())
    )
    unpivoted = best.unpivot(list(by), list(measures), "metric", "winner")
    return unpivoted.select(*by, "metric", "winner.*").drop("share")


def compute_decile_gains(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the cumulative share of clicks captured per decile, by descending score.

    Tied scores fall in the same decile, so some deciles may be missing.
    """
    n_higher = expr("running_clicks + running_others - clicks - others")
    decile = 1 + floor_divide(10 * n_higher, expr("total_clicks + total_others"))
    n_rows = expr("sum(clicks + others)")
    return curve.groupBy(*by, decile.cast("int").alias("decile")).agg(
        *curve_count_aggregates(),
        (expr("sum(score * (clicks + others))") / n_rows).alias("mean_score"),
        (F.sum("clicks") / n_rows).alias("click_rate"),
        safe_divide(F.max("running_clicks"), F.max("total_clicks")).alias(
            "captured_share"
        ),
    )


def compute_ranking_metrics(
    curve: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute each group's counts, ``roc_area``, and ``tp`` and ``fp`` above the threshold."""
    auc = roc_area().alias("roc_area")
    return curve.groupBy(*by).agg(
        *curve_count_aggregates(), *_counts_above(threshold), auc
    )


def _counts_above(threshold: float) -> list[Column]:
    is_above = binarize(col("score"), threshold)
    tp, fp = (F.sum(is_above * col(column)) for column in _COUNT_COLUMNS)
    return [tp.alias("tp"), fp.alias("fp")]


def _class_counts() -> list[Column]:
    return [expr("sum(label) AS clicks"), expr("sum(1 - label) AS others")]

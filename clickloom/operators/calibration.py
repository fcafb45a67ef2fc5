"""Calibrate inflated scores to click probabilities with Platt scaling (Platt, 1999).

Each group's log-odds are parameterised as ``level + tilt * (score - centre) / spread``.
Standardising the scores keeps Newton's method stable even when their variance is very small.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from clickloom.errors import ConvergenceError
from clickloom.functions.numbers import cross_entropy, sigmoid
from clickloom.operators.joins import join_by_size
from clickloom.operators.pinning import (
    observe,
    checkpoint,
    checkpoint_with_size,
    temporarily_stored,
)

MAX_PASSES = 200

# Newton's method converges quadratically, so after a step this small the next is negligible.
_STEP_TOLERANCE = 1e-3

# Solver state: per-group constants, the candidate parameters, and the best parameters so far.
_CONSTANT_COLUMNS = (
    "n_rows",
    "n_clicks",
    "click_target",
    "other_target",
    "centre",
    "spread",
)
_STATE_COLUMNS = ("level", "tilt", "best_level", "best_tilt", "best_loss")


def fit_calibration(df: DataFrame, group_col: str) -> DataFrame:
    """Fit the ``slope`` and ``intercept`` that map scores to log-odds for each non-null group.

    The 0/1 targets are smoothed with a pseudocount of one, which keeps the fit finite even with a
    single class. Each Newton iteration updates all groups in one aggregation, and the solver state
    is a DataFrame, so this scales to any number of groups of any size.
    """
    counts = [count("*").alias("n"), F.sum("label").alias("clicks")]
    with temporarily_stored(
        df.groupBy(group_col, "score").agg(*counts)
    ) as score_counts:
        fitted = reduce(DataFrame.union, _iter_finished_groups(score_counts, group_col))
    return fitted.selectExpr(
        group_col,
        "n_rows",
        "n_clicks",
        "tilt / spread AS slope",
        "level - tilt * centre / spread AS intercept",
    )


def calibrate(df: DataFrame, calibrations: DataFrame, group_col: str) -> DataFrame:
    """Add the calibrated ``probability`` of each score, or null if its group has no calibration."""
    parameters = checkpoint_with_size(
        calibrations.select(group_col, "slope", "intercept")
    )
    probability = sigmoid(expr("intercept + slope * score")).alias("probability")
    return join_by_size(df, parameters, group_col, "left").select(
        *df.columns, probability
    )


def _iter_finished_groups(
    score_counts: DataFrame, group_col: str
) -> Iterator[DataFrame]:
    """Yield the final state of the groups that converge in each iteration."""
    state = checkpoint_with_size(_initial_state(score_counts, group_col))
    aggs = _loss_and_derivatives()
    for _ in range(MAX_PASSES):
        grouped = join_by_size(score_counts, state, group_col, "inner").groupBy(
            group_col, *_CONSTANT_COLUMNS, *_STATE_COLUMNS
        )
        observed, unconverged = observe(
            _next_state(grouped.agg(*aggs), group_col), n="count_if(NOT done)"
        )
        updated = checkpoint(observed)
        yield updated.where("done")
        if not unconverged.get["n"]:
            return
        # Groups are only ever removed from the state, so its initial size is an upper bound.
        state = replace(state, frame=updated.where("NOT done"))
    raise ConvergenceError(
        f"{unconverged.get['n']} calibrations did not converge in {MAX_PASSES} passes"
    )


def _initial_state(score_counts: DataFrame, group_col: str) -> DataFrame:
    """Use the intercept-only fit as the initial best and the least-squares slope as candidate."""
    moments = score_counts.groupBy(group_col).agg(
        expr("sum(n) AS n_rows"),
        expr("sum(clicks) AS n_clicks"),
        expr("sum(clicks * score) AS clicked_scores"),
        expr("IF(count(*) > 1, sum(n * score) / sum(n), min(score)) AS centre"),
        expr("IF(stddev_pop(score) > 0, stddev_pop(score), 1D) AS spread"),
    )
    return moments.selectExpr(
        "*",
        "(n_clicks + 1) / (n_clicks + 2) AS click_target",
        "1 / (n_rows - n_clicks + 2) AS other_target",
        "other_target + (click_target - other_target) * n_clicks / n_rows AS p",
        "ln(p / (1 - p)) AS best_level",
        "0D AS best_tilt",
        "-n_rows * (p * ln(p) + (1 - p) * log1p(-p)) AS best_loss",
        "best_level AS level",
        "(click_target - other_target) * (clicked_scores - n_clicks * centre)"
        " / (spread * n_rows * p * (1 - p)) AS tilt",
    ).select(group_col, *_CONSTANT_COLUMNS, *_STATE_COLUMNS)


def _loss_and_derivatives() -> list[Column]:
    """Return aggregates for the candidate parameters' loss, gradient ``g`` and Hessian ``h``."""
    n = col("n")
    x = expr("(score - centre) / spread")
    margin = col("level") + col("tilt") * x
    target = expr("(clicks * click_target + (n - clicks) * other_target) / n")
    error = n * (sigmoid(margin) - target)
    curvature = n * sigmoid(margin) * sigmoid(-margin)
    return [
        F.sum(n * cross_entropy(margin, target)).alias("loss"),
        F.sum(error).alias("g0"),
        F.sum(error * x).alias("g1"),
        # Damp the diagonal so the Hessian stays invertible when all scores are equal.
        (F.sum(curvature) * (1 + 1e-12) + 1e-12).alias("h00"),
        F.sum(curvature * x).alias("h01"),
        (F.sum(curvature * x * x) * (1 + 1e-12) + 1e-12).alias("h11"),
    ]


def _next_state(evaluated: DataFrame, group_col: str) -> DataFrame:
    """Take a Newton step if the loss improved, otherwise backtrack halfway to the best point."""
    steps = evaluated.selectExpr(
        "*",
        "loss <= best_loss * (1 + 1e-9) AS better",
        "(h01 * g1 - h11 * g0) / (h00 * h11 - h01 * h01) AS level_step",
        "(h01 * g0 - h00 * g1) / (h00 * h11 - h01 * h01) AS tilt_step",
        f"greatest(abs(level_step), abs(tilt_step)) < {_STEP_TOLERANCE} AS done",
    )
    return steps.selectExpr(
        group_col,
        *_CONSTANT_COLUMNS,
        "IF(better OR done, level + level_step, (level + best_level) / 2) AS level",
        "IF(better OR done, tilt + tilt_step, (tilt + best_tilt) / 2) AS tilt",
        "IF(better, level, best_level) AS best_level",
        "IF(better, tilt, best_tilt) AS best_tilt",
        "least(loss, best_loss) AS best_loss",
        "done",
    )

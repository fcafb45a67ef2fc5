"""Incrementally update a logistic scorecard on a new batch, keeping its weights in a DataFrame.

``pyspark.ml`` doesn't support warm starts. This module takes one step on the batch's class-weighted
logistic loss plus a penalty of ``precision / 2 * move^2`` per weight, where ``move`` is the weight
update. All weights take a Newton step simultaneously, and a line search then scales the step to
account for their correlation.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from clickloom.functions.fields import class_weight
from clickloom.functions.literals import build_map_lookup
from clickloom.functions.numbers import cross_entropy, sigmoid
from clickloom.models.scorecard import Scorecard
from clickloom.operators.categories import INTERCEPT, aggregate_by_category
from clickloom.operators.cleaning import FEATURE_COLUMNS
from clickloom.operators.pinning import observe, checkpoint, temporarily_stored

_TERM_COLUMNS = ("feature", "category", "weight", "precision", "n_rows")
_STEP_SIZES = (0.0, 0.001, 0.02, 0.1, 0.25, 0.5, 0.7, 0.85, 1.0, 1.5, 3.0)


class DescentStep(NamedTuple):
    """The weights after a step, with ``precision`` and ``n_rows`` updated to include the batch."""

    weights: DataFrame
    objective_before: float
    objective_after: float


def take_descent_step(
    df: DataFrame, model: Scorecard, initial_precision: float
) -> DescentStep:
    """Take one step that never increases the objective, adding weights for unseen categories."""
    with temporarily_stored(model.with_margin(df)) as scored_df:
        updates_df = _with_newton_updates(
            _with_derivatives(scored_df, model, initial_precision)
        )
        direction = Scorecard(
            updates_df.withColumn("weight", col("move")), model.vocabulary
        )
        objectives = _line_search(direction.with_margin(scored_df, "slope"), updates_df)
    step_size = min(_STEP_SIZES, key=objectives.get)
    weights_df = updates_df.withColumns(
        {
            "weight": col("weight") + step_size * col("move"),
            "precision": col("precision") + col("curvature"),
        }
    )
    return DescentStep(
        weights_df.select(*_TERM_COLUMNS), objectives[0.0], objectives[step_size]
    )


def _with_derivatives(
    scored_df: DataFrame, model: Scorecard, initial_precision: float
) -> DataFrame:
    label = col("label")
    probability = sigmoid(col("margin"))
    row_weight = class_weight(label)
    derivatives = {
        "gradient": row_weight * (probability - label),
        "curvature": row_weight * probability * (1.0 - probability),
    }
    sums_df = aggregate_by_category(
        scored_df, FEATURE_COLUMNS, model.vocabulary, derivatives
    )

    # Initialize each unseen category with the fallback weight used to score it so far.
    fallbacks = {feature: lookup.default for feature, lookup in model.lookups.items()}
    fallback = build_map_lookup(fallbacks, "double")(col("feature"))
    defaults = {"weight": fallback, "precision": lit(initial_precision)}
    defaults |= dict.fromkeys(["n_rows", *derivatives], lit(0))
    terms_df = model.weights.select(*_TERM_COLUMNS).unionByName(
        sums_df, allowMissingColumns=True
    )
    return terms_df.groupBy("feature", "category").agg(
        *(
            coalesce(F.sum(name), default).alias(name)
            for name, default in defaults.items()
        )
    )


def _with_newton_updates(terms_df: DataFrame) -> DataFrame:
    """Checkpoint the terms and add each term's Newton update as ``move``.

    Each update assumes that only the intercept adjusts in response. The error common to all rows is
    assigned to the intercept; otherwise every feature would correct it in full. The intercept also
    absorbs most of the update to a term present in nearly all rows, such as the absence of a rare
    tag, so those terms can take much larger steps.
    """
    is_intercept = f"feature = '{INTERCEPT}'"
    observed_df, intercept_metrics = observe(
        terms_df,
        gradient=f"sum(IF({is_intercept}, gradient, 0))",
        hessian=f"sum(IF({is_intercept}, curvature + precision, 0))",
    )
    terms_df = checkpoint(observed_df)
    gradient = intercept_metrics.get["gradient"]
    hessian = intercept_metrics.get["hessian"]

    curvature_scale = f"least(1, 2 * greatest(0, 1 - curvature / {hessian}D))"
    adjusted_gradient = f"(gradient - curvature * {gradient / hessian}D)"
    update = expr(f"-{adjusted_gradient} / (curvature * {curvature_scale} + precision)")

    non_intercept_df = terms_df.where(f"NOT {is_intercept}")
    cross_term = non_intercept_df.agg(F.sum(col("curvature") * update)).first()[0]
    intercept_update = -(gradient + cross_term) / hessian
    return terms_df.withColumn(
        "move", when(expr(is_intercept), intercept_update).otherwise(update)
    )


def _line_search(scored_df: DataFrame, updates_df: DataFrame) -> dict[float, float]:
    """Evaluate the objective at every candidate step size in a single aggregation pass."""
    label = col("label")
    loss_exprs = (
        F.sum(
            class_weight(label)
            * cross_entropy(col("margin") + step * col("slope"), label)
        )
        for step in _STEP_SIZES
    )
    full_step_penalty = updates_df.selectExpr(
        "sum(precision * move * move) / 2"
    ).scalar()
    penalty, *losses = scored_df.agg(*loss_exprs).select(full_step_penalty, "*").first()
    return {
        step: (loss or 0) + step**2 * penalty for step, loss in zip(_STEP_SIZES, losses)
    }

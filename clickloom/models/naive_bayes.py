"""Class-weighted multinomial naive Bayes with add-one smoothing.

The model depends only on per-class sums. For indexed features these come from the counts in the
category index, so fitting needs no extra pass over the rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, ln

from clickloom.functions.fields import class_weight
from clickloom.models.base import TrainingSet
from clickloom.models.scorecard import Scorecard
from clickloom.operators.categories import INTERCEPT

# Predict the more probable class, with ties resolved as no click.
_THRESHOLD = 0.5


def with_log_probabilities(
    sums: DataFrame, feature_col: str, sum_col: str
) -> DataFrame:
    """Add ``log_prior`` and ``log_theta``, given one row per observed ``label`` and feature.

    ``sum_col`` holds the feature's unweighted sum over the label's ``class_rows`` rows.
    """
    weight = class_weight(col("label"))
    smoothed_class_count = weight * col("class_rows") + 1
    smoothed_feature_count = weight * col(sum_col) + 1
    class_total = F.sum(smoothed_class_count).over(Window.partitionBy(feature_col))
    feature_total = F.sum(smoothed_feature_count).over(Window.partitionBy("label"))
    # There are at most two rows per feature, so use one partition to avoid the window shuffles.
    return sums.repartition(1).withColumns(
        {
            "log_prior": ln(smoothed_class_count / class_total),
            "log_theta": ln(smoothed_feature_count / feature_total),
        }
    )


def fit_index_parameters(training: TrainingSet) -> DataFrame:
    """Estimate the model parameters, treating each feature's category index as a count."""
    label_counts = training.index.table.where(col("feature") != INTERCEPT).selectExpr(
        "feature",
        "value_index",
        "stack(2, 1, n_clicks, 0, n_rows - n_clicks) AS (label, n)",
    )
    sums = (
        label_counts.where("n > 0")
        .groupBy("label", "feature")
        .agg(
            expr("sum(double(n) * value_index) AS amount"), expr("sum(n) AS class_rows")
        )
    )
    parameters = with_log_probabilities(sums, "feature", "amount")
    return parameters.select("label", "feature", "log_prior", "log_theta")


def fit_naive_bayes(training: TrainingSet) -> Scorecard:
    """Fit naive Bayes with :func:`fit_index_parameters` and return it as a log-odds scorecard."""
    if training.only_class is not None:
        return Scorecard.constant(training.index, training.only_class, _THRESHOLD)
    parameters = fit_index_parameters(training).collect()
    priors = {row.label: row.log_prior for row in parameters}
    thetas = {(row.feature, row.label): row.log_theta for row in parameters}
    coefficients = {
        feature: thetas[feature, 1] - thetas[feature, 0] for feature, _ in thetas
    }
    return Scorecard.linear_in_indexes(
        training.index, coefficients, priors[1] - priors[0], _THRESHOLD
    )

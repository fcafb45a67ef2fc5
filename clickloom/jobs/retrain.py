"""Retraining job that replaces the serving model only if the new model performs better."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from clickloom.defaults import MIN_CATEGORY_ROWS
from clickloom.functions.fields import class_weight
from clickloom.functions.numbers import sigmoid
from clickloom.models.base import TrainingSet
from clickloom.models.logistic import fit_one_hot_logistic
from clickloom.models.persistence import load_model, require_model_folder, save_model
from clickloom.operators.cleaning import clean, fit_cleaning_statistics
from clickloom.operators.parallelism import ensure_min_partitions
from clickloom.operators.pinning import temporarily_stored
from clickloom.operators.splitting import to_train_test, with_split
from clickloom.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

# Clip probabilities to this minimum so that a single row cannot dominate the log loss.
_MIN_PROBABILITY = 1e-15

_REPORT_SCHEMA = "model_name string, test_rows long, test_clicks long, test_loss double, deployed boolean"


def retrain(
    impressions: DataFrame,
    model_path: str,
    split_key: str = "row_id",
    min_os_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Retrain the main model and save it to ``model_path`` if it outperforms the serving model.

    Both models are evaluated by class-weighted log loss on the same 20% holdout set. The new model
    is promoted only if its loss is lower and the train and test sets each contain both classes.
    Returns one row for the ``serving`` model and one for the ``retrained`` model.
    """
    spark = impressions.sparkSession
    require_model_folder(spark, model_path)
    serving = load_model(spark, model_path)
    statistics = fit_cleaning_statistics(impressions, min_os_rows)
    cleaned_df = clean(
        ensure_min_partitions(impressions), statistics, [split_key], serving.zone
    )
    with temporarily_stored(with_split(cleaned_df, split_key)) as stored_df:
        train_df, test_df = to_train_test(stored_df)
        training_set = TrainingSet(train_df, serving.model.vocabulary)
        retrained = fit_one_hot_logistic(training_set)
        scored_df = retrained.with_margin(
            serving.model.with_probability(test_df), "new_margin"
        )
        counts = count("*"), expr("count_if(label = 1)")
        losses = _weighted_log_loss("margin"), _weighted_log_loss("new_margin")
        n_rows, n_clicks, old_loss, new_loss = scored_df.agg(*counts, *losses).first()

    promote = (
        training_set.only_class is None
        and 0 < n_clicks < n_rows
        and new_loss < old_loss
    )
    if promote:
        save_model(spark, retrained, model_path, statistics, serving.zone)
    log.info(
        "test loss %s when serving, %s when retrained; replaced: %s",
        old_loss,
        new_loss,
        promote,
    )
    report_rows = [
        ("serving", n_rows, n_clicks, old_loss, not promote),
        ("retrained", n_rows, n_clicks, new_loss, promote),
    ]
    return create_local_dataframe(spark, report_rows, _REPORT_SCHEMA)


def _weighted_log_loss(margin_column: str) -> Column:
    label = col("label")
    true_class_prob = greatest(
        sigmoid((2 * label - 1) * col(margin_column)), lit(_MIN_PROBABILITY)
    )
    return F.sum(class_weight(label) * -F.log(true_class_prob)) / F.sum(
        class_weight(label)
    )

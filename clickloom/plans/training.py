"""Training and model selection plans for the click models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, when

from clickloom.defaults import ONE_HOT_REG_PARAM
from clickloom.functions.fields import predicted_label
from clickloom.jobs.retrain import retrain
from clickloom.models import logistic, naive_bayes, selection
from clickloom.models.base import ClickModel, TrainingSet
from clickloom.models.persistence import load_model, save_model
from clickloom.models.tree import fit_tree
from clickloom.operators.cleaning import clean_batch
from clickloom.operators.metrics import CONFUSION_CELLS
from clickloom.operators.pinning import materialize
from clickloom.operators.splitting import to_train_test
from clickloom.plans import sql
from clickloom.plans.inputs import (
    prepare_holdout,
    load_served_model,
    load_split_history,
)
from clickloom.sources.storage import new_work_path
from clickloom.sources.tables import read_table, read_vocabulary, replace_table

log = logging.getLogger(__name__)

_COMPARED_MODELS = (
    "logistic_onehot",
    "logistic_scaled",
    "naive_bayes",
    "decision_tree_pca",
)
_CANDIDATE_PENALTIES = (0.003, ONE_HOT_REG_PARAM, 0.3)

_NAIVE_BAYES_SQL = f"""{sql.cleaned_cte("history", "impressions", "impressions")},
training AS (FROM history WHERE {sql.bucket("row_id")} < 80),
{sql.naive_bayes("training")}"""


def logistic_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the main click model, then score the train and test splits."""
    history_df, training_set = prepare_holdout(spark, data_dir)
    model = logistic.fit_one_hot_logistic(training_set)
    save_model(spark, model, new_work_path(spark, "logistic-model"))
    return _score_splits(model, history_df)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the main model's coefficients, one row per feature and category."""
    model = logistic.fit_one_hot_logistic(prepare_holdout(spark, data_dir).training)
    category = col("category")
    is_price = (col("feature") == "bidfloor") & category.isNotNull()
    formatted_price = format_string("%.6f", category.cast("double"))
    formatted_category = when(is_price, formatted_price).otherwise(category)
    coefficients_df = model.weights.select(
        "feature",
        "value_index",
        formatted_category.alias("category"),
        col("n_rows").alias("train_rows"),
        "weight",
    )
    return replace_table(coefficients_df, new_work_path(spark, "coefficients"))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the saved model, then promote a retrained model if its test loss is lower."""
    model_path = new_work_path(spark, "serving-model")
    save_model(spark, load_served_model(spark, data_dir), model_path)
    return retrain(read_table(spark, data_dir, "impressions"), model_path)


def logistic_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the compact logistic model on standardised category indexes and score both splits."""
    history_df, training_set = prepare_holdout(spark, data_dir)
    return _score_splits(logistic.fit_scaled_logistic(training_set), history_df)


def logistic_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the main model's sparse variant, write its non-zero weights and score both splits."""
    history_df, training_set = prepare_holdout(spark, data_dir)
    model = logistic.fit_sparse_logistic(training_set)
    weights_path = new_work_path(spark, "active-weights")
    replace_table(logistic.active_weights(model), weights_path)
    log.info("the indicators that keep a weight are listed in %s", weights_path)
    return _score_splits(model, history_df)


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a naive Bayes model on category indexes, save it and return its parameters."""
    training_set = _unmaterialized_training_set(spark, data_dir)
    save_model(
        spark,
        naive_bayes.fit_naive_bayes(training_set),
        new_work_path(spark, "bayes-model"),
    )
    return naive_bayes.fit_index_parameters(training_set)


NAIVE_BAYES_PARAMETERS_SQL = f"WITH {_NAIVE_BAYES_SQL} FROM parameters"


def naive_bayes_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a naive Bayes model, then score the bid requests with it."""
    model_path = new_work_path(spark, "bayes-model")
    save_model(
        spark,
        naive_bayes.fit_naive_bayes(_unmaterialized_training_set(spark, data_dir)),
        model_path,
    )
    requests_df = clean_batch(
        read_table(spark, data_dir, "bid_requests"), keep=["request_id"]
    )
    label = predicted_label(col("prediction")).alias("label")
    scored_df = load_model(spark, model_path).model.score(requests_df)
    return scored_df.select("request_id", "probability", label)


NAIVE_BAYES_SCORE_REQUESTS_SQL = f"""
WITH {_NAIVE_BAYES_SQL},
{sql.row_id_cte("requests", "bid_requests")},
{sql.cleaned_cte("cleaned", "requests", "requests")},
{sql.naive_bayes_margins("cleaned")}
SELECT request_id, 1 / (1 + exp(-margin)) AS probability, margin > 0 AS label
FROM margins JOIN requests USING (row_id)
"""


def decision_tree_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on ten PCA components and score both splits, adding each row's leaf."""
    history_df, training_set = prepare_holdout(spark, data_dir)
    return _score_splits(fit_tree(training_set), history_df, "leaf")


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree and return each node's rule, split and split feature importance."""
    return fit_tree(prepare_holdout(spark, data_dir).training).rules()


def holdout_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate the four classifiers using the same train/test split."""
    history_df, training_set = prepare_holdout(spark, data_dir)
    classifiers = {name: selection.CLASSIFIERS[name] for name in _COMPARED_MODELS}
    return selection.compare_on_holdout(
        training_set, to_train_test(history_df).test, classifiers
    ).selectExpr(
        "model_name",
        "n_rows AS test_rows",
        "n_clicks AS test_clicks",
        *CONFUSION_CELLS,
        "accuracy",
        "recall",
        "weighted_f1",
        "roc_area",
    )


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three penalties on three folds of the train split and save the best model."""
    train_df = materialize(to_train_test(load_split_history(spark, data_dir)).train)
    cv_result = selection.cross_validate(
        train_df, read_vocabulary(spark, data_dir), _CANDIDATE_PENALTIES
    )
    save_model(spark, cv_result.model, new_work_path(spark, "tuned-model"))
    return cv_result.folds


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the main model week by week, retraining on all preceding weeks each time."""
    impressions_df = read_table(spark, data_dir, "impressions")
    return selection.weekly_backtest(impressions_df, read_vocabulary(spark, data_dir))


def _unmaterialized_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Return the train split unmaterialized, for models that only need the dictionaries."""
    train_df = to_train_test(load_split_history(spark, data_dir)).train
    return TrainingSet(train_df, read_vocabulary(spark, data_dir))


def _score_splits(model: ClickModel, df: DataFrame, *extra_cols: str) -> DataFrame:
    scored_df = model.score(df)
    return scored_df.select(
        "row_id", "split_part", "label", *extra_cols, "probability", "prediction"
    )

"""Model selection and evaluation: holdout comparison, cross-validation and backtesting."""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickloom.functions.times import utc_week
from clickloom.models.base import ClickModel, TrainingSet
from clickloom.models.folds import in_folds
from clickloom.models.logistic import (
    fit_one_hot_logistic,
    fit_scaled_logistic,
    fit_sparse_logistic,
)
from clickloom.models.naive_bayes import fit_naive_bayes
from clickloom.models.scorecard import Scorecard
from clickloom.models.tree import fit_tree
from clickloom.operators.cleaning import clean, fit_cleaning_statistics
from clickloom.operators.curves import (
    curve_count_aggregates,
    roc_area,
    build_score_curve,
)
from clickloom.operators.frequencies import filter_not_null
from clickloom.operators.metrics import confusion_counts, with_metrics
from clickloom.operators.parallelism import run_concurrently, ensure_min_partitions
from clickloom.operators.pinning import materialize, temporarily_stored
from clickloom.sources.tables import create_local_dataframe
from clickloom.vocabulary import TagVocabulary

Classifier = Callable[[TrainingSet], ClickModel]

CLASSIFIERS: dict[str, Classifier] = {
    "logistic_onehot": fit_one_hot_logistic,
    "logistic_scaled": fit_scaled_logistic,
    "logistic_elastic_net": fit_sparse_logistic,
    "naive_bayes": fit_naive_bayes,
    "decision_tree_pca": fit_tree,
}

_FOLDS_SCHEMA = (
    "candidate int, fold int, penalty double, fold_rows bigint, fold_clicks bigint,"
    " roc_area double, chosen boolean"
)
_WEEK_SCORES_SCHEMA = "week_start string, train_rows bigint, label int, score double"


class CrossValidation(NamedTuple):
    """Metrics per candidate and fold, the best penalty, and the model refit on all rows."""

    folds: DataFrame
    penalty: float
    model: Scorecard


def compare_on_holdout(
    training: TrainingSet, test_df: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Return unweighted test-set confusion counts, metrics and ``roc_area`` per ``model_name``."""

    def fit_and_score(name: str) -> DataFrame:
        scored = (
            classifiers[name](training)
            .score(test_df)
            .withColumn("model_name", lit(name))
        )
        return materialize(
            scored.selectExpr("model_name", "label", "prediction", "margin AS score")
        )

    spark, by = test_df.sparkSession, ["model_name"]
    scores = reduce(
        DataFrame.union, run_concurrently(spark, fit_and_score, classifiers)
    )
    auc_df = (
        build_score_curve(scores, by).groupBy(*by).agg(roc_area().alias("roc_area"))
    )
    names = create_local_dataframe(
        spark, [(name,) for name in classifiers], "model_name string"
    )
    counts = names.join(confusion_counts(scores, by), by, "left").fillna(0)
    return with_metrics(counts).join(auc_df, by, "left")


def cross_validate(
    cleaned: DataFrame,
    vocabulary: TagVocabulary,
    penalties: Sequence[float],
    n_folds: int = 3,
) -> CrossValidation:
    """Select the main model's penalty by mean ROC AUC, preferring the larger penalty on ties.

    Rows are assigned to folds by their split ``bucket`` modulo ``n_folds``. Values that occur only
    in the validation fold are treated as unseen.
    """
    spark = cleaned.sparkSession
    with in_folds(cleaned, vocabulary, n_folds) as folds:

        def score_fold(fold: int) -> DataFrame:
            return folds.held_out_scores(fold, penalties).withColumn("fold", lit(fold))

        scores = reduce(
            DataFrame.union, run_concurrently(spark, score_fold, range(n_folds))
        )
        results, best = _choose_penalty(scores, penalties, n_folds)
        return CrossValidation(
            create_local_dataframe(spark, results, _FOLDS_SCHEMA), best, folds.fit(best)
        )


def _choose_penalty(
    scores: DataFrame, penalties: Sequence[float], n_folds: int
) -> tuple[list[tuple], float]:
    """Return the metrics for each candidate and fold, and the best penalty."""
    by = ["number", "fold"]
    metric_rows = (
        build_score_curve(scores, by)
        .groupBy(*by)
        .agg(*curve_count_aggregates(), roc_area())
        .collect()
    )
    results = {(index, fold): metrics for index, fold, *metrics in metric_rows}

    def selection_key(index: int) -> tuple[float, float]:
        aucs = [
            auc
            for (i, _), (*_, auc) in results.items()
            if i == index and auc is not None
        ]
        return fmean(aucs) if aucs else 0.0, penalties[index]

    best_index = max(range(len(penalties)), key=selection_key)
    fold_results = [
        (
            index + 1,
            fold,
            penalty,
            *results.get((index, fold), (0, 0, None)),
            index == best_index,
        )
        for index, penalty in enumerate(penalties)
        for fold in range(n_folds)
    ]
    return fold_results, penalties[best_index]


def weekly_backtest(impressions: DataFrame, vocabulary: TagVocabulary) -> DataFrame:
    """Return the main model's ROC AUC for each UTC week after the first.

    Training uses an expanding window: cleaning statistics, category indexes and weights are all
    fitted on the preceding weeks only.
    """
    spark = impressions.sparkSession
    valid_df = filter_not_null(impressions, "os")
    weeks = sorted(
        row[0] for row in valid_df.select(utc_week("received_at")).distinct().collect()
    )

    def score_week(week_start: date) -> DataFrame:
        start = datetime.combine(week_start, time(), UTC)
        received = col("received_at")
        train_df = valid_df.where(received < start)
        test_df = valid_df.where(
            (received >= start) & (received < start + timedelta(weeks=1))
        )
        statistics = fit_cleaning_statistics(train_df)
        with temporarily_stored(
            clean(ensure_min_partitions(train_df), statistics)
        ) as cleaned:
            model = fit_one_hot_logistic(TrainingSet(cleaned, vocabulary))
        scored = model.with_margin(clean(test_df, statistics), "score")
        key_exprs = (
            f"'{week_start}' AS week_start",
            f"{statistics.n_rows}L AS train_rows",
        )
        return materialize(scored.selectExpr(*key_exprs, "label", "score"))

    by = ["week_start", "train_rows"]
    empty_df = create_local_dataframe(spark, [], _WEEK_SCORES_SCHEMA)
    scores = reduce(
        DataFrame.union, run_concurrently(spark, score_week, weeks[1:]), empty_df
    )
    metrics = (
        build_score_curve(scores, by)
        .groupBy(*by)
        .agg(*curve_count_aggregates(), roc_area())
    )
    return metrics.toDF(*by, "test_rows", "test_clicks", "roc_area")

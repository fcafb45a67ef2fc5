"""Online learning jobs that update models from a stream of labelled impressions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_append, col, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.fields import click_label, interest_tags
from clickloom.functions.literals import constant
from clickloom.models.descent import take_descent_step
from clickloom.models.naive_bayes import with_log_probabilities
from clickloom.models.persistence import has_model, load_model, save_model
from clickloom.models.scorecard import Scorecard
from clickloom.operators.cleaning import RAW_COLUMNS, clean
from clickloom.operators.columns import select_required
from clickloom.operators.frequencies import filter_not_null
from clickloom.operators.parallelism import ensure_min_partitions
from clickloom.operators.statistics import (
    PARTIAL_AGGREGATE_SCHEMA,
    CleaningStatistics,
    add_tallies,
    compute_partial_aggregates,
)
from clickloom.sources.merged_table import MergedTable
from clickloom.streaming.aggregates import RunningCounts
from clickloom.streaming.base import StreamJob
from clickloom.vocabulary import TagVocabulary

log = logging.getLogger(__name__)

# Round the mean price: it is used as a category, and its last digits depend on summation order.
_MEAN_DIGITS = 6


class TagNaiveBayes(RunningCounts):
    """Incremental Naive Bayes on the interest flags, equivalent to a batch fit on all rows seen."""

    inputs = ("os", "interests", "label")
    schema = (
        "label int, tag string, n_rows bigint, class_rows bigint,"
        " log_prior double, log_theta double"
    )
    keys = ("label", "tag")
    counts = ("n_rows", "class_rows")

    def __init__(self, spark: SparkSession, folder: str, vocabulary: TagVocabulary):
        super().__init__(spark, folder)
        self._vocabulary = vocabulary

    def count(self, batch_df: DataFrame) -> DataFrame:
        # Add one null sentinel tag per row. Its count is the class size, replicated to every tag.
        tags_with_sentinel = array_append(
            interest_tags("interests"), lit(None).cast("string")
        )
        label_tags = filter_not_null(batch_df, "os").select(
            click_label(col("label")).alias("label"),
            explode(tags_with_sentinel).alias("seen"),
        )
        observed_tag = col("seen")
        target_tags = when(
            observed_tag.isNull(), constant(self._vocabulary.tags, "array<string>")
        ).when(self._vocabulary.knows(observed_tag), array(observed_tag))
        counts = (
            label_tags.groupBy("label", "seen")
            .count()
            .withColumn("tag", explode(target_tags))
        )
        return counts.selectExpr(
            *self.keys,
            "IF(seen IS NULL, 0, count) AS n_rows",
            "IF(seen IS NULL, count, 0) AS class_rows",
        )

    def derive(self, totals: DataFrame) -> DataFrame:
        return with_log_probabilities(totals, "tag", "n_rows")


class BayesianLogisticUpdater(StreamJob):
    """Applies a Bayesian update to a logistic scorecard for each micro-batch.

    Each weight has a ``precision`` that measures its accumulated evidence. A batch's update is
    regularised by that precision and then increases it, so weights of frequent categories
    stabilise while new and rare ones still adapt quickly (Chapelle, Manavoglu and Rosales, 2014).
    A ``decay_factor`` below 1 discounts past evidence by that factor per batch, to handle drift.

    Batches are cleaned with ``statistics`` if given, otherwise with running statistics.

    Each batch saves a new version to ``model_path``, a standard model directory usable for scoring.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial: Scorecard,
        statistics: CleaningStatistics | None = None,
        zone: str = "UTC",
        prior_precision: float = 10.0,
        decay_factor: float = 1.0,
    ):
        super().__init__(spark, folder)
        self._initial = initial
        self._statistics = statistics
        self._zone = zone
        self._prior_precision = prior_precision
        self._memory = decay_factor
        self._tallies = MergedTable(
            spark, self.path("tallies"), PARTIAL_AGGREGATE_SCHEMA, add_tallies
        )
        self.model_path = self.path("model")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        labelled = select_required(stream, [*RAW_COLUMNS, "label"])
        return labelled.writeStream.foreachBatch(self._learn)

    def result(self) -> DataFrame:
        """Return the current weights, each with its precision and training count (``n_rows``)."""
        return self.model().weights

    def model(self) -> Scorecard:
        """Return the latest saved model, or the initial model if none has been saved."""
        if has_model(self.spark, self.model_path):
            return load_model(self.spark, self.model_path).model
        prior_exprs = (f"{self._prior_precision}D AS precision", "0L AS n_rows")
        weights = self._initial.weights.selectExpr(
            "feature", "category", "weight", *prior_exprs
        )
        return Scorecard(weights, self._initial.vocabulary, self._initial.threshold)

    def _learn(self, impressions: DataFrame, batch_id: int) -> None:
        model, prior = self.model(), self._prior_precision
        if model.notes.get("batch_id") == batch_id:
            return
        decayed_precision = prior + self._memory * (col("precision") - prior)
        decayed_model = Scorecard(
            model.weights.withColumn("precision", decayed_precision), model.vocabulary
        )
        statistics = self._statistics or self._statistics_so_far(impressions, batch_id)
        step = take_descent_step(
            clean(ensure_min_partitions(impressions), statistics, zone=self._zone),
            decayed_model,
            prior,
        )
        metadata = {"batch_id": batch_id}
        updated_model = Scorecard(
            step.weights, model.vocabulary, model.threshold, metadata
        )
        save_model(self.spark, updated_model, self.model_path, statistics, self._zone)
        log.info(
            "batch %d: objective %.6g, down from %.6g",
            batch_id,
            step.objective_after,
            step.objective_before,
        )

    def _statistics_so_far(
        self, impressions: DataFrame, batch_id: int
    ) -> CleaningStatistics:
        self._tallies.merge(str(batch_id), compute_partial_aggregates(impressions))
        statistics = CleaningStatistics.from_tallies(self._tallies.read())
        return statistics.rounded(_MEAN_DIGITS)

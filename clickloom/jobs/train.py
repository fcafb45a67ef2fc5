"""Training job that fits, saves and evaluates a model on JSON files of labelled impressions."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickloom.defaults import MIN_CATEGORY_ROWS
from clickloom.errors import InputError
from clickloom.jobs.ingest import parsed_feed
from clickloom.models.base import TrainingSet
from clickloom.models.persistence import save_model
from clickloom.models.selection import CLASSIFIERS
from clickloom.operators.cleaning import clean, fit_cleaning_statistics
from clickloom.operators.metrics import CONFUSION_CELLS, confusion_counts, with_metrics
from clickloom.operators.pinning import checkpoint, scratch_tables
from clickloom.operators.splitting import to_train_test, split_at_random, with_split
from clickloom.sources.json_feed import FIELD_TYPES, MODEL_FIELDS, open_feed
from clickloom.vocabulary import TagVocabulary

log = logging.getLogger(__name__)

_REQUIRED_FIELDS = (*MODEL_FIELDS, "label")


@dataclass(frozen=True)
class TrainingReport:
    """Row counts for a training run, and a single row of test set ``metrics``."""

    rows_read: int
    rows_cleaned: int
    train_rows: int
    metrics: DataFrame

    def summary(self) -> DataFrame:
        """Return the key counts and metrics as a single row."""
        return self.metrics.select(
            lit(self.rows_read).cast("bigint").alias("rows_read"),
            lit(self.train_rows).cast("bigint").alias("train_rows"),
            col("n_rows").alias("test_rows"),
            col("n_clicks").alias("test_clicks"),
            *CONFUSION_CELLS,
            "accuracy",
            "weighted_precision",
            "recall",
            "weighted_f05",
            "weighted_f1",
        )


def train(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    classifier: str = "logistic_onehot",
    vocabulary: TagVocabulary | None = None,
    *,
    split_key: str | None = "impression_id",
    min_os_rows: int = MIN_CATEGORY_ROWS,
    zone: str = "UTC",
) -> TrainingReport:
    """Clean the records, fit a classifier on 80% of them, save it and evaluate it on the rest.

    Records are split by ``split_key``, so duplicate deliveries of an impression end up in the same
    split. Pass None to split randomly if the feed has no such field. Cleaning statistics are
    computed over all records and saved with the model.
    """
    if classifier not in CLASSIFIERS:
        raise InputError(
            f"unknown classifier {classifier}; choose from {', '.join(CLASSIFIERS)}"
        )
    keys = [split_key] if split_key else []
    if split_key and (split_key not in FIELD_TYPES or split_key in _REQUIRED_FIELDS):
        raise InputError(f"{split_key} is not a field that records can be split by")
    vocabulary = TagVocabulary() if vocabulary is None else vocabulary

    fields = (*_REQUIRED_FIELDS, *keys)
    source = open_feed(spark, input_path)
    with scratch_tables() as persist:
        with parsed_feed(source.lines, fields, (), fields, source.partitions) as feed:
            statistics = fit_cleaning_statistics(feed.records, min_os_rows)
            df = clean(feed.records, statistics, keys, zone)
            df = with_split(df, *keys) if keys else split_at_random(df).labelled()
            split = to_train_test(persist(df))

        training_set = TrainingSet(split.train, vocabulary)
        if not training_set.n_rows:
            raise InputError(
                f"cleaning and splitting {input_path} left no rows to train on"
            )
        model = CLASSIFIERS[classifier](training_set)
        save_model(spark, model, model_path, statistics, zone)
        metrics = checkpoint(with_metrics(confusion_counts(model.score(split.test))))
    log.info("results on the test part: %s", metrics.first().asDict())
    return TrainingReport(feed.n_lines, statistics.n_rows, training_set.n_rows, metrics)

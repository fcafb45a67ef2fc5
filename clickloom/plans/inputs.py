"""Input loading and preparation shared by multiple queries."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.fields import interest_tags
from clickloom.models.base import TrainingSet
from clickloom.models.scorecard import Scorecard
from clickloom.operators.cleaning import clean, fit_cleaning_statistics
from clickloom.operators.parallelism import ensure_min_partitions
from clickloom.operators.pinning import materialize
from clickloom.operators.splitting import to_train_test, with_split
from clickloom.sources.tables import read_table, read_vocabulary


class Holdout(NamedTuple):
    """All cleaned impressions with their ``split_part``, and the training set built from them."""

    rows: DataFrame
    training: TrainingSet


def load_tagged_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw impressions and parse ``interests`` into an array of tags."""
    impressions_df = read_table(spark, data_dir, "impressions")
    return impressions_df.withColumn("interests", interest_tags("interests"))


def load_cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the impressions using statistics fitted on them, keeping ``row_id``."""
    df = read_table(spark, data_dir, "impressions")
    return clean(
        ensure_min_partitions(df, "row_id"),
        fit_cleaning_statistics(df),
        keep=["row_id"],
    )


def load_split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned impressions and add the ``bucket`` and ``split_part`` columns."""
    return with_split(load_cleaned_history(spark, data_dir), "row_id")


def prepare_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Clean, split and materialize the impressions, since training reads them multiple times."""
    split_df = materialize(load_split_history(spark, data_dir))
    return Holdout(
        split_df,
        TrainingSet(to_train_test(split_df).train, read_vocabulary(spark, data_dir)),
    )


def load_served_model(spark: SparkSession, data_dir: str) -> Scorecard:
    """Load the saved logistic regression model from the ``model_weights`` table."""
    weights_df = read_table(spark, data_dir, "model_weights")
    return Scorecard.from_table(weights_df, read_vocabulary(spark, data_dir))

"""Base class and training data handling shared by all click models."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clickloom.functions.numbers import binarize
from clickloom.operators.categories import INTERCEPT, aggregate_by_category
from clickloom.operators.cleaning import FEATURE_COLUMNS
from clickloom.operators.indexing import CategoryIndex
from clickloom.operators.pinning import observe, stored_in_parts
from clickloom.vocabulary import TagVocabulary

# Each training iteration is a Spark job. Below this size, task overhead outweighs the speedup.
_MIN_ROWS_PER_TASK = 50_000

# Training caches rows at about 200 bytes each. Larger tasks would spill and be slow to retry.
MAX_ROWS_PER_TASK = 2_000_000


class ClickModel(ABC):
    """Base class for models that predict a click probability for cleaned rows."""

    vocabulary: TagVocabulary
    threshold: float

    @abstractmethod
    def with_probability(self, cleaned: DataFrame) -> DataFrame:
        """Add ``probability`` and its log-odds, ``margin``, which doesn't saturate at extremes."""

    def score(self, cleaned: DataFrame) -> DataFrame:
        """Add ``probability``, ``margin`` and a 0/1 ``prediction``."""
        prediction = binarize(col("probability"), self.threshold)
        return self.with_probability(cleaned).withColumn("prediction", prediction)


class TrainingSet:
    """Cleaned rows and their category index, reusable across model fits.

    The rows are scanned multiple times, so they should be materialized or cheap to recompute.
    """

    def __init__(self, cleaned: DataFrame, vocabulary: TagVocabulary):
        self.rows = cleaned.select(*FEATURE_COLUMNS, "interests", "label")
        self.vocabulary = vocabulary
        counts_df, totals = observe(
            aggregate_by_category(
                self.rows, FEATURE_COLUMNS, vocabulary, {"n_clicks": col("label")}
            ),
            n_rows=f"sum(IF(feature = '{INTERCEPT}', n_rows, 0))",
            n_clicks=f"sum(IF(feature = '{INTERCEPT}', n_clicks, 0))",
        )
        self.index = CategoryIndex.from_counts(counts_df, FEATURE_COLUMNS, vocabulary)
        self.n_rows: int = totals.get["n_rows"]
        self.n_clicks: int = totals.get["n_clicks"]

    @property
    def only_class(self) -> int | None:
        """The label shared by all rows, or None if both classes are present."""
        return None if 0 < self.n_clicks < self.n_rows else int(self.n_clicks > 0)

    @property
    def n_tasks(self) -> int:
        """Tasks per iteration: one per core the data can keep busy, or more to limit task size."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        useful_parallelism = min(self.n_rows // _MIN_ROWS_PER_TASK + 1, n_cores)
        return max(useful_parallelism, self._fewest_tasks)

    @contextmanager
    def stored_in_tasks(
        self,
        encoded_df: DataFrame,
        read_as: StructType | None = None,
        share: float = 1.0,
    ) -> Iterator[DataFrame]:
        """Materialize encoded rows for the ``with`` block, partitioned so tasks need no shuffle.

        ``share`` is the fraction of the training rows in ``encoded_df`` and scales the task count.
        """
        min_partitions = math.ceil(share * self._fewest_tasks)
        rows_per_file = MAX_ROWS_PER_TASK // 2
        with stored_in_parts(
            encoded_df, min_partitions, rows_per_file, read_as
        ) as stored_df:
            yield self.in_tasks(stored_df, share)

    def in_tasks(self, encoded_df: DataFrame, share: float = 1.0) -> DataFrame:
        """Return the materialized rows in roughly :attr:`n_tasks` partitions of bounded size."""
        n_partitions = encoded_df.rdd.getNumPartitions()
        n_tasks = math.ceil(share * self.n_tasks) or 1
        if n_partitions < share * self._fewest_tasks:
            return encoded_df.repartition(n_tasks)
        # Coalescing only some of the partitions would double the runtime of the slowest task.
        return (
            encoded_df.coalesce(n_tasks) if n_partitions >= 2 * n_tasks else encoded_df
        )

    @property
    def _fewest_tasks(self) -> int:
        """The minimum task count. Targets half the row limit per partition to allow for skew."""
        return math.ceil(2 * self.n_rows / MAX_ROWS_PER_TASK)

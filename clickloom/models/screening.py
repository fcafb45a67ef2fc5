"""Safe feature screening: fit the sparse model without categories whose weight is provably 0.

Regardless of the other weights, a category's loss gradient is bounded by its weighted click count
in one direction and its weighted non-click count in the other. If the L1 penalty exceeds both
bounds, its optimal weight is 0, so excluding it leaves the optimum unchanged. No rows are dropped.

The number of retained categories is bounded independently of the row count. Encoding therefore
needs no shuffle, and each pass aggregates a small gradient however many distinct prices there are.
"""

from copy import copy
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, isnull, least, lit

from clickloom.defaults import CLICK_WEIGHT
from clickloom.models.base import TrainingSet
from clickloom.models.elimination import Objective, total_class_weight
from clickloom.models.packed import PackedDesign
from clickloom.operators.indexing import CategoryIndex, index_name


def max_retained_categories(l1: float) -> float:
    """Return an upper bound on the number of categories retained per feature.

    Each retained category has more than ``l1**2 / (1 + l1**2)`` of the total sample weight.
    """
    return 1 + 1 / l1**2


class ScreenedDesign(PackedDesign):
    """A packed design over the retained categories, valid for L1 penalties of at least ``l1``."""

    def __init__(self, training: TrainingSet, l1: float):
        index = training.index
        is_excluded = _is_screened_out(training, l1)
        self._left_out = index.table.where(is_excluded)
        retained = index.table.where(~is_excluded).withColumnRenamed(
            "value_index", "full_index"
        )
        retained_index = CategoryIndex.from_counts(
            retained, index.columns, index.vocabulary
        )
        screened_training = copy(training)
        screened_training.index = _ScreenedIndex(retained_index)
        super().__init__(screened_training)

    def _shared_table(self, shared: np.ndarray) -> DataFrame:
        retained_weights = super()._shared_table(shared).drop("value_index")
        zero_weights = self._left_out.withColumn("weight", lit(0.0))
        return zero_weights.unionByName(
            retained_weights.withColumnRenamed("full_index", "value_index")
        )


class _ScreenedIndex(CategoryIndex):
    """A category index that maps all screened-out values to one bucket, just before the null index.

    The bucket has a row count of 0, so the optimiser leaves its weight at 0.
    """

    def __init__(self, kept: CategoryIndex):
        value_index = col("value_index") + isnull("category").cast("int")
        table = kept.table.withColumn("value_index", value_index)
        super().__init__(table, kept.columns, kept.vocabulary)

    def encode(
        self, rows: DataFrame, unseen: Literal["keep", "error"] = "keep"
    ) -> DataFrame:
        index_columns = {
            index_name(c): least(
                index_name(c), self.n_values(c) - isnotnull(c).cast("int")
            )
            for c in self.columns
        }
        return super().encode(rows, unseen).withColumns(index_columns)


def _is_screened_out(training: TrainingSet, l1: float) -> Column:
    """Build a predicate for non-null column categories whose weight the L1 penalty forces to 0."""
    objective = Objective.of_rows(training.n_rows, training.n_clicks, 0.0, l1)
    total_weight = objective.total_weight
    weighted_count = total_class_weight(col("n_rows"), col("n_clicks"))
    weighted_clicks = CLICK_WEIGHT * col("n_clicks")
    variance = (
        weighted_count
        * (total_weight - weighted_count)
        / (total_weight**2 - objective.total_squared_weight)
    )
    gradient_bound = (
        greatest(weighted_clicks, weighted_count - weighted_clicks) / total_weight
    )
    is_column_category = col("feature").isin(*training.index.columns) & isnotnull(
        "category"
    )
    return is_column_category & (gradient_bound * gradient_bound < l1**2 * variance)

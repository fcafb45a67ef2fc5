"""Fit the one-hot logistic model when one feature, such as price, has millions of distinct values.

Each row has exactly one value of this high-cardinality feature. With all other weights fixed, each
value's weight is therefore a one-dimensional problem over that value's rows. Rows are encoded and
grouped by value once. On every pass, each task solves for the weights of its *local* values and
then discards them, so only the *shared* weights are ever broadcast or aggregated: those of the
other features and of values with too many rows for one group. The optimum matches the full model's.

Each pass scans the materialized groups and aggregates one gradient, with no writes or joins.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from clickloom.defaults import CLICK_WEIGHT, NO_CLICK_WEIGHT
from clickloom.errors import InputError
from clickloom.functions.literals import build_map_lookup
from clickloom.models.base import TrainingSet
from clickloom.models.quasi_newton import OptimizationResult, minimize_standardised
from clickloom.operators.categories import FLAG_OFF, FLAG_ON, INTERCEPT
from clickloom.operators.indexing import index_name
from clickloom.operators.pinning import checkpoint
from clickloom.operators.shipping import ship_package

# Values with more rows than this get a shared weight, subject to MAX_SHARED_WEIGHTS.
MAX_GROUP_ROWS = 10_000
MAX_SHARED_WEIGHTS = 4_000_000

_MAX_LOCAL_STEPS = 60
_LOCAL_TOLERANCE = 1e-9
_LOSS_INDEX = -1


@dataclass(frozen=True)
class Objective:
    """Weighted mean loss, with penalties scaled by each indicator's standard deviation."""

    total_weight: float
    total_squared_weight: float
    l2: float
    l1: float

    @classmethod
    def of_rows(cls, n_rows: int, n_clicks: int, l2: float, l1: float) -> Self:
        sum_of_squares = CLICK_WEIGHT**2 * n_clicks + NO_CLICK_WEIGHT**2 * (
            n_rows - n_clicks
        )
        return cls(total_class_weight(n_rows, n_clicks), sum_of_squares, l2, l1)

    def deviation(self, weighted_counts: np.ndarray) -> np.ndarray:
        """Return each indicator's unbiased weighted standard deviation from its weighted count."""
        return self._unbiased(weighted_counts * (self.total_weight - weighted_counts))

    def deviation_of_numbers(
        self, sums: np.ndarray, sums_of_squares: np.ndarray
    ) -> np.ndarray:
        """Like :meth:`deviation` for numeric features, from weighted sums and sums of squares."""
        return self._unbiased(self.total_weight * sums_of_squares - sums**2)

    def _unbiased(self, numerator: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(numerator, 0)
            / (self.total_weight**2 - self.total_squared_weight)
        )


class SearchResult(NamedTuple):
    shared: np.ndarray
    objective: Objective
    minimum: OptimizationResult


class _GroupBatch:
    """A batch of materialized groups and its optimal local weights for the given shared weights."""

    def __init__(self, batch: pa.RecordBatch, shared: np.ndarray, objective: Objective):
        rows = batch["rows"].flatten()
        self._group = batch["rows"].value_parent_indices().to_numpy()
        self._label = rows.field("label").to_numpy()
        self._row = rows.field("places").value_parent_indices().to_numpy()
        self._place = rows.field("places").flatten().to_numpy()
        self._weight = total_class_weight(1, self._label) / objective.total_weight
        self._offset = np.bincount(self._row, shared[self._place])

        weighted_counts = total_class_weight(
            np.bincount(self._group), np.bincount(self._group, self._label)
        )
        std = objective.deviation(weighted_counts) * np.asarray(
            batch["value_index"].is_valid()
        )
        self._l2 = objective.l2 * std**2
        self._l1 = objective.l1 * std
        self.local = self._solve(is_free=std > 0)

    def loss(self) -> float:
        margin = self._offset + self.local[self._group]
        penalty = self._l2 @ self.local**2 / 2 + self._l1 @ np.abs(self.local)
        return self._weight @ (np.logaddexp(0, margin) - self._label * margin) + penalty

    def add_gradient(self, gradient: np.ndarray) -> None:
        residuals = self._weight * (self._probability(self.local) - self._label)
        np.add.at(gradient, self._place, residuals[self._row])

    def _probability(self, local_weights: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((self._offset + local_weights[self._group]) / 2)) / 2

    def _solve(self, is_free: np.ndarray) -> np.ndarray:
        """Solve all groups with vectorized Newton steps, falling back to bisection on overshoot."""
        magnitude = low = np.zeros(len(is_free))
        high = np.full(len(is_free), np.inf)
        gradient, hessian = self._derivatives(magnitude)
        sign = -np.sign(gradient) * (is_free & (np.abs(gradient) > self._l1))
        for _ in range(_MAX_LOCAL_STEPS):
            derivative = (
                sign * gradient + self._l2 * magnitude + self._l1 * np.abs(sign)
            )
            low = np.where(derivative < 0, magnitude, low)
            high = np.where(derivative > 0, magnitude, high)
            step = np.minimum(
                -derivative / (hessian + self._l2 + np.finfo(float).tiny), magnitude + 2
            )
            if np.abs(step).max() < _LOCAL_TOLERANCE:
                break
            magnitude = np.where(
                np.abs(step) <= (high - low) / 2, magnitude + step, (low + high) / 2
            )
            gradient, hessian = self._derivatives(sign * magnitude)
        return sign * magnitude

    def _derivatives(self, local_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probability = self._probability(local_weights)
        return (
            np.bincount(self._group, self._weight * (probability - self._label)),
            np.bincount(self._group, self._weight * probability * (1 - probability)),
        )


class EliminationDesign:
    """Layout of the shared weights: each column's values, one gain per tag, then the intercept.

    A tag's gain is the difference between its on and off weights. At the optimum these are equal
    and opposite, each half of the gain, so the gain's L2 penalty is half the usual one.
    """

    def __init__(self, training: TrainingSet):
        self._training = training
        self._index = index = training.index
        self._wide = max(index.columns, key=index.n_values)
        sizes = {column: index.n_values(column) + 1 for column in index.columns}
        sizes |= dict.fromkeys([*index.vocabulary, INTERCEPT], 1)
        capacity = MAX_SHARED_WEIGHTS - sum(sizes.values()) + index.n_values(self._wide)
        if capacity < 0:
            raise InputError(
                f"the features besides {self._wide} have too many values to fit"
            )

        is_wide = (col("feature") == self._wide) & isnotnull("category")
        n_frequent = self._n_shared(index.table.where(is_wide), capacity)
        self._local = range(n_frequent, index.n_values(self._wide))
        sizes[self._wide] -= len(self._local)
        self._starts = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
        self._size = sum(sizes.values())
        self._gains = slice(self._size - 1 - len(index.vocabulary), self._size - 1)

        value_index = col("value_index")
        offset = (
            when(is_wide & (value_index >= n_frequent), None)
            .when(col("feature") == self._wide, least(value_index, lit(n_frequent)))
            .when(col("feature").isin(*index.columns), value_index)
            .otherwise(0)
        )
        is_tag = index.vocabulary.knows(col("feature"))
        tag_factor = build_map_lookup({FLAG_ON: 0.5, FLAG_OFF: -0.5}, "double")(
            col("category")
        )
        self._terms = index.table.withColumns(
            {
                "place": build_map_lookup(self._starts, "int")(col("feature")) + offset,
                "factor": when(is_tag, zeroifnull(tag_factor)).otherwise(1.0),
            }
        )

    def groups(self) -> DataFrame:
        """Group the encoded ``rows`` by local ``value_index``.

        Every other row becomes a single-row group with a null ``value_index``.
        """
        index = self._index
        value_index = col(index_name(self._wide))
        is_local = (value_index >= self._local.start) & (value_index < self._local.stop)
        offsets = {column: col(index_name(column)) for column in index.columns}
        offsets[self._wide] = when(
            ~is_local, least(value_index, lit(self._local.start))
        )
        offsets[INTERCEPT] = lit(0)
        tag_indices = index.vocabulary.positions_in("interests")
        weight_indices = concat(
            array_compact(
                array(*(i + self._starts[name] for name, i in offsets.items()))
            ),
            transform(tag_indices, lambda tag_index: tag_index + self._gains.start),
        )
        encoded_df = index.encode(self._training.rows).select(
            when(is_local, value_index).alias("value_index"),
            struct("label", weight_indices.alias("places")).alias("row"),
        )
        local_df = (
            encoded_df.dropna()
            .groupBy("value_index")
            .agg(collect_list("row").alias("rows"))
        )
        return local_df.union(
            encoded_df.where(isnull("value_index")).withColumn("row", array("row"))
        )

    def search(
        self,
        groups: DataFrame,
        l2: float,
        l1: float,
        tolerance: float,
        max_iterations: int,
        start: np.ndarray | None = None,
    ) -> SearchResult:
        """Optimize the shared weights over the materialized :meth:`groups`.

        Returns the weights along with the optimizer's result. As in ``pyspark.ml``, indicators are
        centred and standardised. Pass ``start`` to warm-start from an earlier solution.
        """
        n_rows, n_clicks = self._counts[:, -1].tolist()
        objective = Objective.of_rows(n_rows, n_clicks, l2, l1)
        weighted_counts = total_class_weight(*self._counts[:, :-1])
        l2_penalties = np.full(len(weighted_counts), l2)
        l2_penalties[self._gains] /= 2
        shared, result = minimize_standardised(
            lambda weights: self._evaluate(groups, weights, objective),
            (
                intercept_only_weights(self._size, n_rows, n_clicks)
                if start is None
                else start
            ),
            (
                weighted_counts / objective.total_weight,
                objective.deviation(weighted_counts),
            ),
            (l2_penalties, l1),
            tolerance,
            max_iterations,
        )
        return SearchResult(shared, objective, result)

    def _n_shared(self, values_df: DataFrame, capacity: int) -> int:
        """Return how many values of the highest-cardinality feature get a shared weight."""
        return min(capacity, values_df.where(col("n_rows") > MAX_GROUP_ROWS).count())

    def _evaluate(
        self, groups: DataFrame, shared: np.ndarray, objective: Objective
    ) -> tuple[float, np.ndarray]:
        def add_batch(
            batch: pa.RecordBatch, weights: np.ndarray, gradient: np.ndarray
        ) -> float:
            group_batch = _GroupBatch(batch, weights, objective)
            group_batch.add_gradient(gradient)
            return group_batch.loss()

        return loss_and_gradient(groups, shared, add_batch)

    @cached_property
    def _counts(self) -> np.ndarray:
        """Row counts (first row) and click counts (second row) for each shared weight."""
        terms_df = self._terms.where("place IS NOT NULL AND factor > 0")
        indices, *counts = map(
            np.asarray, terms_df.select("place", "n_rows", "n_clicks").toArrow()
        )
        return np.array([np.bincount(indices, count, self._size) for count in counts])

    def weight_table(self, groups: DataFrame, result: SearchResult) -> DataFrame:
        """Return the category index table with a fitted ``weight`` column."""
        shared = result.shared
        objective = result.objective

        def solve_local(
            batches: Iterable[pa.RecordBatch], weights: np.ndarray
        ) -> Iterator[dict]:
            for batch in batches:
                local_weights = _GroupBatch(batch, weights, objective).local
                yield {"value_index": batch["value_index"], "weight": local_weights}

        shared_df = self._shared_table(shared)
        schema = "value_index int, weight double"
        with mapped_groups(
            groups.dropna(), shared, solve_local, schema
        ) as local_weights_df:
            local_df = self._terms.where(isnull("place")).join(
                local_weights_df, "value_index"
            )
            return checkpoint(local_df.select(shared_df.columns).union(shared_df))

    def _shared_table(self, shared: np.ndarray) -> DataFrame:
        adjusted_weights = np.append(
            shared[:-1], shared[-1] + shared[self._gains].sum() / 2
        )
        lookup = pa.table({"place": np.arange(self._size), "shared": adjusted_weights})
        terms_df = self._terms.join(
            self._terms.sparkSession.createDataFrame(lookup), "place"
        )
        return terms_df.selectExpr(
            *self._index.table.columns, "factor * shared + 0 AS weight"
        )


def total_class_weight(n_rows, n_clicks):
    return CLICK_WEIGHT * n_clicks + NO_CLICK_WEIGHT * (n_rows - n_clicks)


def intercept_only_weights(size: int, n_rows: int, n_clicks: int) -> np.ndarray:
    """Return the optimal intercept-only weights: all zeros except the last entry, the intercept."""
    odds = CLICK_WEIGHT * n_clicks / (NO_CLICK_WEIGHT * (n_rows - n_clicks))
    return np.append(np.zeros(size - 1), np.log(odds))


def loss_and_gradient(
    groups: DataFrame,
    shared: np.ndarray,
    add_batch: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], float],
) -> tuple[float, np.ndarray]:
    """Compute the loss and gradient in a single pass.

    ``add_batch(batch, weights, gradient)`` adds to the gradient in place and returns the batch's
    loss.
    """

    def sum_partition(
        batches: Iterable[pa.RecordBatch], weights: np.ndarray
    ) -> Iterator[dict]:
        loss, gradient = 0.0, np.zeros(len(weights))
        for batch in batches:
            loss += add_batch(batch, weights, gradient)
        indices = np.flatnonzero(gradient)
        yield {
            "place": np.append(indices, _LOSS_INDEX),
            "part": np.append(gradient[indices], loss),
        }

    with mapped_groups(
        groups, shared, sum_partition, "place bigint, part double"
    ) as partial_df:
        indices, sums = map(
            np.asarray, partial_df.groupBy("place").sum("part").toArrow()
        )
    totals = np.zeros(len(shared) + 1)
    totals[indices] = sums
    return totals[_LOSS_INDEX], totals[:-1]


@contextmanager
def mapped_groups(
    groups: DataFrame, shared: np.ndarray, task: Callable, schema: str
) -> Iterator[DataFrame]:
    """Apply ``task`` to each partition, broadcasting the weights for the ``with`` block."""
    ship_package(groups.sparkSession)
    broadcast_weights = groups.sparkSession.sparkContext.broadcast(shared)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(pa.record_batch, task(filter(len, batches), broadcast_weights.value))

    yield groups.mapInArrow(map_partition, schema)
    broadcast_weights.destroy()

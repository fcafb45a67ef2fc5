"""Class-weighted logistic regression on one-hot encoded categories or scaled category indexes."""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickloom.defaults import (
    CLICK_THRESHOLD,
    MAX_ITERATIONS,
    ONE_HOT_REG_PARAM,
    SCALED_REG_PARAM,
    SPARSE_L1_RATIO,
)
from clickloom.errors import InputError
from clickloom.functions.fields import class_weight
from clickloom.functions.vectors import indicator_vector_struct, vector_schema
from clickloom.models.base import TrainingSet
from clickloom.models.elimination import EliminationDesign, SearchResult
from clickloom.models.packed import PackedDesign, fit_index_coefficients
from clickloom.models.scorecard import Scorecard
from clickloom.models.screening import ScreenedDesign, max_retained_categories
from clickloom.operators.categories import FLAG_OFF, FLAG_ON, INTERCEPT
from clickloom.operators.indexing import CategoryIndex
from clickloom.operators.pinning import checkpoint
from clickloom.operators.vectors import OneHotEncoding, VectorLayout

log = logging.getLogger(__name__)

# pyspark.ml broadcasts the coefficients on every iteration, and its optimiser keeps about 20
# copies, each 32 MB at this limit. Larger models keep most weights out of the coefficient vector.
MAX_COEFFICIENTS = 4_000_000

# pyspark.ml also re-caches the feature vectors for each penalty: about 1 GB at this limit.
MAX_CACHED_ROWS = 5_000_000

# Each task shuffles a dense gradient on every iteration, even if most weights stay at 0.
# At this limit a gradient takes 0.8 MB.
MAX_UNSCREENED_COEFFICIENTS = 100_000

# Approximate fan-in of the tree aggregation that sums the per-task gradients.
_GRADIENTS_PER_MERGE = 32

# The standardised coefficients are within (gradient norm / L2 penalty) of the optimum, so a
# weaker penalty needs a tighter gradient tolerance to meet this error bound.
_COEFFICIENT_ERROR = 0.003
_GRADIENT_TOLERANCE_LIMITS = (1e-7, 1e-4)


def fit_one_hot_logistic(
    training: TrainingSet,
    penalty: float = ONE_HOT_REG_PARAM,
    max_iterations: int = MAX_ITERATIONS,
) -> Scorecard:
    """Fit the main model, with one indicator per category and a fallback indicator per feature.

    Each coefficient is penalised on the scale of its indicator's weighted standard deviation.
    """
    return fit_regularization_path(training, [penalty], max_iterations=max_iterations)[
        0
    ]


def fit_sparse_logistic(
    training: TrainingSet,
    penalty: float = ONE_HOT_REG_PARAM,
    l1_share: float = SPARSE_L1_RATIO,
) -> Scorecard:
    """Fit the one-hot model with an elastic-net penalty, which sets most weights to exactly 0."""
    return fit_regularization_path(training, [penalty], l1_share)[0]


def fit_regularization_path(
    training: TrainingSet,
    penalties: Sequence[float],
    l1_share: float = 0.0,
    threshold: float = CLICK_THRESHOLD,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Scorecard]:
    """Fit the one-hot model for each penalty, encoding the rows only once."""
    require_positive_penalties(penalties)
    if training.only_class is not None:
        return [
            Scorecard.constant(training.index, training.only_class, threshold)
        ] * len(penalties)

    design = _SparseDesign(training.index)
    l1 = min(penalties) * l1_share
    if _is_worth_screening(training, design.size, l1):
        design_factory = partial(ScreenedDesign, l1=l1)
        fits = _fit_in_passes(
            design_factory, training, penalties, l1_share, max_iterations
        )
    elif design.size > MAX_COEFFICIENTS:
        fits = _fit_in_passes(
            EliminationDesign, training, penalties, l1_share, max_iterations
        )
    elif should_pack(training):
        fits = _fit_in_passes(
            PackedDesign, training, penalties, l1_share, max_iterations
        )
    else:
        with _materialize_training_vectors(
            design.with_stored_vector(training.rows), training
        ) as vectors:
            solutions = [
                _solve(vectors, penalty, l1_share, max_iterations)
                for penalty in penalties
            ]
        fits = [
            (design.weight_table(fit.coefficients, fit.intercept), fit.notes)
            for fit in solutions
        ]
    return [
        Scorecard(weights, training.vocabulary, threshold, notes)
        for weights, notes in fits
    ]


def fit_scaled_logistic(
    training: TrainingSet, penalty: float = SCALED_REG_PARAM, threshold: float = 0.5
) -> Scorecard:
    """Fit the compact model, with one coefficient for each feature's standardised category index.

    The optimiser standardises the features internally. Standardising them beforehand would give
    the same model but make the sparse vectors dense.
    """
    index = training.index
    if training.only_class is not None:
        return Scorecard.constant(index, training.only_class, threshold)
    if training.n_rows > MAX_CACHED_ROWS:
        weights, result = fit_index_coefficients(
            training, penalty, _gradient_tolerance(penalty), MAX_ITERATIONS
        )
        fit = _Solution(
            weights[:-1],
            float(weights[-1]),
            _convergence_summary(result.iterations, result.converged),
        )
    else:
        encoded = VectorLayout.of_indexes(index).with_stored_vector(
            index.encode(training.rows)
        )
        with _materialize_training_vectors(encoded, training) as vectors:
            fit = _solve(vectors, penalty)
    coefficients = dict(
        zip((*index.columns, *index.vocabulary), fit.coefficients.tolist())
    )
    return Scorecard.linear_in_indexes(
        index, coefficients, fit.intercept, threshold, fit.notes
    )


def require_positive_penalties(penalties: Sequence[float]) -> None:
    if min(penalties) <= 0:
        raise InputError(
            "a penalty must be positive, or rare categories get no finite weight"
        )


def should_pack(training: TrainingSet) -> bool:
    """Return whether there are too many rows to cache but the one-hot weights fit in one vector."""
    needs_uncached_fit = (
        training.n_rows > MAX_CACHED_ROWS and training.only_class is None
    )
    return needs_uncached_fit and _SparseDesign(training.index).size <= MAX_COEFFICIENTS


def _is_worth_screening(training: TrainingSet, n_coefficients: int, l1: float) -> bool:
    """Return whether the problem is large and its weights fit in one vector after L1 screening."""
    is_large = (
        training.n_rows > MAX_CACHED_ROWS
        or n_coefficients > MAX_UNSCREENED_COEFFICIENTS
    )
    n_columns = len(training.index.columns)
    return (
        is_large
        and l1 > 0
        and n_columns * max_retained_categories(l1) <= MAX_COEFFICIENTS
    )


def active_weights(model: Scorecard) -> DataFrame:
    """Return the non-zero weights, excluding the intercept."""
    is_active = (col("weight") != 0) & (col("feature") != INTERCEPT)
    return model.weights.where(is_active).select("feature", "category", "weight")


class _SparseDesign:
    """An equivalent one-hot encoding with about 13 non-zero entries per row instead of 164.

    A tag's two indicators sum to 1 and have the same variance, so its "absent" indicator can be
    replaced with a copy of its "present" one. This flips a coefficient's sign and shifts the
    intercept without changing the loss or the penalty. Absent tags then need no vector entries.
    """

    def __init__(self, index: CategoryIndex):
        self._index = index
        self._encoding = OneHotEncoding(index)
        self._first_tag = self._encoding.column_blocks_size
        self.size = self._first_tag + 2 * len(index.vocabulary)

    def with_stored_vector(self, rows: DataFrame) -> DataFrame:
        vocabulary = self._index.vocabulary
        rows = self._encoding.with_column_positions(rows)
        rows = rows.withColumn("tags", vocabulary.positions_in("interests"))
        offsets = (self._first_tag, self._first_tag + len(vocabulary))
        tag_indices_sql = ", ".join(
            f"transform(tags, tag -> tag + {offset})" for offset in offsets
        )
        rows = rows.selectExpr(
            "label", f"concat(column_positions, {tag_indices_sql}) AS ones"
        )
        return rows.withColumn(
            "features", indicator_vector_struct(self.size, col("ones"))
        )

    def weight_table(self, coefficients: np.ndarray, intercept: float) -> DataFrame:
        """Convert the coefficients back to one-hot weights and join them to the category index."""
        index = self._index
        offsets = self._encoding.starts
        blocks = {
            column: coefficients[
                offsets[column] : offsets[column] + index.n_values(column) + 1
            ]
            for column in index.columns
        }
        tag_weights = (
            coefficients[self._first_tag :]
            .reshape(2, len(index.vocabulary))
            .mean(axis=0)
        )
        for tag, tag_weight in zip(index.vocabulary, tag_weights):
            blocks[tag] = np.zeros(3)
            blocks[tag][index.lookups[tag][FLAG_ON]] += tag_weight
            blocks[tag][index.lookups[tag][FLAG_OFF]] -= tag_weight
        blocks[INTERCEPT] = np.array([intercept + tag_weights.sum()])

        sizes = [len(block) for block in blocks.values()]
        weights = pa.table(
            {
                "feature": np.repeat(np.array(list(blocks), dtype=object), sizes),
                "value_index": np.concatenate(
                    [np.arange(n, dtype=np.int32) for n in sizes]
                ),
                "weight": np.concatenate(list(blocks.values())),
            }
        )
        spark = index.table.sparkSession
        return checkpoint(
            index.table.join(spark.createDataFrame(weights), ["feature", "value_index"])
        )


class _Solution(NamedTuple):
    coefficients: np.ndarray
    intercept: float
    notes: dict[str, Any]


@contextmanager
def _materialize_training_vectors(
    rows: DataFrame, training: TrainingSet
) -> Iterator[DataFrame]:
    """Write the ``features`` structs, read them back as vectors and add class weights."""
    rows = rows.select("features", "label")
    with training.stored_in_tasks(
        rows, vector_schema(rows.schema, "features")
    ) as vectors:
        yield vectors.withColumn("weight", class_weight(col("label")))


def _solve(
    vectors: DataFrame,
    penalty: float,
    l1_share: float = 0.0,
    max_iterations: int = MAX_ITERATIONS,
) -> _Solution:
    n_partitions = vectors.rdd.getNumPartitions()
    model = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=penalty,
        elasticNetParam=l1_share,
        maxIter=max_iterations,
        aggregationDepth=max(
            2, math.ceil(math.log(n_partitions, _GRADIENTS_PER_MERGE))
        ),
        tol=_gradient_tolerance(penalty * (1 - l1_share)),
    ).fit(vectors)
    iterations = model.summary.totalIterations
    notes = _convergence_summary(iterations, converged=iterations < max_iterations)
    return _Solution(model.coefficients.toArray(), model.intercept, notes)


def _fit_in_passes(
    kind: Callable[[TrainingSet], EliminationDesign],
    training: TrainingSet,
    penalties: Sequence[float],
    l1_share: float,
    max_iterations: int,
) -> list[tuple[DataFrame, dict[str, Any]]]:
    design = kind(training)
    with training.stored_in_tasks(design.groups()) as groups:
        results = search_penalties(design, groups, penalties, l1_share, max_iterations)
        return [
            (design.weight_table(groups, result), notes) for result, notes in results
        ]


def search_penalties(
    design: EliminationDesign,
    groups: DataFrame,
    penalties: Sequence[float],
    l1_share: float = 0.0,
    max_iterations: int = MAX_ITERATIONS,
) -> list[tuple[SearchResult, dict[str, Any]]]:
    """Fit each penalty with the objective, optimiser and stopping rule of :func:`_solve`.

    No feature vectors are built. Weak penalties need the most passes, so each fit is warm-started
    from the solution for the next stronger penalty.
    """
    results, warm_start = {}, None
    for penalty in sorted(set(penalties), reverse=True):
        l2 = penalty * (1 - l1_share)
        l1 = penalty * l1_share
        result = design.search(
            groups, l2, l1, _gradient_tolerance(l2), max_iterations, warm_start
        )
        results[penalty] = result, _convergence_summary(
            result.minimum.iterations, result.minimum.converged
        )
        warm_start = result.minimum.point
    return [results[penalty] for penalty in penalties]


def _gradient_tolerance(l2_penalty: float) -> float:
    return float(np.clip(_COEFFICIENT_ERROR * l2_penalty, *_GRADIENT_TOLERANCE_LIMITS))


def _convergence_summary(iterations: int, converged: bool) -> dict[str, Any]:
    if converged:
        log.info("the fit converged after %d iterations", iterations)
    else:
        log.warning(
            "the fit was stopped after %d iterations without converging", iterations
        )
    return {"iterations": iterations, "converged": converged}

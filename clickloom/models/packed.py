"""Logistic regression training for datasets too large to cache efficiently as vectors.

For each penalty, ``pyspark.ml`` decodes every vector twice and caches it at about 200 bytes. This
module encodes each row as its category indices (about 20 bytes) and serializes the rows once into
blocks that are reused for all penalties. Each pass reads the stored blocks without caching. The
objective and its optimum are the same as in ``pyspark.ml``.
"""

from collections.abc import Iterable, Iterator, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickloom.defaults import CLICK_WEIGHT, NO_CLICK_WEIGHT
from clickloom.models.base import TrainingSet
from clickloom.models.elimination import (
    EliminationDesign,
    Objective,
    SearchResult,
    intercept_only_weights,
    loss_and_gradient,
    mapped_groups,
    total_class_weight,
)
from clickloom.models.quasi_newton import OptimizationResult, minimize_standardised
from clickloom.operators.indexing import CategoryIndex, index_name
from clickloom.operators.pinning import checkpoint, materialize

_BLOCK_ROWS = 10_000

# Keep blocks compressed until they reach Python, since every pass transfers them from storage.
_CODEC = "zstd"


class _Block:
    """A batch of rows, stored as labels and indices into the weight vector."""

    def __init__(self, batch: pa.RecordBatch, offsets: dict[str, int], tag_offset: int):
        self.label = batch["label"].to_numpy().astype(float)
        self._values = [
            _weight_indices(batch[name], start) for name, start in offsets.items()
        ]
        self._tags = _weight_indices(batch["tags"].flatten(), tag_offset)
        self._tagged = batch["tags"].value_parent_indices().to_numpy()

    def margins(self, weights: np.ndarray) -> np.ndarray:
        margin = (
            np.bincount(self._tagged, weights.take(self._tags), len(self.label))
            + weights[-1]
        )
        for indices in self._values:
            margin += weights.take(indices)
        return margin

    def add_to(self, sums: np.ndarray, row_values: np.ndarray) -> None:
        """Scatter-add each row's value into ``sums`` at that row's weight indices."""
        for indices in self._values:
            np.add.at(sums, indices, row_values)
        np.add.at(sums, self._tags, row_values.take(self._tagged))
        sums[-1] += row_values.sum()

    def add_gradient(self, weights: np.ndarray, gradient: np.ndarray) -> float:
        """Return the total weighted log loss and add its gradient to ``gradient`` in place."""
        label, margin = self.label, self.margins(weights)
        weight = NO_CLICK_WEIGHT + (CLICK_WEIGHT - NO_CLICK_WEIGHT) * label
        max_class_prob = 1 / (1 + np.exp(-np.abs(margin)))
        probability = 0.5 + np.copysign(max_class_prob - 0.5, margin)
        self.add_to(gradient, weight * (probability - label))
        return (
            weight * (np.maximum(margin, 0) - label * margin - np.log(max_class_prob))
        ).sum()


class _NumericBlock(_Block):
    """A block that treats category indices as numeric features, with one weight per column."""

    def __init__(self, batch: pa.RecordBatch, offsets: dict[str, int], tag_offset: int):
        super().__init__(batch, {}, tag_offset)
        self._numbers = {
            i: batch[name].to_numpy().astype(float) for name, i in offsets.items()
        }

    def margins(self, weights: np.ndarray) -> np.ndarray:
        margin = super().margins(weights)
        for weight_index, feature_values in self._numbers.items():
            margin += weights[weight_index] * feature_values
        return margin

    def add_to(self, sums: np.ndarray, row_values: np.ndarray) -> None:
        super().add_to(sums, row_values)
        for weight_index, feature_values in self._numbers.items():
            sums[weight_index] += (row_values * feature_values).sum()


@dataclass(frozen=True)
class _BlockFormat:
    """The Arrow schema and per-feature weight offsets that a task needs to read blocks."""

    schema: pa.Schema
    starts: dict[str, int]
    first_tag: int
    kind: type[_Block] = _Block

    def pack(self, index: CategoryIndex, cleaned_df: DataFrame) -> DataFrame:
        """Serialize rows into compressed Arrow batches, one per ``block``, in their input order."""
        schema = self.schema

        def compress_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _BLOCK_ROWS):
                    serialized = (
                        batch.slice(start, _BLOCK_ROWS).cast(schema).serialize()
                    )
                    block = pa.compress(serialized, _CODEC, asbytes=True)
                    yield pa.record_batch(
                        {"block": [block], "n_bytes": [serialized.size]}
                    )

        tags = index.vocabulary.positions_in("interests")
        df = index.encode(cleaned_df).withColumn("tags", tags)
        return df.select(schema.names).mapInArrow(
            compress_batches, "block binary, n_bytes bigint"
        )

    def unpack(self, batch: pa.RecordBatch) -> Iterator[_Block]:
        for block, n_bytes in zip(batch["block"], batch["n_bytes"].to_pylist()):
            serialized = pa.decompress(block.as_buffer(), n_bytes, _CODEC)
            decoded_batch = pa.ipc.read_record_batch(serialized, self.schema)
            yield self.kind(decoded_batch, self.starts, self.first_tag)

    def mean_loss(
        self, blocks_df: DataFrame, shared: np.ndarray, objective: Objective
    ) -> tuple[float, np.ndarray]:
        """Compute the weighted mean loss and its gradient in a single pass."""

        def add_batch(
            batch: pa.RecordBatch, weights: np.ndarray, gradient: np.ndarray
        ) -> float:
            return sum(
                block.add_gradient(weights, gradient) for block in self.unpack(batch)
            )

        loss, gradient = loss_and_gradient(blocks_df, shared, add_batch)
        return loss / objective.total_weight, gradient / objective.total_weight


class PackedDesign(EliminationDesign):
    """A design in which all weights are shared, so rows can be grouped arbitrarily."""

    def groups(self) -> DataFrame:
        return self.pack(self._training.rows)

    def pack(self, cleaned_df: DataFrame) -> DataFrame:
        return self._format.pack(self._index, cleaned_df)

    def for_part(self, blocks_df: DataFrame) -> Self:
        """Return a design for fitting only these rows. Weights of unseen categories stay at 0."""
        block_format = self._format

        def count(batch: pa.RecordBatch, _: np.ndarray, counts: np.ndarray) -> float:
            row_counts, click_counts = counts.reshape(2, -1)
            for block in block_format.unpack(batch):
                block.add_to(row_counts, np.ones_like(block.label))
                block.add_to(click_counts, block.label)
            return 0.0

        subset = copy(self)
        subset._counts = loss_and_gradient(blocks_df, np.zeros(2 * self._size), count)[
            1
        ].reshape(2, -1)
        return subset

    @property
    def has_both_classes(self) -> bool:
        n_rows, n_clicks = self._counts[:, -1].tolist()
        return 0 < n_clicks < n_rows

    def scores(
        self, blocks_df: DataFrame, results: Sequence[SearchResult]
    ) -> DataFrame:
        """Materialize each row's ``label`` and log-odds ``score`` per model, keyed by ``number``."""
        block_format = self._format

        def score(
            batches: Iterable[pa.RecordBatch], models: np.ndarray
        ) -> Iterator[dict]:
            for block in (
                block for batch in batches for block in block_format.unpack(batch)
            ):
                label = block.label.astype(np.int32)
                for model_id, weights in enumerate(models):
                    model_ids = np.full_like(label, model_id)
                    yield {
                        "label": label,
                        "number": model_ids,
                        "score": block.margins(weights),
                    }

        # Categories unseen during training fall back to the weight of the feature's null category.
        models = np.array([result.shared for result in results])
        for column in self._index.columns:
            start = self._starts[column]
            null = start + self._index.n_values(column)
            models[:, start + np.flatnonzero(self._counts[0, start:null] == 0)] = (
                models[:, [null]]
            )
        with mapped_groups(
            blocks_df, models, score, "label int, number int, score double"
        ) as df:
            return materialize(df)

    def weight_table(self, groups_df: DataFrame, result: SearchResult) -> DataFrame:
        return checkpoint(self._shared_table(result.shared))

    @cached_property
    def _format(self) -> _BlockFormat:
        index = self._index
        offsets = {index_name(column): self._starts[column] for column in index.columns}
        return _BlockFormat(_schema(index), offsets, self._gains.start)

    def _n_shared(self, values_df: DataFrame, capacity: int) -> int:
        return self._index.n_values(self._wide)

    def _evaluate(
        self, groups_df: DataFrame, shared: np.ndarray, objective: Objective
    ) -> tuple[float, np.ndarray]:
        return self._format.mean_loss(groups_df, shared, objective)


def fit_index_coefficients(
    training: TrainingSet, penalty: float, tolerance: float, max_iterations: int
) -> tuple[np.ndarray, OptimizationResult]:
    """Fit a logistic regression that treats category indices as numeric features.

    Return the coefficients, with the intercept last, and the optimization result.
    """
    index = training.index
    features = (*index.columns, *index.vocabulary)
    offsets = {index_name(column): i for i, column in enumerate(index.columns)}
    block_format = _BlockFormat(_schema(index), offsets, len(offsets), _NumericBlock)
    objective = Objective.of_rows(training.n_rows, training.n_clicks, penalty, 0.0)
    sums, sums_of_squares = _weighted_index_sums(index, features)

    # Blocks store the tags present in a row, but an inverted tag has index 1 when it is absent.
    inverted = np.flatnonzero(np.isin(features, index.inverted_tags()))
    mean = sums / objective.total_weight
    mean[inverted] = 1 - mean[inverted]
    with training.stored_in_tasks(block_format.pack(index, training.rows)) as blocks_df:
        coefficients, result = minimize_standardised(
            lambda weights: block_format.mean_loss(blocks_df, weights, objective),
            intercept_only_weights(
                len(features) + 1, training.n_rows, training.n_clicks
            ),
            (mean, objective.deviation_of_numbers(sums, sums_of_squares)),
            (objective.l2, objective.l1),
            tolerance,
            max_iterations,
        )
    coefficients[-1] += coefficients[inverted].sum()
    coefficients[inverted] *= -1
    return coefficients, result


def _weighted_index_sums(index: CategoryIndex, features: Sequence[str]) -> np.ndarray:
    """Return per-feature weighted sums of category indices (row 0) and their squares (row 1)."""
    value_index = col("value_index")
    weighted = total_class_weight(col("n_rows"), col("n_clicks")) * value_index
    sums_df = index.table.groupBy("feature").agg(
        F.sum(weighted), F.sum(weighted * value_index)
    )
    sums_by_feature = {feature: sums for feature, *sums in sums_df.collect()}
    return np.array([sums_by_feature[feature] for feature in features]).T


def _schema(index: CategoryIndex) -> pa.Schema:
    index_types = {
        index_name(c): _smallest_int_type(index.n_values(c)) for c in index.columns
    }
    tags_type = pa.list_(_smallest_int_type(len(index.vocabulary)))
    return pa.schema({"label": pa.uint8(), "tags": tags_type, **index_types})


def _smallest_int_type(max_value: int) -> pa.DataType:
    return pa.from_numpy_dtype(np.min_scalar_type(max_value))


def _weight_indices(category_indices: pa.Array, start: int) -> np.ndarray:
    return np.add(category_indices.to_numpy(), start, dtype=np.intp)

"""Distributed training of the attention model with local Adagrad and model averaging.

In each round, every task starts from the broadcast model and runs Adagrad over its partition of
that round's documents. Spark then averages the task updates for each row of the weight matrix.
Rounds double in size, so tasks synchronize most often early on, while the model changes quickly.
Every training document is seen once, and a failed task can simply be retried.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, length, lit, pmod, xxhash64

from clickloom.llm.attention import Architecture, AttentionModel
from clickloom.llm.runs import RaggedArray
from clickloom.llm.subwords import token_id_dtype
from clickloom.llm.tasks import Columns, chunk_slices, map_batches

# The minibatch size is a fraction of the windows a task has seen, clipped to this range. This gives
# small corpora enough update steps and large corpora efficient batches.
_BATCH_SIZE_RANGE = (32, 1024)
_BATCH_GROWTH_RATE = 1 / 16

_SMOOTHING = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    architecture: Architecture = Architecture()
    n_rounds: int = 3
    rate: float = 0.2
    seed: int = 0

    def round_of(self, key: Column) -> Column:
        """Assign a document to a training round by hashing its key."""
        bucket = pmod(xxhash64(lit(self.seed), key), lit((1 << self.n_rounds) - 1))
        return length(F.bin(bucket + 1)) - 1


def fit_attention(
    encoded: DataFrame, vocab_size: int, config: TrainingConfig
) -> AttentionModel:
    """Fit a model on rows with ``round`` and ``subwords`` (token IDs packed as bytes) columns.

    The result varies slightly with the partitioning of the input.
    """
    counts = _count_ids(encoded, vocab_size)
    model = AttentionModel.initial(
        config.architecture, counts + _SMOOTHING, config.seed
    )
    for round_index in range(config.n_rounds):
        model = _train_round(model, encoded.where(col("round") == round_index), config)
    return model


def _count_ids(encoded: DataFrame, vocab_size: int) -> np.ndarray:
    """Return the frequency of each token ID, with the document count as the last element."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for ids in _iter_id_chunks(batches, vocab_size):
            counts[:-1] += np.bincount(ids.values, minlength=vocab_size)
            counts[-1] += len(ids)
        yield {"id": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_batches(
        encoded.select("subwords"), count_partition, "id int, n long"
    )
    ids, totals = partial_counts.groupBy("id").sum("n").toArrow().columns
    counts = np.zeros(vocab_size + 1)
    counts[ids.to_numpy()] = totals.to_numpy()
    return counts


def _train_round(
    model: AttentionModel, encoded: DataFrame, config: TrainingConfig
) -> AttentionModel:
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
    delta_columns = [f"change_{i}" for i in range(config.architecture.width)]

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        base_model = broadcast_model.value
        local_model = _copy_model(broadcast_model.value)
        rng = np.random.default_rng(config.seed)
        n_seen = 0
        for ids in _iter_id_chunks(batches, local_model.tree.n_ids - 1):
            windows = local_model.windows(ids, overlapping=False)
            remaining = rng.permutation(len(windows.inputs))
            while len(remaining):
                batch_size = int(
                    np.clip(n_seen * _BATCH_GROWTH_RATE, *_BATCH_SIZE_RANGE)
                )
                batch_indices = remaining[:batch_size]
                remaining = remaining[batch_size:]
                local_model.learn(windows.take(batch_indices), config.rate)
                n_seen += len(batch_indices)
        rows = np.flatnonzero(local_model.accumulators > base_model.accumulators)
        yield {
            "row": rows,
            "evidence": local_model.accumulators[rows] - base_model.accumulators[rows],
            **dict(
                zip(
                    delta_columns,
                    (local_model.weights[rows] - base_model.weights[rows]).T,
                )
            ),
        }

    # Weight each task's update to a row by its accumulated squared gradients (``evidence``).
    schema = ", ".join(
        ["row int", *(f"{name} float" for name in ["evidence", *delta_columns])]
    )
    averages = (
        expr(f"sum(evidence * {name}) / sum(evidence)") for name in delta_columns
    )
    by_row = map_batches(encoded.select("subwords"), train_partition, schema).groupBy(
        "row"
    )
    rows, sq_grads, *deltas = map(
        np.asarray, by_row.agg(avg("evidence"), *averages).toArrow()
    )
    broadcast_model.destroy()
    averaged_model = _copy_model(model)
    averaged_model.weights[rows] += np.column_stack(deltas)
    averaged_model.accumulators[rows] += sq_grads
    return averaged_model


def _iter_id_chunks(
    batches: Iterable[pa.RecordBatch], vocab_size: int
) -> Iterator[RaggedArray]:
    for batch in batches:
        for chunk in chunk_slices(batch["subwords"]):
            yield RaggedArray.unpack(
                batch["subwords"][chunk], token_id_dtype(vocab_size)
            )


def _copy_model(model: AttentionModel) -> AttentionModel:
    return replace(
        model, weights=model.weights.copy(), accumulators=model.accumulators.copy()
    )

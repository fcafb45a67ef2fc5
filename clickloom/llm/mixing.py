"""Weighted mixing of data sources into shards that are each a random sample of the mixture.

1. Each source's documents are sorted in a seeded random order, which is the same for every epoch.
   Documents whose midpoint offset is below the source's target word count are selected, and that
   range is split into blocks with a fixed word count. The block count is the source's quota.
2. A binary tree over the shards splits the quotas: each node assigns a multivariate hypergeometric
   sample of its blocks to its left child and the rest to its right child. Quotas are met exactly,
   and shard composition is distributed as if all blocks had been shuffled globally.
3. Each shard gets an index range in a permutation of each source's blocks. The ranges are disjoint,
   so every block is assigned exactly once.
4. Documents are shuffled within each shard.

Sampling is seeded per node, so each task can traverse the tree to its own shards independently, and
task retries are deterministic. Only one row per source is collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from clickloom.errors import InputError
from clickloom.llm.documents import (
    column,
    get_first_per_group,
    text_or_empty,
    word_count,
)
from clickloom.llm.feistel import FeistelPermutation
from clickloom.llm.tasks import Columns, map_batches
from clickloom.operators.ordering import running_totals_descending
from clickloom.operators.parallelism import (
    get_shuffle_parallelism,
    ensure_min_partitions,
)
from clickloom.operators.pinning import materialize, temporarily_stored
from clickloom.sources.tables import create_local_dataframe

Source = str | None

# A weight per source, or a function from the sources (sorted by code point, null last) to weights.
Weights = Mapping[Source, float] | Callable[[list[Source]], Iterable[float]]

# Each source is an entry in the mixture config, so higher-cardinality columns are rejected.
MAX_SOURCES = 100_000

_RANGES_PER_TASK = 4
_SHUFFLE_ROUNDS = 4


@dataclass(frozen=True)
class MixtureConfig:
    """Data mixture settings. Sizes are in words, and sources without a weight are not sampled."""

    weights: Weights
    total_share: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 2048
    blocks_per_shard: int = 512
    seed: int = 0


def allocate_source_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    total_share: float,
    max_epochs: float,
) -> list[float]:
    """Allocate the word budget by weight, capping each source at its size times ``max_epochs``.

    Any shortfall is redistributed to the other sources by weight, up to their own caps.
    """
    if min([*weights, total_share, max_epochs]) < 0:
        raise InputError("weights, the total share and the epochs can't be negative")
    exact_weights = list(map(Fraction, weights))
    caps = [size * Fraction(max_epochs) for size in sizes]
    words_left = sum(sizes) * Fraction(total_share)
    weight_left = sum(exact_weights)
    targets = [Fraction(0)] * len(sizes)
    active_sources = [source for source, weight in enumerate(exact_weights) if weight]
    for source in sorted(
        active_sources, key=lambda source: caps[source] / exact_weights[source]
    ):
        targets[source] = min(
            caps[source], words_left * exact_weights[source] / weight_left
        )
        words_left -= targets[source]
        weight_left -= exact_weights[source]
    return list(map(float, targets))


def draw_hypergeometric(
    counts: np.ndarray, n: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n`` items without replacement and return the count for each category.

    Runs a Bernoulli trial for every item, then repeats to add or remove items until exactly ``n``
    are selected. All items are treated symmetrically, so the distribution is exact. Unlike NumPy's
    sampler, this supports counts above 10^9.
    """
    sampled = np.zeros_like(counts)
    while residual := n - int(sampled.sum()):
        pool = counts - sampled if residual > 0 else sampled
        sampled = sampled + np.sign(residual) * rng.binomial(
            pool, abs(residual) / pool.sum()
        )
    return sampled


@dataclass(frozen=True)
class SplittingTree:
    """Assigns source blocks to shards so that shard sizes differ by at most one block."""

    quotas: np.ndarray
    n_shards: int
    seed: int

    def allotments(self, shards: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each requested shard with its per-source block offsets and block counts."""
        n_blocks = int(self.quotas.sum())

        def traverse(
            low: int, high: int, offsets: np.ndarray, counts: np.ndarray
        ) -> Iterator:
            if high <= shards.start or low >= shards.stop:
                return
            if high - low == 1:
                yield low, offsets, counts
                return
            middle = (low + high) // 2
            n_left = (
                n_blocks * middle // self.n_shards - n_blocks * low // self.n_shards
            )
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = draw_hypergeometric(counts, n_left, rng)
            yield from traverse(low, middle, offsets, left_counts)
            yield from traverse(
                middle, high, offsets + left_counts, counts - left_counts
            )

        return traverse(0, self.n_shards, np.zeros_like(self.quotas), self.quotas)

    def blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the blocks assigned to each shard, given batches of consecutive shard IDs."""
        for batch in filter(len, batches):
            shards = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, offsets, counts in self.allotments(shards):
                blocks = []
                for source in np.flatnonzero(counts):
                    indices = range(offsets[source], offsets[source] + counts[source])
                    blocks += map(self._permutation(source).forward, indices)
                sources = np.repeat(np.arange(len(counts)), counts)
                yield {
                    "source_number": sources,
                    "block": blocks,
                    "shard": [shard] * len(blocks),
                }

    def _permutation(self, source: int) -> FeistelPermutation:
        key = f"{self.seed}/{source}".encode()
        return FeistelPermutation(int(self.quotas[source]), key, rounds=_SHUFFLE_ROUNDS)


class Mixture:
    """Sampling plan for a data mixture. No text is shuffled until :meth:`documents` is called.

    Documents are sampled whole, so a source's word count is within half a document of its target.
    Each document is sampled at most ``ceil(max_epochs)`` times. The result depends only on the rows
    and the config, not on the input order or partitioning.

    Null is treated as a regular source. Null and empty texts have no words and are never sampled.
    Rows with a null ID are sampled normally, and duplicate rows are counted separately.

    Texts are never truncated. Extra columns don't affect sampling, and empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: MixtureConfig,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        self._docs, self._recipe = docs, config
        doc_id = column(id_column).cast("long")
        text = text_or_empty(text_column)
        source = column(source_column).cast("string")
        row_hash = xxhash64(lit(config.seed), doc_id, source.isNull(), source, text)
        self._identity = struct(
            row_hash.alias("lot"), doc_id.alias("doc_id"), source.alias("source")
        )
        doc_sizes = ensure_min_partitions(docs).select(
            doc_id.alias("doc_id"),
            source.alias("source"),
            word_count(text).alias("size"),
            row_hash.alias("lot"),
        )
        with temporarily_stored(doc_sizes) as persisted_sizes:
            self.sources, self._tree = self._set_quotas(persisted_sizes)
            self._lined_up = materialize(self._line_up(persisted_sizes))
        self._draws = materialize(self._draw())

    def draws(self) -> DataFrame:
        """Return each sample's ``shard``, ``position``, ``doc_id``, ``source`` and ``epoch``."""
        position = row_number().over(Window.partitionBy("shard").orderBy("turn")) - 1
        return self._draws.select(
            "shard", position.alias("position"), "doc_id", "source", "epoch"
        )

    def usage(self) -> DataFrame:
        """Return sampling statistics for every input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the number of
        words sampled), ``n_copies`` and ``source``.
        """
        join_keys = ["lot", "start"]
        counts = self._draws.groupBy(*join_keys).count()
        n_copies = coalesce("count", lit(0))
        return self._lined_up.join(counts, join_keys, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (n_copies * col("size")).alias("taken"),
            n_copies.alias("n_copies"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the original row for each sample, partitioned by shard and in order within it.

        Rows with the same ID, source and text are all represented by one of those rows.
        """
        docs = self._docs.select(
            self._identity.alias("identity"), struct("*").alias("row")
        )

        # Sources are sampled by descending hash (``lot``), so the scan can skip rows below the
        # lowest sampled hash.
        cutoffs = self._draws.groupBy("source").agg(F.min("lot").alias("lot"))
        is_sampled = expr("identity.source <=> source AND identity.lot >= lot")
        docs = docs.join(broadcast(cutoffs), is_sampled, "left_semi")
        docs = get_first_per_group(docs, col("identity"), col("identity"))

        samples = self._draws.selectExpr(
            "struct(lot, doc_id, source) AS identity", "shard", "turn"
        )
        shards = samples.join(docs, "identity").repartition("shard")
        return shards.sortWithinPartitions("shard", "turn").select("row.*")

    def _set_quotas(self, doc_sizes: DataFrame) -> tuple[DataFrame, SplittingTree]:
        config = self._recipe
        size_by_source = dict(
            doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
        )
        if len(size_by_source) > MAX_SOURCES:
            raise InputError(f"a mix can have at most {MAX_SOURCES} sources")
        names = sorted(size_by_source, key=lambda name: (name is None, name))
        sizes = [size_by_source[name] for name in names]
        if callable(config.weights):
            weights = [weight for _, weight in zip(names, config.weights(names))]
        else:
            weights = [config.weights.get(name, 0) for name in names]
        targets = allocate_source_targets(
            sizes, weights, config.total_share, config.max_epochs
        )
        quotas = [ceil(target / config.block_words) for target in targets]
        sources_df = create_local_dataframe(
            doc_sizes.sparkSession,
            list(zip(range(len(names)), names, sizes, targets, quotas)),
            "source_number int, source string, source_size long, target double, quota long",
        )
        n_shards = ceil(sum(quotas) / config.blocks_per_shard)
        return sources_df, SplittingTree(
            np.array(quotas, np.int64), n_shards, config.seed
        )

    def _line_up(self, doc_sizes: DataFrame) -> DataFrame:
        """Add ``start``, each document's cumulative word offset within its source.

        The ``lot`` hashes are uniformly distributed, so equal-width ranges spread even the largest
        source across all tasks.
        """
        n_ranges = _RANGES_PER_TASK * get_shuffle_parallelism(doc_sizes.sparkSession)
        bounds = np.linspace(-(2.0**63), 2.0**63, n_ranges + 1)[1:-1].tolist()
        totals = running_totals_descending(
            doc_sizes, ["source"], "lot", ["size"], bounds
        )
        sources = broadcast(self.sources.withColumnRenamed("source", "name"))
        return totals.join(sources, col("source").eqNullSafe(col("name"))).select(
            *doc_sizes.columns,
            "source_number",
            "source_size",
            "target",
            (col("running_size") - col("size")).alias("start"),
        )

    def _draw(self) -> DataFrame:
        config = self._recipe
        spark = self._docs.sparkSession
        last_epoch = floor(col("target") / col("source_size"))
        midpoint = col("epoch") * col("source_size") + col("start") + col("size") / 2
        samples = (
            self._lined_up.where(col("size") > 0)
            .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
            .where(midpoint < col("target"))
            .withColumn("block", floor(midpoint / config.block_words))
        )
        shards = spark.range(
            self._tree.n_shards, numPartitions=get_shuffle_parallelism(spark)
        )
        blocks = map_batches(
            shards, self._tree.blocks, "source_number int, block long, shard long"
        )
        # Force a sort-merge join. Otherwise Spark estimates the size of ``blocks`` from the much
        # smaller ``shards`` and broadcasts it.
        assigned = samples.join(blocks.hint("merge"), ["source_number", "block"])
        sort_key = xxhash64("lot", "start", "epoch").alias("turn")
        return assigned.select(
            "shard", sort_key, "doc_id", "source", "epoch", "lot", "start"
        )

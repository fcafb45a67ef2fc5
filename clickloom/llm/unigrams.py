"""Word-level unigram model with an arbitrarily large vocabulary stored in a DataFrame.

Tokens are ASCII-lowercased words plus one end token per text. The most frequent words are broadcast
and looked up map-side. Only the remaining words, which are few and evenly distributed, are joined
to the counts table.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
)

from clickloom.llm.runs import Words
from clickloom.llm.tasks import Columns, chunk_slices, map_batches
from clickloom.operators.joins import join_salted

# Limits on the number of broadcast words and on the byte length of each.
MAX_FREQUENT_WORDS = 400_000
MAX_FREQUENT_WORD_BYTES = 32

SMOOTHING = 0.5

# The empty string can never be a word, so it serves as the end-of-text token.
_END_TOKEN = ""


@dataclass(frozen=True)
class FrequentWords:
    """The broadcast subset of a word counts table, plus totals for the full table."""

    table: pa.Table
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, counts_df: DataFrame) -> Self:
        # N tokens have fewer than sqrt(2N) distinct counts, and far fewer log buckets to collect.
        bucket = floor(16 * log2("count"))
        histogram = (
            counts_df.groupBy(bucket)
            .agg(count("*"), F.sum("count"), F.min("count"))
            .collect()
        )
        n_tokens, n_distinct, threshold = 0, 0, None
        for _, n_words, n_occurrences, min_count in sorted(histogram, reverse=True):
            n_tokens = n_tokens + n_occurrences
            n_distinct = n_distinct + n_words
            threshold = min_count if n_distinct <= MAX_FREQUENT_WORDS else threshold
        is_short = octet_length("word") <= MAX_FREQUENT_WORD_BYTES
        is_frequent = (col("count") >= lit(threshold)) & is_short
        frequent_df = counts_df.where(is_frequent | (col("word") == _END_TOKEN))
        return cls(frequent_df.toArrow(), n_tokens, n_distinct)

    @property
    def denominator(self) -> float:
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)

    def score(self, words: Words) -> Columns:
        """Score each text's frequent words and end token.

        Returns the total ``n_tokens``, the partial ``n_known`` and ``base_score``, and the
        ``rare_words`` left for :meth:`score_rare`.
        """
        count_lookup = np.append(self.table["count"].to_numpy(), 0)
        counts = count_lookup[words.places_in(self.table["word"])]
        n_end_tokens = count_lookup[pc.index(self.table["word"], _END_TOKEN).as_py()]
        known_scores = np.where(counts > 0, self._log10_probability(counts), 0)
        rare_codes = words.codes.where((counts == 0)[words.codes.values])
        return {
            "n_tokens": words.codes.lengths + 1,
            "n_known": words.codes.lengths - rare_codes.lengths + (n_end_tokens > 0),
            "base_score": words.totals(known_scores)
            + self._log10_probability(n_end_tokens),
            "rare_words": rare_codes.lists(words.distinct.take(rare_codes.values)),
        }

    def score_rare(self, df: DataFrame, counts_df: DataFrame, key: str) -> DataFrame:
        """Score ``rare_words`` and aggregate them to ``rare_known`` and ``rare_score`` per key."""
        occurrences_df = df.select(key, explode("rare_words").alias("word"))
        smoothed_count = coalesce("count", lit(0)) + SMOOTHING
        return (
            join_salted(occurrences_df, counts_df, "word", "left")
            .groupBy(key)
            .agg(
                count("count").alias("rare_known"),
                F.sum(log10(smoothed_count / self.denominator)).alias("rare_score"),
            )
        )

    def _log10_probability(self, counts: np.ndarray | int) -> np.ndarray:
        return np.log10((counts + SMOOTHING) / self.denominator)


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in the ``text`` column, including the end token."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                words = Words.split(pc.ascii_lower(batch["text"][chunk]))
                counts = np.bincount(words.codes.values, minlength=len(words.distinct))
                yield {
                    "word": words.distinct.filter(counts > 0),
                    "count": counts[counts > 0],
                }
                yield {"word": [_END_TOKEN], "count": [len(words.codes)]}

    partial_df = map_batches(
        texts.select("text"), count_partition, "word string, count long"
    )
    return partial_df.groupBy("word").agg(F.sum("count").alias("count"))

"""Frequency-based indexing of categorical features."""

from collections.abc import Sequence
from functools import cached_property
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    isnull,
    lit,
    raise_error,
    when,
)

from clickloom.operators.categories import (
    FLAG_OFF,
    INTERCEPT,
    EMPTY_VOCABULARY,
    to_category,
    aggregate_by_category,
)
from clickloom.operators.lookups import Lookup, build_feature_lookups, apply_lookups
from clickloom.operators.ordering import rank_within
from clickloom.operators.pinning import checkpoint_with_size
from clickloom.sources.storage import escape_glob
from clickloom.sources.tables import replace_table
from clickloom.vocabulary import TagVocabulary


class CategoryIndex:
    """Maps each feature's ``n`` values to zero-based indices in descending order of frequency.

    Ties are broken by string value in code-point order. Null and unseen values get index ``n``.
    The result matches ``pyspark.ml``'s ``StringIndexer``, but the mappings are ranked and stored
    as a DataFrame, so there is no cardinality limit for features such as price.

    ``table`` has the columns ``feature``, ``category``, ``value_index`` and ``n_rows``. The last
    row of each feature has a null category.
    """

    def __init__(
        self,
        table: DataFrame,
        columns: Sequence[str],
        vocabulary: TagVocabulary = EMPTY_VOCABULARY,
    ):
        self.table = table
        self.columns = tuple(columns)
        self.vocabulary = vocabulary

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        vocabulary: TagVocabulary = EMPTY_VOCABULARY,
    ) -> Self:
        """Fit the index for all columns and tag flags in a single pass."""
        return cls.from_counts(
            aggregate_by_category(df, columns, vocabulary), columns, vocabulary
        )

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, columns: Sequence[str], vocabulary: TagVocabulary
    ) -> Self:
        """Build the index from ``aggregate_by_category`` output, keeping its aggregate columns."""
        order_by = [isnull("category"), desc("n_rows"), col("category")]
        table = rank_within(
            checkpoint_with_size(counts_df), "feature", order_by, "value_index"
        )
        return cls(table, columns, vocabulary)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        vocabulary: TagVocabulary = EMPTY_VOCABULARY,
    ) -> Self:
        return cls(spark.read.parquet(escape_glob(path)), columns, vocabulary)

    def save(self, path: str) -> None:
        replace_table(self.table, path)

    @cached_property
    def lookups(self) -> dict[str, Lookup]:
        small_features = (INTERCEPT, *self.vocabulary)
        return build_feature_lookups(
            self.table, "value_index", self.columns, small_features
        )

    def n_values(self, feature: str) -> int:
        """Return the distinct non-null value count, also the index of null and unseen values."""
        return self.lookups[feature].default

    def inverted_tags(self) -> list[str]:
        """Return the tags present in most rows, for which index 1 therefore means absent."""
        return [tag for tag in self.vocabulary if self.lookups[tag][FLAG_OFF]]

    def encode(
        self, df: DataFrame, unseen: Literal["keep", "error"] = "keep"
    ) -> DataFrame:
        """Add ``<column>_index`` for each column, optionally failing on null or unseen values."""
        lookup_specs = {
            index_name(c): (self.lookups[c], to_category(df, c)) for c in self.columns
        }
        encoded_df = apply_lookups(df, lookup_specs)
        if unseen == "error":
            encoded_df = encoded_df.withColumns(
                {index_name(c): self._if_seen(c) for c in self.columns}
            )
        return encoded_df

    def standardize(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_scaled``, the z-score of the index using the sample standard deviation.

        The moments are computed from the fitted category counts, without scanning the input. A
        constant column scales to 0.
        """
        index = col("value_index").cast("double")
        n_rows = col("n_rows")
        sums = self.table.where(col("feature").isin(*self.columns)).groupBy("feature")
        sums = sums.agg(
            F.sum(n_rows), F.sum(n_rows * index), F.sum(n_rows * index * index)
        )
        scaled_cols = dict.fromkeys(self.columns, lit(0.0))
        for column, count, index_sum, index_sq_sum in sums.collect():
            mean = index_sum / max(count, 1)
            if (sum_sq_deviations := index_sq_sum - index_sum * mean) > 0:
                stddev = (sum_sq_deviations / (count - 1)) ** 0.5
                scaled_cols[column] = (col(index_name(column)) - mean) / stddev
        return self.encode(df).withColumns(
            {f"{c}_scaled": v for c, v in scaled_cols.items()}
        )

    def _if_seen(self, column: str) -> Column:
        index = col(index_name(column))
        unseen_error = raise_error(format_string(f"unseen {column}: %s", column))
        return when(index < self.n_values(column), index).otherwise(unseen_error)


def index_name(column: str) -> str:
    return f"{column}_index"

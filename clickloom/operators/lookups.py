"""Fitted lookup tables with string keys, applied with the cheapest strategy for their size.

Small tables are inlined as literals in the query plan and need no job, shuffle or broadcast. Larger
tables use a broadcast join or a salted shuffle join. All strategies give the same result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from clickloom.functions.literals import build_map_lookup
from clickloom.operators.joins import join_by_size
from clickloom.operators.pinning import SizedTable, checkpoint_with_size

MAX_INLINE_ENTRIES = 20_000
MAX_INLINE_KEY_LENGTH = 256


@dataclass(frozen=True)
class InlineLookup:
    entries: Mapping[str, Any]
    value_type: str
    default: Any

    def __getitem__(self, key: str) -> Any:
        return self.entries.get(key, self.default)

    def value_of(self, key: Column) -> Column:
        return coalesce(
            build_map_lookup(self.entries, self.value_type)(key), lit(self.default)
        )


@dataclass(frozen=True)
class JoinedLookup:
    table: SizedTable
    default: Any

    def join(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        joined_df = join_by_size(df.withColumn("_key", key), self.table, "_key", "left")
        value = coalesce("_value", lit(self.default))
        return joined_df.withColumn(name, value).drop("_key", "_value")


Lookup = InlineLookup | JoinedLookup


def apply_lookups(
    df: DataFrame, lookup_specs: Mapping[str, tuple[Lookup, Column]]
) -> DataFrame:
    """Set each named column to its looked-up value, or to the default for null or unknown keys."""
    inline_cols = {}
    for name, (lookup, key) in lookup_specs.items():
        if isinstance(lookup, JoinedLookup):
            df = lookup.join(df, key, name)
        else:
            inline_cols[name] = lookup.value_of(key)
    return df.withColumns(inline_cols)


def build_joined_lookup(
    table: DataFrame, key: str, value: str, default: Any
) -> JoinedLookup:
    """Build a join-based lookup from column ``key`` to ``value``. Non-null keys must be unique."""
    entries_df = table.select(col(key).alias("_key"), col(value).alias("_value"))
    return JoinedLookup(checkpoint_with_size(entries_df.dropna(subset="_key")), default)


def collect_if_small(table: DataFrame, key: str) -> list[Row] | None:
    """Collect a checkpointed or materialized table, or return None if it is too large to inline."""
    # Collect rows with oversized keys as null, to detect them without using up driver memory.
    key_fits = zeroifnull(length(key)) <= MAX_INLINE_KEY_LENGTH
    entries_df = table.select(when(key_fits, struct("*")))
    rows = [entry for (entry,) in entries_df.take(MAX_INLINE_ENTRIES + 1)]
    return None if len(rows) > MAX_INLINE_ENTRIES or None in rows else rows


def build_feature_lookups(
    table: DataFrame,
    value: str,
    columns: Sequence[str],
    small_features: Sequence[str] = (),
) -> dict[str, Lookup]:
    """Build one lookup per feature from a table with a ``value`` per ``feature`` and ``category``.

    A feature's default comes from its null-category row, or is 0 if there is none. Features in
    ``columns`` may have any cardinality. Those in ``small_features``, such as flags, have low
    cardinality by construction and are always inlined. The table must contain no other features.
    """
    table = table.select("feature", "category", value)
    large_features: list[str] = []
    rows = collect_if_small(table, "category")
    if rows is None:
        large_features = _find_large_features(table, columns)
        rows = table.where(
            ~col("feature").isin(large_features) | col("category").isNull()
        ).collect()

    entries_by_feature: dict[str, dict] = {
        feature: {} for feature in (*columns, *small_features)
    }
    for feature, category, entry_value in rows:
        entries_by_feature[feature][category] = entry_value

    value_type = table.schema[value].dataType.simpleString()
    lookups: dict[str, Lookup] = {}
    for feature, entries in entries_by_feature.items():
        default = entries.pop(None, 0)
        if feature in large_features:
            # Most entries of a sparse model equal the default. Dropping them may avoid a shuffle.
            feature_df = table.where(
                (col("feature") == feature) & ~col(value).eqNullSafe(default)
            )
            lookups[feature] = build_joined_lookup(
                feature_df, "category", value, default
            )
        else:
            lookups[feature] = InlineLookup(entries, value_type, default)
    return lookups


def _find_large_features(table: DataFrame, columns: Sequence[str]) -> list[str]:
    too_large = (count("category") > MAX_INLINE_ENTRIES) | (
        F.max(length("category")) > MAX_INLINE_KEY_LENGTH
    )
    grouped = table.where(col("feature").isin(*columns)).groupBy("feature")
    return [
        row.feature
        for row in grouped.agg(too_large.alias("large")).where("large").collect()
    ]

"""Aggregate cleaned rows by (feature, category) pair.

Each row has one pair per feature column and one per vocabulary tag, where a tag's category is ``1``
or ``0``. Every row also has the ``intercept`` feature, with a null category.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from clickloom.functions.literals import constant
from clickloom.functions.text import decimal_text
from clickloom.operators.cleaning import FEATURE_COLUMNS
from clickloom.operators.pinning import checkpoint
from clickloom.vocabulary import TagVocabulary

INTERCEPT = "intercept"
FLAG_OFF, FLAG_ON = "0", "1"
EMPTY_VOCABULARY = TagVocabulary(())

_CONTRIBUTIONS_TYPE = "array<struct<feature:string,category:string,sign:int>>"


def to_category(df: DataFrame, column: str) -> Column:
    """Convert a column's values to category strings."""
    value = col(column)
    is_double = isinstance(df.schema[column].dataType, DoubleType)
    return decimal_text(value) if is_double else value.cast("string")


def aggregate_by_category(
    df: DataFrame,
    columns: Sequence[str] = FEATURE_COLUMNS,
    vocabulary: TagVocabulary = EMPTY_VOCABULARY,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``n_rows`` and the sum of each measure per ``feature`` and ``category`` in one pass.

    Every feature also gets a row for the null category, even if its count is zero.

    Tags are sparse, so each row is exploded only by the tags it has. The sums for rows without a
    tag are derived by subtracting the tag's sums from the grand totals.
    """
    measures = {"n_rows": lit(1), **(measures or {})}
    value_sums = _aggregate_non_null_values(df, columns, bool(vocabulary), measures)
    return (
        value_sums.select(inline(_contributions(columns, vocabulary)), *measures)
        .groupBy("feature", "category")
        .agg(*(expr(f"sum(sign * {name}) AS {name}") for name in measures))
        .where("n_rows > 0 OR category IS NULL")
    )


def compute_drift(
    history: DataFrame, requests: DataFrame, vocabulary: TagVocabulary
) -> DataFrame:
    """Measure the distribution drift of each feature between two cleaned DataFrames.

    ``distance`` is the total variation distance, from 0 to 1, or null if either input is empty.
    """
    dfs = [
        df.select(*FEATURE_COLUMNS, "interests", lit(is_new).alias("is_new"))
        for is_new, df in enumerate((history, requests))
    ]
    measures = {"new_rows": col("is_new"), "old_rows": 1 - col("is_new")}
    counts = checkpoint(
        aggregate_by_category(
            dfs[0].union(dfs[1]), FEATURE_COLUMNS, vocabulary, measures
        )
    )

    is_intercept = col("feature") == INTERCEPT
    totals = counts.where(is_intercept).select("old_rows", "new_rows").first()
    old, new = col("old_rows"), col("new_rows")
    abs_diff = F.abs(try_divide(old, lit(totals[0])) - try_divide(new, lit(totals[1])))
    return (
        counts.where(~is_intercept)
        .groupBy("feature")
        .agg(
            count_if(old > 0).alias("history_values"),
            count_if(new > 0).alias("request_values"),
            F.sum(when(old == 0, new).otherwise(0)).alias("unseen_rows"),
            (F.sum(abs_diff) / 2).alias("distance"),
        )
    )


def _aggregate_non_null_values(
    df: DataFrame,
    columns: Sequence[str],
    include_tags: bool,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum the measures overall, per column value and per tag. Tag rows have a null ``feature``."""
    categories = array(lit(None), *(to_category(df, column) for column in columns))
    if include_tags:
        categories = concat(categories, "interests")
    exploded = df.select(
        posexplode(categories).alias("place", "category"),
        *(value.alias(name) for name, value in measures.items()),
    )
    # Append a row of zeros so the grand totals exist even for empty input.
    zeros = ["0", "NULL", *("0" for _ in measures)]
    exploded = exploded.union(
        df.sparkSession.range(1, numPartitions=1).selectExpr(*zeros)
    )

    features = [INTERCEPT, *columns]
    pos = least("place", lit(len(features))).alias("place")
    sums = exploded.groupBy(pos, "category").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return sums.withColumn("feature", get(constant(features, "array<string>"), "place"))


def _contributions(columns: Sequence[str], vocabulary: TagVocabulary) -> Column:
    """Map an aggregated row to the (feature, category) pairs it contributes to, with a ``sign``."""
    total_entries = [
        {"feature": INTERCEPT, "category": None, "sign": 1},
        *({"feature": tag, "category": FLAG_OFF, "sign": 1} for tag in vocabulary),
        *(
            {"feature": name, "category": None, "sign": 0}
            for name in (*columns, *vocabulary)
        ),
    ]
    value_entries = expr("array((feature, category, 1))")
    tag_entries = expr(
        f"array((category, '{FLAG_ON}', 1), (category, '{FLAG_OFF}', -1))"
    )
    return (
        when(col("feature") == INTERCEPT, constant(total_entries, _CONTRIBUTIONS_TYPE))
        .when(isnotnull("feature"), value_entries.cast(_CONTRIBUTIONS_TYPE))
        .when(vocabulary.knows(col("category")), tag_entries.cast(_CONTRIBUTIONS_TYPE))
    )

"""Multi-hot encoding of interest tags, tag metrics, and comparison with the vocabulary.

Unless stated otherwise, ``interests`` is the cleaned array of distinct tags.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from clickloom.functions.literals import constant
from clickloom.functions.text import quoted
from clickloom.operators.frequencies import value_counts
from clickloom.vocabulary import TagVocabulary


def with_tag_flags(df: DataFrame, vocabulary: TagVocabulary) -> DataFrame:
    """Add a 0/1 column per vocabulary tag, in vocabulary order, even for tags not in the data."""
    indexed_df = df.withColumn("_tags", vocabulary.positions_in("interests"))
    flags = [
        f"int(array_contains(_tags, {i})) {quoted(tag)}"
        for i, tag in enumerate(vocabulary)
    ]
    return indexed_df.selectExpr("* EXCEPT (_tags)", *flags)


def concat_tag_flags(vocabulary: TagVocabulary) -> Column:
    """Concatenate the columns added by :func:`with_tag_flags` into a bit string."""
    flags = expr(f"array({', '.join(map(quoted, vocabulary))})")
    return array_join(flags.cast("array<string>"), "")


def tag_counts(df: DataFrame) -> DataFrame:
    """Return each distinct ``tag`` with its row count, ``n_rows``."""
    return value_counts(df.select(explode("interests").alias("tag")), "tag")


def align_with_vocabulary(df: DataFrame, vocabulary: TagVocabulary) -> DataFrame:
    """Report whether the flag of each tag in the data or vocabulary is kept, dropped or added."""
    vocab_tag = explode(constant(vocabulary.tags, "array<string>")).alias("tag")
    vocab_df = df.sparkSession.range(1, numPartitions=1).select(
        vocab_tag, lit(0).alias("n_rows")
    )
    observed_df = df.select(explode("interests").alias("tag"), lit(1).alias("n_rows"))
    counts = (
        observed_df.unionByName(vocab_df)
        .groupBy("tag")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    slot = vocabulary.slot_of(col("tag"))
    status = (
        when(slot.isNull(), "dropped")
        .when(col("n_rows") == 0, "added")
        .otherwise("kept")
    )
    return counts.select("tag", status.alias("status"), slot.alias("slot"), "n_rows")


def compute_tag_metrics(df: DataFrame, vocabulary: TagVocabulary) -> DataFrame:
    """Compute reach, click rate and lift per tag from ``user_id`` and the 0/1 ``label``."""
    overall_rate = df.agg(avg("label")).scalar()
    per_tag = (
        df.select(explode("interests").alias("tag"), "user_id", "label")
        .groupBy("tag")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            F.sum("label").alias("n_clicks"),
        )
    )
    click_rate = col("n_clicks") / col("n_rows")
    return per_tag.select(
        "tag",
        vocabulary.knows(col("tag")).alias("in_vocabulary"),
        "n_rows",
        "n_users",
        "n_clicks",
        click_rate.alias("click_rate"),
        try_divide(click_rate, overall_rate).alias("lift"),
    )

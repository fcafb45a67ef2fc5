"""Multi-stage exact deduplication using only DataFrame operations.

Texts are duplicates if they are identical after lowercasing A to Z, with null treated as empty.
They are grouped by length, then by prefix hash where lengths match, and only the remaining
candidates are grouped by the SHA-256 of their full content. Each stage uses map-side partial
aggregation, so a very large duplicate group costs no more than a small one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from clickloom.llm.documents import (
    ascii_lower,
    column,
    get_first_per_group,
    unique_column_name,
    text_or_empty,
)
from clickloom.llm.key_filter import KeyFilter
from clickloom.operators.joins import join_salted
from clickloom.operators.pinning import materialize, temporarily_stored

PREFIX_CHARACTERS = 256


def content_hash(text_column: str) -> Column:
    """Return the SHA-256 of the normalised text as lowercase hex."""
    return sha2(ascii_lower(text_or_empty(text_column)), 256)


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_characters: int = PREFIX_CHARACTERS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    ``keep_id`` is the largest id in the duplicate group, with null ids ranked lowest. Repeated rows
    each count towards ``group_size``, and are all marked ``kept`` if their id is the largest.

    Texts are never truncated. Extra columns are ignored, and empty input produces no rows.
    """
    candidate_filter = _build_duplicate_prefix_filter(
        docs, text_column, prefix_characters
    )
    flag_column = unique_column_name(docs, "survives")
    hashed_df = materialize(
        candidate_filter.mark(
            docs, _prefix_key(text_column, prefix_characters), flag_column
        ).select(
            when(col(flag_column), unhex(content_hash(text_column))).alias("digest"),
            struct(column(id_column).alias("doc_id"), *map(column, carry)).alias("row"),
        )
    )
    doc_id = col("row.doc_id")
    candidates_df = hashed_df.where(col("digest").isNotNull())
    groups_df = candidates_df.groupBy("digest").agg(
        F.max(doc_id).alias("keep_id"), count("*").alias("group_size")
    )
    unique_df = hashed_df.where(col("digest").isNull()).withColumns(
        {"keep_id": doc_id, "group_size": lit(1).cast("long")}
    )
    result_df = join_salted(
        candidates_df, materialize(groups_df), "digest", "inner"
    ).unionByName(unique_df)
    return result_df.select(
        doc_id,
        "keep_id",
        "group_size",
        doc_id.eqNullSafe(col("keep_id")).alias("kept"),
        *(col("row")[name].alias(name) for name in carry),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_characters: int = PREFIX_CHARACTERS,
) -> DataFrame:
    """One unchanged row for each text: that with the largest id, and one of a repeated row.

    Rows that their length or beginning shows to be unique are neither hashed nor shuffled.
    """
    candidate_filter = _build_duplicate_prefix_filter(
        docs, text_column, prefix_characters
    )
    candidates_df, unique_df = candidate_filter.split(
        docs, _prefix_key(text_column, prefix_characters)
    )
    deduplicated_df = get_first_per_group(
        candidates_df, content_hash(text_column), column(id_column).desc()
    )
    return unique_df.union(deduplicated_df)


def _prefix_key(text_column: str, prefix_characters: int) -> Column:
    text = text_or_empty(text_column)
    return xxhash64(
        octet_length(text), ascii_lower(substring(text, 1, prefix_characters))
    )


def _build_duplicate_prefix_filter(
    docs: DataFrame, text_column: str, prefix_characters: int
) -> KeyFilter:
    """Build a Bloom filter of the (length, prefix) hashes shared by multiple rows.

    This covers the first two stages. Files do not store lengths separately from the texts, so the
    keys for both stages are computed in a single scan.
    """
    keys_df = docs.select(
        octet_length(text_or_empty(text_column)).alias("length"),
        _prefix_key(text_column, prefix_characters).alias("prefix"),
    )
    with temporarily_stored(keys_df) as stored_df:
        same_length_df, _ = _build_duplicate_key_filter(stored_df, "length").split(
            stored_df, col("length")
        )
        return _build_duplicate_key_filter(same_length_df, "prefix")


def _build_duplicate_key_filter(df: DataFrame, key: str) -> KeyFilter:
    return KeyFilter(df.groupBy(key).count().where(col("count") > 1).select(key))

"""Column expressions and helpers for document DataFrames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    row_number,
    translate,
    when,
)

from clickloom.functions.text import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    return coalesce(column(name).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    doc_id = column(id_column).cast("long")
    return docs.select(doc_id.alias("doc_id"), text_or_empty(text_column).alias("text"))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, using the much faster ``lower`` when the text is pure ASCII."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def get_first_per_group(
    df: DataFrame, group_key: Column, order_by: Column
) -> DataFrame:
    """Return the first row of each group. Each task shuffles at most one row per group."""
    rank_column = unique_column_name(df, "rank")
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(group_key).orderBy(order_by))
    )
    return ranked_df.where(col(rank_column) == 1).drop(rank_column)

"""Wide multi-hot tables with a 0/1 column per observed tag, for any number or length of tags."""

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
)

from clickloom.functions.text import quoted
from clickloom.operators.ordering import rank_within
from clickloom.operators.pinning import checkpoint_with_size, scratch_tables
from clickloom.operators.tags import tag_counts, with_tag_flags
from clickloom.sources.tables import replace_table
from clickloom.vocabulary import TagVocabulary

# Each column adds Spark planning and Parquet buffering overhead, so split wider tables into blocks.
COLUMNS_PER_BLOCK = 1_000


@dataclass(frozen=True)
class WideTable:
    """A vertically partitioned table. Each block has every row's ``key`` and a range of flags."""

    key: str
    blocks: tuple[DataFrame, ...]

    def sparse(self) -> DataFrame:
        """Return the flag count (``n_columns``) and active indices (``set_columns``) per key."""
        sparse_blocks, n_columns = [], 0
        for block in self.blocks:
            active_indices = _active_column_indices(block, first_number=n_columns)
            sparse_blocks.append(
                block.select(self.key, active_indices.alias("set_columns"))
            )
            n_columns += len(block.columns) - 1
        df = reduce(DataFrame.union, sparse_blocks)
        if len(sparse_blocks) > 1:
            active_indices = sort_array(flatten(collect_list("set_columns")))
            df = df.groupBy(self.key).agg(active_indices.alias("set_columns"))
        return df.select(self.key, lit(n_columns).alias("n_columns"), "set_columns")


def write_multi_hot(df: DataFrame, key: str, output_dir: str) -> WideTable:
    """Write the unique ``key`` and a flag column named after each tag in ``interests``.

    Columns are sorted by code point and split across Parquet tables starting at ``block-00000``.
    A block holds up to 1,000 tags, so smaller tag sets normally fit in the first one.
    """
    with scratch_tables() as write_temp_table:
        tagged = write_temp_table(df.select(key, "interests"))
        if not df.schema["interests"].nullable:
            # Writing made the arrays nullable. The flags would inherit that and cost more to write.
            tagged = tagged.withColumn("interests", coalesce("interests", array()))
        tags = checkpoint_with_size(
            tag_counts(tagged).select("tag", lit(0).alias("all"))
        )
        ranked_tags = rank_within(tags, "all", [col("tag")], "number")
        blocks = (
            replace_table(
                with_tag_flags(tagged, TagVocabulary(block_tags)).drop("interests"),
                posixpath.join(output_dir, f"block-{block_idx:05d}"),
            )
            for block_idx, block_tags in enumerate(
                _block_columns(ranked_tags, tags.n_rows)
            )
        )
        return WideTable(key, tuple(blocks))


def _block_columns(ranked_tags: DataFrame, n_tags: int) -> Iterator[list[str]]:
    """Yield the tags of each block. Tags that differ only in case go in separate blocks."""
    for start in range(0, max(n_tags, 1), COLUMNS_PER_BLOCK):
        batch_df = ranked_tags.where(
            col("number").between(start, start + COLUMNS_PER_BLOCK - 1)
        )
        block_tags: dict[str, str] = {}
        for tag in sorted(row.tag for row in batch_df.collect()):
            if tag.lower() in block_tags:
                yield list(block_tags.values())
                block_tags = {}
            block_tags[tag.lower()] = tag
        yield list(block_tags.values())


def _active_column_indices(block: DataFrame, first_number: int) -> Column:
    """Return the ascending indices of a block's active flags, offset by ``first_number``."""
    indexed_columns = enumerate(map(quoted, block.columns[1:]), start=first_number)
    index_exprs = (f"IF({name} = 1, {idx}, -1)" for idx, name in indexed_columns)
    indices = expr(f"array({', '.join(index_exprs)})").cast("array<int>")
    # Spark interprets expressions in a higher-order function. Codegen is faster, except for narrow
    # blocks: whole-stage codegen fuses them into one method that can be too large to JIT-compile.
    if len(block.columns) > int(
        block.sparkSession.conf.get("spark.sql.codegen.maxFields")
    ):
        return array_remove(indices, -1)
    return F.filter(indices, lambda idx: idx >= 0)

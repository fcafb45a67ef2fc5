"""Feature vector assembly, slicing by name, one-hot encoding, and categorical indexing."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_intersect,
    array_position,
    col,
    concat,
    format_string,
    get,
    inline,
    lit,
    raise_error,
    row_number,
    sort_array,
    struct,
    transform,
    unwrap_udt,
    when,
)

from clickloom.defaults import MAX_CATEGORICAL_VALUES
from clickloom.errors import InputError
from clickloom.functions.literals import constant, build_map_lookup
from clickloom.functions.vectors import (
    indicator_vector_struct,
    sparse_vector_struct,
    vector_schema,
)
from clickloom.operators.categories import FLAG_OFF, FLAG_ON
from clickloom.operators.indexing import CategoryIndex, index_name
from clickloom.operators.pinning import materialize
from clickloom.vocabulary import TagVocabulary


@dataclass(frozen=True)
class VectorLayout:
    """The named entries of a feature vector: numeric columns and ``interests`` tag flags.

    A layout is sliced before any data is read, so excluded entries are never computed. The flag
    of a tag in ``inverted`` is 1 when the tag is absent.
    """

    names: tuple[str, ...]
    numbers: frozenset[str]
    inverted: frozenset[str] = frozenset()

    @classmethod
    def assemble(
        cls, numeric_columns: Sequence[str], vocabulary: TagVocabulary
    ) -> Self:
        """Build a layout of numeric columns (nulls treated as 0) followed by the tag flags."""
        return cls((*numeric_columns, *vocabulary), frozenset(numeric_columns))

    @classmethod
    def of_indexes(cls, index: CategoryIndex) -> Self:
        """Build a layout of every feature's category index, for rows encoded by ``index``."""
        layout = cls.assemble(
            [index_name(column) for column in index.columns], index.vocabulary
        )
        return replace(layout, inverted=frozenset(index.inverted_tags()))

    def slice(self, names: Sequence[str]) -> Self:
        """Return a layout with only the named entries, in the given order."""
        if unknown := [name for name in names if name not in self.names]:
            raise InputError(f"the vector has no entries named {', '.join(unknown)}")
        if len(set(names)) < len(names):
            raise InputError("a slice can't name an entry twice")
        return replace(self, names=tuple(names))

    def number_places(self) -> dict[str, int]:
        """Map each numeric column to its vector index."""
        return {
            name: idx for idx, name in enumerate(self.names) if name in self.numbers
        }

    def flag_places(self) -> Column:
        """Return the vector indices of a row's active flags."""
        tag_indices = {
            name: idx for idx, name in enumerate(self.names) if name not in self.numbers
        }
        tags = col("interests")
        if self.inverted:
            inverted = constant(sorted(self.inverted), "array<string>")
            tags = concat(array_except(tags, inverted), array_except(inverted, tags))
        return array_compact(transform(tags, build_map_lookup(tag_indices, "int")))

    def entries(self) -> Column:
        """Return a row's non-zero entries as an array of ``(entry_no, entry_value)`` structs."""
        numeric = [
            _entry(lit(idx), col(name)) for name, idx in self.number_places().items()
        ]
        flags = transform(self.flag_places(), lambda idx: _entry(idx, lit(1)))
        if not numeric:
            return flags
        non_zero = F.filter(array(*numeric), lambda entry: entry["entry_value"] != 0)
        return concat(non_zero, flags)

    def explode(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Explode non-zero entries into rows of ``entry_no``, ``entry_name``, ``entry_value``."""
        name = get(constant(self.names, "array<string>"), "entry_no").alias(
            "entry_name"
        )
        entries = df.select(*keep, inline(self.entries()))
        return entries.select(*keep, "entry_no", name, "entry_value")

    def with_stored_vector(
        self, df: DataFrame, output_col: str = "features"
    ) -> DataFrame:
        """Add the vector as a struct in the sparse vector storage format."""
        indices_and_values = col("_entries.entry_no"), col("_entries.entry_value")
        vector = sparse_vector_struct(len(self.names), *indices_and_values).alias(
            output_col
        )
        entries_df = df.withColumn("_entries", sort_array(self.entries()))
        return entries_df.select(*df.columns, vector)

    def with_vector(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Materialize ``df`` with a ``pyspark.ml`` vector whose metadata holds the entry names."""
        attributes = [{"idx": idx, "name": name} for idx, name in enumerate(self.names)]
        metadata = {
            "ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(self.names)}
        }
        vectors = _materialize_vectors(
            self.with_stored_vector(df, output_col), output_col
        )
        return vectors.withMetadata(output_col, metadata)


class OneHotEncoding:
    """One-hot encoder with a block per feature: a position per category, then one for unknowns."""

    def __init__(self, index: CategoryIndex):
        self.index = index
        features = (*index.columns, *index.vocabulary)
        end_offsets = list(
            accumulate(index.n_values(feature) + 1 for feature in features)
        )
        self.starts = dict(zip(features, [0, *end_offsets]))
        self.size = end_offsets[-1]
        self.column_blocks_size = end_offsets[len(index.columns) - 1]

    def with_column_positions(self, df: DataFrame) -> DataFrame:
        """Add ``column_positions``, the active vector index of each feature column."""
        indices = [
            col(index_name(column)) + self.starts[column]
            for column in self.index.columns
        ]
        encoded = self.index.encode(df)
        return encoded.select(*df.columns, array(*indices).alias("column_positions"))

    def encode(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Materialize the ``keep`` columns with a one-hot ``pyspark.ml`` vector, ``features``."""
        on_indices = self._flag_places(FLAG_ON)
        off_indices = self._flag_places(FLAG_OFF)
        indexed_df = self.with_column_positions(df).withColumn(
            "_tags", self.index.vocabulary.positions_in("interests")
        )
        to_set, to_clear = (
            transform("_tags", lambda i: arr[i]) for arr in (on_indices, off_indices)
        )
        indices = concat(
            "column_positions", array_except(off_indices, to_clear), to_set
        )
        active_indices_df = indexed_df.select(
            *keep, sort_array(indices).alias("features")
        )
        vector = indicator_vector_struct(self.size, col("features"))
        return _materialize_vectors(
            active_indices_df.withColumn("features", vector), "features"
        )

    def describe(self, encoded: DataFrame) -> DataFrame:
        """Replace ``features`` with a compact summary of the vector.

        The summary columns are ``vector_size``, ``column_positions``, ``tag_positions`` for the
        tags present in the row, and ``position_sum``, a checksum over all blocks.
        """
        vector = unwrap_udt("features")
        n_columns = len(self.index.columns)
        active_indices = vector["indices"]
        on_indices = self._flag_places(FLAG_ON)
        return encoded.withColumns(
            {
                "vector_size": vector["size"],
                "column_positions": F.slice(active_indices, 1, n_columns),
                "tag_positions": array_intersect(active_indices, on_indices),
                "position_sum": _array_sum(active_indices),
            }
        ).drop("features")

    def _flag_places(self, flag: str) -> Column:
        """Return the vector index that encodes ``flag`` for each tag, in vocabulary order."""
        indices = [
            self.starts[tag] + self.index.lookups[tag][flag]
            for tag in self.index.vocabulary
        ]
        return constant(indices, "array<int>")


def find_categorical(
    df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORICAL_VALUES
) -> dict[str, list[float]]:
    """Map each numeric column with at most ``max_categories`` values to them, sorted zero first."""
    distinct = df.unpivot([], list(columns), "column", "value").distinct()
    # Spark applies this limit before the shuffle, so high-cardinality columns cost no more.
    rank = row_number().over(Window.partitionBy("column").orderBy("value"))
    smallest = distinct.withColumn("place", rank).where(
        col("place") <= max_categories + 1
    )
    values_by_column: dict[str, list[float]] = {column: [] for column in columns}
    for row in smallest.collect():
        values_by_column[row.column].append(row.value)
    return {
        column: sorted(values, key=lambda value: (value != 0, value))
        for column, values in values_by_column.items()
        if len(values) <= max_categories
    }


def index_categorical(df: DataFrame, categories: dict[str, list[float]]) -> DataFrame:
    """Replace categorical values with zero-based indices. Unseen values raise an error."""
    indexed_columns = {}
    for column, values in categories.items():
        position = array_position(constant(values, "array<double>"), col(column))
        unseen_error = raise_error(format_string(f"unseen {column}: %s", column))
        indexed_columns[column] = when(position > 0, position - 1.0).otherwise(
            unseen_error
        )
    return df.withColumns(indexed_columns)


def _entry(idx: Column, value: Column) -> Column:
    return struct(idx.alias("entry_no"), value.cast("double").alias("entry_value"))


def _materialize_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    return materialize(df, read_as=vector_schema(df.schema, vector_col))


def _array_sum(array_col: Column | str) -> Column:
    return aggregate(array_col, lit(0).cast("bigint"), lambda acc, x: acc + x)

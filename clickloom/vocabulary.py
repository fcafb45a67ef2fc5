"""The vocabulary of interest tags used as model features."""

from collections.abc import Iterable, Iterator, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    lit,
    overlay,
    sort_array,
    transform,
)

from clickloom.errors import InputError
from clickloom.functions.literals import build_map_lookup

# Capped because each tag adds a column to the wide table and a dimension to every model.
MAX_TAGS = 2_000

# The default vocabulary of IAB content categories: all top-level codes, then sub-codes.
STANDARD_TAGS = """
    IAB1 IAB2 IAB3 IAB4 IAB5 IAB6 IAB7 IAB8 IAB9 IAB10 IAB11 IAB12 IAB13
    IAB14 IAB15 IAB16 IAB17 IAB18 IAB19 IAB20 IAB21 IAB22 IAB23 IAB24 IAB25 IAB26
    IAB1-1 IAB1-2 IAB1-4 IAB1-5 IAB1-6 IAB1-7
    IAB2-1 IAB2-3 IAB2-4 IAB2-5 IAB2-15 IAB2-17 IAB2-21 IAB2-22
    IAB3-1 IAB3-11 IAB3-12
    IAB4-5 IAB4-9
    IAB6-2 IAB6-5 IAB6-7
    IAB7-1 IAB7-19 IAB7-30 IAB7-31 IAB7-32 IAB7-34 IAB7-36 IAB7-37 IAB7-39 IAB7-44 IAB7-45
    IAB8-5 IAB8-7 IAB8-8 IAB8-9
    IAB9-1 IAB9-2 IAB9-3 IAB9-4 IAB9-5 IAB9-6 IAB9-7 IAB9-8 IAB9-10 IAB9-11
    IAB9-12 IAB9-13 IAB9-14 IAB9-15 IAB9-16 IAB9-17 IAB9-18 IAB9-19 IAB9-20 IAB9-21
    IAB9-22 IAB9-23 IAB9-24 IAB9-25 IAB9-26 IAB9-27 IAB9-28 IAB9-29 IAB9-30 IAB9-31
    IAB10-2 IAB10-7
    IAB11-2 IAB11-4
    IAB12-1 IAB12-2 IAB12-3
    IAB13-3 IAB13-9
    IAB14-1 IAB14-3 IAB14-6 IAB14-7
    IAB15-1 IAB15-4 IAB15-6 IAB15-8 IAB15-10
    IAB16-3 IAB16-5
    IAB17-1 IAB17-2 IAB17-3 IAB17-4 IAB17-8 IAB17-9 IAB17-11 IAB17-12 IAB17-15
    IAB17-16 IAB17-17 IAB17-25 IAB17-26 IAB17-27 IAB17-28 IAB17-29 IAB17-30
    IAB17-35 IAB17-36 IAB17-37 IAB17-38 IAB17-39 IAB17-40 IAB17-41 IAB17-44
    IAB18-1 IAB18-3 IAB18-4 IAB18-5 IAB18-6
    IAB19-1 IAB19-2 IAB19-4 IAB19-5 IAB19-6 IAB19-14 IAB19-16 IAB19-18 IAB19-24 IAB19-28 IAB19-29
    IAB20-18
    IAB22-3
    IAB23-4
""".split()


class TagVocabulary:
    """An ordered set of tags.

    A tag's *position* is its contiguous zero-based index. Its *slot* is the number assigned by the
    vocabulary table, which defines the order but may have gaps.
    """

    def __init__(
        self, tags: Iterable[str] = STANDARD_TAGS, slots: Sequence[int] | None = None
    ):
        self.tags = tuple(tags)
        self.slots = tuple(range(len(self.tags)) if slots is None else slots)
        if len(self.tags) > MAX_TAGS:
            raise InputError(f"a tag vocabulary can hold at most {MAX_TAGS} tags")
        if None in self.tags or len(set(self.tags)) < len(self.tags):
            raise InputError("a tag vocabulary can hold no null and no tag twice")

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Build a vocabulary from a DataFrame with ``tag`` and ``slot`` columns."""
        rows = df.select("tag", "slot").orderBy("slot", "tag").take(MAX_TAGS + 1)
        return cls([row.tag for row in rows], [row.slot for row in rows])

    def __iter__(self) -> Iterator[str]:
        return iter(self.tags)

    def __len__(self) -> int:
        return len(self.tags)

    def slot_of(self, tag: Column) -> Column:
        """Return the tag's slot, or null if it is out of vocabulary."""
        return build_map_lookup(dict(zip(self.tags, self.slots)), "bigint")(tag)

    def knows(self, tag: Column) -> Column:
        """Return whether the tag is in the vocabulary."""
        return self.slot_of(tag).isNotNull()

    def slots_in(self, tags: Column | str) -> Column:
        """Map an array of tags to their slots in ascending order, ignoring unknown tags."""
        return sort_array(array_compact(transform(tags, self.slot_of)))

    def positions_in(self, tags: Column | str) -> Column:
        """Map an array of tags to their positions in ascending order, ignoring unknown tags."""
        position_of = build_map_lookup(
            {tag: position for position, tag in enumerate(self.tags)}, "int"
        )
        return sort_array(array_compact(transform(tags, position_of)))

    def flag_digits(self, positions: Column | str) -> Column:
        """Return a multi-hot string with a digit per vocabulary tag: 1 at ``positions``, else 0."""
        return aggregate(
            positions,
            lit("0" * len(self)).cast("binary"),
            lambda digits, position: overlay(digits, lit(b"1"), position + 1),
        ).cast("string")

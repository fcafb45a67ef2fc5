"""Case conversion and string formatting of numbers and arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collate,
    concat,
    format_string,
    lit,
    regexp_replace,
    when,
)


def lower(text: Column | str) -> Column:
    """Lowercase using Unicode rules. Spark's plain ``lower`` depends on the executor's locale."""
    return collate(F.lower(collate(text, "UNICODE")), "UTF8_BINARY")


def upper(text: Column | str) -> Column:
    """Uppercase using Unicode rules, regardless of the executor's locale."""
    return collate(F.upper(collate(text, "UNICODE")), "UTF8_BINARY")


def collapse_containing(text: Column, substring: str) -> Column:
    """Return ``substring`` if the text contains it, otherwise the original text."""
    return when(text.contains(substring), substring).otherwise(text)


def decimal_text(number: Column) -> Column:
    """Format a double in its shortest decimal form with no exponent, e.g. ``0.05`` or ``2.0``."""
    text = (number + 0.0).cast("string")  # Adding zero turns -0.0 into 0.0.
    fixed_point = regexp_replace(format_string("%.340f", number), r"(?<=\d)0+$", "")
    return when(text.contains("E"), fixed_point).otherwise(text)


def join_with_commas(items: Column | str) -> Column:
    """Join array elements with commas, rendering null elements as ``null``."""
    items = col(items) if isinstance(items, str) else items
    return array_join(items.cast("array<string>"), ",", "null")


def list_text(items: Column | str) -> Column:
    """Format an array as ``[320,50]``, ``[null,50]`` or ``[]``. A null array returns null."""
    return concat(lit("["), join_with_commas(items), lit("]"))


def quoted(name: str) -> str:
    """Quote and escape a data-derived column name for safe use in ``col`` or SQL."""
    return "`" + name.replace("`", "``") + "`"

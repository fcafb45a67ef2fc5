"""Helpers for selecting, adding and reordering columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from clickloom.errors import InputError
from clickloom.functions.text import quoted
from clickloom.operators.pinning import materialize


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise an ``InputError`` listing all missing columns, if there are any."""
    existing = set(df.columns)
    if missing := [name for name in names if name not in existing]:
        raise InputError(f"the input lacks these columns: {', '.join(missing)}")


def select_required(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns, raising ``InputError`` if any are missing."""
    require_columns(df, names)
    return df.select(*map(quoted, names))


def with_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each column in ``defaults`` that does not already exist."""
    existing = set(df.columns)
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in existing}
    )


def with_label(df: DataFrame) -> DataFrame:
    """Add a null ``label`` column if the input has none."""
    return with_missing_columns(df, {"label": lit(None).cast("int")})


def prepend_label(df: DataFrame, label: Column, drop: Sequence[str] = ()) -> DataFrame:
    """Add or replace ``label`` as the first column, and remove the columns in ``drop``."""
    other_cols = [quoted(name) for name in df.columns if name not in ("label", *drop)]
    return df.select(label.alias("label"), *other_cols)


def with_row_ids(df: DataFrame, name: str = "generated_id") -> DataFrame:
    """Assign a unique ID to every row, including exact duplicates.

    The result is materialized because the IDs are non-deterministic and may change if recomputed.
    """
    if name in df.columns:
        raise InputError(f"the input already has a column {name}")
    return materialize(df.select(monotonically_increasing_id().alias(name), "*"))

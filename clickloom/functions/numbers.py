"""ANSI-safe arithmetic and discretisation."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exp,
    greatest,
    lit,
    log1p,
    pmod,
    struct,
    try_divide,
)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for proper fractions with denominators below 10^18.

    Doubles cannot distinguish close fractions once the counts exceed 10^8. The key holds the first
    36 decimal places, enough to distinguish any two fractions in the supported range.
    """
    scale = lit(10**18).cast("decimal(19,0)")
    scaled_numerator = numerator.cast("decimal(18,0)") * scale
    remainder = pmod(scaled_numerator, denominator).cast("decimal(18,0)")
    return struct(
        floor_divide(scaled_numerator, denominator).alias("high"),
        floor_divide(remainder * scale, denominator).alias("low"),
    )


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(add, terms)


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability, saturating at exactly 0 or 1 for extreme values."""
    return 1.0 / (1.0 + exp(-margin))


def cross_entropy(margin: Column, target: Column) -> Column:
    """Compute the log loss from log-odds and a target in [0, 1], avoiding overflow."""
    return greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - target * margin


def binarize(value: Column, threshold: float = 0.0) -> Column:
    """Return 1 if the value is strictly above the threshold, else 0. Nulls are preserved."""
    return (value > threshold).cast("int")


def bucketize(value: Column, splits: Sequence[float]) -> Column:
    """Return the index of the left-closed bucket defined by ``splits``. Nulls are preserved."""
    return total((value >= split).cast("int") for split in splits)

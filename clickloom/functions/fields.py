"""Column expressions for parsing and normalising raw impression fields."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_replace,
    sort_array,
    split,
    when,
)

from clickloom.defaults import CLICK_WEIGHT, NO_CLICK_WEIGHT
from clickloom.functions.literals import build_map_lookup
from clickloom.functions.text import collapse_containing, lower, upper

OTHER = "other"
UNKNOWN_CARRIER = "NA"
MISSING_SIZE = "null"
TAG_PREFIX = "IAB"

# Sentinel values that are treated as missing.
INVALID_NETWORK = ""
INVALID_AD_TYPE = "CLICK"

# France's mobile country code, and the mobile network codes of its main carriers.
HOME_COUNTRY = "208"
CARRIER_CODES = {
    "orange": ("1", "01", "2", "02", "91", "95"),
    "sfr": ("9", "09", "10", "11", "13"),
    "bouygues": ("20", "21"),
    "free": ("15", "16"),
}


def os_name(os: Column | str) -> Column:
    """Lowercase the OS name and map all Windows variants to ``windows``."""
    return collapse_containing(lower(os), "windows")


def is_missing(value: Column, sentinel: str) -> Column:
    """Return whether the value is null or equals the sentinel."""
    return value.isNull() | (value == sentinel)


def fill_missing(
    value: Column, sentinel: str, replacement: Column | str | None
) -> Column:
    """Replace nulls and values equal to the sentinel with ``replacement``."""
    return when(value != sentinel, value).otherwise(replacement)


def carrier(
    network: Column,
    country: str = HOME_COUNTRY,
    codes: Mapping[str, Sequence[str]] = CARRIER_CODES,
    unlisted: str = UNKNOWN_CARRIER,
) -> Column:
    """Map an MCC-MNC code such as ``208-01`` to its carrier name.

    Unknown codes in ``country`` map to ``unlisted``; foreign, malformed and null ones to ``other``.
    """
    prefix = f"{country}-"
    name_by_code = {prefix + mnc: name for name, mncs in codes.items() for mnc in mncs}
    fallback = when(network.startswith(prefix), unlisted).otherwise(OTHER)
    return coalesce(build_map_lookup(name_by_code, "string")(network), fallback)


def has_size(ad_size: Column | str) -> Column:
    """Return whether the array has a non-null width and height."""
    return get(ad_size, 0).isNotNull() & get(ad_size, 1).isNotNull()


def size_label(ad_size: Column | str) -> Column:
    """Format width and height as ``320x50``, or as the string ``null`` if either is missing."""
    width, height = (get(ad_size, index).cast("string") for index in (0, 1))
    return coalesce(concat(width, lit("x"), height), lit(MISSING_SIZE))


def interest_tags(interests: Column | str, prefix: str = TAG_PREFIX) -> Column:
    """Extract sorted, distinct, uppercase content tags from a comma-separated string.

    Only tokens that start with the exact prefix are kept, and whitespace is not trimmed. The
    result is never null.
    """
    # Filter the string rather than the array so the expression stays in whole-stage codegen.
    delimited = concat_ws("", lit(","), interests)
    tags = upper(regexp_replace(delimited, f",(?!{re.escape(prefix)})[^,]*", ""))
    return sort_array(array_distinct(array_remove(split(tags, ","), "")))


def click_label(label: Column) -> Column:
    """Return 1 for a label of true or 1, and 0 for anything else, including null."""
    return when(label.cast("int") == 1, 1).otherwise(0)


def class_weight(
    label: Column, click: float = CLICK_WEIGHT, no_click: float = NO_CLICK_WEIGHT
) -> Column:
    """Return the training weight for a 0/1 label."""
    return when(label == 1, click).otherwise(no_click)


def predicted_label(prediction: Column) -> Column:
    """Return false for a prediction of 0, and true for anything else, including null."""
    return ~prediction.eqNullSafe(0)

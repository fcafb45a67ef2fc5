"""Helpers for embedding small Python collections in a query plan as literals."""

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import crc32, from_json, get, lit, try_element_at

_ENTRIES_PER_BUCKET = 8


def constant(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a constant column of ``data_type``.

    The value is serialised to a single JSON string that Spark constant-folds during planning,
    whereas ``lit`` would make one JVM call per element.
    """
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def build_map_lookup(
    entries: Mapping[str, Any], value_type: str
) -> Callable[[Column], Column]:
    """Build a function that looks up a string column in ``entries``; missing keys give null.

    Spark map lookups are linear scans, so the entries are hash-bucketed into small maps by CRC32.
    """
    n_buckets = len(entries) // _ENTRIES_PER_BUCKET
    if n_buckets <= 1:
        lookup_map = constant(dict(entries), f"map<string,{value_type}>")
        return lambda key: try_element_at(lookup_map, key)

    buckets: list[dict[str, Any]] = [{} for _ in range(n_buckets)]
    for entry_key, value in entries.items():
        buckets[zlib.crc32(entry_key.encode()) % n_buckets][entry_key] = value
    maps = constant(buckets, f"array<map<string,{value_type}>>")
    return lambda key: try_element_at(
        get(maps, (crc32(key) % n_buckets).cast("int")), key
    )

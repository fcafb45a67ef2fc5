"""Lookup of built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans import (
    cleaning,
    evaluation,
    features,
    feeds,
    profiling,
    rows,
    scoring,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    feeds,
    rows,
    cleaning,
    profiling,
    features,
    training,
    scoring,
    evaluation,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

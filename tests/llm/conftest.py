from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, SCHEMA


@pytest.fixture(scope="session")
def documents(table) -> Callable[..., DataFrame]:
    """A factory that builds documents from rows, with extra columns to expose name collisions."""

    def build(rows, n_partitions: int = 4) -> DataFrame:
        padded_rows = [(*row, None, None)[:4] for row in rows]
        extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        return (
            table(SCHEMA, padded_rows)
            .coalesce(n_partitions)
            .select("*", *extra_columns)
        )

    return build

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import joins, lookups, ordering
from clickloom.plans.inputs import Holdout, prepare_holdout
from clickloom.sources.tables import create_local_dataframe
from tests import brute_force, made_up


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A SparkSession with a time zone and locale chosen to expose code that depends on either."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.extraJavaOptions", "-Duser.language=tr -Duser.country=TR")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """A factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, list(rows), schema)


@pytest.fixture(scope="session")
def impressions(table) -> Callable[..., DataFrame]:
    """A factory that builds raw impressions from per-row overrides of the default values."""

    def build(*overrides: dict) -> DataFrame:
        rows = [
            made_up.DEFAULT_ROW | {"row_id": n} | override
            for n, override in enumerate(overrides)
        ]
        return table(made_up.SCHEMAS["impressions"], rows)

    return build


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """A data directory with small tables of edge-case rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def history_dir(spark, tmp_path_factory) -> str:
    """A data directory with enough impressions for model training."""
    tables = made_up.generate_edge_case_tables() | {
        "impressions": made_up.generate_impressions()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("history"), tables)


@pytest.fixture(scope="session")
def history(spark, history_dir) -> Holdout:
    """The impressions of ``history_dir``, cleaned and split by Spark."""
    return prepare_holdout(spark, history_dir)


@pytest.fixture(scope="session")
def plain_history() -> brute_force.HistoryDataset:
    """The same impressions as ``history``, cleaned, split and encoded in plain Python."""
    return brute_force.HistoryDataset(made_up.generate_impressions(), made_up.TAGS)


@pytest.fixture
def for_each(subtests) -> Callable[[Iterable[str], Callable[[str], None]], None]:
    """Run a check concurrently for each name, reporting each as a subtest.

    Concurrency helps because small queries spend most of their time in single-threaded planning.
    """

    def run(names: Iterable[str], check: Callable[[str], None]) -> None:
        with ThreadPoolExecutor(6) as pool:
            futures = {name: pool.submit(check, name) for name in names}
        for name, future in futures.items():
            with subtests.test(name):
                future.result()

    return run


@pytest.fixture
def as_if_huge(monkeypatch) -> None:
    """Lower every size threshold so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(lookups, "MAX_INLINE_ENTRIES", 25)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(ordering, "MAX_ROWS_IN_ONE_TASK", 0)
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 10)

"""Run every query on empty and single-row tables and validate its physical plan."""

import math

import pytest
from pyspark.sql import DataFrameWriter

from clickloom.operators.cleaning import clean, fit_cleaning_statistics
from clickloom.plans.catalog import all_queries
from clickloom.plans.inputs import load_served_model
from clickloom.sources.tables import read_table
from tests import made_up

QUERIES = all_queries()
FIXED_TABLES = ("tag_vocabulary", "model_weights")
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=[0, 1], ids=["no rows", "one row"])
def tiny_dir(request, spark, tmp_path_factory) -> str:
    tables = {
        name: rows if name in FIXED_TABLES else rows[: request.param]
        for name, rows in made_up.generate_edge_case_tables().items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("tiny"), tables)


@pytest.fixture
def only_sound_plans(spark, monkeypatch) -> None:
    """Reject unscalable operators in any write, checkpoint or collect, even inside a query."""

    def with_plan_check(action):
        def wrapper(self, *args, **kwargs):
            df = self._df if isinstance(self, DataFrameWriter) else self
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ]
            return action(self, *args, **kwargs)

        return wrapper

    actions = {
        type(spark.range(0)): "checkpoint collect toArrow",
        DataFrameWriter: "parquet csv",
    }
    for cls, method_names in actions.items():
        for name in method_names.split():
            monkeypatch.setattr(cls, name, with_plan_check(getattr(cls, name)))


@pytest.mark.usefixtures("only_sound_plans")
def test_queries_have_scalable_plans_and_preserve_session_state(
    spark, tiny_dir, for_each
):
    def check_query(name: str) -> None:
        result = QUERIES[name](spark, tiny_dir)
        floats = [
            value
            for row in result.collect()
            for value in row
            if isinstance(value, float)
        ]
        assert all(map(math.isfinite, floats))

    original_conf = spark.conf.getAll
    for_each(QUERIES, check_query)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_scoring_uses_pruned_scan_without_exchange(spark, odd_dir, capsys):
    requests_df = read_table(spark, odd_dir, "bid_requests")
    cleaned_df = clean(requests_df, fit_cleaning_statistics(requests_df))
    load_served_model(spark, odd_dir).score(cleaned_df).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(os)]" in plan
    assert "city" not in plan

import duckdb
import pytest

from clickloom.llm import queries
from clickloom.sources.tables import table_path
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA, load_documents, make_document_rows

STATEMENTS = {
    "exact_duplicates": queries.EXACT_DUPLICATES_SQL,
    "near_duplicates": queries.NEAR_DUPLICATES_SQL,
    "repetition_verdicts": queries.REPETITION_MEASURES_SQL,
}


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [*(row["text"] for row in load_documents()), *EDGE_CASE_TEXTS]
    table(SCHEMA, make_document_rows(texts)).write.parquet(
        table_path(path, "documents")
    )
    return path


def test_queries_match_reference_sql(spark, folder, for_each):
    def assert_matches_duckdb(query_name: str) -> None:
        with duckdb.connect() as connection:
            parquet_glob = f"{table_path(folder, 'documents')}/*.parquet"
            connection.read_parquet(parquet_glob).create_view("documents")
            expected = connection.sql(STATEMENTS[query_name])
            actual = getattr(queries, query_name)(spark, folder)
            assert actual.columns[: len(expected.columns)] == expected.columns
            assert_same_rows(actual.select(expected.columns), expected.fetchall())

    for_each(STATEMENTS, assert_matches_duckdb)

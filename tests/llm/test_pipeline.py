from collections import Counter

import corpus_pipeline
from clickloom.operators.pinning import materialize
from clickloom.sources.tables import table_path
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT, generate_text

CLEAN_ROWS = [
    (n, generate_text(200, n, lang), lang, f"s{n % 4}")
    for n, lang in enumerate(["ka", "ol"] * 30)
]
EDGE_CASE_ROWS = [
    (100, None, "ka", "s0"),
    (101, "12 34 !?", None, None),
    (102, "Это совсем другой язык и другое письмо", None, "s1"),
    (103, CLEAN_ROWS[0][1].upper(), "ka", "s2"),
    (104, CLEAN_ROWS[1][1] + " tail", "ol", "s3"),
    (105, LONG_TEXT, None, None),
    (None, generate_text(200, 777), "ka", "s0"),
    CLEAN_ROWS[2],
]


def test_each_stage_produces_expected_documents(spark, documents, tmp_path):
    docs, ids_by_stage = documents([*CLEAN_ROWS, *EDGE_CASE_ROWS]), []
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filters:
        result = materialize(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        docs = result
        ids_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    known_language_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = ids_by_stage
    assert known_language_ids == Counter([*range(60), 2, 103, 104, 105, None])
    assert exact_dedup_ids == known_language_ids - Counter([0, 2])
    assert near_dedup_ids == exact_dedup_ids - Counter([104])
    assert set(mixed_ids) <= set(near_dedup_ids) and set(mixed_ids.values()) == {1, 2}
    tokenized_df = tokenize(spark, docs, str(tmp_path))
    assert_same_rows(
        tokenized_df.select("doc_id", "round_trips"),
        ((n, True) for n in mixed_ids.elements()),
    )


def test_empty_corpus_returns_no_rows(spark, documents, tmp_path):
    documents([]).write.parquet(table_path(str(tmp_path), "documents"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "piece_ids" in result.columns and result.collect() == []

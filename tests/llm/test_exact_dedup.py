from collections import defaultdict

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error, sha2, when

from clickloom.llm import exact_dedup, key_filter
from clickloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, LONG_TEXT.upper()),
    (101, LONG_TEXT[:-1] + "!"),
    (102, "école İstanbul ΟΔΟΣ Straße é ́x"),
    (103, "École İSTANBUL ΟΔΟΣ STRAßE É ́X"),
    (104, "TITLE IN INK"),
    (105, "title in ink"),
    (None, "title in ink"),
    (None, "only without an id"),
    (106, "repeated row"),
    (106, "repeated row"),
    *((200 + n, "a third of all rows") for n in range(13)),
]


def brute_force_exact_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    max_id_by_text = {
        text: max(ids, key=lambda n: -1 if n is None else n)
        for text, ids in groups.items()
    }
    return [
        (doc_id, max_id_by_text[text], len(ids), doc_id == max_id_by_text[text])
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("filter_words", [key_filter.MAX_WORDS, 1])
def test_duplicate_groups_match_brute_force(
    documents, monkeypatch, as_if_huge, filter_words
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", filter_words)
    assert_same_rows(
        find_exact_duplicates(documents(ROWS)), brute_force_exact_dedup(ROWS)
    )


def test_keeps_one_row_per_distinct_text(documents):
    docs = documents(ROWS).withColumnsRenamed({"doc_id": "the.id", "text": "body"})
    deduplicated = drop_exact_duplicates(docs, "the.id", "body")
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("`the.id`"),
        {(row[1],) for row in brute_force_exact_dedup(ROWS)},
    )


def test_computes_full_hash_only_for_duplicate_candidates(documents, monkeypatch):
    def hash_or_raise(column_name: str):
        return when(
            col(column_name).startswith("same"), sha2(column_name, 256)
        ).otherwise(raise_error(concat(lit("hashed "), column_name)))

    monkeypatch.setattr(exact_dedup, "content_hash", hash_or_raise)
    rows = list(enumerate(["same a", "same b", "same b", "length", "only one so long"]))
    assert_same_rows(
        find_exact_duplicates(documents(rows), prefix_characters=4),
        brute_force_exact_dedup(rows),
    )


def test_empty_input_returns_no_rows(documents):
    assert find_exact_duplicates(documents([])).collect() == []

import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from clickloom.errors import InputError
from clickloom.llm import language, queries
from clickloom.llm.language import fit_language_model
from clickloom.llm.ngrams import count_ngrams
from clickloom.sources.tables import table_path
from tests.compare import assert_same_rows, data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    load_documents,
    make_document_rows,
    generate_text,
)

# One label covers two different kinds of text to simulate a language with two scripts.
LABELS = {"ka": "mixed", "zh": "mixed", "ol": "plain"}


@pytest.fixture(scope="module")
def model(documents):
    rows = [
        (n, generate_text(5 + 9 * n, n, lang), LABELS[lang])
        for lang in LABELS
        for n in range(30)
    ]
    rows += [(None, generate_text(80, 1, "ol"), "plain")] * 40
    rows += [
        (1, None, "ghost"),
        (2, "123 !", "ghost"),
        (3, generate_text(80, 2, "zh"), None),
    ]
    return fit_language_model(
        documents(rows), centroids_per_language=2, max_clustered_texts=25
    )


def test_fit_ignores_unlabeled_texts_and_texts_without_letters(model):
    assert model.languages == ("mixed", "mixed", "plain", "plain")
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=0), 1, rtol=1e-4)


def test_identifies_unseen_texts_of_any_length(model, documents):
    cases = [(lang, n) for lang in LABELS for n in (3, 10, 100, 3000)]
    actual = collect_by_doc_id(
        model.identify(
            documents(
                make_document_rows(generate_text(n, 999, lang) for lang, n in cases)
            )
        )
    )
    for doc_id, (lang, n_words) in enumerate(cases):
        assert (actual[doc_id]["lang_pred"], actual[doc_id]["rejected"]) == (
            LABELS[lang],
            False,
        )
        assert actual[doc_id]["score"] > 0.9 or n_words < 3000


def test_rejects_unknown_languages(model, documents):
    unknown_texts = [
        "Это совсем другой язык и другое письмо",
        "quixotic vexing jumpy fjord glyphs flex",
    ]
    docs = documents(
        make_document_rows([*unknown_texts, None, "42", generate_text(40, 998)])
    )
    accepted_df = model.drop_rejected(docs)
    assert accepted_df.columns == docs.columns
    assert list(collect_by_doc_id(accepted_df)) == [4]


def test_identify_handles_edge_case_texts(model, documents):
    actual = collect_by_doc_id(
        model.identify(documents(make_document_rows(EDGE_CASE_TEXTS)))
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        has_letter = any(map(str.isalpha, text or ""))
        assert actual[doc_id]["lang_pred"] in (
            model.languages if has_letter else ["und"]
        )
        assert 0 <= actual[doc_id]["score"] <= has_letter


def test_model_fitted_on_empty_table_predicts_undetermined(documents):
    actual = (
        fit_language_model(documents([])).identify(documents([(1, "words")])).first()
    )
    assert (actual.lang_pred, actual.score, actual.rejected) == ("und", 0, True)


def test_breaks_ties_by_language_sort_order(documents):
    docs = documents([(1, "the same text", "zz"), (2, "the same text", "aa")])
    actual = fit_language_model(docs).identify(docs).collect()
    assert [(row.lang_pred, row.rejected) for row in actual] == [("aa", False)] * 2


def test_fit_rejects_too_many_labels(documents, monkeypatch):
    monkeypatch.setattr(language, "MAX_CENTROIDS", 8)
    with pytest.raises(InputError, match="centroids"):
        fit_language_model(documents([(n, "text", f"label {n}") for n in range(3)]))


def test_ngrams_ignore_case_and_non_letters():
    features, counts = count_ngrams("AB, 12 ab!")
    line = " ab ab "
    ngrams = [
        line[start : start + n]
        for n in range(1, 5)
        for start in range(len(line) - n + 1)
    ]
    assert sorted(counts) == sorted(map(ngrams.count, set(ngrams)))
    assert features.tolist() == count_ngrams("ab ab")[0].tolist()


def test_ngram_counts_match_brute_force_on_edge_cases():
    def hash_ngram(ngram: str) -> int:
        hashed = 0
        for character in ngram:
            hashed = (hashed + ord(character)) * 0x9E3779B1 % 2**32
        return hashed >> 16

    for text in [*EDGE_CASE_TEXTS[:-1], "\u0301 \u0301", "1 " * 500 + "z"]:
        lower = (text or "").lower()
        words = "".join(
            c if unicodedata.category(c)[0] in "LM" else " " for c in lower
        ).split()
        line = f" {' '.join(words)} " if any(map(str.isalpha, lower)) else ""
        ngrams = (
            line[i : i + n] for n in range(1, 5) for i in range(len(line) - n + 1)
        )
        assert list(zip(*count_ngrams(text))) == sorted(
            Counter(map(hash_ngram, ngrams)).items()
        )


def test_spreads_learned_during_identify_match_fitted_spreads(documents):
    rows = [
        (n, generate_text(2 + n, n, lang), LABELS[lang])
        for lang in LABELS
        for n in range(40)
    ]
    rows += [
        *make_document_rows(EDGE_CASE_TEXTS),
        (None, generate_text(9, 1), "und"),
        (1, generate_text(9, 2), None),
        *rows[:5],
    ]
    docs = documents(rows)
    is_training = ~(col("doc_id") % 4).eqNullSafe(2)
    fitted_model = fit_language_model(docs.where(is_training))
    # This high threshold rejects about half of the texts, exposing any change in the spreads.
    expected = fitted_model.identify(docs, min_closeness=1.0).drop("text")

    partial_model = fit_language_model(docs.where(is_training), learn_spreads=False)
    labels = when(is_training, col("lang"))
    actual = partial_model.identify(docs, min_closeness=1.0, spreads_from=labels).drop(
        "n_ngrams"
    )
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)
    assert 30 < actual.where("rejected").count() < len(rows) - 30
    with pytest.raises(InputError, match="no spreads"):
        partial_model.drop_rejected(docs)


@pytest.mark.parametrize(
    "texts", [[], [None, "", "42", *(generate_text(30, n) for n in range(9))]]
)
def test_query_scores_each_text_once(spark, documents, tmp_path, monkeypatch, texts):
    n_scored = spark.sparkContext.accumulator(0)
    classifier = language._classifier

    def counting_classifier(*args, **kwargs):
        classify = classifier(*args, **kwargs)
        return lambda chunk: n_scored.add(len(chunk)) or classify(chunk)

    monkeypatch.setattr(language, "_classifier", counting_classifier)
    documents(make_document_rows(texts)).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    actual = queries.document_languages(spark, str(tmp_path))
    assert actual.columns == ["doc_id", "held_out", "lang_pred", "score", "rejected"]
    assert len(actual.collect()) == n_scored.value == len(texts)


def test_fitted_model_plan_has_single_python_udf_call(model, documents):
    docs = documents(make_document_rows([generate_text(5, 1)]))
    for result in (model.identify(docs), model.drop_rejected(docs)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert plan.count("in_chunks(") == 1


def test_held_out_accuracy(spark):
    actual = collect_by_doc_id(queries.document_languages(spark, data_dir("sf0.01")))
    held_out = [
        row for row in load_documents("sf0.01") if actual[row["doc_id"]]["held_out"]
    ]
    assert 200 < len(held_out) < 300
    assert (
        np.mean([actual[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out])
        > 0.98
    )
    assert np.mean([actual[row["doc_id"]]["rejected"] for row in held_out]) < 0.01

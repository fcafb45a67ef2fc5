import random

import pytest

from clickloom.errors import InputError
from clickloom.llm import queries
from clickloom.llm.license_notices import NOTICES
from clickloom.llm.licenses import MatchConfig, scan_licenses
from tests.compare import data_dir
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    load_documents,
    make_document_rows,
    generate_text,
    generate_words,
)


def test_each_notice_matches_only_its_own_license(documents):
    texts = [
        f"{generate_text(n, n)}\n# {notice[1].upper()}\n{generate_text(30, 1)}"
        for n, notice in enumerate(NOTICES)
    ]
    actual = collect_by_doc_id(scan_licenses(documents(make_document_rows(texts))))
    for n, (name, _) in enumerate(NOTICES):
        assert actual[n]["licenses"] == [name]
        matches = [
            (m["template"], m["start"], m["containment"]) for m in actual[n]["matches"]
        ]
        assert (n, n, 1.0) in matches


@pytest.mark.parametrize("band_rows", [1, 2])
def test_edited_notices_match_brute_force(documents, band_rows):
    def make_shingles(words: list[str]) -> set:
        return set(zip(words, words[1:], words[2:]))

    # Synthetic license templates.
    templates = {
        f"license {n}": generate_words(n, n, "ol") for n in (3, 12, 18, 28, 50, 90)
    }
    cases = []
    for seed in range(150):
        rng = random.Random(seed)
        name = rng.choice(list(templates))
        notice = list(templates[name])
        for _ in range(rng.randint(0, 1 + len(notice) // 9)):
            notice[rng.randrange(len(notice))] = "changed"
        cases.append(
            (name, [*generate_words(seed, seed), *notice, *generate_words(seed % 7, 0)])
        )

    docs = documents(make_document_rows(" ".join(words) for _, words in cases))
    template_rows = [(name, " ".join(words)) for name, words in templates.items()]
    actual = collect_by_doc_id(
        scan_licenses(docs, template_rows, MatchConfig(band_rows=band_rows))
    )
    for doc_id, (name, words) in enumerate(cases):
        template_shingles = make_shingles(templates[name])
        containment = len(template_shingles & make_shingles(words)) / len(
            template_shingles
        )
        expected = (
            [(name, containment)]
            if containment >= (0.8 if len(template_shingles) >= 16 else 1)
            else []
        )
        assert [
            (m["license"], m["containment"]) for m in actual[doc_id]["matches"]
        ] == expected
    assert 40 < sum(row["n_licenses"] for row in actual.values()) < 130


def test_scan_handles_edge_case_rows(documents):
    notice = max((text for name, text in NOTICES if name == "MIT"), key=len).split()
    rows = [
        *make_document_rows(EDGE_CASE_TEXTS),
        (100, f"{LONG_TEXT} Under the MIT license."),
        (101, "All rights reserved. " * 2000),
        (
            102,
            "GNU General Public License, version 2 or GNU General Public License, version 3",
        ),
        (103, " ".join([*notice[:25], generate_text(500, 1), *notice[25:]])),
        (None, "CC BY 4.0"),
        (None, "CC BY 4.0"),
        (None, "CC BY-SA 3.0"),
    ]
    result = scan_licenses(documents(rows)).collect()
    assert len(result) == len(EDGE_CASE_TEXTS) + 5
    assert {row.doc_id: row.licenses for row in result if row.licenses} == {
        100: ["MIT"],
        101: ["LicenseRef-All-Rights-Reserved"],
        102: ["GPL-2.0", "GPL-3.0"],
        None: ["CC-BY-4.0", "CC-BY-SA-3.0"],
    }
    assert scan_licenses(documents([])).collect() == []


def test_rejects_templates_with_invalid_length(documents):
    for text in ("too short", "far too long " * 400_000):
        with pytest.raises(InputError, match="template"):
            scan_licenses(documents([]), [("made up", text)])


def test_query_detects_license_notices(spark):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    actual = collect_by_doc_id(queries.document_licenses(spark, data_dir("sf0.001")))
    for row in load_documents():
        expected = [name for name, phrase in phrases.items() if phrase in row["text"]]
        assert actual[row["doc_id"]]["licenses"] == expected

from collections import defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.repetition import RepetitionRules, apply_repetition_rules, measure
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_doc_id,
    make_document_rows,
    generate_text,
)


def maximal_repeats(words: list[str], min_length: int) -> dict[tuple, list[int]]:
    """Map each maximal repeat (both its left and right contexts vary) to its start positions."""
    starts, padded = defaultdict(list), [*words, None]
    for start in range(len(words)):
        for stop in range(start + min_length, len(words) + 1):
            starts[tuple(words[start:stop])].append(start)
    return {
        ngram: positions
        for ngram, positions in starts.items()
        if all(
            len({padded[n + offset] for n in positions}) > 1
            for offset in (-1, len(ngram))
        )
    }


def covered(repeats: dict[tuple, list[int]]) -> list[int]:
    spans = (
        range(n, n + len(ngram)) for ngram, starts in repeats.items() for n in starts
    )
    return sorted(set().union(*spans))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from("aab"), max_size=40), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_repeats_match_brute_force(texts, min_length):
    rules = RepetitionRules(min_repeat_words=min_length)
    metrics = measure(pa.array(map(" ".join, texts)), rules)
    for i, words in enumerate(texts):
        repeats, spans = (
            maximal_repeats(words, min_length),
            metrics["repeat_spans"][i].as_py(),
        )
        assert metrics["n_maximal_repeats"][i] == len(repeats)
        assert metrics["longest_repeat"][i] == max(map(len, repeats), default=0)
        assert [
            n for span in spans for n in range(span["start"], span["stop"])
        ] == covered(repeats)
        assert metrics["n_repeat_words"][i] == len(covered(maximal_repeats(words, 3)))


def make_text_with_repeated_span(n_repeated: int, n_between: int) -> str:
    return f"{generate_text(n_repeated, 1)} {generate_text(n_between, 2)} {generate_text(n_repeated, 1)}"


def test_rules_at_threshold_boundaries(documents):
    expected_by_text = {
        None: (True, False),
        generate_text(49, 1): (True, False),
        generate_text(50, 1): (False, True),
        make_text_with_repeated_span(15, 70): (False, True),
        make_text_with_repeated_span(15, 69): (False, False),
        make_text_with_repeated_span(25, 50): (False, False),
        make_text_with_repeated_span(25, 49): (True, False),
        make_text_with_repeated_span(200, 2000): (False, True),
        make_text_with_repeated_span(201, 2000): (False, False),
        LONG_TEXT: (False, True),
        "la " * 100_000: (True, False),
    }
    actual = collect_by_doc_id(
        apply_repetition_rules(documents(make_document_rows(expected_by_text)))
    )
    for doc_id, expected in enumerate(expected_by_text.values()):
        assert (actual[doc_id]["base_failed"], actual[doc_id]["kept"]) == expected
    assert (actual[3]["covered_fraction"], actual[10]["longest_repeat"]) == (
        0.3,
        99_999,
    )


def test_rows_are_evaluated_independently(documents):
    result = apply_repetition_rules(
        documents([(None, generate_text(60, 1))] * 3, n_partitions=1)
    )
    assert [(row.kept, row.longest_repeat) for row in result.collect()] == [
        (True, 0)
    ] * 3
    assert apply_repetition_rules(documents([])).collect() == []

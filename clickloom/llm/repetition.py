"""Quality rules that flag repetitive documents.

A suffix array over each document's words finds its maximal repeats, of any length and at any
distance. A document fails if the repeats cover too much of it or if any one is too long. The rules
run in a single pass with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickloom.llm.documents import WORD_PATTERN
from clickloom.llm.runs import RaggedArray, Words
from clickloom.llm.suffix_array import SuffixArray
from clickloom.llm.tasks import Columns, valid_utf8_text, with_arrow_columns

# Characters that are typical of markup and code rather than prose.
SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_maximal_repeats long, longest_repeat long, "
    "covered_fraction double, repeat_spans array<struct<start: long, stop: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds, measured in words. A value equal to its threshold passes."""

    # Base rules: fail documents with too few words, or too many words in duplicate n-grams.
    min_words: int = 50
    window_words: int = 3
    max_window_percent: int = 50

    # Shorter repeats are treated as common phrases and count towards neither maximum below.
    min_repeat_words: int = 8
    max_covered_percent: int = 30
    max_repeat_words: int = 200


def apply_repetition_rules(
    docs: DataFrame,
    text_column: str = "text",
    rules: RepetitionRules = RepetitionRules(),
) -> DataFrame:
    """Add repetition metrics and the pass/fail flag ``kept`` to each document.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (see :data:`SYMBOLS`);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words in n-grams that occur at least twice, and ``base_failed``;
    * ``n_maximal_repeats`` and ``longest_repeat``, over repeats of at least ``min_repeat_words``;
    * ``repeat_spans``, the union of their occurrences as word ranges, and ``covered_fraction``.

    Words are compared exactly. Occurrences may overlap, and the first one counts too. A null or
    empty text has all-zero metrics and fails the minimum word count. Rows are processed
    independently, so ids and duplicate rows have no effect.

    Texts are never truncated. Other columns are preserved unless an output column has the same
    name, and an empty input returns no rows.
    """
    return with_arrow_columns(
        docs,
        valid_utf8_text(text_column),
        partial(measure, rules=rules),
        _RESULT_SCHEMA,
    )


def measure(texts: pa.Array, rules: RepetitionRules) -> Columns:
    """Compute the output columns of :func:`apply_repetition_rules` for a batch of texts."""
    texts = texts.fill_null("")
    words = Words.split(texts)
    n_words = words.codes.lengths
    n_distinct = len(words.distinct)
    terminated_codes = words.codes.ending_with(n_distinct)
    doc_indices = terminated_codes.owners
    suffix_array = SuffixArray.build(
        doc_indices * (n_distinct + 1) + terminated_codes.values
    )

    n_repeat_words = terminated_codes.totals(suffix_array.covered(rules.window_words))
    too_short = n_words < rules.min_words
    base_failed = too_short | (
        100 * n_repeat_words > rules.max_window_percent * n_words
    )

    positions, lengths = suffix_array.maximal_repeats(rules.min_repeat_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_indices[positions], lengths)
    is_covered = suffix_array.covered(rules.min_repeat_words)
    n_covered = terminated_codes.totals(is_covered)
    exceeds_max_coverage = 100 * n_covered > rules.max_covered_percent * n_words

    text_bytes = RaggedArray.unpack(texts, np.uint8)
    symbol_positions = np.flatnonzero(_IS_SYMBOL.take(text_bytes.values))
    return {
        "n_words": n_words,
        "word_chars": words.totals(pc.utf8_length(words.distinct).to_numpy()),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, text_bytes.offsets)),
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & ~exceeds_max_coverage
        & (longest_repeat <= rules.max_repeat_words),
        "n_maximal_repeats": np.bincount(doc_indices[positions], minlength=len(texts)),
        "longest_repeat": longest_repeat,
        "covered_fraction": n_covered / np.maximum(n_words, 1),
        "repeat_spans": _covered_spans(is_covered, terminated_codes.offsets),
    }


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    has_word = np.asarray(pc.match_substring_regex(lines.distinct, WORD_PATTERN), bool)
    codes = lines.codes.where(has_word[lines.codes.values])
    keys = np.sort(codes.owners * len(lines.distinct) + codes.values)
    return codes.totals(np.diff(keys, prepend=-1) == 0)


def _covered_spans(is_covered: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the spans of covered words in each text. A text's end sentinel is never covered."""
    starts, stops = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    starts_by_doc = RaggedArray(starts, np.searchsorted(starts, offsets))
    doc_offsets = offsets[starts_by_doc.owners]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, stops - doc_offsets], ["start", "stop"]
    )
    return starts_by_doc.lists(spans)

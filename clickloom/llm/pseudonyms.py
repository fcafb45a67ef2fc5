"""Format-preserving pseudonymization of PII.

Only valid values are replaced: card numbers must pass the Luhn check, IBANs must have correct check
digits, and dates must exist. Each pseudonym is another valid value, chosen by a keyed Feistel
permutation. The mapping is one-to-one and consistent across documents, and needs no lookup table
or shuffle.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickloom.errors import InputError
from clickloom.llm.feistel import FeistelPermutation
from clickloom.llm.personal_formats import FORMATS, HINT_PATTERN, PiiFormat
from clickloom.llm.runs import to_list
from clickloom.llm.tasks import Columns, valid_utf8_text, with_arrow_columns

KINDS = frozenset(fmt.kind for fmt in FORMATS)
MIN_KEY_BYTES = 16

_RESULT_SCHEMA = (
    "pseudonymized string, n_replaced long, "
    "replaced array<struct<kind: string, start: long, stop: long>>"
)


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    text_column: str = "text",
    kinds: Collection[str] = KINDS,
) -> DataFrame:
    """Add ``pseudonymized`` (the text with PII replaced), ``n_replaced`` and ``replaced``.

    ``replaced`` lists each pseudonym's kind and character span in the output text. No value maps to
    itself. Null text stays null, and text without PII is unchanged. Rows are processed
    independently, so document ids and duplicates have no effect. Anyone with the key can reverse
    the pseudonymization, so it must be protected like the original data.

    Texts are never truncated. Existing columns are preserved unless an output column has the same
    name. Empty input produces an empty DataFrame.
    """
    if len(key) < MIN_KEY_BYTES:
        raise InputError(f"the key must have at least {MIN_KEY_BYTES} bytes")
    if unknown_kinds := set(kinds) - KINDS:
        raise InputError(
            f"unknown kinds of personal data: {', '.join(sorted(unknown_kinds))}"
        )
    formats = [fmt for fmt in FORMATS if fmt.kind in kinds]

    def pseudonymize_batch(texts: pa.Array) -> Columns:
        results, spans = to_list(texts), [[]] * len(texts)
        for row, candidate_formats in find_candidate_formats(texts, formats).items():
            results[row], spans[row] = pseudonymize_text(
                results[row], key, candidate_formats
            )
        return {
            "pseudonymized": results,
            "n_replaced": list(map(len, spans)),
            "replaced": spans,
        }

    return with_arrow_columns(
        docs, valid_utf8_text(text_column), pseudonymize_batch, _RESULT_SCHEMA
    )


def find_candidate_formats(
    texts: pa.Array, formats: Sequence[PiiFormat]
) -> dict[int, list[PiiFormat]]:
    """Map the index of each row that may contain PII to its candidate formats, preserving order.

    Prefiltering with Arrow's regex engine rules out most formats far faster than a full search.
    """
    row_indices = np.flatnonzero(
        pc.match_substring_regex(texts, HINT_PATTERN).fill_null(False)
    )
    candidate_texts = texts.take(row_indices)
    formats_by_row = {}
    for fmt in formats:
        for row in row_indices[
            np.flatnonzero(pc.match_substring_regex(candidate_texts, fmt.hint))
        ].tolist():
            formats_by_row.setdefault(row, []).append(fmt)
    return formats_by_row


def pseudonymize_text(
    text: str, key: bytes, formats: Sequence[PiiFormat] = FORMATS
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and a ``(kind, start, stop)`` span for each pseudonym."""
    parts = []
    spans = []
    position = 0
    length_delta = 0
    for start, stop, kind, pseudonym in sorted(_iter_replacements(text, key, formats)):
        parts += [text[position:start], pseudonym]
        spans.append(
            (kind, start + length_delta, start + length_delta + len(pseudonym))
        )
        position = stop
        length_delta = length_delta + len(pseudonym) - (stop - start)
    return "".join([*parts, text[position:]]), spans


def _iter_replacements(
    text: str, key: bytes, formats: Sequence[PiiFormat]
) -> Iterator[tuple[int, int, str, str]]:
    """Yield replacements for each format's valid matches, masking them from later formats."""
    for fmt in formats:
        permute = partial(_permute, key, fmt.kind)
        masked_parts, last_end, position = [], 0, 0
        while match := fmt.pattern.search(text, position):
            pseudonym = fmt.replace(match, permute)
            if pseudonym is None:
                position = match.start() + 1
                continue
            yield *match.span(), fmt.kind, pseudonym
            masked_parts += [text[last_end : match.start()], "\n" * len(match[0])]
            last_end = position = match.end()
        text = "".join([*masked_parts, text[last_end:]])


def _permute(key: bytes, kind: str, number: int, n_values: int) -> int:
    return FeistelPermutation(n_values, key, kind).successor(number)

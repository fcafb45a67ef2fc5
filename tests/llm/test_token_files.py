import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.errors import InputError
from clickloom.llm import queries, subwords
from clickloom.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from clickloom.llm.subwords import SubwordEncoder, vocabulary_path
from clickloom.llm.token_files import (
    fetch_documents,
    read_token_files,
    write_token_files,
)
from tests.compare import assert_same_rows, data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, load_documents, generate_text

VOCABULARY_PATH = vocabulary_path(queries.SUBWORD_FILE)
TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)
ENCODER = SubwordEncoder(VOCABULARY_PATH)

ROWS = [
    *((100 - 7 * n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (None, "no id"),
    (500, "twice"),
    (500, "twice"),
    (500, "another text"),
]


def expected_documents(rows) -> list[tuple]:
    offset, documents = 0, []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]
        documents.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return documents


@pytest.fixture(scope="module")
def folder(documents, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tokens") / "a [new] folder")
    manifest = write_token_files(
        documents(ROWS), path, VOCABULARY_PATH, end_id=2, tokens_per_file=3
    )
    assert manifest.count() > 8
    return path


def test_token_files_round_trip_all_documents_in_order(spark, folder):
    Path(folder, "frames", "part-of-a-lost-executor.zst").write_bytes(b"cut off")
    assert_same_rows(read_token_files(spark, folder), expected_documents(ROWS))


def test_fetches_documents_by_id(table, folder):
    ids_df = table(
        "id int", [(100,), (100,), (79,), (500,), (80,), (-999,), (999,), (None,)]
    )
    expected = [row for row in expected_documents(ROWS) if row[0] in (100, 79, 500)]
    assert_same_rows(fetch_documents(folder, ids_df), expected)


def test_write_rejects_existing_directory(documents, folder):
    with pytest.raises(InputError, match="exists"):
        write_token_files(documents(ROWS), folder, VOCABULARY_PATH, end_id=2)


def test_empty_input_round_trips(spark, documents, tmp_path):
    write_token_files(documents([]), str(tmp_path / "none"), VOCABULARY_PATH, end_id=2)
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_query_checksums_match_reference_token_ids(spark):
    rows = [(row["doc_id"], row["text"]) for row in load_documents()]
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_documents(rows)]
    assert_same_rows(queries.token_file_digests(spark, data_dir("sf0.001")), expected)


def make_small_token_file() -> bytes:
    stream = pa.BufferOutputStream()
    writer = FrameWriter(stream, np.dtype("<u2"), level=3)
    for doc_id in range(3):
        writer.add(doc_id, np.arange(10) + doc_id)
    writer.finish()
    return stream.getvalue().to_pybytes()


def test_standard_zstd_reader_decompresses_token_file():
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(make_small_token_file())
    )
    expected = np.concatenate([np.arange(10) + doc_id for doc_id in range(3)])
    assert reader.readall() == expected.astype("<u2").tobytes()


def test_detects_corruption_without_affecting_other_frames():
    # Flip a bit in the first frame's token IDs to simulate corruption.
    content = bytearray(make_small_token_file())
    content[12] ^= 1
    reader = FrameReader(pa.BufferReader(content), "damaged")
    assert len(reader.read(np.array([1, 2]))) == 2
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(np.array([0]))
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(CorruptFileError, match="seek table"):
            FrameReader(pa.BufferReader(truncated), "cut")


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n'sİΣ̣̈́")), min_size=1
    )
)
def test_word_by_word_encoding_matches_reference_tokenizer(texts):
    expected = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
    assert ENCODER.word_by_word
    assert [ids.tolist() for ids in ENCODER.encode(pa.array(texts))] == expected


def test_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(subwords, "MEMO_BYTES", 500)
    for text in (generate_text(100, seed) for seed in range(5)):
        assert (
            ENCODER.encode(pa.array([text])).values.tolist()
            == TOKENIZER.encode(text).ids
        )


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    actual = SubwordEncoder(path).encode(pa.array(EDGE_CASE_TEXTS[:-1]))
    expected = [tokenizer.encode(text or "").ids for text in EDGE_CASE_TEXTS[:-1]]
    assert [ids.tolist() for ids in actual] == expected

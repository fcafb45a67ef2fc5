import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from clickloom.llm import queries
from clickloom.llm.piece_model import PieceModel
from clickloom.llm.pieces import decode_pieces, encode_pieces
from clickloom.llm.subwords import vocabulary_path
from tests.compare import data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    load_documents,
    make_document_rows,
)

VOCABULARY_PATH = vocabulary_path(queries.PIECE_FILE)
LIBRARY = SentencePieceProcessor(model_file=VOCABULARY_PATH)
MODEL = PieceModel(VOCABULARY_PATH)


def encode_texts(model: PieceModel, texts: list[str]) -> list[list[int]]:
    return [ids.tolist() for ids in model.encode(pa.array(texts))]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text("   aeinrst=-.\n▁") | st.text(st.characters(codec="utf-8")), min_size=1
    )
)
def test_piece_ids_match_sentencepiece(texts):
    assert encode_texts(MODEL, texts) == LIBRARY.encode(texts, num_threads=1)
    decoded = MODEL.decode(MODEL.encode(pa.array(texts))).to_pylist()
    assert decoded == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("kind", ["unigram", "user pieces", "no bytes"])
def test_model_variants_match_sentencepiece(tmp_path, kind):
    # Build synthetic variants from the base model's pieces.
    model = ModelProto.FromString(Path(VOCABULARY_PATH).read_bytes())
    rng = random.Random(0)
    if kind == "unigram":
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece in model.pieces:
            piece.score = -rng.uniform(1, 12)
    elif kind == "user pieces":
        model.pieces.add(piece="of▁the", type=ModelProto.SentencePiece.USER_DEFINED)
    else:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    path = tmp_path / "variant.model"
    path.write_bytes(model.SerializeToString())
    lines = [line for row in load_documents()[:20] for line in row["text"].splitlines()]
    texts = [*EDGE_CASE_TEXTS[1:12], *lines]
    reference_ids = SentencePieceProcessor(model_file=str(path)).encode(
        texts, num_threads=1
    )
    for actual, expected in zip(
        encode_texts(PieceModel(str(path)), texts), reference_ids, strict=True
    ):
        # Permutations of the same pieces have equal scores, so Viterbi may break ties either way.
        if kind == "unigram":
            actual, expected = (
                (sorted(ids), LIBRARY.decode(ids)) for ids in (actual, expected)
            )
        assert actual == expected


def test_edge_case_rows_round_trip(documents):
    rows = [*make_document_rows(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    result = decode_pieces(
        encode_pieces(documents(rows), VOCABULARY_PATH, verify=True), VOCABULARY_PATH
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.piece_ids == (None if row.text is None else LIBRARY.encode(row.text))
        assert (row.decoded, row.n_pieces) == (row.text, len(row.piece_ids or []))
        assert row.round_trips
    assert encode_pieces(documents([]), VOCABULARY_PATH).collect() == []


def test_decodes_special_and_invalid_ids(table):
    lead_byte_id = LIBRARY.piece_to_id("<0xC3>")
    ids = [[1, *LIBRARY.encode("hi"), 2], [lead_byte_id], [None], [-5], [99_999]]
    decoded = decode_pieces(
        table("piece_ids array<int>", zip(ids)), VOCABULARY_PATH
    ).collect()
    assert [row.decoded.strip() for row in decoded] == ["hi", "�", "⁇", "⁇", "⁇"]


def test_query_matches_sentencepiece(spark):
    actual = collect_by_doc_id(queries.sentence_pieces(spark, data_dir("sf0.001")))
    for row in load_documents():
        assert actual[row["doc_id"]]["piece_ids"] == LIBRARY.encode(row["text"])
        assert actual[row["doc_id"]]["round_trips"]

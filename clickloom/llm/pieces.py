"""SentencePiece encoding and decoding of DataFrames, each in a single pass with no shuffle.

Rows are processed independently, so document ids and duplicates have no effect. The model file is
read once and broadcast, so executors don't need access to it.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickloom.llm.documents import column
from clickloom.llm.piece_model import PieceModel
from clickloom.llm.runs import RaggedArray, lengths_to_offsets
from clickloom.llm.tasks import Columns, valid_utf8_text, with_arrow_columns


def encode_pieces(
    docs: DataFrame, model_path: str, text_column: str = "text", verify: bool = False
) -> DataFrame:
    """Add ``piece_ids``, matching the ``sentencepiece`` library's output, and ``n_pieces``.

    Empty text yields zero pieces, and null text yields null ids and zero pieces. Out-of-vocabulary
    characters use byte fallback if the model supports it, and the unknown piece otherwise.

    If ``verify`` is set, the ids are decoded in the same pass, and ``round_trips`` reports whether
    the result equals the input. It is false when normalization changes the text or a literal U+2581
    is decoded as a space.

    Texts are never truncated. Existing columns are preserved unless an output column has the same
    name. Empty input produces an empty DataFrame.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def encode_batch(texts: pa.Array) -> Columns:
        ids = model.value.encode(texts)
        columns = {
            "piece_ids": ids.lists(null=texts.is_null()),
            "n_pieces": ids.lengths,
        }
        if verify:
            columns["round_trips"] = pc.equal(
                model.value.decode(ids), texts.fill_null("")
            )
        return columns

    schema = "piece_ids array<int>, n_pieces long" + (
        ", round_trips boolean" if verify else ""
    )
    return with_arrow_columns(docs, valid_utf8_text(text_column), encode_batch, schema)


def decode_pieces(
    df: DataFrame, model_path: str, ids_column: str = "piece_ids"
) -> DataFrame:
    """Decode each array of piece ids into a ``decoded`` text column. Null arrays yield null.

    Control pieces decode to an empty string, null and unknown ids to the model's ``unk_surface``,
    and byte pieces that form invalid UTF-8 to U+FFFD.
    """
    model = df.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def decode_batch(id_lists: pa.Array) -> Columns:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = model.value.decode(
            RaggedArray(id_lists.flatten().fill_null(-1).to_numpy(), offsets)
        )
        return {"decoded": pc.if_else(id_lists.is_valid(), texts, None)}

    return with_arrow_columns(
        df, column(ids_column).cast("array<long>"), decode_batch, "decoded string"
    )

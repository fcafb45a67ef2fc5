"""Document scoring with a causal self-attention model trained on the corpus itself.

A word-level unigram model trained on the same documents provides a baseline. Document text is never
shuffled: it is read once for word counts and once for encoding. Training and inference then run on
the stored token IDs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from clickloom.llm.attention import AttentionModel
from clickloom.llm.documents import column, text_or_empty
from clickloom.llm.lm_training import TrainingConfig, fit_attention
from clickloom.llm.runs import RaggedArray, Words, lengths_to_offsets
from clickloom.llm.subwords import SubwordEncoder, token_id_dtype
from clickloom.llm.tasks import Columns, with_arrow_columns
from clickloom.llm.unigrams import FrequentWords, count_words
from clickloom.operators.pinning import scratch_tables, materialize

_WINDOWS_PER_BATCH = 2048
_HELD_OUT_ROUND = -1


def score_documents(
    docs: DataFrame,
    is_training: Column,
    tokenizer_path: str,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on all rows where ``is_training`` is true, then score every row.

    In addition to ``doc_id`` and ``held_out``, the result contains:

    * ``score``, the attention model's log10 probability of the text's subwords and its
      end-of-sequence (EOS) token, and ``n_subwords``, the subword count including EOS;
    * ``base_score``, the equivalent under the smoothed unigram model, over ``n_tokens`` tokens, of
      which ``n_known`` occur among the ``train_tokens`` tokens in the training rows.

    Both models use ASCII-lowercased text. A null or empty text consists of just the EOS token. Rows
    are treated independently in training and scoring, even if their ID is null or duplicated. With
    no training rows, all subwords are equally likely.
    """
    spark = docs.sparkSession
    encoder = SubwordEncoder(tokenizer_path)
    texts = docs.select(
        column(id_column).alias("doc_id"),
        (~is_training.eqNullSafe(True)).alias("held_out"),
        make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )
    with scratch_tables() as persist:
        word_counts = persist(count_words(texts.where(~col("held_out"))))
        frequent_words = FrequentWords.of(word_counts)
        encoded = persist(
            _encode(texts, encoder, frequent_words, config), partition_by=["round"]
        )
        train_df = encoded.where(col("round") != _HELD_OUT_ROUND)
        model = fit_attention(train_df, encoder.n_ids, config)

        scorer = _make_scorer(spark, model)
        scored = with_arrow_columns(
            encoded, col("subwords"), scorer, "score double, n_subwords long"
        )
        joined = scored.join(
            frequent_words.score_rare(encoded, word_counts, "row"), "row", "left"
        )
        return materialize(
            joined.fillna({"rare_known": 0, "rare_score": 0.0}).select(
                "doc_id",
                "held_out",
                "n_tokens",
                (col("n_known") + col("rare_known")).alias("n_known"),
                lit(frequent_words.n_tokens).cast("long").alias("train_tokens"),
                (col("base_score") + col("rare_score")).alias("base_score"),
                "score",
                "n_subwords",
            )
        )


def log10_probabilities(model: AttentionModel, ids: RaggedArray) -> np.ndarray:
    """Return the log10 probability of each token sequence under the model."""
    windows = model.windows(ids)
    log_probs = [
        model.log_probabilities(windows.take(slice(start, start + _WINDOWS_PER_BATCH)))
        for start in range(0, len(windows.inputs), _WINDOWS_PER_BATCH)
    ]
    return np.add.reduceat(
        np.concatenate(log_probs), lengths_to_offsets(ids.lengths + 1)[:-1]
    ) / np.log(10)


def _encode(
    docs: DataFrame,
    encoder: SubwordEncoder,
    frequent_words: FrequentWords,
    config: TrainingConfig,
) -> DataFrame:
    """Replace ``text`` with subword IDs and unigram statistics, and add ``round`` and ``row``."""
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        (encoder, frequent_words)
    )

    def encode_batch(texts: pa.Array) -> Columns:
        tokenizer, unigram_model = broadcast_models.value
        lowered = pc.ascii_lower(texts)
        words = Words.split(lowered)
        return {
            "subwords": tokenizer.encode(lowered, words).pack(),
            **unigram_model.score(words),
        }

    schema = "subwords binary, n_tokens long, n_known long, base_score double, rare_words array<string>"
    training_round = config.round_of(xxhash64("doc_id", "text"))
    keys = {
        "round": when(col("held_out"), _HELD_OUT_ROUND).otherwise(training_round),
        "row": monotonically_increasing_id(),
    }
    return with_arrow_columns(
        docs.withColumns(keys), col("text"), encode_batch, schema
    ).drop("text")


def _make_scorer(
    spark: SparkSession, model: AttentionModel
) -> Callable[[pa.Array], Columns]:
    broadcast_model = spark.sparkContext.broadcast(model)
    dtype = token_id_dtype(model.tree.n_ids - 1)

    def score_batch(subwords: pa.Array) -> Columns:
        ids = RaggedArray.unpack(subwords, dtype)
        return {
            "score": log10_probabilities(broadcast_model.value, ids),
            "n_subwords": ids.lengths + 1,
        }

    return score_batch

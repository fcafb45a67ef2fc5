"""Pipeline that turns raw documents into a shuffled, tokenised training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last pass every input column through unchanged, including any extra columns. Every stage processes
texts without truncation and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.exact_dedup import drop_exact_duplicates
from clickloom.llm.language import fit_language_model
from clickloom.llm.mixing import Mixture
from clickloom.llm.near_dedup import drop_near_duplicates
from clickloom.llm.pieces import encode_pieces
from clickloom.llm.queries import PIECE_FILE, MIXTURE_CONFIG
from clickloom.llm.subwords import vocabulary_path
from clickloom.operators.parallelism import ensure_min_partitions
from clickloom.operators.pinning import materialize_steps
from clickloom.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that don't resemble any language labelled in the corpus.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` only excludes the
    row from training. Duplicate rows are either all kept or all dropped.
    """
    docs = ensure_min_partitions(docs)
    return fit_language_model(docs).drop_rejected(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text: that with the largest id, and one of a repeated row.

    A null text equals the empty one, and a null id loses to any other.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate clusters of documents linked by an 80% overlap in five-word shingles.

    Each cluster keeps a single row with the smallest id. Rows with no words or a null id are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents, some of them twice, to reach each source's weight, then shuffle them.

    A null source is its own group. Texts with no words are dropped, and duplicate rows are counted
    separately.
    """
    return Mixture(docs, MIXTURE_CONFIG).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, verified by a round-trip decode.

    All rows are kept in order. Null text yields null ids, and empty text yields an empty array.
    """
    return encode_pieces(docs, vocabulary_path(PIECE_FILE), verify=True).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing between stages."""
    *upstream_stages, final_stage = (
        partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES
    )
    return final_stage(
        materialize_steps(read_table(spark, sf_dir, "documents"), upstream_stages)
    )

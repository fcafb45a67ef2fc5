"""Predefined queries over the ``documents`` table in a data directory.

The table has the columns ``doc_id``, ``text``, ``lang`` and ``source``. Where a query's columns can
be reproduced exactly in SQL, the equivalent DuckDB statement follows it.
"""

import logging
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when

from clickloom.llm.exact_dedup import content_hash, find_exact_duplicates
from clickloom.llm.language import fit_language_model
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.lm_scoring import score_documents
from clickloom.llm.minhash import SimilarityConfig
from clickloom.llm.mixing import Mixture, MixtureConfig
from clickloom.llm.near_dedup import find_near_duplicates
from clickloom.llm.pieces import encode_pieces
from clickloom.llm.pseudonyms import pseudonymize
from clickloom.llm.repetition import apply_repetition_rules
from clickloom.llm.subwords import vocabulary_path
from clickloom.llm.token_files import read_token_files, write_token_files
from clickloom.operators.parallelism import ensure_min_partitions
from clickloom.sources.storage import new_work_path
from clickloom.sources.tables import read_table

logger = logging.getLogger(__name__)

SUBWORD_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"
EOS_ID = 2

SECRET_CONFIG_KEY = "spark.clickloom.pseudonym.secret"
_EXAMPLE_KEY = "an example key, not a secret"

MIXTURE_CONFIG = MixtureConfig(
    weights=lambda sources: cycle([3, 1, 2]), total_share=1.5, max_epochs=2
)

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT_SQL = "coalesce(text, '')"
_LOWER_SQL = f"translate({_TEXT_SQL}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _read_texts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return ensure_min_partitions(
        _read_documents(spark, data_dir).select("doc_id", "text", *more), "doc_id"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    output_dir = new_work_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        output_dir,
        vocabulary_path(SUBWORD_FILE),
        EOS_ID,
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's content hash and the id retained from its exact-duplicate group."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text_sha256", content_hash("text")
    )
    return find_exact_duplicates(docs, carry=["text_sha256"])


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, {_LOWER_SQL} AS normalised FROM documents)
WINDOW equal AS (PARTITION BY normalised)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = _read_texts(spark, data_dir, "lang").withColumn("held_out", _in_fold(2, 4))
    model = fit_language_model(docs.where(~col("held_out")), learn_spreads=False)
    training_labels = when(~col("held_out"), col("lang"))
    return model.identify(docs, spreads_from=training_labels).drop("n_ngrams", "lang")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text, using the secret set under :data:`SECRET_CONFIG_KEY`."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, _EXAMPLE_KEY)
    if secret == _EXAMPLE_KEY:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY
        )
    pseudonymized_df = pseudonymize(_read_texts(spark, data_dir), secret.encode())
    return pseudonymized_df.drop("text").withColumnRenamed("pseudonymized", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a weighted source mixture of 1.5 epochs."""
    return Mixture(_read_documents(spark, data_dir), MIXTURE_CONFIG).usage()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates, linking documents with word-bigram Jaccard similarity >= 80%."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL)} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(IF(len(w) = 1, w, list_transform(
        list_zip(w[:-2], w[2:]), lambda pair: pair[1] || ' ' || pair[2]))) AS shingle
    FROM words),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    WHERE 5 * least(a.n, b.n) >= 4 * greatest(a.n, b.n)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return apply_repetition_rules(_read_texts(spark, data_dir)).drop("text")


REPETITION_MEASURES_SQL = f"""
WITH
words AS (SELECT doc_id, {_TEXT_SQL} AS t, {_WORDS_SQL.format(_TEXT_SQL)} AS w FROM documents),
lines AS (SELECT doc_id, unnest(string_split(t, chr(10))) AS line FROM words),
repeated_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_lines
    FROM lines WHERE len({_WORDS_SQL.format("line")}) > 0 GROUP BY doc_id),
windows AS (
    SELECT doc_id, unnest(range(len(w) - 2)) AS start,
        unnest(list_zip(w, w[2:], w[3:], true)) AS run
    FROM words),
repeated_words AS (
    SELECT doc_id, count(DISTINCT start + shift) AS n_covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) shifts(shift)
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_lines, 0) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM words LEFT JOIN repeated_lines USING (doc_id) LEFT JOIN repeated_words USING (doc_id)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models, holding out 20% of the documents from training."""
    return score_documents(
        _read_texts(spark, data_dir), ~_in_fold(1, 5), vocabulary_path(SUBWORD_FILE)
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    docs = _read_texts(spark, data_dir)
    return encode_pieces(docs, vocabulary_path(PIECE_FILE), verify=True).drop("text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions or quotes, with their positions."""
    return scan_licenses(_read_documents(spark, data_dir))

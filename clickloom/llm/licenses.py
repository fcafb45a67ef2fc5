"""License notice detection with MinHash LSH over sliding windows, using only DataFrame operations.

1. Documents and templates are split into shingles of lowercase alphanumeric words.
2. Templates are bucketed by length. Each bucket's window size and overlap guarantee that any notice
   in that bucket fits entirely within one window.
3. Each window keeps only the shingles that occur in the bucket's templates. Other shingles cannot
   contribute to containment, and dropping them only increases the similarity to a template.
4. LSH bands of the window's MinHash signature retrieve candidate templates. Each bucket has enough
   bands that a window containing a template almost certainly collides with it, regardless of the
   window's other content.
5. Candidates are verified by exact containment: the fraction of template shingles in the window.

Document text is read once and never shuffled. Only shingles that occur in a template are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_sort,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    log2,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from clickloom.errors import InputError
from clickloom.functions.literals import constant
from clickloom.functions.text import lower
from clickloom.llm.documents import select_id_and_text
from clickloom.llm.license_notices import NOTICES
from clickloom.operators.pinning import checkpoint, materialize

# The templates and their bands are broadcast, so their number and total length are limited.
MAX_TEMPLATES = 10_000
MAX_TEMPLATE_CHARACTERS = 4_000_000

# Maximum ratio of notice length to template length, allowing for names and other insertions.
_MAX_SPAN_RATIO = 1.25

_WINDOW_KEYS = ["owner", "reach", "window"]


@dataclass(frozen=True)
class MatchConfig:
    """Containment thresholds and LSH settings for matching windows to templates.

    A window must contain ``min_percent`` of a template's shingles. Templates with fewer than
    ``min_fuzzy_shingles`` must match in full, since a single word can indicate a different license.
    ``miss_probability`` bounds the false negative rate for a matching window. Windows are several
    times longer than their templates, so Jaccard similarity can be as low as 0.2, and each
    additional row per band requires five times as many bands.
    """

    shingle_words: int = 3
    min_percent: int = 80
    min_fuzzy_shingles: int = 16
    miss_probability: float = 1e-6
    band_rows: int = 1

    def n_needed(self, n_shingles: Column) -> Column:
        fuzzy_min = ceil(n_shingles * self.min_percent / 100)
        return when(n_shingles < self.min_fuzzy_shingles, n_shingles).otherwise(
            fuzzy_min
        )

    def n_bands(self, n_shingles: Column, max_span: Column) -> Column:
        """Return the band count for the worst case: a full window with the minimum overlap."""
        min_shared = self.n_needed(n_shingles)
        similarity = min_shared / (max_span * 1.5 + n_shingles - min_shared)
        log_band_miss_prob = log1p(-(similarity**self.band_rows))
        return ceil(log(lit(self.miss_probability)) / log_band_miss_prob).cast("int")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the sorted ``licenses``, ``n_licenses`` and ``matches`` for each ``doc_id``.

    ``templates`` holds (license, notice text) pairs. Each match has the ``license``, the
    ``template`` index, its ``containment``, and the ``start`` and ``stop`` word offsets of the
    best-matching span. A match is dropped if one with higher ``evidence`` covers at least half of
    its span.

    Null and empty texts have no licenses. Rows with the same ID, including null, are merged into
    one row with the matches from all their texts.

    Texts are never truncated. Extra columns are ignored, and empty input returns no rows.
    """
    catalog = _build_template_catalog(docs.sparkSession, templates, config)
    texts = select_id_and_text(docs, id_column, text_column)
    windows = materialize(_build_candidate_windows(texts, catalog, config))
    matches = _verify_candidates(
        _find_lsh_candidates(windows, catalog, config), windows, catalog, config
    )

    all_docs = matches.unionByName(texts.select("doc_id"), allowMissingColumns=True)
    by_doc = all_docs.groupBy("doc_id").agg(
        array_sort(collect_set("match")).alias("matches")
    )
    licenses = array_sort(array_distinct("matches.license"))
    return by_doc.select(
        "doc_id",
        licenses.alias("licenses"),
        size(licenses).cast("long").alias("n_licenses"),
        "matches",
    )


def _words(text_column: str) -> Column:
    return regexp_extract_all(lower(text_column), lit(r"[\p{L}\p{N}]+"), 0)


def _explode_shingles(df: DataFrame, width: int, *keys: Column | str) -> DataFrame:
    """Explode ``text`` into one row per ``position`` and ``shingle``, keeping the key columns."""
    words = df.select(*keys, _words("text").alias("words"))
    n_shingles = greatest(size("words") - width + 1, lit(0))
    shifted = [
        F.slice("words", shift + 1, n_shingles).alias(f"w{shift}")
        for shift in range(width)
    ]
    # A non-outer explode would add a filter on the array size and tokenize each text twice.
    ngrams = words.select(
        "*", posexplode_outer(arrays_zip(*shifted)).alias("position", "run")
    )
    shingle = concat_ws(" ", *(f"run.w{shift}" for shift in range(width)))
    return ngrams.withColumn("shingle", shingle).drop("words", "run")


def _band_keys(config: MatchConfig) -> Column:
    """Return a hash for each LSH band of the MinHash signature of ``shingles``."""

    def hash_band(band: Column) -> Column:
        def min_hash(row: int) -> Column:
            return array_min(
                transform("shingles", lambda x: xxhash64(band, lit(row), x))
            )

        return xxhash64("reach", band, *map(min_hash, range(config.band_rows)))

    return transform(sequence(lit(1), "n_bands"), hash_band)


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[tuple[str, str]], config: MatchConfig
) -> DataFrame:
    """Build one row per ``template`` with its ``license``, ``shingles`` and length bucket settings.

    ``reach`` is the maximum number of shingles that a notice in the bucket can span.
    """
    n_characters = sum(len(text) for _, text in templates)
    if len(templates) > MAX_TEMPLATES or n_characters > MAX_TEMPLATE_CHARACTERS:
        raise InputError("there are too many or too long templates to broadcast")
    entries = [
        {"template": index, "license": name, "text": text}
        for index, (name, text) in enumerate(templates)
    ]
    templates_df = spark.range(1, numPartitions=1).select(
        inline(
            constant(
                entries, "array<struct<template: int, license: string, text: string>>"
            )
        )
    )
    if too_short := templates_df.where(
        size(_words("text")) < config.shingle_words
    ).first():
        raise InputError(
            f"the template {too_short.text!r} has under {config.shingle_words} words"
        )

    max_span = (2 ** ceil(log2(count("*") * _MAX_SPAN_RATIO))).cast("int")
    catalog = (
        _explode_shingles(templates_df, config.shingle_words, "template", "license")
        .groupBy("template", "license")
        .agg(collect_set("shingle").alias("shingles"), max_span.alias("reach"))
    )
    n_bands = config.n_bands(size("shingles"), col("reach"))
    return checkpoint(
        catalog.withColumn("n_bands", F.max(n_bands).over(Window.partitionBy("reach")))
    )


def _build_candidate_windows(
    docs: DataFrame, catalog: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the windows with enough shingles to match some template, along with their ``hits``.

    The stride is half the bucket's ``reach``. Window w starts at stride w and spans three strides.
    """
    min_shared = F.min(config.n_needed(size("shingles"))).over(
        Window.partitionBy("reach")
    )
    buckets = catalog.select("reach", "n_bands", min_shared.alias("fewest"), "shingles")
    bucket_vocab = (
        buckets.withColumn("shingle", explode("shingles")).drop("shingles").distinct()
    )

    doc_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    shingles = _explode_shingles(docs, config.shingle_words, doc_key.alias("owner"))
    stride_id = floor(col("position") * 2 / col("reach"))
    return (
        shingles.join(broadcast(bucket_vocab), "shingle")
        .withColumn(
            "window", explode(sequence(greatest(stride_id - 2, lit(0)), stride_id))
        )
        .groupBy(*_WINDOW_KEYS, "n_bands", "fewest")
        .agg(collect_set(struct("position", "shingle")).alias("hits"))
        .withColumn("shingles", array_distinct("hits.shingle"))
        .where(size("shingles") >= col("fewest"))
    )


def _find_lsh_candidates(
    windows: DataFrame, catalog: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the distinct (window, ``template``) pairs that collide in at least one LSH band."""
    band = explode(_band_keys(config)).alias("band")
    template_bands = broadcast(catalog.select("template", band))
    return (
        windows.select(*_WINDOW_KEYS, band)
        .join(template_bands, "band")
        .drop("band")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, windows: DataFrame, catalog: DataFrame, config: MatchConfig
) -> DataFrame:
    """Check exact containment and return the best ``match`` for each text and template.

    Matches are ranked by highest containment, then shortest span, then earliest start.
    """
    pairs = candidates.join(windows.select(*_WINDOW_KEYS, "hits"), _WINDOW_KEYS).join(
        broadcast(catalog.select("template", "license", "shingles")), "template"
    )
    template_hits = F.filter(
        "hits", lambda hit: array_contains("shingles", hit["shingle"])
    )
    n_shared = size(array_distinct("own.shingle"))
    n_shingles = size("shingles")
    start = array_min("own.position")
    stop = array_max("own.position") + config.shingle_words
    match = struct(
        start.alias("start"),
        stop.alias("stop"),
        "license",
        "template",
        (n_shared / n_shingles).alias("containment"),
        (2 * n_shared - n_shingles).alias("evidence"),
    )
    return (
        pairs.withColumn("own", template_hits)
        .where(n_shared >= config.n_needed(n_shingles))
        .groupBy("owner", "template")
        .agg(min_by(match, struct(-n_shared, stop - start, start)).alias("match"))
        .groupBy("owner")
        .agg(collect_list("match").alias("rivals"))
        .select(
            "owner.doc_id",
            explode(_resolve_overlapping_matches(col("rivals"))).alias("match"),
        )
    )


def _resolve_overlapping_matches(matches: Column) -> Column:
    """Disambiguate similar templates that match the same span, such as two versions of a license.

    The higher ``evidence`` score wins: a template's matched shingles minus its missing shingles.
    """

    def suppresses(left: Column, right: Column) -> Column:
        overlap = least(left["stop"], right["stop"]) - greatest(
            left["start"], right["start"]
        )
        covers_half = 2 * overlap >= right["stop"] - right["start"]
        return covers_half & (left["evidence"] > right["evidence"])

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: suppresses(other, match))
    )

"""Nearest-centroid language identification with several TF-IDF centroids per language.

Each text is represented as a unit vector of character n-grams and assigned the language of the
centroid with the highest cosine similarity. Short texts score lower against every centroid: with k
distinct n-grams, a text's squared similarity to its own language is about k / (k + spread), where
spread is estimated per language. A text is rejected if it scores well below this expectation.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    greatest,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from clickloom.errors import InputError
from clickloom.functions.literals import build_map_lookup
from clickloom.llm.documents import column, unique_column_name
from clickloom.llm.ngrams import N_FEATURES, count_ngrams, normalized_tfidf
from clickloom.llm.runs import to_list
from clickloom.llm.tasks import (
    Columns,
    chunk_slices,
    apply_arrow_udf,
    map_batches,
    valid_utf8_text,
    with_arrow_columns,
)
from clickloom.operators.parallelism import get_shuffle_parallelism
from clickloom.operators.pinning import materialize
from clickloom.sources.tables import create_local_dataframe

UNDETERMINED = "und"

# Reject texts below this fraction of the cosine similarity expected for their length and language.
MIN_SIMILARITY = 0.4

# Centroids are broadcast, and take 256 MB at this limit.
MAX_CENTROIDS = 1024

_KMEANS_ITERATIONS = 8
_PREDICTION_SCHEMA = "lang_pred string, score double, n_ngrams long"


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    ``centroids`` has one unit-norm column per entry of ``languages`` and ``spreads``.
    ``spreads`` is None until estimated.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    spreads: tuple[float, ...] | None

    def identify(
        self,
        docs: DataFrame,
        text_column: str = "text",
        min_closeness: float = MIN_SIMILARITY,
        spreads_from: Column | None = None,
    ) -> DataFrame:
        """Add the predicted language ``lang_pred``, its cosine ``score`` and a ``rejected`` flag.

        Each prediction uses only that row's text. If the text is null or has no letters, or the
        model has no languages, the row is rejected with language ``und`` and score 0. Ties resolve
        to the language that sorts first.

        Texts are never truncated. Extra columns are preserved unless an output column has the same
        name, and empty input produces no rows.

        If ``docs`` includes the training rows, ``spreads_from`` can supply their language labels
        (null for other rows). Scores are then materialized eagerly and reused to estimate the
        spreads. That result contains ``n_ngrams`` instead of the text, to avoid copying the texts.
        """
        spark = docs.sparkSession
        text = valid_utf8_text(text_column)
        classify = _classifier(spark, self)
        if spreads_from is None:
            prediction = apply_arrow_udf(spark, text, classify, _PREDICTION_SCHEMA)
            output_columns = {name: prediction[name] for name in ("lang_pred", "score")}
            return docs.withColumns(
                output_columns | {"rejected": self._rejects(prediction, min_closeness)}
            )

        label = unique_column_name(docs, "label")
        labelled_df = docs.withColumn(
            label, when(_is_trainable(spreads_from, text), spreads_from)
        )
        scored_df = materialize(
            with_arrow_columns(labelled_df, text, classify, _PREDICTION_SCHEMA).drop(
                text_column
            )
        )
        model = replace(
            self, spreads=_estimate_spreads(scored_df, label, self.languages)
        )
        is_rejected = model._rejects(
            struct("lang_pred", "score", "n_ngrams"), min_closeness
        )
        return scored_df.withColumn("rejected", is_rejected).drop(label)

    def drop_rejected(
        self,
        docs: DataFrame,
        text_column: str = "text",
        min_closeness: float = MIN_SIMILARITY,
    ) -> DataFrame:
        """Filter out the rows that :meth:`identify` rejects, leaving the rest unchanged."""
        classify = _classifier(docs.sparkSession, self)
        prediction = apply_arrow_udf(
            docs.sparkSession,
            valid_utf8_text(text_column),
            classify,
            _PREDICTION_SCHEMA,
        )
        return docs.where(~self._rejects(prediction, min_closeness))

    def nearest(self, text: str | None) -> tuple[int, float, int]:
        """Return the nearest centroid index (or -1), its similarity and the distinct n-gram count."""
        features, counts = count_ngrams(text)
        if not len(features) or not self.languages:
            return -1, 0.0, 0
        similarities = normalized_tfidf(
            features, counts, self.idf
        ) @ self.centroids.take(features, axis=0)
        centroid_index = int(similarities.argmax())
        return (
            centroid_index,
            min(float(similarities[centroid_index]), 1.0),
            len(features),
        )

    def _rejects(self, prediction: Column, min_closeness: float) -> Column:
        """Return whether a text has no nearest centroid or its similarity is too low."""
        if self.spreads is None:
            raise InputError(
                "the model has no spreads; call identify with spreads_from"
            )
        lookup_spread = build_map_lookup(
            dict(zip(self.languages, self.spreads)), "double"
        )
        n_ngrams = prediction["n_ngrams"]
        expected_score = sqrt(
            n_ngrams / (n_ngrams + lookup_spread(prediction["lang_pred"]))
        )
        return when(
            n_ngrams > 0, prediction["score"] < min_closeness * expected_score
        ).otherwise(True)


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    centroids_per_language: int = 4,
    max_clustered_texts: int = 1000,
    learn_spreads: bool = True,
) -> LanguageModel:
    """Fit a classifier on the rows that have a language label and at least one letter of text.

    Document frequencies and spreads are computed over all such rows. Centroids are fitted by
    spherical k-means on at most ``max_clustered_texts`` distinct texts per language, sampled by
    hash.

    Estimating the spreads requires an extra pass over the texts. If they will be classified anyway,
    this can be deferred to :meth:`LanguageModel.identify`.
    """
    labelled_df = docs.select(
        column(language_column).cast("string").alias("lang"),
        valid_utf8_text(text_column).alias("text"),
    ).where(_is_trainable(col("lang"), col("text")))
    max_languages = MAX_CENTROIDS // centroids_per_language
    sample_df, n_texts = _sample_per_language(
        labelled_df, max_clustered_texts, max_languages
    )
    idf = _compute_idf(labelled_df, n_texts)

    def fit_centroids(texts: pa.Table) -> pa.Table:
        ngram_counts = map(count_ngrams, sorted(to_list(texts["text"])))
        vectors = [
            (features, normalized_tfidf(features, counts, idf))
            for features, counts in ngram_counts
            if len(features)
        ]
        centroids = list(_spherical_k_means(vectors, centroids_per_language).T)
        return pa.table(
            {
                "lang": texts["lang"][: len(centroids)],
                "centroid": pa.array(
                    [centroid.tobytes() for centroid in centroids], pa.binary()
                ),
            }
        )

    centroids_df = sample_df.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroid binary"
    )
    centroid_rows = sorted(centroids_df.collect())
    languages = tuple(row.lang for row in centroid_rows)
    weights = np.frombuffer(b"".join(row.centroid for row in centroid_rows), np.float32)
    centroids = weights.reshape(-1, N_FEATURES).T.copy()
    model = LanguageModel(idf, centroids, languages, spreads=None)
    if not learn_spreads:
        return model
    scored_df = with_arrow_columns(
        labelled_df,
        col("text"),
        _classifier(docs.sparkSession, model),
        _PREDICTION_SCHEMA,
    )
    return replace(model, spreads=_estimate_spreads(scored_df, "lang", languages))


def _is_trainable(language: Column, text: Column) -> Column:
    return language.isNotNull() & text.rlike(r"\p{L}")


def _classifier(
    spark: SparkSession, model: LanguageModel
) -> Callable[[pa.Array], Columns]:
    broadcast_model = spark.sparkContext.broadcast(model)
    languages = np.array([*model.languages, UNDETERMINED], object)

    def classify(texts: pa.Array) -> Columns:
        centroid_indices, scores, n_ngrams = map(
            np.array, zip(*map(broadcast_model.value.nearest, to_list(texts)))
        )
        return {
            "lang_pred": languages[centroid_indices],
            "score": scores,
            "n_ngrams": n_ngrams,
        }

    return classify


def _sample_per_language(
    labelled_df: DataFrame, size: int, max_languages: int
) -> tuple[DataFrame, int]:
    """Return each language's distinct texts with the smallest hashes, and the input row count."""
    spark = labelled_df.sparkSession
    hashed_df = labelled_df.withColumn(
        "lot", pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    )
    cutoff = greatest(F.min("lot"), size / approx_count_distinct("lot"))
    language_stats = (
        hashed_df.groupBy("lang").agg(cutoff, count("*")).take(max_languages + 1)
    )
    if len(language_stats) > max_languages:
        raise InputError(f"a model can have at most {MAX_CENTROIDS} centroids")
    cutoffs_df = create_local_dataframe(
        spark, language_stats, "lang string, cutoff double, n_rows long"
    )
    candidates_df = hashed_df.join(broadcast(cutoffs_df), "lang").where(
        col("lot") <= col("cutoff")
    )
    distinct_df = (
        candidates_df.drop("cutoff", "n_rows")
        .distinct()
        .repartition(get_shuffle_parallelism(spark), "lang")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sample_df = distinct_df.withColumn("rank", rank).where(col("rank") <= size)
    return sample_df, sum(n_rows for _, _, n_rows in language_stats)


def _compute_idf(labelled_df: DataFrame, n_texts: int) -> np.ndarray:
    def count_doc_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        frequencies = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                features = [
                    count_ngrams(text)[0] for text in to_list(batch["text"][chunk])
                ]
                frequencies += np.bincount(
                    np.concatenate(features), minlength=N_FEATURES
                )
        yield {
            "feature": np.flatnonzero(frequencies),
            "n_texts": frequencies[frequencies > 0],
        }

    partial_counts_df = map_batches(
        labelled_df.select("text"), count_doc_frequencies, "feature int, n_texts long"
    )
    features, counts = (
        partial_counts_df.groupBy("feature").sum("n_texts").toArrow().columns
    )
    frequencies = np.zeros(N_FEATURES)
    frequencies[features.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + frequencies))).astype(np.float32)


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> np.ndarray:
    """Return up to ``k`` unit-norm centroid columns for sparse unit vectors, with k-means++ seeding."""

    def compute_similarities(centroids: np.ndarray) -> np.ndarray:
        return np.array(
            [weights @ centroids.take(features, 0) for features, weights in vectors]
        )

    def compute_centroids(clusters: Iterable[Iterable[int]]) -> np.ndarray:
        sums = np.zeros((N_FEATURES, k), np.float32)
        for cluster_sum, members in zip(sums.T, clusters):
            for member in members:
                features, weights = vectors[member]
                cluster_sum[features] += weights
        norms = np.linalg.norm(sums, axis=0)
        return np.ascontiguousarray(sums[:, norms > 0] / norms[norms > 0])

    if len(vectors) <= k:
        return compute_centroids([member] for member in range(len(vectors)))
    rng = np.random.default_rng(0)
    seeds = []
    distances = np.ones(len(vectors))
    for _ in range(k):
        seeds.append([rng.choice(len(vectors), p=distances / distances.sum())])
        centroids = compute_centroids(seeds)
        distances = np.maximum(
            1 - compute_similarities(centroids).max(axis=1).astype(float), 1e-9
        )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = compute_similarities(centroids).argmax(axis=1)
        centroids = compute_centroids(
            np.flatnonzero(assignments == cluster) for cluster in range(k)
        )
    return centroids


def _estimate_spreads(
    scored_df: DataFrame, label: str, languages: Iterable[str]
) -> tuple[float, ...]:
    """Solve cosine^2 * (k + spread) = k on average over each language's correctly classified texts."""
    true_language = col(label).cast("string")
    squared_score = when(col("lang_pred") == true_language, col("score") ** 2)
    spread = try_divide(
        F.sum(col("n_ngrams") * (1 - squared_score)), F.sum(squared_score)
    )
    spreads = dict(scored_df.groupBy(true_language).agg(spread).collect())
    return tuple(spreads.get(language) or 0.0 for language in languages)

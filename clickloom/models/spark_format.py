"""Export and score click models in Spark ML's ``PipelineModel`` format.

An exported pipeline uses only built-in stages, so it loads without this library. It expects cleaned
rows: the seven feature columns and the ``interests`` array. An SQL stage builds each row's terms,
such as ``os=ios``, a vectorizer encodes the known terms as a sparse vector, and a logistic
regression scores it. The intercept is the margin of a row with no known terms.
"""

from collections import defaultdict

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from clickloom.errors import InputError
from clickloom.functions.numbers import sigmoid
from clickloom.models.base import ClickModel
from clickloom.models.scorecard import Scorecard
from clickloom.operators.categories import FLAG_OFF, FLAG_ON, INTERCEPT
from clickloom.operators.cleaning import FEATURE_COLUMNS
from clickloom.operators.tags import with_tag_flags
from clickloom.sources import storage
from clickloom.vocabulary import TagVocabulary

# Spark ML holds all of a model's weights in memory in a single process.
MAX_EXPORTED_WEIGHTS = 1_000_000

# Formats bidfloor as a category string. Must match functions.text.decimal_text.
_PRICE_SQL = (
    "IF(contains(string(bidfloor + 0D), 'E'),"
    " regexp_replace(format_string('%.340f', bidfloor), '(?<=[0-9])0+$', ''),"
    " string(bidfloor + 0D))"
)


class PipelineScorer(ClickModel):
    """A click model that scores cleaned rows with a pipeline ending in a logistic regression.

    In addition to ``interests``, the pipeline receives a flag column for each vocabulary tag.
    """

    def __init__(self, pipeline: PipelineModel, vocabulary: TagVocabulary):
        classifier = pipeline.stages[-1] if pipeline.stages else None
        if not isinstance(classifier, LogisticRegressionModel):
            raise InputError(
                "a Spark pipeline must end in a logistic regression to score clicks"
            )
        self._pipeline = pipeline
        self._margins = classifier.getRawPredictionCol()
        self.vocabulary = vocabulary
        self.threshold = classifier.getThreshold()

    def with_probability(self, cleaned: DataFrame) -> DataFrame:
        inputs = cleaned.select(
            *FEATURE_COLUMNS, "interests", struct("*").alias("_row")
        )
        scored = self._pipeline.transform(with_tag_flags(inputs, self.vocabulary))
        margins = scored.select(
            "_row.*", vector_to_array(col(self._margins))[1].alias("margin")
        )
        return margins.withColumn("probability", sigmoid(col("margin")))


def is_pipeline(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a saved ``PipelineModel``."""
    parts = storage.glob(spark, f"{storage.escape_glob(path)}/metadata/part-*")
    return bool(parts) and "org.apache.spark.ml.PipelineModel" in storage.read_text(
        spark, parts[0]
    )


def export_pipeline(model: Scorecard, path: str) -> None:
    """Save a scorecard as a pipeline with identical margins, overwriting any existing pipeline."""
    spark = model.weights.sparkSession
    escaped_path = storage.escape_glob(path)
    pipeline_glob = f"{escaped_path}/{{metadata,stages}}"
    n_expected = (
        storage.count_glob_matches(spark, pipeline_glob)
        if is_pipeline(spark, path)
        else 0
    )
    if (
        storage.is_file(spark, path)
        or storage.count_glob_matches(spark, f"{escaped_path}/*") > n_expected
    ):
        raise InputError(
            f"will not replace {path}: it holds something other than a saved pipeline"
        )

    intercept, weights = _relative_weights(model)
    value_exprs = {column: column for column in FEATURE_COLUMNS} | {
        "bidfloor": _PRICE_SQL
    }
    terms = ", ".join(
        f"concat('{column}=', {expr})" for column, expr in value_exprs.items()
    )
    tags = f"transform(interests, tag -> concat(tag, '={FLAG_ON}'))"
    term_builder = SQLTransformer(
        statement=f"SELECT *, array_compact(concat(array({terms}), {tags})) AS terms FROM __THIS__"
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(weights), "terms", "features", binary=True
    )

    # Construct the model in the JVM, since the Python API can only fit or load one.
    coefficients = _py2java(spark.sparkContext, DenseVector(list(weights.values())))
    java_class = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    classifier = LogisticRegressionModel(
        java_class("click_model", coefficients, intercept)
    )
    stages = [term_builder, vectorizer, classifier.setThreshold(model.threshold)]
    with storage.replacing(spark, path) as target:
        PipelineModel(stages).save(target)


def _relative_weights(model: Scorecard) -> tuple[float, dict[str, float]]:
    """Return the baseline margin (unseen values, no tags) and the term weights relative to it."""
    rows = model.weights.select("feature", "category", "weight").take(
        MAX_EXPORTED_WEIGHTS + 1
    )
    if len(rows) > MAX_EXPORTED_WEIGHTS:
        raise InputError(
            f"a model with over {MAX_EXPORTED_WEIGHTS} weights can't be exported"
        )
    weights: dict[str, dict] = defaultdict(dict)
    for feature, category, weight in rows:
        weights[feature][category] = weight

    baseline = weights[INTERCEPT].get(None, 0.0)
    term_weights = {}
    for feature in (*FEATURE_COLUMNS, *model.vocabulary):
        coefs = weights[feature]
        default = coefs.pop(None, 0.0)
        if feature not in FEATURE_COLUMNS:
            coefs, default = {FLAG_ON: coefs.get(FLAG_ON, default)}, coefs.get(
                FLAG_OFF, default
            )
        baseline += default
        term_weights |= {
            f"{feature}={value}": coefs[value] - default for value in sorted(coefs)
        }
    # CountVectorizerModel requires a non-empty vocabulary.
    return baseline, term_weights or {INTERCEPT: 0.0}

"""Save and load versioned model folders.

Each save creates a new numbered version and writes its ``model.json`` manifest last. Loading uses
the latest version that has a manifest. Saves are therefore atomic: a failed save leaves the
previous model active, and jobs still scoring with that model can keep reading its files.
"""

import json
import logging
import posixpath
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.errors import InputError
from clickloom.functions.fields import TAG_PREFIX
from clickloom.models.base import ClickModel
from clickloom.models.components import PrincipalComponents
from clickloom.models.scorecard import Scorecard
from clickloom.models.spark_format import PipelineScorer, is_pipeline
from clickloom.models.tree import Node, TreeModel
from clickloom.operators.categories import EMPTY_VOCABULARY
from clickloom.operators.cleaning import FEATURE_COLUMNS
from clickloom.operators.columns import require_columns
from clickloom.operators.indexing import CategoryIndex
from clickloom.operators.statistics import CleaningStatistics
from clickloom.operators.vectors import VectorLayout
from clickloom.sources import storage
from clickloom.sources.tables import replace_table
from clickloom.vocabulary import MAX_TAGS, TagVocabulary

log = logging.getLogger(__name__)

_MANIFEST = "model.json"


@dataclass(frozen=True)
class SavedModel:
    """A loaded model, with the time zone and statistics used to clean its training data."""

    model: ClickModel
    zone: str = "UTC"
    statistics_path: str | None = None

    def statistics(self, spark: SparkSession) -> CleaningStatistics:
        if self.statistics_path is None:
            raise InputError("this model was saved without cleaning statistics")
        return CleaningStatistics.load(spark, self.statistics_path)


def save_model(
    spark: SparkSession,
    model: ClickModel,
    path: str,
    statistics: CleaningStatistics | None = None,
    time_zone: str = "UTC",
) -> None:
    """Save the classifier, its encodings and its vocabulary as a new version under ``path``."""
    versions = _versions(spark, path)
    next_version = int(versions[-1].rsplit("-", 1)[1]) + 1 if versions else 1
    version_dir = posixpath.join(path, f"version-{next_version:06d}")

    manifest = {
        "threshold": model.threshold,
        "tags": model.vocabulary.tags,
        "zone": time_zone,
        "has_statistics": statistics is not None,
    }
    match model:
        case Scorecard():
            replace_table(model.weights, f"{version_dir}/weights")
            manifest |= {"kind": "scorecard", "notes": model.notes}
        case TreeModel():
            model.index.save(f"{version_dir}/index")
            manifest |= {
                "kind": "tree",
                "root": asdict(model.root),
                "loadings": model.components.loadings.tolist(),
                "explained_shares": model.components.explained_shares.tolist(),
            }
        case _:
            raise TypeError(f"can't save a {type(model).__name__}")
    if statistics is not None:
        statistics.save(f"{version_dir}/statistics")
    storage.publish_text(spark, f"{version_dir}/{_MANIFEST}", json.dumps(manifest))
    log.info("model saved in %s", version_dir)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a saved model version."""
    return bool(_versions(spark, path))


def require_model_folder(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` unless ``path`` already contains a saved model version."""
    if not has_model(spark, path):
        raise InputError(
            f"{path} is not a model folder that the training job has saved"
        )


def load_model(
    spark: SparkSession, path: str, vocabulary: TagVocabulary | None = None
) -> SavedModel:
    """Load a model folder, a fitted Spark ML pipeline or a Parquet weight table.

    A model folder includes its own vocabulary. A standalone table uses ``vocabulary`` if given, or
    infers it from its tag features. Raises ``InputError`` if the table has no usable weights.
    """
    if versions := _versions(spark, path):
        return _load_version(spark, versions[-1])
    if not storage.exists(spark, path):
        raise InputError(f"model {path} is missing")
    if is_pipeline(spark, path):
        return SavedModel(
            PipelineScorer(PipelineModel.load(path), vocabulary or EMPTY_VOCABULARY)
        )
    escaped_path = storage.escape_glob(path)
    if storage.is_file(spark, path) or storage.count_glob_matches(
        spark, f"{escaped_path}/*.parquet"
    ):
        table = spark.read.parquet(escaped_path)
        require_columns(table, ["feature"])
        model = Scorecard.from_table(
            table, _infer_vocabulary(table) if vocabulary is None else vocabulary
        )
        if not model.weights.isEmpty():
            return SavedModel(model)
    raise InputError(f"model {path} is empty: it has no usable weight")


def _infer_vocabulary(table: DataFrame) -> TagVocabulary:
    tags = (
        table.where(col("feature").startswith(TAG_PREFIX)).select("feature").distinct()
    )
    return TagVocabulary(sorted(row.feature for row in tags.take(MAX_TAGS + 1)))


def _versions(spark: SparkSession, path: str) -> list[str]:
    manifests = storage.glob(
        spark, f"{storage.escape_glob(path)}/version-*/{_MANIFEST}"
    )
    return [posixpath.dirname(manifest) for manifest in manifests]


def _load_version(spark: SparkSession, version_dir: str) -> SavedModel:
    manifest = json.loads(storage.read_text(spark, f"{version_dir}/{_MANIFEST}"))
    vocabulary = TagVocabulary(manifest["tags"])
    threshold = manifest["threshold"]
    if manifest["kind"] == "scorecard":
        weights = spark.read.parquet(storage.escape_glob(f"{version_dir}/weights"))
        model = Scorecard(weights, vocabulary, threshold, manifest["notes"])
    else:
        index = CategoryIndex.load(
            spark, f"{version_dir}/index", FEATURE_COLUMNS, vocabulary
        )
        components = PrincipalComponents(
            VectorLayout.of_indexes(index),
            np.array(manifest["loadings"]),
            np.array(manifest["explained_shares"]),
        )
        model = TreeModel(
            index, components, Node.from_dict(manifest["root"]), threshold
        )
    statistics_path = (
        f"{version_dir}/statistics" if manifest["has_statistics"] else None
    )
    return SavedModel(model, manifest["zone"], statistics_path)

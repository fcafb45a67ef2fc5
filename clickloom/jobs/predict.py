"""Batch scoring job that reads JSON requests and writes CSV with the predicted label first."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    struct,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from clickloom.defaults import MIN_CATEGORY_ROWS
from clickloom.errors import InputError
from clickloom.functions.fields import predicted_label, size_label
from clickloom.jobs.ingest import parsed_feed
from clickloom.models.persistence import load_model
from clickloom.operators.cleaning import clean, fit_cleaning_statistics
from clickloom.operators.pinning import observe
from clickloom.sources.csv_folder import write_csv
from clickloom.sources.json_feed import (
    MODEL_FIELDS,
    REQUEST_FIELDS,
    column_name,
    open_feed,
)
from clickloom.sources.storage import require_replaceable
from clickloom.vocabulary import TagVocabulary

log = logging.getLogger(__name__)

# Spark's CSV reader is limited to about this many columns, so feeds with more fields are rejected.
MAX_FIELDS = 20_000


@dataclass(frozen=True)
class PredictionReport:
    """Summary of a scoring run. Use ``schema`` to read the CSV output back."""

    n_lines: int
    n_predicted: int
    schema: StructType
    skipped_files: Sequence[str]

    @property
    def n_unpredicted(self) -> int:
        """Number of malformed lines plus records dropped by cleaning, excluding blank lines."""
        return self.n_lines - self.n_predicted


def predict(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    vocabulary: TagVocabulary | None = None,
    *,
    statistics: Literal["batch", "saved"] = "batch",
    min_os_rows: int = MIN_CATEGORY_ROWS,
    require_os: bool = True,
    with_probability: bool = False,
) -> PredictionReport:
    """Score records and write them as CSV: ``label`` first, then the raw fields sorted by name.

    Only ``size`` is reformatted, as ``320x50``, and any input label is dropped. Raw values are
    passed through scoring alongside the cleaned ones, which avoids a join and a shuffle.

    Every field gets a column, as does every partition key in directories like ``day=2024-04-10``.
    Partition values override the record's own. Names that are empty or collide case-insensitively
    get a ``_`` suffix.

    Records are cleaned with statistics fitted on the ``batch``, or with those ``saved`` with the
    model, which makes each prediction independent of the other rows. If ``model_path`` is a plain
    weights table, ``vocabulary`` can restrict which tags are used.
    """
    source = open_feed(spark, input_path)
    saved = load_model(spark, model_path, vocabulary)
    require_replaceable(spark, output_path, "csv")
    cleaning_stats = saved.statistics(spark) if statistics == "saved" else None

    partition_values = array(*source.partitions.values()).cast("array<string>")
    keep_cols = {"texts": _field_texts(), "folders": partition_values}
    lines = source.lines.withColumns(keep_cols)
    with parsed_feed(
        lines, REQUEST_FIELDS, list(keep_cols), MODEL_FIELDS, source.partitions
    ) as feed:
        cleaning_stats = cleaning_stats or fit_cleaning_statistics(
            feed.records, min_os_rows
        )
        with_raw_df = feed.records.withColumn("raw", struct("*"))
        scored_df = saved.model.score(
            clean(with_raw_df, cleaning_stats, ["raw"], saved.zone, require_os)
        )
        extra_cols = ["probability"] if with_probability else []
        output_df = scored_df.select(
            predicted_label(col("prediction")).alias("label"),
            *_infer_raw_columns(
                feed.records, list(source.partitions), reserved=["label", *extra_cols]
            ),
            *extra_cols,
        )
        observed_df, observation = observe(output_df, n_rows="count(*)")
        write_csv(observed_df, output_path)

    n_predicted = observation.get["n_rows"]
    report = PredictionReport(
        feed.n_lines, n_predicted, output_df.schema, source.skipped
    )
    log.info(
        "predictions: %d, lines without one: %d", n_predicted, report.n_unpredicted
    )
    return report


def _field_texts() -> Column:
    """Parse a line into a map of field name to string value, with nulls for known fields."""
    fields = from_json("raw_line", "map<string,string>")
    return transform_values(
        fields, lambda name, value: when(~name.isin(*REQUEST_FIELDS), value)
    )


def _infer_raw_columns(
    df: DataFrame, partitions: list[str], reserved: list[str]
) -> list[Column]:
    """Build an output column from the ``raw`` struct for each input field and partition key."""
    field_rows = df.select(explode(map_keys("texts"))).distinct().take(MAX_FIELDS + 1)
    if len(field_rows) > MAX_FIELDS:
        raise InputError(
            f"the input has over {MAX_FIELDS} different fields, too many for CSV"
        )
    field_names = sorted({*(name for (name,) in field_rows), *partitions} - {"label"})

    def get_raw_value(name: str) -> Column:
        if name in REQUEST_FIELDS:
            return (
                size_label("raw.ad_size")
                if name == "size"
                else col("raw")[column_name(name)]
            )
        record_value = try_element_at("raw.texts", lit(name))
        if name in partitions:
            return coalesce(get("raw.folders", partitions.index(name)), record_value)
        return record_value

    used_names = {name.lower() for name in ("", *reserved, *REQUEST_FIELDS)}

    def make_unique_name(name: str) -> str:
        while name not in REQUEST_FIELDS and name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        return name

    return [get_raw_value(name).alias(make_unique_name(name)) for name in field_names]

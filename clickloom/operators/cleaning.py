"""Data cleaning shared by training and scoring."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    struct,
)

from clickloom.defaults import MIN_CATEGORY_ROWS
from clickloom.functions import fields
from clickloom.functions.times import hour_of_day
from clickloom.operators.columns import require_columns, select_required, with_label
from clickloom.operators.frequencies import filter_not_null
from clickloom.operators.lookups import apply_lookups
from clickloom.operators.statistics import CleaningStatistics

log = logging.getLogger(__name__)

RAW_COLUMNS = (
    "os",
    "network",
    "app_or_site",
    "epoch_seconds",
    "bidfloor",
    "ad_size",
    "interests",
    "ad_type",
)

# Cleaned columns used as categorical features. The vocabulary tags are ordered after them.
FEATURE_COLUMNS = (
    "os",
    "network",
    "app_or_site",
    "hour_of_day",
    "bidfloor",
    "ad_size",
    "ad_type",
)


def clean(
    df: DataFrame,
    statistics: CleaningStatistics,
    keep: Sequence[str] = (),
    zone: str = "UTC",
    require_os: bool = True,
) -> DataFrame:
    """Transform raw impressions or requests, batch or streaming, into model input.

    The result has the ``keep`` columns, the feature columns, ``interests`` as a sorted tag array,
    and a 0/1 ``label``, which is 0 for unlabelled input. Rows with a null ``os`` are dropped, or
    mapped to ``other`` if ``require_os`` is false. Models use this narrow schema;
    ``tags.with_tag_flags`` expands it to one column per tag.
    """
    raw = select_required(with_label(df), [*keep, *RAW_COLUMNS, "label"])
    if require_os:
        raw = filter_not_null(raw, "os")
    network = fields.fill_missing(
        col("network"), fields.INVALID_NETWORK, statistics.network_mode
    )
    ad_type = fields.fill_missing(
        col("ad_type"), fields.INVALID_AD_TYPE, statistics.type_mode
    )
    return apply_lookups(
        raw, {"os": (statistics.frequent_os, fields.os_name("os"))}
    ).select(
        *keep,
        "os",
        fields.carrier(network).alias("network"),
        "app_or_site",
        hour_of_day(col("epoch_seconds"), zone).alias("hour_of_day"),
        coalesce("bidfloor", lit(statistics.bidfloor_mean)).alias("bidfloor"),
        fields.size_label("ad_size").alias("ad_size"),
        fields.interest_tags("interests").alias("interests"),
        fields.click_label(col("label")).alias("label"),
        ad_type.alias("ad_type"),
    )


def fit_cleaning_statistics(
    df: DataFrame, min_os_rows: int = MIN_CATEGORY_ROWS
) -> CleaningStatistics:
    """Check for the required columns, fit the cleaning statistics and log the row counts."""
    require_columns(df, RAW_COLUMNS)
    statistics = CleaningStatistics.fit(df, min_os_rows)
    n_input_rows = statistics.n_rows + statistics.n_dropped
    log.info(
        "rows before cleaning: %d, after cleaning: %d", n_input_rows, statistics.n_rows
    )
    return statistics


def clean_batch(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean a batch using statistics fitted on the same batch."""
    return clean(df, fit_cleaning_statistics(df), keep)


def invalid_value_conditions() -> dict[str, Column]:
    """Return a predicate per cleaning step, in order, matching raw values it drops or imputes."""
    return {
        "os": isnull("os"),
        "hour": isnull("epoch_seconds"),
        "network": fields.is_missing(col("network"), fields.INVALID_NETWORK),
        "interests": isnull("interests"),
        "bidfloor": isnull("bidfloor"),
        "label": isnull("label"),
        "type": fields.is_missing(col("ad_type"), fields.INVALID_AD_TYPE),
        "size": ~fields.has_size("ad_size"),
    }


def count_rows_by_stage(df: DataFrame) -> DataFrame:
    """Count the input, output and flagged rows of each cleaning step in a single pass."""
    checks = invalid_value_conditions()
    is_dropped = checks.pop("os")
    n_valid = count_if(~is_dropped)
    steps = [("os", count("*"), count_if(is_dropped))]
    steps += [
        (step, n_valid, count_if(~is_dropped & check)) for step, check in checks.items()
    ]
    report = [
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step"),
            rows_in.alias("rows_in"),
            n_valid.alias("rows_out"),
            rows_flagged.alias("rows_flagged"),
        )
        for step_no, (step, rows_in, rows_flagged) in enumerate(steps, start=1)
    ]
    return with_label(df).agg(array(*report).alias("steps")).select(inline("steps"))


def with_class_weights(df: DataFrame) -> DataFrame:
    """Binarize ``label`` and add a fixed class ``weight`` and a ``balancing_weight``.

    The latter is the fraction of rows in the other class, so both classes have equal total weight.
    """
    labelled = df.withColumn("label", fields.click_label(col("label")))
    label = col("label")
    class_weights = labelled.agg(array(avg(label), avg(1 - label))).scalar()
    return labelled.withColumns(
        {
            "weight": fields.class_weight(label),
            "balancing_weight": get(class_weights, label),
        }
    )

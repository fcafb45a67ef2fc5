"""Queries for the full cleaning pipeline and its individual stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, size

from clickloom.defaults import MIN_CATEGORY_ROWS, MIN_CATEGORY_ROWS_SMALL_DATA
from clickloom.functions import fields
from clickloom.functions.text import join_with_commas
from clickloom.functions.times import hour_of_day
from clickloom.operators import cleaning
from clickloom.operators.frequencies import (
    collapse_rare,
    column_mean,
    column_mode,
    with_frequency,
)
from clickloom.operators.statistics import CleaningStatistics
from clickloom.operators.tags import concat_tag_flags, with_tag_flags
from clickloom.plans import sql
from clickloom.plans.inputs import load_cleaned_history, load_tagged_impressions
from clickloom.sources.storage import new_work_path
from clickloom.sources.tables import read_table, read_vocabulary, replace_table

LOCAL_ZONE = "Europe/Paris"


def clean_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned impressions with tag flags, and return them with the flags as a bit string."""
    cleaned = load_cleaned_history(spark, data_dir)
    vocabulary = read_vocabulary(spark, data_dir)
    wide = replace_table(
        with_tag_flags(cleaned, vocabulary), new_work_path(spark, "cleaned")
    )
    compact = wide.select(*cleaned.columns, concat_tag_flags(vocabulary).alias("flags"))
    return compact.withColumn("interests", join_with_commas("interests"))


CLEAN_IMPRESSIONS_SQL = f"""
WITH {sql.cleaned_cte("cleaned", "impressions", "impressions")}
SELECT row_id, os, network, app_or_site, hour_of_day, bidfloor, ad_size,
    array_to_string(tags, ',') AS interests, {sql.CLICK} AS label, ad_type,
    {sql.FLAG_DIGITS} AS flags
FROM cleaned
"""


def clean_requests_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the unlabelled bid requests and add a 0/1 column per vocabulary tag."""
    cleaned = cleaning.clean_batch(
        read_table(spark, data_dir, "bid_requests"), ["request_id"]
    )
    wide = with_tag_flags(cleaned, read_vocabulary(spark, data_dir))
    return wide.withColumn("interests", join_with_commas("interests"))


def cleaning_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit cleaning statistics on the impressions, save them, and return a one-row summary."""
    statistics = cleaning.fit_cleaning_statistics(
        read_table(spark, data_dir, "impressions")
    )
    statistics.save(new_work_path(spark, "statistics"))
    return statistics.summary()


CLEANING_STATISTICS_SQL = f"""
WITH kept AS (FROM impressions WHERE os IS NOT NULL),
frequent AS (SELECT {sql.OS_NAME} AS name FROM kept GROUP BY 1 HAVING count(*) >= 100000)
SELECT count(*) AS n_rows,
    (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM frequent) AS frequent_os,
    {sql.mode("network", "kept")} AS network_mode,
    {sql.mode("ad_type", "kept")} AS type_mode,
    coalesce(avg(bidfloor), 0) AS bidfloor_mean
FROM kept
"""


def clean_with_saved_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bid requests with saved impression statistics, so each row is cleaned independently."""
    path = new_work_path(spark, "statistics")
    cleaning.fit_cleaning_statistics(read_table(spark, data_dir, "impressions")).save(
        path
    )
    requests = read_table(spark, data_dir, "bid_requests")
    cleaned = cleaning.clean(
        requests, CleaningStatistics.load(spark, path), keep=["request_id"]
    )
    vocabulary = read_vocabulary(spark, data_dir)
    flags = vocabulary.flag_digits(vocabulary.positions_in("interests"))
    string_columns = {"flags": flags, "interests": join_with_commas("interests")}
    return cleaned.withColumns(string_columns).drop("label")


CLEAN_WITH_SAVED_STATISTICS_SQL = f"""
WITH {sql.cleaned_cte("cleaned", "bid_requests", "impressions")}
SELECT request_id, os, network, app_or_site, hour_of_day, bidfloor, ad_size,
    array_to_string(tags, ',') AS interests, ad_type, {sql.FLAG_DIGITS} AS flags
FROM cleaned
"""


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, output and flagged rows for each of the eight cleaning stages."""
    return cleaning.count_rows_by_stage(read_table(spark, data_dir, "impressions"))


CLEANING_STAGE_COUNTS_SQL = """
SELECT 1 AS step_no, 'os' AS step, count(*) AS rows_in, count(os) AS rows_out,
    count(*) - count(os) AS rows_flagged
FROM impressions
UNION ALL
SELECT unnest([2, 3, 4, 5, 6, 7, 8]),
    unnest(['hour', 'network', 'interests', 'bidfloor', 'label', 'type', 'size']),
    count(*), count(*),
    unnest([
        count(*) - count(epoch_seconds),
        count(*) - count(nullif(network, '')),
        count(*) - count(interests),
        count(*) - count(bidfloor),
        count(*) - count(label),
        count(*) - count(nullif(ad_type, 'CLICK')),
        count(*) FILTER (ad_size[1] IS NULL OR ad_size[2] IS NULL)
    ])
FROM impressions WHERE os IS NOT NULL
"""


def clean_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise non-null OS names and collapse rare ones at both frequency thresholds."""
    os_df = read_table(spark, data_dir, "impressions").where(isnotnull("os"))
    os_df = os_df.select("row_id", fields.os_name("os").alias("os_name"))
    os_name = col("os_name")
    frequency = col("name_rows")
    return with_frequency(os_df, "os_name", "name_rows").select(
        "row_id",
        os_name,
        frequency,
        collapse_rare(os_name, frequency, MIN_CATEGORY_ROWS).alias("os"),
        collapse_rare(os_name, frequency, MIN_CATEGORY_ROWS_SMALL_DATA).alias(
            "os_fine"
        ),
    )


CLEAN_OS_SQL = f"""
SELECT row_id, {sql.OS_NAME} AS os_name, count(*) OVER (PARTITION BY os_name) AS name_rows,
    IF(name_rows >= 100000, os_name, 'other') AS os,
    IF(name_rows >= 100, os_name, 'other') AS os_fine
FROM impressions WHERE os IS NOT NULL
"""


def collapse_rare_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's publisher and its frequency, grouping rare publishers as ``other``."""
    df = read_table(spark, data_dir, "impressions").select("row_id", "publisher_id")
    publisher = col("publisher_id")
    frequency = col("publisher_rows")
    group = collapse_rare(publisher, frequency, MIN_CATEGORY_ROWS_SMALL_DATA)
    frequency_df = with_frequency(df, "publisher_id", "publisher_rows")
    return frequency_df.select(
        "row_id", publisher, frequency, group.alias("publisher_group")
    )


COLLAPSE_RARE_PUBLISHERS_SQL = """
SELECT row_id, publisher_id, count(*) OVER (PARTITION BY publisher_id) AS publisher_rows,
    IF(publisher_rows >= 100, publisher_id::VARCHAR, 'other') AS publisher_group
FROM impressions WHERE publisher_id IS NOT NULL
"""


def clean_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing network codes with the mode and map each code to its carrier."""
    df = read_table(spark, data_dir, "impressions")
    mode = column_mode(df, "network")
    network_code = fields.fill_missing(col("network"), fields.INVALID_NETWORK, mode)
    imputed_df = df.select("row_id", network_code.alias("network_code"))
    return imputed_df.withColumn("carrier", fields.carrier(col("network_code")))


CLEAN_NETWORK_SQL = f"""
SELECT row_id, network_code, {sql.carrier("network_code")} AS carrier
FROM (
    SELECT row_id,
        coalesce(nullif(network, ''), {sql.mode("network", "impressions")}) AS network_code
    FROM impressions
)
"""


def derive_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each impression's hour of day in UTC and in local time."""
    epoch_seconds = col("epoch_seconds")
    return read_table(spark, data_dir, "impressions").select(
        "row_id",
        hour_of_day(epoch_seconds).alias("hour_utc"),
        hour_of_day(epoch_seconds, LOCAL_ZONE).alias("hour_local"),
    )


DERIVE_HOUR_OF_DAY_SQL = f"""
SELECT row_id, {sql.HOUR_OF_DAY} AS hour_utc,
    CASE WHEN epoch_seconds BETWEEN 0 AND 2147483647
        THEN strftime(to_timestamp(epoch_seconds) AT TIME ZONE '{LOCAL_ZONE}', '%H')
    END AS hour_local
FROM impressions
"""


def clean_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's content tags and the slots of its in-vocabulary tags."""
    slots = read_vocabulary(spark, data_dir).slots_in("interests")
    return load_tagged_impressions(spark, data_dir).select(
        "row_id",
        join_with_commas("interests").alias("tags"),
        size("interests").alias("n_tags"),
        join_with_commas(slots).alias("slots"),
    )


CLEAN_INTERESTS_SQL = f"""
WITH tagged AS (SELECT row_id, {sql.TAGS} AS found FROM impressions),
known AS (
    SELECT row_id, string_agg(slot, ',' ORDER BY slot) AS slots
    FROM (SELECT row_id, unnest(found) AS tag FROM tagged) JOIN tag_vocabulary USING (tag)
    GROUP BY row_id
)
SELECT row_id, array_to_string(found, ',') AS tags, len(found)::INT AS n_tags,
    coalesce(slots, '') AS slots
FROM tagged LEFT JOIN known USING (row_id)
"""


def impute_type_and_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid ad types with the mode, and missing bid floors with the mean."""
    df = read_table(spark, data_dir, "impressions")
    mode = column_mode(df, "ad_type")
    mean = column_mean(df, "bidfloor")
    return df.select(
        "row_id",
        fields.fill_missing(col("ad_type"), fields.INVALID_AD_TYPE, mode).alias(
            "ad_type"
        ),
        coalesce("bidfloor", mean).alias("bidfloor"),
    )


IMPUTE_TYPE_AND_FLOOR_SQL = f"""
SELECT row_id, coalesce(nullif(ad_type, 'CLICK'), {sql.mode("ad_type", "impressions")}) AS ad_type,
    coalesce(bidfloor, avg(bidfloor) OVER (), 0) AS bidfloor
FROM impressions
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's 0/1 label, training weight, and class-balancing weight for this dataset."""
    df = read_table(spark, data_dir, "impressions").select("row_id", "label")
    return cleaning.with_class_weights(df)


CLASS_WEIGHTS_SQL = f"""
SELECT row_id, label, IF(label = 1, 0.985, 0.015)::DOUBLE AS weight,
    1 - count(*) OVER (PARTITION BY label) / count(*) OVER () AS balancing_weight
FROM (SELECT row_id, {sql.CLICK} AS label FROM impressions)
"""

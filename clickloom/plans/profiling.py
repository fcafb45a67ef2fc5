"""Data profiling queries: value counts, missing values, click rates, tags, drift and sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.defaults import MIN_CATEGORY_ROWS_SMALL_DATA, TREE_BINS
from clickloom.functions.fields import click_label
from clickloom.functions.times import utc_date
from clickloom.jobs.feature_value import compute_click_association
from clickloom.operators import profiling, sketches, tags
from clickloom.operators.categories import compute_drift
from clickloom.operators.cleaning import (
    FEATURE_COLUMNS,
    clean,
    clean_batch,
    fit_cleaning_statistics,
)
from clickloom.plans import sql
from clickloom.plans.inputs import load_tagged_impressions
from clickloom.sources.tables import read_table, read_vocabulary

_UNUSED_COLUMNS = ["ad_exchange", "city", "publisher_id", "user_id"]


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each value of the categorical columns before cleaning."""
    columns = ["os", "network", "app_or_site", "ad_type", "ad_exchange", "city"]
    return profiling.value_shares(read_table(spark, data_dir, "impressions"), columns)


CATEGORY_VALUE_COUNTS_SQL = """
SELECT column_name, category, count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM impressions) AS row_share
FROM impressions UNPIVOT INCLUDE NULLS (
    category FOR column_name IN (os, network, app_or_site, ad_type, ad_exchange, city)
)
GROUP BY column_name, category
"""


def top_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each high-cardinality column. Rank 1 is the mode."""
    columns = ["user_id", "publisher_id", "network", "interests"]
    return profiling.top_categories(
        read_table(spark, data_dir, "impressions"), columns, k=10
    )


TOP_BY_FREQUENCY_SQL = """
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT AS top_rank,
    category, count(*) AS n_rows
FROM (SELECT COLUMNS(['user_id', 'publisher_id', 'network', 'interests'])::VARCHAR FROM impressions)
    UNPIVOT (category FOR column_name IN (user_id, publisher_id, network, interests))
GROUP BY column_name, category
QUALIFY top_rank <= 10
"""


def distinct_ad_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw ad size with its cleaned label and row count."""
    return profiling.count_ad_sizes(read_table(spark, data_dir, "impressions"))


DISTINCT_AD_SIZES_SQL = f"""
SELECT {sql.SIZE_LIST} AS raw_size, {sql.SIZE_LABEL} AS size_label, count(*) AS n_rows
FROM impressions GROUP BY ALL
"""


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values that cleaning would drop or impute, per exchange and day received."""
    return profiling.count_missing_values(
        read_table(spark, data_dir, "impressions"), ["ad_exchange"]
    )


MISSING_VALUE_PROFILE_SQL = f"""
SELECT ad_exchange, {sql.RECEIVED_DAY} AS received_day, count(*) AS n_rows,
    count(*) - count(os) AS no_os,
    count(*) - count(nullif(network, '')) AS no_network,
    count(*) - count(epoch_seconds) AS no_time,
    count(*) - count(bidfloor) AS no_bidfloor,
    count(*) FILTER ({sql.SIZE_LABEL} = 'null') AS no_size,
    count(*) FILTER (len({sql.TAGS}) = 0) AS no_tags,
    count(*) - count(nullif(ad_type, 'CLICK')) AS no_type,
    count(*) - count(label) AS no_label
FROM impressions GROUP BY 1, 2
"""


def click_rate_by_os_carrier_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click rate by cleaned operating system, carrier and UTC hour of day."""
    impressions_df = read_table(spark, data_dir, "impressions")
    cleaned_df = clean(
        impressions_df,
        fit_cleaning_statistics(impressions_df, MIN_CATEGORY_ROWS_SMALL_DATA),
    )
    renamed_df = cleaned_df.withColumnRenamed("network", "carrier")
    return profiling.click_rates(renamed_df, ["os", "carrier", "hour_of_day"])


CLICK_RATE_BY_OS_CARRIER_HOUR_SQL = f"""
WITH {sql.cleaned_cte("cleaned", "impressions", "impressions", min_os_rows=100)}
SELECT os, network AS carrier, hour_of_day, count(*) AS n_rows,
    count(*) FILTER (label) AS n_clicks, n_clicks / n_rows AS click_rate
FROM cleaned GROUP BY 1, 2, 3
"""


def tag_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reach, click rate and lift of each interest tag for vocabulary selection."""
    tagged_df = load_tagged_impressions(spark, data_dir).withColumn(
        "label", click_label(col("label"))
    )
    return tags.compute_tag_metrics(tagged_df, read_vocabulary(spark, data_dir))


TAG_CLICK_RATES_SQL = f"""
SELECT tag, tag IN (SELECT tag FROM tag_vocabulary) AS in_vocabulary, count(*) AS n_rows,
    count(DISTINCT user_id) AS n_users, count(*) FILTER (label) AS n_clicks,
    n_clicks / n_rows AS click_rate,
    click_rate / (SELECT nullif(avg({sql.CLICK}), 0) FROM impressions) AS lift
FROM (SELECT unnest({sql.TAGS}) AS tag, user_id, label FROM impressions)
GROUP BY tag
"""


def align_tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tag flags vocabulary alignment keeps, drops or adds as all-zero columns."""
    vocabulary = read_vocabulary(spark, data_dir)
    return tags.align_with_vocabulary(
        load_tagged_impressions(spark, data_dir), vocabulary
    )


ALIGN_TAG_VOCABULARY_SQL = f"""
WITH seen AS (
    SELECT tag, count(*) AS n FROM (SELECT unnest({sql.TAGS}) AS tag FROM impressions) GROUP BY tag
)
SELECT tag, CASE WHEN slot IS NULL THEN 'dropped' WHEN n IS NULL THEN 'added' ELSE 'kept' END
    AS status, slot, coalesce(n, 0) AS n_rows
FROM seen FULL JOIN tag_vocabulary USING (tag)
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each cleaned feature's distribution drift between the history and the requests."""
    history_df = read_table(spark, data_dir, "impressions")
    statistics = fit_cleaning_statistics(history_df)
    requests_df = clean(read_table(spark, data_dir, "bid_requests"), statistics)
    return compute_drift(
        clean(history_df, statistics), requests_df, read_vocabulary(spark, data_dir)
    )


FEATURE_DRIFT_SQL = f"""
WITH sides AS (
    SELECT * REPLACE (0 AS row_id) FROM impressions
    UNION ALL BY NAME SELECT 1 AS row_id, * FROM bid_requests
),
{sql.cleaned_cte("cleaned", "sides", "impressions")},
{sql.feature_pairs_cte("pairs", "cleaned")},
shares AS (
    SELECT feature, count(*) FILTER (row_id = 0) AS old_rows, count(*) - old_rows AS new_rows,
        old_rows / nullif(sum(old_rows) OVER (PARTITION BY feature), 0) AS old_share,
        new_rows / nullif(sum(new_rows) OVER (PARTITION BY feature), 0) AS new_share
    FROM pairs GROUP BY feature, category
)
SELECT feature, count(*) FILTER (old_rows > 0) AS history_values,
    count(*) FILTER (new_rows > 0) AS request_values,
    sum(IF(old_rows = 0, new_rows, 0))::BIGINT AS unseen_rows,
    sum(abs(old_share - new_share)) / 2 AS distance
FROM shares GROUP BY feature
"""


def feature_click_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association with clicks for each feature and each column no model uses yet."""
    cleaned_df = clean_batch(
        read_table(spark, data_dir, "impressions"), keep=_UNUSED_COLUMNS
    )
    columns = [*FEATURE_COLUMNS, *_UNUSED_COLUMNS]
    return compute_click_association(
        cleaned_df, columns, read_vocabulary(spark, data_dir)
    )


FEATURE_CLICK_ASSOCIATION_SQL = f"""
WITH {sql.cleaned_cte("cleaned", "impressions", "impressions")},
{sql.feature_pairs_cte("model_pairs", "cleaned")},
pairs AS (
    FROM model_pairs
    UNION ALL SELECT row_id, unnest({_UNUSED_COLUMNS}),
        unnest([ad_exchange, city, publisher_id::VARCHAR, user_id::VARCHAR]) FROM cleaned
),
categories AS (
    SELECT feature, count(*) AS n, count(*) FILTER (label) AS clicks,
        sum(count(*)) OVER (PARTITION BY feature) AS all_rows,
        sum(count(*) FILTER (label)) OVER (PARTITION BY feature) AS all_clicks
    FROM pairs JOIN cleaned USING (row_id) GROUP BY feature, category
),
cells AS (SELECT *, n * all_clicks / all_rows AS expected FROM categories)
SELECT feature, count(n) AS n_categories,
    coalesce(sum(pow(clicks - expected, 2) / expected + pow(expected - clicks, 2) / (n - expected))
        FILTER (all_clicks NOT IN (0, all_rows)), 0) AS chi_square,
    greatest(count(*) FILTER (all_clicks NOT IN (0, all_rows)) - 1, 0) AS degrees_of_freedom,
    coalesce(sqrt(chi_square / sum(n)), 0) AS cramers_v
FROM (
    SELECT unnest({[*FEATURE_COLUMNS, *_UNUSED_COLUMNS]}) AS feature
    UNION ALL SELECT tag FROM tag_vocabulary
) LEFT JOIN cells USING (feature) GROUP BY feature
"""


def approx_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, per day and overall, to size a feature encoding."""
    impressions_df = read_table(spark, data_dir, "impressions")
    columns = ["os", "network", "bidfloor", "interests", "user_id", "publisher_id"]
    with_day_df = impressions_df.withColumn("received_day", utc_date("received_at"))
    return sketches.approx_distinct_counts(with_day_df, columns, "received_day")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values occurring in at least 0.2% of rows, with a count error within 0.1% of rows."""
    columns = ["os", "network", "user_id", "publisher_id"]
    return sketches.frequent_values(read_table(spark, data_dir, "impressions"), columns)


def approx_bidfloor_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 31 bid floor splits for equal-frequency bins, used for bucketing and trees."""
    impressions_df = read_table(spark, data_dir, "impressions")
    return sketches.quantile_splits(impressions_df, "bidfloor", TREE_BINS)

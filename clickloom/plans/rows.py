"""Queries for train/test splitting, row ID assignment and CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from clickloom.functions.fields import click_label, size_label
from clickloom.operators.columns import with_row_ids
from clickloom.operators.splitting import compute_leakage, split_at_random, with_split
from clickloom.plans import sql
from clickloom.sources.csv_folder import read_csv, write_csv
from clickloom.sources.storage import new_work_path
from clickloom.sources.tables import read_table


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign impressions to a deterministic 80/20 train/test split based only on ``row_id``."""
    split_df = with_split(read_table(spark, data_dir, "impressions"), "row_id")
    return split_df.select("row_id", "bucket", "split_part")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT row_id, {sql.bucket("row_id")} AS bucket, IF(bucket < 80, 'train', 'test') AS split_part
FROM impressions
"""


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate impressions that appear in both splits or have conflicting labels."""
    split_df = with_split(read_table(spark, data_dir, "impressions"), "row_id")
    return compute_leakage(
        split_df.withColumn("label", click_label(col("label"))), "impression_id"
    )


SPLIT_LEAKAGE_SQL = f"""
SELECT n_rows_each, count(*) AS n_ids, count(*) FILTER (n_parts = 2) AS in_both_parts,
    count(*) FILTER (n_labels = 2) AS with_both_labels
FROM (
    SELECT count(*) AS n_rows_each, count(DISTINCT {sql.bucket("row_id")} < 80) AS n_parts,
        count(DISTINCT {sql.CLICK}) AS n_labels
    FROM impressions WHERE impression_id IS NOT NULL GROUP BY impression_id
)
GROUP BY n_rows_each
"""


def random_split_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a seeded random 80/20 split to the requests, which have no key to split on."""
    split = split_at_random(read_table(spark, data_dir, "bid_requests"))
    return split.labelled().select("request_id", "publisher_id", "split_part")


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique, stable ID to each request row so that results can be joined back later."""
    with_ids_df = with_row_ids(read_table(spark, data_dir, "bid_requests"))
    return with_ids_df.select("generated_id", "request_id", "user_id", "bidfloor")


def export_requests_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the requests through CSV, including nested columns and special characters."""
    requests_df = read_table(spark, data_dir, "bid_requests").withColumn(
        "ad_size", size_label("ad_size")
    )
    output_dir = new_work_path(spark, "requests-csv")
    write_csv(requests_df, output_dir)
    flat_columns = {
        "device_maker": col("device.maker"),
        "device_screen_inches": col("device.screen_inches"),
        "received_micros": unix_micros("received_at"),
    }
    return (
        read_csv(spark, output_dir, requests_df.schema)
        .withColumns(flat_columns)
        .drop("device", "received_at")
    )


EXPORT_REQUESTS_CSV_SQL = f"""
SELECT * EXCLUDE (device, received_at) REPLACE ({sql.SIZE_LABEL} AS ad_size),
    device.maker AS device_maker, device.screen_inches AS device_screen_inches,
    epoch_us(received_at) AS received_micros
FROM bid_requests
"""

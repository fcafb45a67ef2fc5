"""Queries that validate and ingest the JSON feeds, archived with one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickloom.functions.text import list_text
from clickloom.jobs.ingest import build_field_report, ingest, build_line_report
from clickloom.jobs.sample import sample_lines
from clickloom.plans import sql
from clickloom.sources.json_feed import HISTORY_FIELDS
from clickloom.sources.storage import new_work_path
from clickloom.sources.tables import read_table

_BOTH_FEEDS_SQL = sql.json_objects("""(SELECT 'history' AS feed, * FROM history_lines
    UNION ALL SELECT 'request', * FROM request_lines)""")


def ingest_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the history feed into a typed table and quarantine malformed lines."""
    lines_df = read_table(spark, data_dir, "history_lines")
    output_dir = new_work_path(spark, "ingested")
    records_df = ingest(
        lines_df,
        HISTORY_FIELDS,
        f"{output_dir}/records",
        f"{output_dir}/quarantine",
        ["line_id"],
    )
    return records_df.withColumn("ad_size", list_text("ad_size"))


INGEST_HISTORY_LINES_SQL = f"""
WITH {sql.json_records("history_lines")}
SELECT row_id AS line_id, * EXCLUDE (row_id, request_id) REPLACE ({sql.SIZE_LIST} AS ad_size)
FROM records
"""


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank lines, malformed lines, type mismatches and records missing ``os`` per file."""
    return build_line_report(_union_feeds(spark, data_dir), ["feed", "file_name"])


MALFORMED_LINE_REPORT_SQL = f"""
SELECT feed, file_name, count(*) AS n_lines,
    count(*) FILTER (regexp_full_match(raw_line, '[ \\t]*')) AS n_blank,
    count(record) AS n_records,
    n_lines - n_blank - n_records AS n_broken,
    count(*) FILTER (
        json_type(record, '$.timestamp') <> 'NULL'
            AND {sql.json_field("timestamp", "BIGINT")} IS NULL
        OR json_type(record, '$.bidfloor') <> 'NULL'
            AND {sql.json_field("bidfloor", "DOUBLE")} IS NULL
        OR json_type(record, '$.size') <> 'NULL' AND {sql.json_field("size", "BIGINT[]")} IS NULL
        OR json_type(record, '$.label') <> 'NULL' AND {sql.json_field("label", "BOOLEAN")} IS NULL
    ) AS n_mistyped,
    count(record) FILTER (coalesce(json_type(record, '$.os'), 'NULL') = 'NULL') AS n_without_os
FROM {_BOTH_FEEDS_SQL} GROUP BY feed, file_name
"""


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a common type for every field in each feed, including rare fields."""
    return build_field_report(_union_feeds(spark, data_dir), ["feed"])


INFER_FEED_SCHEMA_SQL = f"""
WITH fields AS (
    SELECT feed, unnest(json_keys(record)) AS field_name,
        nullif(unnest(json_type(record, '$.*')), 'NULL') AS kind
    FROM {_BOTH_FEEDS_SQL}
)
SELECT feed, field_name,
    CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        ELSE 'string' END AS inferred_type,
    count(*) AS n_present, count(*) - count(kind) AS n_null
FROM fields GROUP BY feed, field_name
"""


def sample_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1,000 random lines of the history feed and write them out as a sample feed."""
    lines_df = read_table(spark, data_dir, "history_lines").select(
        "line_id", "file_name", "raw_line"
    )
    return sample_lines(lines_df, 1000, new_work_path(spark, "sample"))


def _union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    history_df, requests_df = (
        read_table(spark, data_dir, f"{feed}_lines").withColumn("feed", lit(feed))
        for feed in ("history", "request")
    )
    return history_df.unionByName(requests_df)

"""Queries that run the streaming jobs until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.cleaning import fit_cleaning_statistics
from clickloom.operators.statistics import CleaningStatistics
from clickloom.plans import sql
from clickloom.plans.inputs import load_served_model
from clickloom.sources.storage import new_work_path
from clickloom.sources.tables import read_table, read_vocabulary, stream_table
from clickloom.streaming.aggregates import (
    DailyStatistics,
    HourlyClickRate,
    ModelMonitor,
)
from clickloom.streaming.learning import BayesianLogisticUpdater, TagNaiveBayes
from clickloom.streaming.matching import (
    ScoreImpressionJoin,
    union_scores_and_impressions,
)
from clickloom.streaming.requests import RequestScoring


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming requests using the saved model and saved historical cleaning statistics."""
    work_dir = new_work_path(spark, "request-scoring")
    fit_cleaning_statistics(read_table(spark, data_dir, "impressions")).save(
        f"{work_dir}/statistics"
    )
    statistics = CleaningStatistics.load(spark, f"{work_dir}/statistics")
    job = RequestScoring(
        spark, work_dir, load_served_model(spark, data_dir), statistics
    )
    return job.catch_up(stream_table(spark, data_dir, "bid_requests"))


STREAM_SCORE_REQUESTS_SQL = f"""
WITH {sql.row_id_cte("requests", "bid_requests")}, {sql.scored("scored", "requests", "impressions")}
SELECT probability > 0.4955 AS label, request_id, publisher_id, probability
FROM scored JOIN requests USING (row_id)
"""


def stream_hourly_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click counts and rates per exchange and event-time hour, including all late data."""
    job = HourlyClickRate(spark, new_work_path(spark, "hourly-click-rate"))
    return job.catch_up(stream_table(spark, data_dir, "impressions"))


STREAM_HOURLY_CLICK_RATE_SQL = """
SELECT epoch_seconds - (epoch_seconds % 3600 + 3600) % 3600 AS hour_start, ad_exchange,
    count(*) AS n_rows, count(*) FILTER (label) AS n_clicks, n_clicks / n_rows AS click_rate,
    count(*) FILTER (epoch_us(received_at) > (epoch_seconds::HUGEINT + 3600) * 1000000) AS n_late
FROM impressions WHERE epoch_seconds IS NOT NULL GROUP BY 1, 2
"""


def stream_cleaning_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the cleaning statistics incrementally, with a snapshot for the end of each day."""
    job = DailyStatistics(spark, new_work_path(spark, "daily-statistics"))
    return job.catch_up(stream_table(spark, data_dir, "impressions"))


_SO_FAR_SQL = "(FROM kept WHERE kept.day <= days.day)"

STREAM_CLEANING_STATISTICS_SQL = f"""
WITH kept AS MATERIALIZED (
    SELECT {sql.RECEIVED_DAY} AS day, {sql.OS_NAME} AS name, network, ad_type, bidfloor
    FROM impressions WHERE os IS NOT NULL
)
SELECT day AS received_day, (SELECT count(*) FROM {_SO_FAR_SQL}) AS n_rows,
    coalesce((
        SELECT string_agg(name, ',' ORDER BY name)
        FROM (SELECT name FROM {_SO_FAR_SQL} GROUP BY name HAVING count(*) >= 100000)
    ), '') AS frequent_os,
    {sql.mode("network", _SO_FAR_SQL)} AS network_mode,
    {sql.mode("ad_type", _SO_FAR_SQL)} AS type_mode,
    coalesce((SELECT avg(bidfloor) FROM {_SO_FAR_SQL}), 0) AS bidfloor_mean
FROM (SELECT DISTINCT day FROM kept) AS days
"""


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's confusion counts, precision and recall in 24h windows sliding by 6h."""
    job = ModelMonitor(spark, new_work_path(spark, "model-monitor"))
    return job.catch_up(stream_table(spark, data_dir, "score_log"))


STREAM_MODEL_MONITOR_SQL = f"""
WITH {sql.OUTCOMES},
windowed AS (
    SELECT *, (floor(epoch_us(scored_at) / 21600e6)::BIGINT - unnest(range(4))) * 21600
        AS window_start
    FROM outcomes
)
SELECT model_name, window_start, {sql.CONFUSION_COUNTS},
    {sql.ratio("tp", "tp + fp")} AS click_precision, {sql.ratio("tp", "tp + fn")} AS click_recall
FROM windowed GROUP BY model_name, window_start
"""


def stream_prediction_join_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the score and impression streams, keeping scores up to an hour after the impression."""
    scores_df = stream_table(spark, data_dir, "score_log")
    impressions_df = stream_table(spark, data_dir, "impressions")
    job = ScoreImpressionJoin(spark, new_work_path(spark, "score-matching"))
    return job.catch_up(union_scores_and_impressions(scores_df, impressions_df))


STREAM_PREDICTION_JOIN_BACK_SQL = """
SELECT score > 0.4955 AS label, row_id, model_name, publisher_id, os,
    (epoch_us(scored_at) - epoch_us(received_at)) // 1000000 AS delay_seconds
FROM score_log JOIN impressions USING (row_id)
WHERE score IS NOT NULL AND epoch_us(scored_at) - epoch_us(received_at) BETWEEN 0 AND 3600000000
"""


def stream_naive_bayes_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a naive Bayes model incrementally on the interest flags of streaming impressions."""
    job = TagNaiveBayes(
        spark, new_work_path(spark, "tag-bayes"), read_vocabulary(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "impressions")).drop("class_rows")


STREAM_NAIVE_BAYES_TAGS_SQL = f"""
WITH flags AS (
    SELECT {sql.CLICK} AS label, {sql.TAGS} AS tags,
        unnest((SELECT list(tag) FROM tag_vocabulary)) AS tag
    FROM impressions WHERE os IS NOT NULL
),
masses AS (
    SELECT label, tag, count(*) FILTER (list_contains(tags, tag)) AS n_rows,
        IF(label = 1, 0.985, 0.015)::DOUBLE AS weight,
        weight * count(*) + 1 AS class_mass, weight * n_rows + 1 AS tag_mass
    FROM flags GROUP BY label, tag
)
SELECT label, tag, n_rows, ln(class_mass / sum(class_mass) OVER (PARTITION BY tag)) AS log_prior,
    ln(tag_mass / sum(tag_mass) OVER (PARTITION BY label)) AS log_theta
FROM masses
"""


def stream_logistic_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's weights after updating them on each micro-batch of impressions."""
    work_dir = new_work_path(spark, "logistic-refresh")
    job = BayesianLogisticUpdater(spark, work_dir, load_served_model(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "impressions"))

"""Queries that score requests with the saved model and process stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.functions.fields import predicted_label
from clickloom.jobs import audits
from clickloom.jobs.daily_predictions import merge_new_days, get_prediction_table
from clickloom.jobs.feature_value import compute_ablation_losses
from clickloom.models.persistence import load_model
from clickloom.models.spark_format import export_pipeline
from clickloom.operators.cleaning import (
    FEATURE_COLUMNS,
    RAW_COLUMNS,
    clean_batch,
    fit_cleaning_statistics,
)
from clickloom.plans import sql
from clickloom.plans.inputs import load_cleaned_history, load_served_model
from clickloom.sources.storage import new_work_path
from clickloom.sources.tables import read_table

_REQUESTS_SQL = sql.row_id_cte("requests", "bid_requests")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a click probability and label for each request with a non-null ``os``."""
    scored_df = _scored_requests(spark, data_dir, keep=["request_id"])
    label_col = predicted_label(col("prediction")).alias("label")
    return scored_df.select("request_id", "probability", label_col)


SCORE_REQUESTS_SQL = f"""
WITH {_REQUESTS_SQL}, {sql.scored("scored", "requests", "requests")}
SELECT request_id, probability, probability > 0.4955 AS label
FROM scored JOIN requests USING (row_id)
"""


def exchange_standard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved model as a Spark ML pipeline, then reload it and score the requests."""
    model_dir = new_work_path(spark, "pipeline-model")
    export_pipeline(load_served_model(spark, data_dir), model_dir)
    cleaned_df = clean_batch(
        read_table(spark, data_dir, "bid_requests"), ["request_id"]
    )
    scored_df = load_model(spark, model_dir).model.score(cleaned_df)
    label_col = predicted_label(col("prediction")).alias("label")
    return scored_df.select("request_id", "margin", "probability", label_col)


EXCHANGE_STANDARD_MODEL_SQL = f"""
WITH {_REQUESTS_SQL}, {sql.scored("scored", "requests", "requests")}
SELECT request_id, margin, probability, probability > 0.4955 AS label
FROM scored JOIN requests USING (row_id)
"""


def feature_ablation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's loss on the history, mean-ablating one feature at a time."""
    return compute_ablation_losses(
        load_cleaned_history(spark, data_dir), load_served_model(spark, data_dir)
    )


def _mean_loss_sql(margin: str) -> str:
    loss = f"greatest(IF(label, -1, 1) * ({margin}), 0) + ln(1 + exp(-abs({margin})))"
    return f"sum(row_weight * ({loss})) / sum(row_weight)"


FEATURE_ABLATION_LOSS_SQL = f"""
WITH {sql.scored("scored", "impressions", "impressions")},
terms AS (
    SELECT feature, margin, contribution, label, IF(label, 0.985, 0.015)::DOUBLE AS row_weight,
        avg(contribution) OVER (PARTITION BY feature) AS mean
    FROM scored_terms JOIN scored USING (row_id) JOIN scored_rows USING (row_id)
)
SELECT feature, any_value(mean) AS mean_contribution, {_mean_loss_sql("margin")} AS base_loss,
    {_mean_loss_sql("margin - contribution + mean")} AS ablated_loss
FROM (SELECT unnest({list(FEATURE_COLUMNS)}) AS feature UNION ALL SELECT tag FROM tag_vocabulary)
LEFT JOIN terms USING (feature) GROUP BY feature
"""


def publisher_click_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of clicks and distinct clicking users for each publisher."""
    scored_df = _scored_requests(spark, data_dir, keep=["publisher_id", "user_id"])
    return audits.forecast_clicks(scored_df, ["publisher_id"])


PUBLISHER_CLICK_FORECAST_SQL = f"""
WITH {_REQUESTS_SQL}, {sql.scored("scored", "requests", "requests")}
SELECT publisher_id, count(*) AS n_rows, count(*) FILTER (probability > 0.4955) AS predicted_clicks,
    avg(probability) AS mean_probability,
    count(DISTINCT user_id) FILTER (probability > 0.4955) AS clicking_users
FROM scored JOIN requests USING (row_id) GROUP BY publisher_id
"""


def statistics_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions that change when cleaning uses batch instead of historical statistics."""
    requests_df = read_table(spark, data_dir, "bid_requests")
    batch_stats = fit_cleaning_statistics(requests_df)
    history_stats = fit_cleaning_statistics(read_table(spark, data_dir, "impressions"))
    return audits.compute_statistics_skew(
        requests_df, load_served_model(spark, data_dir), batch_stats, history_stats
    )


STATISTICS_SKEW_AUDIT_SQL = f"""
WITH {_REQUESTS_SQL},
{sql.scored("by_batch", "requests", "requests")},
{sql.scored("by_saved", "requests", "impressions")},
labels AS (
    SELECT row_id, by_batch.probability > 0.4955 AS batch_label,
        by_saved.probability > 0.4955 AS saved_label
    FROM by_batch JOIN by_saved USING (row_id)
)
SELECT batch_label, saved_label, count(row_id) AS n_rows
FROM (VALUES (false, false), (false, true), (true, false), (true, true))
    AS cells (batch_label, saved_label)
LEFT JOIN labels USING (batch_label, saved_label)
GROUP BY ALL
"""


def model_weight_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per feature, the share of requests the saved model scores with a fallback weight."""
    cleaned_df = clean_batch(read_table(spark, data_dir, "bid_requests"))
    return audits.compute_weight_coverage(
        cleaned_df, load_served_model(spark, data_dir)
    )


MODEL_WEIGHT_COVERAGE_SQL = f"""
WITH {_REQUESTS_SQL},
{sql.cleaned_cte("cleaned", "requests", "requests")},
{sql.feature_pairs_cte("pairs", "cleaned")},
listed AS (SELECT DISTINCT feature, category, true AS is_listed FROM model_weights)
SELECT feature, count(DISTINCT category) AS n_categories,
    count(DISTINCT category) FILTER (is_listed IS NULL) AS unlisted_categories,
    count(*) - count(is_listed) AS fallback_rows, fallback_rows / count(*) AS fallback_share
FROM pairs LEFT JOIN listed USING (feature, category) GROUP BY feature
"""


def upsert_daily_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every day's predictions and return the latest stored prediction for each request."""
    statistics = fit_cleaning_statistics(read_table(spark, data_dir, "impressions"))
    requests_df = read_table(spark, data_dir, "bid_requests")
    table_path = new_work_path(spark, "predictions")
    merge_new_days(
        requests_df, load_served_model(spark, data_dir), statistics, table_path
    )
    return get_prediction_table(spark, table_path).read()


UPSERT_DAILY_PREDICTIONS_SQL = f"""
WITH {_REQUESTS_SQL}, {sql.scored("scored", "requests", "impressions")}
SELECT request_id, epoch_us(received_at) AS received_micros, probability,
    probability > 0.4955 AS label
FROM scored JOIN requests USING (row_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC, probability DESC) = 1
"""


def prediction_join_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged scores to their raw impressions, with the predicted label as the first column."""
    scores_df = read_table(spark, data_dir, "score_log").drop("scored_at")
    impressions_df = read_table(spark, data_dir, "impressions")
    raw_df = impressions_df.select("row_id", *RAW_COLUMNS, "user_id", "publisher_id")
    return audits.attach_predictions(scores_df, raw_df, "row_id")


PREDICTION_JOIN_BACK_SQL = f"""
SELECT score > 0.4955 AS label, row_id, model_name, os, network, app_or_site, epoch_seconds,
    bidfloor, {sql.SIZE_LABEL} AS ad_size, interests, ad_type, user_id, publisher_id
FROM score_log JOIN impressions USING (row_id) WHERE score IS NOT NULL
"""


def _scored_requests(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    cleaned_df = clean_batch(read_table(spark, data_dir, "bid_requests"), keep)
    return load_served_model(spark, data_dir).score(cleaned_df)

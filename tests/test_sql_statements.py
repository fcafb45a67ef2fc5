"""Each query against the SQL statement beside it."""

import inspect

import pytest

from clickloom.plans import (
    cleaning,
    evaluation,
    features,
    feeds,
    profiling,
    rows,
    scoring,
    streams,
    training,
)
from clickloom.plans.catalog import all_queries
from tests import made_up
from tests.compare import assert_matches_sql, data_dir

STATEMENTS = {
    cleaning.class_weights: cleaning.CLASS_WEIGHTS_SQL,
    cleaning.clean_impressions: cleaning.CLEAN_IMPRESSIONS_SQL,
    cleaning.clean_interests: cleaning.CLEAN_INTERESTS_SQL,
    cleaning.clean_network: cleaning.CLEAN_NETWORK_SQL,
    cleaning.clean_os: cleaning.CLEAN_OS_SQL,
    cleaning.clean_with_saved_statistics: cleaning.CLEAN_WITH_SAVED_STATISTICS_SQL,
    cleaning.cleaning_stage_counts: cleaning.CLEANING_STAGE_COUNTS_SQL,
    cleaning.cleaning_statistics: cleaning.CLEANING_STATISTICS_SQL,
    cleaning.collapse_rare_publishers: cleaning.COLLAPSE_RARE_PUBLISHERS_SQL,
    cleaning.derive_hour_of_day: cleaning.DERIVE_HOUR_OF_DAY_SQL,
    cleaning.impute_type_and_floor: cleaning.IMPUTE_TYPE_AND_FLOOR_SQL,
    evaluation.area_under_pr: evaluation.AREA_UNDER_PR_SQL,
    evaluation.area_under_roc: evaluation.AREA_UNDER_ROC_SQL,
    evaluation.best_decision_threshold: evaluation.BEST_DECISION_THRESHOLD_SQL,
    evaluation.classification_metrics: evaluation.CLASSIFICATION_METRICS_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.publisher_model_quality: evaluation.PUBLISHER_MODEL_QUALITY_SQL,
    evaluation.score_decile_gains: evaluation.SCORE_DECILE_GAINS_SQL,
    evaluation.threshold_curves: evaluation.THRESHOLD_CURVES_SQL,
    features.apply_category_index: features.APPLY_CATEGORY_INDEX_SQL,
    features.assemble_and_slice_vectors: features.ASSEMBLE_AND_SLICE_VECTORS_SQL,
    features.bucketize_bidfloor: features.BUCKETIZE_BIDFLOOR_SQL,
    features.category_index: features.CATEGORY_INDEX_SQL,
    features.index_categorical_slots: features.INDEX_CATEGORICAL_SLOTS_SQL,
    features.label_index_binarize: features.LABEL_INDEX_BINARIZE_SQL,
    features.multi_hot_tags: features.MULTI_HOT_TAGS_SQL,
    features.one_hot_feature_vectors: features.ONE_HOT_FEATURE_VECTORS_SQL,
    features.standard_scale_features: features.STANDARD_SCALE_FEATURES_SQL,
    feeds.infer_feed_schema: feeds.INFER_FEED_SCHEMA_SQL,
    feeds.ingest_history_lines: feeds.INGEST_HISTORY_LINES_SQL,
    feeds.malformed_line_report: feeds.MALFORMED_LINE_REPORT_SQL,
    profiling.align_tag_vocabulary: profiling.ALIGN_TAG_VOCABULARY_SQL,
    profiling.category_value_counts: profiling.CATEGORY_VALUE_COUNTS_SQL,
    profiling.click_rate_by_os_carrier_hour: profiling.CLICK_RATE_BY_OS_CARRIER_HOUR_SQL,
    profiling.distinct_ad_sizes: profiling.DISTINCT_AD_SIZES_SQL,
    profiling.feature_click_association: profiling.FEATURE_CLICK_ASSOCIATION_SQL,
    profiling.feature_drift: profiling.FEATURE_DRIFT_SQL,
    profiling.missing_value_profile: profiling.MISSING_VALUE_PROFILE_SQL,
    profiling.tag_click_rates: profiling.TAG_CLICK_RATES_SQL,
    profiling.top_by_frequency: profiling.TOP_BY_FREQUENCY_SQL,
    rows.export_requests_csv: rows.EXPORT_REQUESTS_CSV_SQL,
    rows.split_leakage: rows.SPLIT_LEAKAGE_SQL,
    rows.train_test_split: rows.TRAIN_TEST_SPLIT_SQL,
    scoring.exchange_standard_model: scoring.EXCHANGE_STANDARD_MODEL_SQL,
    scoring.feature_ablation_loss: scoring.FEATURE_ABLATION_LOSS_SQL,
    scoring.model_weight_coverage: scoring.MODEL_WEIGHT_COVERAGE_SQL,
    scoring.prediction_join_back: scoring.PREDICTION_JOIN_BACK_SQL,
    scoring.publisher_click_forecast: scoring.PUBLISHER_CLICK_FORECAST_SQL,
    scoring.score_requests: scoring.SCORE_REQUESTS_SQL,
    scoring.statistics_skew_audit: scoring.STATISTICS_SKEW_AUDIT_SQL,
    scoring.upsert_daily_predictions: scoring.UPSERT_DAILY_PREDICTIONS_SQL,
    streams.stream_cleaning_statistics: streams.STREAM_CLEANING_STATISTICS_SQL,
    streams.stream_hourly_click_rate: streams.STREAM_HOURLY_CLICK_RATE_SQL,
    streams.stream_model_monitor: streams.STREAM_MODEL_MONITOR_SQL,
    streams.stream_naive_bayes_tags: streams.STREAM_NAIVE_BAYES_TAGS_SQL,
    streams.stream_prediction_join_back: streams.STREAM_PREDICTION_JOIN_BACK_SQL,
    streams.stream_score_requests: streams.STREAM_SCORE_REQUESTS_SQL,
    training.naive_bayes_parameters: training.NAIVE_BAYES_PARAMETERS_SQL,
    training.naive_bayes_score_requests: training.NAIVE_BAYES_SCORE_REQUESTS_SQL,
}


@pytest.fixture
def compare(spark, for_each):
    def run(queries, folder: str) -> None:
        by_name = {query.__name__: query for query in queries}

        def check(name: str) -> None:
            assert_matches_sql(
                by_name[name](spark, folder), STATEMENTS[by_name[name]], folder
            )

        for_each(by_name, check)

    return run


def test_no_statement_is_left_out():
    for name, query in all_queries().items():
        assert hasattr(inspect.getmodule(query), f"{name.upper()}_SQL") == (
            query in STATEMENTS
        )


def test_on_the_logs(compare):
    compare(STATEMENTS, data_dir("sf0.001"))


def test_on_odd_rows(compare, odd_dir):
    compare(STATEMENTS, odd_dir)


@pytest.mark.parametrize("tables", [made_up.hollow_tables, made_up.upside_down_tables])
def test_on_degenerate_tables(compare, tmp_path, tables):
    compare(STATEMENTS, made_up.write_tables(tmp_path, tables()))


def test_where_a_system_passes_the_production_threshold(compare):
    queries = [
        cleaning.cleaning_statistics,
        cleaning.clean_with_saved_statistics,
        streams.stream_cleaning_statistics,
    ]
    compare(queries, data_dir("sf0.1"))


@pytest.mark.usefixtures("as_if_huge")
def test_on_the_paths_for_huge_tables(compare, odd_dir):
    compare(STATEMENTS, odd_dir)

"""Tests for streaming jobs with out-of-order input, restarts and replayed batches."""

import os
import shutil
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickloom.functions.fields import class_weight
from clickloom.functions.numbers import cross_entropy
from clickloom.functions.times import utc_date
from clickloom.operators import joins, lookups
from clickloom.operators.cleaning import clean, fit_cleaning_statistics
from clickloom.operators.statistics import CleaningStatistics
from clickloom.plans import streams
from clickloom.plans.inputs import load_served_model
from clickloom.sources.json_feed import stream_lines
from clickloom.sources.tables import read_table, stream_parquet, stream_table
from clickloom.streaming.aggregates import (
    DailyStatistics,
    HourlyClickRate,
    ModelMonitor,
)
from clickloom.streaming.base import StreamJob
from clickloom.streaming.learning import BayesianLogisticUpdater, TagNaiveBayes
from clickloom.streaming.matching import (
    ScoreImpressionJoin,
    union_scores_and_impressions,
)
from clickloom.streaming.requests import FeedIngestion, RequestScoring
from clickloom.vocabulary import TagVocabulary
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows

TABLES = made_up.generate_edge_case_tables()


def delete_last_checkpoint_commit(job: StreamJob) -> None:
    """Delete the latest commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(job.path("checkpoint"), "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_with_stops(spark, tmp_path):
    """Return a runner that streams a table as three files, with a simulated crash on the first."""

    def run(
        make_job: Callable[[str], StreamJob], table_name: str, rows=None
    ) -> DataFrame:
        input_dir = tmp_path / "inbox"
        job_dir = str(tmp_path / "job")
        rows = rows or TABLES[table_name]
        made_up.write_parquet_file(input_dir / "0.parquet", table_name, rows[0::3])
        make_job(job_dir).catch_up(stream_parquet(spark, str(input_dir)))
        delete_last_checkpoint_commit(make_job(job_dir))
        for file_idx in (1, 2):
            made_up.write_parquet_file(
                input_dir / f"{file_idx}.parquet", table_name, rows[file_idx::3]
            )
        return make_job(job_dir).catch_up(
            stream_parquet(spark, str(input_dir), files_per_batch=1)
        )

    return run


@pytest.fixture(scope="module")
def statistics(spark, odd_dir):
    return fit_cleaning_statistics(read_table(spark, odd_dir, "impressions"))


def test_hourly_click_rate(spark, odd_dir, run_with_stops):
    result_df = run_with_stops(
        lambda job_dir: HourlyClickRate(spark, job_dir), "impressions"
    )
    assert_matches_sql(result_df, streams.STREAM_HOURLY_CLICK_RATE_SQL, odd_dir)


def test_model_monitor(spark, odd_dir, run_with_stops):
    result_df = run_with_stops(
        lambda job_dir: ModelMonitor(spark, job_dir), "score_log"
    )
    assert_matches_sql(result_df, streams.STREAM_MODEL_MONITOR_SQL, odd_dir)


def test_tag_naive_bayes(spark, odd_dir, run_with_stops):
    vocabulary = TagVocabulary(made_up.TAGS)
    result_df = run_with_stops(
        lambda job_dir: TagNaiveBayes(spark, job_dir, vocabulary), "impressions"
    )
    assert_matches_sql(
        result_df.drop("class_rows"), streams.STREAM_NAIVE_BAYES_TAGS_SQL, odd_dir
    )


def test_request_scoring(spark, odd_dir, statistics, run_with_stops):
    model = load_served_model(spark, odd_dir)
    result_df = run_with_stops(
        lambda job_dir: RequestScoring(spark, job_dir, model, statistics),
        "bid_requests",
    )
    assert_matches_sql(result_df, streams.STREAM_SCORE_REQUESTS_SQL, odd_dir)


@pytest.mark.usefixtures("as_if_huge")
def test_request_scoring_handles_skewed_price_keys_for_large_model(
    spark, odd_dir, statistics, tmp_path, monkeypatch
):
    hot_keys_mock = Mock(return_value=["0.5"])
    monkeypatch.setattr(joins, "hot_keys", hot_keys_mock)
    monkeypatch.setattr(lookups, "MAX_INLINE_ENTRIES", 1)
    job = RequestScoring(
        spark, str(tmp_path), load_served_model(spark, odd_dir), statistics
    )
    result_df = job.catch_up(stream_table(spark, odd_dir, "bid_requests"))
    assert hot_keys_mock.called
    assert_matches_sql(result_df, streams.STREAM_SCORE_REQUESTS_SQL, odd_dir)


def test_daily_statistics_match_batch_fit_on_cumulative_rows(
    spark, odd_dir, run_with_stops
):
    result_df = run_with_stops(
        lambda job_dir: DailyStatistics(spark, job_dir, min_os_rows=15), "impressions"
    )
    versions = sorted(result_df.collect())
    assert len({version.frequent_os for version in versions}) > 3
    impressions_df = read_table(spark, odd_dir, "impressions")
    for day, *actual in versions[::4]:
        batch_statistics = fit_cleaning_statistics(
            impressions_df.where(utc_date("received_at") <= day), min_os_rows=15
        )
        assert_same_rows([actual], batch_statistics.summary())


def test_ingestion(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = FeedIngestion(spark, str(tmp_path / "job"), fields=["request_id", "size"])
    assert job.catch_up(stream_lines(spark, str(input_dir))).isEmpty()

    # Synthetic input files containing malformed JSON lines.
    (input_dir / "a.json").write_text('{"request_id":1,"size":[1,2]}\n{cut\n\n{}\n')
    job.catch_up(stream_lines(spark, str(input_dir)))
    delete_last_checkpoint_commit(job)
    (input_dir / "b.json").write_text(
        '{"request_id":1,"size":[1,2]}\n{"request_id":2,"size":3}\n]\n'
    )
    records_df = job.catch_up(stream_lines(spark, str(input_dir)))

    assert_same_rows(records_df, [(1, [1, 2]), (1, [1, 2]), (2, None), (None, None)])
    quarantined_lines = [
        (Path(file_path).name, line) for file_path, line in job.quarantine().collect()
    ]
    assert_same_rows(quarantined_lines, [("a.json", "{cut"), ("b.json", "]")])


def test_stream_join_is_independent_of_arrival_order(spark, odd_dir, tmp_path):
    job = ScoreImpressionJoin(spark, str(tmp_path / "job"))

    def write_and_process(*input_files: tuple[str, int]) -> DataFrame:
        for table_name, file_idx in input_files:
            made_up.write_parquet_file(
                tmp_path / table_name / f"{file_idx}.parquet",
                table_name,
                TABLES[table_name][file_idx::2],
            )
        input_streams = [
            stream_parquet(spark, str(tmp_path / name))
            for name in ("score_log", "impressions")
        ]
        return job.catch_up(union_scores_and_impressions(*input_streams))

    write_and_process(("score_log", 0), ("impressions", 1))
    write_and_process(("score_log", 1))
    delete_last_checkpoint_commit(job)
    # A crash can also leave completed task output in _temporary; the next write must not commit it.
    arrivals_dir = Path(job.path("arrivals"))
    for partition_dir in list(arrivals_dir.glob("hour=*/batch=1")):
        shutil.copytree(
            partition_dir,
            arrivals_dir
            / "_temporary/0/task_0_0000_m_000000"
            / partition_dir.relative_to(arrivals_dir),
        )
    result_df = write_and_process(("impressions", 0))
    assert_matches_sql(result_df, streams.STREAM_PREDICTION_JOIN_BACK_SQL, odd_dir)


def test_stream_join_prunes_hour_partitions(spark, tmp_path):
    job = ScoreImpressionJoin(spark, str(tmp_path / "job"))

    def write_input_file(table_name: str, file_idx: int, rows: list[dict]) -> None:
        made_up.write_parquet_file(
            tmp_path / table_name / f"{file_idx}.parquet", table_name, rows
        )

    def process_available() -> DataFrame:
        input_streams = [
            stream_parquet(spark, str(tmp_path / name))
            for name in ("score_log", "impressions")
        ]
        return job.catch_up(union_scores_and_impressions(*input_streams))

    def make_timestamp(offset_hours: float) -> datetime:
        return made_up.MONDAY + timedelta(hours=offset_hours)

    write_input_file("score_log", 0, [])
    write_input_file(
        "impressions",
        0,
        [{"row_id": n, "received_at": make_timestamp(n + 0.75)} for n in (0, 1, 3, 99)],
    )
    process_available()
    # Corrupt every hour partition except the matching one, so an unpruned read would fail.
    for partition_dir in Path(job.path("arrivals")).glob("hour=*"):
        if partition_dir.name != f"hour={int(make_timestamp(1).timestamp()) // 3600}":
            for file in partition_dir.rglob("*.parquet"):
                file.write_bytes(b"not to be read")
    write_input_file(
        "score_log",
        1,
        [
            {
                "row_id": 1,
                "model_name": "m",
                "score": 1.0,
                "scored_at": make_timestamp(2.5),
            }
        ],
    )
    assert_same_rows(process_available(), [(True, 1, "m", None, None, 2700)])


def weighted_loss(model, df: DataFrame) -> float:
    label = col("label")
    loss = F.sum(class_weight(label) * cross_entropy(col("margin"), label))
    return model.with_margin(df).agg(loss / F.sum(class_weight(label))).first()[0]


def test_online_updates_reduce_holdout_loss_and_apply_each_batch_exactly_once(
    spark, odd_dir, statistics, impressions, run_with_stops, tmp_path
):
    initial_model = load_served_model(spark, odd_dir)

    def make_job(job_dir: str) -> BayesianLogisticUpdater:
        return BayesianLogisticUpdater(spark, job_dir, initial_model, statistics)

    weights_df = run_with_stops(make_job, "impressions", made_up.generate_impressions())
    weights_by_key = {(row.feature, row.category): row for row in weights_df.collect()}
    n_usable = sum(row["os"] is not None for row in made_up.generate_impressions())
    assert weights_by_key["intercept", None].n_rows == n_usable
    assert (
        weights_by_key["ad_size", "320x480"].weight
        > weights_by_key["ad_size", "1x2"].weight + 0.2
    )

    holdout_df = clean(
        impressions(*made_up.generate_impressions(1500, seed=99)), statistics
    )
    updated_model = make_job(str(tmp_path / "job")).model()
    assert weighted_loss(updated_model, holdout_df) < 0.8 * weighted_loss(
        initial_model, holdout_df
    )


def test_online_updates_are_independent_of_parallelism_and_future_rows(
    spark, odd_dir, tmp_path, monkeypatch
):
    history = made_up.generate_impressions(60)
    first_batch, second_batch = (
        [row | {"bidfloor": price} for row in history] for price in (0.1, 0.7)
    )
    first_batch[0] = first_batch[0] | {"os": "ios", "bidfloor": None}
    for file_idx, rows in enumerate([first_batch, second_batch]):
        made_up.write_parquet_file(
            tmp_path / "inbox" / f"{file_idx}.parquet", "impressions", rows
        )
        os.utime(
            tmp_path / "inbox" / f"{file_idx}.parquet", (file_idx + 1, file_idx + 1)
        )

    def run_updater(parallelism: int) -> DataFrame:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        job = BayesianLogisticUpdater(
            spark, str(tmp_path / str(parallelism)), load_served_model(spark, odd_dir)
        )
        return job.catch_up(
            stream_parquet(spark, str(tmp_path / "inbox"), files_per_batch=1)
        )

    assert_same_rows(run_updater(2), run_updater(4))
    statistics_paths = sorted((tmp_path / "2" / "model").glob("*/statistics"))
    means = [
        CleaningStatistics.load(spark, str(path)).bidfloor_mean
        for path in statistics_paths
    ]
    assert means == [0.1, pytest.approx(0.4, abs=0.01)]


def test_online_updates_on_edge_cases_yield_one_finite_weight_per_category(
    spark, odd_dir
):
    rows = streams.stream_logistic_updates(spark, odd_dir).collect()
    assert len({(row.feature, row.category) for row in rows}) == len(rows)
    assert np.isfinite([row.weight for row in rows]).all()


def test_running_job_picks_up_new_files(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    rows = TABLES["score_log"]
    made_up.write_parquet_file(input_dir / "0.parquet", "score_log", rows[:100])
    job = ModelMonitor(spark, str(tmp_path / "job"))
    query = job.start(stream_parquet(spark, str(input_dir)), every="200 milliseconds")
    try:
        query.processAllAvailable()
        made_up.write_parquet_file(tmp_path / "draft.parquet", "score_log", rows[100:])
        (tmp_path / "draft.parquet").rename(input_dir / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), streams.STREAM_MODEL_MONITOR_SQL, odd_dir)

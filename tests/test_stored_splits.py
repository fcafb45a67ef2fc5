"""Check that cleaned rows are written unsorted, as sorting by split spills to disk at scale."""

from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from clickloom.jobs.train import train
from clickloom.plans import training
from clickloom.vocabulary import TagVocabulary
from tests import brute_force, made_up
from tests.test_jobs import write_feed


@pytest.fixture
def stored_splits(monkeypatch) -> list[list[str]]:
    """Capture the `split_part` values of each split table written, in file order."""
    original_write = DataFrameWriter.parquet
    captured_splits = []

    def write_and_capture(writer, path, **options):
        original_write(writer, path, **options)
        if "split_part" in writer._df.columns:
            captured_splits.append(
                pq.read_table(urlparse(path).path)["split_part"].to_pylist()
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture)
    return captured_splits


def assert_complete_and_unsorted(
    captured_splits: list[list[str]], reference: brute_force.HistoryDataset
) -> None:
    [split_parts] = captured_splits
    assert Counter(split_parts) == {
        "train": len(reference.train),
        "test": len(reference.test),
    }
    assert split_parts != sorted(split_parts)


def test_retraining_does_not_sort_by_split(
    spark, history_dir, plain_history, stored_splits
):
    report = training.retrain_and_promote(spark, history_dir).collect()
    assert [row.test_rows for row in report] == [len(plain_history.test)] * 2
    assert_complete_and_unsorted(stored_splits, plain_history)


def test_weight_export_does_not_sort_by_split(
    spark, history_dir, plain_history, stored_splits
):
    weights_df = training.logistic_coefficients(spark, history_dir)
    assert weights_df.where("feature = 'intercept'").first().train_rows == len(
        plain_history.train
    )
    assert_complete_and_unsorted(stored_splits, plain_history)


def test_logistic_elastic_net_does_not_sort_by_split(
    spark, history_dir, plain_history, stored_splits
):
    assert training.logistic_elastic_net(spark, history_dir).count() == len(
        plain_history.rows
    )
    assert_complete_and_unsorted(stored_splits, plain_history)


def test_logistic_onehot_does_not_sort_by_split(
    spark, history_dir, plain_history, stored_splits
):
    assert training.logistic_onehot(spark, history_dir).count() == len(
        plain_history.rows
    )
    assert_complete_and_unsorted(stored_splits, plain_history)


def test_training_job_does_not_sort_by_split(spark, tmp_path, stored_splits):
    feed = write_feed(tmp_path / "history.json", made_up.generate_impressions())
    report = train(
        spark, feed, str(tmp_path / "model"), vocabulary=TagVocabulary(made_up.TAGS)
    )
    reference = brute_force.HistoryDataset(
        made_up.generate_impressions(), made_up.TAGS, key="impression_id"
    )
    assert report.metrics.first().n_rows == len(reference.test)
    assert_complete_and_unsorted(stored_splits, reference)


def test_logistic_scaled_does_not_sort_by_split(
    spark, history_dir, plain_history, stored_splits
):
    assert training.logistic_scaled(spark, history_dir).count() == len(
        plain_history.rows
    )
    assert_complete_and_unsorted(stored_splits, plain_history)

"""End-to-end tests for the batch jobs. All input is synthetic, including the malformed lines."""

import csv
import json
from collections import Counter
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from clickloom.errors import InputError
from clickloom.jobs import predict as scoring_job
from clickloom.jobs.daily_predictions import merge_new_days, get_prediction_table
from clickloom.jobs.predict import predict
from clickloom.jobs.retrain import retrain
from clickloom.jobs.sample import sample_lines
from clickloom.jobs.train import train
from clickloom.models.persistence import load_model, save_model
from clickloom.models.scorecard import Scorecard
from clickloom.operators.cleaning import fit_cleaning_statistics
from clickloom.plans.inputs import load_served_model
from clickloom.plans.scoring import UPSERT_DAILY_PREDICTIONS_SQL
from clickloom.sources.json_feed import read_lines
from clickloom.sources.merged_table import MergedTable
from clickloom.sources.tables import read_table
from clickloom.vocabulary import TagVocabulary
from tests import brute_force, made_up
from tests.compare import assert_matches_sql

VOCABULARY = TagVocabulary(made_up.TAGS)
REQUEST = {
    name: value
    for name, value in made_up.DEFAULT_ROW.items()
    if name != "impression_id"
}


def write_feed(path: Path, rows: list[dict], *extra_lines: str) -> str:
    path.write_text("\n".join([*map(made_up.as_line, rows), *extra_lines]) + "\n")
    return str(path)


def read_csv_rows(directory: Path) -> list[dict]:
    rows = []
    for part_path in sorted(directory.glob("*.csv")):
        with part_path.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Run the training job and return the saved model's path and the training report."""
    tmp_dir = tmp_path_factory.mktemp("trained")
    feed = write_feed(
        tmp_dir / "history.json", made_up.generate_impressions(), "", "{cut", "{}"
    )
    return str(tmp_dir / "model"), train(
        spark, feed, str(tmp_dir / "model"), vocabulary=VOCABULARY
    )


@pytest.fixture(scope="module")
def plain() -> brute_force.HistoryDataset:
    return brute_force.HistoryDataset(
        made_up.generate_impressions(), made_up.TAGS, key="impression_id"
    )


def test_training_report_matches_reference(trained, plain):
    _, report = trained
    summary = report.summary().first()
    y = brute_force.get_labels(plain.test)
    assert report.rows_cleaned == len(plain.rows)
    assert summary[:4] == (
        len(made_up.generate_impressions()) + 2,
        len(plain.train),
        len(y),
        y.sum(),
    )
    predicted = (
        brute_force.fit_predict_one_hot(plain.train, plain.test, made_up.TAGS) > 0.4955
    )
    assert (summary.tp, summary.fp) == pytest.approx(
        (predicted @ y, predicted @ (1 - y)), abs=1
    )


@pytest.mark.parametrize("statistics", ["batch", "saved"])
def test_trained_model_predictions_match_reference(
    spark, trained, plain, tmp_path, statistics
):
    requests = made_up.requests()
    feed = write_feed(tmp_path / "requests.json", requests, " ", "{cut")
    output = tmp_path / "result"
    options = {"statistics": statistics, "with_probability": True}
    report = predict(spark, feed, trained[0], str(output), **options)

    statistics_rows = (
        requests if statistics == "batch" else made_up.generate_impressions()
    )
    cleaned = brute_force.clean_rows(requests, made_up.TAGS, statistics_rows)
    expected = brute_force.fit_predict_one_hot(plain.train, cleaned, made_up.TAGS)
    rows = read_csv_rows(output)
    actual = np.array([float(row["probability"]) for row in rows])
    np.testing.assert_allclose(np.sort(actual), np.sort(expected), atol=0.005)
    assert [row["label"] == "true" for row in rows] == list(actual > 0.4955)
    valid = [row for row in requests if row["os"] is not None]
    assert Counter(row["os"] for row in rows) == Counter(row["os"] for row in valid)
    assert (report.n_predicted, report.n_unpredicted) == (
        len(valid),
        len(requests) - len(valid) + 1,
    )


def test_predict_passes_through_extra_fields_and_overwrites_output(
    spark, trained, tmp_path
):
    output = tmp_path / "result"
    predict(
        spark, write_feed(tmp_path / "old.json", [REQUEST] * 3), trained[0], str(output)
    )
    extras = {
        "id": 7,
        "deal": {"seats": [3, 8]},
        "a.b": "dotted",
        "label": "stray",
        "OS": "twin",
    }
    record = {name: value for name, value in REQUEST.items() if name != "city"} | extras
    predict(spark, write_feed(tmp_path / "new.json", [record]), trained[0], str(output))

    (row,) = read_csv_rows(output)
    columns = list(row)
    assert columns[:2] == ["label", "OS_"]
    assert columns[2:] == sorted(
        set(json.loads(made_up.as_line(record))) - {"label", "OS"}
    )
    assert row["label"] in ("true", "false")
    assert (row["id"], row["a.b"], row["size"], row["OS_"]) == (
        "7",
        "dotted",
        "320x50",
        "twin",
    )
    assert json.loads(row["deal"]) == {"seats": [3, 8]}


def test_predict_writes_one_column_per_field_up_to_limit(
    spark, trained, tmp_path, monkeypatch
):
    records = [
        REQUEST | {"request_id": n, f"field_{n}": f"value {n}"} for n in range(600)
    ]
    feed = write_feed(tmp_path / "in.json", records)
    predict(spark, feed, trained[0], str(tmp_path / "out"))
    rows = read_csv_rows(tmp_path / "out")
    assert (len(rows), sum(name.startswith("field_") for name in rows[0])) == (600, 600)
    assert all(
        row[f"field_{row['request_id']}"] == f"value {row['request_id']}"
        for row in rows
    )

    monkeypatch.setattr(scoring_job, "MAX_FIELDS", 600)
    with pytest.raises(InputError, match="too many for CSV"):
        predict(spark, feed, trained[0], str(tmp_path / "out"))


def test_partition_values_add_and_override_fields(spark, trained, tmp_path):
    root = tmp_path / "outside=root"
    record = {name: value for name, value in REQUEST.items() if name != "os"} | {
        "day": "own"
    }
    for request_id, subdir in enumerate(
        ["day=1/os=ios", "day=2 a+b%3Ac/os=bada/deeper", "os=x"]
    ):
        (root / subdir).mkdir(parents=True)
        write_feed(root / subdir / "part.json", [record | {"request_id": request_id}])
    (root / "day=1" / "notes.txt").write_text("not input")

    report = predict(spark, str(root), trained[0], str(tmp_path / "out"))
    assert [Path(file).name for file in report.skipped_files] == ["notes.txt"]
    assert "outside" not in report.schema.names
    actual = sorted(
        (row["request_id"], row["day"], row["os"])
        for row in read_csv_rows(tmp_path / "out")
    )
    assert actual == [("0", "1", "ios"), ("1", "2 a+b:c", "bada"), ("2", "own", "x")]


def test_rejects_feed_missing_required_fields(spark, trained, tmp_path):
    incomplete = {
        k: v for k, v in made_up.DEFAULT_ROW.items() if k not in ("label", "ad_size")
    }
    feed = write_feed(tmp_path / "in.json", [incomplete])
    output = tmp_path / "out"
    with pytest.raises(InputError, match="fields: size, label$"):
        train(spark, feed, str(output))
    with pytest.raises(InputError, match="fields: size$"):
        predict(spark, feed, trained[0], str(output))
    assert not output.exists()


def test_daily_merge_resumes_and_accepts_out_of_order_days(
    spark, odd_dir, tmp_path, monkeypatch
):
    requests_df = read_table(spark, odd_dir, "bid_requests")
    statistics = fit_cleaning_statistics(read_table(spark, odd_dir, "impressions"))
    model = load_served_model(spark, odd_dir)
    path = str(tmp_path)
    last_day_df = requests_df.where(
        requests_df.received_at >= made_up.MONDAY + timedelta(days=2)
    )
    for batch_df in (last_day_df.where("request_id < 30"), last_day_df):
        assert merge_new_days(batch_df, model, statistics, path) == ["2024-03-13"]

    original_merge = MergedTable.merge

    def fail_on_second_day(table, batch, rows):
        if batch.startswith("2024-03-12"):
            raise OSError("stopped")
        original_merge(table, batch, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(MergedTable, "merge", fail_on_second_day)
        merge_new_days(requests_df, model, statistics, path)
    assert merge_new_days(requests_df, model, statistics, path) == ["2024-03-12"]
    assert merge_new_days(requests_df, model, statistics, path) == []
    assert_matches_sql(
        get_prediction_table(spark, path).read(), UPSERT_DAILY_PREDICTIONS_SQL, odd_dir
    )


def test_daily_merge_applies_each_distinct_batch_for_same_day(
    spark, table, odd_dir, tmp_path
):
    statistics = fit_cleaning_statistics(read_table(spark, odd_dir, "impressions"))
    model = load_served_model(spark, odd_dir)
    target = get_prediction_table(spark, str(tmp_path))

    def merge_batch(request_ids, **overrides) -> list[str]:
        rows = [REQUEST | {"request_id": n} | overrides for n in request_ids]
        requests_df = table(made_up.SCHEMAS["bid_requests"], rows)
        return merge_new_days(requests_df, model, statistics, str(tmp_path))

    assert merge_batch(range(10)) == merge_batch(range(10, 20)) == ["2024-03-11"]
    assert target.read().count() == 20
    assert merge_batch(reversed(range(10))) == []
    corrected_time = made_up.MONDAY + timedelta(seconds=1)
    assert merge_batch(range(10), received_at=corrected_time) == ["2024-03-11"]
    timestamp_counts = Counter(
        row.received_micros / 1e6 for row in target.read().collect()
    )
    assert timestamp_counts == {
        made_up.MONDAY.timestamp(): 10,
        corrected_time.timestamp(): 10,
    }


def test_retrain_promotes_only_better_model(
    spark, history, history_dir, plain_history, tmp_path
):
    impressions_df = read_table(spark, history_dir, "impressions")
    path = str(tmp_path)
    save_model(spark, Scorecard.constant(history.training.index, 0, 0.5), path)
    serving, retrained = retrain(impressions_df, path).collect()
    y = brute_force.get_labels(plain_history.test)
    y_prob = brute_force.fit_predict_one_hot(
        plain_history.train, plain_history.test, made_up.TAGS
    )
    weights = np.where(y, 0.985, 0.015)
    loss = np.average(-np.log(np.where(y, y_prob, 1 - y_prob)), weights=weights)
    assert retrained == (
        "retrained",
        len(y),
        y.sum(),
        pytest.approx(loss, abs=0.002),
        True,
    )
    baseline_loss = np.average(-np.log(1e-15) * y, weights=weights)
    assert (serving.test_loss, serving.deployed) == (
        pytest.approx(baseline_loss),
        False,
    )
    assert load_model(spark, path).model.notes["converged"]

    # Retraining overfits on so few rows, so the synthetic weights perform better.
    save_model(spark, load_served_model(spark, history_dir), path)
    champion, challenger = retrain(impressions_df, path).collect()
    assert champion.test_loss < challenger.test_loss
    assert (champion.deployed, challenger.deployed, len(list(tmp_path.iterdir()))) == (
        True,
        False,
        3,
    )


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark, tmp_path):
    lines_df = spark.range(0, 20_000, 1, 5).selectExpr(
        "id", "repeat(' {é', id % 3) AS raw_line"
    )
    sample = sample_lines(lines_df, 1000, str(tmp_path / "first")).collect()
    assert len({row.id for row in sample}) == 1000
    assert all(
        60 < n < 140
        for n in np.bincount([row.id // 2000 for row in sample], minlength=10)
    )
    assert sample_lines(lines_df, 1000, str(tmp_path / "again")).collect() == sample
    written = read_lines(spark, str(tmp_path / "first")).collect()
    assert Counter(row.raw_line for row in written) == Counter(
        row.raw_line for row in sample
    )
    assert sample_lines(lines_df.limit(7), 1000, str(tmp_path / "few")).count() == 7
    with pytest.raises(InputError, match="already"):
        sample_lines(lines_df, 1, str(tmp_path / "first"))

"""End-to-end tests that run the CLI commands in sequence, as a user would."""

import pytest

from clickloom.cli import main
from clickloom.jobs.daily_predictions import get_prediction_table
from clickloom.plans.catalog import all_queries
from clickloom.sources.tables import table_path
from tests import made_up


def run(*args) -> None:
    assert main([str(arg) for arg in args]) == 0


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    """Write a JSON feed of synthetic impressions without IDs, plus one malformed line."""
    rows = [
        {k: v for k, v in row.items() if k != "impression_id"}
        for row in made_up.generate_impressions(400)
    ]
    path = tmp_path_factory.mktemp("feed") / "history.json"
    path.write_text("\n".join([*map(made_up.as_line, rows), "{cut"]))
    return path


@pytest.fixture(scope="module")
def model(spark, feed, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("model")
    options = [
        "--classifier",
        "naive_bayes",
        "--min-os-rows",
        20,
        "--zone",
        "Europe/Paris",
    ]
    run("train", feed, model_dir, "--random-split", *options)
    return model_dir


def test_predict(spark, feed, model, tmp_path):
    run("predict", feed, model, tmp_path, "--statistics", "saved", "--keep-without-os")
    output_df = spark.read.csv(str(tmp_path), header=True, multiLine=True, escape='"')
    assert (output_df.columns[0], output_df.count()) == ("label", 400)


def test_sample_export_and_predict(spark, feed, model, tmp_path):
    run("sample", feed, tmp_path / "few", "--lines", 50)
    run("export", model, tmp_path / "pipeline")
    run(
        "predict",
        tmp_path / "few",
        tmp_path / "pipeline",
        tmp_path / "out",
        "--keep-without-os",
    )
    output_df = spark.read.csv(
        str(tmp_path / "out"), header=True, multiLine=True, escape='"'
    )
    assert output_df.count() in (49, 50)


def test_validate_ingest_and_clean(spark, feed, tmp_path, capsys):
    run("validate", feed)
    assert "n_broken" in capsys.readouterr().out
    run("ingest", feed, tmp_path / "typed", tmp_path / "quarantine")
    run("clean", tmp_path / "typed", tmp_path / "wide", "--keep", "user_id")
    assert len(spark.read.parquet(str(tmp_path / "wide")).columns) == 1 + 9 + 157


def test_merge_days(spark, odd_dir, model, tmp_path):
    run("merge-days", table_path(odd_dir, "bid_requests"), model, tmp_path)
    assert len(get_prediction_table(spark, str(tmp_path)).batches()) == 3


@pytest.mark.parametrize(
    ("job", "source"),
    [
        ("score", "bid_requests"),
        ("refresh", "impressions"),
        ("tag-bayes", "impressions"),
        ("monitor", "score_log"),
    ],
)
def test_stream(odd_dir, model, tmp_path, job, source):
    run("stream", job, table_path(odd_dir, source), tmp_path, "--model", model)
    assert list(tmp_path.rglob("*.parquet"))


def test_stream_ingest(spark, feed, tmp_path):
    run("stream", "ingest", feed.parent, tmp_path)
    assert spark.read.parquet(str(tmp_path / "records")).count() == 400
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_match(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "with space"
    run(
        "match",
        table_path(odd_dir, "score_log"),
        table_path(odd_dir, "impressions"),
        output_dir,
    )
    assert not spark.read.parquet(str(output_dir / "matches")).isEmpty()


def test_query_help_lists_names_and_docstrings(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and query.__doc__ in stdout
        for name, query in all_queries().items()
    )


def test_query(spark, odd_dir, tmp_path):
    run("query", "confusion_matrix", odd_dir, "--output", tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 16


def test_invalid_input_exits_with_error_message(spark, feed, tmp_path, capsys):
    assert main(["predict", str(feed), str(tmp_path / "absent"), str(tmp_path)]) == 2
    assert "absent is missing" in capsys.readouterr().err

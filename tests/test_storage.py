"""Tests for CSV I/O, incrementally merged tables and the shared working directory."""

import csv
import itertools
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from clickloom.errors import InputError
from clickloom.operators.pinning import materialize, temporarily_stored
from clickloom.sources.csv_folder import read_csv, write_csv
from clickloom.sources.merged_table import MergedTable
from clickloom.sources.storage import (
    SUPERSEDED,
    exists,
    get_shared_folder,
    new_work_path,
)
from clickloom.sources.tables import replace_table
from tests.compare import assert_same_rows

TEXT_FRAGMENTS = [
    "",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\t",
    " ",
    "#",
    "é😀",
    "null",
    "\x00",
    "\ufeff",
]
EDGE_CASE_TEXTS = sorted(
    {"".join(fragments) for fragments in itertools.product(TEXT_FRAGMENTS, repeat=3)}
)


def test_csv_round_trip_preserves_edge_case_strings(spark, table, tmp_path):
    rows = [
        (text, n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, None, "x" * 100_000])
    ]
    df = table("first string, n int, last string", rows)
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), rows)


def test_csv_output_is_readable_by_standard_parser(table, tmp_path):
    texts = ['say "hi", twice', "two\nlines", " pad ", "back\\"]
    write_csv(
        table("text string", [(text,) for text in texts]).coalesce(1), str(tmp_path)
    )
    with next(tmp_path.glob("*.csv")).open(newline="") as part_file:
        assert [row["text"] for row in csv.DictReader(part_file)] == texts


def test_csv_round_trip_preserves_nested_values_timestamps_and_null_rows(
    spark, table, tmp_path
):
    timestamp = datetime(2024, 4, 8, 1, 2, 3, 456789, tzinfo=UTC)
    df = table(
        "`a.b` struct<maker:string>, list array<bigint>, at timestamp, x double",
        [
            ({"maker": 'a"\\'}, [1, None], timestamp, 1e-9),
            ({"maker": None}, [], None, 0.1),
            (None, None, None, None),
        ],
    )
    output_dir = str(tmp_path / "odd [name]")
    write_csv(df.limit(1), output_dir)
    write_csv(df, output_dir)
    assert_same_rows(read_csv(spark, output_dir, df.schema), df)


@pytest.mark.parametrize("write", [write_csv, replace_table])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, write):
    unrelated_file = tmp_path / "part-00000.json"
    unrelated_file.write_text("{}")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(InputError, match="will not replace"):
            write(spark.range(1), str(path))
    assert unrelated_file.read_text() == "{}"


@pytest.mark.parametrize("write", [write_csv, replace_table])
def test_overwrite_archives_previous_output(spark, tmp_path, write):
    def read_part_files(directory) -> dict[str, bytes]:
        return {file.name: file.read_bytes() for file in directory.glob("part-*")}

    output_dir = tmp_path / "output"
    write(spark.range(3), str(output_dir))
    original_files = read_part_files(output_dir)
    write(spark.range(5), str(output_dir))
    (archive_dir,) = (tmp_path / SUPERSEDED).iterdir()
    assert (
        archive_dir.name.startswith("output.")
        and read_part_files(archive_dir) == original_files
    )
    assert read_part_files(output_dir) and read_part_files(
        output_dir
    ).keys().isdisjoint(original_files)


def test_failed_write_preserves_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    replace_table(spark.range(3), output_dir)
    with pytest.raises(Exception, match="on purpose"):
        replace_table(
            spark.range(3).selectExpr("bigint(raise_error('on purpose')) AS id"),
            output_dir,
        )
    assert_same_rows(spark.read.parquet(output_dir), spark.range(3))
    assert not (tmp_path / SUPERSEDED).exists()


def test_replace_table_can_overwrite_its_own_source(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    original_df = replace_table(spark.range(3), output_dir)
    assert_same_rows(
        replace_table(original_df.selectExpr("id + 3 AS id"), output_dir),
        spark.range(3, 6),
    )


def make_totals_table(spark, path, max_changes: int) -> MergedTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return MergedTable(
        spark, str(path), "key string, n bigint", sum_by_key, max_changes
    )


@pytest.mark.parametrize("max_changes", [0, 2])
def test_merge_is_idempotent_per_batch(spark, table, tmp_path, max_changes):
    totals = make_totals_table(spark, tmp_path, max_changes)
    assert totals.read().isEmpty()
    for batch_id in ["a", "b", "a", "c_1", "d", "e", "d"]:
        totals.merge(
            batch_id,
            table("key string, n bigint", [("all", 1), (batch_id, 1), (None, 2)]),
        )
    assert totals.batches() == {"a", "b", "c_1", "d", "e"}
    per_batch_rows = [(batch_id, 1) for batch_id in totals.batches()]
    assert_same_rows(totals.read(), [("all", 5), (None, 10), *per_batch_rows])
    assert len(list(tmp_path.glob("*_whole_*"))) == (2 if max_changes else 5)


def test_interrupted_merge_leaves_table_unchanged(spark, table, tmp_path):
    totals = make_totals_table(spark, tmp_path, max_changes=0)
    batch_df = table("key string, n bigint", [("all", 1)])
    totals.merge("first", batch_df)
    with pytest.raises(SparkRuntimeException):
        error_col = raise_error("stop").cast("bigint")
        totals.merge("second", batch_df.repartition(2).withColumn("n", error_col))
    writer_without_success_marker = batch_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_success_marker.parquet(
        str(tmp_path / "00000001_whole_second"), mode="append"
    )
    assert totals.read().collect() == [("all", 1)]

    totals.merge("second", batch_df)
    assert totals.read().collect() == [("all", 2)]


def test_work_paths_are_unique_and_under_shared_folder(spark):
    first_path = new_work_path(spark, "job")
    second_path = new_work_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(get_shared_folder(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in first_path


def test_temporary_table_cleanup_deletes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), temporarily_stored(
        materialized_df
    ) as temp_df:
        temp_files = temp_df.inputFiles()
        raise ZeroDivisionError
    assert temp_files
    assert not any(exists(spark, path) for path in temp_files)
    assert materialized_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

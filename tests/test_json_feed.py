"""Tests for reading the JSON feed. The malformed and mistyped lines are synthetic."""

import gzip
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.errors import InputError
from clickloom.jobs.ingest import build_field_report, ingest, parsed_feed
from clickloom.sources.json_feed import parse_lines, read_lines, scan_json
from tests.compare import assert_same_rows

FIELDS = ("os", "timestamp", "bidfloor", "size", "label")


@pytest.fixture(scope="module")
def lines(table):
    return lambda texts: table("line_id int, raw_line string", enumerate(texts))


@pytest.mark.parametrize(
    ("status", "texts"),
    [
        (
            "record",
            [
                "{}",
                ' { "os" : "a" } ',
                '{"os":"a","os":"b"}',
                '{"x":{"y":[{}]}}',
                '{"":1}',
            ],
        ),
        ("blank", ["", "  ", " \t"]),
        ("broken", ["[", "]", "42", "null", '""', '[{"os":"a"}]', "plain words", "[]"]),
        (
            "broken",
            [
                '{"os":"a"',
                '{"os":"a',
                '{"size":[1,',
                '{"os":"a",}',
                '{"size":[1,},"a":2}',
            ],
        ),
        (
            "broken",
            ['{"os":"a"} x', '{"os":"a"},', "{}{}", "{},{}", "{}}", "{}]}", ",{}"],
        ),
        (
            "broken",
            [
                '{"os":"a"}],"x":[1',
                '{"os":"a"},{}],"x":[{}',
                '{"os":"a"}]}',
                '{"os":"\\',
            ],
        ),
        (
            "record",
            ['{"os":"1","size":{"a":1,"a":2}}', '{"os":"1","x":[{"a":1,"a":"\\":"}]}'],
        ),
        (
            "broken",
            ["{'os':'a'}", "{os:1}", '{"bidfloor":NaN}', '{"x":01}', '{"os":"a\tb"}'],
        ),
    ],
)
def test_record_requires_exactly_one_valid_json_object(lines, status, texts):
    parsed_df = parse_lines(lines(texts), FIELDS)
    assert_same_rows(
        parsed_df.select("raw_line", "status"), [(text, status) for text in texts]
    )


def is_whole(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


FIELD_VALIDATORS = {
    "os": lambda value: type(value) is str,
    "timestamp": is_whole,
    "bidfloor": lambda value: type(value) in (int, float),
    "size": lambda value: type(value) is list
    and all(n is None or is_whole(n) for n in value),
    "label": lambda value: type(value) is bool,
}
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**64), 2**64)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=5)
    | st.sampled_from(["12", "1.5", "true", "[1]", "{}", "NaN", "Infinity", "null", ""])
)
VALUES = (
    SCALARS | st.lists(SCALARS, max_size=3) | st.dictionaries(st.just("os"), SCALARS)
)
RECORDS = st.dictionaries(st.sampled_from([*FIELDS, "OS", "extra"]), VALUES)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(RECORDS, min_size=30, max_size=60), st.booleans())
def test_field_types_are_validated_independently(lines, records, escaped):
    texts = [json.dumps(record, ensure_ascii=escaped) for record in records]
    expected = []
    for line_id, record in enumerate(records):
        valid = {
            name: record[name]
            for name in FIELDS
            if FIELD_VALIDATORS[name](record.get(name))
        }
        if "bidfloor" in valid:
            valid["bidfloor"] = float(valid["bidfloor"])
        mistyped = [
            name
            for name in FIELDS
            if record.get(name) is not None and name not in valid
        ]
        expected.append((line_id, "record", *map(valid.get, FIELDS), mistyped))
    assert_same_rows(parse_lines(lines(texts), FIELDS).drop("raw_line"), expected)


@pytest.mark.parametrize("number", ["1e999", "-1E+2", "0.10", "-0", "9" * 30])
def test_numeric_literals_are_not_coerced_to_strings(lines, number):
    parsed_df = parse_lines(
        lines([f'{{"\\u006fs": {number}}}', f'{{"os": "{number}"}}']), FIELDS
    )
    assert_same_rows(parsed_df.select("os", "mistyped"), [(None, ["os"]), (number, [])])


def test_invalid_nested_value_nulls_only_its_own_field(lines):
    parsed_df = parse_lines(
        lines(['{"os":"1","size":{"a":1,"a":2},"label":true}']), FIELDS
    )
    assert parsed_df.first()[2:] == ("record", "1", None, None, None, True, ["size"])


def test_field_report(lines):
    texts = [
        '{"whole":1,"mixed":1,"big":1,"list":[1],"nested":{},"flag":true,"empty":null,"twice":1}',
        '{"whole":-2,"mixed":"1","big":9223372036854775808,"list":["a"],"nested":{"a":1}}',
        '{"Whole":1.0,"exponent":1e2,"flag":null,"twice":"a","twice":2}',
        '{"cut_off":1',
    ]
    assert_same_rows(
        build_field_report(lines(texts)),
        [
            ("whole", "bigint", 2, 0),
            ("Whole", "double", 1, 0),
            ("exponent", "double", 1, 0),
            ("big", "double", 2, 0),
            ("mixed", "string", 2, 0),
            ("list", "array", 2, 0),
            ("nested", "struct", 2, 0),
            ("flag", "boolean", 2, 1),
            ("empty", "string", 1, 1),
            ("twice", "bigint", 2, 0),
        ],
    )


def test_ingest_overwrites_table_and_quarantines_malformed_lines(
    spark, lines, tmp_path
):
    paths = str(tmp_path / "table"), str(tmp_path / "quarantine")
    ingest(lines(['{"size":[9]}', "older"]), ["size"], *paths)
    df = ingest(
        lines(['{"size":[1,null]}', "", "{cut"]), ["size"], *paths, keep=["line_id"]
    )
    assert df.collect() == [(0, [1, None])]
    assert spark.read.parquet(paths[1]).collect() == [(2, "{cut")]


def test_all_null_field_is_not_treated_as_missing(lines):
    feed_df = lines(['{"os":null,"size":"wide"}'])
    with parsed_feed(feed_df, FIELDS, required=["os", "size"]) as parsed:
        assert parsed.n_records == 1
    incomplete_feed = parsed_feed(
        feed_df, FIELDS, required=["os", "timestamp", "label"]
    )
    with pytest.raises(InputError, match="fields: timestamp, label"), incomplete_feed:
        pass


def test_reads_json_files_recursively_and_logs_skipped_files(spark, tmp_path, caplog):
    (tmp_path / "day=2" / "late").mkdir(parents=True)
    (tmp_path / "windows.json").write_bytes(b"\xef\xbb\xbf{}\r\n\r\n[1]")
    (tmp_path / "packed.jsonl.gz").write_bytes(gzip.compress(b"2\n"))
    for name in (
        "day=2/b.json",
        "day=2/late/c.JSON",
        "d.ndjson",
        "notes.txt",
        "_SUCCESS",
    ):
        (tmp_path / name).write_text(json.dumps({"from": name}))
    raw_lines = [row.raw_line for row in read_lines(spark, str(tmp_path)).collect()]
    assert len(raw_lines) == 7 and {"{}", "", "[1]", "2"} < set(raw_lines)
    assert "skipped 1 files" in caplog.text and "notes.txt" in caplog.text
    scanned_df = scan_json(spark, str(tmp_path)).dropna()
    assert_same_rows(
        scanned_df, [("day=2/b.json",), ("day=2/late/c.JSON",), ("d.ndjson",)]
    )
    assert read_lines(spark, str(tmp_path / "w*.json")).count() == 3


def test_scan_json_infers_sorted_schema_and_keeps_malformed_lines_as_nulls(
    spark, tmp_path
):
    (tmp_path / "a.json").write_text(
        '{"z":1,"mixed":1}\n{broken\n\n{"mixed":"a","b":[1]}\n'
    )
    df = scan_json(spark, str(tmp_path))
    assert df.dtypes == [("b", "array<bigint>"), ("mixed", "string"), ("z", "bigint")]
    assert_same_rows(df, [(None, "1", 1), (None, None, None), ([1], "a", None)])
    assert_same_rows(scan_json(spark, str(tmp_path), "z int"), [(1,), (None,), (None,)])


def test_rejects_missing_and_non_json_input(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("a,b")
    with pytest.raises(InputError, match="is missing"):
        read_lines(spark, str(tmp_path / "absent.json"))
    for path in (tmp_path / "rows.csv", tmp_path):
        with pytest.raises(InputError, match="neither is nor holds"):
            read_lines(spark, str(path))

import logging

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, lit

from clickloom.errors import InputError
from clickloom.functions.fields import interest_tags
from clickloom.functions.text import quoted
from clickloom.operators import lookups, tags
from clickloom.operators.cleaning import (
    FEATURE_COLUMNS,
    clean,
    clean_batch,
    fit_cleaning_statistics,
)
from clickloom.operators.statistics import CleaningStatistics
from clickloom.operators.wide_tags import write_multi_hot
from clickloom.plans.cleaning import clean_impressions, clean_requests_wide
from clickloom.vocabulary import TagVocabulary
from tests import brute_force, made_up
from tests.compare import assert_same_rows


@pytest.fixture
def cleaned_values(impressions):
    """Provide a helper that cleans rows differing in one column and returns its cleaned values."""

    def clean_column(column: str, values: list, min_os_rows: int = 2) -> list:
        df = impressions(*({column: value} for value in values))
        cleaned_df = clean(df, fit_cleaning_statistics(df, min_os_rows), ["row_id"])
        return [row[column] for row in cleaned_df.orderBy("row_id").collect()]

    return clean_column


def test_collapses_rare_os_values_after_normalization_and_drops_nulls(cleaned_values):
    values = ["iOS", "ios", "WindowsPhone", "Windows Mobile", "Bada", None]
    assert cleaned_values("os", values) == ["ios", "ios", "windows", "windows", "other"]


@pytest.mark.parametrize(
    ("column", "values", "expected"),
    [
        (
            "network",
            ["208-9", "208-9", None, "", "x"],
            ["sfr", "sfr", "sfr", "sfr", "other"],
        ),
        ("network", ["", "", None, "208-01"], ["other", "other", "other", "orange"]),
        ("network", [None, None], ["other", "other"]),
        (
            "ad_type",
            ["b", "a", "b", "a", None, "CLICK"],
            ["b", "a", "b", "a", "a", "a"],
        ),
        (
            "ad_type",
            ["CLICK", "CLICK", "video", None],
            ["CLICK", "CLICK", "video", "CLICK"],
        ),
        ("ad_type", [None], [None]),
        ("bidfloor", [1.0, None, 3.0], [1.0, 2.0, 3.0]),
        ("bidfloor", [None, None], [0.0, 0.0]),
    ],
)
def test_imputes_missing_values(cleaned_values, column, values, expected):
    assert cleaned_values(column, values) == expected


def test_statistics_exclude_rows_with_null_os(impressions, caplog):
    null_os_row = {
        "os": None,
        "network": "208-20",
        "ad_type": "audio",
        "bidfloor": 99.0,
    }
    with caplog.at_level(logging.INFO, "clickloom"):
        stats = fit_cleaning_statistics(
            impressions({}, null_os_row, null_os_row), min_os_rows=1
        )
    assert stats.summary().collect() == [(1, "android", "208-01", "banner", 0.5)]
    assert "before cleaning: 3, after cleaning: 1" in caplog.text


def test_keeps_null_os_rows_when_os_is_not_required(impressions):
    df = impressions({}, {"os": None})
    cleaned_df = clean(df, fit_cleaning_statistics(df, min_os_rows=1), require_os=False)
    assert_same_rows(cleaned_df.select("os"), [("android",), ("other",)])


def test_missing_label_column_defaults_to_zero(impressions):
    assert clean_batch(impressions({"label": True}).drop("label")).first().label == 0


def test_error_lists_all_missing_columns(impressions):
    with pytest.raises(InputError, match="network, interests"):
        clean_batch(impressions({}).drop("network", "interests"))


@pytest.mark.parametrize("max_inline", [1000, 1])
def test_statistics_save_load_round_trip(
    spark, impressions, tmp_path, monkeypatch, max_inline
):
    monkeypatch.setattr(lookups, "MAX_INLINE_ENTRIES", max_inline)
    os_names = ["a", "A", "", "", "b,c", "b,c", "rare"]
    fit_cleaning_statistics(impressions(*({"os": name} for name in os_names)), 2).save(
        str(tmp_path)
    )

    loaded_stats = CleaningStatistics.load(spark, str(tmp_path))
    df = impressions(
        *({"os": name, "bidfloor": None} for name in ("A", "", "b,c", "rare", "new"))
    )
    expected = [(name, 0.5) for name in ("a", "", "b,c", "other", "other")]
    assert_same_rows(clean(df, loaded_stats).select("os", "bidfloor"), expected)


def test_wide_table_matches_python_reference(impressions):
    rows = made_up.generate_impressions(400)
    vocabulary = TagVocabulary(made_up.TAGS)
    wide_df = tags.with_tag_flags(
        clean_batch(impressions(*rows), ["row_id"]), vocabulary
    )
    assert wide_df.dtypes[-len(vocabulary) :] == [(tag, "int") for tag in vocabulary]
    wide_df = wide_df.withColumn("flags", tags.concat_tag_flags(vocabulary))

    actual = {row.row_id: row for row in wide_df.collect()}
    expected = brute_force.clean_rows(rows, made_up.TAGS)
    assert len(actual) == len(expected)
    for expected_row in expected:
        row = actual[expected_row["row_id"]]
        string_cols = [name for name in FEATURE_COLUMNS if name != "bidfloor"]
        assert [row[name] for name in string_cols] == [
            expected_row[name] for name in string_cols
        ]
        assert row.bidfloor == pytest.approx(float(expected_row["bidfloor"]))
        assert [str(row[tag]) for tag in vocabulary] == [
            expected_row[tag] for tag in vocabulary
        ]
        assert row.flags == "".join(expected_row[tag] for tag in vocabulary)


def test_builds_wide_table_from_unlabeled_requests(spark, odd_dir):
    wide_df = clean_requests_wide(spark, odd_dir)
    columns = ["request_id", "label", *made_up.TAGS]
    expected = brute_force.clean_rows(made_up.requests(), made_up.TAGS)
    flags = [[int(row[name]) for name in columns] for row in expected]
    assert_same_rows(wide_df.select(*map(quoted, columns)), flags)


def test_clean_impressions_reads_materialized_wide_table(spark, odd_dir):
    wide_df = spark.read.parquet(*clean_impressions(spark, odd_dir).inputFiles())
    assert wide_df.dtypes[-len(made_up.TAGS) :] == [
        (tag, "int") for tag in made_up.TAGS
    ]
    columns = ["row_id", *made_up.TAGS]
    expected = brute_force.clean_rows(
        made_up.generate_edge_case_tables()["impressions"], made_up.TAGS
    )
    flags = [[int(row[name]) for name in columns] for row in expected]
    assert_same_rows(wide_df.select(*map(quoted, columns)), flags)


def test_multi_hot_has_a_column_for_each_observed_tag(table, tmp_path):
    long_tag = "IAB" + "X" * 297
    rows = [(1, ["IAB7.2", "IAB` =;{"]), (2, ["IAB1", long_tag]), (3, [])]
    multi_hot = write_multi_hot(
        table("id int, interests array<string>", rows), "id", str(tmp_path)
    )
    (block_df,) = multi_hot.blocks
    columns = ["id", "IAB1", "IAB7.2", long_tag, "IAB` =;{"]
    assert block_df.dtypes == [(name, "int") for name in columns]
    assert_same_rows(block_df, [(1, 0, 1, 0, 1), (2, 1, 0, 1, 0), (3, 0, 0, 0, 0)])
    assert_same_rows(multi_hot.sparse(), [(1, 4, [1, 3]), (2, 4, [0, 2]), (3, 4, [])])


def test_multi_hot_preserves_all_tags_at_high_cardinality(table, tmp_path):
    # The Kelvin sign and the letter K lowercase to the same character.
    tag_names = [*(f"IAB{n:04}" for n in range(2498)), "IABK", "IAB\u212a"]
    df = table(
        "id int, interests array<string>", [(n, tag_names[n::3]) for n in range(3)]
    )
    multi_hot = write_multi_hot(df, "id", str(tmp_path))
    written = {}
    for block_dir in sorted(tmp_path.iterdir()):
        written |= pq.read_table(block_dir).sort_by("id").to_pydict()
    assert list(written) == ["id", *tag_names]
    assert [written[name].index(1) for name in tag_names] == [
        n % 3 for n in range(2500)
    ]
    assert_same_rows(
        multi_hot.sparse(), [(n, 2500, list(range(n, 2500, 3))) for n in range(3)]
    )


@pytest.mark.parametrize(("n_tags", "interpreted"), [(99, True), (100, False)])
def test_multi_hot_round_trips_edge_case_rows_at_any_width(
    table, tmp_path, n_tags, interpreted
):
    tag_names = [f"IAB{n:03}" for n in range(n_tags)]
    rows = [
        (1, tag_names),
        (1, tag_names[:1] * 2),
        (None, tag_names[1:2]),
        (2, []),
        (3, None),
    ]
    multi_hot = write_multi_hot(
        table("id int, interests array<string>", rows), "id", str(tmp_path)
    )
    assert multi_hot.blocks[0].where("id = 3").first()[1:] == (None,) * n_tags
    expected_indices = [
        (1, list(range(n_tags))),
        (1, [0]),
        (None, [1]),
        (2, []),
        (3, []),
    ]
    sparse_df = multi_hot.sparse()
    assert_same_rows(
        sparse_df, [(key, n_tags, indices) for key, indices in expected_indices]
    )
    plan = sparse_df._jdf.queryExecution().executedPlan().toString()
    assert ("lambdafunction" in plan) == interpreted


def test_multi_hot_flags_of_parsed_tags_are_never_null(impressions, tmp_path):
    df = impressions({"interests": "IAB2,IAB1"}, {"interests": None}, {"interests": ""})
    tagged_df = df.withColumn("interests", interest_tags("interests"))
    write_multi_hot(tagged_df, "row_id", str(tmp_path))
    written = (
        pq.read_table(tmp_path / "block-00000").sort_by("row_id").drop_columns("row_id")
    )
    assert written.to_pydict() == {"IAB1": [1, 0, 0], "IAB2": [1, 0, 0]}
    assert not any(field.nullable for field in written.schema)


@pytest.mark.parametrize("texts", [[], [None, "iab1"]])
def test_multi_hot_handles_input_without_tags(impressions, tmp_path, texts):
    df = impressions(*({"interests": text} for text in texts))
    tagged_df = df.withColumn("interests", interest_tags("interests"))
    multi_hot = write_multi_hot(tagged_df, "row_id", str(tmp_path))
    assert_same_rows(multi_hot.sparse(), [(n, 0, []) for n in range(len(texts))])


def test_default_vocabulary_contains_standard_iab_tags():
    vocabulary = TagVocabulary()
    assert len(vocabulary) == 157
    assert [tag for tag in vocabulary if "-" not in tag] == [
        f"IAB{n}" for n in range(1, 27)
    ]


def test_vocabulary_orders_by_slot_and_rejects_duplicates(table):
    vocabulary = TagVocabulary.from_table(
        table("tag string, slot bigint", [("B", 7), ("A", 9)])
    )
    tag_col = array(*map(lit, "AXB"))
    df = table("x int", [(1,)]).select(
        vocabulary.slots_in(tag_col), vocabulary.positions_in(tag_col)
    )
    assert df.first() == ([7, 9], [0, 1])
    with pytest.raises(InputError):
        TagVocabulary(["A", "A"])

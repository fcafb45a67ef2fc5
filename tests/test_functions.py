from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.ml.feature import Binarizer, Bucketizer
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col, lit

from clickloom.functions import fields, numbers, text, times
from clickloom.functions.literals import build_map_lookup
from clickloom.functions.vectors import indicator_vector_struct, vector_schema
from clickloom.operators.pinning import materialize


@pytest.fixture
def check(table):
    """Return a helper that checks a column expression against (input, expected) pairs."""

    def assert_expression(expression, data_type: str, cases: list[tuple]) -> None:
        df = table(f"x {data_type}", [(value,) for value, _ in cases])
        assert [row[0] for row in df.select(expression(col("x"))).collect()] == [
            expected for _, expected in cases
        ]

    return assert_expression


def test_os_name(check):
    cases = [("iOS", "ios"), ("Tablet WINDOWS 8", "windows"), ("win dows", "win dows")]
    check(fields.os_name, "string", [*cases, (" A ", " a "), ("", ""), (None, None)])


def test_case_conversion_ignores_turkish_session_locale(check):
    check(text.lower, "string", [("ÉIOS", "éios"), ("ЗАРЯ", "заря")])
    check(text.upper, "string", [("éi", "ÉI"), ("ß", "SS")])


def test_carrier(check):
    listed = [
        ("208-01", "orange"),
        ("208-9", "sfr"),
        ("208-21", "bouygues"),
        ("208-16", "free"),
    ]
    unlisted = [("208-88", "NA"), ("208-001", "NA"), ("208-", "NA"), ("208-01 ", "NA")]
    foreign = [
        ("310-260", "other"),
        (" 208-01", "other"),
        ("", "other"),
        (None, "other"),
    ]
    check(fields.carrier, "string", listed + unlisted + foreign)


def test_carrier_with_custom_country_code(check):
    def german_carrier(code):
        return fields.carrier(code, "262", {"first": ["01"]}, unlisted="")

    check(
        german_carrier,
        "string",
        [("262-01", "first"), ("262-99", ""), ("208-01", "other")],
    )


def test_fill_missing_replaces_only_null_and_exact_invalid_value(check):
    cases = [
        ("CLICK", "mode"),
        (None, "mode"),
        ("click", "click"),
        ("CLICK ", "CLICK "),
        ("", ""),
    ]
    check(lambda value: fields.fill_missing(value, "CLICK", "mode"), "string", cases)


def test_size_label(check):
    complete = [([320, 50], "320x50"), ([1, 2, 3], "1x2"), ([0, -1], "0x-1")]
    incomplete = [(size, "null") for size in (None, [], [1], [None, 2], [1, None])]
    check(fields.size_label, "array<bigint>", complete + incomplete)


def test_interest_tags(check):
    mixed = ("IAB9-30,iab2, IAB3,IAB1,12,IABx,IAB1,,IABX", ["IAB1", "IAB9-30", "IABX"])
    check(fields.interest_tags, "string", [mixed, ("", []), (None, [])])


def test_interest_tags_finds_last_tag_in_long_string(check):
    check(fields.interest_tags, "string", [("word," * 50_000 + "IAB7", ["IAB7"])])


def test_labels_and_weights(check):
    check(fields.click_label, "boolean", [(True, 1), (False, 0), (None, 0)])
    check(fields.click_label, "int", [(1, 1), (0, 0), (None, 0)])
    check(fields.class_weight, "int", [(1, 0.985), (0, 0.015)])
    check(fields.predicted_label, "double", [(0.0, False), (1.0, True), (2.0, True)])


def test_hour_of_day_in_utc(check):
    typical = [
        (0, "00"),
        (-1, "23"),
        (1704099600, "09"),
        (1704153599, "23"),
        (None, None),
    ]
    extreme = [
        (n, f"{n // 3600 % 24:02d}") for n in (2**63 - 1, -(2**63), 1712525289000)
    ]
    check(times.hour_of_day, "bigint", typical + extreme)


def test_hour_of_day_across_dst_start(check):
    dst_start = int(datetime(2024, 3, 31, 1, tzinfo=UTC).timestamp())
    cases = [
        (dst_start - 1, "01"),
        (dst_start, "03"),
        (2**31 - 1, "04"),
        (2**31, None),
        (-1, None),
    ]
    check(lambda seconds: times.hour_of_day(seconds, "Europe/Paris"), "bigint", cases)


def test_calendar_boundaries_are_in_utc(check):
    monday = datetime(2024, 3, 18, tzinfo=UTC)
    sunday = monday - timedelta(microseconds=1)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    check(
        times.utc_date,
        "timestamp",
        [(t, t.date()) for t in (monday, sunday, pre_epoch)],
    )
    check(
        times.utc_week,
        "timestamp",
        [(monday, date(2024, 3, 18)), (sunday, date(2024, 3, 11))],
    )
    check(times.hour_start, "bigint", [(3599, 0), (3600, 3600), (-1, -3600)])


def test_is_later_than_has_microsecond_precision(check):
    deadline = datetime.fromtimestamp(4600, UTC)
    cases = [(deadline, False), (deadline + timedelta(microseconds=1), True)]
    check(lambda ts: times.is_later_than(ts, lit(1000), 3600), "timestamp", cases)


def test_decimal_text(check):
    typical = [
        (0.05, "0.05"),
        (2.0, "2.0"),
        (-1.0, "-1.0"),
        (-0.0, "0.0"),
        (None, None),
    ]
    extreme = [(1e-4, "0.0001"), (-1.25e-7, "-0.000000125"), (2e7, "20000000.0")]
    check(text.decimal_text, "double", typical + extreme)


def test_list_text(check):
    cases = [
        ([320, 50], "[320,50]"),
        ([None, 50], "[null,50]"),
        ([], "[]"),
        (None, None),
    ]
    check(text.list_text, "array<bigint>", cases)


def test_discretisation_matches_spark_ml(table):
    df = table(
        "x double", [(value,) for value in (-1.0, 0.0, 1e-9, 1.0, 14.99, 15.0, 99.0)]
    )
    splits = [float("-inf"), 0.0, 15.0, float("inf")]
    df = Bucketizer(splits=splits, inputCol="x", outputCol="bucket").transform(df)
    df = Binarizer(threshold=0.0, inputCol="x", outputCol="above").transform(df)
    x = col("x")
    is_mismatch = (numbers.bucketize(x, [0, 15]) != df.bucket) | (
        numbers.binarize(x) != df.above
    )
    assert df.where(is_mismatch).isEmpty()


def test_sigmoid_and_loss_stay_finite(check):
    check(numbers.sigmoid, "double", [(-1e6, 0.0), (0.0, 0.5), (1e6, 1.0)])
    check(
        lambda m: numbers.cross_entropy(m, lit(1)), "double", [(-1e6, 1e6), (1e6, 0.0)]
    )


def test_floor_divide_is_exact(check):
    cases = [(n, n // 1000) for n in (-1, -1000, 999, 2**62 - 1)]
    check(lambda number: numbers.floor_divide(number, 1000), "bigint", cases)


def test_fraction_sort_key_exceeds_double_precision(table):
    big = 10**13
    fractions = [
        (big, 3 * big + 1),
        (big + 1, 3 * big + 4),
        (big - 1, 3 * big - 2),
        (0, 5),
        (1, 2),
    ]
    assert big / (3 * big + 1) == (big + 1) / (3 * big + 4)
    df = table("a bigint, b bigint", fractions)
    sorted_rows = df.orderBy(numbers.fraction_sort_key(df.a, df.b)).collect()
    assert sorted_rows == sorted(fractions, key=lambda pair: Fraction(*pair))


@pytest.mark.parametrize("n_entries", [0, 3, 500])
def test_build_map_lookup(check, n_entries):
    keys = ["", 'é"\\', "😀", *map(str, range(n_entries))][:n_entries]
    entries = {key: index for index, key in enumerate(keys)}
    check(
        build_map_lookup(entries, "int"),
        "string",
        [*entries.items(), ("absent", None), (None, None)],
    )


def test_sparse_vectors(table):
    indices_df = table("ones array<int>", [([1, 4],), ([],)]).coalesce(1)
    struct_df = indices_df.select(
        indicator_vector_struct(5, col("ones")).alias("vector")
    )
    vector_df = materialize(
        struct_df, read_as=vector_schema(struct_df.schema, "vector")
    )
    vectors = [row.vector for row in vector_df.collect()]
    assert vectors == [SparseVector(5, {1: 1.0, 4: 1.0}), SparseVector(5, {})]

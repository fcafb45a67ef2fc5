"""Test queries on small inputs against manually calculated results."""

import math

import pytest

from clickloom.plans.catalog import all_queries
from tests import brute_force, made_up
from tests.compare import assert_same_rows

ROW_OVERRIDES = [
    {"label": True, "interests": "IAB1,IAB2", "impression_id": 10},
    {"impression_id": 10, "network": "", "ad_size": [320], "city": None},
    {
        "os": None,
        "network": None,
        "impression_id": 11,
        "publisher_id": None,
        "city": "",
    },
    {
        "label": None,
        "bidfloor": None,
        "ad_type": "CLICK",
        "interests": None,
        "publisher_id": 20,
    },
    {"label": True, "app_or_site": "site", "publisher_id": 3}
    | {"epoch_seconds": None, "ad_size": None},
]
SCORES = [
    (0, 0.9, True),
    (1, 0.9, False),
    (1, 0.4955, None),
    (3, 0.2, True),
    (9, 0.1, False),
]
WEIGHTS = [
    ("intercept", None, 0.0),
    ("app_or_site", "site", math.log(81)),
    ("ad_type", "banner", 0.0),
    ("IAB1", "1", 0.0),
]
TABLES = made_up.generate_edge_case_tables() | {
    "impressions": [
        made_up.DEFAULT_ROW | {"row_id": n} | row for n, row in enumerate(ROW_OVERRIDES)
    ],
    "bid_requests": [
        made_up.DEFAULT_ROW | {"request_id": 1},
        made_up.DEFAULT_ROW
        | {"request_id": 2, "ad_type": "video", "interests": "IAB2"},
    ],
    "score_log": [
        dict(
            row_id=n, model_name="m", score=score, label=label, scored_at=made_up.MONDAY
        )
        for n, score, label in [*SCORES, (0, None, True)]
    ],
    "tag_vocabulary": [{"tag": "IAB1", "slot": 0}, {"tag": "IAB2", "slot": 1}],
    "model_weights": [
        {"weight_id": n, "feature": feature, "category": category, "weight": weight}
        for n, (feature, category, weight) in enumerate(WEIGHTS)
    ],
}

# The cleaned rows have predicted odds of 1, 1, 1 and 81, or 3 each with app_or_site ablated.
# The first and last rows are clicks.
BASE_LOSS = (1.015 * math.log(2) + 0.985 * math.log(82 / 81)) / 2
ABLATED_LOSS = 0.985 * math.log(4 / 3) + 0.015 * math.log(4)
DEFAULT_RAW_VALUES = ("android", "208-01", "app", made_up.DEFAULT_ROW["epoch_seconds"])

# Maps each query name to a filter on its result and the rows expected after filtering.
EXPECTED = {
    "threshold_curves": (
        "true",
        [
            ("m", 0.9, 1, 1, 1 / 2, 1 / 2, 1 / 2, 1 / 2),
            ("m", 0.4955, 1, 2, 1 / 3, 1 / 2, 2 / 5, 5 / 14),
            ("m", 0.2, 2, 2, 1 / 2, 1.0, 2 / 3, 5 / 9),
            ("m", 0.1, 2, 3, 2 / 5, 1.0, 4 / 7, 5 / 11),
        ],
    ),
    "score_decile_gains": (
        "true",
        [
            ("m", 1, 2, 1, 0.9, 0.5, 0.5),
            ("m", 5, 1, 0, 0.4955, 0.0, 0.5),
            ("m", 7, 1, 1, 0.2, 1.0, 1.0),
            ("m", 9, 1, 0, 0.1, 0.0, 1.0),
        ],
    ),
    "publisher_model_quality": (
        "true",
        [("m", 1, 3, 1, 1, 1, 0.75), ("m", 20, 1, 1, 0, 0, None)],
    ),
    "cleaning_stage_counts": (
        "true",
        [
            (1, "os", 5, 4, 1),
            (2, "hour", 4, 4, 1),
            (3, "network", 4, 4, 1),
            (4, "interests", 4, 4, 1),
            (5, "bidfloor", 4, 4, 1),
            (6, "label", 4, 4, 1),
            (7, "type", 4, 4, 1),
            (8, "size", 4, 4, 2),
        ],
    ),
    "prediction_join_back": (
        "true",
        [
            (
                True,
                0,
                "m",
                *DEFAULT_RAW_VALUES,
                0.5,
                "320x50",
                "IAB1,IAB2",
                "banner",
                1,
                1,
            ),
            (
                True,
                1,
                "m",
                "android",
                "",
                *DEFAULT_RAW_VALUES[2:],
                0.5,
                "null",
                "IAB1",
                "banner",
                1,
                1,
            ),
            (
                False,
                1,
                "m",
                "android",
                "",
                *DEFAULT_RAW_VALUES[2:],
                0.5,
                "null",
                "IAB1",
                "banner",
                1,
                1,
            ),
            (False, 3, "m", *DEFAULT_RAW_VALUES, None, "320x50", None, "CLICK", 1, 20),
        ],
    ),
    "category_value_counts": (
        "column_name = 'city'",
        [("city", "Aville", 3, 0.6), ("city", "", 1, 0.2), ("city", None, 1, 0.2)],
    ),
    "top_by_frequency": (
        "column_name IN ('publisher_id', 'network')",
        [
            ("publisher_id", 1, "1", 2),
            ("publisher_id", 2, "20", 1),
            ("publisher_id", 3, "3", 1),
            ("network", 1, "208-01", 3),
            ("network", 2, "", 1),
        ],
    ),
    "distinct_ad_sizes": (
        "true",
        [("[320,50]", "320x50", 3), ("[320]", "null", 1), (None, "null", 1)],
    ),
    "feature_drift": (
        "feature IN ('os', 'hour_of_day', 'ad_type', 'IAB2')",
        [
            ("os", 1, 1, 0, 0.0),
            ("hour_of_day", 2, 1, 0, 0.25),
            ("ad_type", 1, 2, 1, 0.5),
            ("IAB2", 2, 2, 0, 0.25),
        ],
    ),
    "model_weight_coverage": (
        "feature IN ('app_or_site', 'ad_type', 'IAB1', 'IAB2')",
        [
            ("app_or_site", 1, 1, 2, 1.0),
            ("ad_type", 2, 1, 1, 0.5),
            ("IAB1", 2, 1, 1, 0.5),
            ("IAB2", 2, 2, 2, 1.0),
        ],
    ),
    "feature_click_association": (
        "feature IN ('os', 'ad_size', 'city', 'publisher_id', 'IAB2')",
        [
            ("os", 1, 0.0, 0, 0.0),
            ("ad_size", 2, 0.0, 1, 0.0),
            ("city", 2, 4 / 3, 1, math.sqrt(1 / 3)),
            ("publisher_id", 3, 2.0, 2, math.sqrt(1 / 2)),
            ("IAB2", 2, 4 / 3, 1, math.sqrt(1 / 3)),
        ],
    ),
    "feature_ablation_loss": (
        "feature IN ('app_or_site', 'IAB2')",
        [
            ("app_or_site", math.log(3), BASE_LOSS, ABLATED_LOSS),
            ("IAB2", 0.0, BASE_LOSS, BASE_LOSS),
        ],
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, impressions: list[dict]):
        rows = [made_up.DEFAULT_ROW | row for row in impressions]
        data_dir = made_up.write_tables(tmp_path, TABLES | {"impressions": rows})
        return all_queries()[name](spark, data_dir)

    return run_query


def test_queries_match_manually_calculated_results(spark, tmp_path, for_each):
    data_dir = made_up.write_tables(tmp_path, TABLES)

    def check_query(name: str) -> None:
        condition, expected = EXPECTED[name]
        assert_same_rows(
            all_queries()[name](spark, data_dir).where(condition), expected
        )

    for_each(EXPECTED, check_query)


def test_collapses_publishers_with_fewer_than_100_rows(run):
    publishers = [7] * 100 + [8] * 99 + [None] * 100
    rows = [
        {"row_id": n, "publisher_id": publisher}
        for n, publisher in enumerate(publishers)
    ]
    expected = [
        (n, 7, 100, "7") if n < 100 else (n, 8, 99, "other") for n in range(199)
    ]
    assert_same_rows(run("collapse_rare_publishers", rows), expected)


def test_detects_train_test_leakage(run):
    train_ids, test_ids = (
        iter([n for n in range(50) if (brute_force.bucket(n) < 80) == is_train])
        for is_train in (True, False)
    )
    events = [
        (1, train_ids, True),
        (1, test_ids, True),
        (2, train_ids, True),
        (2, train_ids, None),
    ]
    events += [
        (3, test_ids, False),
        (3, test_ids, None),
        (4, test_ids, True),
        (None, test_ids, True),
    ]
    rows = [
        {"row_id": next(row_ids), "impression_id": n, "label": y}
        for n, row_ids, y in events
    ]
    assert_same_rows(run("split_leakage", rows), [(1, 1, 0, 0), (2, 3, 1, 1)])

"""Small synthetic tables for the tests. All values are synthetic, including malformed JSON lines."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_FEATURE_FIELDS = (
    "os string, network string, app_or_site string, epoch_seconds bigint, bidfloor double,"
    " ad_size array<bigint>, interests string, ad_type string"
)
_CONTEXT_FIELDS = "user_id bigint, publisher_id bigint, ad_exchange string, city string"
_RAW_LINE_SCHEMA = "line_id bigint, file_name string, raw_line string"

SCHEMAS = {
    "impressions": (
        f"row_id bigint, impression_id bigint, {_FEATURE_FIELDS}, label boolean, {_CONTEXT_FIELDS},"
        " received_at timestamp"
    ),
    "bid_requests": (
        f"request_id bigint, {_FEATURE_FIELDS}, {_CONTEXT_FIELDS},"
        " device struct<maker:string,screen_inches:double>, received_at timestamp"
    ),
    "history_lines": _RAW_LINE_SCHEMA,
    "request_lines": _RAW_LINE_SCHEMA,
    "score_log": (
        "row_id bigint, model_name string, score double, label boolean, scored_at timestamp"
    ),
    "tag_vocabulary": "tag string, slot bigint",
    "model_weights": "weight_id bigint, feature string, category string, weight double",
}

MONDAY = datetime(2024, 3, 11, tzinfo=UTC)

# Most rows have IAB2, and none has IAB26.
TAGS = [
    *("IAB9", "IAB2", "IAB9-3", "IAB1", "IAB17-12", "IAB7.2"),
    *("IAB3", "IAB4", "IAB5-1", "IAB6", "IAB8", "IAB26"),
]

DEFAULT_ROW = {
    "impression_id": 1,
    "os": "android",
    "network": "208-01",
    "app_or_site": "app",
    "epoch_seconds": int(MONDAY.timestamp()),
    "bidfloor": 0.5,
    "ad_size": [320, 50],
    "interests": "IAB1",
    "ad_type": "banner",
    "label": False,
    "user_id": 1,
    "publisher_id": 1,
    "ad_exchange": "north",
    "city": "Aville",
    "received_at": MONDAY,
}

_FEED_FIELD_NAMES = {
    "app_or_site": "appOrSite",
    "epoch_seconds": "timestamp",
    "ad_size": "size",
    "ad_type": "type",
}

_EDGE_CASE_VALUES = {
    "os": ["android"] * 8
    + ["Android", "iOS", "WINDOWS 8", "", " ios", "ÉIOS", "null", None],
    "network": ["208-01"] * 2
    + ["208-9", "208-21", "208-16", "208-001", "208-", "310", "", None],
    "app_or_site": ["app", "app", "site", "site", "App", "", None],
    "ad_size": [
        [320, 50],
        [320, 50],
        [320, 480],
        [1, 2, 3],
        [],
        [1],
        [None, 2],
        [0, -1],
        None,
    ],
    "ad_type": ["banner", "banner", "video", "CLICK", "click", "", None],
    "user_id": [7, 7, 7, 8, 9, 10, 100, -1, None],
    "publisher_id": [1] * 6 + [2, 3, 10, None],
    "ad_exchange": ["north", "north", "south", "", None],
    "city": [
        "Aville",
        "a,b",
        'a "b"',
        "back\\",
        "two\nlines",
        " pad ",
        "",
        "null",
        "Évry",
        None,
    ],
}
_EDGE_CASE_TAGS = [
    "iab1",
    " IAB3",
    "IAB3 ",
    "IABx",
    "IAB",
    "IAB`1",
    "IABéi",
    "",
    "1017",
    "IAB9",
]
_EDGE_CASE_TIMESTAMPS = [0, -1, 1712525289000, -(2**62), 2**63 - 1, 2**31, None]
_MALFORMED_LINES = [
    "",
    " \t",
    "{}",
    "[",
    "42",
    '{"os":"andr',
    "no JSON",
    '[{"os":"ios"}]',
    "{} {}",
]
_EDGE_CASE_FIELDS = [
    {"bidfloor": "0.35"},
    {"bidfloor": 2},
    {"timestamp": "yesterday"},
    {"timestamp": 1.5},
    {"size": "320x50"},
    {"size": [320, "50"]},
    {"label": "yes"},
    {"os": 12},
    {"city": {"name": "Aville"}},
    {"id": 7, "deal": {"seats": [3, 8]}},
    {"share": 1},
    {"share": 0.5, "consent": None},
]


def as_line(row: dict, **changes) -> str:
    """Serialize a row as a JSON feed line, applying any field overrides."""
    fields = {_FEED_FIELD_NAMES.get(name, name): value for name, value in row.items()}
    for name in ("row_id", "received_at"):
        fields.pop(name, None)
    return json.dumps(fields | changes)


def generate_impressions(n_rows: int = 3000, seed: int = 1) -> list[dict]:
    """Generate three weeks of edge-case impressions.

    Click probability is higher for 320x480 ads, videos and IAB9-3, and lower for IAB2.
    """
    rng = random.Random(seed)
    rows = []
    for row_id in range(n_rows):
        row = _generate_edge_case_row(rng, days=21)
        tags = (row["interests"] or "").split(",")
        logit = (
            -2.6
            + 1.8 * (row["ad_size"] == [320, 480])
            + 0.8 * (row["ad_type"] == "video")
        )
        logit += 1.2 * ("IAB9-3" in tags) - 0.7 * ("IAB2" in tags)
        clicked = rng.random() < 1 / (1 + math.exp(-logit))
        label = None if rng.random() < 0.02 else clicked
        rows.append(
            row | {"row_id": row_id, "impression_id": row_id // 2, "label": label}
        )
    return rows


def requests(n_rows: int = 120, seed: int = 2) -> list[dict]:
    """Three days of odd requests, with retries, and with a third of all rows being exact copies."""
    rng = random.Random(seed)
    devices = [None, {"maker": 'A "b", c', "screen_inches": 6.0}, {"maker": None}]
    rows = [
        _generate_edge_case_row(rng, days=3)
        | {"request_id": rng.randrange(n_rows // 2), "device": rng.choice(devices)}
        for _ in range(n_rows * 2 // 3)
    ]
    return rows + [rows[0] | {"os": "ios"}] * (n_rows - len(rows))


def score_log(impressions: list[dict], seed: int = 3) -> list[dict]:
    """Generate a score log with ties, nulls, one hot row_id key and single-class models."""
    rng = random.Random(seed)
    delays = [0, 1.5, 30, 3600, 3600.000001, -0.000001, 90_000]
    models = {
        "fine": lambda: (rng.random(), rng.choice([True, False, False, None])),
        "coarse": lambda: (
            rng.choice([0.0, 0.2, 0.4955, 1.0, None]),
            rng.random() < 0.3,
        ),
        "no_clicks": lambda: (rng.choice([0.1, 0.7]), False),
        "only_clicks": lambda: (0.3, True),
    }
    rows = []
    for _ in range(400):
        impression = impressions[0] if rng.random() < 1 / 3 else rng.choice(impressions)
        model_name = rng.choices(list(models), weights=[6, 4, 1, 1])[0]
        score, label = models[model_name]()
        rows.append(
            {
                "row_id": impression["row_id"] if rng.random() < 0.97 else -5,
                "model_name": model_name,
                "score": score,
                "label": label,
                "scored_at": impression["received_at"]
                + timedelta(seconds=rng.choice(delays)),
            }
        )
    return rows


def model_weights(seed: int = 4) -> list[dict]:
    """Weights with fallbacks for some features, a repeated row, and rows that apply to nothing."""
    rng = random.Random(seed)
    categories = {
        "intercept": [None, "stray"],
        "os": ["android", "other"],
        "network": ["orange", "sfr", "NA", None],
        "app_or_site": ["app", "", None],
        "hour_of_day": [f"{hour:02d}" for hour in range(20)] + [None, None],
        "bidfloor": ["2", "0.0005", "-1.0"]
        + [str(cents / 100) for cents in range(0, 300, 5)],
        "ad_size": ["320x50", "null"],
        "ad_type": ["banner", "CLICK", None],
        "IAB9": ["0", "1"],
        "IAB2": ["1", None],
        "IAB1": ["0", "2"],
        "IABX": ["1"],
    }
    pairs = [
        (feature, value) for feature, values in categories.items() for value in values
    ]
    return [
        {
            "weight_id": weight_id,
            "feature": feature,
            "category": value,
            "weight": rng.gauss(0, 0.4),
        }
        for weight_id, (feature, value) in enumerate(pairs)
    ]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    impressions = generate_impressions(300, seed=5)
    return {
        "impressions": impressions,
        "bid_requests": requests(),
        "history_lines": _make_feed_lines("history", generate_impressions(200, seed=6)),
        "request_lines": _make_feed_lines("request", requests(60, seed=7)),
        "score_log": score_log(impressions),
        "tag_vocabulary": [{"tag": tag, "slot": 2 * n} for n, tag in enumerate(TAGS)][
            ::-1
        ],
        "model_weights": model_weights(),
    }


def hollow_tables() -> dict[str, list[dict]]:
    """Return the edge-case tables with most columns entirely null and no model intercept."""
    tables = generate_edge_case_tables()
    keep_cols = (
        "row_id",
        "request_id",
        "received_at",
        "os",
        "model_name",
        "score",
        "scored_at",
    )
    for name in ("impressions", "bid_requests", "score_log"):
        tables[name] = [
            {k: v for k, v in row.items() if k in keep_cols} for row in tables[name]
        ]
    return tables | {"model_weights": tables["model_weights"][5:9]}


def upside_down_tables() -> dict[str, list[dict]]:
    """Return the edge-case tables skewed toward normally rare values, with pre-1970 timestamps."""
    overrides = {
        "os": "x" * 60_000,
        "network": "",
        "app_or_site": "y" * 300,
        "bidfloor": -0.0,
        "interests": ",".join(TAGS),
        "ad_type": "CLICK",
        "label": True,
    }
    tables = generate_edge_case_tables()
    time_shift = timedelta(days=19_800)
    for name in ("impressions", "bid_requests"):
        tables[name] = [
            row
            | {"received_at": row["received_at"] - time_shift}
            | (overrides if n % 3 else {})
            for n, row in enumerate(tables[name])
        ]
    tables["score_log"] = [
        row
        | {
            "scored_at": row["scored_at"] - time_shift,
            "score": 1e6 * ((row["score"] or 0) - 0.3),
        }
        for row in tables["score_log"]
    ]
    return tables


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_parquet_file(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def _generate_edge_case_row(rng: random.Random, days: int) -> dict:
    received_at = MONDAY + timedelta(seconds=rng.uniform(0, days * 86_400))
    event_time = int(received_at.timestamp()) - rng.choice([2, 5, 3599, 3600, 90_000])
    tags = [tag for tag in TAGS[:-1] if rng.random() < (0.8 if tag == "IAB2" else 0.2)]
    tokens = tags + rng.sample(_EDGE_CASE_TAGS, rng.randrange(3))
    prices = [0.5, 0.5, 0.1, 2.0, 10.0, 15.0, 0.0, -1.0, 0.0005, 2e7, None]
    return {name: rng.choice(values) for name, values in _EDGE_CASE_VALUES.items()} | {
        "epoch_seconds": (
            rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.1 else event_time
        ),
        "bidfloor": (
            rng.randrange(60) / 20 if rng.random() < 0.3 else rng.choice(prices)
        ),
        "interests": (
            None if rng.random() < 0.1 else ",".join(rng.sample(tokens, len(tokens)))
        ),
        "received_at": received_at,
    }


def _make_feed_lines(feed_name: str, rows: list[dict]) -> list[dict]:
    lines = [as_line(row) for row in rows] + _MALFORMED_LINES
    lines += [
        as_line(row | {"os": "ios"}, **fields)
        for row, fields in zip(rows, _EDGE_CASE_FIELDS)
    ]
    return [
        {
            "line_id": line_id,
            "file_name": f"{feed_name}-{line_id % 3}.json",
            "raw_line": line,
        }
        for line_id, line in enumerate(lines)
    ]

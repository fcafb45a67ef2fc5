from collections import Counter
from dataclasses import replace
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.mixing import (
    Mixture,
    MixtureConfig,
    SplittingTree,
    draw_hypergeometric,
    allocate_source_targets,
)
from tests.compare import assert_same_rows, data_dir, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

RECIPE = MixtureConfig(
    {"hot": 1, "small": 5, None: 1, "odd": 1, "absent": 9},
    total_share=1.2,
    max_epochs=2,
    block_words=40,
    blocks_per_shard=100,
)
ROWS = [
    *((n, generate_text(100 + n % 300, n), None, "hot") for n in range(400)),
    *(
        (400 + n, generate_text(20, n), None, ["small", None, "unweighted"][n % 3])
        for n in range(30)
    ),
    *((500 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(600, "a repeated row", None, "small")] * 3,
    (None, "no id", None, "small"),
    (601, None, None, "only empty texts"),
]


def redistribute_capped_targets(sizes, weights, total_share, max_epochs) -> list[float]:
    """Cap targets at the epoch limit and redistribute the excess until no source exceeds it."""
    capped = {}
    while True:
        uncapped = [n for n, weight in enumerate(weights) if weight and n not in capped]
        remaining = total_share * sum(sizes) - sum(capped.values())
        targets = {
            n: remaining * weights[n] / sum(weights[m] for m in uncapped)
            for n in uncapped
        }
        newly_capped = {
            n: max_epochs * sizes[n]
            for n in uncapped
            if targets[n] > max_epochs * sizes[n]
        }
        if not newly_capped:
            return [(capped | targets).get(n, 0) for n in range(len(sizes))]
        capped |= newly_capped


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(0, 4)), min_size=1, max_size=9)
)
def test_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    assert allocate_source_targets(sizes, weights, 1.5, 2) == pytest.approx(
        redistribute_capped_targets(sizes, weights, 1.5, 2)
    )


def test_draws_are_hypergeometric():
    rng = np.random.default_rng(1)
    counts = np.array([4, 0, 3, 2])
    draws = Counter(tuple(draw_hypergeometric(counts, 4, rng)) for _ in range(4000))
    for draw, frequency in draws.items():
        probability = np.prod(list(map(comb, counts, draw))) / comb(9, 4)
        assert frequency / 4000 == pytest.approx(probability, abs=0.02)
    large_draw = draw_hypergeometric(np.array([3 * 10**12, 10**12]), 10**12, rng)
    assert large_draw.sum() == 10**12 and large_draw[0] == pytest.approx(
        0.75e12, rel=1e-5
    )


def test_shards_draw_each_block_once_regardless_of_partitioning():
    tree = SplittingTree(np.array([70, 0, 1, 32]), n_shards=7, seed=3)

    def draw_blocks(*shard_ranges: range) -> list[tuple]:
        batches = [pa.record_batch({"id": shards}) for shards in shard_ranges]
        return [
            row for columns in tree.blocks(batches) for row in zip(*columns.values())
        ]

    blocks = draw_blocks(range(7))
    assert blocks == draw_blocks(range(1), range(1, 5), range(5, 7))
    expected = [
        (source, n) for source, quota in enumerate(tree.quotas) for n in range(quota)
    ]
    assert sorted(block[:2] for block in blocks) == expected
    assert set(Counter(shard for _, _, shard in blocks).values()) == {14, 15}


def assert_meets_targets(usage) -> None:
    assert (
        usage.taken == usage["size"] * usage.n_copies
    ).all() and usage.n_copies.max() == 2
    for _, rows in usage.groupby("source", dropna=False):
        assert set(rows.source_size) == {rows["size"].sum()}
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= rows["size"].max() / 2


@pytest.fixture(scope="module")
def mixture(documents) -> Mixture:
    return Mixture(documents(ROWS), RECIPE)


def test_edge_case_sources_meet_targets(mixture):
    usage = mixture.usage().toPandas()
    assert sorted(usage["size"]) == sorted(
        len((row[1] or "").encode().split()) for row in ROWS
    )
    assert_meets_targets(usage)
    assert set(usage[usage.source == "small"].n_copies) == {2}
    assert set(usage[usage.source == "unweighted"].n_copies) == {0}


def test_returns_sampled_documents_in_draw_order(mixture, documents):
    draws = sorted(collect_rows(mixture.draws()))
    mixed_df = mixture.documents()
    assert mixed_df.columns == documents([]).columns
    rows = collect_rows(mixed_df.select("doc_id", "text", "lang", "source"))
    assert set(rows) <= set(ROWS)
    assert Counter(row[0] for row in rows) == Counter(draw[2] for draw in draws)
    assert Counter(row[0] for row in rows)[600] == 6
    first_shard_doc_ids = [draw[2] for draw in draws if draw[0] == 0]
    assert str(first_shard_doc_ids)[1:-1] in str([row[0] for row in rows])


def test_draws_depend_on_seed_not_row_order_or_partitioning(mixture, documents):
    assert_same_rows(Mixture(documents(ROWS[::-1], 1), RECIPE).draws(), mixture.draws())
    reseeded = Mixture(documents(ROWS), replace(RECIPE, seed=1))
    assert set(collect_rows(reseeded.draws())) != set(collect_rows(mixture.draws()))


def test_empty_input_returns_no_rows(documents):
    assert Mixture(documents([]), RECIPE).usage().collect() == []


def test_query_assigns_source_weights_round_robin(spark):
    usage = queries.source_mix(spark, data_dir("sf0.01")).toPandas()
    assert_meets_targets(usage)
    sources = usage.groupby("source").first()
    expected = redistribute_capped_targets(
        list(sources.source_size), ([3, 1, 2] * 7)[: len(sources)], 1.5, 2
    )
    assert list(sources.target) == pytest.approx(expected)

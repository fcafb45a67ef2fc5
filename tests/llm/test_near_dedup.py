import random
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from clickloom.errors import InputError
from clickloom.llm import components, near_dedup
from clickloom.llm.components import connected_components
from clickloom.llm.minhash import HASHES_PER_BATCH, SimilarityConfig
from clickloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from clickloom.llm.tasks import rebatch_by_key
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, generate_text, generate_words


def find_component_roots(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_near_dedup(rows, shingle_words: int) -> list[tuple]:
    def make_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + shingle_words])
            for n in range(max(len(words) - shingle_words + 1, 1))
        } - {()}

    doc_shingles = [(doc_id, make_shingles(text)) for doc_id, text in rows]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(doc_shingles, 2)
        if None not in (src, dst) and a and 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]
    roots = find_component_roots([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), roots[doc_id], doc_id == roots[doc_id])
        for doc_id, shingles in doc_shingles
    ]


def replace_random_words(words: list[str], n_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}" if n in positions else word for n, word in enumerate(words)
    )


def make_edge_case_rows() -> list[tuple]:
    base_words = generate_words(400, 3)
    distinct_words = [f"w{n}" for n in range(11)]
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT.upper() + " and a tail",
        *(replace_random_words(generate_words(120, 1), 1, seed) for seed in range(90)),
        *(
            replace_random_words(generate_words(100, 2), 2 + seed % 4, seed)
            for seed in range(90)
        ),
        *(" ".join(base_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            f"{generate_text(80, 4)} {generate_text(8 + seed % 9, seed)}"
            for seed in range(100, 160)
        ),
        *(" ".join(distinct_words[:n]) for n in (7, 9, 11)),
        *["one large group of copies"] * 150,
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        (None, generate_text(120, 1)),
        (None, None),
        (0, texts[0]),
        (999, ""),
    ]


@pytest.mark.parametrize("block_load", [near_dedup.BLOCK_LOAD, 6])
def test_components_match_brute_force(documents, monkeypatch, block_load):
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", block_load)
    monkeypatch.setattr(
        near_dedup, "CROWDED_LOAD", min(block_load, near_dedup.CROWDED_LOAD)
    )
    actual = find_near_duplicates(
        documents(make_edge_case_rows()), SimilarityConfig(shingle_words=2)
    )
    assert_same_rows(actual, brute_force_near_dedup(make_edge_case_rows(), 2))


def test_deduplication_keeps_one_document_per_component(documents):
    docs = documents(make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    canonical_ids = {
        row[0] for row in brute_force_near_dedup(make_edge_case_rows(), 5) if row[3]
    }
    expected = {row for row in make_edge_case_rows() if row[0] in canonical_ids}
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicates(documents([])).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [components.MAX_BROADCAST_BYTES, 0])
def test_connected_components_of_path_and_star_graphs(
    table, monkeypatch, as_if_huge, broadcast_bytes
):
    monkeypatch.setattr(components, "MAX_BROADCAST_BYTES", broadcast_bytes)
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 140)),
        (7, 7),
        (500, 501),
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(table("a long, b long", edges))
    assert_same_rows(actual, [pair for pair in expected.items() if pair[0] != pair[1]])


@pytest.mark.parametrize("miss_probability", [1e-2, 1e-5])
def test_false_negative_rate_at_threshold_is_bounded(miss_probability):
    config = SimilarityConfig(miss_probability=miss_probability)
    assert (1 - 0.8**config.band_rows) ** config.n_bands <= miss_probability

    def compute_pass_probability(p: float) -> float:
        n = HASHES_PER_BATCH
        batch_pmf = [comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        unpruned_mass = [1.0]
        for min_matches in config.min_matches:
            unpruned_mass = np.convolve(unpruned_mass, batch_pmf)
            unpruned_mass[:min_matches] = 0
        return unpruned_mass.sum()

    assert 1 - compute_pass_probability(0.8 + 0.2 / 256) <= miss_probability
    assert compute_pass_probability(0.5) < 0.01


def test_signature_agreement_matches_binomial_mean_and_std():
    config = SimilarityConfig(shingle_words=1)
    word_unions = [[f"{pair}/{n}" for n in range(50)] for pair in range(600)]
    texts = [
        " ".join(words) for union in word_unions for words in (union[:45], union[5:])
    ]
    signatures = config.sketch(pa.array(texts))["signature"]
    left, right = (
        np.frombuffer(b"".join(signatures), np.uint8).reshape(600, 2, -1).swapaxes(0, 1)
    )
    agreement = (left == right).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx((0.16 / config.n_hashes) ** 0.5, rel=0.1)


def test_groups_are_not_split_between_batches():
    keys = [[1, 1], [1], [], [1, 2], [3], [3, 4, 5], [5]]
    batches = (
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1, 1], [2], [3, 3, 4], [5, 5]]


def test_rejects_invalid_similarity_config():
    for settings in ({"min_percent": 0}, {"min_percent": 20}, {"shingle_words": 0}):
        with pytest.raises(InputError):
            SimilarityConfig(**settings)

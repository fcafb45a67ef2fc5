import random
from collections import Counter
from dataclasses import replace
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col

from clickloom.llm import queries, unigrams
from clickloom.llm.attention import Architecture, AttentionModel, Windows
from clickloom.llm.lm_scoring import log10_probabilities, score_documents
from clickloom.llm.runs import RaggedArray, lengths_to_offsets
from clickloom.llm.subwords import vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, generate_text

VOCABULARY_PATH = vocabulary_path(queries.SUBWORD_FILE)
VOCABULARY_SIZE = 300
BOUNDARY_TOKEN_ID = VOCABULARY_SIZE - 1


def make_token_sequences(*sequences) -> RaggedArray:
    return RaggedArray(
        np.array(sum(sequences, []), np.uint16),
        lengths_to_offsets([len(sequence) for sequence in sequences]),
    )


@pytest.fixture(scope="module")
def model() -> AttentionModel:
    """Return a model with random float64 weights and a softmax tree of varying leaf depth."""
    counts = 1 / np.arange(1, VOCABULARY_SIZE + 1) ** 1.5
    initial_model = AttentionModel.initial(
        Architecture(width=6, context=5, stride=3), counts, seed=1
    )
    return replace(
        initial_model,
        weights=np.random.default_rng(2).normal(0, 0.4, initial_model.weights.shape),
    )


def next_token_log_probability(
    model: AttentionModel, context: list[int], target: int
) -> float:
    """Compute the reference log probability of one token without batching, masking or stacking."""
    offsets = np.cumsum([5, 6, 6, 6, 6, VOCABULARY_SIZE])
    (
        position_embeddings,
        w_query_key,
        w_value,
        w_up,
        w_down,
        token_embeddings,
        w_output,
    ) = np.split(model.weights, offsets)
    inputs = token_embeddings[context] + position_embeddings[: len(context)]
    attention = np.exp(inputs @ (inputs[-1] @ w_query_key))
    residual = inputs[-1] + attention / attention.sum() @ inputs @ w_value
    hidden = np.append((residual + np.maximum(w_up @ residual, 0) @ w_down)[:-1], 1)
    exp_logits = np.exp(w_output @ hidden).reshape(-1, 16)
    branch_probs = (exp_logits / exp_logits.sum(axis=1, keepdims=True)).ravel()
    return sum(
        np.log(branch_probs[branch])
        for branch in model.tree.paths[:, target]
        if branch >= 0
    )


def test_windows_score_each_token_once_from_earlier_tokens_only(model):
    sequences = [
        random.Random(n).choices(range(BOUNDARY_TOKEN_ID), k=n)
        for n in (0, 1, 4, 5, 7, 8, 0, 23)
    ]
    expected = []
    for sequence in sequences:
        padded = [BOUNDARY_TOKEN_ID, *sequence, BOUNDARY_TOKEN_ID]
        total = 0
        for position in range(len(sequence) + 1):
            start = max(0, (position - 2) // 3 * 3)
            total += next_token_log_probability(
                model, padded[start : position + 1], padded[position + 1]
            )
        expected.append(total / np.log(10))
    np.testing.assert_allclose(
        log10_probabilities(model, make_token_sequences(*sequences)), expected
    )


def test_probabilities_sum_to_one():
    counts = 1 / np.arange(1, VOCABULARY_SIZE + 1)
    small_model = AttentionModel.initial(
        Architecture(context=2, stride=1), counts, seed=0
    )
    inputs = np.zeros((VOCABULARY_SIZE, 2), int)
    targets = np.arange(VOCABULARY_SIZE).repeat(2).reshape(-1, 2)
    vocabulary_windows = Windows(
        inputs, targets, np.tile([False, True], (VOCABULARY_SIZE, 1))
    )
    probabilities = np.exp(small_model.log_probabilities(vocabulary_windows))
    np.testing.assert_allclose(probabilities, counts / counts.sum(), rtol=1e-4)
    for _ in range(20):
        small_model.learn(
            small_model.windows(make_token_sequences([0, 0, 250] * 9)), rate=0.2
        )
    probabilities = np.exp(small_model.log_probabilities(vocabulary_windows))
    assert (
        probabilities.sum() == pytest.approx(1, abs=1e-4)
        and probabilities.argmax() == 250
    )


def test_gradients_match_finite_differences(model):
    windows = model.windows(
        make_token_sequences([0, 1, 0, 280, 17, 3, 3, 90, 0], [], [5, 0])
    )
    row_indices, row_gradients = model.gradient(windows)
    assert len(set(row_indices)) == len(row_indices)
    gradient = np.zeros_like(model.weights)
    gradient[row_indices] = row_gradients
    for layer in np.split(
        np.arange(len(gradient)), np.cumsum([5, 6, 6, 6, 6, VOCABULARY_SIZE])
    ):
        step = np.zeros_like(gradient)
        step[layer] = np.random.default_rng(3).normal(0, 1e-6, step[layer].shape)
        log_prob_plus, log_prob_minus = (
            replace(model, weights=model.weights + sign * step)
            .log_probabilities(windows)
            .sum()
            for sign in (1, -1)
        )
        assert (log_prob_minus - log_prob_plus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def unigram_scores(rows) -> list[tuple]:
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text, _ in rows
    ]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if row[2] == "train"
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            split != "train",
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for (doc_id, _, split), tokens in zip(rows, tokenized_docs)
    ]


def scored(documents, rows):
    return score_documents(documents(rows), col("lang") == "train", VOCABULARY_PATH)


def test_unigram_baseline_matches_brute_force(documents, monkeypatch, as_if_huge):
    monkeypatch.setattr(unigrams, "MAX_FREQUENT_WORDS", 100)
    rows = [(n, text, "train") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS[:9], generate_text(50, 1, "ol")])
    ]
    rows += [(None, "y" * 40 + " LA la", "train")] * 30 + [(0, "an id again", "test")]
    result = scored(documents, rows)
    assert_same_rows(result.drop("score", "n_subwords"), unigram_scores(rows))
    assert all(-12 < row.score / row.n_subwords < 0 for row in result.collect())


def test_model_learns_word_order(documents):
    def sample_phrase_words(seed: int) -> list[str]:
        phrases = [
            "the cat sat down",
            "a dog ran off",
            "some birds fly south",
            "we eat warm bread",
        ]
        return " ".join(random.Random(seed).choices(phrases, k=100)).split()

    shuffled = random.Random(0).sample(sample_phrase_words(-1), 400)
    rows = [(n, " ".join(sample_phrase_words(n)), "train") for n in range(2, 400)]
    rows += [
        (0, " ".join(sample_phrase_words(-1)), "test"),
        (1, " ".join(shuffled), "test"),
    ]
    actual = collect_by_doc_id(scored(documents, rows))
    assert actual[0]["base_score"] == pytest.approx(actual[1]["base_score"])
    assert actual[1]["score"] < actual[0]["base_score"] < 2.5 * actual[0]["score"]


def test_scoring_without_training_rows(documents):
    rows = [(1, "two words", "test"), (2, None, "test")]
    result = scored(documents, rows)
    assert_same_rows(result.drop("score", "n_subwords"), unigram_scores(rows))
    assert collect_by_doc_id(result)[1]["score"] == pytest.approx(
        -3 * log10(49_409), rel=1e-5
    )
    assert scored(documents, []).collect() == []

import itertools
import random

import numpy as np
import pytest

from burdenhouse.llm import recurrent
from burdenhouse.llm.batches import counts_to_offsets
from burdenhouse.llm.language_model import score_texts, train_language_model
from burdenhouse.llm.queries import language_model_scores
from burdenhouse.llm.recurrent import GRUNetwork
from tests.llm.support import assert_matches_definition, documents, generate_text

END = 2


@pytest.fixture
def network():
    network = GRUNetwork(np.arange(20, 0, -1) ** 3, END, width=3, dtype=np.float64)
    network.weights.flat[:] = np.random.default_rng(0).normal(
        size=len(network.weights.flat)
    )
    return network


def batch_log_likelihoods(network, sequences):
    return network.log_likelihoods(
        np.concatenate(sequences), counts_to_offsets([*map(len, sequences)])
    )


def reference_log_likelihood(network, sequence):
    """Compute a sequence's log-likelihood from the GRU equations, one symbol at a time."""
    weights = network.weights
    state = np.zeros(network.width)
    total = 0.0
    for previous, symbol in itertools.pairwise([END, *sequence]):
        input_proj = (
            weights.from_input @ weights.embedding[previous] + weights.gate_bias[:, 0]
        )
        input_proj = input_proj.reshape(3, -1)
        state_proj = (weights.from_state @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_scores = np.exp(weights.to_class @ state + weights.class_bias[:, 0])
        symbol_scores = np.exp(weights.to_symbol @ state + weights.symbol_bias[:, 0])
        class_id = network.class_of[symbol]
        in_class_prob = (
            symbol_scores[symbol] / symbol_scores[network.class_of == class_id].sum()
        )
        total += np.log(class_scores[class_id] / class_scores.sum() * in_class_prob)
    return total


def test_hidden_state_carries_across_windows_within_each_sequence(network, monkeypatch):
    monkeypatch.setattr(recurrent, "_SCORED_AT_ONCE", 12)
    rng = np.random.default_rng(1)
    sequences = [[*rng.integers(3, 20, size), END] for size in (5, 0, 90, 5, 17)]
    expected = [reference_log_likelihood(network, sequence) for sequence in sequences]
    assert batch_log_likelihoods(network, sequences) == pytest.approx(expected)


def test_next_symbol_probabilities_sum_to_one(network):
    log_probs = [
        batch_log_likelihoods(network, [[4, 9, symbol]])[0] for symbol in range(20)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(
        np.exp(batch_log_likelihoods(network, [[4, 9]])[0])
    )


def test_backpropagation_gradient_matches_finite_differences(network):
    sequences = [[7, 19, END], [0, END], [5, 5, 11, 1, END]]
    targets = np.concatenate(sequences).reshape(2, 5).T
    inputs = np.vstack([[END, END], targets[:-1]])
    gradient, _ = network.gradient(inputs, targets, np.zeros((3, 2)))
    params = network.weights.flat
    numerical_gradient = []
    for i in range(len(params)):
        baseline = batch_log_likelihoods(network, sequences).sum()
        params[i] += 1e-7
        numerical_gradient.append(
            (baseline - batch_log_likelihoods(network, sequences).sum())
            / 1e-7
            / targets.size
        )
        params[i] -= 1e-7
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_counts_and_unigram_scores_are_exact(spark, corpus):
    scores = language_model_scores(spark, corpus)
    assert_matches_definition(scores, "unigram_scores", corpus)
    assert all(-np.inf < row.score < 0 for row in scores.collect())


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).filter("held_out").collect()
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )


def test_learns_word_order_and_looks_up_rare_word_counts_by_join(spark):
    rng = random.Random(3)
    cycle = generate_text("cycle", 12).split()
    texts = [" ".join((cycle * 5)[rng.randrange(12) :][:40]) for _ in range(120)]
    train_df = documents(spark, [*texts, "seldom seldom once"], clashing=True)
    model = train_language_model(
        train_df, shortlist=13, held_counts=13, phases=2, epochs=2
    )
    eval_texts = [texts[0], " ".join(reversed(texts[0].split())), "SELDOM", "seldon"]
    scores = score_texts(documents(spark, eval_texts, clashing=True), model).orderBy(
        "doc_id"
    )
    forward, backward, rare, unseen = scores.collect()
    assert forward.unigram_score == pytest.approx(backward.unigram_score)
    assert backward.score < forward.unigram_score < 4 * forward.score
    assert (rare.n_known, unseen.n_known) == (2, 1)
    assert rare.unigram_score - unseen.unigram_score == pytest.approx(np.log10(3))
    assert rare.score - unseen.score == pytest.approx(np.log10(3), abs=1e-4)

"""Tests for the NumPy helpers that run inside training and scoring tasks."""

import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from slotwise.models import network
from slotwise.models.network import AdamState, Hyperparameters


def make_random_model(hyperparams, rows):
    rng = np.random.default_rng(0)
    weights = {
        name: values + rng.normal(0, 0.1, values.shape)
        for name, values in network.initialize_layers(
            hyperparams, 3, 2, -2.0, 0
        ).items()
    }
    weights["codes.embedding"] = rng.normal(0, 0.1, (12, hyperparams.embedding_dim))
    weights["codes.linear_weight"] = rng.normal(0, 0.1, 12)
    ids = rng.integers(0, 3, (rows, 3)) + [0, 4, 7]
    return weights, (
        ids,
        rng.normal(size=(rows, 2)),
        rng.integers(0, 2, rows).astype(float),
    )


@pytest.mark.parametrize(
    "recipe",
    [
        Hyperparameters(3, (6, 4)),
        Hyperparameters(3, ()),
        Hyperparameters(3, (5,), factorized=False),
    ],
    ids=["whole model", "no network", "network only"],
)
def test_gradients_match_finite_differences(recipe):
    weights, batch = make_random_model(recipe, 16)

    def compute_loss_and_gradients(params):
        return network.batch_gradients(params, recipe, batch, np.random.default_rng(1))

    for name, gradient in compute_loss_and_gradients(weights)[1].items():
        direction = np.random.default_rng(2).normal(size=weights[name].shape)
        perturbed = [weights[name] + step * direction for step in (1e-6, -1e-6)]
        plus, minus = (
            compute_loss_and_gradients(weights | {name: values}) for values in perturbed
        )
        tangent = direction[batch[0]] if name.startswith("codes.") else direction
        assert (gradient * tangent).sum() == pytest.approx(
            (plus[0] - minus[0]) / 2e-6 / 16, abs=1e-6
        )


def test_pairwise_term_is_the_sum_over_all_pairs():
    weights, (ids, dense_features, _) = make_random_model(Hyperparameters(), 5)
    expected = [
        sum(
            left @ right
            for left, right in combinations(weights["codes.embedding"][row], 2)
        )
        for row in ids
    ]
    assert network.score_terms(weights, ids, dense_features, True)[1] == pytest.approx(
        expected
    )


def test_scores_are_independent_of_batch_composition():
    weights, (ids, dense_features, _) = make_random_model(Hyperparameters(), 2000)
    full_scores = network.score_terms(weights, ids, dense_features, True)
    for indices in (
        np.array([1234]),
        np.random.default_rng(3).permutation(2000)[:1001],
    ):
        subset_scores = network.score_terms(
            weights, ids[indices], dense_features[indices], True
        )
        assert np.array_equal(subset_scores, full_scores[:, indices])


def train_for_epochs(hyperparams, rows, batch_size, passes):
    weights, batch = make_random_model(hyperparams, rows)
    state = AdamState.at(weights)
    for _ in range(passes):
        _, state = network.adam_pass(
            state, hyperparams, batch, 0.01, batch_size, np.random.default_rng(4)
        )
    return state


def test_adam_counts_one_step_per_batch_across_epochs():
    assert (
        train_for_epochs(
            Hyperparameters(2, (4,)), rows=250, batch_size=100, passes=2
        ).steps
        == 6
    )


def test_weight_decay_shrinks_the_weights():
    baseline, decayed = (
        train_for_epochs(
            Hyperparameters(2, (4,), weight_decay=decay), 200, 20, 3
        ).weights
        for decay in (0, 5.0)
    )
    for name in ("codes.embedding", "hidden_1.weights"):
        assert np.linalg.norm(decayed[name]) < 0.7 * np.linalg.norm(baseline[name])


def test_batch_gradients_peak_memory_is_bounded():
    hyperparams = Hyperparameters(2, (256,))
    num_rows = 2048
    weights, batch = make_random_model(hyperparams, num_rows)
    tracemalloc.start()
    try:
        network.batch_gradients(weights, hyperparams, batch, np.random.default_rng(5))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * num_rows * 256 * 8


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.3, 0.5])
def test_integer_dropout_mask_matches_uniform_sampling(dropout):
    mask_rng = np.random.default_rng(6)
    reference_rng = np.random.default_rng(6)
    for shape in [(64, 50), (3, 5), (40, 8), (1, 1), (1, 1), (7, 9), (2, 2)]:
        expected = reference_rng.random(shape, np.float32) >= dropout
        assert np.array_equal(network._dropout_mask(mask_rng, shape, dropout), expected)


def test_chunk_size_does_not_affect_weights(monkeypatch):
    expected = train_for_epochs(Hyperparameters(2, (6, 4)), 250, 100, 2).weights
    monkeypatch.setattr(network, "_STRIP_VALUES", 40)
    chunked = train_for_epochs(Hyperparameters(2, (6, 4)), 250, 100, 2).weights
    assert all(
        np.array_equal(chunked[name], values) for name, values in expected.items()
    )

"""NumPy forward pass, backward pass and optimizer of the deep click model, run inside a task.

The click logit is the sum of three terms: a linear term, pairwise interactions of categorical
embeddings (a factorization machine), and an MLP over the same embeddings and the dense features.
See Guo et al., "DeepFM", IJCAI 2017. Weights are a flat dictionary of arrays keyed by
``layer.param``; ``ids`` index the embedding table shared by all categorical features.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

NORM_EPSILON = 1e-5
# Each layer's bias and batch normalization parameters, with their identity values.
PARAMETER_DEFAULTS = {
    "bias": 0.0,
    "norm_mean": 0.0,
    "norm_var": 1.0,
    "norm_scale": 1.0,
    "norm_shift": 0.0,
}
# Rounding in matrix products depends on the block size. Scoring in fixed-size tiles, a multiple of
# every common SIMD width, gives identical rows exactly the same score.
_TILE_ROWS = 768
# Values per array slice, small enough for slices of a few arrays to fit in the CPU cache together.
_STRIP_VALUES = 2**15


@dataclass(frozen=True)
class Hyperparameters:
    """Model architecture, initial learning rate and L2 weight decay.

    Empty ``hidden_layers`` disables the MLP term; ``factorized=False`` leaves only the MLP term.
    """

    embedding_dim: int = 8
    hidden_layers: tuple[int, ...] = (256, 128, 64)
    dropout: float = 0.3
    learning_rate: float = 0.001
    factorized: bool = True
    weight_decay: float = 0.0


class AdamState(NamedTuple):
    """Adam optimizer state: weights, first and second moment estimates, and step count."""

    weights: Weights
    means: Weights
    squares: Weights
    steps: float

    @classmethod
    def at(cls, weights: Weights) -> "AdamState":
        """Create the initial state for ``weights``, with zero moments."""
        means, squares = (
            {n: np.zeros_like(w) for n, w in weights.items()} for _ in range(2)
        )
        return cls(weights, means, squares, 0)


def initialize_layers(
    hparams: Hyperparameters,
    num_sparse: int,
    num_dense: int,
    base_logit: float,
    seed: int,
) -> Weights:
    """Initialize all layers with small random weights that predict roughly the base CTR."""
    random, weights = np.random.default_rng(seed), {}

    def add_layer(name: str, inputs: int, units: int, std: float) -> None:
        weights[f"{name}.weights"] = random.normal(0.0, std, (units, inputs))
        weights.update(
            {
                f"{name}.{param}": np.full(units, v)
                for param, v in PARAMETER_DEFAULTS.items()
            }
        )

    add_layer("dense_linear", num_dense, 1, 0.0)
    weights["dense_linear.bias"] += base_logit
    fan_in = num_sparse * hparams.embedding_dim + num_dense
    for depth, units in enumerate(hparams.hidden_layers, start=1):
        add_layer(f"hidden_{depth}", fan_in, units, (2 / (fan_in + units)) ** 0.5)
        fan_in = units
    if hparams.hidden_layers:
        add_layer("tower_out", fan_in, 1, fan_in**-0.5)
        weights["tower_out.weights"] -= weights["tower_out.weights"].mean()
    return {name: values.astype(np.float32) for name, values in weights.items()}


def hidden_layers(weights: Weights) -> list[str]:
    """Return the hidden layer names in input-to-output order."""
    depth = sum(
        name.startswith("hidden_") and name.endswith(".weights") for name in weights
    )
    return [f"hidden_{i}" for i in range(1, depth + 1)]


def _affine(weights: Weights, layer: str, inputs: np.ndarray) -> np.ndarray:
    outputs = inputs @ weights[f"{layer}.weights"].T
    outputs += weights[f"{layer}.bias"]
    return outputs


def _iter_tiles(
    matrices: list[np.ndarray], *unit_params: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield row tiles of same-shaped matrices, followed by ``unit_params`` repeated to match.

    This lets NumPy run each operation as one loop over cached values instead of one loop per row.
    """
    row_count, units = matrices[0].shape
    tile_rows = min(math.ceil(_STRIP_VALUES / units), row_count)
    repeated = [values[None].repeat(tile_rows, axis=0) for values in unit_params]
    for start in range(0, row_count, tile_rows):
        tiles = [matrix[start : start + tile_rows] for matrix in matrices]
        yield tiles + [values[: row_count - start] for values in repeated]


def _dropout_mask(
    random: np.random.Generator, shape: tuple[int, ...], dropout: float
) -> np.ndarray:
    """Compute ``random.random(shape, np.float32) >= dropout``, two draws per 64-bit integer."""
    mask = np.empty(math.prod(shape), bool)
    # The generator may have 32 bits buffered from an earlier draw, and again after the last one.
    start = random.bit_generator.state["has_uint32"]
    end = len(mask) - (len(mask) - start) % 2
    threshold = math.ceil(np.float32(dropout) * 2**24) << 8
    mask[:start] = random.random(start, np.float32) >= dropout
    mask[start:end] = (
        random.bit_generator.random_raw((end - start) // 2).view(np.uint32) >= threshold
    )
    mask[end:] = random.random(len(mask) - end, np.float32) >= dropout
    return mask.reshape(shape)


def _fm_terms(
    weights: Weights,
    ids: np.ndarray,
    embeddings: np.ndarray,
    dense: np.ndarray,
    factorized: bool,
) -> tuple[np.ndarray, np.ndarray]:
    linear = weights["codes.linear_weight"].take(ids).sum(axis=1)
    linear += _affine(weights, "dense_linear", dense)[:, 0]
    # Sum all pairwise interactions in linear time: (square of the sum - sum of the squares) / 2.
    embedding_sum = np.einsum("rfd->rd", embeddings)
    pairwise = 0.5 * (
        (embedding_sum**2).sum(axis=1) - np.einsum("rfd,rfd->r", embeddings, embeddings)
    )
    return linear, pairwise * factorized


def score_terms(
    weights: Weights, ids: np.ndarray, dense: np.ndarray, factorized: bool
) -> np.ndarray:
    """Return the linear, pairwise and MLP terms of each row as a ``(3, len(ids))`` matrix."""
    terms = np.zeros((3, len(ids)))
    layers = hidden_layers(weights)
    unit_params = {}
    for layer in layers:
        bias, mean, variance, scale, shift = (
            weights[f"{layer}.{param}"] for param in PARAMETER_DEFAULTS
        )
        factor = scale / np.sqrt(variance + NORM_EPSILON)
        unit_params[layer] = bias, mean, factor, shift, np.zeros_like(shift)
    for start in range(0, len(ids), _TILE_ROWS):
        indices = np.minimum(np.arange(start, start + _TILE_ROWS), len(ids) - 1)
        embeddings = weights["codes.embedding"].take(ids[indices], axis=0)
        terms[:2, indices] = _fm_terms(
            weights, ids[indices], embeddings, dense[indices], factorized
        )
        activations = np.hstack([embeddings.reshape(_TILE_ROWS, -1), dense[indices]])
        for layer in layers:
            activations = activations @ weights[f"{layer}.weights"].T
            for tile, bias, mean, factor, shift, zero in _iter_tiles(
                [activations], *unit_params[layer]
            ):
                tile += bias
                tile -= mean
                tile *= factor
                tile += shift
                np.maximum(tile, zero, out=tile)
        if "tower_out.weights" in weights:
            terms[2, indices] = _affine(weights, "tower_out", activations)[:, 0]
    return terms


def batch_gradients(
    weights: Weights,
    hparams: Hyperparameters,
    batch: tuple[np.ndarray, np.ndarray, np.ndarray],
    random: np.random.Generator,
) -> tuple[float, Weights, Weights]:
    """Return the total log loss, mean-loss gradients and batch normalization statistics for a
    batch of ids, dense features and labels. Gradients of ``codes.*`` are laid out like the ids.
    """
    ids, dense, labels = batch
    embeddings = weights["codes.embedding"].take(ids, axis=0)
    logits = sum(_fm_terms(weights, ids, embeddings, dense, hparams.factorized))

    activations = np.hstack([embeddings.reshape(len(ids), -1), dense])
    batch_stats, forward_cache = {}, []
    for layer in hidden_layers(weights):
        # In-place operations keep a layer's few large arrays in the CPU cache.
        normalized = _affine(weights, layer, activations)
        normalized -= (mean := np.einsum("ru->u", normalized) / len(ids))
        variance = np.einsum("ru,ru->u", normalized, normalized) / len(ids)
        batch_stats |= {f"{layer}.norm_mean": mean, f"{layer}.norm_var": variance}
        std = np.sqrt(variance + NORM_EPSILON)
        mask = _dropout_mask(random, normalized.shape, hparams.dropout)
        forward_cache.append((layer, activations, normalized, std, mask))
        activations = np.empty_like(normalized)
        dropout_scale = normalized.dtype.type(1) / (1 - hparams.dropout)
        unit_params = (
            std,
            weights[f"{layer}.norm_scale"],
            weights[f"{layer}.norm_shift"],
        )
        tiles = _iter_tiles([normalized, activations, mask], *unit_params)
        for norm_tile, output_tile, mask_tile, std_tile, scale, shift in tiles:
            norm_tile /= std_tile
            np.multiply(norm_tile, scale, out=output_tile)
            output_tile += shift
            mask_tile &= output_tile > 0
            output_tile *= mask_tile.view(np.uint8).astype(output_tile.dtype)
            output_tile *= dropout_scale
    if forward_cache:
        logits += _affine(weights, "tower_out", activations)[:, 0]

    loss = float((np.logaddexp(0, logits) - labels * logits).sum())
    grad_logits = ((0.5 + 0.5 * np.tanh(logits / 2) - labels) / len(ids))[:, None]
    gradients = {
        "dense_linear.bias": grad_logits.sum(axis=0),
        "codes.embedding": np.zeros_like(embeddings),
    }
    if hparams.factorized:
        other_embeddings = np.einsum("rfd->rd", embeddings)[:, None] - embeddings
        gradients["codes.embedding"] += grad_logits[:, :, None] * other_embeddings
        gradients["codes.linear_weight"] = np.broadcast_to(grad_logits, ids.shape)
        gradients["dense_linear.weights"] = grad_logits.T @ dense
    if forward_cache:
        gradients["tower_out.weights"] = grad_logits.T @ activations
        grad = grad_logits * weights["tower_out.weights"]
        for layer, inputs, normalized, std, mask in reversed(forward_cache):
            for grad_tile, mask_tile in _iter_tiles([grad, mask]):
                grad_tile *= mask_tile.view(np.uint8).astype(grad_tile.dtype)
                grad_tile *= dropout_scale
            grad_scale = np.einsum("ru,ru->u", grad, normalized)
            grad_shift = np.einsum("ru->u", grad)
            unit_params = grad_scale, grad_shift, weights[f"{layer}.norm_scale"] / std
            for grad_tile, correction, scale, shift, factor in _iter_tiles(
                [grad, normalized], *unit_params
            ):
                correction *= scale
                correction += shift
                grad_tile -= np.divide(correction, len(ids), out=correction)
                grad_tile *= factor
            gradients[f"{layer}.norm_scale"], gradients[f"{layer}.norm_shift"] = (
                grad_scale,
                grad_shift,
            )
            gradients[f"{layer}.weights"] = grad.T @ inputs
            grad = grad @ weights[f"{layer}.weights"]
        gradients["codes.embedding"] += grad[:, : embeddings[0].size].reshape(
            embeddings.shape
        )
    return loss, gradients, batch_stats


def adam_pass(
    state: AdamState,
    hparams: Hyperparameters,
    rows: tuple[np.ndarray, np.ndarray, np.ndarray],
    learning_rate: float,
    batch_size: int,
    random: np.random.Generator,
) -> tuple[float, AdamState]:
    """Run one Adam pass over ids, dense features and labels; return total log loss and new state.

    The arrays of ``state`` are updated in place. A partial last batch is weighted by its size.
    """
    weights, first_moments, second_moments, step = state
    order = random.permutation(len(rows[0]))
    total_loss = 0.0
    for start in range(0, len(order), batch_size):
        batch = tuple(
            array.take(order[start : start + batch_size], axis=0) for array in rows
        )
        loss, gradients, batch_stats = batch_gradients(weights, hparams, batch, random)
        batch_fraction = len(batch[0]) / min(batch_size, len(order))
        step = step + 1
        total_loss += loss
        for name, stat in batch_stats.items():
            weights[name] += (
                batch_fraction * max(1 / step, 0.1) * (stat - weights[name])
            )

        # Sparse update: only codes present in the batch change, regardless of vocabulary size.
        unique_ids = np.flatnonzero((id_to_index := np.bincount(batch[0].ravel())) > 0)
        id_to_index[unique_ids] = np.arange(len(unique_ids))
        inverse_indices = id_to_index.take(batch[0].ravel())
        for name, gradient in gradients.items():
            weight, m, v = full_arrays = (
                weights[name],
                first_moments[name],
                second_moments[name],
            )
            if name.startswith("codes."):
                weight, m, v = (array.take(unique_ids, axis=0) for array in full_arrays)
                flat_gradient = gradient.ravel()
                gradient = np.zeros_like(weight)
                flat_indices = (
                    np.arange(weight.size)
                    .reshape(weight.shape)
                    .take(inverse_indices, axis=0)
                )
                np.add.at(gradient.reshape(-1), flat_indices.ravel(), flat_gradient)
            gradient = batch_fraction * (gradient + hparams.weight_decay * weight)
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            denominator = np.sqrt(v / (1 - 0.999**step)) + 1e-8
            weight -= learning_rate / (1 - 0.9**step) * m / denominator
            if name.startswith("codes."):
                for array, updated in zip(full_arrays, (weight, m, v)):
                    array[unique_ids] = updated
    return total_loss, state._replace(steps=step)

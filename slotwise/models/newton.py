"""Full-precision logistic regression on a small number of features, using Newton's method.

Each Newton step is one aggregation of a few sums. Reaching machine precision takes about six steps
from a rough initial guess, or a single step from the optimum of a fine-grained histogram.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, greatest, lit, log1p

from slotwise.functions.nested import aliased_columns
from slotwise.functions.probability import sigmoid

MAX_ITERATIONS = 200
# Convergence is quadratic, so the error left after a step this small is about its square.
STEP_TOLERANCE = 1e-6
# A Hessian scaled to a unit diagonal is numerically singular if an eigenvalue is below this.
CURVATURE_TOLERANCE = 1e-10


class _LossEvaluation(NamedTuple):
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_logistic(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    initial_weights: Sequence[float],
    offset: Column | float = 0.0,
    penalty: float = 0.0,
) -> list[float]:
    """Fit the 0/1 ``label`` by maximum likelihood; return the feature weights, then the intercept.

    ``offset`` is added to the logit with a fixed weight of 1, and ``df`` should be cheap to rescan.
    For collinear features, the solution closest to ``initial_weights`` is returned. Raises
    ``ArithmeticError`` if there is no finite optimum. One always exists with an L2 ``penalty``,
    which multiplies half the squared distance from ``initial_weights``.
    """
    names = [f"input_{i}" for i in range(len(features))]
    rows = df.select(
        *aliased_columns(
            {**dict(zip(names, features)), "label": label, "offset": offset}
        )
    )

    def objective(weights: np.ndarray) -> _LossEvaluation:
        loss, gradient, hessian = _evaluate_loss(
            rows, [*map(F.col, names), lit(1.0)], weights
        )
        # A misclassified row costs at least log 2. Below that, scaling all weights up always helps.
        if not penalty and features and loss < math.log(2):
            raise ArithmeticError(
                "The classes are separable, so no weights are the most likely"
            )
        delta = weights - initial_weights
        return _LossEvaluation(
            loss + penalty * (delta @ delta) / 2,
            gradient + penalty * delta,
            hessian + penalty * np.eye(len(delta)),
        )

    return _minimize(objective, initial_weights)


def estimate_logistic(
    df: DataFrame, terms: Sequence[str], label: Column
) -> list[tuple[float, float]]:
    """Return the maximum likelihood weight and standard error of each column in ``terms``.

    For an intercept, include a term that is always 1. Unlike ``fit_logistic``, this requires a
    finite and unique optimum. Raises ``ArithmeticError`` if the terms are collinear, or if they
    separate the classes in even a subset of the rows (quasi-complete separation).
    """
    signed_terms = [F.col(term) * (2 * label - 1) for term in terms]
    (ranges,) = df.agg(
        array(*[array(F.min(col), F.max(col)) for col in signed_terms])
    ).first()
    for term, (min_value, max_value) in zip(terms, ranges):
        if min_value is None or not min_value < 0 < max_value:
            raise ArithmeticError(f"No row limits the weight of {term}")

    # Scale every term to [-1, 1] so that a small step means a small change in every logit.
    scales = np.abs(ranges).max(axis=1)
    scaled = {term: F.col(term) / scale for term, scale in zip(terms, scales.tolist())}
    rows = df.select(*aliased_columns({**scaled, "label": label, "offset": 0.0}))
    objective = partial(_evaluate_loss, rows, [F.col(term) for term in terms])
    weights = np.array(_minimize(objective, np.zeros(len(terms)), _newton_step))
    std_errors = np.sqrt(np.diag(_invert_hessian(objective(weights).curvature)))
    return list(zip((weights / scales).tolist(), (std_errors / scales).tolist()))


def fit_histogram(
    values: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit one feature like ``fit_logistic``, from a histogram with a single label per bin."""
    terms = np.stack([values, np.ones(len(values))])

    def objective(weights: np.ndarray) -> _LossEvaluation:
        logits = weights @ terms
        probs = 0.5 + 0.5 * np.tanh(logits / 2)
        return _LossEvaluation(
            counts @ (np.logaddexp(0, logits) - labels * logits),
            terms @ (counts * (probs - labels)),
            terms * (counts * probs * (1 - probs)) @ terms.T,
        )

    return _minimize(objective, [0.0, 0.0])


def _invert_hessian(hessian: np.ndarray) -> np.ndarray:
    scales = np.sqrt(np.diag(hessian))
    scale_matrix = np.outer(scales, scales)
    if (
        not scale_matrix.all()
        or np.linalg.eigvalsh(hessian / scale_matrix)[0] < CURVATURE_TOLERANCE
    ):
        raise ArithmeticError(
            "The terms are redundant, or separate the classes in some rows"
        )
    return np.linalg.inv(hessian / scale_matrix) / scale_matrix


def _newton_step(surface: _LossEvaluation) -> np.ndarray:
    return _invert_hessian(surface.curvature) @ surface.gradient


def _min_norm_step(surface: _LossEvaluation) -> np.ndarray:
    return np.linalg.lstsq(surface.curvature, surface.gradient, rcond=1e-12)[0]


def _minimize(
    objective: Callable[[np.ndarray], _LossEvaluation],
    initial_weights: Sequence[float],
    compute_step: Callable[[_LossEvaluation], np.ndarray] = _min_norm_step,
) -> list[float]:
    """Minimize ``objective`` with Newton's method, halving any step that increases the loss."""
    weights = np.array(initial_weights, dtype=float)
    current, step_size = objective(weights), 1.0
    for _ in range(MAX_ITERATIONS):
        step = compute_step(current)
        if np.abs(step).max() < STEP_TOLERANCE:
            return (weights - step).tolist()
        trial = objective(weights - step_size * step)
        if trial.loss <= current.loss * (1 + 1e-10):
            weights = weights - step_size * step
            current = trial
            step_size = 1.0
        else:
            step_size /= 2
    raise ArithmeticError(
        "The logistic fit does not converge; its classes may be separable"
    )


def _evaluate_loss(
    rows: DataFrame, terms: Sequence[Column], weights: np.ndarray
) -> _LossEvaluation:
    logit_expr = F.col("offset") + sum(
        term * weight for term, weight in zip(terms, weights.tolist())
    )
    predictions = rows.withColumn("log_odds", logit_expr).withColumn(
        "rate", sigmoid(F.col("log_odds"))
    )
    logit = F.col("log_odds")
    prob = F.col("rate")
    label = F.col("label")
    residual = prob - label
    variance = prob * (1 - prob)
    tril_indices = np.tril_indices(len(terms))
    loss, gradient, lower_triangle = predictions.agg(
        F.sum(log1p(exp(-F.abs(logit))) + (greatest(logit, lit(0.0)) - label * logit)),
        array(*[F.sum(residual * term) for term in terms]),
        array(
            *[F.sum(variance * (terms[i] * terms[j])) for i, j in zip(*tril_indices)]
        ),
    ).first()
    hessian = np.empty((len(terms), len(terms)))
    hessian[tril_indices] = hessian.T[tril_indices] = lower_triangle
    return _LossEvaluation(loss, np.array(gradient), hessian)

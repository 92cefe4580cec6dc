"""Bounded sampling and optimisation utilities for training small models."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from eventclass.operators.relational import max_row_per_key, create_local_df

_LBFGS_HISTORY_SIZE = 8
_MIN_STEP_SIZE = 1e-10
_CONVERGENCE_TOLERANCE = 1e-7


def sample_texts(df: DataFrame, column: str, max_rows: int, max_bytes: int) -> pa.Table:
    """Return a pseudo-random sample of distinct, untruncated texts within both limits, independent of partitioning.

    Rows with the same text are deduplicated by keeping the maximum row. Null texts are excluded.
    """
    hashed = df.filter(col(column).isNotNull()).select(
        xxhash64(column).alias("draw"), struct("*").alias("row")
    )
    sizes = (
        hashed.select("draw", octet_length(col("row")[column]))
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
    )
    sampled_hashes, remaining_bytes = [], max_bytes
    for text_hash, size in sizes.collect():
        if size <= remaining_bytes:
            sampled_hashes.append((text_hash,))
            remaining_bytes -= size
    sampled_rows = hashed.join(
        broadcast(create_local_df(df.sparkSession, sampled_hashes, "draw long")),
        "draw",
        "left_semi",
    )
    sample = max_row_per_key(sampled_rows, ["draw"], ["row"]).toArrow().sort_by("draw")
    return pa.Table.from_struct_array(sample["row"].combine_chunks())


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def log_loss(log_odds: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total cross-entropy for targets in [0, 1] and its gradient with respect to the log odds."""
    return (
        float((np.logaddexp(0, log_odds) - targets * log_odds).sum()),
        sigmoid(log_odds) - targets,
    )


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    prior: np.ndarray,
    ridge: float,
    iterations: int = 100,
) -> np.ndarray:
    """Find weights that minimise a smooth convex loss plus the L2 penalty ``ridge / 2 * ||weights - prior||^2``.

    ``loss_fn`` must return the loss value and its gradient. Uses L-BFGS with backtracking line search.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss_fn(weights)
        offset = weights - prior
        return value + ridge / 2 * _dot(offset, offset), gradient + ridge * offset

    weights = prior.astype(np.float64)
    value, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        step = -_newton_step(gradient, history)
        while (trial := objective(weights + step))[0] > value + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
            if np.abs(step).max() < _MIN_STEP_SIZE:
                return weights
        if value - trial[0] <= _CONVERGENCE_TOLERANCE * max(1, abs(value)):
            return weights + step
        history.append((step, trial[1] - gradient))
        weights = weights + step
        value, gradient = trial
    return weights


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product so that fitted weights do not depend on the number of cores."""
    return np.einsum("i,i", left, right)


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from ``history`` (the L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1, _dot(gradient, gradient) ** 0.5)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, result) / _dot(step, grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        result += (alpha - _dot(grad_delta, result) / _dot(step, grad_delta)) * step
    return result


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit logistic regression on a dense feature matrix. Returns ``prior`` if the matrix has no rows."""

    def loss_fn(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, errors = log_loss(features @ weights, targets)
        return value, errors @ features

    return minimise(loss_fn, prior, ridge)

"""Logistic regression with soft labels, for a bounded sample of sparse feature rows."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10


class SparseRows(NamedTuple):
    """A sparse matrix in COO format, with ``values[i]`` at row ``rows[i]``, column ``places[i]``."""

    rows: np.ndarray
    places: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.places], self.shape[0])

    def transposed(self) -> "SparseRows":
        return SparseRows(self.places, self.rows, self.values, self.shape[::-1])


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseRows, targets: np.ndarray, l2_penalty: float, max_iter: int
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimize mean cross-entropy + ``l2_penalty / 2 * weights**2``."""

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = features.times(weights) + params[-1]
        loss = np.mean(np.logaddexp(0, logits) - targets * logits)
        residuals = (logistic(logits) - targets) / len(targets)
        grad = np.append(
            features.transposed().times(residuals) + l2_penalty * weights,
            residuals.sum(),
        )
        return loss + l2_penalty / 2 * (weights @ weights), grad

    solution = _minimize_lbfgs(loss_and_grad, np.zeros(features.shape[1] + 1), max_iter)
    return solution[:-1], float(solution[-1])


def _minimize_lbfgs(
    loss_and_grad: Callable, params: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimize a convex loss using L-BFGS (Nocedal, 1980) with a backtracking line search."""
    (loss, grad), history = loss_and_grad(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )

        while (trial := loss_and_grad(params + step))[0] > loss:
            step /= 2
        if step @ (trial[1] - grad) <= 1e-15:
            break
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params

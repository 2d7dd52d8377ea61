"""Optimisation routines for fitting small convex models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(
    objective: Objective, penalties: np.ndarray, max_iter: int = 100
) -> np.ndarray:
    """Find the weights that minimise loss plus L2 `penalties` with L-BFGS; `objective` returns loss and gradient."""

    def penalised_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(weights)
        return loss + penalties @ weights**2 / 2, gradient + penalties * weights

    weights = np.zeros(len(penalties))
    loss, gradient = penalised_objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        step = -_newton_step(gradient, history)
        while (trial := penalised_objective(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if loss - trial[0] <= 1e-6 * loss:
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply `gradient` by the inverse Hessian estimated from recent steps and gradient deltas (two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray | float,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on a sparse matrix in coordinate (COO) format and return its weights and intercept."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (
            np.bincount(rows, weights[columns] * values, len(labels)) + weights[-1]
        )
        errors = sigmoid(log_odds) - labels
        gradient = np.append(
            np.bincount(columns, errors[rows] * values, n_features), errors.sum()
        )
        return np.sum(np.logaddexp(0, log_odds) - labels * log_odds), gradient

    weights = minimise(objective, np.append(np.full(n_features, penalty), 0.01))
    return weights[:-1], weights[-1]

"""Numerical optimisation for small models trained on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float, max_iter: int
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to boolean ``labels`` and return its weights.

    The regularisation term is ``l2_penalty`` / 2 times the sum of squared weights.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        loss = np.logaddexp(0, log_odds).sum() - log_odds[labels].sum()
        gradient = (sigmoid(log_odds) - labels) @ features
        return (
            loss + l2_penalty / 2 * weights @ weights,
            gradient + l2_penalty * weights,
        )

    return minimize(objective, np.zeros(features.shape[1]), max_iter)


def minimize(
    objective: Objective, params: np.ndarray, max_iter: int, history_size: int = 6
) -> np.ndarray:
    """Minimise ``objective`` from ``params`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque = deque(maxlen=history_size)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(history, gradient)
        while (trial := objective(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step + 1e-9:
            step /= 2
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if step @ grad_delta <= 1e-9:
            break
        history.append((step, grad_delta, step @ grad_delta))
    return params


def _apply_inverse_hessian(history: deque, gradient: np.ndarray) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - grad_delta @ direction / curvature) * step
    return direction

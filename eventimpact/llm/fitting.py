"""Numerical routines for fitting small models to bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float = 1.0,
) -> np.ndarray:
    """Fit logistic regression weights with L2 regularization towards ``prior``. Empty input returns the prior."""

    def loss_fn(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        deviation = weights - prior
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + l2_penalty * (deviation @ deviation) / 2
        )
        return loss, features.T @ (sigmoid(logits) - targets) + l2_penalty * deviation

    return minimize(loss_fn, prior)


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimize a convex ``loss_fn``, which returns (loss, gradient), using L-BFGS with backtracking line search."""
    x, history = x0, deque(maxlen=10)
    loss, gradient = loss_fn(x)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(gradient, history)
        slope = gradient @ direction
        if -slope <= 1e-7 * max(1.0, abs(loss)):
            break
        step_size = 1.0
        while (trial := loss_fn(x + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * slope and step_size > 1e-12:
            step_size /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((step_size * direction, trial[1] - gradient))
        x, (loss, gradient) = x + step_size * direction, trial
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ result / (delta_x @ delta_grad))
        result -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    result *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for delta_x, delta_grad in history:
        result += delta_x * (
            alphas.pop() - delta_grad @ result / (delta_x @ delta_grad)
        )
    return result

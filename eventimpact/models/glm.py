"""Ridge-penalised generalised linear models for small count tables pre-aggregated in Spark."""

from collections.abc import Callable

import numpy as np

# A family maps the linear predictor to the mean and variance per unit of exposure.
Family = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-11


def logistic(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the binomial mean and variance per trial. Outcomes are successes out of ``exposure`` trials."""
    probability = np.exp(-np.logaddexp(0, -score))
    return probability, probability * (1 - probability)


def poisson(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Poisson mean and variance. Outcomes are counts with expected value ``exposure`` at score 0."""
    return np.exp(score), np.exp(score)


def fit_glm(
    design: np.ndarray, outcomes: np.ndarray, exposure: np.ndarray, family: Family
) -> np.ndarray:
    """Return the coefficients that minimise the negative log-likelihood plus half their squared L2 norm.

    Newton steps are damped so that no linear predictor changes by more than 1. Within that range, the
    curvature of both families varies too little for a step to overshoot.
    """
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        mean, variance = family(design @ coefficients)
        gradient = design.T @ (exposure * mean - outcomes) + coefficients
        hessian = (design.T * (exposure * variance)) @ design + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / np.abs(design @ step).max(initial=1)
        if np.abs(step).max() < _TOLERANCE:
            break
    return coefficients

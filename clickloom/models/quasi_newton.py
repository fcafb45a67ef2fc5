"""Orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007) for objectives evaluated by Spark jobs.

``pyspark.ml`` uses the same algorithm but does not expose it for custom objectives.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 10
_MAX_BACKTRACKING_STEPS = 20
_SUFFICIENT_DECREASE = 1e-4


class OptimizationResult(NamedTuple):
    point: np.ndarray
    iterations: int
    converged: bool


def minimize(
    smooth_objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    l1: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> OptimizationResult:
    """Minimise ``smooth_objective``, which returns a value and gradient, plus ``l1 @ abs(point)``.

    Convergence requires a pseudo-gradient norm of at most ``tolerance``. Stopping because of the
    iteration limit or a failed line search does not count as convergence.
    """
    point, (value, gradient) = initial_point, smooth_objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    iterations = 0
    while True:
        soft_thresholded = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
        pseudo_gradient = np.where(
            point == 0, soft_thresholded, gradient + l1 * np.sign(point)
        )
        converged = bool(np.linalg.norm(pseudo_gradient) <= tolerance)
        if converged or iterations == max_iterations:
            return OptimizationResult(point, iterations, converged)

        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        direction[(l1 > 0) & (point == 0) & (direction * pseudo_gradient >= 0)] = 0
        orthant = np.where(point == 0, -np.sign(pseudo_gradient), np.sign(point))
        for n_backtracks in range(_MAX_BACKTRACKING_STEPS):
            trial = point + direction / 2**n_backtracks
            trial[(l1 > 0) & (trial * orthant < 0)] = 0
            trial_value, trial_gradient = smooth_objective(trial)
            objective_delta = trial_value - value + l1 @ (np.abs(trial) - np.abs(point))
            if objective_delta < min(
                0, _SUFFICIENT_DECREASE * pseudo_gradient @ (trial - point)
            ):
                break
        else:
            return OptimizationResult(point, iterations, False)

        step = trial - point
        gradient_delta = np.where(step == 0, 0, trial_gradient - gradient)
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        point = trial
        value = trial_value
        gradient = trial_gradient
        iterations += 1


def minimize_standardised(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    moments: tuple[np.ndarray, np.ndarray],
    penalties: tuple[np.ndarray | float, np.ndarray | float],
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, OptimizationResult]:
    """Fit a linear model and return its weights, with the intercept last, and the solver result.

    Optimisation runs on features standardised by ``moments`` (mean, standard deviation).
    ``initial_point``, ``penalties`` (L2, L1) and the solver result use that scale, while ``loss``
    and the returned weights use the original scale.
    """
    mean, std = moments
    scale = np.divide(1, std, out=np.zeros(len(mean)), where=std > 0)
    l2, l1 = (
        np.append(np.broadcast_to(penalty, len(mean)), 0) for penalty in penalties
    )
    mean, scale = np.append(mean, 0), np.append(scale, 1)

    def to_original_scale(point: np.ndarray) -> np.ndarray:
        weights = point * scale
        weights[-1] -= mean @ weights
        return weights

    def smooth_objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(to_original_scale(point))
        centred_gradient = gradient - mean * gradient[-1]
        return value + l2 @ point**2 / 2, centred_gradient * scale + l2 * point

    result = minimize(smooth_objective, initial_point, l1, tolerance, max_iterations)
    return to_original_scale(result.point), result


def _apply_inverse_hessian(
    vector: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        vector = vector * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector = (
            vector + (alpha - gradient_delta @ vector / (step @ gradient_delta)) * step
        )
    return vector

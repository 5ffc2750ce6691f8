"""Newton's method for the convex negative log-likelihoods in this package."""

from collections.abc import Callable
from typing import TypeVar

import numpy as np

Hessian = TypeVar("Hessian")

MAX_EVALUATIONS = 200
MIN_IMPROVEMENT = 1e-18


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray, Hessian]],
    initial_params: np.ndarray,
    tolerance: float,
    solve: Callable[[Hessian, np.ndarray], np.ndarray] = np.linalg.solve,
) -> np.ndarray:
    """Find the parameters that minimize ``objective``, which returns (loss, gradient, Hessian).

    A step that increases the loss is halved. Iteration stops when the predicted improvement is
    negligible, or is both below ``tolerance`` and much smaller than the previous one. It shrinks
    that fast only near the minimum; small but steady improvements mean that an outlier is still
    limiting the step size.
    """
    params = initial_params
    best_loss = np.inf
    improvement = np.inf
    step = np.zeros_like(initial_params)
    for _ in range(MAX_EVALUATIONS):
        loss, gradient, hessian = objective(params - step)
        if not loss <= best_loss + 1e-12 * abs(best_loss):
            step = step / 2
            continue
        params, best_loss = params - step, loss
        step = solve(hessian, gradient)
        improvement, prev_improvement = gradient @ step / 2, improvement
        if improvement < MIN_IMPROVEMENT or improvement < min(
            tolerance, prev_improvement / 20
        ):
            return params - step
    raise ArithmeticError(f"no convergence after {MAX_EVALUATIONS} evaluations")

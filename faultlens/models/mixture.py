"""Two-component Weibull mixture model that separates early-life failures from wear-out."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from faultlens.session import create_small_df

COMPONENTS = ("early_life", "wear_out")
RESULT_SCHEMA = (
    "component string, weight double, shape double, scale_days double, median_days double, "
    "expected_returns double, log_likelihood double, bic_gain double, "
    "shape_at_limit boolean, converged boolean"
)
# Each EM initialization assigns this fraction of lifetimes, shortest first, to the early component.
STARTING_SHARES = (0.1, 0.3, 0.5, 0.8)
# Without an upper bound, a component could collapse onto a single day with unbounded likelihood.
SHAPE_RANGE = (0.05, 20.0)
MAX_ITERATIONS = 5_000
GAIN_PER_LIFETIME = 1e-11


class _Mixture(NamedTuple):
    log_likelihood: float
    weights: np.ndarray
    shapes: np.ndarray
    scales: np.ndarray
    converged: bool


def fit_weibull_mixture(histogram: DataFrame) -> DataFrame:
    """Fit the mixture by maximum likelihood; return one row per component, shorter median first.

    ``histogram`` is a ``lifetime_histogram``, which holds the sufficient statistics.
    ``log_likelihood`` refers to the whole mixture, and ``bic_gain`` is positive if two components
    fit better than one after penalizing the three extra parameters. The result is empty if there
    are fewer than four distinct lifetimes.

    Two columns flag a fit that is not a true maximum. ``shape_at_limit`` marks a shape clipped to a
    bound of ``SHAPE_RANGE``, and ``converged`` is false if the likelihood was still increasing
    after ``MAX_ITERATIONS``, which can happen when the components are poorly separated.
    """
    rows = sorted(histogram.select("age_days", "units").collect())
    if len(rows) < 2 * len(COMPONENTS):
        return create_small_df(histogram.sparkSession, [], RESULT_SCHEMA)
    ages, counts = np.array(rows, dtype=float).T
    n_lifetimes = counts.sum()

    def init_responsibilities(fraction: float) -> np.ndarray:
        early_resp = np.clip(
            (fraction * n_lifetimes - counts.cumsum()) / counts + 1, 0.01, 0.99
        )
        return np.vstack([early_resp, 1 - early_resp])

    fits = (
        _expectation_maximization(ages, counts, init_responsibilities(s))
        for s in STARTING_SHARES
    )
    best = max(fits, key=lambda mixture: mixture.log_likelihood)
    baseline = _expectation_maximization(ages, counts, np.ones((1, len(ages))))
    bic_gain = 2 * (best.log_likelihood - baseline.log_likelihood) - 3 * np.log(
        n_lifetimes
    )
    medians = best.scales * np.log(2) ** (1 / best.shapes)
    component_stats = (
        best.weights,
        best.shapes,
        best.scales,
        medians,
        best.weights * n_lifetimes,
    )
    result = [
        [
            name,
            *(values[idx] for values in component_stats),
            best.log_likelihood,
            bic_gain,
        ]
        + [best.shapes[idx] in SHAPE_RANGE, best.converged]
        for name, idx in zip(COMPONENTS, medians.argsort())
    ]
    return create_small_df(histogram.sparkSession, result, RESULT_SCHEMA)


def _expectation_maximization(
    ages: np.ndarray, counts: np.ndarray, resp: np.ndarray
) -> _Mixture:
    """Run EM, alternating between fitting the components and updating their responsibilities.

    ``resp`` holds the initial responsibilities, with a row per component and a column per age. Each
    M-step takes one Newton step on the shape parameters.
    """
    log_age = np.log(ages / ages.max())
    shapes = np.ones(len(resp))
    prev_log_likelihood = -np.inf
    for _ in range(MAX_ITERATIONS):
        soft_counts = resp * counts + 1e-300
        sizes = soft_counts.sum(axis=1)

        tilted_weights = soft_counts * np.exp(np.outer(shapes, log_age))
        tilted_weights /= tilted_weights.sum(axis=1, keepdims=True)
        mean_log_age = tilted_weights @ log_age
        gradient = mean_log_age - 1 / shapes - soft_counts @ log_age / sizes
        hessian = tilted_weights @ log_age**2 - mean_log_age**2 + 1 / shapes**2
        shapes = np.clip(
            np.maximum(shapes - gradient / hessian, shapes / 2), *SHAPE_RANGE
        )

        powers = np.exp(np.outer(shapes, log_age))
        rates = sizes / (soft_counts * powers).sum(axis=1)
        weights = sizes / counts.sum()
        cum_hazard = rates[:, None] * powers
        log_joint = (
            np.log(weights * shapes * rates)[:, None]
            + np.log(powers / ages)
            - cum_hazard
        )
        log_density = np.logaddexp.reduce(log_joint, axis=0)
        resp = np.exp(log_joint - log_density)
        log_likelihood = counts @ log_density
        if converged := bool(
            abs(log_likelihood - prev_log_likelihood) < GAIN_PER_LIFETIME * counts.sum()
        ):
            break
        prev_log_likelihood = log_likelihood
    return _Mixture(
        log_likelihood, weights, shapes, ages.max() * rates ** (-1 / shapes), converged
    )

"""Weibull proportional hazards regression for each flag's effect on the field failure hazard."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from faultlens.models import newton
from faultlens.session import create_small_df

RESULT_SCHEMA = "term string, estimate double"


def lifetime_regression(histogram: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Estimate the shape, the baseline scale (no flags set) and each flag's hazard ratio.

    ``histogram`` is a ``fleet_histogram`` grouped by the flags. It holds the sufficient statistics
    in one row per age in days and flag combination, so the units are scanned once. An L2 penalty of
    half the squared log hazard ratios gives a ratio of 1 to any flag that is never set. All
    estimates are null with fewer than two distinct failure ages.
    """
    terms = ["shape", "base_scale_days", *flags]
    rows = sorted(histogram.select("age_days", "units", "failures", *flags).collect())
    estimates = [None] * len(terms)
    if len({row.age_days for row in rows if row.failures}) >= 2:
        data = np.array(rows, dtype=float)
        estimates = _fit_weibull_regression(*data[:, :3].T, data[:, 3:])
    return create_small_df(histogram.sparkSession, zip(terms, estimates), RESULT_SCHEMA)


def _fit_weibull_regression(
    ages: np.ndarray, units: np.ndarray, failures: np.ndarray, flags: np.ndarray
) -> list[float]:
    """Minimize the penalized negative log-likelihood with Newton's method.

    The log cumulative hazard is linear in (shape, intercept, log ratios), so the problem is convex.
    """
    max_age, n_failures = ages.max(), failures.sum()
    design = np.column_stack([np.log(ages / max_age), np.ones_like(ages), flags])
    penalty = np.diag([0.0, 0.0] + [1.0] * flags.shape[1])

    def evaluate_objective(params: np.ndarray):
        shape = params[0]
        with np.errstate(over="ignore", invalid="ignore"):
            log_hazard = design @ params
            expected = units * np.exp(log_hazard)
            loss = expected.sum() - failures @ log_hazard - n_failures * np.log(shape)
            gradient = design.T @ (expected - failures) + penalty @ params
            hessian = (design.T * expected) @ design + penalty
        gradient[0] -= n_failures / shape
        hessian[0, 0] += n_failures / shape**2
        return loss + params @ penalty @ params / 2, gradient, hessian

    initial_params = np.zeros(design.shape[1])
    initial_params[:2] = 1.0, np.log(n_failures / (units @ ages / max_age))
    shape, intercept, *log_ratios = newton.minimize(
        evaluate_objective, initial_params, tolerance=1e-12
    )
    return [shape, max_age * np.exp(-intercept / shape), *np.exp(log_ratios)]

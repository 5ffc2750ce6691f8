from collections import Counter

import numpy as np
import pytest

from faultlens import Tables
from faultlens.models import bootstrap, mixture
from faultlens.operators import lifetime
from faultlens.operators.enrich import UNIT_RISK_FLAGS, with_unit_risks
from faultlens.plans.lifetime import lifetime_regression
from faultlens.session import create_small_df
from tests.factories import field_return
from tests.support import collect_rows, collect_sorted_rows

HISTOGRAM = "age_days int, units bigint, failures bigint"


def make_histogram_df(spark, lifetimes):
    return create_small_df(
        spark, [(age, n, n) for age, n in Counter(lifetimes).items()], HISTOGRAM
    )


def sample_lifetimes(shape, scale, size, seed=0):
    return np.ceil(scale * np.random.default_rng(seed).weibull(shape, size)).astype(int)


def fit_by_grid_search(lifetimes):
    """Estimate Weibull shape and scale by coarse-to-fine grid search on the profile likelihood."""
    ages, counts = np.array(list(Counter(lifetimes).items()), dtype=float).T
    log_age = np.log(ages / ages.max())
    weights = counts / counts.sum()
    centre = 3.0
    for width in 10.0 ** -np.arange(-1, 7):
        shapes = np.exp(centre + np.linspace(-width, width, 41))
        mean_power = np.exp(np.outer(shapes, log_age)) @ weights
        best_idx = np.argmax(np.log(shapes / mean_power) + shapes * (log_age @ weights))
        centre = np.log(shapes[best_idx])
    return shapes[best_idx], ages.max() * mean_power[best_idx] ** (1 / shapes[best_idx])


def test_time_to_failure_includes_only_faulty_returns_after_build_date(tables_of):
    returns = [field_return(days) for days in (-1, 0, 1)] + [
        field_return(5, repair_action="NFF")
    ]
    lifetimes = lifetime.time_to_failure(tables_of(field_return=returns))
    assert collect_rows(lifetimes.select("ttf_days")) == [(1,)]


def test_empirical_cdf_gives_ties_distinct_ranks_across_chunks(tables_of, monkeypatch):
    monkeypatch.setattr(lifetime, "POINTS_PER_CHUNK", 2)
    tables = tables_of(field_return=[field_return(days) for days in (40, 10, 10, 10)])
    points = lifetime.empirical_cdf(lifetime.time_to_failure(tables))
    assert collect_sorted_rows(points) == [
        (1, 10, 0.25),
        (2, 10, 0.5),
        (3, 10, 0.75),
        (4, 40, 1.0),
    ]


def test_bootstrap_intervals_match_row_level_resampling(spark):
    lifetimes = sample_lifetimes(1.8, 70, 120)
    rng = np.random.default_rng(1)
    refits = [
        fit_by_grid_search(rng.choice(lifetimes, len(lifetimes))) for _ in range(1_500)
    ]
    shapes, scales = np.array(refits).T
    medians = scales * np.log(2) ** (1 / shapes)
    samples_by_term = {"shape": shapes, "scale_days": scales, "median_days": medians}

    histogram = make_histogram_df(spark, lifetimes)
    intervals = collect_sorted_rows(bootstrap.bootstrap_weibull_intervals(histogram))
    for term, estimate, low, high in intervals:
        expected = np.percentile(samples_by_term[term], [2.5, 97.5])
        assert low < estimate < high
        assert [low, high] == pytest.approx(expected, abs=0.15 * np.ptp(expected))
    assert (
        collect_sorted_rows(
            bootstrap.bootstrap_weibull_intervals(histogram.repartition(3))
        )
        == intervals
    )


def test_mixture_recovers_two_synthetic_populations(spark):
    lifetimes = [
        *sample_lifetimes(0.9, 300, 1_500),
        *sample_lifetimes(4.0, 2_000, 3_500, seed=1),
    ]
    early_life, wear_out = mixture.fit_weibull_mixture(
        make_histogram_df(spark, lifetimes)
    ).collect()
    assert (early_life.component, wear_out.component) == ("early_life", "wear_out")
    assert early_life[1:4] == pytest.approx((0.3, 0.9, 300), rel=0.12)
    assert wear_out[1:4] == pytest.approx((0.7, 4.0, 2_000), rel=0.05)
    assert early_life.bic_gain > 100


def test_mixture_does_not_improve_bic_for_single_population(spark):
    fit_df = mixture.fit_weibull_mixture(
        make_histogram_df(spark, sample_lifetimes(2.0, 200, 2_000))
    )
    assert fit_df.first().bic_gain < 0


def test_mixture_flags_shape_at_limit_and_non_convergence(spark, monkeypatch):
    spike_df = make_histogram_df(spark, [*sample_lifetimes(1.0, 30, 300), *[400] * 300])
    flags = mixture.fit_weibull_mixture(spike_df).select("shape_at_limit", "converged")
    assert collect_rows(flags) == [(False, True), (True, True)]
    monkeypatch.setattr(mixture, "MAX_ITERATIONS", 2)
    assert not mixture.fit_weibull_mixture(spike_df).first().converged


@pytest.mark.parametrize(
    "lifetimes", [[1, 2, 3, 2_000_000], {5: 10**12, 6: 1, 7: 1, 400: 2}]
)
def test_mixture_estimates_are_finite_on_degenerate_samples(spark, lifetimes):
    rows = mixture.fit_weibull_mixture(make_histogram_df(spark, lifetimes)).collect()
    assert np.isfinite([row[1:] for row in rows]).all()
    assert sum(row.weight for row in rows) == pytest.approx(1)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_hazard_regression_converges_to_local_maximum(spark, folder, request):
    folder = request.getfixturevalue(folder)
    tables = Tables.open(spark, folder)
    units = with_unit_risks(lifetime.unit_ages(tables), tables).toPandas()
    ages = units.age_days.to_numpy()
    flags = units[list(UNIT_RISK_FLAGS)].to_numpy(float)

    def objective(log_params):
        (shape, scale), hazard_ratio = np.exp(log_params[:2]), np.exp(
            flags @ log_params[2:]
        )
        hazard = hazard_ratio * shape / scale * (ages / scale) ** (shape - 1)
        cumulative_hazard = hazard_ratio * (ages / scale) ** shape
        penalty = log_params[2:] @ log_params[2:] / 2
        return (
            np.log(hazard[units.failed_on.notna()]).sum()
            - cumulative_hazard.sum()
            - penalty
        )

    log_estimates = np.log(
        [row.estimate for row in lifetime_regression(spark, folder).collect()]
    )
    for perturbation in 1e-5 * np.vstack([np.eye(5), -np.eye(5)]):
        assert objective(log_estimates + perturbation) < objective(log_estimates)

"""Field reliability and survival analysis reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.models import bootstrap, hazards, mixture, weibull
from faultlens.operators import lifetime
from faultlens.operators.enrich import (
    UNIT_RISK_FLAGS,
    with_master_data,
    with_unit_risks,
)
from faultlens.sources.tables import Tables


def time_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to failure in days for each unit returned with a fault."""
    return lifetime.time_to_failure(Tables.open(spark, data_dir))


def empirical_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CDF of time to failure, with one point per field return."""
    return lifetime.empirical_cdf(time_to_failure(spark, data_dir))


def weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to the times to failure and return its shape and scale."""
    fit_df = weibull.fit(_lifetime_histogram(spark, data_dir))
    return fit_df.select(
        F.col("failures").alias("n"), "shape", F.col("scale_days").alias("scale")
    )


def weibull_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fitted Weibull CDF at 200 ages, for plotting against the empirical CDF."""
    return weibull.curve(weibull.fit(_lifetime_histogram(spark, data_dir)))


def weibull_fit_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Weibull fit and its Kolmogorov-Smirnov distance per confirmed failure mode."""
    by = ["confirmed_failure_mode"]
    fit_df = weibull.fit(
        lifetime.lifetime_histogram(time_to_failure(spark, data_dir), by), by
    )
    return fit_df.select(
        *by,
        F.col("failures").alias("n_returns_used"),
        "shape",
        "scale_days",
        weibull.ks_distance().alias("ks_distance"),
    )


def weibull_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the shape, scale and median from 500 resamples."""
    return bootstrap.bootstrap_weibull_intervals(_lifetime_histogram(spark, data_dir))


def weibull_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull mixture with early-life and wear-out components to the times to failure."""
    return mixture.fit_weibull_mixture(_lifetime_histogram(spark, data_dir))


def fleet_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival of all built units per product family."""
    by = ["product_family"]
    return lifetime.kaplan_meier(_fleet_histogram(spark, data_dir, by), by)


def weibull_censored_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Weibull fit and B10 life per optic vendor, with working units right-censored."""
    by = ["optic_vendor"]
    fit_df = weibull.fit(_fleet_histogram(spark, data_dir, by), by)
    b10 = weibull.quantile(0.1).alias("b10_days")
    return fit_df.select(*by, "units", "failures", "shape", "scale_days", b10)


def return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast first-time returns per supplier lot over the next 90 days."""
    by = ["supplier_lot_id"]
    return weibull.forecast(_fleet_histogram(spark, data_dir, by), by)


def lot_excess_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier lot's field failures with the count expected for its size and age."""
    by = ["supplier_lot_id"]
    return lifetime.excess_failures(_fleet_histogram(spark, data_dir, by), by)


def lifetime_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate field hazard ratios for high temperature, ripple and the suspect vendor."""
    tables = Tables.open(spark, data_dir)
    units_df = with_unit_risks(lifetime.unit_ages(tables), tables)
    histogram_df = lifetime.fleet_histogram(units_df, UNIT_RISK_FLAGS)
    return hazards.lifetime_regression(histogram_df, UNIT_RISK_FLAGS)


def return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative return rate by month for each build-month cohort."""
    return lifetime.return_cohorts(Tables.open(spark, data_dir))


def _lifetime_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.lifetime_histogram(time_to_failure(spark, data_dir))


def _fleet_histogram(spark: SparkSession, data_dir: str, by: list[str]) -> DataFrame:
    tables = Tables.open(spark, data_dir)
    return lifetime.fleet_histogram(
        with_master_data(lifetime.unit_ages(tables), tables, by), by
    )

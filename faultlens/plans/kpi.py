"""Yield, failure-rate, return and cost reports.

Reports that compare strings accept a ``matching`` mode; see ``operators.spellings``.
"""

from pyspark.sql import DataFrame, SparkSession

from faultlens.domain import RIPPLE_LIMIT_MV, TEMP_LIMIT_C
from faultlens.operators import kpi
from faultlens.operators.spellings import EXACT, open_tables
from faultlens.sources.tables import Tables


def overall_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of test runs that passed."""
    return kpi.overall_yield(Tables.open(spark, data_dir).test_run)


def failure_pareto(
    spark: SparkSession, data_dir: str, top: int = 10, matching: str = EXACT
) -> DataFrame:
    """Return the most frequent failure codes in lab tests."""
    return kpi.failure_pareto(open_tables(spark, data_dir, matching).test_run, top)


def weekly_failure_rate(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Return the failure rate per build week, to track production quality over time."""
    return kpi.weekly_failure_rate(
        kpi.aggregate_build_counts(open_tables(spark, data_dir, matching))
    )


def failure_rate_by_revision(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Return the failure rate per product family, hardware revision and firmware, highest first."""
    tables = open_tables(spark, data_dir, matching)
    return kpi.failure_rate_by_revision(kpi.aggregate_build_counts(tables), tables)


def failure_rate_by_lot(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Return the failure rate per supplier lot, highest first."""
    tables = open_tables(spark, data_dir, matching)
    return kpi.failure_rate_by_lot(kpi.aggregate_build_counts(tables), tables)


def station_health(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Return each station's failure rate and last calibration date, highest rate first."""
    return kpi.station_health(open_tables(spark, data_dir, matching))


def pass_fail_profile(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Return the mean measurements of passed and failed runs per test type."""
    return kpi.pass_fail_profile(open_tables(spark, data_dir, matching).test_run)


def temperature_risk(
    spark: SparkSession, data_dir: str, threshold: float = TEMP_LIMIT_C
) -> DataFrame:
    """Compare failure rates above and below the temperature threshold."""
    return kpi.temperature_risk(Tables.open(spark, data_dir).test_run, threshold)


def ripple_risk(
    spark: SparkSession, data_dir: str, threshold: float = RIPPLE_LIMIT_MV
) -> DataFrame:
    """Compare failure rates above and below the voltage ripple threshold."""
    return kpi.ripple_risk(Tables.open(spark, data_dir).test_run, threshold)


def lot_return_rate(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Compute the field return rate and no-fault-found (NFF) rate per supplier lot."""
    return kpi.lot_return_rate(open_tables(spark, data_dir, matching))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the pass rate and the test run, field return and unit counts."""
    return kpi.executive_summary(Tables.open(spark, data_dir))


def failure_rate_cube(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Build a failure-rate cube over site, product family, vendor and test type, with subtotals."""
    return kpi.failure_rate_cube(open_tables(spark, data_dir, matching))


def cost_of_quality(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Compute the cost of test time and field returns per failure mode."""
    return kpi.cost_of_quality(open_tables(spark, data_dir, matching))

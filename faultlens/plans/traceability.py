"""Unit-level traceability reports across lab tests and field returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultlens.domain import OBSERVED_UNTIL
from faultlens.operators import traceability
from faultlens.sources.tables import Tables


def unit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize test, burn-in and field return history in one row per built unit."""
    return traceability.unit_history(Tables.open(spark, data_dir))


def first_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-pass, final and rolled unit yield per product family and test type."""
    return traceability.first_pass_yield(Tables.open(spark, data_dir))


def retest_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's failed runs that pass on retest."""
    return traceability.retest_recovery(Tables.open(spark, data_dir).test_run)


def lab_field_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often field returns confirm each lab failure code."""
    return traceability.lab_field_confirmation(Tables.open(spark, data_dir))


def lab_escapes_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count faulty units that passed lab testing, per supplier lot."""
    return traceability.lab_escapes_by_lot(Tables.open(spark, data_dir))


def last_test_before_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each field return to the unit's latest test run before the return date."""
    return traceability.last_test_before_return(Tables.open(spark, data_dir))


def repair_effectiveness(
    spark: SparkSession,
    data_dir: str,
    within_days: int = 90,
    until: date = OBSERVED_UNTIL,
) -> DataFrame:
    """Compute the repeat return rate within ``within_days`` for each repair action."""
    returns = Tables.open(spark, data_dir).field_return
    return traceability.repair_effectiveness(returns, within_days, until)


def symptom_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of confirmed failure modes for each reported symptom."""
    return traceability.symptom_diagnosis(Tables.open(spark, data_dir).field_return)

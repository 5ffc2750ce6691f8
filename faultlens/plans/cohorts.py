"""Reports that select units to audit, inspect or monitor, and list candidate failure modes."""

from pyspark.sql import DataFrame, SparkSession

from faultlens.operators import cohorts, sampling
from faultlens.sources.tables import Tables

AUDIT_FRACTION = 0.1


def sample_cohort(
    spark: SparkSession, data_dir: str, fraction: float = AUDIT_FRACTION
) -> DataFrame:
    """Draw a reproducible random sample of built units for an audit."""
    units = Tables.open(spark, data_dir).built_unit
    cohort = sampling.sample_cohort(units, "unit_serial", fraction)
    return cohort.select(
        "unit_serial", "supplier_lot_id", "manufacturing_site", "build_date"
    )


def sample_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample units for inspection, weighted by risk."""
    return cohorts.sample_by_risk(Tables.open(spark, data_dir))


def watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select high-temperature and suspect-vendor units for the limited monitored burn-in slots."""
    return cohorts.watch_list(Tables.open(spark, data_dir))


def candidate_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidate failure modes and typical symptoms based on each failed run's conditions."""
    return cohorts.candidate_modes(Tables.open(spark, data_dir))

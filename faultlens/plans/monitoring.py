"""Reports on stations, measurements and burn-in telemetry."""

from pyspark.sql import DataFrame, SparkSession

from faultlens.models import change_points, station_effects, trace_anomalies
from faultlens.operators import capability, process_control, telemetry
from faultlens.sources.tables import Tables


def station_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily failure rate with its control limit from the prior 28 days."""
    return process_control.station_control_chart(Tables.open(spark, data_dir).test_run)


def station_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's mean received optical power, adjusted for unit effects."""
    bias_df = station_effects.station_bias(
        Tables.open(spark, data_dir).test_run, "rx_power_dbm"
    )
    mean_columns = ("raw_mean", "adjusted_mean", "fleet_mean")
    return bias_df.withColumnsRenamed({name: f"{name}_dbm" for name in mean_columns})


def distinct_units_tested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly and cumulative distinct unit counts per station."""
    return process_control.distinct_units_tested(Tables.open(spark, data_dir).test_run)


def measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and percentiles of each measurement per test type."""
    return process_control.measurement_quantiles(Tables.open(spark, data_dir).test_run)


def measurement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise measurement correlations separately for passed and failed runs."""
    return process_control.measurement_correlations(
        Tables.open(spark, data_dir).test_run
    )


def process_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cp and Cpk for each measurement per product family and test type."""
    return capability.process_capability(Tables.open(spark, data_dir))


def lot_outlier_screen(
    spark: SparkSession, data_dir: str, max_distance: float = 4.0
) -> DataFrame:
    """Screen passing units for outliers within their lot, so they can be held before shipment."""
    return capability.lot_outlier_screen(Tables.open(spark, data_dir), max_distance)


def gauge_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each measurement's variance due to test equipment (gauge R&R)."""
    return capability.gauge_repeatability(Tables.open(spark, data_dir).test_run)


def ramp_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the daily failure rate at its change points, per product family and test type."""
    return change_points.ramp_change_points(Tables.open(spark, data_dir))


def burnin_run_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature and ripple for each burn-in run, with its pass/fail result."""
    tables = Tables.open(spark, data_dir)
    return telemetry.burnin_run_conditions(tables.test_run, tables.burnin_telemetry)


def burnin_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect burn-in temperature anomalies against each unit's trailing one-hour baseline."""
    return telemetry.burnin_anomalies(Tables.open(spark, data_dir).burnin_telemetry)


def thermal_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which units exceeded the temperature limit during burn-in."""
    return telemetry.thermal_excursions(Tables.open(spark, data_dir).burnin_telemetry)


def burnin_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank units by how far their burn-in traces deviate from the fleet baseline."""
    return trace_anomalies.rank_units_by_anomaly(
        Tables.open(spark, data_dir).burnin_telemetry
    )

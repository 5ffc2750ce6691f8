"""Yield, failure-rate and field-return reports.

Reports group by display labels, so two lots or stations with the same labels share a row. Every
sort uses those labels as the final tie-breaker, which makes the order deterministic.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.domain import RIPPLE_LIMIT_MV, TEMP_LIMIT_C, failed, is_no_fault_found
from faultlens.functions.dates import ntz_epoch_seconds, production_week
from faultlens.functions.ratios import percent
from faultlens.functions.shaping import total, sum_columns
from faultlens.operators.enrich import (
    to_run_counts,
    sum_run_counts,
    aggregate_run_counts,
    with_master_data,
)
from faultlens.operators.sets import combine_single_rows, union_by_name
from faultlens.sources.tables import Tables

BUILD_ATTRIBUTES = ("build_date", "linecard_id", "supplier_lot_id")
PROFILE_METRICS = ("ber", "q_factor", "eye_height_mv", "ripple_mv", "temp_c")


def fail_rate_pct() -> Column:
    return percent("fails", "test_runs").alias("fail_rate_pct")


def failure_rate(run_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the run count, failure count and failure percentage for each ``by`` group."""
    return sum_run_counts(run_counts, by).select("*", fail_rate_pct())


def overall_yield(runs: DataFrame) -> DataFrame:
    """Return one row with the overall pass rate, counting test runs rather than units."""
    return runs.agg(
        percent(F.count_if(~failed()), F.count("*")).alias("pass_rate_pct"),
        F.count("*").alias("total_test_runs"),
    )


def count_failures_by_code(runs: DataFrame, count_col: str) -> DataFrame:
    """Count failed runs per failure code, ignoring codes on passed runs."""
    coded_failures = runs.filter(failed() & F.col("failure_code").isNotNull())
    return coded_failures.groupBy("failure_code").agg(F.count("*").alias(count_col))


def failure_pareto(runs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent lab failure codes."""
    counts = count_failures_by_code(runs, "fail_count")
    return counts.orderBy(F.desc("fail_count"), "failure_code").limit(top_n)


def aggregate_build_counts(tables: Tables) -> DataFrame:
    """Return run counts with each unit's build date, line card and lot. Shared by three reports."""
    return aggregate_run_counts(tables, BUILD_ATTRIBUTES)


def weekly_counts(run_counts: DataFrame) -> DataFrame:
    """Compute the failure rate per unit build week."""
    with_build_week = run_counts.withColumn(
        "build_week_start", production_week("build_date")
    )
    return failure_rate(with_build_week, ["build_week_start"])


def weekly_failure_rate(run_counts: DataFrame) -> DataFrame:
    """Return ``weekly_counts`` in chronological order to track the production ramp."""
    return weekly_counts(run_counts).orderBy("build_week_start")


def failure_rate_by_revision(run_counts: DataFrame, tables: Tables) -> DataFrame:
    """Compute failure rates by product family, hardware revision and firmware, highest first."""
    return _rank_by_failure_rate(
        run_counts, tables, ["product_family", "hw_revision", "fw_version"]
    )


def failure_rate_by_lot(run_counts: DataFrame, tables: Tables) -> DataFrame:
    """Compute the failure rate per supplier lot, highest first."""
    return _rank_by_failure_rate(
        run_counts, tables, ["optic_vendor", "lot_code", "lot_date"]
    )


def station_health(tables: Tables) -> DataFrame:
    """Return each station's failure rate and calibration date, highest rate first."""
    run_counts = to_run_counts(tables.test_run, ["station_id"])
    return _rank_by_failure_rate(
        run_counts, tables, ["station_name", "station_type", "calibration_date"]
    )


def pass_fail_profile(
    runs: DataFrame, metrics: Sequence[str] = PROFILE_METRICS
) -> DataFrame:
    """Compare mean readings of passed and failed runs per test type for root cause triage."""
    means = [F.avg(metric).alias(f"avg_{metric}") for metric in metrics]
    return (
        runs.groupBy("test_type", "pass_fail")
        .agg(*means)
        .orderBy("test_type", "pass_fail")
    )


def temperature_risk(runs: DataFrame, threshold: float = TEMP_LIMIT_C) -> DataFrame:
    """Compare the failure rate of runs at or above a temperature threshold with those below it."""
    return _failure_rate_by_threshold(
        runs, "temp_c", threshold, "temp_bucket", "HIGH_TEMP", "NORMAL_TEMP"
    )


def ripple_risk(runs: DataFrame, threshold: float = RIPPLE_LIMIT_MV) -> DataFrame:
    """Compare the failure rate of runs at or above a voltage ripple threshold with those below."""
    return _failure_rate_by_threshold(
        runs, "ripple_mv", threshold, "ripple_bucket", "HIGH_RIPPLE", "NORMAL_RIPPLE"
    )


def lot_return_rate(tables: Tables) -> DataFrame:
    """Compute the field return rate and no-fault-found share per supplier lot, highest rate first.

    ``units_built`` counts a returned unit once per return, so ``field_return_rate_pct`` cannot
    exceed 100. ``returns_per_100_units`` counts every unit once.
    """
    returns = tables.field_return.groupBy("unit_serial").agg(
        F.count("*").alias("returns"),
        F.count_if(is_no_fault_found()).alias("nff_returns"),
    )
    labels = ["optic_vendor", "lot_code"]
    units = with_master_data(tables.built_unit, tables, labels).join(
        returns, "unit_serial", "left"
    )
    lots = units.groupBy(*labels).agg(
        total(F.greatest("returns", F.lit(1))).alias("units_built"),
        total("returns").alias("units_returned"),
        total("nff_returns").alias("nff_count"),
        F.count("*").alias("distinct_units"),
    )
    return lots.select(
        *labels,
        "units_built",
        "units_returned",
        percent("units_returned", "units_built").alias("field_return_rate_pct"),
        "nff_count",
        percent("nff_count", "units_returned").alias("nff_pct_of_returns"),
        "distinct_units",
        percent("units_returned", "distinct_units", precision=18).alias(
            "returns_per_100_units"
        ),
    ).orderBy(F.desc("field_return_rate_pct"), *labels)


def executive_summary(tables: Tables) -> DataFrame:
    """Return one row with the pass rate and the total runs, field returns and units."""
    return combine_single_rows(
        overall_yield(tables.test_run),
        tables.field_return.agg(F.count("*").alias("field_returns")),
        tables.built_unit.agg(F.count("*").alias("units_built")),
    )


def failure_rate_cube(tables: Tables) -> DataFrame:
    """Build a cube of failure rates and tested units over site, family, vendor and test type.

    A null label means "all". A unit has one site, family and vendor, so unit counts are additive
    across those dimensions; only the total over test types must be computed per unit. This avoids
    a distinct count over sixteen copies of the runs.
    """
    unit_labels = ["manufacturing_site", "product_family", "optic_vendor"]
    labels = [*unit_labels, "test_type"]
    per_unit = (
        to_run_counts(tables.test_run, ["unit_serial", "test_type"])
        .groupingSets(
            [["unit_serial", "test_type"], ["unit_serial"]], "unit_serial", "test_type"
        )
        .agg(*sum_columns("test_runs", "fails"))
    )
    base_counts = (
        with_master_data(
            per_unit.join(tables.built_unit, "unit_serial"), tables, unit_labels
        )
        .groupBy(*labels)
        .agg(*sum_columns("test_runs", "fails"), F.count("*").alias("units_tested"))
    )
    for label in unit_labels:
        base_counts = base_counts.withColumn(
            label, F.explode(F.array(label, F.lit(None)))
        )
    cube = base_counts.groupBy(*labels).agg(
        *sum_columns("test_runs", "fails", "units_tested")
    )
    return cube.select(*labels, "test_runs", "fails", fail_rate_pct(), "units_tested")


def cost_of_quality(
    tables: Tables,
    per_failed_second: Decimal = Decimal("0.05"),
    per_nff_return: Decimal = Decimal(150),
    per_other_return: Decimal = Decimal(900),
) -> DataFrame:
    """Compute the cost of failed test time and field returns per failure mode.

    Failures and returns with a null mode are grouped into one row. Negative run durations are
    clamped to zero.
    """
    duration = F.greatest(
        ntz_epoch_seconds("end_ts") - ntz_epoch_seconds("start_ts"), F.lit(0)
    )
    lab_failures = tables.test_run.filter(failed()).select(
        F.col("failure_code").alias("failure_mode"),
        F.lit(1).alias("failed_runs"),
        duration.alias("failed_seconds"),
    )
    field_returns = tables.field_return.select(
        F.col("confirmed_failure_mode").alias("failure_mode"),
        is_no_fault_found().cast("int").alias("nff_returns"),
        (~is_no_fault_found()).cast("int").alias("other_returns"),
    )
    cost = (
        F.col("failed_seconds") * F.lit(per_failed_second)
        + F.col("nff_returns") * F.lit(per_nff_return)
        + F.col("other_returns") * F.lit(per_other_return)
    )
    return (
        union_by_name([lab_failures, field_returns])
        .groupBy("failure_mode")
        .agg(
            *sum_columns(
                "failed_runs", "failed_seconds", "nff_returns", "other_returns"
            )
        )
        .withColumn("total_cost", cost.cast("decimal(20,2)"))
    )


def _rank_by_failure_rate(
    run_counts: DataFrame, tables: Tables, labels: list[str]
) -> DataFrame:
    rates = failure_rate(with_master_data(run_counts, tables, labels), labels)
    return rates.orderBy(F.desc("fail_rate_pct"), F.desc("fails"), *labels)


def _failure_rate_by_threshold(
    runs: DataFrame,
    metric: str,
    threshold: float,
    bucket_col: str,
    high_label: str,
    normal_label: str,
) -> DataFrame:
    """Compute failure rates for the high and normal buckets, excluding null readings."""
    reading = F.col(metric)
    measured_runs = runs.filter(reading.isNotNull()).withColumn(
        bucket_col, F.when(reading >= threshold, high_label).otherwise(normal_label)
    )
    rates = failure_rate(to_run_counts(measured_runs, [bucket_col]), [bucket_col])
    return rates.orderBy(F.desc("fail_rate_pct"), bucket_col)

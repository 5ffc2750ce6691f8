"""Non-parametric survival analysis of unit lifetimes.

There are two views. ``time_to_failure`` has one row per faulty return and describes returned units
only. ``unit_ages`` has one row per built unit and so describes the fleet. Ages are whole days, so
the size of either histogram is bounded by the date range, regardless of the number of units.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlens.domain import OBSERVED_UNTIL, is_no_fault_found
from faultlens.functions.dates import month_start, calendar_months_between
from faultlens.functions.ratios import percent
from faultlens.functions.shaping import total, sum_columns
from faultlens.operators.joins import lookup
from faultlens.session import materialize, shuffle_partitions
from faultlens.sources.tables import Tables

POINTS_PER_CHUNK = 100_000


def time_to_failure(tables: Tables) -> DataFrame:
    """Compute the days from build to return for each faulty return dated after the build.

    Repeat returns of a unit are also measured from its build date.
    """
    faulty_returns = tables.field_return.filter(~is_no_fault_found())
    build_dates = tables.built_unit.select("unit_serial", "build_date")
    return compute_lifetimes(
        lookup(faulty_returns, build_dates, "unit_serial", spread_by="rma_id")
    )


def compute_lifetimes(faulty_returns: DataFrame) -> DataFrame:
    """Compute ``time_to_failure`` for faulty returns that already include ``build_date``."""
    ttf_days = F.datediff("return_date", "build_date")
    return faulty_returns.filter(ttf_days > 0).select(
        "rma_id", "unit_serial", ttf_days.alias("ttf_days"), "confirmed_failure_mode"
    )


def with_first_failure(tables: Tables, until: date = OBSERVED_UNTIL) -> DataFrame:
    """Add ``failed_on`` to built units: the first faulty return after the build, up to ``until``.

    Return dates are aggregated into one set per unit, so the join does not fan out.
    """
    fault_dates = (
        tables.field_return.filter(
            ~is_no_fault_found() & (F.col("return_date") <= until)
        )
        .groupBy("unit_serial")
        .agg(F.collect_set("return_date").alias("fault_days"))
    )
    dates_after_build = F.filter("fault_days", lambda day: day > F.col("build_date"))
    units = tables.built_unit.join(fault_dates, "unit_serial", "left")
    return units.withColumn("failed_on", F.array_min(dates_after_build)).drop(
        "fault_days"
    )


def unit_ages(tables: Tables, until: date = OBSERVED_UNTIL) -> DataFrame:
    """Return built units with ``age_days`` at first failure, right-censored at ``until``."""
    age = F.datediff(F.coalesce("failed_on", F.lit(until)), "build_date")
    in_service = with_first_failure(tables, until).filter(F.col("build_date") < until)
    return in_service.withColumn("age_days", age)


def lifetime_histogram(lifetimes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``time_to_failure`` rows into the ``fleet_histogram`` schema, with no censoring."""
    grouped = lifetimes.groupBy(*by, F.col("ttf_days").alias("age_days"))
    return grouped.agg(F.count("*").alias("units"), F.count("*").alias("failures"))


def fleet_histogram(ages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``units`` last observed at each ``age_days`` and the ``failures`` among them."""
    return ages.groupBy(*by, "age_days").agg(
        F.count("*").alias("units"), F.count("failed_on").alias("failures")
    )


def pool_histogram(histogram: DataFrame) -> DataFrame:
    """Sum a grouped histogram across all groups."""
    return histogram.groupBy("age_days").agg(*sum_columns("units", "failures"))


def empirical_cdf(lifetimes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ECDF point per lifetime. The i-th smallest of n gets i/n, even when tied.

    Points are generated from the histogram in chunks, which avoids sorting the input rows and
    spreads a very frequent lifetime over many tasks.
    """
    group_window = Window.partitionBy(*by)
    last_point = F.col("last_point")
    chunk = F.col("chunk")
    cumulative_counts = lifetime_histogram(lifetimes, by).withColumns(
        {
            "last_point": F.sum("units").over(group_window.orderBy("age_days")),
            "points": F.sum("units").over(group_window),
        }
    )
    chunk_starts = F.sequence(
        last_point - F.col("units") + 1, last_point, F.lit(POINTS_PER_CHUNK)
    )
    point_numbers = F.sequence(chunk, F.least(chunk + POINTS_PER_CHUNK - 1, last_point))
    return (
        cumulative_counts.withColumn("chunk", F.explode(chunk_starts))
        .repartition(shuffle_partitions(lifetimes.sparkSession), *by, "chunk")
        .withColumn("point_no", F.explode(point_numbers))
        .select(
            *by,
            "point_no",
            F.col("age_days").alias("ttf_days"),
            (F.col("point_no") / F.col("points")).alias("ecdf"),
        )
    )


def kaplan_meier(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate at each age with at least one failure."""
    window = Window.partitionBy(*by)
    at_risk = F.sum("units").over(window.orderBy(F.desc("age_days")))
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(
        window.orderBy("age_days")
    )
    return (
        histogram.select(*by, "age_days", at_risk.alias("at_risk"), "failures")
        .filter(F.col("failures") > 0)
        .withColumn("survival", survival)
    )


def excess_failures(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare each group's observed field failures with those expected from the fleet hazard.

    A raw return rate favors newer groups, which have had less time to fail, and is noisy for
    small groups. The expected count adjusts for age, as in a log-rank test. ``z_score``, the
    Poisson deviance residual, adjusts for group size; values above 3 are unlikely to be chance.
    """
    histogram = materialize(histogram)
    at_risk = F.sum("units").over(Window.orderBy(F.desc("age_days")))
    cumulative_hazard = (
        pool_histogram(histogram)
        .withColumn("hazard", F.col("failures") / at_risk)
        .select(
            "age_days",
            F.sum("hazard").over(Window.orderBy("age_days")).alias("exposure"),
        )
    )
    observed = F.col("failures")
    expected = F.col("expected_failures")
    ratio = F.try_divide(observed, expected)
    deviance = 2 * (
        F.when(observed > 0, observed * (F.log(ratio) - 1)).otherwise(0) + expected
    )
    return (
        histogram.join(cumulative_hazard, "age_days")
        .groupBy(*by)
        .agg(
            *sum_columns("units", "failures"),
            F.sum(F.col("units") * F.col("exposure")).alias("expected_failures"),
        )
        .withColumn("excess_ratio", ratio)
        .withColumn("z_score", F.signum(observed - expected) * F.sqrt(F.abs(deviance)))
    )


def return_cohorts(tables: Tables, until: date = OBSERVED_UNTIL) -> DataFrame:
    """Build the warranty cohort table of first failures by build month and months since build.

    Months with no failures are included.
    """
    build_month = F.col("build_month")
    month_no = F.col("month_no")
    months_observed = calendar_months_between(build_month, F.lit(until))
    failed_in = F.col("failed_in")
    return (
        with_first_failure(tables, until)
        .withColumn("build_month", month_start("build_date"))
        .filter(months_observed >= 0)
        .groupBy(
            build_month,
            calendar_months_between(build_month, F.col("failed_on")).alias("failed_in"),
        )
        .agg(F.count("*").alias("units"))
        .withColumn("month_no", F.explode(F.sequence(F.lit(0), months_observed)))
        .groupBy(build_month, month_no)
        .agg(
            total("units").alias("units_built"),
            total("units", where=failed_in == month_no).alias("units_returned"),
            total("units", where=failed_in <= month_no).alias("cumulative_returned"),
        )
        .withColumn(
            "cumulative_return_pct", percent("cumulative_returned", "units_built")
        )
    )

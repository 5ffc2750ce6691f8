"""Reports that trace units across lab tests, retests and field returns.

Events are pre-aggregated per unit to avoid join skew, so a unit with many events contributes only
one or a few rows to each join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultlens.domain import OBSERVED_UNTIL, failed, is_no_fault_found
from faultlens.functions.dates import SECONDS_PER_DAY, ntz_epoch_seconds, time_bucket
from faultlens.functions.ratios import percent
from faultlens.functions.shaping import total
from faultlens.operators.enrich import with_master_data
from faultlens.operators.joins import lookup, prefilter
from faultlens.operators.telemetry import deduplicate_readings
from faultlens.sources.tables import Tables


def run_sort_key(*extra_cols: str) -> Column:
    """Build a struct ordered by start time and run ID, to select a run with ``min`` or ``max``."""
    return F.struct("start_ts", "test_run_id", *extra_cols)


def unit_history(tables: Tables) -> DataFrame:
    """Summarize lab tests, burn-in readings and field returns in one row per built unit."""
    lab_stats = tables.test_run.groupBy("unit_serial").agg(
        F.count("*").alias("test_runs"),
        F.count_if(failed()).alias("fails"),
        F.size(F.collect_set("station_id")).cast("bigint").alias("stations_used"),
        F.min("start_ts").alias("first_test_ts"),
        F.max(run_sort_key("pass_fail"))["pass_fail"].alias("last_pass_fail"),
        F.sort_array(F.collect_set(F.when(failed(), F.col("failure_code")))).alias(
            "failure_codes"
        ),
    )
    burnin_stats = (
        deduplicate_readings(tables.burnin_telemetry, "temp_c")
        .groupBy("unit_serial")
        .agg(F.count("*").alias("readings"), F.max("temp_c").alias("max_burnin_temp_c"))
    )
    return_stats = tables.field_return.groupBy("unit_serial").agg(
        F.count("*").alias("field_returns"),
        F.min("return_date").alias("first_return_date"),
    )
    return (
        tables.built_unit.select("unit_serial", "build_date")
        .join(lab_stats, "unit_serial", "left")
        .join(burnin_stats, "unit_serial", "left")
        .join(return_stats, "unit_serial", "left")
        .fillna(0, ["test_runs", "fails", "stations_used", "readings", "field_returns"])
        .withColumn("failure_codes", F.coalesce("failure_codes", F.array()))
    )


def first_pass_yield(tables: Tables) -> DataFrame:
    """Compute the share of units passing their first and last attempt, per family and test type.

    ``rolled_yield`` is the product of a family's first-pass yields: the probability of passing all
    of its tests without a retest.
    """
    attempts = tables.test_run.groupBy("unit_serial", "test_type").agg(
        F.min(run_sort_key("pass_fail"))["pass_fail"].alias("first_verdict"),
        F.max(run_sort_key("pass_fail"))["pass_fail"].alias("last_verdict"),
    )
    tested_units = with_master_data(
        attempts.join(tables.built_unit, "unit_serial"), tables, ["product_family"]
    )
    family_window = Window.partitionBy("product_family")
    return (
        tested_units.groupBy("product_family", "test_type")
        .agg(
            F.count("*").alias("units_tested"),
            total("first_verdict").alias("first_passes"),
            total("last_verdict").alias("final_passes"),
        )
        .withColumn("first_pass_yield", F.col("first_passes") / F.col("units_tested"))
        .withColumn("final_yield", F.col("final_passes") / F.col("units_tested"))
        .withColumn("rolled_yield", F.product("first_pass_yield").over(family_window))
    )


def retest_recovery(runs: DataFrame) -> DataFrame:
    """Compute how often each station's failed runs pass on retest, a sign of false failures.

    A retest is the unit's next run of the same test type with a strictly later start. To limit
    skew, the search is partitioned by day first. Only each day's first and last starts are then
    shuffled to a single task to find retests across days.
    """
    partition_cols = ["unit_serial", "test_type"]
    starts = runs.groupBy(
        *partition_cols, ntz_epoch_seconds("start_ts").alias("second"), "station_id"
    ).agg(
        F.count_if(failed()).alias("fails"),
        F.min("test_run_id").alias("first_id"),
        F.min_by("pass_fail", "test_run_id").alias("verdict"),
    )
    day = time_bucket(F.col("second"), SECONDS_PER_DAY)
    day_window = Window.partitionBy(*partition_cols, day)
    with_same_day_retests = starts.withColumns(
        {
            "retest": _next_start(day_window),
            "opens_day": F.col("second") == F.min("second").over(day_window),
        }
    ).filter(F.col("opens_day") | (F.col("fails") > 0))

    is_day_boundary = F.col("opens_day") | F.col("retest").isNull()
    cross_day_window = Window.partitionBy(
        *partition_cols, F.when(~is_day_boundary, day)
    )
    with_retests = with_same_day_retests.withColumn(
        "retest", F.coalesce("retest", _next_start(cross_day_window))
    )

    retest_passed = F.col("retest.verdict") == 1
    station_changed = F.col("retest.station_id") != F.col("station_id")
    return (
        with_retests.filter(F.col("fails") > 0)
        .groupBy("station_id")
        .agg(
            total("fails").alias("failed_runs"),
            total("fails", where=F.col("retest").isNotNull()).alias("retested"),
            total("fails", where=retest_passed).alias("recovered"),
            total("fails", where=retest_passed & station_changed).alias(
                "recovered_elsewhere"
            ),
        )
        .withColumn("recovery_pct", percent("recovered", "retested"))
    )


def lab_field_confirmation(tables: Tables) -> DataFrame:
    """Count units later returned, and those with the same fault confirmed, per lab failure code."""
    lab_failures = (
        tables.test_run.filter(failed() & F.col("failure_code").isNotNull())
        .groupBy("unit_serial", "failure_code")
        .agg(F.min("start_ts").cast("date").alias("first_failed"))
    )
    returns_by_unit = tables.field_return.groupBy("unit_serial").agg(
        F.max("return_date").alias("last_return"),
        F.max(F.when(is_no_fault_found(), F.col("return_date"))).alias("last_nff"),
    )
    returns_by_mode = (
        tables.field_return.filter(~is_no_fault_found())
        .groupBy("unit_serial", F.col("confirmed_failure_mode").alias("failure_code"))
        .agg(F.max("return_date").alias("last_confirmed"))
    )

    def count_returned_after_failure(date_col: str) -> Column:
        return F.count_if(F.col(date_col) > F.col("first_failed"))

    return (
        lab_failures.join(returns_by_mode, ["unit_serial", "failure_code"], "left")
        .join(returns_by_unit, "unit_serial", "left")
        .groupBy("failure_code")
        .agg(
            F.count("*").alias("units_failed"),
            count_returned_after_failure("last_return").alias("units_returned"),
            count_returned_after_failure("last_nff").alias("units_nff"),
            count_returned_after_failure("last_confirmed").alias("units_confirmed"),
        )
        .withColumn("confirmation_pct", percent("units_confirmed", "units_failed"))
    )


def lab_escapes_by_lot(tables: Tables) -> DataFrame:
    """Count units per supplier lot that passed every lab test but were returned with a fault."""
    lab_results = tables.test_run.groupBy("unit_serial").agg(
        F.bool_and(~failed()).alias("clean")
    )
    field_faults = (
        tables.field_return.filter(~is_no_fault_found())
        .groupBy("unit_serial")
        .agg(F.max("return_date").alias("last_fault"))
    )
    is_escape = F.col("clean") & (F.col("last_fault") > F.col("build_date"))
    lot_counts = (
        tables.built_unit.join(lab_results, "unit_serial")
        .join(field_faults, "unit_serial", "left")
        .groupBy("supplier_lot_id")
        .agg(
            F.count("*").alias("units_tested"),
            F.count_if("clean").alias("clean_units"),
            F.count_if(is_escape).alias("escaped_units"),
        )
    )
    return (
        tables.supplier_lot.select("supplier_lot_id", "optic_vendor", "lot_code")
        .join(lot_counts, "supplier_lot_id", "left")
        .fillna(0, ["units_tested", "clean_units", "escaped_units"])
        .withColumn("escape_pct", percent("escaped_units", "clean_units"))
    )


def last_test_before_return(tables: Tables) -> DataFrame:
    """As-of join each field return to the unit's latest lab test on an earlier day, if any.

    Tests and returns are aggregated to one row per unit and day before the window is applied, so
    each window partition is bounded by the number of calendar days.
    """
    unit_day_keys = ["unit_serial", "return_date"]
    test_cols = ["test_type", "pass_fail", "q_factor", "temp_c"]
    returns = tables.field_return.select("rma_id", "unit_serial", "return_date")
    # Shift each test forward one day, to the earliest return date it can match.
    tests = prefilter(tables.test_run, returns, ["unit_serial"]).select(
        "unit_serial",
        F.date_add(F.col("start_ts").cast("date"), 1).alias("return_date"),
        run_sort_key(*test_cols).alias("run"),
    )
    daily_events = (
        tests.unionByName(returns, allowMissingColumns=True)
        .groupBy(*unit_day_keys)
        .agg(F.max("run").alias("run"), F.count("rma_id").alias("returns"))
    )
    unit_window = Window.partitionBy("unit_serial").orderBy("return_date")
    forward_filled = daily_events.withColumn(
        "run", F.last("run", ignorenulls=True).over(unit_window)
    )
    joined = lookup(
        returns, forward_filled.filter("returns > 0"), unit_day_keys, "rma_id", "left"
    )
    return joined.select(
        *returns.columns,
        *(f"run.{name}" for name in ["test_run_id", *test_cols]),
        F.datediff("return_date", F.col("run.start_ts").cast("date")).alias(
            "days_since_test"
        ),
    )


def repair_effectiveness(
    returns: DataFrame, within_days: int = 90, observed_until: date = OBSERVED_UNTIL
) -> DataFrame:
    """Compute the rate of repeat returns within ``within_days`` for each repair action.

    A high rate after "no fault found" indicates that real faults are being missed. Repairs are
    deduplicated by unit, date and action, so a reloaded return adds no repair or repeat return.

    The rate covers only ``repairs`` with a full follow-up period by ``observed_until``. Later ones
    have had less time to fail again and are counted only in ``recent_repairs``.
    """
    repairs = returns.select("unit_serial", "return_date", "repair_action").distinct()
    day = F.unix_date("return_date")
    has_full_followup = F.datediff(F.lit(observed_until), "return_date") >= within_days
    later_returns_window = (
        Window.partitionBy("unit_serial")
        .orderBy(day.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        repairs.withColumn("days_to_next", F.min(day).over(later_returns_window) - day)
        .groupBy("repair_action")
        .agg(
            F.count_if(has_full_followup).alias("repairs"),
            F.count_if(~has_full_followup).alias("recent_repairs"),
            F.count_if(
                has_full_followup & (F.col("days_to_next") <= within_days)
            ).alias("came_back"),
        )
        .withColumn("came_back_pct", percent("came_back", "repairs"))
    )


def symptom_diagnosis(returns: DataFrame) -> DataFrame:
    """Rank confirmed failure modes by frequency for each customer-reported symptom.

    Shows a repair centre what to test first. A null mode groups returns with no confirmed mode.
    """
    symptom_window = Window.partitionBy("symptom_code")
    return (
        returns.groupBy("symptom_code", "confirmed_failure_mode")
        .agg(F.count("*").alias("returns"))
        .withColumn(
            "share_pct", percent("returns", F.sum("returns").over(symptom_window))
        )
        .withColumn(
            "mode_rank", F.rank().over(symptom_window.orderBy(F.desc("returns")))
        )
    )


def _next_start(window: WindowSpec) -> Column:
    """Return the earliest run starting after the current second, breaking ties by lowest ID.

    Sorting in descending order makes the later rows an expanding window frame, which Spark
    evaluates in a single pass.
    """
    later_runs_window = window.orderBy(F.desc("second")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return F.min(F.struct("second", "first_id", "verdict", "station_id")).over(
        later_runs_window
    )

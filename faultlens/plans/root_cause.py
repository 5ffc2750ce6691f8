"""Reports that rank the likely root causes of failures.

Reports that compare strings accept a ``matching`` mode; see ``operators.spellings``.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from faultlens.domain import DRIFT_STATION, RISK_FACTORS
from faultlens.models import rule_tree
from faultlens.operators import enrich, lift, root_cause
from faultlens.operators.spellings import EXACT, open_tables
from faultlens.schema import MEASUREMENTS
from faultlens.sources.tables import Tables

TREE_NUMBERS = (*MEASUREMENTS, DRIFT_STATION.flag)
TREE_CATEGORIES = (
    "test_type",
    "product_family",
    "fw_version",
    "optic_vendor",
    "lot_code",
    "station_name",
)


def enrich_runs(spark: SparkSession, data_dir: str, matching: str = EXACT) -> DataFrame:
    """Enrich test runs with unit, line card, lot and station attributes, and with risk flags."""
    return enrich.enrich_runs(open_tables(spark, data_dir, matching))


def driver_flags(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Return the four risk flags per test run; a missing measurement or parent row yields 0."""
    runs_df = enrich.get_flagged_runs(
        open_tables(spark, data_dir, matching), how="left"
    )
    return runs_df.select("test_run_id", *(factor.flag for factor in RISK_FACTORS))


def driver_lift(spark: SparkSession, data_dir: str, matching: str = EXACT) -> DataFrame:
    """Compute failure-rate lift for temperature, ripple, station drift and the suspect vendor."""
    return lift.driver_lift(lift.factor_counts(open_tables(spark, data_dir, matching)))


def driver_lift_by_mode(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Compute each risk factor's lift for each of the five main failure modes."""
    counts_df = lift.factor_counts(
        open_tables(spark, data_dir, matching), by=["failure_code"]
    )
    return lift.driver_lift_by_mode(counts_df)


def driver_lift_adjusted(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Compute each risk factor's lift, confidence interval and confounder-adjusted lift."""
    counts_df = lift.factor_counts(
        open_tables(spark, data_dir, matching), by=["test_type"]
    )
    return lift.driver_lift_adjusted(counts_df)


def drift_nff_linkage(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Check whether units failed by stations with stale calibration have more NFF returns."""
    return root_cause.drift_nff_linkage(open_tables(spark, data_dir, matching))


def calibration_age_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate by time since station calibration."""
    return root_cause.calibration_age_risk(Tables.open(spark, data_dir))


def fix_first_list(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Rank failure codes by the field returns attributed to them."""
    return root_cause.fix_first_list(open_tables(spark, data_dir, matching))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift at each candidate temperature or ripple threshold."""
    return root_cause.threshold_sweep(Tables.open(spark, data_dir).test_run)


def firmware_lift_by_mode(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Compute each firmware version's lift for each failure code."""
    return root_cause.firmware_lift_by_mode(open_tables(spark, data_dir, matching))


def failure_commonality(
    spark: SparkSession, data_dir: str, matching: str = EXACT
) -> DataFrame:
    """Rank pairs of build and test attributes by the failure rate of runs that match both."""
    return root_cause.failure_commonality(open_tables(spark, data_dir, matching))


def root_cause_tree(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = rule_tree.MAX_DEPTH,
    min_runs: int = rule_tree.MIN_RUNS,
    form: Literal["nodes", "rules"] = "nodes",
    matching: str = EXACT,
) -> DataFrame:
    """Fit a decision tree that explains test failures using numeric and categorical features.

    Depending on ``form``, return each node with its split or each leaf with its decision rule.
    """
    tables = open_tables(spark, data_dir, matching)
    runs_df = enrich.get_flagged_runs(tables, [DRIFT_STATION], TREE_CATEGORIES)
    tree = rule_tree.fit_tree(
        runs_df, TREE_NUMBERS, TREE_CATEGORIES, max_depth, min_runs
    )
    return {"nodes": rule_tree.node_table, "rules": rule_tree.rule_table}[form](
        spark, tree
    )

"""Root cause analysis of test failures by station, threshold, firmware and attribute pair."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.domain import DRIFT_STATION, RiskFactor, failed, is_no_fault_found
from faultlens.functions.ratios import exact_ratio_sort_key, lift, percent
from faultlens.functions.shaping import explode_rows, total, sum_columns
from faultlens.operators.enrich import (
    to_run_counts,
    sum_run_counts,
    aggregate_run_counts,
    with_master_data,
)
from faultlens.operators.evaluation import outcomes_below
from faultlens.operators.kpi import failure_rate, count_failures_by_code
from faultlens.operators.lift import CONTINGENCY
from faultlens.operators.ordering import with_range_slices, with_rank
from faultlens.schema import STATION, TEST_RUN
from faultlens.session import materialize
from faultlens.sources.tables import Tables

COMMONALITY_ATTRIBUTES = (
    "fw_version",
    "hw_revision",
    "lot_code",
    "manufacturing_site",
    "operator_id",
    "optic_vendor",
    "station_name",
    "test_type",
)


def drift_nff_linkage(
    tables: Tables, drift_factor: RiskFactor = DRIFT_STATION
) -> DataFrame:
    """Compute the share of failed runs linked to a no-fault-found (NFF) return, by station drift.

    A higher share on stations with an outdated calibration suggests false failures. The unit's
    return may precede or follow the test. Unknown stations are treated as not drifting.
    """
    bucket = F.when(drift_factor.holds(), "DRIFT_STATION").otherwise(
        "NON_DRIFT_STATION"
    )
    failures = (
        with_master_data(
            tables.test_run.filter(failed()), tables, [drift_factor.column], "left"
        )
        .groupBy("unit_serial", bucket.alias("station_bucket"))
        .agg(F.count("*").alias("events"))
    )
    nff_units = (
        tables.field_return.filter(is_no_fault_found()).select("unit_serial").distinct()
    )
    return (
        failures.join(
            nff_units.withColumn("linked", F.lit(True)), "unit_serial", "left"
        )
        .groupBy("station_bucket")
        .agg(
            total("events").alias("failed_test_events"),
            total("events", where=F.col("linked")).alias("nff_linked_events"),
        )
        .withColumn(
            "nff_link_rate_pct", percent("nff_linked_events", "failed_test_events")
        )
        .orderBy(F.desc("nff_link_rate_pct"), "station_bucket")
    )


def calibration_age_risk(tables: Tables, bucket_days: int = 90) -> DataFrame:
    """Compute the failure rate per bucket of calibration age at test time, in ascending order.

    The age at which the rate starts to rise indicates the right calibration interval. Only the
    latest calibration is recorded, so runs that predate it or have none are excluded.
    """
    age_days = F.datediff(F.col("start_ts").cast("date"), "calibration_date")
    runs = with_master_data(tables.test_run, tables, ["calibration_date"]).filter(
        age_days >= 0
    )
    group_cols = ["from_age_days"]
    bucketed = runs.withColumn(*group_cols, age_days - age_days % bucket_days)
    return failure_rate(to_run_counts(bucketed, group_cols), group_cols).orderBy(
        *group_cols
    )


def fix_first_list(tables: Tables) -> DataFrame:
    """Count lab failures and confirmed field returns per failure code, most returns first.

    The counts are joined on failure code rather than unit, so their ratio can exceed 100%.
    """
    returns = tables.field_return.groupBy(
        F.col("confirmed_failure_mode").alias("failure_code")
    )
    confirmed = returns.agg(F.count("*").alias("confirmed_field_returns"))
    ratio = percent("confirmed_field_returns", "fail_events", precision=18)
    return (
        count_failures_by_code(tables.test_run, "fail_events")
        .join(confirmed, "failure_code", "left")
        .fillna(0, ["confirmed_field_returns"])
        .withColumn("return_to_fail_pct", ratio)
        .orderBy(
            F.desc("confirmed_field_returns"), F.desc("fail_events"), "failure_code"
        )
    )


def threshold_sweep(
    runs: DataFrame, metrics: Sequence[str] = ("temp_c", "ripple_mv")
) -> DataFrame:
    """Compute the failure lift at or above each observed metric value, to help set test limits."""
    cumulative_counts = outcomes_below(runs, failed(), metrics)
    sweep = cumulative_counts.select(
        "metric",
        F.col("value").alias("threshold"),
        (F.col("rows_overall") - F.col("rows_before")).alias("runs_above"),
        (F.col("positives_overall") - F.col("positives_before")).alias("fails_above"),
        F.col("rows_before").alias("runs_below"),
        F.col("positives_before").alias("fails_below"),
    )
    ratio = lift("fails_above", "runs_above", "fails_below", "runs_below")
    return sweep.withColumn("lift_ratio", ratio)


def firmware_lift_by_mode(tables: Tables) -> DataFrame:
    """Compute each firmware version's lift per failure code, relative to all other versions.

    There is at most one version per line card, so all versions fit in each failure code's row.
    """
    run_counts = aggregate_run_counts(tables, ["fw_version"], keep=["failure_code"])
    pair_counts = materialize(
        sum_run_counts(run_counts, ["fw_version", "failure_code"])
    )
    version_totals = (
        pair_counts.groupBy("fw_version")
        .agg(total("test_runs").alias("n_present"))
        .agg(
            F.struct(
                F.collect_list(F.struct("fw_version", "n_present")).alias("each"),
                total("n_present").alias("runs"),
            )
        )
    )
    code_totals = (
        pair_counts.filter(F.col("failure_code").isNotNull() & (F.col("fails") > 0))
        .groupBy("failure_code")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("fw_version", "fails"))).alias(
                "by_version"
            ),
            total("fails").alias("code_fails"),
        )
    )
    grid = code_totals.withColumn("versions", version_totals.scalar()).select(
        "*", F.inline("versions.each")
    )
    f_present = F.coalesce(F.try_element_at("by_version", "fw_version"), F.lit(0))
    return grid.select(
        "fw_version",
        "failure_code",
        "n_present",
        f_present.alias("f_present"),
        (F.col("versions.runs") - F.col("n_present")).alias("n_absent"),
        (F.col("code_fails") - f_present).alias("f_absent"),
    ).withColumn("lift_ratio", lift(*CONTINGENCY))


def failure_commonality(
    tables: Tables,
    attributes: Sequence[str] = COMMONALITY_ATTRIBUTES,
    min_runs: int = 100,
) -> DataFrame:
    """Compute failure lift and rank for each attribute value pair with at least ``min_runs`` runs.

    Detects interactions, such as one firmware version failing on one station. Few runs share all
    attribute values, so pre-aggregation is skipped and each task aggregates the pairs locally.
    """
    attributes = sorted(attributes)
    run_cols = [name for name in attributes if name in TEST_RUN.field_names]
    master_cols = [name for name in attributes if name not in run_cols]
    if set(attributes) & set(STATION.field_names):
        run_cols.append(STATION.key)
    run_counts = aggregate_run_counts(tables, master_cols, keep=run_cols, add_up=False)
    pairs = list(combinations(attributes, 2))
    # The empty grouping set is the grand total, so it meets ``min_runs`` whenever a pair does.
    group_counts = sum_run_counts(run_counts, attributes, sets=[*pairs, ()])
    frequent_groups = materialize(group_counts.filter(F.col("test_runs") >= min_runs))

    str_cols = {name: F.col(name).cast("string") for name in attributes}
    pair_labels = explode_rows(
        {
            "attribute_a": F.lit(a),
            "value_a": str_cols[a],
            "attribute_b": F.lit(b),
            "value_b": str_cols[b],
        }
        for a, b in pairs
    )
    label_cols = ["attribute_a", "value_a", "attribute_b", "value_b"]
    # Attributes outside a row's grouping set are null, so dropna keeps only that row's pair.
    pair_counts = frequent_groups.select(pair_labels, "test_runs", "fails").dropna()
    failure_rate_desc = [exact_ratio_sort_key("fails", "test_runs").desc()]
    sliced = with_range_slices(pair_counts, failure_rate_desc, "slice")
    ranked = with_rank(sliced, "rate_rank", failure_rate_desc, ["slice"])
    grand_total = frequent_groups.filter(F.bit_count("grouping_id") == len(attributes))
    overall = grand_total.agg(F.struct(*sum_columns("test_runs", "fails"))).scalar()
    baseline_cols = {
        "other_runs": overall["test_runs"] - F.col("test_runs"),
        "other_fails": overall["fails"] - F.col("fails"),
    }
    ratio = lift("fails", "test_runs", "other_fails", "other_runs")
    return ranked.withColumns(baseline_cols).select(
        *label_cols, "test_runs", "fails", ratio.alias("lift_ratio"), "rate_rank"
    )

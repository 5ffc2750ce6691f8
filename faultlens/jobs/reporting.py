"""Jobs that compute a set of reports and publish each as a Parquet table and as CSV."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.domain import RIPPLE_LIMIT_MV, TEMP_LIMIT_C
from faultlens.functions.shaping import make_struct, total
from faultlens.operators import kpi, lift, root_cause
from faultlens.operators.enrich import sum_run_counts
from faultlens.operators.sets import union_by_name
from faultlens.operators.spellings import EXACT, open_tables
from faultlens.schema import FIELD_RETURN, LOAD_TIME_COLUMN, Table
from faultlens.session import materialize, new_shared_folder, run_concurrently
from faultlens.sources import reports
from faultlens.sources.tables import Tables

# Column summed for each KPI report's control total, which shows how much of the input it covers.
CONTROL_COLUMNS = {
    "overall_yield": "total_test_runs",
    "failure_pareto": "fail_count",
    "pass_fail_profile": None,
    "lot_return_rate": "units_built",
}

# Ranking metric and label columns for each root-cause report.
TOP_FINDING_COLUMNS = {
    "drift_nff_linkage": ("nff_link_rate_pct", ["station_bucket"]),
    "driver_lift": ("lift_ratio", ["driver"]),
    "driver_lift_by_mode": ("lift_ratio", ["failure_code", "driver"]),
    "fix_first_list": ("confirmed_field_returns", ["failure_code"]),
}


def publish_kpi_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    temp_threshold: float = TEMP_LIMIT_C,
    ripple_threshold: float = RIPPLE_LIMIT_MV,
    matching: str = EXACT,
) -> DataFrame:
    """Publish the ten yield, failure-rate and return reports. Runs are joined to units only once.

    Returns each report's row count and control total, computed from the written output.
    """
    tables = open_tables(spark, input_dir, matching)
    runs_df = tables.test_run
    counts_df = materialize(
        sum_run_counts(kpi.aggregate_build_counts(tables), kpi.BUILD_ATTRIBUTES)
    )
    published_reports = publish_all(
        spark,
        {
            "overall_yield": kpi.overall_yield(runs_df),
            "failure_pareto": kpi.failure_pareto(runs_df),
            "weekly_failure_rate": kpi.weekly_failure_rate(counts_df),
            "failure_rate_by_revision": kpi.failure_rate_by_revision(counts_df, tables),
            "failure_rate_by_lot": kpi.failure_rate_by_lot(counts_df, tables),
            "station_health": kpi.station_health(tables),
            "pass_fail_profile": kpi.pass_fail_profile(runs_df),
            "temperature_risk": kpi.temperature_risk(runs_df, temp_threshold),
            "ripple_risk": kpi.ripple_risk(runs_df, ripple_threshold),
            "lot_return_rate": kpi.lot_return_rate(tables),
        },
        output_dir or new_shared_folder(spark, "kpi"),
    )

    def summarize(name: str, report_df: DataFrame) -> DataFrame:
        control_column = CONTROL_COLUMNS.get(name, "test_runs")
        control_total = (
            total(control_column) if control_column else F.lit(None).cast("bigint")
        )
        return _summarize_report(name, report_df, control_total.alias("counted"))

    return union_by_name(summarize(name, df) for name, df in published_reports.items())


def publish_root_cause_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    matching: str = EXACT,
) -> DataFrame:
    """Publish the four root-cause reports. The two lift reports share one pass over the runs.

    Returns each report's row count and top finding, computed from the written output.
    """
    tables = open_tables(spark, input_dir, matching)
    counts_df = materialize(lift.factor_counts(tables, by=["failure_code"]))
    published_reports = publish_all(
        spark,
        {
            "drift_nff_linkage": root_cause.drift_nff_linkage(tables),
            "driver_lift": lift.driver_lift(counts_df),
            "driver_lift_by_mode": lift.driver_lift_by_mode(counts_df),
            "fix_first_list": root_cause.fix_first_list(tables),
        },
        output_dir or new_shared_folder(spark, "root-cause"),
    )

    def summarize(name: str, report_df: DataFrame) -> DataFrame:
        metric_column, label_columns = TOP_FINDING_COLUMNS[name]
        value = F.col(metric_column).cast("decimal(18,3)")
        finding = make_struct(
            rank=-value, item=F.concat_ws("/", *label_columns), value=value
        )
        top = F.min(F.when(value.isNotNull(), finding))
        return _summarize_report(
            name, report_df, top.item.alias("top_item"), top.value.alias("top_value")
        )

    return union_by_name(summarize(name, df) for name, df in published_reports.items())


def export_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: Table = FIELD_RETURN,
) -> DataFrame:
    """Export a stored table to CSV losslessly, excluding its load timestamp column.

    Returns the rows read back from the exported files.
    """
    target_dir = output_dir or new_shared_folder(spark, "export")
    table_df = Tables.open(spark, input_dir)[table].drop(LOAD_TIME_COLUMN)
    return reports.write_csv(table_df, target_dir, table.name)


def publish_all(
    spark: SparkSession, report_dfs: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Publish independent reports concurrently and return the written DataFrames by name."""
    write_tasks = [
        partial(reports.publish, df, output_dir, name)
        for name, df in report_dfs.items()
    ]
    return dict(zip(report_dfs, run_concurrently(spark, write_tasks)))


def _summarize_report(name: str, report_df: DataFrame, *metrics: Column) -> DataFrame:
    return report_df.agg(
        F.lit(name).alias("report"), F.count("*").alias("row_count"), *metrics
    )

"""Run and export reports on demand, with user-supplied options for each report."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultlens.operators.sets import union_by_name
from faultlens.plans.catalog import REPORTS, validate_request
from faultlens.session import new_shared_folder, run_concurrently
from faultlens.sources import reports


def export_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    requests: Mapping[str, Mapping],
) -> dict[str, DataFrame]:
    """Publish each requested report as Parquet and CSV, and return the written DataFrames by name.

    ``requests`` maps report names to their options; omitted options use their defaults. Unknown
    reports or options are rejected before anything is written.
    """
    for name, options in requests.items():
        validate_request(name, options)

    def export(name: str) -> DataFrame:
        return reports.publish(
            REPORTS[name](spark, input_dir, **requests[name]), output_dir, name
        )

    return dict(
        zip(
            requests,
            run_concurrently(spark, [partial(export, name) for name in requests]),
        )
    )


def review_limits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    temp_threshold: float = 70.0,
    ripple_threshold: float = 30.0,
    mode: str = "VOLTAGE_RIPPLE",
) -> DataFrame:
    """Export temperature and ripple risk at stricter thresholds, plus one failure mode's drivers.

    Returns one row per exported row, with its ``item``, run count, and failure rate or lift.
    """
    requests = {
        "temperature_risk": {"threshold": temp_threshold},
        "ripple_risk": {"threshold": ripple_threshold},
        "mode_drilldown": {"mode": mode},
    }
    target_dir = output_dir or new_shared_folder(spark, "limit-review")
    exported_reports = export_reports(spark, input_dir, target_dir, requests)
    drivers_df = exported_reports.pop("mode_drilldown").select(
        F.lit("mode_drilldown").alias("report"),
        "snapshot_name",
        F.col("driver_rank").alias("row_no"),
        F.col("driver").alias("item"),
        F.col("n_present").alias("test_runs"),
        F.col("lift_ratio").alias("figure"),
    )
    risks_df = union_by_name(
        report_df.select(
            F.lit(name).alias("report"),
            report_df[0].alias("item"),
            "test_runs",
            F.col("fail_rate_pct").cast("double").alias("figure"),
        )
        for name, report_df in exported_reports.items()
    )
    rank_window = Window.partitionBy("report").orderBy(F.desc("figure"), "item")
    return union_by_name(
        [drivers_df, risks_df.withColumn("row_no", F.row_number().over(rank_window))]
    )

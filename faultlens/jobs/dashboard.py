"""Jobs that feed the quality dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.jobs.refresh import load_delivery, read_keyed
from faultlens.operators import kpi, lift, panels
from faultlens.operators.sets import combine_single_rows
from faultlens.session import materialize, new_shared_folder, run_concurrently
from faultlens.sources import reports
from faultlens.sources.console_exports import read_exports
from faultlens.sources.delivery import fingerprint_delivery
from faultlens.sources.store import TableStore
from faultlens.sources.tables import Tables

UNUSABLE_SCORECARDS = "unusable_scorecards"


def dashboard_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean directories of console exports and write the dashboard's six panel tables.

    Returns one row per snapshot with each panel's headline metric.
    """
    target_dir = output_dir or new_shared_folder(spark, "panels")
    exports = read_exports(spark, input_dir)
    tables = panels.build_panels(exports) | {
        UNUSABLE_SCORECARDS: panels.find_missing_scorecard_columns(exports)
    }
    write_tasks = [
        partial(reports.write_table, table, target_dir, name)
        for name, table in tables.items()
    ]
    return panels.summarize_snapshots(
        exports, dict(zip(tables, run_concurrently(spark, write_tasks)))
    )


def rank_exported_drivers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the risk factors of each exported scorecard by lift.

    Files whose header is missing a required column are listed in ``unusable_scorecards.csv``.
    """
    exports = read_exports(spark, input_dir)
    target_dir = output_dir or new_shared_folder(spark, "scorecards")
    reports.write_csv(
        panels.find_missing_scorecard_columns(exports), target_dir, UNUSABLE_SCORECARDS
    )
    return panels.rank_drivers(exports)


def files_to_dashboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot: str = "latest",
) -> DataFrame:
    """Load a delivery into ``tables/`` and export its reports to ``exports/<snapshot>/``.

    The load is skipped if the same files are already loaded. The exports use the layout that
    ``dashboard_refresh`` reads. Returns one row of headline metrics.
    """
    target_dir = output_dir or new_shared_folder(spark, "dashboard")
    store = TableStore(spark, f"{target_dir}/tables")
    fingerprint = fingerprint_delivery(spark, input_dir)
    if store.marks.get("delivery") != fingerprint:
        load_delivery(partial(read_keyed, spark, input_dir), store, fingerprint)

    def export(name: str, report: DataFrame) -> DataFrame:
        # The dashboard reads one file per report. Each is small: a top ten, or a row per week or lot.
        return reports.write_csv(
            report.coalesce(1), f"{target_dir}/exports/{snapshot}", name
        )

    tables = Tables.open(spark, store.folder)
    report_dfs = dashboard_reports(tables)
    exported = dict(
        zip(
            report_dfs,
            run_concurrently(
                spark, [partial(export, *item) for item in report_dfs.items()]
            ),
        )
    )
    top_code = exported["pareto"].orderBy(F.desc("fail_count"), "failure_code").limit(1)
    return combine_single_rows(
        exported["overview"],
        kpi.executive_summary(tables).select("field_returns", "units_built"),
        top_code.toDF("top_failure_code", "top_failure_count"),
        lift.top_driver(exported["scorecard"]),
    )


def dashboard_reports(tables: Tables) -> dict[str, DataFrame]:
    """Build the six dashboard reports in their export format."""
    counts = materialize(lift.factor_counts(tables, by=["failure_code"]))
    week_start_text = F.concat(
        F.col("build_week_start").cast("string"), F.lit(" 00:00:00.000")
    )
    weekly = kpi.weekly_failure_rate(kpi.aggregate_build_counts(tables))
    scorecard = lift.driver_lift(counts)
    return {
        "overview": kpi.overall_yield(tables.test_run),
        "pareto": kpi.failure_pareto(tables.test_run),
        "weekly": weekly.withColumn("build_week_start", week_start_text),
        "lots": kpi.lot_return_rate(tables).select(*panels.LOT_FIELDS),
        "scorecard": scorecard.toDF(
            "driver", "fail_present", "fail_absent", "lift_ratio"
        ),
        "modes": lift.driver_lift_by_mode(counts),
    }

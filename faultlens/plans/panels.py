"""Individual dashboard panels built from directories of console exports."""

from pyspark.sql import DataFrame, SparkSession

from faultlens.operators import panels
from faultlens.sources.console_exports import read_exports


def overview_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pass rate and run count from each exported overview."""
    return panels.parse_overview_metrics(read_exports(spark, data_dir))


def pareto_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rows of each exported failure Pareto, filtering out console messages."""
    return panels.parse_pareto_rows(read_exports(spark, data_dir))


def trend_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid points of each exported weekly trend in chronological order."""
    points_df = panels.parse_trend_points(read_exports(spark, data_dir))
    return points_df.orderBy("snapshot_name", "build_week_start", "line_no")


def top_lots(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Return the supplier lots with the highest field return rates in each snapshot."""
    return panels.top_lots(read_exports(spark, data_dir), top)


def mode_drilldown(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Rank one failure mode's risk factors by descending lift in each snapshot."""
    return panels.mode_drilldown(read_exports(spark, data_dir), mode)

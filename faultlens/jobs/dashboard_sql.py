"""DuckDB reference SQL for the dashboard jobs."""

from faultlens.jobs.refresh_sql import VALIDATED_LINES
from faultlens.plans import kpi_sql, panels_sql, root_cause_sql
from faultlens.schema import ALL_TABLES

SNAPSHOT_KPIS = f"""
WITH trend AS (
    SELECT snapshot_name, count(*) AS points,
           last(fail_rate_pct ORDER BY build_week_start, line_no) AS latest_fail_rate_pct
    FROM ({panels_sql.TREND_PANEL}) GROUP BY ALL
),
pareto AS (
    SELECT snapshot_name, first(failure_code ORDER BY fail_count DESC, line_no) AS top_failure_code
    FROM ({panels_sql.PARETO_PANEL}) GROUP BY ALL
),
lots AS (SELECT * FROM ({panels_sql.TOP_LOTS}) WHERE lot_rank = 1),
scorecard AS (SELECT * FROM ({panels_sql.RANKED_DRIVERS}) WHERE driver_rank = 1),
modes AS (SELECT * FROM ({panels_sql.MODE_DRILLDOWN}) WHERE driver_rank = 1)
SELECT snapshot_name, pass_rate_pct, total_test_runs, coalesce(points, 0) AS trend_points,
       latest_fail_rate_pct, top_failure_code, lot_code AS top_lot_code,
       scorecard.driver AS top_driver, failure_code AS shown_mode, modes.driver AS mode_top_driver
FROM (SELECT DISTINCT snapshot_name FROM export_file)
LEFT JOIN ({panels_sql.OVERVIEW_PANEL}) USING (snapshot_name)
LEFT JOIN trend USING (snapshot_name) LEFT JOIN pareto USING (snapshot_name)
LEFT JOIN lots USING (snapshot_name) LEFT JOIN scorecard USING (snapshot_name)
LEFT JOIN modes USING (snapshot_name)
"""

# These CTEs shadow the stored tables so that the report queries read the loaded rows instead.
_LOADED_TABLES = ",".join(f"""
{table.name} AS (
    SELECT {f"position AS {table.key}," if table.has_generated_key else ""}
           {", ".join(table.field_names)}
    FROM {table.name}_lines WHERE loaded
)""" for table in ALL_TABLES)

DELIVERY_KPIS = f"""
WITH {VALIDATED_LINES}, {_LOADED_TABLES}
SELECT * FROM ({kpi_sql.EXECUTIVE_SUMMARY})
POSITIONAL JOIN (
    SELECT failure_code AS top_failure_code, fail_count AS top_failure_count
    FROM ({kpi_sql.FAILURE_PARETO}) ORDER BY 2 DESC, 1 LIMIT 1
)
POSITIONAL JOIN (
    SELECT driver AS top_driver, lift_ratio AS top_lift
    FROM ({root_cause_sql.DRIVER_LIFT}) WHERE lift_ratio NOTNULL ORDER BY 2 DESC, 1 LIMIT 1
)
"""

"""DuckDB SQL for the expected output of the publishing jobs."""

from faultlens.plans import kpi_sql, root_cause_sql
from faultlens.plans.data_quality_sql import union

PUBLISHED_KPI_REPORTS = union(
    f"SELECT '{name}' AS report, count(*) AS row_count, {control_total}::BIGINT AS counted FROM ({sql})"
    for name, sql, control_total in [
        ("overall_yield", kpi_sql.OVERALL_YIELD, "sum(total_test_runs)"),
        ("failure_pareto", kpi_sql.FAILURE_PARETO, "ifnull(sum(fail_count), 0)"),
        (
            "weekly_failure_rate",
            kpi_sql.WEEKLY_FAILURE_RATE,
            "ifnull(sum(test_runs), 0)",
        ),
        (
            "failure_rate_by_revision",
            kpi_sql.FAILURE_RATE_BY_REVISION,
            "ifnull(sum(test_runs), 0)",
        ),
        (
            "failure_rate_by_lot",
            kpi_sql.FAILURE_RATE_BY_LOT,
            "ifnull(sum(test_runs), 0)",
        ),
        ("station_health", kpi_sql.STATION_HEALTH, "ifnull(sum(test_runs), 0)"),
        ("pass_fail_profile", kpi_sql.PASS_FAIL_PROFILE, "NULL"),
        ("temperature_risk", kpi_sql.TEMPERATURE_RISK, "ifnull(sum(test_runs), 0)"),
        ("ripple_risk", kpi_sql.RIPPLE_RISK, "ifnull(sum(test_runs), 0)"),
        ("lot_return_rate", kpi_sql.LOT_RETURN_RATE, "ifnull(sum(units_built), 0)"),
    ]
)

PUBLISHED_ROOT_CAUSE_REPORTS = union(
    f"""
    SELECT '{name}' AS report, count(*) AS row_count,
           first({item} ORDER BY {metric} DESC, {item}) FILTER ({metric} NOTNULL) AS top_item,
           max({metric})::DECIMAL(18,3) AS top_value
    FROM ({getattr(root_cause_sql, name.upper())})
    """
    for name, metric, item in [
        ("drift_nff_linkage", "nff_link_rate_pct", "station_bucket"),
        ("driver_lift", "lift_ratio", "driver"),
        ("driver_lift_by_mode", "lift_ratio", "failure_code || '/' || driver"),
        ("fix_first_list", "confirmed_field_returns", "failure_code"),
    ]
)

EXPORTED_RETURNS = """
SELECT rma_id, nullif(unit_serial, '') AS unit_serial, return_date,
       nullif(symptom_code, '') AS symptom_code,
       nullif(confirmed_failure_mode, '') AS confirmed_failure_mode,
       nullif(repair_action, '') AS repair_action, nullif(notes, '') AS notes
FROM field_return
"""

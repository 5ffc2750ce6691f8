"""Dashboard panels in DuckDB SQL."""

from collections.abc import Mapping

from faultlens.operators.panels import (
    LOT_FIELDS,
    MODE_FIELDS,
    PARETO_FIELDS,
    WEEKLY_FIELDS,
)
from faultlens.plans.shared_sql import try_parse


def _report_lines(report: str) -> str:
    return f"""(
    SELECT snapshot_name, line_no, trim(raw, ' ' || chr(9) || chr(13)) AS line,
           [nullif(nullif(f, ''), 'NULL') FOR f IN string_split(line, ',')] AS fields
    FROM (
        SELECT snapshot_name, unnest(lines) AS raw, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, string_split(file_text, chr(10)) AS lines FROM export_file)
        WHERE report = '{report}'
    )
    WHERE line <> '' AND line NOT LIKE 'Msg %' AND line NOT LIKE '%Changed database context%'
)"""


def _typed_rows(report: str, schema: Mapping[str, str]) -> str:
    columns = ", ".join(
        f"{try_parse(f'fields[{i}]', dtype)} AS {name}"
        for i, (name, dtype) in enumerate(schema.items(), start=1)
    )
    return f"""(
    SELECT snapshot_name, line_no, {columns}
    FROM {_report_lines(report)} WHERE len(fields) = {len(schema)}
)"""


def _row_number_by(sort_column: str) -> str:
    window_spec = f"PARTITION BY snapshot_name ORDER BY {sort_column} DESC, line_no"
    return f"(row_number() OVER ({window_spec}))::INTEGER"


OVERVIEW_PANEL = f"""
WITH pairs AS (
    SELECT snapshot_name, line, {try_parse("fields[1]", "double")} AS rate,
           {try_parse("fields[2]", "bigint")} AS runs, rate NOTNULL AND runs NOTNULL AS readable
    FROM {_report_lines("overview")} WHERE line SIMILAR TO '[0-9.]+,[0-9]+'
    QUALIFY line_no = min(line_no) OVER (PARTITION BY snapshot_name)
)
SELECT snapshot_name, if(readable, rate, NULL) AS pass_rate_pct,
       if(readable, runs, NULL) AS total_test_runs,
       CASE WHEN line ISNULL THEN 'no_pair' WHEN readable THEN 'ok' ELSE 'bad_number' END AS status
FROM export_file LEFT JOIN pairs USING (snapshot_name) WHERE report = 'overview'
"""

PARETO_PANEL = f"""
SELECT * FROM {_typed_rows("pareto", PARETO_FIELDS)}
WHERE failure_code NOTNULL AND fail_count NOTNULL
"""

TREND_PANEL = f"""
SELECT * FROM {_typed_rows("weekly", WEEKLY_FIELDS)}
WHERE build_week_start NOTNULL AND fail_rate_pct NOTNULL
ORDER BY snapshot_name, build_week_start, line_no
"""

TOP_LOTS = f"""
SELECT snapshot_name, {_row_number_by("field_return_rate_pct")} AS lot_rank, {", ".join(LOT_FIELDS)}
FROM {_typed_rows("lots", LOT_FIELDS)}
WHERE optic_vendor NOTNULL AND lot_code NOTNULL AND field_return_rate_pct NOTNULL
QUALIFY lot_rank <= 15
"""

RANKED_DRIVERS = f"""
WITH lines AS (
    SELECT *, first(fields) OVER w AS header, first(line_no) OVER w AS header_no
    FROM {_report_lines("scorecard")} WINDOW w AS (PARTITION BY snapshot_name ORDER BY line_no)
),
located AS (
    SELECT snapshot_name, line_no, fields[list_position(header, 'driver')] AS driver,
           {try_parse("fields[list_position(header, 'lift_ratio')]", "double")} AS lift_ratio
    FROM lines WHERE line_no > header_no AND len(fields) = len(header)
)
SELECT snapshot_name, {_row_number_by("lift_ratio")} AS driver_rank, driver, lift_ratio
FROM located WHERE driver NOTNULL AND lift_ratio NOTNULL
"""


def build_drilldown_sql(mode_expr: str) -> str:
    """Build SQL to rank drivers for ``mode_expr``, which may use the per-snapshot window ``w``."""
    return f"""
WITH shown AS (
    SELECT * FROM {_typed_rows("modes", MODE_FIELDS)}
    WHERE failure_code NOTNULL AND driver NOTNULL AND lift_ratio NOTNULL
    WINDOW w AS (PARTITION BY snapshot_name)
    QUALIFY failure_code = {mode_expr}
)
SELECT snapshot_name, {_row_number_by("lift_ratio")} AS driver_rank, {", ".join(MODE_FIELDS)} FROM shown
"""


MODE_DRILLDOWN = build_drilldown_sql(
    "if(bool_or(failure_code = 'THERMAL_DRIFT') OVER w, 'THERMAL_DRIFT', min(failure_code) OVER w)"
)

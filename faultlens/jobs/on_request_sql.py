"""DuckDB SQL for the expected output of the ``review_limits`` job."""

from faultlens.plans.panels_sql import build_drilldown_sql
from faultlens.plans.shared_sql import FAIL_RATE_COLUMNS

REVIEW_LIMITS = f"""
WITH bucketed AS (
    SELECT 'temperature_risk' AS report, if(temp_c < 70, 'NORMAL_TEMP', 'HIGH_TEMP') AS item, *
    FROM test_run WHERE temp_c NOTNULL
    UNION ALL
    SELECT 'ripple_risk', if(ripple_mv < 30, 'NORMAL_RIPPLE', 'HIGH_RIPPLE'), *
    FROM test_run WHERE ripple_mv NOTNULL
)
SELECT 'mode_drilldown' AS report, snapshot_name, driver_rank AS row_no, driver AS item,
       n_present AS test_runs, lift_ratio AS figure
FROM ({build_drilldown_sql("min('VOLTAGE_RIPPLE') OVER w")})
UNION ALL
SELECT report, NULL, (rank() OVER (PARTITION BY report ORDER BY fail_rate_pct DESC, item))::INTEGER,
       item, test_runs, fail_rate_pct::DOUBLE
FROM (SELECT report, item, {FAIL_RATE_COLUMNS} FROM bucketed GROUP BY ALL)
"""

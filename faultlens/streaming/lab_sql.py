"""DuckDB reference queries for the final output of the lab streams, once all runs have arrived."""

from faultlens.plans.shared_sql import EXPOSURES, FAIL_RATE_COLUMNS, lift

STATION_FAILURE_RATE = f"""
SELECT station_id, time_bucket(INTERVAL 6 HOUR, end_ts) - to_hours(back) AS period_start, {FAIL_RATE_COLUMNS}
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM test_run) GROUP BY ALL
"""

MONTHLY_SCORECARD = f"""
WITH {EXPOSURES}
SELECT date_trunc('month', start_ts)::DATE AS test_month, driver,
       count(*) FILTER (present) AS n_present,
       count(*) FILTER (present AND pass_fail = 0) AS f_present,
       count(*) FILTER (NOT present) AS n_absent,
       count(*) FILTER (NOT present AND pass_fail = 0) AS f_absent,
       {lift("f_present", "n_present", "f_absent", "n_absent")} AS lift_ratio
FROM exposures GROUP BY 1, 2
"""

UNIT_STATUS = """
WITH aged AS (
    SELECT *, row_number() OVER (
        PARTITION BY unit_serial, test_type ORDER BY start_ts DESC, test_run_id DESC
    ) - 1 AS later_runs
    FROM test_run
)
SELECT unit_serial, test_type, count(*) AS test_runs,
       max(test_run_id) FILTER (later_runs = 0) AS last_test_run_id,
       max(start_ts) AS last_start_ts,
       max(pass_fail) FILTER (later_runs = 0) AS last_pass_fail,
       max(failure_code) FILTER (later_runs = 0) AS last_failure_code,
       coalesce(min(later_runs) FILTER (pass_fail = 1), count(*)) AS open_fails
FROM aged GROUP BY ALL
"""

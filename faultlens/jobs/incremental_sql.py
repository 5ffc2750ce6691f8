"""DuckDB SQL for the expected output of each incremental job's first run."""

from faultlens.plans.data_quality_sql import typed_lines_sql
from faultlens.plans.shared_sql import BUILD_WEEK, FAIL_RATE_COLUMNS
from faultlens.schema import BUILT_UNIT, TEST_RUN

_UNIT_COLUMNS = ", ".join(BUILT_UNIT.field_names)

UPSERTED_UNITS = f"""
WITH stored AS (SELECT {_UNIT_COLUMNS} FROM built_unit),
changed AS (
    SELECT {_UNIT_COLUMNS} FROM {typed_lines_sql(BUILT_UNIT)} WHERE well_formed
    QUALIFY position = max(position) OVER (PARTITION BY unit_serial)
    EXCEPT SELECT * FROM stored
)
SELECT *, if(unit_serial IN (SELECT unit_serial FROM stored), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (unit_serial)
"""

APPENDED_TEST_RUNS = f"""
WITH firsts AS (
    SELECT * FROM {typed_lines_sql(TEST_RUN)} WHERE well_formed
    QUALIFY position
        = min(position) OVER (PARTITION BY unit_serial, station_id, test_type, start_ts)
)
SELECT (SELECT coalesce(max(test_run_id), 0) FROM test_run)
           + row_number() OVER (ORDER BY position) AS test_run_id,
       file_name, line_no, unit_serial, station_id, test_type, start_ts, pass_fail, failure_code
FROM firsts ANTI JOIN test_run USING (unit_serial, station_id, test_type, start_ts)
"""

RELOADED_TEST_RUNS = f"""
SELECT test_run_id, unit_serial, min(test_run_id) OVER w AS original_id, count(*) OVER w AS copies
FROM test_run WINDOW w AS (PARTITION BY {", ".join(TEST_RUN.field_names)})
QUALIFY test_run_id > original_id
"""

MERGED_WEEKLY_FAILURE_RATE = f"""
SELECT {BUILD_WEEK} AS build_week_start, {FAIL_RATE_COLUMNS},
       count(*) FILTER (test_run.created_utc < TIMESTAMP '2025-03-01') AS runs_before,
       CASE runs_before WHEN 0 THEN 'inserted' WHEN test_runs THEN 'unchanged' ELSE 'updated' END
           AS outcome
FROM test_run JOIN built_unit USING (unit_serial) GROUP BY 1
"""

"""DuckDB reference SQL for unit timelines."""

from faultlens.plans.shared_sql import DISTINCT_READINGS

UNIT_TIMELINE = f"""
WITH events AS (
    SELECT unit_serial, start_ts AS event_ts, 'test_run' AS source, test_run_id AS record_id,
           test_type AS label, pass_fail, temp_c
    FROM test_run
    UNION ALL
    SELECT unit_serial, ts, 'burnin_telemetry', telemetry_id, NULL, NULL, temp_c FROM {DISTINCT_READINGS}
    UNION ALL
    SELECT unit_serial, return_date, 'field_return', rma_id, symptom_code, NULL, NULL
    FROM field_return
)
SELECT unit_serial,
       row_number() OVER (PARTITION BY unit_serial ORDER BY event_ts, source, record_id)
           AS event_no,
       * EXCLUDE (unit_serial)
FROM events
"""

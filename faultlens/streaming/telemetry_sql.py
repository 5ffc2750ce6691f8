"""DuckDB reference queries for the telemetry streams' final output, once all rows have arrived."""

from faultlens.plans.shared_sql import DISTINCT_READINGS

INGESTED_TELEMETRY = f"""
SELECT ts::DATE AS reading_date, count(*) FILTER (known) AS stored,
       count(*) FILTER (NOT known) AS quarantined,
       count(DISTINCT unit_serial) FILTER (known) AS units, max(temp_c) FILTER (known) AS max_temp_c
FROM (SELECT *, unit_serial IN (SELECT unit_serial FROM built_unit) AS known FROM {DISTINCT_READINGS})
GROUP BY ALL
"""

BURNIN_SESSIONS = f"""
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY unit_serial ORDER BY ts) + INTERVAL 30 MINUTE AS fresh
    FROM {DISTINCT_READINGS}
),
numbered AS (
    SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY unit_serial ORDER BY ts) AS session_no
    FROM marked
)
SELECT unit_serial, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings,
       avg(temp_c) AS avg_temp_c, max(ripple_mv) AS max_ripple_mv, max(ber_snapshot) AS max_ber
FROM numbered GROUP BY unit_serial, session_no
"""

FAILURE_CONTEXT = f"""
SELECT test_run_id, telemetry_id, unit_serial,
       date_diff('second', ts, end_ts)::INTEGER AS seconds_before, r.temp_c, r.ripple_mv
FROM test_run JOIN {DISTINCT_READINGS} r USING (unit_serial)
WHERE pass_fail = 0 AND (r.temp_c >= 75 OR r.ripple_mv >= 35)
  AND ts BETWEEN end_ts - INTERVAL 30 MINUTE AND end_ts
"""

"""DuckDB SQL implementations of the traceability reports."""

from faultlens.plans.shared_sql import FAIL_COUNT, DISTINCT_READINGS, percent

UNIT_HISTORY = f"""
WITH lab AS (
    SELECT unit_serial, build_date, count(test_run_id) AS test_runs, {FAIL_COUNT} AS fails,
           count(DISTINCT station_id) AS stations_used, min(start_ts) AS first_test_ts,
           last(pass_fail ORDER BY start_ts, test_run_id) AS last_pass_fail,
           list_sort(list_distinct(list(if(pass_fail = 0, failure_code, NULL)))) AS failure_codes
    FROM built_unit LEFT JOIN test_run USING (unit_serial) GROUP BY ALL
),
burnin AS (
    SELECT unit_serial, count(telemetry_id) AS readings, max(temp_c) AS max_burnin_temp_c
    FROM built_unit LEFT JOIN {DISTINCT_READINGS} USING (unit_serial) GROUP BY ALL
),
field AS (
    SELECT unit_serial, count(rma_id) AS field_returns, min(return_date) AS first_return_date
    FROM built_unit LEFT JOIN field_return USING (unit_serial) GROUP BY ALL
)
SELECT * FROM lab JOIN burnin USING (unit_serial) JOIN field USING (unit_serial)
"""

FIRST_PASS_YIELD = """
WITH attempts AS (
    SELECT product_family, test_type, unit_serial,
           list(pass_fail ORDER BY start_ts, test_run_id) AS verdicts
    FROM test_run JOIN built_unit USING (unit_serial) JOIN linecard USING (linecard_id)
    GROUP BY ALL
),
yields AS (
    SELECT product_family, test_type, count(*) AS units_tested,
           count(*) FILTER (verdicts[1] = 1) AS first_passes,
           count(*) FILTER (verdicts[-1] = 1) AS final_passes,
           first_passes / units_tested AS first_pass_yield,
           final_passes / units_tested AS final_yield
    FROM attempts GROUP BY 1, 2
)
SELECT *, product(first_pass_yield) OVER (PARTITION BY product_family) AS rolled_yield FROM yields
"""

RETEST_RECOVERY = f"""
WITH followed AS (
    SELECT f.station_id, r.station_id AS retest_station, r.pass_fail AS verdict
    FROM (SELECT * FROM test_run WHERE pass_fail = 0) f
    LEFT JOIN test_run r
      ON r.unit_serial = f.unit_serial AND r.test_type = f.test_type AND r.start_ts > f.start_ts
    QUALIFY row_number() OVER (PARTITION BY f.test_run_id ORDER BY r.start_ts, r.test_run_id) = 1
)
SELECT station_id, count(*) AS failed_runs, count(verdict) AS retested,
       count(*) FILTER (verdict = 1) AS recovered,
       count(*) FILTER (verdict = 1 AND retest_station <> station_id) AS recovered_elsewhere,
       {percent("recovered", "retested")} AS recovery_pct
FROM followed GROUP BY station_id
"""

LAB_FIELD_CONFIRMATION = f"""
SELECT failure_code, count(DISTINCT t.unit_serial) AS units_failed,
       count(DISTINCT r.unit_serial) AS units_returned,
       count(DISTINCT r.unit_serial) FILTER (repair_action = 'NFF') AS units_nff,
       count(DISTINCT r.unit_serial)
           FILTER (repair_action <> 'NFF' AND confirmed_failure_mode = failure_code)
           AS units_confirmed,
       {percent("units_confirmed", "units_failed")} AS confirmation_pct
FROM test_run t
LEFT JOIN field_return r ON r.unit_serial = t.unit_serial AND return_date > start_ts::DATE
WHERE pass_fail = 0 AND failure_code NOTNULL GROUP BY failure_code
"""

LAB_ESCAPES_BY_LOT = f"""
WITH tested AS (
    SELECT supplier_lot_id, unit_serial, min(pass_fail) = 1 AS clean,
           bool_or(repair_action <> 'NFF' AND return_date > build_date) AS came_back
    FROM built_unit JOIN test_run USING (unit_serial) LEFT JOIN field_return USING (unit_serial)
    GROUP BY ALL
)
SELECT supplier_lot_id, optic_vendor, lot_code, count(unit_serial) AS units_tested,
       count(*) FILTER (clean) AS clean_units,
       count(*) FILTER (clean AND came_back) AS escaped_units,
       {percent("escaped_units", "clean_units")} AS escape_pct
FROM supplier_lot LEFT JOIN tested USING (supplier_lot_id) GROUP BY 1, 2, 3
"""

LAST_TEST_BEFORE_RETURN = """
SELECT rma_id, r.unit_serial, return_date, test_run_id, test_type, pass_fail, q_factor, temp_c,
       (return_date - start_ts::DATE)::INTEGER AS days_since_test
FROM field_return r
LEFT JOIN test_run t ON t.unit_serial = r.unit_serial AND start_ts::DATE < return_date
QUALIFY row_number() OVER (PARTITION BY rma_id ORDER BY start_ts DESC, test_run_id DESC) = 1
"""

REPAIR_EFFECTIVENESS = f"""
WITH repaired AS (
    SELECT DISTINCT unit_serial, return_date, repair_action,
           return_date + 90 <= DATE '2025-09-30' AS followed,
           EXISTS (
               FROM field_return n
               WHERE n.unit_serial = r.unit_serial
                 AND n.return_date - r.return_date BETWEEN 1 AND 90
           ) AS again
    FROM field_return r
)
SELECT repair_action, count(*) FILTER (followed) AS repairs,
       count(*) FILTER (NOT followed) AS recent_repairs,
       count(*) FILTER (followed AND again) AS came_back,
       {percent("came_back", "repairs")} AS came_back_pct
FROM repaired GROUP BY 1
"""

SYMPTOM_DIAGNOSIS = f"""
SELECT symptom_code, confirmed_failure_mode, count(*) AS returns,
       {percent("count(*)", "any_value(reported)")} AS share_pct,
       (rank() OVER (PARTITION BY symptom_code ORDER BY count(*) DESC))::INTEGER AS mode_rank
FROM (SELECT *, count(*) OVER (PARTITION BY symptom_code) AS reported FROM field_return)
GROUP BY 1, 2
"""

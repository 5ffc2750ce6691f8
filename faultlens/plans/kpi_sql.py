"""Yield, failure-rate, return and cost reports in DuckDB SQL."""

from faultlens.plans.shared_sql import BUILD_WEEK, FAIL_RATE_COLUMNS, percent

OVERALL_YIELD = f"""
SELECT {percent("sum(pass_fail)", "count(*)")} AS pass_rate_pct, count(*) AS total_test_runs
FROM test_run
"""

FAILURE_PARETO = """
SELECT failure_code, count(failure_code) AS fail_count
FROM test_run WHERE pass_fail = 0
GROUP BY ALL HAVING fail_count > 0
ORDER BY fail_count DESC, failure_code LIMIT 10
"""

WEEKLY_FAILURE_RATE = f"""
SELECT {BUILD_WEEK} AS build_week_start, {FAIL_RATE_COLUMNS}
FROM test_run JOIN built_unit USING (unit_serial)
GROUP BY ALL ORDER BY 1
"""

FAILURE_RATE_BY_REVISION = f"""
SELECT product_family, hw_revision, fw_version, {FAIL_RATE_COLUMNS}
FROM test_run JOIN built_unit USING (unit_serial) JOIN linecard USING (linecard_id)
GROUP BY ALL ORDER BY 6 DESC, 5 DESC, 1, 2, 3
"""

FAILURE_RATE_BY_LOT = f"""
SELECT optic_vendor, lot_code, lot_date, {FAIL_RATE_COLUMNS}
FROM test_run JOIN built_unit USING (unit_serial) JOIN supplier_lot USING (supplier_lot_id)
GROUP BY ALL ORDER BY 6 DESC, 5 DESC, 1, 2, 3
"""

STATION_HEALTH = f"""
SELECT station_name, station_type, calibration_date, {FAIL_RATE_COLUMNS}
FROM test_run JOIN station USING (station_id)
GROUP BY ALL ORDER BY 6 DESC, 5 DESC, 1, 2, 3 NULLS FIRST
"""

PASS_FAIL_PROFILE = r"""
SELECT test_type, pass_fail,
       avg(COLUMNS('^(ber|q_factor|eye_height_mv|ripple_mv|temp_c)$')) AS "avg_\1"
FROM test_run GROUP BY 1, 2 ORDER BY 1, 2
"""

TEMPERATURE_RISK = f"""
SELECT if(temp_c < 75, 'NORMAL_TEMP', 'HIGH_TEMP') AS temp_bucket, {FAIL_RATE_COLUMNS}
FROM test_run WHERE temp_c NOTNULL GROUP BY ALL ORDER BY 4 DESC, 1
"""

RIPPLE_RISK = f"""
SELECT if(ripple_mv < 35, 'NORMAL_RIPPLE', 'HIGH_RIPPLE') AS ripple_bucket, {FAIL_RATE_COLUMNS}
FROM test_run WHERE ripple_mv NOTNULL GROUP BY ALL ORDER BY 4 DESC, 1
"""

LOT_RETURN_RATE = f"""
SELECT optic_vendor, lot_code,
       count(*) AS units_built,
       count(rma_id) AS units_returned,
       {percent("units_returned", "units_built")} AS field_return_rate_pct,
       count(*) FILTER (repair_action = 'NFF') AS nff_count,
       {percent("nff_count", "units_returned")} AS nff_pct_of_returns,
       count(DISTINCT unit_serial) AS distinct_units,
       {percent("units_returned", "distinct_units", 18)} AS returns_per_100_units
FROM built_unit JOIN supplier_lot USING (supplier_lot_id) LEFT JOIN field_return USING (unit_serial)
GROUP BY 1, 2 ORDER BY 5 DESC, 1, 2
"""

EXECUTIVE_SUMMARY = f"""
SELECT *, (SELECT count(*) FROM field_return) AS field_returns,
       (SELECT count(*) FROM built_unit) AS units_built
FROM ({OVERALL_YIELD})
"""

FAILURE_RATE_CUBE = f"""
SELECT manufacturing_site, product_family, optic_vendor, test_type, {FAIL_RATE_COLUMNS},
       count(DISTINCT unit_serial) AS units_tested
FROM test_run JOIN built_unit USING (unit_serial)
JOIN linecard USING (linecard_id) JOIN supplier_lot USING (supplier_lot_id)
GROUP BY CUBE (manufacturing_site, product_family, optic_vendor, test_type)
HAVING count(*) > 0
"""

COST_OF_QUALITY = """
WITH lab AS (
    SELECT failure_code, count(*) AS runs,
           sum(greatest(date_diff('second', start_ts, end_ts), 0))::BIGINT AS seconds
    FROM test_run WHERE pass_fail = 0 GROUP BY ALL
),
field AS (
    SELECT confirmed_failure_mode, count(*) FILTER (repair_action = 'NFF') AS nff,
           count(*) FILTER (repair_action <> 'NFF') AS other
    FROM field_return GROUP BY ALL
)
SELECT coalesce(failure_code, confirmed_failure_mode) AS failure_mode,
       coalesce(runs, 0) AS failed_runs, coalesce(seconds, 0) AS failed_seconds,
       coalesce(nff, 0) AS nff_returns, coalesce(other, 0) AS other_returns,
       (failed_seconds * 0.05 + nff_returns * 150 + other_returns * 900)::DECIMAL(20,2)
           AS total_cost
FROM lab FULL JOIN field ON failure_code IS NOT DISTINCT FROM confirmed_failure_mode
"""

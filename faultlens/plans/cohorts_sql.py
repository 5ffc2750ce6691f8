"""DuckDB SQL reference queries for the cohort reports that do not use random sampling."""

from faultlens.plans.shared_sql import RUNS_WITH_OPTIONAL_PARENTS

# Covers the two capped cohorts, but not the random sample used as a fallback when both are empty.
WATCH_LIST = """
WITH hot AS (
    SELECT unit_serial FROM built_unit
    WHERE unit_serial IN (SELECT unit_serial FROM test_run WHERE temp_c >= 75)
    QUALIFY 100 * row_number() OVER (ORDER BY unit_serial) <= 5 * (SELECT count(*) FROM built_unit)
),
vendor AS (
    SELECT unit_serial FROM built_unit JOIN supplier_lot USING (supplier_lot_id)
    WHERE optic_vendor = 'OptiCore'
    QUALIFY 100 * row_number() OVER (ORDER BY unit_serial) <= 3 * (SELECT count(*) FROM built_unit)
)
SELECT unit_serial, hot.unit_serial NOTNULL AS in_hot, vendor.unit_serial NOTNULL AS in_vendor
FROM hot FULL JOIN vendor USING (unit_serial)
"""

CANDIDATE_MODES = f"""
WITH met AS (
    SELECT test_run_id, [rule FOR rule IN [
        if(temp_c >= 75, ['THERMAL_DRIFT', 'INTERMITTENT_LINK_DROP'], NULL),
        if(ripple_mv >= 35, ['VOLTAGE_RIPPLE', 'BOOT_FAILURE'], NULL),
        if(optic_vendor = 'OptiCore', ['OPTICS_DEGRADATION', 'HIGH_BER_ALARM'], NULL),
        if(calibration_date < DATE '2024-02-01', ['STATION_FALSE_FAIL', 'NO_SYMPTOM_REPRO'], NULL),
        if(fw_version = '5.10.2', ['FW_REGRESSION', 'CRC_ERRORS'], NULL)
    ] IF rule NOTNULL] AS rules
    FROM {RUNS_WITH_OPTIONAL_PARENTS} WHERE pass_fail = 0
)
SELECT test_run_id, rule[1] AS candidate_mode, rule[2] AS usual_symptom
FROM (
    SELECT *, unnest(if(len(rules) > 0, rules, [['UNKNOWN', 'UNSTABLE_THROUGHPUT']])) AS rule
    FROM met
)
"""

"""DuckDB SQL fragments shared across queries."""

from faultlens.schema import MEASUREMENTS


def rounded_ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Build SQL for a ratio rounded half up in integer arithmetic; null on a zero denominator."""
    unscaled_value = f"(({numerator})::HUGEINT * {2 * 10**scale} + ({denominator})) // nullif(2 * ({denominator}), 0)"
    return f"(({unscaled_value})::DECIMAL(18,0) * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


def percent(numerator: str, denominator: str, precision: int = 5) -> str:
    return rounded_ratio(f"100 * ({numerator})", denominator, precision, 2)


def safe_divide(dividend: str, divisor: str) -> str:
    return f"(({dividend}) / nullif({divisor}, 0))"


def lift(f_present: str, n_present: str, f_absent: str, n_absent: str) -> str:
    return safe_divide(
        safe_divide(f_present, n_present), safe_divide(f_absent, n_absent)
    )


def try_parse(text: str, kind: str) -> str:
    """Build SQL that parses a text field as ``kind``, returning null for malformed values."""
    if kind == "string":
        return text
    timestamp_pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    pattern, dtype = {
        "int": (r"[-+]?\d+", "INTEGER"),
        "bigint": (r"[-+]?\d+", "BIGINT"),
        "double": (r"[-+]?(\d+|\d+\.\d*|\.\d+)([eE][-+]?\d+)?", "DOUBLE"),
        "date": (r"\d{4}-\d\d-\d\d", "DATE"),
        "timestamp_ntz": (timestamp_pattern, "TIMESTAMP"),
        "fractional_timestamp": (timestamp_pattern + r"\.\d{1,6}", "TIMESTAMP"),
    }[kind]
    value = f"try_cast({text} AS {dtype})"
    is_valid = (
        f"{text} NOT LIKE '0000%'"
        if dtype in ("DATE", "TIMESTAMP")
        else f"isfinite({value})"
    )
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {is_valid} THEN {value} END"


FAIL_COUNT = "count(*) FILTER (pass_fail = 0)"
FAIL_RATE_COLUMNS = f"count(*) AS test_runs, {FAIL_COUNT} AS fails, {percent(FAIL_COUNT, 'count(*)')} AS fail_rate_pct"
BUILD_WEEK = "date_trunc('week', build_date + 1)::DATE"

RISK_FLAGS = """
    coalesce(temp_c >= 75, false)::INTEGER AS high_temp,
    coalesce(ripple_mv >= 35, false)::INTEGER AS high_ripple,
    coalesce(calibration_date < DATE '2024-02-01', false)::INTEGER AS drift_station,
    coalesce(optic_vendor = 'OptiCore', false)::INTEGER AS opti_vendor
"""

RUNS_WITH_PARENTS = """
    test_run
    JOIN built_unit USING (unit_serial)
    JOIN supplier_lot USING (supplier_lot_id)
    JOIN station USING (station_id)
"""

RUNS_WITH_OPTIONAL_PARENTS = """
    test_run
    LEFT JOIN built_unit USING (unit_serial)
    LEFT JOIN supplier_lot USING (supplier_lot_id)
    LEFT JOIN station USING (station_id)
    LEFT JOIN linecard USING (linecard_id)
"""

FACTOR_NAMES = "['HIGH_TEMP', 'HIGH_RIPPLE', 'DRIFT_STATION', 'OPTIC_VENDOR_OPTICORE']"

# CTEs that produce one row per run and risk factor, and a 2x2 contingency table per factor.
EXPOSURES = f"""
flagged AS (
    SELECT pass_fail, failure_code, test_type, start_ts, {RISK_FLAGS},
           [high_temp, high_ripple, drift_station, opti_vendor] AS flags
    FROM {RUNS_WITH_PARENTS}
),
exposures AS (
    SELECT *, unnest({FACTOR_NAMES}) AS driver, unnest(flags) = 1 AS present,
           unnest([1, 2, 3, 4]) AS place
    FROM flagged
),
contingency AS (
    SELECT driver,
           count(*) FILTER (present) AS n1,
           count(*) FILTER (present AND pass_fail = 0) AS f1,
           count(*) FILTER (NOT present) AS n0,
           count(*) FILTER (NOT present AND pass_fail = 0) AS f0
    FROM (SELECT unnest({FACTOR_NAMES}) AS driver) LEFT JOIN exposures USING (driver)
    GROUP BY driver
)"""

# Subquery with one row per run and measurement, including null values.
UNPIVOTED_MEASUREMENTS = f"""(
    SELECT test_run_id, test_type, pass_fail,
           unnest({list(MEASUREMENTS)}) AS metric, unnest([{", ".join(MEASUREMENTS)}]) AS value
    FROM test_run
)"""

DISTINCT_READINGS = "(SELECT DISTINCT * FROM burnin_telemetry)"

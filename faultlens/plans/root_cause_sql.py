"""DuckDB SQL implementations of the root-cause reports."""

from faultlens.domain import FAILURE_MODES
from faultlens.operators.root_cause import COMMONALITY_ATTRIBUTES
from faultlens.plans.root_cause import TREE_CATEGORIES, TREE_NUMBERS
from faultlens.plans.shared_sql import (
    EXPOSURES,
    FAIL_COUNT,
    RISK_FLAGS,
    UNPIVOTED_MEASUREMENTS,
    FAIL_RATE_COLUMNS,
    RUNS_WITH_OPTIONAL_PARENTS,
    RUNS_WITH_PARENTS,
    lift,
    percent,
    safe_divide,
    rounded_ratio,
)

ENRICH_RUNS = f"""
SELECT test_run_id, unit_serial, test_type, pass_fail, failure_code, build_date, product_family,
       fw_version, optic_vendor, lot_code, station_name, {RISK_FLAGS}
FROM {RUNS_WITH_PARENTS} JOIN linecard USING (linecard_id)
"""

DRIVER_FLAGS = f"SELECT test_run_id, {RISK_FLAGS} FROM {RUNS_WITH_OPTIONAL_PARENTS}"

DRIVER_LIFT = f"""
WITH {EXPOSURES}
SELECT driver,
       {rounded_ratio("f1", "n1", 10, 6)} AS fail_rate_when_present,
       {rounded_ratio("f0", "n0", 10, 6)} AS fail_rate_when_absent,
       {rounded_ratio("f1 * n0", "n1 * f0", 10, 3)} AS lift_ratio
FROM contingency ORDER BY 4 DESC NULLS LAST, 1
"""

DRIVER_LIFT_BY_MODE = f"""
WITH {EXPOSURES},
per_mode AS (
    SELECT target, driver,
           count(*) FILTER (present) AS n1,
           count(*) FILTER (present AND failure_code = target) AS f1,
           count(*) FILTER (NOT present) AS n0,
           count(*) FILTER (NOT present AND failure_code = target) AS f0
    FROM (SELECT *, unnest({list(FAILURE_MODES)}) AS target FROM exposures)
    GROUP BY ALL HAVING n1 >= 500
)
SELECT target AS failure_code, driver,
       n1 AS n_present, {rounded_ratio("f1", "n1", 10, 6)} AS fail_rate_present,
       n0 AS n_absent, {rounded_ratio("f0", "n0", 10, 6)} AS fail_rate_absent,
       {rounded_ratio("f1 * n0", "n1 * f0", 10, 3)} AS lift_ratio
FROM per_mode ORDER BY 1, 7 DESC NULLS LAST, 2
"""

DRIVER_LIFT_ADJUSTED = f"""
WITH {EXPOSURES},
strata AS (
    SELECT driver, test_type, flags[:place - 1] || flags[place + 1:] AS others,
           count(*) FILTER (present AND pass_fail = 0) * count(*) FILTER (NOT present)
               / count(*) AS above,
           count(*) FILTER (NOT present AND pass_fail = 0) * count(*) FILTER (present)
               / count(*) AS below
    FROM exposures GROUP BY ALL
),
margins AS (
    SELECT driver, {lift("f1", "n1", "f0", "n0")} AS lift_ratio,
           if(f1 > 0 AND f0 > 0, exp(1.96 * sqrt((1 / f1 - 1 / n1) + (1 / f0 - 1 / n0))), NULL)
               AS margin
    FROM contingency
)
SELECT driver, lift_ratio, lift_ratio / margin AS lift_low, lift_ratio * margin AS lift_high,
       {safe_divide("sum(above)", "sum(below)")} AS adjusted_lift
FROM margins LEFT JOIN strata USING (driver) GROUP BY ALL
"""

DRIFT_NFF_LINKAGE = f"""
SELECT if(calibration_date < DATE '2024-02-01', 'DRIFT_STATION', 'NON_DRIFT_STATION')
           AS station_bucket,
       count(*) AS failed_test_events,
       count(*) FILTER (
           unit_serial IN (SELECT unit_serial FROM field_return WHERE repair_action = 'NFF')
       ) AS nff_linked_events,
       {percent("nff_linked_events", "failed_test_events")} AS nff_link_rate_pct
FROM test_run LEFT JOIN station USING (station_id)
WHERE pass_fail = 0 GROUP BY 1 ORDER BY 4 DESC, 1
"""

CALIBRATION_AGE_RISK = f"""
SELECT ((start_ts::DATE - calibration_date) // 90 * 90)::INTEGER AS from_age_days, {FAIL_RATE_COLUMNS}
FROM test_run JOIN station USING (station_id)
WHERE start_ts >= calibration_date GROUP BY ALL ORDER BY 1
"""

FIX_FIRST_LIST = f"""
SELECT failure_code, fail_events, count(rma_id) AS confirmed_field_returns,
       {percent("count(rma_id)", "fail_events", 18)} AS return_to_fail_pct
FROM (SELECT failure_code, {FAIL_COUNT} AS fail_events FROM test_run GROUP BY ALL)
LEFT JOIN field_return ON confirmed_failure_mode = failure_code
WHERE failure_code NOTNULL AND fail_events > 0
GROUP BY 1, 2 ORDER BY 3 DESC, 2 DESC, 1
"""

THRESHOLD_SWEEP = f"""
WITH steps AS (
    SELECT metric, value, count(*) AS runs, {FAIL_COUNT} AS fails
    FROM {UNPIVOTED_MEASUREMENTS} WHERE metric IN ('temp_c', 'ripple_mv') AND value NOTNULL GROUP BY ALL
)
SELECT metric, t.value AS threshold,
       sum(if(s.value >= t.value, s.runs, 0))::BIGINT AS runs_above,
       sum(if(s.value >= t.value, s.fails, 0))::BIGINT AS fails_above,
       sum(if(s.value < t.value, s.runs, 0))::BIGINT AS runs_below,
       sum(if(s.value < t.value, s.fails, 0))::BIGINT AS fails_below,
       {lift("fails_above", "runs_above", "fails_below", "runs_below")} AS lift_ratio
FROM steps t JOIN steps s USING (metric) GROUP BY 1, 2
"""

FIRMWARE_LIFT_BY_MODE = f"""
WITH runs AS (
    SELECT fw_version, if(pass_fail = 0, failure_code, NULL) AS shown, count(*) AS n
    FROM test_run JOIN built_unit USING (unit_serial) JOIN linecard USING (linecard_id)
    GROUP BY ALL
),
per_code AS (
    SELECT *, unnest((SELECT list(DISTINCT shown) FILTER (shown NOTNULL) FROM runs)) AS code
    FROM runs
),
per_version AS (
    SELECT *, unnest((SELECT list(DISTINCT fw_version) FROM runs)) AS version FROM per_code
)
SELECT version AS fw_version, code AS failure_code,
       sum(if(p.fw_version = version, n, 0))::BIGINT AS n_present,
       sum(if(p.fw_version = version AND shown = code, n, 0))::BIGINT AS f_present,
       sum(if(p.fw_version <> version, n, 0))::BIGINT AS n_absent,
       sum(if(p.fw_version <> version AND shown = code, n, 0))::BIGINT AS f_absent,
       {lift("f_present", "n_present", "f_absent", "n_absent")} AS lift_ratio
FROM per_version p GROUP BY version, code
"""

FAILURE_COMMONALITY = f"""
WITH runs AS (SELECT * FROM {RUNS_WITH_PARENTS} JOIN linecard USING (linecard_id)),
traits AS (
    SELECT test_run_id, pass_fail, unnest({list(COMMONALITY_ATTRIBUTES)}) AS attribute,
           unnest([{", ".join(COMMONALITY_ATTRIBUTES)}]) AS value
    FROM runs
),
pairs AS (
    SELECT a.attribute AS attribute_a, a.value AS value_a,
           b.attribute AS attribute_b, b.value AS value_b, count(*) AS test_runs, {FAIL_COUNT} AS fails
    FROM traits a JOIN traits b USING (test_run_id, pass_fail)
    WHERE a.attribute < b.attribute AND a.value NOTNULL AND b.value NOTNULL
    GROUP BY ALL HAVING test_runs >= 100
),
compared AS (
    SELECT *, (SELECT count(*) FROM runs) - test_runs AS n0,
           (SELECT {FAIL_COUNT} FROM runs) - fails AS f0
    FROM pairs
)
SELECT * EXCLUDE (n0, f0), {lift("fails", "test_runs", "f0", "n0")} AS lift_ratio,
       rank() OVER (ORDER BY fails / test_runs DESC) AS rate_rank
FROM compared
"""


def _tree_level_sql(depth: int) -> str:
    """Build the CTEs for one level of the decision tree.

    They find each node's best split by exhaustive search and assign its runs to child nodes.
    """
    return f"""
totals{depth} AS (
    SELECT node_no, count(*) AS test_runs, {FAIL_COUNT} AS fails
    FROM members{depth} GROUP BY node_no
),
tried{depth} AS (
    SELECT node_no, feature, threshold, category,
           sum(count(*)) OVER above AS n, sum({FAIL_COUNT}) OVER above AS f
    FROM members{depth} JOIN facts USING (id) WHERE threshold NOTNULL OR category NOTNULL
    GROUP BY node_no, feature, threshold, category
    WINDOW above AS (PARTITION BY node_no, feature, category ORDER BY threshold DESC)
),
splits{depth} AS MATERIALIZED (
    SELECT DISTINCT ON (node_no) node_no, feature, threshold, category
    FROM tried{depth} JOIN totals{depth} USING (node_no)
    WHERE node_no < 32 AND n BETWEEN 500 AND test_runs - 500 AND f * test_runs <> fails * n
    ORDER BY (f * test_runs - fails * n) * (f * test_runs - fails * n) * {10**12}
                 // (n * (test_runs - n)) DESC,
             feature, threshold, category
),
members{depth + 1} AS MATERIALIZED (
    SELECT id, pass_fail,
           2 * node_no + if(v.threshold >= s.threshold OR v.category = s.category, 1, 0) AS node_no
    FROM members{depth} JOIN splits{depth} s USING (node_no) JOIN facts v USING (id, feature)
)"""


ROOT_CAUSE_TREE = f"""
WITH runs AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *, {RISK_FLAGS}
    FROM {RUNS_WITH_PARENTS} JOIN linecard USING (linecard_id)
),
facts AS MATERIALIZED (
    SELECT id, unnest({list(TREE_NUMBERS)}) AS feature,
           unnest([{", ".join(TREE_NUMBERS)}]) AS threshold
    FROM runs
    UNION ALL BY NAME
    SELECT id, unnest({list(TREE_CATEGORIES)}) AS feature,
           unnest([{", ".join(TREE_CATEGORIES)}]) AS category
    FROM runs
),
members0 AS (SELECT id, pass_fail, 1 AS node_no FROM runs),
{",".join(map(_tree_level_sql, range(6)))}
{"".join(f"FROM totals{n} LEFT JOIN splits{n} USING (node_no) UNION ALL " for n in range(6))}
SELECT 1, 0, 0, NULL, NULL, NULL WHERE NOT EXISTS (FROM runs)
"""

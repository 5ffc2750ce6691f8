"""Failure model inputs and evaluation reports in DuckDB SQL."""

from faultlens.plans.shared_sql import (
    RISK_FLAGS,
    UNPIVOTED_MEASUREMENTS,
    RUNS_WITH_PARENTS,
    safe_divide,
)
from faultlens.schema import MEASUREMENTS

MODEL_BASE = f"""
SELECT test_run_id, pass_fail, test_type, temp_c, ripple_mv, q_factor, eye_height_mv, rx_power_dbm,
       ber, calibration_date, optic_vendor
FROM {RUNS_WITH_PARENTS}
WHERE COLUMNS('^(temp_c|ripple_mv|q_factor|eye_height_mv|rx_power_dbm|ber)$') NOTNULL
"""

MODEL_FEATURES = f"""
WITH base AS ({MODEL_BASE})
SELECT test_run_id, 1 - pass_fail AS y_fail, temp_c, ripple_mv, q_factor, eye_height_mv,
       rx_power_dbm, log10(greatest(ber, 1e-12)) AS log10_ber, {RISK_FLAGS},
       [(t = test_type)::INTEGER FOR t IN types] AS test_dummies,
       'test_' || test_type AS test_feature
FROM (SELECT *, (SELECT list_sort(list(DISTINCT test_type)) FROM base) AS types FROM base)
"""

SPARSE_FEATURES = f"""
SELECT test_run_id, y_fail, 10 + len(test_dummies) AS size,
       range(10) || [9 + list_position(test_dummies, 1)] AS indices,
       [temp_c, ripple_mv, q_factor, eye_height_mv, rx_power_dbm, log10_ber,
        high_temp, high_ripple, drift_station, opti_vendor, 1] AS values
FROM ({MODEL_FEATURES})
"""

ROC_AUC = f"""
WITH ranked AS (
    SELECT metric, pass_fail,
           rank() OVER (PARTITION BY metric ORDER BY value)
               + (count(*) OVER (PARTITION BY metric, value) - 1) / 2 AS midrank
    FROM {UNPIVOTED_MEASUREMENTS} WHERE value NOTNULL
)
SELECT metric, count(*) FILTER (pass_fail = 0) AS fails, count(*) FILTER (pass_fail = 1) AS passes,
       (sum(midrank) FILTER (pass_fail = 0) - fails * (fails + 1) / 2) / nullif(fails * passes, 0)
           AS auc
FROM (SELECT unnest({list(MEASUREMENTS)}) AS metric) LEFT JOIN ranked USING (metric)
GROUP BY metric
"""

CLASSIFICATION_REPORT = f"""
WITH runs AS (
    SELECT 1 - pass_fail AS actual, if(temp_c >= 75 OR ripple_mv >= 35, 1, 0) AS predicted,
           unnest([0, 1]) AS class
    FROM test_run
),
classes AS (
    SELECT class::VARCHAR AS label,
           count(*) FILTER (actual = class AND predicted = class) AS hits,
           count(*) FILTER (actual = class) AS support,
           coalesce({safe_divide("hits", "count(*) FILTER (predicted = class)")}, 0) AS p,
           coalesce({safe_divide("hits", "support")}, 0) AS r,
           coalesce({safe_divide("2 * p * r", "p + r")}, 0) AS f
    FROM (SELECT unnest([0, 1]) AS class) LEFT JOIN runs USING (class) GROUP BY class
)
SELECT label, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(hits) / greatest(sum(support), 1), sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(COLUMNS('^[prf]$') * support) / greatest(sum(support), 1),
       sum(support)::BIGINT
FROM classes
"""

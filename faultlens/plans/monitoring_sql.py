"""DuckDB SQL for the station, measurement and burn-in reports that have exact results."""

from faultlens.plans.shared_sql import (
    FAIL_COUNT,
    UNPIVOTED_MEASUREMENTS,
    DISTINCT_READINGS,
    safe_divide,
)
from faultlens.schema import UNIT_MEASUREMENTS

# Subquery of non-null unit measurements, with the bit error rate log10-transformed.
_UNIT_VALUES = f"""(
    SELECT test_run_id, metric, if(metric = 'ber', log10(greatest(value, 1e-12)), value) AS x
    FROM {UNPIVOTED_MEASUREMENTS} WHERE value NOTNULL AND metric IN {UNIT_MEASUREMENTS}
)"""

STATION_CONTROL_CHART = f"""
WITH days AS (
    SELECT station_id, start_ts::DATE AS test_date, count(*) AS test_runs, {FAIL_COUNT} AS fails
    FROM test_run GROUP BY ALL
)
SELECT d.*, coalesce(sum(b.test_runs), 0)::BIGINT AS baseline_runs,
       if(baseline_runs >= 30, sum(b.fails) / baseline_runs, NULL) AS baseline_rate,
       baseline_rate + 3 * sqrt(baseline_rate * (1 - baseline_rate) / d.test_runs) AS upper_limit,
       coalesce(d.fails / d.test_runs > upper_limit + 1e-9, false) AS alarm
FROM days d
LEFT JOIN days b ON b.station_id = d.station_id AND d.test_date - b.test_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3, 4
"""

MEASUREMENT_CORRELATIONS = f"""
WITH readings AS (
    SELECT test_run_id, pass_fail, metric,
           if(metric = 'ber' AND value NOTNULL, log10(greatest(value, 1e-12)), value) AS x
    FROM {UNPIVOTED_MEASUREMENTS}
)
SELECT pass_fail, a.metric AS metric_a, b.metric AS metric_b, count(a.x + b.x) AS pairs,
       if(min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x),
          corr(a.x, b.x), NULL) AS correlation
FROM readings a JOIN readings b USING (test_run_id, pass_fail)
WHERE a.metric < b.metric GROUP BY ALL
"""

PROCESS_CAPABILITY = f"""
WITH limits AS (
    FROM spec_limit
    QUALIFY spec_limit_id = max(spec_limit_id) OVER (PARTITION BY product_family, test_type, metric)
)
SELECT product_family, test_type, metric, count(*) AS readings, avg(value) AS mean_value,
       stddev_samp(value) * (count(DISTINCT value) > 1)::INTEGER AS std_dev, lower_limit,
       upper_limit, count(*) FILTER (value < lower_limit OR value > upper_limit) AS out_of_spec,
       {safe_divide("upper_limit - lower_limit", "6 * std_dev")} AS cp,
       least({safe_divide("upper_limit - mean_value", "3 * std_dev")},
             {safe_divide("mean_value - lower_limit", "3 * std_dev")}) AS cpk
FROM {UNPIVOTED_MEASUREMENTS}
JOIN (SELECT test_run_id, unit_serial FROM test_run) USING (test_run_id)
JOIN built_unit USING (unit_serial)
JOIN linecard USING (linecard_id)
LEFT JOIN limits USING (product_family, test_type, metric)
WHERE value NOTNULL GROUP BY 1, 2, 3, lower_limit, upper_limit
"""

LOT_OUTLIER_SCREEN = f"""
WITH last_passes AS (
    SELECT test_run_id, unit_serial, supplier_lot_id, test_type
    FROM test_run JOIN built_unit USING (unit_serial) WHERE pass_fail = 1
    QUALIFY row_number() OVER (
        PARTITION BY unit_serial, test_type ORDER BY start_ts DESC, test_run_id DESC
    ) = 1
),
measured AS (FROM last_passes LEFT JOIN {_UNIT_VALUES} USING (test_run_id)),
peers AS (
    SELECT supplier_lot_id, test_type, metric, xs[(n + 1) // 2] AS middle,
           xs[(3 * n + 3) // 4] - xs[(n + 3) // 4] AS spread
    FROM (
        SELECT supplier_lot_id, test_type, metric, list(x ORDER BY x) AS xs, count(x) AS n
        FROM measured GROUP BY ALL
    )
    WHERE n >= 20 AND spread > 0
)
SELECT unit_serial, supplier_lot_id, count(distance) AS screened,
       count(*) FILTER (distance > 4 + 1e-9) AS outliers, max(distance) AS max_distance
FROM (
    SELECT *, 1.35 * abs(x - middle) / spread AS distance
    FROM measured LEFT JOIN peers USING (supplier_lot_id, test_type, metric)
)
GROUP BY ALL
"""

GAUGE_REPEATABILITY = f"""
WITH firsts AS (
    SELECT min(test_run_id) AS test_run_id, unit_serial, station_id, test_type
    FROM test_run GROUP BY unit_serial, station_id, test_type, start_ts
),
placed AS (
    SELECT *, avg(x) OVER c AS cell_mean, avg(x) OVER u AS unit_mean,
           count(*) OVER c / count(*) OVER u AS cell_share
    FROM firsts JOIN {_UNIT_VALUES} USING (test_run_id)
    WINDOW u AS (PARTITION BY test_type, metric, unit_serial),
           c AS (PARTITION BY test_type, metric, unit_serial, station_id)
),
sums AS (
    SELECT test_type, metric, count(*) AS readings, count(DISTINCT unit_serial) AS units,
           count(DISTINCT (unit_serial, station_id)) AS cells,
           {safe_divide("sum((x - cell_mean) ^ 2)", "readings - cells")} AS repeatability_var,
           sum((cell_mean - unit_mean) ^ 2) - (cells - units) * repeatability_var AS excess,
           sum(1 - cell_share) AS k, if(min(x) < max(x), var_samp(x), NULL) AS variance
    FROM placed GROUP BY 1, 2
)
SELECT * EXCLUDE (excess, k, variance),
       {safe_divide("if(excess < 0, 0, excess)", "k")} AS reproducibility_var,
       (repeatability_var + reproducibility_var) / variance AS gauge_share
FROM sums
"""

BURNIN_RUN_CONDITIONS = f"""
SELECT test_run_id, t.unit_serial, pass_fail, count(telemetry_id) AS readings,
       count(*) FILTER (r.temp_c >= 75) AS hot_readings, avg(r.temp_c) AS avg_temp_c,
       max(r.ripple_mv) AS max_ripple_mv
FROM test_run t
LEFT JOIN {DISTINCT_READINGS} r ON r.unit_serial = t.unit_serial AND ts BETWEEN start_ts AND end_ts
WHERE test_type = 'BURNIN' GROUP BY ALL
"""

BURNIN_ANOMALIES = f"""
SELECT r.telemetry_id, unit_serial, r.ts, r.temp_c, count(b.temp_c) AS baseline_readings,
       avg(b.temp_c) AS baseline_mean, (r.temp_c - baseline_mean) / stddev_samp(b.temp_c) AS z_score
FROM {DISTINCT_READINGS} r JOIN {DISTINCT_READINGS} b USING (unit_serial)
WHERE b.ts >= r.ts - INTERVAL 1 HOUR AND b.ts < r.ts
GROUP BY 1, 2, 3, 4
HAVING baseline_readings >= 10 AND count(DISTINCT b.temp_c) > 1 AND abs(z_score) > 4
"""

THERMAL_EXCURSIONS = f"""
WITH marked AS (
    SELECT *, lag(temp_c) OVER w >= 75 AND ts <= lag(ts) OVER w + INTERVAL 600 SECOND AS continues
    FROM {DISTINCT_READINGS} WHERE temp_c NOTNULL
    WINDOW w AS (PARTITION BY unit_serial ORDER BY ts, telemetry_id)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
               OVER (PARTITION BY unit_serial ORDER BY ts, telemetry_id) AS excursion_no
    FROM marked WHERE temp_c >= 75
)
SELECT unit_serial, excursion_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings,
       max(temp_c) AS peak_temp_c
FROM numbered GROUP BY ALL
"""

"""Lifetime reports in DuckDB SQL. Weibull shape parameters are estimated by bisection."""

from faultlens.plans.shared_sql import percent

TIME_TO_FAILURE = """
SELECT rma_id, unit_serial, (return_date - build_date)::INTEGER AS ttf_days, confirmed_failure_mode
FROM field_return JOIN built_unit USING (unit_serial)
WHERE repair_action <> 'NFF' AND return_date > build_date
"""

_FIRST_FAILURES = """
SELECT *, (
    SELECT min(return_date) FROM field_return r
    WHERE r.unit_serial = u.unit_serial AND repair_action <> 'NFF'
      AND return_date > build_date AND return_date <= DATE '2025-09-30'
) AS failed_on
FROM built_unit u
"""

_AGES = f"""(
    SELECT *, (coalesce(failed_on, DATE '2025-09-30') - build_date)::INTEGER AS age,
           failed_on NOTNULL AS failed
    FROM ({_FIRST_FAILURES}) WHERE age > 0
)"""

LIFETIMES = f"(SELECT *, ttf_days AS age, true AS failed FROM ({TIME_TO_FAILURE}))"


def with_weibull_fits(ages_sql: str, group_expr: str = "0") -> str:
    """Build a WITH clause whose final CTE is ``fits (label, units, failures, shape, scale)``."""
    return f"""
WITH RECURSIVE sample AS (
    SELECT {group_expr} AS label, dense_rank() OVER (ORDER BY label) AS id, age, failed,
           age / max(age) OVER (PARTITION BY label) AS u
    FROM {ages_sql}
),
bracket(id, low, high, step) AS (
    SELECT id, -10::DOUBLE, 20::DOUBLE, 0 FROM sample
    GROUP BY id HAVING count(DISTINCT age) FILTER (failed) >= 2
    UNION ALL
    SELECT id, if(excess < 0, middle, low), if(excess < 0, high, middle), step + 1
    FROM (
        SELECT id, low, high, step, middle,
               sum(u ** exp(middle) * ln(u)) / sum(u ** exp(middle))
                   - exp(-middle) - avg(ln(u)) FILTER (failed) AS excess
        FROM (SELECT *, (low + high) / 2 AS middle FROM bracket) JOIN sample USING (id)
        WHERE step < 55 GROUP BY id, low, high, step, middle
    )
),
fits AS (
    SELECT id, label, count(*) AS units, count(*) FILTER (failed) AS failures, shape,
           max(age) * (sum(u ** shape) / failures) ** (1 / shape) AS scale,
           min(age) AS youngest, max(age) AS oldest
    FROM sample LEFT JOIN (SELECT id, exp(low) AS shape FROM bracket WHERE step = 55) USING (id)
    GROUP BY id, label, shape
)"""


EMPIRICAL_CDF = f"""
SELECT row_number() OVER (ORDER BY age) AS point_no, ttf_days, point_no / count(*) OVER () AS ecdf
FROM {LIFETIMES}
"""

WEIBULL_FIT = f"""{with_weibull_fits(LIFETIMES)}
SELECT coalesce(max(failures), 0) AS n, max(shape) AS shape, max(scale) AS scale FROM fits
"""

WEIBULL_CURVE = f"""{with_weibull_fits(LIFETIMES)}
SELECT point_no, youngest + (point_no - 1) * (oldest - youngest) / 199 AS x_days,
       1 - exp(-((x_days / scale) ** shape)) AS cdf
FROM (SELECT *, unnest(range(1, 201))::INTEGER AS point_no FROM fits WHERE shape NOTNULL)
"""

WEIBULL_FIT_BY_MODE = f"""{with_weibull_fits(LIFETIMES, "confirmed_failure_mode")},
gaps AS (
    SELECT fits.*, row_number() OVER (PARTITION BY id ORDER BY age) AS i,
           1 - exp(-((age / scale) ** shape)) AS fitted
    FROM fits JOIN sample USING (id)
)
SELECT label AS confirmed_failure_mode, failures AS n_returns_used, shape, scale AS scale_days,
       max(greatest(i / failures - fitted, fitted - (i - 1) / failures)) AS ks_distance
FROM gaps GROUP BY ALL
"""

FLEET_SURVIVAL = f"""
WITH units AS (SELECT * FROM {_AGES} JOIN linecard USING (linecard_id)),
steps AS (
    SELECT product_family, age AS age_days,
           (SELECT count(*) FROM units o WHERE o.product_family = u.product_family
                                           AND o.age >= u.age) AS at_risk,
           count(*) AS failures
    FROM units u WHERE failed GROUP BY product_family, age
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY product_family ORDER BY age_days)
           AS survival
FROM steps
"""

WEIBULL_CENSORED_FIT = f"""
{with_weibull_fits(f"{_AGES} JOIN supplier_lot USING (supplier_lot_id)", "optic_vendor")}
SELECT label AS optic_vendor, units, failures, shape, scale AS scale_days,
       scale * (-ln(0.9)) ** (1 / shape) AS b10_days
FROM fits
"""

RETURN_FORECAST = f"""{with_weibull_fits(_AGES)},
units AS (SELECT *, (SELECT shape FROM fits) AS k, (SELECT scale FROM fits) AS scale FROM {_AGES})
SELECT supplier_lot_id, count(*) FILTER (failed) AS units_failed,
       count(*) FILTER (NOT failed) AS units_in_service,
       sum((NOT failed)::INTEGER * (1 - exp((age / scale) ** k - ((age + 90) / scale) ** k)))
           AS expected_returns
FROM units GROUP BY ALL
"""

LOT_EXCESS_FAILURES = f"""
WITH units AS (SELECT * FROM {_AGES}),
blame AS (
    SELECT u.supplier_lot_id, count(*) / sum(count(*)) OVER (PARTITION BY f.unit_serial) AS share
    FROM units f JOIN units u ON u.age >= f.age
    WHERE f.failed GROUP BY f.unit_serial, u.supplier_lot_id
),
lots AS (
    SELECT supplier_lot_id, count(*) AS units, count(failed_on) AS failures,
           (SELECT coalesce(sum(share), 0) FROM blame b WHERE b.supplier_lot_id = u.supplier_lot_id)
               AS expected_failures
    FROM units u GROUP BY 1
)
SELECT *, failures / nullif(expected_failures, 0) AS excess_ratio,
       sign(failures - expected_failures) * sqrt(2 * abs(
           if(failures > 0, failures * (ln(excess_ratio) - 1), 0) + expected_failures
       )) AS z_score
FROM lots
"""

RETURN_COHORTS = f"""
WITH months AS (
    SELECT date_trunc('month', build_date)::DATE AS build_month,
           date_diff('month', build_date, failed_on) AS failed_in,
           unnest(generate_series(0, date_diff('month', build_date, DATE '2025-09-30'))) AS n
    FROM ({_FIRST_FAILURES})
)
SELECT build_month, n::INTEGER AS month_no, count(*) AS units_built,
       count(*) FILTER (failed_in = n) AS units_returned,
       count(*) FILTER (failed_in <= n) AS cumulative_returned,
       {percent("cumulative_returned", "units_built")} AS cumulative_return_pct
FROM months GROUP BY 1, 2
"""

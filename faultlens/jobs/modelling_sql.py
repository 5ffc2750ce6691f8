"""DuckDB SQL for the expected output of the lifetime and scorecard jobs."""

from faultlens.plans.lifetime_sql import LIFETIMES, with_weibull_fits
from faultlens.plans.shared_sql import EXPOSURES, lift, safe_divide

WEIBULL_SUMMARY = f"""{with_weibull_fits(LIFETIMES)}
SELECT coalesce(max(failures), 0) AS n_returns_used, max(shape) AS weibull_shape_k,
       max(scale) AS weibull_scale_lambda_days,
       max(scale * ln(2) ** (1 / shape)) AS median_ttf_days,
       max(scale * ln(10 / 9) ** (1 / shape)) AS p10_ttf_days,
       max(scale * ln(10) ** (1 / shape)) AS p90_ttf_days
FROM fits
"""

DRIVER_SCORECARD = f"""
WITH {EXPOSURES}
SELECT driver, {safe_divide("f1", "n1")} AS fail_present, {safe_divide("f0", "n0")} AS fail_absent,
       {lift("f1", "n1", "f0", "n0")} AS lift_ratio
FROM contingency ORDER BY 4 DESC NULLS LAST, 1
"""

"""Ratios of counts. A zero denominator always yields null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultlens.functions.shaping import as_column


def _to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to ``decimal(38,0)`` so that products of counts cannot overflow."""
    return as_column(count).cast("decimal(38,0)")


def _safe_int_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, precision: int, scale: int
) -> Column:
    """Return ``numerator / denominator`` as a decimal, rounded half up once from the exact counts.

    Uses integer arithmetic, because dividing and then rounding would round twice and could
    change results close to a rounding midpoint.
    """
    numerator = _to_wide_decimal(numerator)
    denominator = _to_wide_decimal(denominator)
    unscaled = _safe_int_divide(
        numerator * (2 * 10**scale) + denominator, denominator * 2
    )
    return (unscaled * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal({precision},{scale})"
    )


def percent(
    numerator: Column | str, denominator: Column | str, precision: int = 5
) -> Column:
    """Return an exact percentage to two decimals. Increase ``precision`` if it can reach 1,000."""
    return rounded_ratio(_to_wide_decimal(numerator) * 100, denominator, precision, 2)


def lift(f_present: str, n_present: str, f_absent: str, n_absent: str) -> Column:
    """Return the relative risk: the failure rate with a factor divided by the rate without it."""
    return F.try_divide(
        F.try_divide(f_present, n_present), F.try_divide(f_absent, n_absent)
    )


def rounded_lift(
    f_present: str, n_present: str, f_absent: str, n_absent: str
) -> Column:
    """Return ``lift`` to three decimals, rounded once from the four counts."""
    return rounded_ratio(
        _to_wide_decimal(f_present) * _to_wide_decimal(n_absent),
        _to_wide_decimal(n_present) * _to_wide_decimal(f_absent),
        10,
        3,
    )


def exact_ratio_sort_key(numerator: str, denominator: str) -> Column:
    """Return a sort key under which two ratios tie only if they are equal as fractions.

    Doubles cannot distinguish close ratios once counts reach the hundreds of millions. The key
    holds the first 36 decimal places, computed by long division.
    """
    dividend = _to_wide_decimal(numerator) * 10**18
    divisor = _to_wide_decimal(denominator)
    return F.struct(
        _safe_int_divide(dividend, divisor).alias("leading"),
        _safe_int_divide(dividend % divisor * 10**18, divisor).alias("trailing"),
    )

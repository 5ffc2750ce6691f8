from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultlens.functions.dates import ntz_epoch_seconds, production_week, ntz_literal
from faultlens.functions.parsing import parse
from faultlens.functions.ratios import exact_ratio_sort_key, percent, rounded_lift
from faultlens.session import create_small_df
from tests.support import collect_rows

COUNTS = st.integers(min_value=1, max_value=10**15)


def evaluate(spark, expression, rows, schema):
    return [
        value
        for (value,) in collect_rows(
            create_small_df(spark, rows, schema).select(expression)
        )
    ]


def test_percent_rounds_half_up_and_is_null_for_zero_denominator(spark):
    rows = [(201, 20_000), (2, 3), (0, 5), (0, 0)]
    assert evaluate(spark, percent("a", "b"), rows, "a bigint, b bigint") == [
        Decimal("1.01"),
        Decimal("66.67"),
        Decimal("0.00"),
        None,
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(COUNTS, COUNTS).map(sorted), min_size=1, max_size=50))
def test_percent_matches_exact_arithmetic(spark, pairs):
    expected = [
        Decimal(int(Fraction(10_000 * a, b) + Fraction(1, 2))) / 100 for a, b in pairs
    ]
    assert evaluate(spark, percent("a", "b"), pairs, "a bigint, b bigint") == expected


def test_lift_does_not_overflow_on_large_counts(spark):
    rows = [(3 * 10**12, 10**13, 8 * 10**11, 10**13)]
    schema = "a bigint, b bigint, c bigint, d bigint"
    assert evaluate(spark, rounded_lift(*"abcd"), rows, schema) == [Decimal("3.750")]


def test_ratio_sort_key_exceeds_double_precision_and_ties_equal_fractions(spark):
    n = 10**12
    assert (n - 1) / n == n / (n + 1)
    rows = [(n - 1, n), (n, n + 1), (1, 3), (n, 3 * n)]
    keys = evaluate(spark, exact_ratio_sort_key("a", "b"), rows, "a bigint, b bigint")
    lower, higher, one_third, unreduced_third = (tuple(key.values()) for key in keys)
    assert lower < higher
    assert one_third == unreduced_third


def test_production_week_maps_sunday_to_next_monday(spark):
    days = [[date(2025, 1, day)] for day in (4, 5, 6, 11)]
    weeks = evaluate(spark, production_week("day"), days, "day date")
    assert weeks == [date(2024, 12, 30), *[date(2025, 1, 6)] * 3]


def test_ntz_epoch_seconds_ignores_dst_in_session_time_zone(spark):
    timestamps_df = spark.range(1).select(
        ntz_literal("2025-03-09 01:30:00").alias("a"),
        ntz_literal("2025-03-09 03:30:00").alias("b"),
    )
    assert (
        timestamps_df.select(ntz_epoch_seconds("b") - ntz_epoch_seconds("a")).first()[0]
        == 7_200
    )


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        ("bit", {"0": 0, "1": 1}, ["2", "01", "+1", "true"]),
        ("int", {"+7": 7, "-007": -7}, ["", " 7", "7\n", "7.0", "٣", "2147483648"]),
        (
            "double",
            {"5.": 5.0, ".5": 0.5, "-2e-9": -2e-9},
            [".", "NaN", "inf", "1e999", "1d"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-5", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            [
                "2025-03-09",
                "2025-03-09 24:00:00",
                "2025-03-09T02:30:00",
                "2025-03-09 02:30:00Z",
            ],
        ),
        ("string", {" a ": " a ", '""': '""'}, [""]),
    ],
)
def test_parse_accepts_only_strict_format(spark, kind, readable, unreadable):
    rows = [[text] for text in [*readable, *unreadable]]
    values = evaluate(spark, parse(F.col("text"), kind), rows, "text string")
    assert values == [*readable.values(), *[None] * len(unreadable)]

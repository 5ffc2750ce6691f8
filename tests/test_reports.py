"""Report tests with hand-crafted data for business rules that are easy to get wrong."""

import operator
from datetime import date
from decimal import Decimal

import pytest

from faultlens.domain import HIGH_TEMP, failed
from faultlens.operators import cohorts, enrich, kpi, root_cause, traceability
from faultlens.session import create_small_df
from tests.factories import (
    after_start,
    failed_run,
    field_return,
    linecard,
    lot,
    run,
    station,
    unit,
)
from tests.support import collect_rows, collect_sorted_rows

# 200,000 pilot line runs by failure code: total run count, then the count for each risk factor.
PILOT_COUNTS = [
    (None, 196_107, 8_767, 7_537, 64_733, 62_220),
    ("STATION_FALSE_FAIL", 1_609, 57, 47, 1_418, 452),
    ("OPTICS_DEGRADATION", 664, 23, 23, 128, 515),
    ("FW_REGRESSION", 564, 19, 10, 103, 172),
    ("THERMAL_DRIFT", 464, 271, 9, 65, 124),
    ("VOLTAGE_RIPPLE", 374, 10, 190, 52, 92),
    ("UNKNOWN", 218, 0, 0, 0, 45),
]


@pytest.fixture
def pilot(spark, tables_of):
    schema = (
        "failure_code string, runs int, hot int, rippled int, drifted int, suspect int"
    )
    runs_df = (
        create_small_df(spark, PILOT_COUNTS, schema)
        .selectExpr("*", "explode(sequence(1, runs)) AS n")
        .selectExpr(
            "failure_code",
            "int(failure_code IS NULL) AS pass_fail",
            "if(n <= hot, 80D, 55D) AS temp_c",
            "if(n <= rippled, 40D, 18D) AS ripple_mv",
            "if(n <= drifted, 2L, 1L) AS station_id",
            "if(n <= suspect, 'U2', 'U1') AS unit_serial",
        )
    )
    return tables_of(
        station=[station(1), station(2, calibration_date=date(2023, 6, 1))],
        supplier_lot=[lot(1), lot(2, optic_vendor="OptiCore")],
        built_unit=[unit("U1"), unit("U2", supplier_lot_id=2)],
    ).replacing(test_run=runs_df)


def test_null_temperature_is_not_bucketed_or_flagged(tables_of):
    tables = tables_of(test_run=[run(temp_c=value) for value in (74.99, 75.0, None)])
    assert [row[:2] for row in collect_rows(kpi.temperature_risk(tables.test_run))] == [
        ("HIGH_TEMP", 1),
        ("NORMAL_TEMP", 1),
    ]
    flags_df = (
        enrich.get_flagged_runs(tables).orderBy("test_run_id").select("high_temp")
    )
    assert collect_rows(flags_df) == [(0,), (1,), (0,)]


def test_unit_returned_twice_counts_twice_as_built_but_once_as_distinct(tables_of):
    tables = tables_of(
        built_unit=[unit("U1"), unit("U2")],
        field_return=[field_return(), field_return(repair_action="NFF")],
    )
    assert collect_rows(kpi.lot_return_rate(tables)) == [
        (
            "Clearway",
            "L1",
            3,
            2,
            Decimal("66.67"),
            1,
            Decimal("50.00"),
            2,
            Decimal("100.00"),
        )
    ]


def test_pareto_breaks_ties_by_failure_code(tables_of):
    runs = [failed_run(failure_code=code) for code in [None, *"KJIHGFEDCBA"]]
    pareto_df = kpi.failure_pareto(tables_of(test_run=runs).test_run)
    assert [code for code, _ in collect_rows(pareto_df)] == list("ABCDEFGHIJ")


def test_multiple_nff_returns_do_not_duplicate_failures(tables_of):
    returns = [field_return(repair_action="NFF"), field_return(repair_action="NFF")]
    tables = tables_of(test_run=[failed_run(), failed_run()], field_return=returns)
    assert collect_rows(root_cause.drift_nff_linkage(tables)) == [
        ("NON_DRIFT_STATION", 2, 2, 100)
    ]


def test_returns_can_exceed_lab_failures_and_field_only_codes_are_excluded(tables_of):
    tables = tables_of(
        test_run=[failed_run(failure_code="A"), failed_run(failure_code="B")],
        field_return=[
            field_return(confirmed_failure_mode=code) for code in "A" * 120 + "C"
        ],
    )
    assert collect_rows(root_cause.fix_first_list(tables)) == [
        ("A", 1, 120, 12_000),
        ("B", 1, 0, 0),
    ]


def test_candidate_modes_returns_all_matching_modes_or_unknown(tables_of):
    runs = [
        failed_run(test_run_id=1, temp_c=80.0, ripple_mv=40.0),
        failed_run(test_run_id=2, unit_serial="?", station_id=9, temp_c=None),
    ]
    modes_df = cohorts.candidate_modes(tables_of(test_run=runs)).drop("usual_symptom")
    assert collect_sorted_rows(modes_df) == [
        (1, "THERMAL_DRIFT"),
        (1, "VOLTAGE_RIPPLE"),
        (2, "UNKNOWN"),
    ]


def test_retest_matching_spans_days_and_excludes_duplicates(tables_of):
    runs = [
        failed_run(),
        failed_run(),
        failed_run(start_ts=after_start(days=9), test_run_id=2),
        run(start_ts=after_start(days=9), test_run_id=1, station_id=2),
        run(start_ts=after_start(hours=1), test_type="OPTICAL"),
    ]
    recovery_df = traceability.retest_recovery(tables_of(test_run=runs).test_run)
    assert collect_rows(recovery_df) == [(1, 3, 2, 2, 2, 100)]

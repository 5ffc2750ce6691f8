"""Tests for matching codes and serial numbers with case-insensitive database semantics."""

import pytest

from faultlens import Tables, cli
from faultlens.jobs import conforming, reporting
from faultlens.operators import spellings
from faultlens.plans import kpi, root_cause
from faultlens.plans.catalog import REPORTS, get_report_options
from faultlens.schema import ALL_TABLES
from tests import awkward
from tests import factories as make
from tests.support import (
    NO_BROADCAST,
    final_plan,
    read_csv_rows,
    collect_rows,
    settings,
    get_shuffle_metrics,
    collect_sorted_rows,
)

QUERIES_WITH_OPTION = [
    kpi.failure_rate_cube,
    kpi.cost_of_quality,
    root_cause.driver_flags,
    reporting.publish_kpi_reports,
    reporting.publish_root_cause_reports,
]


@pytest.fixture(scope="module")
def conformed(spark, awkward_dir, tmp_path_factory) -> tuple[str, str]:
    """Return the actual and expected directories of the conformed edge-case dataset.

    The job writes the actual data. The expected data applies its reported changes in Python.
    """
    actual_dir = str(tmp_path_factory.mktemp("conformed"))
    with settings(spark, NO_BROADCAST):
        changes = collect_rows(
            conforming.conform_spellings(spark, awkward_dir, actual_dir)
        )
    replacements = {(table, column, old): new for table, column, old, new, _ in changes}
    expected_data = {
        table: [
            {key: replacements.get((table, key, old), old) for key, old in row.items()}
            for row in rows
        ]
        for table, rows in awkward.generate_plant_data(seed=1).items()
    }
    return actual_dir, make.write_tables(
        tmp_path_factory.mktemp("by-hand"), **expected_data
    )


def test_canonical_spelling_follows_precedence_rules(tables_of):
    tables = tables_of(
        supplier_lot=[make.lot(n, optic_vendor="opticore ") for n in (1, 2)],
        built_unit=[
            make.unit("u1"),
            make.unit("U1 "),
            make.unit("U2", operator_id="e1"),
        ],
        test_run=[
            *[make.run(unit_serial="U1", test_type="ict", failure_code="Hot")] * 2,
            make.run(unit_serial="u1", test_type="ICT", failure_code="thermal_drift"),
            make.run(unit_serial="x", test_type=" ICT", failure_code="HÖT"),
            make.run(unit_serial="X", test_type="ICT\t", failure_code="höt  "),
        ],
        field_return=[
            make.field_return(unit_serial="x", confirmed_failure_mode="HOT", notes="a")
        ],
        burnin_telemetry=[make.reading(unit_serial="u2  ")],
    )
    assert collect_sorted_rows(spellings.spelling_changes(tables)) == [
        ("built_unit", "operator_id", "e1", "E1", 1),
        ("burnin_telemetry", "unit_serial", "u2  ", "U2", 1),
        ("field_return", "confirmed_failure_mode", "HOT", "Hot", 1),
        ("supplier_lot", "optic_vendor", "opticore ", "OptiCore", 2),
        ("test_run", "failure_code", "höt  ", "HÖT", 1),
        ("test_run", "failure_code", "thermal_drift", "THERMAL_DRIFT", 1),
        ("test_run", "test_type", "ICT", "ict", 1),
        ("test_run", "unit_serial", "U1", "U1 ", 2),
        ("test_run", "unit_serial", "X", "x", 1),
    ]


@pytest.mark.parametrize(
    "matching, flagged",
    [("exact", 1), ("ignore_case", 3), ("UTF8_LCASE", 2), ("UNICODE_CI_AI_RTRIM", 4)],
)
def test_vendor_matching_respects_option_and_defaults_to_exact(
    spark, tmp_path, matching, flagged
):
    vendors = list(
        enumerate(["OptiCore", "OPTICORE", "opticore ", "Opticöre ", "Opti Core"])
    )
    input_dir = make.write_tables(
        tmp_path,
        supplier_lot=[make.lot(n, optic_vendor=vendor) for n, vendor in vendors],
        built_unit=[make.unit(f"U{n}", supplier_lot_id=n) for n, _ in vendors],
        test_run=[make.run(test_run_id=n, unit_serial=f"U{n}") for n, _ in vendors],
    )
    options = {} if matching == spellings.EXACT else {"matching": matching}
    flags = collect_sorted_rows(root_cause.driver_flags(spark, input_dir, **options))
    assert [row[-1] for row in flags] == [1] * flagged + [0] * (5 - flagged)


def test_conform_spellings_changes_only_reported_values_and_is_idempotent(
    spark, conformed
):
    actual, expected = (Tables.open(spark, path) for path in conformed)
    for table in ALL_TABLES:
        actual_df, expected_df = (
            tables[table].select(*table.field_names) for tables in (actual, expected)
        )
        assert sorted(collect_rows(actual_df), key=repr) == sorted(
            collect_rows(expected_df), key=repr
        )
        assert actual[table].dtypes == expected[table].dtypes
    assert conforming.conform_spellings(spark, conformed[0]).isEmpty()


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if "matching" in get_report_options(name)]
)
def test_reports_propagate_matching_option(spark, empty_dir, monkeypatch, name):
    def raise_lookup_error(tables, matching):
        raise LookupError(matching)

    monkeypatch.setattr(spellings, "spelling_changes", raise_lookup_error)
    with pytest.raises(LookupError, match="UNICODE_CI"):
        REPORTS[name](spark, empty_dir, matching="UNICODE_CI")


def test_matching_option_avoids_shuffling_runs_and_conforms_only_used_columns(
    spark, awkward_dir
):
    report_df = kpi.failure_pareto(spark, awkward_dir, matching=spellings.IGNORE_CASE)
    assert final_plan(report_df).count("BroadcastHashJoin") == 1
    assert max(shuffle.rows for shuffle in get_shuffle_metrics(report_df)) < 20


def test_cli_accepts_matching_option(tmp_path, shared_session):
    runs = [make.failed_run(failure_code=code) for code in ("hot", "Hot ", "hot")]
    path_args = [
        "--input",
        make.write_tables(tmp_path, test_run=runs),
        "--output",
        str(tmp_path),
    ]
    cli.main(["export_reports", *path_args, "failure_pareto", "matching=ignore_case"])
    (row,) = read_csv_rows(tmp_path / "failure_pareto.csv")
    assert row == {"failure_code": "hot", "fail_count": "3"}

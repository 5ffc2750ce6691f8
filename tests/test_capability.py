"""Tests for capability, outlier screening, gauge studies and change points on hand-computed cases."""

import math
from datetime import date
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from faultlens.models import change_points
from faultlens.operators import capability
from faultlens.plans import monitoring, monitoring_sql
from tests.factories import after_start, failed_run, limits, run, unit, write_tables
from tests.support import assert_matches_sql, get_shuffle_metrics, collect_sorted_rows


def test_capability_uses_latest_available_spec_limits(tables_of):
    runs = [run(temp_c=temp, ripple_mv=temp / 10) for temp in (40.0, 50.0, 60.0)]
    limit_versions = [
        limits("temp_c", 0, 99),
        limits("temp_c", 40, 55),
        limits("ripple_mv", None, 11),
    ]
    tables = tables_of(
        test_run=runs, spec_limit=[*limit_versions, limits("q_factor", 1, 2)]
    )
    report = capability.process_capability(
        tables, ["temp_c", "ripple_mv", "q_factor", "iin_a"]
    )
    assert [row[2:] for row in collect_sorted_rows(report)] == [
        ("q_factor", 3, 10.0, 0.0, 1.0, 2.0, 3, None, None),
        approx(("ripple_mv", 3, 5.0, 1.0, None, 11.0, 0, None, 2.0)),
        approx(("temp_c", 3, 50.0, 10.0, 40.0, 55.0, 1, 15 / 60, 5 / 30)),
    ]


def test_outlier_screen_uses_latest_passing_run_and_requires_minimum_lot_size(
    tables_of,
):
    runs = [run(unit_serial=f"U{n}", q_factor=float(n)) for n in range(1, 20)]
    runs += [
        run(unit_serial="far", q_factor=q, start_ts=after_start(hours=q))
        for q in (9.0, 50.0)
    ]
    runs += [
        failed_run(unit_serial="far", start_ts=after_start(days=9)),
        run(unit_serial="alone"),
    ]
    units = [unit(f"U{n}") for n in range(1, 21)] + [
        unit("far"),
        unit("alone", supplier_lot_id=7),
    ]
    screen = capability.lot_outlier_screen(tables_of(built_unit=units, test_run=runs))
    actual = {serial: metrics for serial, _, *metrics in screen.collect()}
    # The quartiles of [1, ..., 19, 50] are 5, 10 and 15.
    assert len(actual) == 21 and actual["alone"] == [0, 0, None]
    assert actual["far"] == [1, 1, approx(5.4)] and actual["U1"] == [
        1,
        0,
        approx(1.215),
    ]


def test_gauge_study_decomposes_variance_and_ignores_duplicate_runs(tables_of):
    measurements = [
        ("A", 1, 1.0),
        ("A", 1, 3.0),
        ("A", 2, 7.0),
        ("A", 2, 9.0),
        ("B", 1, 5.0),
    ]
    runs = [
        run(
            unit_serial=serial,
            station_id=station,
            q_factor=value,
            start_ts=after_start(hours=value),
        )
        for serial, station, value in measurements
    ]
    runs.append(run(unit_serial="A", q_factor=99.0, start_ts=after_start(hours=1)))
    study = capability.gauge_repeatability(
        tables_of(test_run=runs).test_run, ["q_factor"]
    )
    # Variance is 4 / 2 within (unit, station) cells, (36 - 2) / 2 between cells and 40 / 4 overall.
    assert collect_sorted_rows(study) == [
        approx(("ICT", "q_factor", 5, 2, 3, 2.0, 17.0, 1.9))
    ]


def test_gauge_study_shuffles_each_run_once_and_spreads_hot_key(spark, tmp_path):
    serials = ["busy"] * 4_000 + [f"U{n // 4}" for n in range(8_000)]
    runs = [
        run(
            unit_serial=serial,
            station_id=n % 3,
            q_factor=n % 3 + n % 7 / 9,
            start_ts=after_start(hours=n),
        )
        for n, serial in enumerate(serials)
    ]
    duplicates = [
        row | {"test_run_id": run()["test_run_id"], "q_factor": 99.0}
        for row in runs[::50]
    ]
    data_dir = write_tables(tmp_path, test_run=duplicates + runs)
    study = monitoring.gauge_repeatability(spark, data_dir)
    shuffle_row_counts = [shuffle.rows for shuffle in get_shuffle_metrics(study)]
    assert sum(shuffle_row_counts) < 1.1 * len(runs)
    assert max(shuffle_row_counts) < 1.1 * 8_000
    assert_matches_sql(study, monitoring_sql.GAUGE_REPEATABILITY, data_dir)


def test_gauge_study_variance_is_numerically_stable(tables_of):
    measurements = [
        ("A", 1, 1.0),
        ("A", 1, 2.0),
        ("A", 1, 3.0),
        ("A", 2, 6.0),
        ("B", 1, 8.0),
    ]
    runs = [
        run(
            unit_serial=serial,
            station_id=station,
            q_factor=1e9 + x,
            start_ts=after_start(hours=x),
        )
        | {"iin_a": 0.1}
        for serial, station, x in measurements
    ]
    study = capability.gauge_repeatability(
        tables_of(test_run=runs).test_run, ["q_factor", "iin_a"]
    )
    constant_row, offset_row = collect_sorted_rows(study)
    assert constant_row == ("ICT", "iin_a", 5, 2, 3, 0.0, 0.0, None)
    # Variance is 2 / 2 within (unit, station) cells, (12 - 1) / 1.5 between cells and 34 / 4 overall.
    assert offset_row == approx(("ICT", "q_factor", 5, 2, 3, 1.0, 22 / 3, 50 / 51))


def test_failure_rate_shift_starts_new_segment(tables_of):
    runs = [
        run(start_ts=after_start(days=day), pass_fail=int(day > 1))
        for day in (0, 1, 5, 6) * 9
    ]
    runs += [
        run(start_ts=after_start(days=day), test_type="STEADY") for day in range(3)
    ]
    segments = change_points.ramp_change_points(tables_of(test_run=runs))
    assert [row[1:] for row in collect_sorted_rows(segments)] == [
        ("ICT", 1, date(2025, 1, 7), date(2025, 1, 8), 18, 18, 1.0),
        ("ICT", 2, date(2025, 1, 12), date(2025, 1, 13), 18, 0, 0.0),
        ("STEADY", 1, date(2025, 1, 7), date(2025, 1, 9), 3, 0, 0.0),
    ]


DAYS = st.sampled_from([(1, 0), (1, 1), (2, 1), (9, 0), (9, 9), (30, 4)])


@given(st.lists(DAYS, min_size=1, max_size=8))
def test_segmentation_is_optimal_and_breaks_ties_by_fewest_then_earliest_splits(days):
    runs, fails = np.array(days).T

    def penalized_log_likelihood(boundaries: list[int]) -> float:
        segments = [
            (runs[a:b].sum(), fails[a:b].sum()) for a, b in pairwise(boundaries)
        ]
        log_likelihood = sum(
            k * math.log(k / n) for n, f in segments for k in (f, n - f) if k
        )
        return log_likelihood - len(segments) * math.log(runs.sum())

    split_points = range(1, len(days))
    candidates = [
        [0, *splits, len(days)]
        for n in range(len(days))
        for splits in combinations(split_points, n)
    ]
    best_score = max(map(penalized_log_likelihood, candidates))
    expected = next(
        boundaries
        for boundaries in candidates
        if penalized_log_likelihood(boundaries) >= best_score - 1e-6
    )
    assert change_points.find_segment_boundaries(runs, fails) == expected

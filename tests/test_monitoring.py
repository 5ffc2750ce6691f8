import numpy as np
import pandas as pd
import pytest

from faultlens.models import station_effects, trace_anomalies
from faultlens.operators import process_control, telemetry
from faultlens.plans import monitoring
from faultlens.schema import MEASUREMENTS
from faultlens.session import materialize
from tests.factories import after_start, failed_run, reading, run
from tests.support import collect_rows, get_shuffle_metrics, collect_sorted_rows


def test_excursion_spans_hour_boundaries_and_nulls_but_splits_on_gaps(tables_of):
    trace = [(600 * step, 80.0) for step in range(20)]
    trace += [(300, None), (12_001, 75.0), (12_002, 74.9), (12_003, 90.0)]
    readings = [
        reading(ts=after_start(seconds=second), temp_c=temp) for second, temp in trace
    ]
    excursions = telemetry.thermal_excursions(
        tables_of(burnin_telemetry=readings * 2).burnin_telemetry
    )
    assert collect_sorted_rows(excursions) == [
        ("U1", 1, after_start(), after_start(seconds=11_400), 20, 80.0),
        ("U1", 2, after_start(seconds=12_001), after_start(seconds=12_001), 1, 75.0),
        ("U1", 3, after_start(seconds=12_003), after_start(seconds=12_003), 1, 90.0),
    ]


def test_baseline_uses_one_hour_lookback_and_requires_nonzero_variance(tables_of):
    def make_trace(serial, temps, spike_at):
        baseline = [(60 * minute, temp) for minute, temp in enumerate(temps)]
        return [
            reading(
                unit_serial=serial, ts=after_start(seconds=second + 17), temp_c=temp
            )
            for second, temp in [*baseline, (spike_at, 99.0)]
        ]

    readings = make_trace("in reach", [60.0, 61.0] * 5, 3_600)
    readings += make_trace("too late", [60.0, 61.0] * 5, 3_601)
    readings += make_trace("stuck", [60.1] * 10, 3_000)
    anomalies = telemetry.burnin_anomalies(
        tables_of(burnin_telemetry=readings).burnin_telemetry
    )
    assert collect_rows(
        anomalies.select("unit_serial", "baseline_readings", "baseline_mean")
    ) == [("in reach", 10, 60.5)]


def test_run_of_any_duration_includes_readings_at_both_boundaries(tables_of):
    end = after_start(days=365_000, seconds=1)
    timestamps = [
        after_start(seconds=-1),
        after_start(),
        after_start(days=400),
        end,
        after_start(days=365_000, seconds=2),
    ]
    tables = tables_of(
        test_run=[run(test_type="BURNIN", end_ts=end)],
        burnin_telemetry=[reading(ts=ts) for ts in timestamps],
    )
    conditions = telemetry.burnin_run_conditions(
        tables.test_run, tables.burnin_telemetry
    )
    assert conditions.first().readings == 3


def test_injected_faults_rank_first_among_burnin_traces(tables_of):
    rng = np.random.default_rng(0)

    def make_trace(serial, inject_fault=lambda step, row: row):
        base_temp = rng.normal(62, 3)
        for step in range(25):
            temp = base_temp + rng.normal()
            row = reading(
                unit_serial=serial,
                ts=after_start(minutes=2 * step),
                temp_c=temp,
                ripple_mv=temp / 3 + rng.normal(0, 0.3),
                vcore_v=rng.normal(0.88, 0.01) if step else None,
                ber_snapshot=10 ** rng.normal(-10, 0.3),
            )
            yield inject_fault(step, row)

    faults = {
        "stuck": lambda step, row: row | {"vcore_v": 0.88},
        "spike": lambda step, row: row | {"temp_c": row["temp_c"] + 40 * (step == 7)},
        "mismatch": lambda step, row: row | {"ripple_mv": row["ripple_mv"] + 1.5},
    }
    readings = [row for i in range(300) for row in make_trace(f"U{i}")]
    readings += [
        row for serial, fault in faults.items() for row in make_trace(serial, fault)
    ]
    null_measurements = dict.fromkeys(
        ["temp_c", "vcore_v", "ripple_mv", "ber_snapshot"]
    )
    readings += [reading(unit_serial="blank", **null_measurements)] * 2

    ranked = trace_anomalies.rank_units_by_anomaly(
        tables_of(burnin_telemetry=readings).burnin_telemetry
    )
    units = ranked.toPandas().set_index("unit_serial").sort_values("anomaly_rank")
    assert set(units.index[:3]) == set(faults)
    assert list(units.anomaly_rank) == list(range(1, 305))
    assert list(units.main_cause[["stuck", "spike"]]) == [
        "vcore_v_spread",
        "temp_c_spread",
    ]
    assert (units.readings["blank"], units.anomaly_score["blank"]) == (1, 0)


@pytest.mark.parametrize("together", [station_effects.MAX_CELLS_TOGETHER, 5])
def test_station_offsets_match_closed_form_ridge(
    spark, awkward_dir, monkeypatch, together
):
    monkeypatch.setattr(station_effects, "MAX_CELLS_TOGETHER", together)
    runs = pd.read_parquet(f"{awkward_dir}/test_run.parquet").dropna(
        subset="rx_power_dbm"
    )
    stations = pd.get_dummies(runs.station_id)
    design = np.hstack([stations, pd.get_dummies(runs.unit_serial)]).astype(float)
    mean = runs.rx_power_dbm.mean()
    normal_matrix = design.T @ design + np.eye(design.shape[1])
    effects = np.linalg.solve(normal_matrix, design.T @ (runs.rx_power_dbm - mean))

    bias = (
        monitoring.station_bias(spark, awkward_dir).toPandas().sort_values("station_id")
    )
    assert list(bias.station_id) == list(stations.columns)
    assert list(bias.readings) == list(stations.sum())
    assert list(bias.adjusted_mean_dbm) == pytest.approx(
        mean + effects[: len(bias)], abs=1e-9
    )
    assert list(bias.fleet_mean_dbm) == pytest.approx([mean] * len(bias))


def test_solver_step_shuffles_only_per_station_sums(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(station_effects, "MAX_CELLS_TOGETHER", 10)
    serial_expr = "if(id < 50, 'card', string(id div 5)) AS unit_serial"
    cells = spark.range(100_000).selectExpr(
        serial_expr, "id % 50 AS station_id", "2L AS readings"
    )
    bucketed_sums = station_effects.BucketedUnitStationSums(materialize(cells))
    stations = spark.range(50).selectExpr("id AS station_id", "id / 7 AS direction")
    (shuffle,) = get_shuffle_metrics(bucketed_sums.left_over_along(stations))
    assert shuffle.columns[0] == "station_id" and shuffle.rows < 2_000


def test_fits_high_cardinality_station_ids(spark, without_broadcast, monkeypatch):
    monkeypatch.setattr(station_effects, "MASTER_DATA_BYTES", 0)
    # Each unit reads +3 on one station and -3 on another; ridge halves the station effects.
    runs = spark.range(120_000).selectExpr(
        "id AS station_id",
        "string(id div 2) AS unit_serial",
        "id % 2 * 6D - 3 AS rx_power_dbm",
    )
    bias = station_effects.station_bias(runs)
    assert bias.where("abs(adjusted_mean - raw_mean / 2) < 1e-9").count() == 120_000


def test_station_offsets_are_zero_for_constant_readings(tables_of):
    runs = [run(station_id=station, rx_power_dbm=-7.1) for station in (1, 1, 1, 2)]
    bias = station_effects.station_bias(tables_of(test_run=runs).test_run)
    assert [row.adjusted_mean for row in bias.collect()] == pytest.approx([-7.1, -7.1])


def test_correlation_is_numerically_stable_for_large_values(tables_of):
    runs = [run(temp_c=1e9 + step, ripple_mv=-2.0 * step) for step in range(5)]
    correlations = process_control.measurement_correlations(
        tables_of(test_run=runs).test_run, ["temp_c", "ripple_mv"]
    )
    assert correlations.first().correlation == pytest.approx(-1.0, abs=1e-12)


def test_overflow_reading_in_failed_run_does_not_affect_passing_run_correlation(
    tables_of,
):
    runs = [run(temp_c=50.0 + step, ripple_mv=2.0 * step) for step in range(5)]
    runs = tables_of(test_run=[failed_run(temp_c=9.9e37), *runs]).test_run
    correlations = process_control.measurement_correlations(
        runs, ["temp_c", "ripple_mv"]
    )
    assert correlations.where("pass_fail = 1").first().correlation == pytest.approx(
        1.0, abs=1e-12
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_quantiles_are_observed_values_within_rank_error(spark, folder, request):
    folder = request.getfixturevalue(folder)
    values = (
        pd.read_parquet(f"{folder}/test_run.parquet")
        .melt("test_type", MEASUREMENTS)
        .dropna()
    )
    groups = values.groupby(["test_type", "variable"]).value
    rows = monitoring.measurement_quantiles(spark, folder).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        ordered = np.sort(groups.get_group((row.test_type, row.metric)))
        size = len(ordered)
        rank_tolerance = 0.001 * len(ordered) + 1
        assert (row.readings, row.min_value, row.max_value) == (
            size,
            ordered[0],
            ordered[-1],
        )
        for name, level in process_control.QUANTILES.items():
            ranks = np.flatnonzero(ordered == row[name]) + 1
            assert np.abs(ranks - level * size).min() <= rank_tolerance


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_approx_distinct_unit_counts_are_close_to_exact_counts(spark, folder, request):
    folder = request.getfixturevalue(folder)
    runs = pd.read_parquet(f"{folder}/test_run.parquet")
    groups = runs.groupby(
        ["station_id", runs.start_ts.dt.to_period("M").dt.start_time.dt.date]
    )
    rows = collect_sorted_rows(monitoring.distinct_units_tested(spark, folder))
    units_by_station = {}
    for row, (key, monthly_runs) in zip(rows, groups, strict=True):
        units_by_station.setdefault(key[0], set()).update(monthly_runs.unit_serial)
        assert row[:3] == (*key, len(monthly_runs))
        expected = (monthly_runs.unit_serial.nunique(), len(units_by_station[key[0]]))
        assert row[3:] == pytest.approx(expected, rel=0.03, abs=2)

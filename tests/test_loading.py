"""Tests for CSV ingestion, incremental table updates and recovery from interrupted jobs.

The malformed lines are synthetic test data.
"""

import os
from datetime import UTC, date, datetime

import pytest

from faultlens import Tables
from faultlens.jobs import dashboard, incremental, refresh
from faultlens.plans import data_quality
from faultlens.schema import ALL_TABLES, BUILT_UNIT, STATION
from faultlens.sources.delivery import read_lines
from faultlens.sources.store import TableStore
from tests.factories import (
    BUILD_DATE,
    LOAD_TS,
    add_file,
    after_start,
    csv_line,
    failed_run,
    field_return,
    reading,
    run,
    station,
    unit,
    write_delivery,
    write_tables,
)
from tests.support import collect_rows, settings, collect_sorted_rows, stopping_at


def stored_rows(spark, folder):
    tables = Tables.open(spark, str(folder))
    return {
        table.name: collect_sorted_rows(tables[table].drop("created_utc"))
        for table in ALL_TABLES
    }


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    texts = [f"line {(n * 7919) % 1000}" if n % 50 else "" for n in range(1, 1_500)]
    (tmp_path / "station.csv").write_text("\r\n".join(["header", *texts]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(spark, str(tmp_path), STATION).select("line_no", "line_text")
    assert collect_sorted_rows(lines) == [
        (n, text) for n, text in enumerate(texts, start=2) if text
    ]


def test_reads_files_from_directory_named_after_warehouse_table(spark, tmp_path):
    (tmp_path / "dim_unit").mkdir()
    for name in ("b 1+1.csv", "ä%20.csv"):
        (tmp_path / "dim_unit" / name).write_text("\ufeffheader\nfirst\rpart\n")
    assert collect_sorted_rows(read_lines(spark, str(tmp_path), BUILT_UNIT)) == [
        ("built_unit", "dim_unit/b 1+1.csv", 2, "first\rpart"),
        ("built_unit", "dim_unit/ä%20.csv", 2, "first\rpart"),
    ]


def test_missing_input_file_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="linecard"):
        refresh.full_refresh(spark, str(tmp_path), str(tmp_path / "out"))


def test_refresh_assigns_keys_by_position_and_records_quarantine_reasons(
    spark, tmp_path
):
    delivery = write_delivery(
        tmp_path / "in",
        ending="\r\n",
        station=["broken", station(site=None)],
        built_unit=[
            unit(linecard_id=2),
            unit(operator_id="kept"),
            unit(operator_id="late"),
        ],
        test_run=[run(station_id=1), run(station_id=2), run(pass_fail=2, ber="NaN")],
        field_return=[field_return(unit_serial="u1")],
        burnin_telemetry=[reading(), reading()],
    )
    out = str(tmp_path / "out")
    summary = {
        row[0]: row[1:]
        for row in collect_rows(refresh.full_refresh(spark, delivery, out))
    }
    assert summary["test_run"] == (3, 1, 1, 1, 0, 2)
    assert summary["built_unit"] == (3, 1, 0, 1, 1, None)
    assert summary["burnin_telemetry"] == (2, 2, 0, 0, 0, 2)

    tables = Tables.open(spark, out)
    assert collect_rows(tables.station.select("station_id", "site")) == [(2, None)]
    assert tables.built_unit.first().operator_id == "kept"
    assert (
        len({row.created_utc for t in ALL_TABLES for row in tables[t].collect()}) == 1
    )
    for table in ALL_TABLES:
        assert ", ".join(map(" ".join, tables[table].dtypes)) == table.ddl
    quarantine = TableStore(spark, out).read("quarantine")
    assert collect_sorted_rows(quarantine.drop("table_name", "line_text")) == [
        ("built_unit.csv", 2, "orphaned", "linecard_id:reference"),
        ("built_unit.csv", 4, "duplicate", "unit_serial:unique"),
        ("field_return.csv", 2, "orphaned", "unit_serial:reference"),
        ("station.csv", 2, "malformed", "*:field_count"),
        ("test_run.csv", 2, "orphaned", "station_id:reference"),
        ("test_run.csv", 4, "malformed", "pass_fail:type ber:type"),
    ]


def test_rejected_or_interrupted_refresh_preserves_previous_load(spark, tmp_path):
    out = str(tmp_path / "out")
    clean = write_delivery(tmp_path / "clean", test_run=[run(), failed_run()])
    assert all(
        row.published for row in refresh.strict_refresh(spark, clean, out).collect()
    )
    before = stored_rows(spark, out)
    files = set((tmp_path / "out").rglob("*"))
    assert len(before["test_run"]) == 2

    dirty = write_delivery(tmp_path / "dirty", test_run=[run(), run(station_id=5)])
    assert not any(
        row.published for row in refresh.strict_refresh(spark, dirty, out).collect()
    )
    assert set((tmp_path / "out").rglob("*")) == files

    with stopping_at(TableStore, "commit"):
        refresh.full_refresh(spark, dirty, out)
    assert stored_rows(spark, out) == before

    refresh.full_refresh(spark, dirty, out)
    assert stored_rows(spark, out) == before | {"test_run": before["test_run"][:1]}


def test_pipeline_resumes_after_load_and_populates_dashboard(spark, tmp_path):
    runs = [
        failed_run(temp_c=90.0, failure_code="HOT"),
        failed_run(),
        run(),
        run(),
        run(),
    ]
    delivery = write_delivery(tmp_path / "in put", test_run=runs)
    out = str(tmp_path / "out")
    with stopping_at(dashboard, "dashboard_reports"):
        dashboard.files_to_dashboard(spark, delivery, out)
    headline = dashboard.files_to_dashboard(spark, delivery, out)
    assert collect_rows(headline) == [(60, 5, 0, 1, "HOT", 1, "HIGH_TEMP", 4)]
    assert TableStore(spark, f"{out}/tables").version == 1

    refreshed = dashboard.dashboard_refresh(spark, f"{out}/exports")
    assert collect_rows(refreshed) == [
        ("latest", 60.0, 5, 1, 40.0, "HOT", "L1", "HIGH_TEMP", None, None)
    ]

    write_delivery(tmp_path / "in put", test_run=runs[:1])
    assert (
        dashboard.files_to_dashboard(spark, delivery, out).first().total_test_runs == 1
    )


def test_previews_include_surrogate_keys_and_single_load_timestamp(spark, tmp_path):
    units = [unit("A"), "broken", unit("B")]
    returns = ["broken", field_return()]
    delivery = write_delivery(tmp_path, built_unit=units, field_return=returns)
    for file in tmp_path.iterdir():
        os.utime(file, (0, 0))
    started = datetime.now(UTC).replace(microsecond=0, tzinfo=None)
    (promoted,) = data_quality.promote_returns(spark, delivery).collect()
    first, second = data_quality.stamp_units(spark, delivery).collect()
    assert promoted.rma_id == 2 and first.created_utc == second.created_utc
    ended = datetime.now(UTC).replace(tzinfo=None)
    assert started <= promoted.created_utc <= first.created_utc <= ended
    assert first.created_utc.microsecond == 0
    assert (
        data_quality.stamp_units(spark, delivery, LOAD_TS).first().created_utc
        == LOAD_TS
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (incremental.upsert_units, "built_unit"),
        (incremental.append_test_runs, "test_run"),
    ],
)
def test_each_delivery_is_quarantined_once(spark, tmp_path, job, table):
    folder = write_tables(tmp_path / "in")
    out = str(tmp_path / "out")
    first, second = (
        write_delivery(tmp_path / name, **{table: ["bad", name]}) for name in "ab"
    )
    for delivery in (first, second, first):
        job(spark, folder, out, delivery_dir=delivery)
    quarantine = TableStore(spark, out).read(f"{table}_quarantine")
    assert sorted(row.line_text for row in quarantine.collect()) == [
        "a",
        "b",
        "bad",
        "bad",
    ]


def test_upsert_is_idempotent_and_preserves_load_timestamps(spark, tmp_path):
    folder = write_tables(tmp_path / "in", built_unit=[unit("A"), unit("B")])
    out = str(tmp_path / "out")
    changes = [
        unit("A", operator_id="E2"),
        unit("A", operator_id=None),
        unit("C"),
        "broken",
    ]
    delivery = write_delivery(tmp_path / "delivery", built_unit=changes)

    def run_upsert():
        merged = incremental.upsert_units(spark, folder, out, delivery_dir=delivery)
        return collect_sorted_rows(
            merged.select("unit_serial", "operator_id", "outcome")
        )

    assert run_upsert() == [
        ("A", None, "updated"),
        ("B", "E1", "unchanged"),
        ("C", "E1", "inserted"),
    ]
    after_first_upsert = collect_sorted_rows(Tables.open(spark, out).built_unit)
    assert [row[-1] == LOAD_TS for row in after_first_upsert] == [True, True, False]
    assert {outcome for _, _, outcome in run_upsert()} == {"unchanged"}
    assert collect_sorted_rows(Tables.open(spark, out).built_unit) == after_first_upsert
    assert TableStore(spark, out).read("built_unit_quarantine").count() == 1


def test_append_is_idempotent_across_reruns_and_interruptions(spark, tmp_path):
    folder = write_tables(tmp_path / "in", test_run=[run(test_run_id=40)])
    out = str(tmp_path / "out")
    later_run = run(start_ts=after_start(hours=1), humidity_pct=40.5)
    lines = [
        failed_run(),
        later_run,
        later_run,
        csv_line(STATION, station()),
        run(station_id=2),
    ]
    delivery = write_delivery(tmp_path / "delivery", test_run=lines)

    def run_append():
        new_runs = incremental.append_test_runs(
            spark, folder, out, delivery_dir=delivery
        )
        return collect_sorted_rows(new_runs.select("test_run_id", "line_no"))

    with stopping_at(TableStore, "commit"):
        run_append()
    assert run_append() == [(41, 3), (42, 6)]
    assert run_append() == []
    stored = Tables.open(spark, out).test_run.select("test_run_id", "humidity_pct")
    assert collect_sorted_rows(stored) == [(40, None), (41, 40.5), (42, None)]


def test_weekly_merge_is_idempotent_and_includes_late_arriving_runs(spark, tmp_path):
    units = [unit("U1"), unit("U2", build_date=date(2025, 3, 3))]
    runs = [run(), failed_run(unit_serial="U2", created_utc=datetime(2025, 3, 5))]
    out = str(tmp_path / "out")

    def run_merge(name):
        folder = write_tables(tmp_path / name, built_unit=units, test_run=runs)
        merged = incremental.merge_weekly_failure_rate(spark, folder, out)
        return [row[1:] for row in collect_sorted_rows(merged.drop("fail_rate_pct"))]

    assert run_merge("first") == [(1, 0, 1, "unchanged"), (1, 1, 0, "inserted")]
    assert run_merge("again") == [(1, 0, 1, "unchanged"), (1, 1, 1, "unchanged")]
    runs.append(failed_run(created_utc=datetime(2025, 4, 1)))
    with stopping_at(TableStore, "commit"):
        run_merge("stopped")
    assert run_merge("late") == [(2, 1, 1, "updated"), (1, 1, 1, "unchanged")]

    runs[:] = [row | {"created_utc": datetime(2025, 5, 1)} for row in runs]
    assert run_merge("refreshed") == [(2, 1, 0, "inserted"), (1, 1, 0, "inserted")]


def test_weekly_merge_reflects_late_arriving_and_corrected_units(spark, tmp_path):
    runs = [run(), failed_run(unit_serial="late")]
    out = str(tmp_path / "out")

    def run_merge(name, *units):
        folder = write_tables(tmp_path / name, built_unit=list(units), test_run=runs)
        merged = incremental.merge_weekly_failure_rate(spark, folder, out)
        return collect_sorted_rows(merged.drop("fail_rate_pct", "runs_before"))

    assert run_merge("first", unit()) == [(BUILD_DATE, 1, 0, "unchanged")]
    late_unit = unit("late", created_utc=datetime(2025, 4, 1))
    corrected_date = date(2025, 2, 3)
    assert run_merge("arrived", unit(), late_unit) == [(BUILD_DATE, 2, 1, "updated")]
    corrected = run_merge("corrected", unit(build_date=corrected_date), late_unit)
    assert [row[:3] for row in corrected] == [
        (BUILD_DATE, 1, 1),
        (corrected_date, 1, 0),
    ]


def test_weekly_merge_reads_only_new_run_files(spark, tmp_path):
    folder = tmp_path / "in"
    out = str(tmp_path / "out")

    def run_merge():
        merged = incremental.merge_weekly_failure_rate(spark, str(folder), out)
        return collect_rows(merged.select("test_runs", "fails", "runs_before"))

    add_file(folder, "built_unit", [unit()])
    old_file = add_file(
        folder, "test_run", [run(), run(), failed_run(unit_serial="late")]
    )
    assert run_merge() == [(2, 0, 2)]

    # Corrupt the processed file so a reread would fail, but preserve its size and mtime.
    content = old_file.read_bytes()
    original_stat = old_file.stat()
    old_file.write_bytes(bytes(len(content)))
    os.utime(old_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    add_file(folder, "test_run", [failed_run(created_utc=datetime(2025, 4, 1)), run()])
    add_file(folder, "built_unit", [unit("late")])
    assert run_merge() == [(5, 2, 2)]
    assert run_merge() == [(5, 2, 5)]

    old_file.write_bytes(content)
    os.utime(
        add_file(folder, "test_run", [failed_run(created_utc=datetime(2025, 5, 1))]),
        (1, 1),
    )
    assert run_merge() == [(6, 3, 5)]


def test_remove_reloaded_runs_leaves_no_duplicates(spark, awkward_dir, tmp_path):
    removed_count = incremental.remove_reloaded_runs(
        spark, awkward_dir, str(tmp_path)
    ).count()
    before, deduplicated = (
        Tables.open(spark, str(f)).test_run for f in (awkward_dir, tmp_path)
    )
    assert removed_count > 0
    assert deduplicated.dtypes == before.dtypes
    assert deduplicated.count() == before.count() - removed_count
    assert incremental.remove_reloaded_runs(spark, str(tmp_path)).isEmpty()

from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultlens.jobs import dashboard, reporting
from faultlens.plans import panels
from faultlens.session import (
    materialize,
    materialize_step,
    new_shared_folder,
    create_small_df,
)
from faultlens.sources import filesystem, reports
from faultlens.sources.store import TableStore
from tests.factories import export, failed_run, run, write_tables
from tests.support import read_csv_rows, collect_rows, settings, collect_sorted_rows

TRICKY_TEXT = st.text(
    [*"a ,\"\\\n\r\t#'", "\x00", "\ufeff", "\u2028", "温", "\U0001d518"]
)


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(TRICKY_TEXT, TRICKY_TEXT), min_size=40, max_size=80))
@example([("\r", "\r\n"), ('""', '"'), ("\\", '\\"'), (" ", "\n"), ("\x00", "a\r")])
def test_csv_round_trips_with_spark_and_external_reader(spark, tmp_path_factory, pairs):
    folder = tmp_path_factory.mktemp("csv")
    schema = "id int, a string, b string"
    rows = [(row_id, a, b) for row_id, (a, b) in enumerate(pairs)]
    read_back = reports.write_csv(
        create_small_df(spark, rows, schema), str(folder), "notes"
    )
    assert collect_sorted_rows(read_back) == [
        (row_id, a or None, b or None) for row_id, a, b in rows
    ]
    assert [
        (row["a"], row["b"]) for row in read_csv_rows(folder / "notes.csv")
    ] == pairs


def test_report_preserves_sort_order_across_part_files(spark, tmp_path):
    report = spark.range(1_000).orderBy(F.desc("id"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        reports.publish(report, str(tmp_path), "numbers")
    assert len(list((tmp_path / "numbers.parquet").glob("part-*"))) > 1
    exported = [int(row["id"]) for row in read_csv_rows(tmp_path / "numbers.csv")]
    assert exported == list(range(999, -1, -1))


def test_republishing_overwrites_only_reports(spark, tmp_path):
    folder = write_tables(
        tmp_path / "in", test_run=[failed_run(temp_c=60.0), run(temp_c=40.0)]
    )
    out = tmp_path / "out"
    reporting.publish_kpi_reports(spark, folder, str(out))
    (out / "notes.txt").write_text("someone else's file")
    reporting.publish_kpi_reports(spark, folder, str(out), temp_threshold=50.0)

    assert [
        list(row.values()) for row in read_csv_rows(out / "temperature_risk.csv")
    ] == [
        ["HIGH_TEMP", "1", "1", "100.00"],
        ["NORMAL_TEMP", "1", "0", "0.00"],
    ]
    assert collect_rows(spark.read.parquet(f"{out}/overall_yield.parquet")) == [
        (Decimal("50.00"), 2)
    ]
    (header_only_file,) = (out / "failure_pareto.csv").glob("part-*")
    assert header_only_file.read_text() == "failure_code,fail_count\n"
    assert (out / "notes.txt").exists()


def test_console_output_is_filtered_when_reading_exports(spark, tmp_path):
    # The console output is synthetic test data.
    lines = [
        "Changed database context to 'x'.",
        "Msg 1,2",
        "failure_code,fail_count",
        "---,---",
    ]
    (tmp_path / "plant 1").mkdir()
    (tmp_path / "plant 1" / "pareto.csv").write_text(
        "\r\n".join([*lines, " A,5", "", "(1 rows)"])
    )
    assert collect_rows(panels.pareto_panel(spark, str(tmp_path))) == [
        ("plant 1", 5, "A", 5)
    ]


def test_scorecards_missing_required_columns_are_reported(spark, tmp_path):
    files = [
        export("scorecard", "lift_ratio,driver\n.5,A\n2,B", "good"),
        export("scorecard", "driver,lift\nA,1", "renamed"),
    ]
    folder = write_tables(tmp_path / "in", export_file=files)
    ranked = dashboard.rank_exported_drivers(spark, folder, str(tmp_path))
    assert collect_sorted_rows(ranked) == [("good", 1, "B", 2.0), ("good", 2, "A", 0.5)]
    (invalid_scorecard,) = read_csv_rows(tmp_path / "unusable_scorecards.csv")
    assert list(invalid_scorecard.values()) == [
        "renamed/scorecard.csv",
        "renamed",
        "lift_ratio",
    ]


def test_store_commits_tables_atomically(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace_all({"a": spark.range(1), "b": spark.range(2)})
    store.append("a", spark.range(5, 6))
    assert "a" not in TableStore(spark, str(tmp_path))
    store.commit(source="first")

    reopened = TableStore(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read("a")) == [(0,), (5,)]
    assert reopened.marks == {"source": "first"}


def test_store_rejects_conflicting_commit(spark, tmp_path):
    first = TableStore(spark, str(tmp_path))
    second = TableStore(spark, str(tmp_path))
    first.commit(writer=1)
    with pytest.raises(FileExistsError):
        second.commit(writer=2)
    assert TableStore(spark, str(tmp_path)).marks == {"writer": 1}


def test_scratch_folders_are_under_checkpoint_dir(spark):
    first = new_shared_folder(spark, "x")
    second = new_shared_folder(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_materialize_step_cleans_up_only_its_own_scratch_folders(spark, tmp_path):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    input_df = materialize(spark.range(3))
    before = set(root.iterdir())
    result = materialize_step(
        spark, lambda: materialize(materialize(input_df).union(input_df))
    )
    assert len(set(root.iterdir()) ^ before) == 1 and (
        result.count(),
        input_df.count(),
    ) == (6, 3)
    filesystem.free_scratch_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_zero_byte_file_still_produces_row_for_its_snapshot(spark, tmp_path):
    for snapshot, text in {"full": "98.5,200", "bare ä+1": ""}.items():
        (tmp_path / snapshot).mkdir()
        (tmp_path / snapshot / "overview.csv").write_text(text)
    assert collect_sorted_rows(panels.overview_panel(spark, str(tmp_path))) == [
        ("bare ä+1", None, None, "no_pair"),
        ("full", 98.5, 200, "ok"),
    ]
    headlines = collect_sorted_rows(dashboard.dashboard_refresh(spark, str(tmp_path)))
    assert [row[:4] for row in headlines] == [
        ("bare ä+1", None, None, 0),
        ("full", 98.5, 200, 0),
    ]

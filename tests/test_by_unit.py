"""Tests for tables clustered by unit: on-disk sort order, unit lookups and bucketed joins."""

import random
import shutil
from datetime import datetime
from itertools import pairwise
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from faultlens import Tables, cli
from faultlens.jobs import by_unit, incremental, refresh
from faultlens.operators import ordering
from faultlens.operators.layout import get_unit_sort_columns
from faultlens.plans import data_quality, root_cause
from faultlens.schema import EVENT_TABLES, TEST_RUN
from faultlens.session import materialize, create_small_df
from faultlens.sources.store import TableStore
from tests import factories as make
from tests.support import (
    NO_COALESCE,
    collect_rows,
    get_scan_row_counts,
    settings,
    get_shuffle_metrics,
    collect_sorted_rows,
    stopping_at,
)

ROW_GROUP = 100
SMALL_ROW_GROUPS = NO_COALESCE | {"parquet.block.row.count.limit": str(ROW_GROUP)}


def parquet_files(df) -> list[pq.ParquetFile]:
    return [
        pq.ParquetFile(unquote(urlsplit(uri).path)) for uri in sorted(df.inputFiles())
    ]


def serial_ranges(df) -> list[tuple[str, str]]:
    """Return the min and max ``unit_serial`` of each row group from the Parquet statistics."""
    column_index = df.columns.index("unit_serial")
    row_groups = [
        f.metadata.row_group(n)
        for f in parquet_files(df)
        for n in range(f.num_row_groups)
    ]
    return [
        (stats.min, stats.max)
        for stats in (group.column(column_index).statistics for group in row_groups)
    ]


def assert_clustered(tables: Tables) -> None:
    for table in EVENT_TABLES:
        assert all(
            prev[1] <= curr[0] for prev, curr in pairwise(serial_ranges(tables[table]))
        )
        for file in parquet_files(tables[table]):
            sort_keys = list(
                zip(*file.read(get_unit_sort_columns(table)).to_pydict().values())
            )
            assert sort_keys == sorted(sort_keys)
    assert (
        len(serial_ranges(tables.test_run)) > len(parquet_files(tables.test_run)) == 8
    )


@pytest.fixture(scope="module")
def stored(spark, sample_dir, tmp_path_factory) -> tuple[str, list[tuple]]:
    """Write the sample clustered by unit and return the directory and the full sorted timeline."""
    output_dir = str(tmp_path_factory.mktemp("time line"))
    with settings(spark, SMALL_ROW_GROUPS):
        return output_dir, collect_sorted_rows(
            by_unit.unit_timeline(spark, sample_dir, output_dir)
        )


@pytest.fixture(scope="module")
def bucketed_dir(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("plant's buckets"))
    by_unit.bucket_by_unit(spark, awkward_dir, output_dir, buckets=8)
    return output_dir


@pytest.fixture(scope="module")
def whole_plant_in_buckets(spark, awkward_dir, tmp_path_factory) -> str:
    data_dir = str(
        shutil.copytree(awkward_dir, tmp_path_factory.mktemp("plant") / "tables")
    )
    by_unit.bucket_by_unit(spark, data_dir, data_dir, buckets=8)
    return data_dir


def test_full_refresh_sorts_events_by_unit_and_time(spark, sample_dir, tmp_path):
    with settings(spark, SMALL_ROW_GROUPS):
        refresh.full_refresh(spark, sample_dir, str(tmp_path))
    tables = Tables.open(spark, str(tmp_path))
    assert_clustered(tables)
    serial = serial_ranges(tables.test_run)[1][0]
    fetched = by_unit.fetch_records(spark, str(tmp_path), [serial]).test_run
    assert not fetched.isEmpty()
    assert (
        get_scan_row_counts(fetched)[0] <= 2 * ROW_GROUP < tables.test_run.count() / 5
    )


def test_event_tables_are_clustered_and_keep_all_distinct_rows(
    spark, sample_dir, stored
):
    source = Tables.open(spark, sample_dir)
    written = Tables.open(spark, stored[0])
    assert_clustered(written)
    for table in EVENT_TABLES:
        assert collect_sorted_rows(written[table]) == collect_sorted_rows(
            source[table].distinct()
        )


def test_fetch_units_matches_filtered_timeline(spark, stored):
    data_dir, timeline = stored
    all_serials = sorted({row[0] for row in timeline})
    hot_serial = max(timeline, key=lambda row: row[1])[0]
    selected = [
        hot_serial,
        all_serials[0],
        all_serials[-1],
        *random.Random(1).sample(all_serials, 20),
        all_serials[5].lower(),
    ]
    for serials in (selected + selected, ["no such unit", "\U0001d518"], []):
        fetched = collect_rows(by_unit.fetch_units(spark, data_dir, serials))
        assert fetched == [row for row in timeline if row[0] in serials]


@pytest.mark.parametrize("pushed_serials", [by_unit.PUSHED_SERIALS, 10])
def test_fetch_by_dataframe_returns_same_rows_above_and_below_pushdown_limit(
    spark, stored, without_broadcast, monkeypatch, pushed_serials
):
    monkeypatch.setattr(by_unit, "PUSHED_SERIALS", pushed_serials)
    data_dir, timeline = stored
    hot_serial = max(timeline, key=lambda row: row[1])[0]
    selected = [
        hot_serial,
        *sorted({row[0] for row in timeline})[::40],
        None,
        "no such unit",
    ]
    serials_df = create_small_df(
        spark, enumerate(selected + selected), "rank int, unit_serial string"
    )
    fetched = collect_rows(by_unit.fetch_units(spark, data_dir, serials_df))
    assert fetched == [row for row in timeline if row[0] in selected]
    runs = by_unit.fetch_records(spark, data_dir, serials_df).test_run
    assert (
        sum(s.rows for s in get_shuffle_metrics(runs) if "test_run_id" in s.columns)
        < 1.2 * runs.count()
    )
    assert by_unit.fetch_units(spark, data_dir, serials_df.limit(0)).isEmpty()


def test_cli_requires_either_serials_or_table_but_not_both(
    spark, stored, tmp_path, shared_session
):
    (data_dir, timeline), serials_path = stored, str(tmp_path / "hold")
    create_small_df(spark, [timeline[0][:1]], "unit_serial string").write.parquet(
        serials_path
    )
    command = [
        "fetch_units",
        "--input",
        data_dir,
        "--output",
        str(tmp_path),
        "--show",
        "0",
    ]
    assert cli.main([*command, "--listed-in", serials_path]) == 0
    written = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "fetch_units.parquet"))
    )
    assert written == [row for row in timeline if row[0] == timeline[0][0]]
    for invalid_args in ([], ["--listed-in", serials_path, "U1"]):
        with pytest.raises(SystemExit):
            cli.main([*command, *invalid_args])


def test_fetching_typical_unit_reads_one_file_and_prunes_row_groups(spark, stored):
    data_dir, _ = stored
    runs = Tables.open(spark, data_dir).test_run
    fetched = by_unit.fetch_records(
        spark, data_dir, [serial_ranges(runs)[3][0]]
    ).test_run
    assert len(fetched.inputFiles()) == 1 and fetched.columns == runs.columns
    assert (
        0
        < get_scan_row_counts(fetched)[0]
        < fetched.count() + 2 * ROW_GROUP
        < runs.count() / 20
    )


def test_timeline_breaks_ties_by_table_and_key_and_is_idempotent(
    spark, tmp_path, shared_session, capsys
):
    midnight = make.after_start(hours=16)
    reading = make.reading(telemetry_id=9, ts=midnight)
    input_dir = make.write_tables(
        tmp_path / "in",
        test_run=[make.failed_run(test_run_id=n, start_ts=midnight) for n in (2, 1)],
        burnin_telemetry=[
            reading,
            reading,
            make.reading(telemetry_id=3, unit_serial="u1"),
        ],
        field_return=[make.field_return(rma_id=5, days=2)],
    )
    expected = [
        ("U1", 1, midnight, "burnin_telemetry", 9, None, None, 60.0),
        ("U1", 2, midnight, "field_return", 5, "NO_LINK", None, None),
        ("U1", 3, midnight, "test_run", 1, "ICT", 0, 55.0),
        ("U1", 4, midnight, "test_run", 2, "ICT", 0, 55.0),
        ("u1", 1, make.START_TS, "burnin_telemetry", 3, None, None, 60.0),
    ]
    output_dir = str(tmp_path / "out")
    assert (
        collect_sorted_rows(by_unit.unit_timeline(spark, input_dir, output_dir))
        == expected
    )
    with stopping_at(TableStore, "commit"):
        by_unit.unit_timeline(spark, make.write_tables(tmp_path / "empty"), output_dir)
    assert (
        collect_sorted_rows(by_unit.unit_timeline(spark, output_dir, output_dir))
        == expected
    )
    assert cli.main(["fetch_units", "--input", output_dir, "U1"]) == 0
    assert "NO_LINK" in capsys.readouterr().out


def test_fetch_records_includes_appended_runs(spark, tmp_path):
    input_dir = make.write_tables(tmp_path / "in", test_run=[make.run()])
    output_dir = str(tmp_path / "out")
    by_unit.unit_timeline(spark, input_dir, output_dir)
    delivery = make.write_delivery(
        tmp_path / "new", test_run=[make.run(unit_serial="Z")]
    )
    incremental.append_test_runs(spark, input_dir, output_dir, delivery)
    fetched = by_unit.fetch_records(spark, output_dir, ["U1", "Z"]).test_run
    assert collect_sorted_rows(fetched.select("unit_serial")) == [("U1",), ("Z",)]


def test_row_numbering_splits_skewed_group_across_partitions_in_one_shuffle(spark):
    group_expr = "if(id % 3 = 0, -1, id div 30) AS unit"
    df = materialize(spark.range(300_000).selectExpr("id", group_expr, "0 AS second"))
    with settings(spark, NO_COALESCE):
        numbered_df = ordering.with_row_numbers(df, "number", "unit", ["second", "id"])
        result_df = numbered_df.withColumn("task", F.spark_partition_id())
        assert [
            shuffle.rows
            for shuffle in get_shuffle_metrics(result_df)
            if shuffle.rows > 1_000
        ] == [300_000]
        actual = result_df.toPandas().sort_values("id")
    assert (actual.number == actual.groupby("unit").cumcount() + 1).all()
    assert actual.task.value_counts().max() < 1.5 * 300_000 / 8


@pytest.mark.parametrize("scope", [(), (TEST_RUN,), (None, datetime(2025, 3, 1))])
def test_bucketed_foreign_key_check_matches_unbucketed(
    spark, awkward_dir, whole_plant_in_buckets, without_broadcast, scope
):
    actual = data_quality.check_foreign_keys(spark, whole_plant_in_buckets, *scope)
    expected = data_quality.check_foreign_keys(spark, awkward_dir, *scope)
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_bucketed_foreign_key_check_shuffles_only_orphan_keys_and_counts_hot_key_once(
    spark, tmp_path, without_broadcast
):
    units = [make.unit(f"U{n}") for n in range(1_000)]
    serials = [*(unit["unit_serial"] for unit in units), *["lost"] * 500, "u1"]
    runs = [
        make.run(test_run_id=n, unit_serial=serial) for n, serial in enumerate(serials)
    ]
    plant = make.minimal_plant() | {"built_unit": units, "test_run": runs}
    data_dir = make.write_tables(tmp_path, **plant)
    by_unit.bucket_by_unit(spark, data_dir, data_dir, buckets=8)
    result_df = data_quality.check_foreign_keys(spark, data_dir)
    assert ("test_run", "unit_serial", 1_501, 501, 2) in collect_rows(result_df)
    assert sum(shuffle.rows for shuffle in get_shuffle_metrics(result_df)) < 100


def test_bucketing_spreads_hot_key_and_preserves_rows(spark, awkward_dir, bucketed_dir):
    source = Tables.open(spark, awkward_dir)
    bucketed = Tables.open(spark, bucketed_dir)
    buckets = [file.read().to_pandas() for file in parquet_files(bucketed.test_run)]
    hot_key_counts = [(bucket.unit_serial == "U0").sum() for bucket in buckets]
    assert len(buckets) == 8 and max(hot_key_counts) < sum(hot_key_counts) / 4
    assert all(
        bucket.equals(bucket.sort_values(get_unit_sort_columns(TEST_RUN)))
        for bucket in buckets
    )
    assert collect_sorted_rows(bucketed.test_run) == collect_sorted_rows(
        source.test_run
    )
    assert collect_sorted_rows(bucketed.built_unit) == collect_sorted_rows(
        source.built_unit
    )
    assert not spark.catalog.listTables(pattern="faultlens_*")


def test_incremental_updates_preserve_bucketing(spark, tmp_path, without_broadcast):
    def join_without_shuffle() -> list[tuple]:
        runs = root_cause.enrich_runs(spark, output_dir).select(
            "test_run_id", "unit_serial", "lot_code"
        )
        assert not get_shuffle_metrics(runs)
        return collect_sorted_rows(runs)

    lots = [make.lot(1), make.lot(2, lot_code="L2")]
    output_dir = str(tmp_path / "out")
    initial_dir = make.write_delivery(
        tmp_path / "first", supplier_lot=lots, test_run=[make.run()] * 2
    )
    refresh.full_refresh(spark, initial_dir, output_dir, buckets=4)
    assert join_without_shuffle() == [(1, "U1", "L1"), (2, "U1", "L1")]

    updates_dir = make.write_delivery(
        tmp_path / "later",
        built_unit=[make.unit(supplier_lot_id=2), make.unit("U2")],
        test_run=[make.run(unit_serial="U2"), make.run(test_type="BURNIN")],
    )
    incremental.append_test_runs(spark, output_dir, output_dir, updates_dir)
    incremental.upsert_units(spark, output_dir, output_dir, updates_dir)
    assert join_without_shuffle() == [
        (1, "U1", "L2"),
        (2, "U1", "L2"),
        (3, "U2", "L1"),
        (4, "U1", "L2"),
    ]
    incremental.remove_reloaded_runs(spark, output_dir, output_dir)
    assert join_without_shuffle() == [(1, "U1", "L2"), (3, "U2", "L1"), (4, "U1", "L2")]


def test_bucketed_join_is_skipped_after_unbucketed_overwrite_of_units(spark, tmp_path):
    data_dir = make.write_tables(
        tmp_path, **make.minimal_plant(), test_run=[make.run()]
    )
    assert by_unit.bucket_by_unit(spark, data_dir, data_dir).count() == 1
    store = TableStore(spark, data_dir)
    store.replace("built_unit", store.read("built_unit").limit(0))
    store.commit()
    assert root_cause.enrich_runs(spark, data_dir).isEmpty()

"""Tests for surrogate key assignment using bitmap ranks over a delivery's line numbers."""

import random

import pytest
from pyspark.sql import functions as F

from faultlens.operators import loading, numbering
from faultlens.session import materialize, create_small_df
from tests.support import collect_rows, get_shuffle_metrics, collect_sorted_rows

LINES_PER_SLICE = 2**numbering.SLICE_BITS
LINE_POSITION_SCHEMA = "table_name string, file_name string, line_no bigint"


def make_lines_df(line_numbers):
    position_exprs = "'test_run' AS table_name", "'a.csv' AS file_name", "id AS line_no"
    return materialize(line_numbers.selectExpr(*position_exprs))


def test_keys_match_sort_order_for_all_gap_patterns(spark):
    rng = random.Random(1)
    edges = [
        edge + offset
        for edge in (64, 4_096, LINES_PER_SLICE, 2**40)
        for offset in (-1, 0, 1)
    ]
    files = {
        "whole": range(2, 9_000),
        "one line": [LINES_PER_SLICE - 1],
        "edges only": edges,
        "without edges": [n for n in range(2, 5_000) if n not in edges],
        "whole words missing": [
            n for n in range(LINES_PER_SLICE - 9_000, 270_000) if n // 64 % 5
        ],
        "every second": range(3, 10_000, 2),
        "sparse": rng.sample(range(3 * LINES_PER_SLICE), 2_000),
        "Ümlaut": rng.sample(range(10_000), 9_900),
    }
    rows = [
        (table, name, n)
        for table in "ab"
        for name, line_nos in files.items()
        for n in line_nos
    ]
    expected = [(*row, i % (len(rows) // 2) + 1) for i, row in enumerate(sorted(rows))]
    rng.shuffle(rows)
    assert (
        collect_sorted_rows(
            loading.assign_keys(create_small_df(spark, rows, LINE_POSITION_SCHEMA))
        )
        == expected
    )


@pytest.mark.parametrize("step", [1, 2])
def test_single_partition_shuffle_has_one_count_per_slice(spark, step):
    lines = make_lines_df(spark.range(0, 8 * LINES_PER_SLICE, step))
    shuffles = get_shuffle_metrics(numbering.build_slice_index(lines))
    (global_shuffle,) = (
        shuffle for shuffle in shuffles if "file_name" not in shuffle.partitioning
    )
    assert global_shuffle.rows == 8 and global_shuffle.n_bytes < 8 * 100
    assert max(shuffle.rows for shuffle in shuffles) <= 8 * LINES_PER_SLICE / 64 + 100
    assert (
        loading.assign_keys(lines).filter(f"row_key <> line_no / {step} + 1").isEmpty()
    )


def test_slice_stores_bitmap_runs_only_when_lines_have_gaps(spark):
    lines = make_lines_df(
        spark.range(2, 2 * LINES_PER_SLICE).filter(f"id <> {LINES_PER_SLICE + 1_000}")
    )
    run_count = F.size(F.flatten(F.map_values("bitmap")["runs"]))
    index = materialize(numbering.build_slice_index(lines)).orderBy("slice")
    assert collect_rows(index.select(run_count)) == [(None,), (64 + 2,)]

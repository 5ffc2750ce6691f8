"""Tests for distributed listing and reading of small files in nested directories."""

import pytest
from pyspark.errors import PythonException

from faultlens.plans import panels
from faultlens.sources import filesystem, small_files
from faultlens.sources.console_exports import read_exports
from tests.support import final_plan, get_shuffle_metrics, collect_sorted_rows

INCLUDED_FILES = {
    "top.csv": b"1",
    "a b+c%20ä/empty.csv": b"",
    "year/month/day/deep.csv": b"\xff\x00",
    "spark.csv/part-0.csv": b"2",
}
EXCLUDED_FILES = [
    "notes.txt",
    ".hidden.csv",
    "_replaced-1/old.csv",
    "spark.csv/_SUCCESS",
]


def write_files(root_dir, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_bytes(content)
    return str(root_dir)


@pytest.fixture(params=["arrow", "hadoop"])
def tree(request, spark, tmp_path) -> str:
    """Return a test directory as a local path or as a ViewFS URI, which only Hadoop can read."""
    root_dir = write_files(
        tmp_path / "the tree", INCLUDED_FILES | dict.fromkeys(EXCLUDED_FILES, b"x")
    )
    (tmp_path / "the tree" / "no files").mkdir()
    if request.param == "arrow":
        return root_dir
    mount_key = "fs.viewfs.mounttable.exports.link./mount"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    return "viewfs://exports/mount/the tree"


def test_reads_one_row_per_visible_file_including_empty_files(spark, tree):
    root = filesystem.qualify_path(spark, tree)
    actual = collect_sorted_rows(small_files.read_small_files(spark, tree, ".csv"))
    assert actual == sorted(
        (f"{root}/{name}", content) for name, content in INCLUDED_FILES.items()
    )


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert read_exports(spark, str(tmp_path)).isEmpty()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        read_exports(spark, str(tmp_path / "missing"))


def test_file_listing_is_not_collected_and_only_requested_report_is_read(
    spark, tmp_path
):
    names = (
        f"s{n}/{report}.csv"
        for n in range(500)
        for report in ("overview", "pareto", "lots")
    )
    panel_df = panels.overview_panel(
        spark, write_files(tmp_path, dict.fromkeys(names, b""))
    )
    assert not any(path.endswith(".csv") for path in panel_df.inputFiles())
    assert "LocalTableScan" not in final_plan(panel_df)
    (paths_shuffle,) = get_shuffle_metrics(panel_df)
    assert (paths_shuffle.columns, paths_shuffle.rows) == (["path"], 500)
    assert panel_df.filter("status = 'no_pair'").count() == 500

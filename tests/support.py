"""Test helpers for comparing results with DuckDB, inspecting plans and files, and interrupting jobs."""

import csv
import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def check_selected_queries(
    request: pytest.FixtureRequest, check: Callable
) -> dict[object, Future]:
    """Run ``check`` on the ``query`` parameter of every selected test that uses the calling fixture.

    Planning dominates the runtime of small queries, so the checks run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(5) as pool:
        return {query: pool.submit(check, query) for query in queries}


def run_duckdb_query(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, in the order Spark returns them."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(collect_rows(df), key=_sort_key)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str | Path, ordered: bool = False
) -> None:
    columns, expected = run_duckdb_query(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected, ordered)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows match in type and value, with a relative tolerance of 1e-9 for doubles."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_csv_rows(csv_dir: Path) -> list[dict[str, str]]:
    """Read the CSV part files in ``csv_dir`` in filename order, without using Spark."""
    rows = []
    for path in sorted(csv_dir.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@contextmanager
def stopping_at(owner: object, step: str) -> Iterator[None]:
    """Patch ``step`` on ``owner`` to raise ``InterruptedError`` and assert that the block raises it."""

    def interrupt(*args, **kwargs):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, interrupt)
        yield


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class ShuffleMetrics(NamedTuple):
    """Partitioning, columns, row count and data size of an executed shuffle exchange."""

    partitioning: str
    columns: list[str]
    rows: int
    n_bytes: int


def get_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    return [
        ShuffleMetrics(
            node.outputPartitioning().toString(),
            list(node.schema().fieldNames()),
            *(
                node.longMetric(name).value()
                for name in ("shuffleRecordsWritten", "dataSize")
            ),
        )
        for node in _plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]


def get_scan_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the output row count of each scan."""
    scans = (node for node in _plan_nodes(df) if node.nodeName().startswith("Scan"))
    return [scan.longMetric("numOutputRows").value() for scan in scans]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session config values, restoring the originals on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _plan_nodes(df: DataFrame) -> Iterator:
    df.toArrow()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            yield node
            stack += map(node.children().apply, range(node.children().size()))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        abs_tol = 0.0 if min(abs(got), abs(wanted)) > 1e-14 else 1e-14
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=abs_tol)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return type(got) is type(wanted) and got == wanted


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares doubles last, so rounding errors do not change the order."""
    exact_keys = [(0, "") if v is None or isinstance(v, float) else (1, v) for v in row]
    return exact_keys, [v if isinstance(v, float) else 0.0 for v in row]

"""Spark session setup and utilities for materialization, caching and concurrency."""

import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultlens.sources import filesystem

T = TypeVar("T")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SCRATCH_DIR_ENV_VAR = "FAULTLENS_SCRATCH_DIR"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of each column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_library = WeakSet()
_ship_library_lock = threading.Lock()
_step_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_of_step")


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("faultlens")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


def shared_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may do without the setting. It then uses the folder that the environment
    names in ``FAULTLENS_SCRATCH_DIR``, or else one in its warehouse.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        default_root = f"{spark.conf.get('spark.sql.warehouse.dir')}/faultlens"
        root = os.environ.get(SCRATCH_DIR_ENV_VAR) or default_root
    return root.rstrip("/")


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``shared_root`` for a job with no explicit output path."""
    return f"{shared_root(spark)}/{filesystem.unique_name(prefix)}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under ``shared_root`` and return its URI.

    It is deleted when the enclosing ``materialize_step`` completes, or else on application exit.
    """
    folder = filesystem.make_scratch_folder(spark, shared_root(spark))
    _step_scratch_folders.get([]).append(folder)
    return folder


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is reliable only for stored data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a shared scratch folder as Parquet and read it back.

    The data survives executor loss and gives downstream joins accurate size statistics. It is
    deleted on application exit.
    """
    spark = df.sparkSession
    path = f"{new_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step``, then delete the scratch folders the step created."""
    path = f"{new_scratch_folder(spark)}/rows"
    scratch_folders = []
    token = _step_scratch_folders.set(scratch_folders)
    try:
        result = step()
        result.write.parquet(path)
    finally:
        _step_scratch_folders.reset(token)
    for folder in scratch_folders:
        filesystem.free_scratch_folder(spark, folder)
    return spark.read.schema(result.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    package_dir = Path(__file__).parent
    context = spark.sparkContext
    with _ship_library_lock:
        if context in _contexts_with_library:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder = filesystem.make_scratch_folder(spark, shared_root(spark))
        path = f"{folder}/{filesystem.unique_name(package_dir.name)}.zip"
        filesystem.create_file(spark, path, zip_buffer.getvalue())
        context.addPyFile(path)
        _contexts_with_library.add(context)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame held in the JVM, so reading it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def concurrently(spark: SparkSession, threads: int) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits calls to a thread pool, and wait for all calls on exit."""
    with ThreadPoolExecutor(threads) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small stages don't leave the cluster idle.

    Returns results in input order, or raises the first error after all actions have finished.
    """
    with concurrently(spark, MAX_CONCURRENT_ACTIONS) as submit:
        futures = list(map(submit, actions))
    return [future.result() for future in futures]

"""Read a directory tree with a large number of small files, one row per file.

Spark's built-in readers collect the full listing on the driver and skip zero-byte files. This
module lists the tree on the executors, one level at a time, and keeps the listing as a DataFrame.
A file is opened only if the query selects its content and its row passes the path filters.
"""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.parsing import decode_path
from faultlens.operators.sets import union_by_name
from faultlens.session import (
    materialize,
    ship_library,
    shuffle_partitions,
    create_small_df,
)
from faultlens.sources import filesystem, task_files

T = TypeVar("T")

# Remote storage has high latency, so each task issues several requests concurrently.
MAX_CONCURRENT_REQUESTS = 16
PATHS_PER_BATCH = 256
HIDDEN_PREFIXES = (".", "_")
ENTRY_SCHEMA = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})


def read_small_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Recursively read the ``path`` and binary ``content`` of every file ending in ``suffix``.

    As elsewhere in Spark, files and folders whose names start with a dot or an underscore are
    ignored. Raises if the folder is missing. File systems that only have a Hadoop client fall back
    to Spark's own listing in the JVM.
    """
    root = filesystem.qualify_path(spark, folder)
    if not task_files.has_arrow_scheme(root):
        return _read_through_hadoop(spark, root, suffix)

    @F.arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for results in _map_paths_concurrently(root, batches, _read_bytes):
            yield pa.array([content for _, content in results], pa.binary())

    files = list_files(spark, root).filter(F.col("path").endswith(suffix))
    return _spread(files).withColumn("content", read_content("path"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot with the ``path`` of every non-hidden file under a folder, recursively."""
    ship_library(spark)
    root = filesystem.qualify_path(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in _map_paths_concurrently(
            root, (batch["path"] for batch in batches), _list_visible_entries
        ):
            rows = [
                {"path": f"{parent}/{entry.base_name}", "is_folder": not entry.is_file}
                for parent, entries in results
                for entry in entries
            ]
            yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)

    pending_folders = create_small_df(spark, [[root]], "path string")
    file_dfs = []
    while not pending_folders.isEmpty():
        listing = _spread(pending_folders).mapInArrow(
            list_entries, "path string, is_folder boolean"
        )
        level_entries = materialize(listing)
        file_dfs.append(level_entries.filter(~F.col("is_folder")).select("path"))
        pending_folders = level_entries.filter("is_folder").select("path")
    return union_by_name(file_dfs)


def _spread(paths: DataFrame) -> DataFrame:
    """Repartition by path into a fixed number of partitions.

    Path rows are small but trigger slow I/O, so partitions must not be sized by bytes.
    """
    return paths.repartition(shuffle_partitions(paths.sparkSession), "path")


def _map_paths_concurrently(
    root: str, batches: Iterable[pa.Array], func: Callable[[fs.FileSystem, str], T]
) -> Iterator[list[tuple[str, T]]]:
    """Apply ``func`` to each path under ``root``, yielding batches of (path, result) in order."""
    store, base_path = task_files.open_store(root)
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        for batch in batches:
            for start in range(0, len(batch), PATHS_PER_BATCH):
                paths = batch[start : start + PATHS_PER_BATCH].to_pylist()
                results = pool.map(
                    lambda path: func(store, base_path + path[len(root) :]), paths
                )
                yield list(zip(paths, results))


def _list_visible_entries(store: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    types = fs.FileType.File, fs.FileType.Directory
    entries = store.get_file_info(fs.FileSelector(folder))
    return [
        e
        for e in entries
        if e.type in types and not e.base_name.startswith(HIDDEN_PREFIXES)
    ]


def _read_bytes(store: fs.FileSystem, path: str) -> bytes:
    with store.open_input_stream(path, compression=None) as file:
        return file.read()


def _read_through_hadoop(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
    files = reader.load(folder, "binaryFile")
    non_empty = files.select("path", "content")
    # Spark lists zero-byte files but does not scan them. Normalize the listed URIs to scan paths.
    normalized_path = F.regexp_replace(decode_path("uri"), "^([^/]+)///", "$1/").alias(
        "path"
    )
    empty = (
        filesystem.input_files(files)
        .select(normalized_path)
        .join(non_empty, "path", "left_anti")
    )
    return non_empty.union(empty.withColumn("content", F.lit(b"")))

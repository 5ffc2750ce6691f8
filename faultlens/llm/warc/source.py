"""The ``warc`` data source.

The reader packs whole files into partitions. Filters on header columns are pushed down to the scan,
which parses each record's header first and reads its block only if the record matches and a
selected column requires it. The writer stages hidden files and renames them only after all tasks
succeed, so failed or retried attempts never produce duplicate records. A pending marker hides the
files until all are renamed, which makes the commit atomic. Paths are resolved by ``pyarrow.fs``.
"""

import io
import itertools
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from faultlens.llm.warc import records
from faultlens.session import ship_library
from faultlens.sources import filesystem
from faultlens.sources.task_files import open_store

FORMAT = "warc"
SUFFIXES = (".warc", ".warc.gz")
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 4 << 20
BATCH_ROWS = 4_096
PENDING_PREFIX = "_pending-"

# Columns that each map to a single WARC header. The two page ids are extension fields.
COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_target_uri": "WARC-Refers-To-Target-URI",
    "page_id": "Page-ID",
    "refers_to_page_id": "Refers-To-Page-ID",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
INTEGER_COLUMNS = ("page_id", "refers_to_page_id", "content_length")
BLOCK_COLUMNS = ("http_status", "http_headers", "payload")
SCHEMA = StructType(
    [
        *(
            StructField(n, LongType() if n in INTEGER_COLUMNS else StringType())
            for n in COLUMN_TO_HEADER
        ),
        StructField("headers", MapType(StringType(), StringType())),
        StructField("file", StringType()),
        StructField("http_status", LongType()),
        StructField("http_headers", MapType(StringType(), StringType())),
        StructField("payload", BinaryType()),
    ]
)

COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(SCHEMA.names),
    where: Column | str | None = None,
) -> DataFrame:
    """Read the given ``SCHEMA`` columns from a WARC file, or from all archives under a directory.

    Predicates on header columns in ``where`` are pushed down to the scan. Filters applied later are
    not, and Spark does not prune columns for Python data sources, so specify both here.

    ``payload`` is the raw message body for HTTP records and the entire block for all others.
    Missing headers and invalid integer values become null. A truncated or malformed file fails the
    read.
    """
    register(spark)
    df = spark.read.load(
        filesystem.qualify_path(spark, path),
        FORMAT,
        StructType([SCHEMA[name] for name in columns]),
        minPartitions=spark.sparkContext.defaultParallelism,
        pushFilters=where is not None,
    )
    # Spark never pushes a filter past a non-deterministic one, so every query gets the same scan.
    return df if where is None else df.where(where).where(F.spark_partition_id() >= 0)


def write_warc(
    df: DataFrame,
    directory: str,
    compress: bool = True,
    file_bytes: int = PARTITION_BYTES,
) -> None:
    """Append one record per row to a directory, rolling over files at about ``file_bytes``.

    ``df`` needs a binary ``block`` column (null is written as empty) and may include any columns
    in ``COLUMN_TO_HEADER``.
    """
    spark = df.sparkSession
    register(spark)
    path = filesystem.qualify_path(spark, directory)
    df.write.save(path, FORMAT, "append", compress=compress, fileBytes=file_bytes)


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable filter pushdown for Python data sources."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark looks Python sources up in the calling thread's active session; a new thread has none.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(api.DataSource):
    """Options: ``partitionBytes``, ``minPartitions``, ``pushFilters``, ``compress``, ``fileBytes``.

    Spark 4.1 reuses one query's pushed filters for later queries on the same loaded DataFrame,
    which would drop rows. Pushdown is therefore opt-in via ``pushFilters``, which ``read_warc``
    enables because it guards against this.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("partitionBytes", PARTITION_BYTES)),
            int(self.options.get("minPartitions", 1)),
            self.options.get("pushFilters", "false").lower() == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write to a new folder instead"
            )
        return WarcWriter(
            self.options["path"],
            self.options.get("compress", "true").lower() == "true",
            int(self.options.get("fileBytes", PARTITION_BYTES)),
        )


class WarcReader(api.DataSourceReader):
    def __init__(
        self,
        uri: str,
        schema: StructType,
        partition_bytes: int,
        min_partitions: int,
        enable_pushdown: bool = True,
    ):
        self._uri = uri
        self._schema = schema
        self._takes_filters = enable_pushdown
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = (
            list(filter(_is_header_filter, filters)) if self._takes_filters else []
        )
        return [condition for condition in filters if condition not in self._filters]

    def partitions(self) -> list[api.InputPartition]:
        """Group consecutive files into partitions of roughly equal byte size.

        Files are not splittable because records have no sync markers.
        """
        files = _list_archives(*open_store(self._uri))
        offsets = list(itertools.accumulate((file.size for file in files), initial=0))
        target_bytes = max(
            min(self._partition_bytes, offsets[-1] // self._min_partitions), 1
        )
        groups = itertools.groupby(
            zip(offsets, files), lambda pair: pair[0] // target_bytes
        )
        path_groups = [[file.path for _, file in group] for _, group in groups]
        return [api.InputPartition(group) for group in path_groups or [[]]]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        n_bytes = 0
        for row in itertools.chain.from_iterable(map(self._scan, partition.value)):
            rows.append(row)
            n_bytes += len(row.get("payload", b""))
            if len(rows) == BATCH_ROWS or n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _scan(self, path: str) -> Iterator[dict]:
        columns = self._schema.names
        header_cols = [name for name in columns if name in COLUMN_TO_HEADER]
        needs_block = any(name in BLOCK_COLUMNS for name in columns)
        store, _ = open_store(self._uri)
        with io.BufferedReader(store.open_input_file(path)) as file:
            reader = records.RecordReader(file)
            for headers in reader:
                if not all(
                    _evaluate_filter(condition, headers) for condition in self._filters
                ):
                    continue
                row = {name: _header_value(headers, name) for name in header_cols}
                row |= {"headers": headers, "file": path}
                if needs_block and _has_http_block(headers):
                    status_line, row["http_headers"] = records.parse_head(
                        reader.read_head()
                    )
                    row["http_status"] = _parse_int64(status_line.partition(" ")[2][:3])
                if "payload" in columns:
                    row["payload"] = reader.read_rest()
                yield row


@dataclass
class WrittenFiles(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    def __init__(self, uri: str, compress: bool, file_bytes: int):
        self._uri = uri
        self._compress = compress
        self._file_bytes = file_bytes
        self._write_id = uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, directory = open_store(self._uri)
        store.create_dir(directory)
        encoded_records = self._encoded(iterator)
        file_names = []
        for first_record in encoded_records:
            file_names.append(
                f"{self._write_id}-{uuid.uuid4().hex}{SUFFIXES[self._compress]}"
            )
            path = f"{directory}/.{file_names[-1]}"
            with store.open_output_stream(
                path, compression=None, buffer_size=BATCH_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(encoded_records, None)
                ):
                    bytes_written += file.write(record)
        return WrittenFiles(file_names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, directory = open_store(self._uri)
        store.create_dir(directory)
        marker = f"{directory}/{PENDING_PREFIX}{self._write_id}"
        store.open_output_stream(marker).close()
        for name in _written_file_names(messages):
            store.move(f"{directory}/.{name}", f"{directory}/{name}")
        store.delete_file(marker)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Do nothing: files from a failed write stay hidden, and readers ignore them."""

    def _encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        maybe_compress: Callable[[bytes], bytes] = (
            records.gzip_member if self._compress else bytes
        )
        for batch in batches:
            header_cols = [
                n
                for n in COLUMN_TO_HEADER
                if n in batch.schema.names and n != "content_length"
            ]
            header_batch = batch.select(header_cols).rename_columns(
                [COLUMN_TO_HEADER[name] for name in header_cols]
            )
            for headers, block in zip(
                header_batch.to_pylist(), batch["block"], strict=True
            ):
                yield maybe_compress(
                    records.encode_record(headers, block.as_py() or b"")
                )


def _written_file_names(messages: list[WrittenFiles | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _list_archives(store: fs.FileSystem, root: str) -> list[fs.FileInfo]:
    """List the archives under ``root`` recursively, or ``root`` itself if it is a file.

    Hidden paths (dot or underscore prefix) and files with a pending marker are skipped.
    """
    if (root_info := store.get_file_info(root)).is_file:
        return [root_info]
    entries = store.get_file_info(fs.FileSelector(root, recursive=True))
    markers = {
        file.base_name for file in entries if file.base_name.startswith(PENDING_PREFIX)
    }

    def is_visible_archive(file: fs.FileInfo) -> bool:
        hidden = any(
            part[0] in "._" for part in PurePosixPath(file.path).relative_to(root).parts
        )
        pending = PENDING_PREFIX + file.base_name.partition("-")[0] in markers
        return (
            file.is_file and file.path.endswith(SUFFIXES) and not hidden and not pending
        )

    return sorted(filter(is_visible_archive, entries), key=lambda file: file.path)


def _parse_int64(text: str | None) -> int | None:
    try:
        number = int(text)
    except (TypeError, ValueError):
        return None
    return number if -(2**63) <= number < 2**63 else None


def _has_http_block(headers: dict[str, str]) -> bool:
    return headers.get("content-type", "").lower().startswith("application/http")


def _header_value(headers: dict[str, str], column: str) -> str | int | None:
    value = headers.get(COLUMN_TO_HEADER[column].lower())
    return _parse_int64(value) if column in INTEGER_COLUMNS else value


def _is_header_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_filter(condition.child)
    supported = (*COMPARISONS, api.IsNull, api.IsNotNull, api.EqualNullSafe, api.In)
    return (
        isinstance(condition, supported)
        and ".".join(condition.attribute) in COLUMN_TO_HEADER
    )


def _evaluate_filter(condition: api.Filter, headers: dict[str, str]) -> bool | None:
    """Evaluate the condition using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, headers)
        return None if child_result is None else not child_result
    value = _header_value(headers, condition.attribute[0])
    match condition:
        case api.IsNull():
            return value is None
        case api.IsNotNull():
            return value is not None
        case api.EqualNullSafe():
            return value == condition.value
        case _ if value is None or condition.value is None:
            return None
        case api.In():
            return value in condition.value or (
                None if None in condition.value else False
            )
    return COMPARISONS[type(condition)](value, condition.value)

"""Convert data between Spark's Arrow batches and NumPy in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from faultlens.session import ship_library

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22
SLICE_BYTES = 1 << 21
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 256


def configure_text_tasks(spark: SparkSession) -> None:
    """Ship the library to Python workers and limit the Arrow batch size.

    Several copies of each batch are held in JVM off-heap and Python memory, which makes Spark's
    default size expensive. A batch size already set on the session is not overridden.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of at most ``max_bytes``, not counting each one's last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    return runs((np.cumsum(sizes) - sizes) // max_bytes)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``text_slices`` to its ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column one slice at a time."""
    configure_text_tasks(spark)

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield func(texts[row_slice])

    return apply_to_slices


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(bytearray(text, "utf-32-le"), "<i4")


def runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return [slice(start, stop) for start, stop in pairwise(boundaries) if stop > start]


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's list index and position within it, given the list lengths."""
    list_indices = np.repeat(np.arange(len(lengths)), lengths)
    return list_indices, np.arange(len(list_indices)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *lengths]), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists), np.int64
    )


def pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each column's values into raw bytes, producing one row per bucket.

    Shuffling packed rows is much cheaper than shuffling one Spark row per value.
    """
    sort_indices = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[sort_indices]
    bucket_slices = runs(bucket_ids)
    packed = {
        "bucket": pa.array([bucket_ids[s.start] for s in bucket_slices], pa.int64())
    }
    for name, values in columns.items():
        sorted_values = values[sort_indices]
        packed[name] = pa.array(
            [sorted_values[s].tobytes() for s in bucket_slices], pa.binary()
        )
    return pa.record_batch(packed)


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column produced by ``pack_by_bucket`` into a flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)

"""Line-level deduplication across documents, using a sharded minimal perfect hash.

The corpus's distinct line hashes are counted and partitioned into shards. In each shard, a minimal
perfect hash indexes three arrays: the line's fingerprint, its document frequency, and the id of the
document that keeps it. Lines below the frequency threshold need no entry, since a fingerprint
mismatch already identifies them.

Each shard is a file in the shared folder that tasks probe directly. No text is shuffled, and the
index is neither collected nor broadcast.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.shaping import evaluate_once, unique_column_name
from faultlens.llm.batches import (
    configure_text_tasks,
    runs,
    slice_batches,
    text_slices,
    to_utf8_bytes,
)
from faultlens.llm.perfect_hash import PerfectHash
from faultlens.session import materialize, new_scratch_folder
from faultlens.sources.filesystem import unique_name
from faultlens.sources.task_files import open_store

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
# At 21 bytes per key, a shard takes 22 MB.
KEYS_PER_SHARD = 1 << 20
# Bytes of text to buffer before probing, so each shard is opened once for the whole buffer.
LOT_BYTES = 32 << 20
# Per-task cache limits. Memory-mapped shards use only address space; loaded shards use memory.
MAPPED_SHARDS = 1 << 14
LOADED_BYTES = 256 << 20

CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


class Shard(NamedTuple):
    """One index shard. A key's high half selects the shard and its low half is the fingerprint."""

    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def build(cls, lines: pa.Table) -> "Shard":
        keys = np.column_stack([lines["high"], lines["low"]])
        perfect_hash = PerfectHash.build(keys)
        entries = lines.take(np.argsort(perfect_hash.numbers(keys)))
        counts = np.minimum(entries["count"], np.iinfo(np.uint32).max).astype(np.uint32)
        return cls(
            perfect_hash,
            np.asarray(entries["low"]),
            counts,
            np.asarray(entries["keeper"]),
        )

    @classmethod
    def read(cls, file: pa.NativeFile) -> "Shard":
        """Read a shard as zero-copy views, so a memory-mapped file is paged in lazily."""
        arrays = [
            column.values.to_numpy() for column in pa.ipc.open_file(file).get_batch(0)
        ]
        return cls(PerfectHash(*arrays[:3]), *arrays[3:])

    def write(self, file: pa.NativeFile) -> None:
        names = [*PerfectHash._fields, *self._fields[1:]]
        batch = pa.record_batch(
            [pa.array([array]) for array in (*self.function, *self[1:])], names
        )
        with pa.ipc.new_file(file, batch.schema) as writer:
            writer.write(batch)

    def drops(
        self, keys: np.ndarray, doc_ids: pa.Array, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the lines to drop from their documents."""
        slots = self.function.numbers(keys)
        mask = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        slots = slots[mask]
        is_retained = np.asarray(
            pc.equal(doc_ids.filter(mask), self.keepers[slots]).fill_null(False)
        )
        mask[mask] = (self.counts[slots] >= min_documents) & ~is_retained
        return mask


@dataclass(frozen=True)
class LineIndex:
    """Index metadata: shard location, non-empty shard sizes and the thresholds used to build it."""

    folder: str
    n_shards: int
    shard_bytes: Mapping[int, int]
    n_keys: int
    min_length: int
    min_documents: int

    def open(self) -> Callable[[int], Shard]:
        """Return a per-task function that loads shards by id, using bounded memory.

        Files on a mounted filesystem are memory-mapped, so only probed pages are read. Files on
        other filesystems are loaded in full and kept in a small LRU cache.
        """
        store, folder = open_store(self.folder)
        open_file, cache_size = pa.memory_map, MAPPED_SHARDS
        if not isinstance(store, fs.LocalFileSystem):
            max_shard_bytes = max(self.shard_bytes.values(), default=1)
            open_file, cache_size = (
                store.open_input_file,
                LOADED_BYTES // max_shard_bytes,
            )

        @lru_cache(cache_size)
        def load_shard(shard_id: int) -> Shard:
            with open_file(_shard_path(folder, shard_id)) as file:
                return Shard.read(file)

        return load_shard


def remove_repeated_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Drop repeated lines from ``text``, adding ``n_lines`` (before cleaning) and ``n_dropped``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least ``min_length`` code points that occurs in ``min_documents`` or more documents
    is dropped from all but the document with the largest id.

    Null or empty text counts as one empty line and is left unchanged. Duplicate rows count as one
    document, and each is cleaned. Rows with a null id are also cleaned, but they do not count
    towards document frequency and are never chosen to keep a repeated line.
    """
    return clean_documents(
        docs, build_index(docs, min_length, min_documents), min_documents
    )


def remove_boilerplate(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Clean text like ``remove_repeated_lines``, but omit the counts and drop blank documents."""
    cleaned = _cleaned(build_index(docs, min_length, min_documents), min_documents)
    cleaned_docs = docs.withColumn("text", evaluate_once(cleaned["text"]))
    return cleaned_docs.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def build_index(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> LineIndex:
    """Index the lines that meet both the ``min_length`` and ``min_documents`` thresholds."""
    repeated_lines = materialize(
        _line_keys(docs, min_length)
        .groupBy("high", "low")
        .agg(F.count_distinct("doc_id").alias("count"), F.max("doc_id").alias("keeper"))
        .filter(F.col("count") >= max(min_documents, 1))
    )
    n_keys = repeated_lines.count()
    folder = new_scratch_folder(docs.sparkSession)
    n_shards = max(math.ceil(n_keys / keys_per_shard), 1)

    def write_shard(lines: pa.Table) -> pa.Table:
        """Write a shard to a temporary file, then rename it. Task retries are idempotent."""
        (store, path), shard_id = open_store(folder), lines["shard"][0].as_py()
        temp_path = unique_name(f"{path}/draft")
        with store.open_output_stream(temp_path) as file:
            Shard.build(lines).write(file)
            n_bytes = file.tell()
        store.move(temp_path, _shard_path(path, shard_id))
        return pa.table({"shard": [shard_id], "n_bytes": [n_bytes]})

    by_shard = repeated_lines.withColumn(
        "shard", F.pmod("high", F.lit(n_shards))
    ).groupBy("shard")
    shard_sizes = by_shard.applyInArrow(
        write_shard, "shard long, n_bytes long"
    ).collect()
    return LineIndex(
        folder, n_shards, dict(shard_sizes), n_keys, min_length, min_documents
    )


def clean_documents(docs: DataFrame, index: LineIndex, min_documents: int) -> DataFrame:
    """Remove repeated lines using an index, which may have been built from other documents."""
    if min_documents < index.min_documents:
        raise ValueError(
            f"the index holds only lines of at least {index.min_documents} documents"
        )
    temp_col = unique_column_name(docs, "cleaned")
    fields = {name: F.col(temp_col)[name] for name in ("text", "n_lines", "n_dropped")}
    return (
        docs.withColumn(temp_col, _cleaned(index, min_documents))
        .withColumns(fields)
        .drop(temp_col)
    )


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id}.arrow"


def _cleaned(index: LineIndex, min_documents: int) -> Column:
    @F.arrow_udf(CLEANED_SCHEMA)
    def probe(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return _clean_batches(batches, index, min_documents)

    return probe("doc_id", "text")


def _clean_batches(
    batches: Iterable[tuple[pa.Array, pa.Array]], index: LineIndex, min_documents: int
) -> Iterator[pa.Array]:
    load_shard = index.open()
    for slices in _coalesce_batches(batches):
        slice_keys, slice_rows, line_nos = zip(
            *(_hash_lines(t, index.min_length) for _, t in slices)
        )
        keys = np.concatenate(slice_keys)
        doc_ids = pa.concat_arrays(
            ids.take(rows) for (ids, _), rows in zip(slices, slice_rows)
        )
        shard_ids, drop_mask = keys[:, 0] % index.n_shards, np.zeros(len(keys), bool)
        shard_order = np.argsort(shard_ids)
        for idx in (shard_order[run] for run in runs(shard_ids[shard_order])):
            if (shard_id := int(shard_ids[idx[0]])) in index.shard_bytes:
                drop_mask[idx] = load_shard(shard_id).drops(
                    keys[idx], doc_ids.take(idx), min_documents
                )
        slice_masks = np.split(drop_mask, np.cumsum([len(rows) for rows in slice_rows]))
        for (_, texts), rows, line_no, mask in zip(
            slices, slice_rows, line_nos, slice_masks
        ):
            yield _drop_lines(texts, rows[mask], line_no[mask])


def _coalesce_batches(
    batches: Iterable[tuple[pa.Array, pa.Array]],
) -> Iterator[list[tuple]]:
    """Buffer slices of ids and texts, yielding at ``LOT_BYTES`` and at the end of the input."""
    buffer, n_bytes = [], 0
    for doc_ids, texts in batches:
        buffer += [
            (doc_ids[row_slice], texts[row_slice]) for row_slice in text_slices(texts)
        ]
        n_bytes += doc_ids.nbytes + texts.nbytes
        if n_bytes >= LOT_BYTES:
            yield buffer
            buffer, n_bytes = [], 0
    if buffer:
        yield buffer


def _line_keys(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``doc_id`` and the hash (``high``, ``low``) of each line meeting ``min_length``."""
    configure_text_tasks(docs.sparkSession)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            keys, row_idx, _ = _hash_lines(batch["text"], min_length)
            yield pa.record_batch(
                [batch["doc_id"].take(row_idx), *keys.T], ["doc_id", "high", "low"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(hash_batches, "doc_id long, high long, low long")


def _hash_lines(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the 128-bit hash, row index and line number of each line meeting ``min_length``."""
    digests, positions = [], []
    for row_idx, text in enumerate(to_utf8_bytes(texts)):
        for line_no, line in enumerate(text.split(b"\n")):
            stripped = line.strip()
            # A code point is at most four bytes, so this prefix is enough for the length check.
            if (
                len(stripped[: 4 * min_length].translate(None, UTF8_CONTINUATIONS))
                >= min_length
            ):
                digests.append(xxhash.xxh3_128_digest(stripped.lower()))
                positions += (row_idx, line_no)
    keys = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    return keys, *np.array(positions, np.int64).reshape(-1, 2).T


def _drop_lines(texts: pa.Array, row_idx: np.ndarray, line_no: np.ndarray) -> pa.Array:
    """Remove the given lines from the texts and return structs in ``CLEANED_SCHEMA``."""
    cleaned = to_utf8_bytes(texts)
    n_lines = [text.count(b"\n") + 1 for text in cleaned]
    for run in runs(row_idx):
        row, dropped_line_nos = row_idx[run.start], set(line_no[run].tolist())
        lines = enumerate(cleaned[row].split(b"\n"))
        cleaned[row] = b"\n".join(
            [line for i, line in lines if i not in dropped_line_nos]
        )
    fields = {
        "text": pa.array(cleaned, pa.binary(), mask=np.asarray(texts.is_null())).view(
            pa.string()
        ),
        "n_lines": pa.array(n_lines, pa.int64()),
        "n_dropped": np.bincount(row_idx, minlength=len(cleaned)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

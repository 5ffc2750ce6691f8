"""Reduce each document's shingle set to the shingles it shares with other documents.

Most shingles occur in only one document and cannot contribute to an overlap. Finding the rest
requires counting every shingle in the corpus: postings are shuffled by shingle, then the shared
ones are shuffled back by document id. Only packed arrays are shuffled, never the document text.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.llm import batches
from faultlens.llm.words import ShingleSets, mix64, build_shingle_sets, tokenize

POSTINGS_PER_BUCKET = 1 << 20
# Emit postings for a whole batch at once so that each bucket receives a few large rows.
POSTING_SLICE_BYTES = batches.BATCH_BYTES * 3 // 2

# A shingle is *common* if it occurs in many sampled documents. Its postings are salted across all
# buckets to avoid skew. The sample affects only their partitioning and order, never the results.
COMMON_SAMPLE_FRACTION = 0.01
COMMON_SAMPLE_HOLDERS = 16
COMMON_SHINGLES = 1 << 20
COMMON_HOLDERS = np.iinfo(np.uint32).max

CANDIDATE_SCHEMA = "id long, n_shingles long, shared array<long>, n_leading int"


def summarize_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``id``, ``n_shingles`` and set ``digest`` (null without an id or shingles)."""

    def summarize_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = _build_shingle_sets(texts, width)
        hashes_per_doc = np.split(
            shingle_sets.hashes, np.cumsum(shingle_sets.sizes)[:-1]
        )
        digests = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in hashes_per_doc
        ]
        fields = [pa.array(shingle_sets.sizes), pa.array(digests, pa.binary())]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest"])

    summary_udf = batches.make_text_udf(
        docs.sparkSession, summarize_batch, "n_shingles long, digest binary"
    )
    summaries = docs.select(
        F.col("doc_id").alias("id"), summary_udf("text").alias("set")
    )
    digest = F.when(F.col("id").isNotNull(), F.col("set.digest"))
    return summaries.select("id", "set.n_shingles", digest.alias("digest"))


def candidates(
    docs: DataFrame,
    sizes: DataFrame,
    width: int,
    threshold: Fraction,
    postings_per_bucket: int = POSTINGS_PER_BUCKET,
) -> DataFrame:
    """Return the documents with enough shared shingles to possibly meet the similarity threshold.

    ``sizes`` holds each document's ``id`` and ``n_shingles``. In the result, ``shared`` lists the
    shared shingles by ascending document frequency, and ``n_leading`` is the prefix filter length:
    two similar documents differ in so few shingles that the rarest one they share is among the
    first ``n_leading`` of both.
    """
    sc = docs.sparkSession.sparkContext
    n_postings = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(math.ceil(n_postings / postings_per_bucket), sc.defaultParallelism)
    common_shingles_bc = sc.broadcast(_common_shingles(docs, width))
    shared_postings = (
        docs.mapInArrow(
            lambda doc_batches: _emit_postings(
                doc_batches, width, common_shingles_bc.value, buckets
            ),
            "bucket long, shingles binary, ids binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _emit_shared_shingles(
                bucket, common_shingles_bc.value, buckets
            ),
            "bucket long, shingles binary, ids binary, holders binary",
        )
    )
    packed_sizes = sizes.select("id", "n_shingles").mapInArrow(
        lambda size_batches: (_pack_sizes(batch, buckets) for batch in size_batches),
        "bucket long, ids binary, sizes binary",
    )
    return (
        shared_postings.groupBy("bucket")
        .cogroup(packed_sizes.groupBy("bucket"))
        .applyInArrow(
            lambda postings, doc_sizes: _gather_candidates(
                postings, doc_sizes, threshold
            ),
            CANDIDATE_SCHEMA,
        )
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    return build_shingle_sets(tokenize(batches.to_utf8_bytes(texts)), width)


def _common_shingles(docs: DataFrame, width: int) -> pa.Array:
    """Return up to ``COMMON_SHINGLES`` shingles that are frequent enough to cause bucket skew."""

    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = _build_shingle_sets(texts, width)
        return batches.to_list_array(
            shingle_sets.hashes.view(np.int64), shingle_sets.sizes
        )

    shingles_udf = batches.make_text_udf(
        docs.sparkSession, extract_shingles, "array<long>"
    )
    # Unlike ``sample``, a filter can be pushed down through upstream joins.
    sample = docs.filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 < COMMON_SAMPLE_FRACTION)
    grouped = sample.select(
        F.explode_outer(shingles_udf("text")).alias("shingle")
    ).groupBy("shingle")
    frequent = grouped.agg(F.count("shingle").alias("n")).filter(
        F.col("n") >= COMMON_SAMPLE_HOLDERS
    )
    most_frequent = frequent.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES)
    return most_frequent.toArrow()["shingle"].combine_chunks()


def _is_common(shingles: np.ndarray, common_shingles: pa.Array) -> np.ndarray:
    return np.asarray(pc.is_in(shingles.view(np.int64), common_shingles))


def _emit_postings(
    doc_batches: Iterator[pa.RecordBatch],
    width: int,
    common_shingles: pa.Array,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(doc_batches, POSTING_SLICE_BYTES):
        doc_ids, first_rows = np.unique(batch["doc_id"], return_index=True)
        shingles, sizes = _build_shingle_sets(batch["text"].take(first_rows), width)
        ids = np.repeat(doc_ids, sizes)
        partition_keys = shingles.copy()
        needs_salt = _is_common(shingles, common_shingles)
        partition_keys[needs_salt] ^= mix64(ids[needs_salt])
        yield batches.pack_by_bucket(
            partition_keys % buckets, shingles=shingles, ids=ids
        )


def _emit_shared_shingles(
    bucket: pa.Table, common_shingles: pa.Array, buckets: int
) -> pa.Table:
    """Count a bucket's shingles and emit the postings of shared ones, bucketed by document id."""
    shingles = batches.unpack(bucket["shingles"], np.int64)
    unique_shingles, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    counts[_is_common(unique_shingles, common_shingles)] = COMMON_HOLDERS
    doc_freqs = counts.astype(np.uint32)[inverse]
    is_shared = doc_freqs > 1
    ids = batches.unpack(bucket["ids"], np.int64)[is_shared]
    packed = batches.pack_by_bucket(
        mix64(ids) % buckets,
        shingles=shingles[is_shared],
        ids=ids,
        holders=doc_freqs[is_shared],
    )
    return pa.Table.from_batches([packed])


def _pack_sizes(batch: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    ids = batch["id"].to_numpy()
    return batches.pack_by_bucket(
        mix64(ids) % buckets, ids=ids, sizes=batch["n_shingles"].to_numpy()
    )


def _gather_candidates(
    postings: pa.Table, doc_sizes: pa.Table, threshold: Fraction
) -> pa.Table:
    """Sort the shared shingles of each document in a bucket and return the candidate documents."""
    ids, shingles = (
        batches.unpack(postings[name], np.int64) for name in ("ids", "shingles")
    )
    order = np.lexsort((shingles, batches.unpack(postings["holders"], np.uint32), ids))
    ids, shingles = ids[order], shingles[order]
    # Deduplicate postings, since duplicate rows may have emitted them from several tasks.
    is_first = np.ones(len(ids), bool)
    is_first[1:] = (ids[1:] != ids[:-1]) | (shingles[1:] != shingles[:-1])
    doc_ids, n_shared = np.unique(ids[is_first], return_counts=True)

    all_doc_ids = batches.unpack(doc_sizes["ids"], np.int64)
    id_order = np.argsort(all_doc_ids)
    row_indices = id_order[np.searchsorted(all_doc_ids, doc_ids, sorter=id_order)]
    sizes = batches.unpack(doc_sizes["sizes"], np.int64)[row_indices]
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_leading = n_shared - min_overlap + 1
    columns = {
        "id": doc_ids,
        "n_shingles": sizes,
        "shared": batches.to_list_array(shingles[is_first], n_shared),
        "n_leading": n_leading.astype(np.int32),
    }
    return pa.table(columns).filter(n_leading > 0)

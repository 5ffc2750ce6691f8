"""Near-duplicate detection with a MinHash LSH join, verified by exact Jaccard similarity.

1. Each signature is split into bands. Documents with identical shingle sets are deduplicated.
2. Documents that match in a band share a *bucket*. Buckets with the same minimum set id (the
   ``anchor``) form a *group*, so a text is shuffled once per group instead of once per band.
3. A task verifies the pairs in a group that share a bucket, skipping those already connected.

Candidate pairs are never materialized as rows, and no link within a bucket is lost. Large groups
are salted into chunks (``piece``), and the first pass compares each chunk only with the first. This
connects a large cluster of near duplicates in linear time. A second pass compares the few
*unmatched* documents outside the largest component with every chunk. If many are unmatched, as with
pages built from one template, the signatures cannot separate the group's documents. Such groups
fall back to the exact join for their remaining links, which avoids quadratic verification.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm import graph, jaccard_join
from faultlens.llm.batches import to_list_array, make_text_udf
from faultlens.llm.frames import ID_BROADCAST_BYTES, salt_by_key
from faultlens.llm.minhash import MinHasher
from faultlens.llm.signature_tree import token_bitmaps
from faultlens.llm.words import mix64
from faultlens.operators.joins import lookup, prefilter, sparse_lookup
from faultlens.session import materialize

THRESHOLD = 0.8
# Minimum collision probability for a pair exactly at the threshold, unless a band width is given.
RECALL = 0.99
# A document's bucket membership within a group is stored as a 64-bit mask.
MAX_BANDS = 64
BYTES_PER_PIECE = 1 << 21
# Fixed overhead added to each text's size, which also bounds the number of texts per chunk.
MEMBER_BYTES = 1 << 10
# Maximum batches of unmatched documents per group. Each batch shuffles another copy of the group.
MAX_STRAY_LOTS = 2

MEETING = ("anchor", "piece", "visitors")


def collision_probability(
    similarity: float, permutations: int, band_width: int | None = None
) -> float:
    """Return the probability that a pair with this Jaccard similarity matches in any band."""
    band_width = band_width or choose_band_width(THRESHOLD, permutations)
    return 1 - (1 - similarity**band_width) ** (permutations // band_width)


def choose_band_width(
    threshold: float, permutations: int, recall: float = RECALL
) -> int:
    """Return the largest width (fewest candidates) that achieves ``recall`` at the threshold."""
    min_width = permutations // (MAX_BANDS + 1) + 1
    for width in range(permutations, min_width - 1, -1):
        if collision_probability(threshold, permutations, width) >= recall:
            return width
    raise ValueError(
        f"no bands of {permutations} minima have a recall of {recall} at {threshold}"
    )


def near_duplicates(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    threshold: float = THRESHOLD,
    band_width: int | None = None,
    bytes_per_piece: int = BYTES_PER_PIECE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``component_id``, the minimum id in its connected component.

    Two documents are linked only if the Jaccard similarity of their shingle sets is at least
    ``threshold``, and are always linked if they also match in a band. If omitted, the band width is
    derived from the threshold; see ``choose_band_width``. The default settings give a width of 6,
    which misses two in a thousand pairs exactly at the threshold and one in ten million at 0.9.

    Documents with no text, words or id are never linked. Duplicate rows are treated as one
    document, and each row receives that document's result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    band_width = band_width or choose_band_width(threshold, hasher.permutations)
    if not 1 <= hasher.permutations // band_width <= MAX_BANDS:
        raise ValueError(f"a signature must have from 1 to {MAX_BANDS} bands")
    ratio = Fraction(threshold).limit_denominator()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    bucketed = materialize(_compute_lsh_buckets(texts, hasher, band_width))
    deduplicated = materialize(graph.deduplicate_by_digest(bucketed))
    grouped = _group_candidates(bucketed, deduplicated)
    members = salt_by_key(grouped, ["anchor"], "id", bytes_per_piece, F.col("cost"))

    def with_texts(df: DataFrame) -> DataFrame:
        return sparse_lookup(
            texts, materialize(df), "id", broadcast_bytes=ID_BROADCAST_BYTES
        )

    def verify(assignments: DataFrame) -> DataFrame:
        blocks = with_texts(
            assignments.select(*MEETING, "id", "bands", "root")
        ).groupBy(*MEETING)
        return blocks.applyInArrow(
            lambda block: _verify_candidate_pairs(block, hasher, ratio),
            graph.LINK_STATS_SCHEMA,
        )

    def run_exact_join(candidates: DataFrame) -> DataFrame:
        subset = with_texts(candidates.select("id").distinct()).toDF("doc_id", "text")
        width = hasher.shingle_words
        clusters = jaccard_join.cluster_similar_documents(
            subset, width, threshold, count_links=False
        )
        return clusters.select("doc_id", F.lit(1), "component_id")

    link_stats = verify(_assign_first_pass_pairs(members))
    pending = members.filter((F.col("pieces") > 2) & (F.col("piece") > 0))
    if not pending.isEmpty():
        link_stats = materialize(link_stats)
        pending = _groups_with_unmatched(
            pending, graph.components(link_stats), bytes_per_piece
        )
        needs_exact = F.col("lots") > MAX_STRAY_LOTS
        link_stats = link_stats.union(
            verify(_assign_second_pass_pairs(pending.filter(~needs_exact)))
        )
        if not pending.filter(needs_exact).isEmpty():
            link_stats = link_stats.union(run_exact_join(pending.filter(needs_exact)))
    clustered = graph.with_components(
        bucketed.select("id", "digest"), deduplicated, link_stats
    )
    return clustered.select(F.col("id").alias("doc_id"), "component_id")


def band_keys(signatures: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each band of each signature, together with its band index, into a bucket key."""
    n_bands = signatures.shape[1] // band_width
    keys = mix64(np.arange(1, n_bands + 1))
    for offset in range(band_width):
        keys = mix64(keys + signatures[:, offset : n_bands * band_width : band_width])
    return keys.view(np.int64)


def _compute_lsh_buckets(
    texts: DataFrame, hasher: MinHasher, band_width: int
) -> DataFrame:
    """Return ``id``, ``cost``, ``buckets`` and shingle set ``digest`` (null if no id or words)."""

    def hash_batch(batch: pa.Array) -> pa.Array:
        sets = hasher.sets(batch)
        doc_hashes = np.split(sets.hashes, np.cumsum(sets.sizes)[:-1])
        digests = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in doc_hashes
        ]
        keys = band_keys(hasher.signatures(sets), band_width)
        buckets = to_list_array(keys.ravel(), [keys.shape[1]] * len(keys))
        fields = [pa.array(digests, pa.binary()), buckets]
        return pa.StructArray.from_arrays(fields, ["digest", "buckets"])

    hash_udf = make_text_udf(
        texts.sparkSession, hash_batch, "digest binary, buckets array<long>"
    )
    cost = (F.octet_length("text") + MEMBER_BYTES).alias("cost")
    hashed = texts.select("id", cost, hash_udf("text").alias("set"))
    digest = F.when(F.col("id").isNotNull(), F.col("set.digest"))
    return hashed.select("id", "cost", "set.buckets", digest.alias("digest"))


def _group_candidates(bucketed: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return one row per distinct document and ``anchor``, with a bitmask of matching ``bands``.

    Postings identify a shingle set by a hash of its digest, so duplicates are combined before the
    shuffle. Only the few postings that share a bucket with another set are shuffled again.
    """
    set_id = F.xxhash64("digest").alias("set_no")
    valid_docs = bucketed.dropna(subset="digest")
    postings = valid_docs.select(
        set_id, "cost", F.posexplode("buckets").alias("band", "bucket")
    )
    anchor = F.when(F.min("set_no") < F.max("set_no"), F.min("set_no")).alias("anchor")
    anchors = materialize(postings.groupBy("bucket").agg(anchor).dropna())
    candidate_postings = materialize(
        prefilter(postings, anchors, ["bucket"]).distinct()
    )
    return materialize(
        lookup(candidate_postings, anchors, "bucket", "set_no")
        .groupBy("anchor", "set_no")
        .agg(
            F.expr("bit_or(shiftleft(1L, band))").alias("bands"),
            F.max("cost").alias("cost"),
        )
        .join(deduplicated.select(set_id, "id"), "set_no")
        .drop("set_no")
    )


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _assign_first_pass_pairs(members: DataFrame) -> DataFrame:
    """Pair each group's first chunk with every other chunk, or with itself if there are none."""
    chunk, last = F.col("piece"), F.col("pieces") - 1
    targets = F.when(chunk == 0, F.sequence(F.least(F.lit(1), last), last)).otherwise(
        F.array(chunk)
    )
    assignments = members.withColumn("piece", F.explode(targets))
    return assignments.withColumns({"visitors": F.lit(0), "root": F.col("id")})


def _groups_with_unmatched(
    members: DataFrame, roots: DataFrame, bytes_per_piece: int
) -> DataFrame:
    """Return the members of groups that have documents outside their largest component.

    Adds the component ``root``, an ``is_stray`` flag for those unmatched documents, and the number
    of batches they need (``lots``).
    """
    with_roots = members.join(roots, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    with_roots = materialize(with_roots)
    cost = F.col("cost")
    largest = F.max(F.struct(cost, "root"))["root"].alias("largest")
    n_batches = (
        F.ceil((F.sum(cost) - F.max(cost)) / bytes_per_piece).cast("int").alias("lots")
    )
    components = with_roots.groupBy("anchor", "root").agg(F.sum(cost).alias("cost"))
    groups = materialize(
        components.groupBy("anchor").agg(largest, n_batches).filter(F.col("lots") > 0)
    )
    is_unmatched = F.col("root") != F.col("largest")
    return lookup(with_roots, groups, "anchor", "id").withColumn(
        "is_stray", is_unmatched
    )


def _assign_second_pass_pairs(members: DataFrame) -> DataFrame:
    """Pair each batch of unmatched documents with every chunk of its group."""
    batch_id = F.pmod(F.xxhash64("id"), "lots").cast("int")
    unmatched = members.filter("is_stray").withColumn("visitors", batch_id)
    replicated = unmatched.withColumn("piece", _explode_range("pieces"))
    return replicated.unionByName(
        members.withColumn("visitors", _explode_range("lots"))
    )


def _verify_candidate_pairs(
    block: pa.Table, hasher: MinHasher, threshold: Fraction
) -> pa.Table:
    """Verify pairs that share a bucket but not a component, and count the links per document."""
    ids, first_rows = np.unique(block["id"], return_index=True)
    members = block.take(first_rows)
    shingles, sizes = hasher.sets(members["text"])
    bitmaps = token_bitmaps(shingles, sizes)
    bands = members["bands"].to_numpy()
    roots = members["root"].to_numpy().copy()
    link_counts = np.zeros(len(ids), np.int64)
    for i in range(len(ids) - 1):
        remaining = slice(i + 1, None)
        is_candidate = (bands[remaining] & bands[i] != 0) & (
            roots[remaining] != roots[i]
        )
        candidates = np.flatnonzero(is_candidate) + remaining.start
        overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        union = sizes[candidates] + sizes[i] - overlap
        matches = candidates[
            overlap * threshold.denominator >= union * threshold.numerator
        ]
        if len(matches):
            roots_to_merge = roots[[i, *matches]]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
            link_counts[matches] += 1
            link_counts[i] += len(matches)
    return pa.table({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )

"""Exact top-k search by integer inner product, with block-max pruning.

Each dimension is treated as a term, and each vector as a document of term weights. The index splits
the documents into blocks of consecutive ids. For each block it stores the maximum and minimum
weight of every term, and a forward index with the weights themselves. Summing a query's weights
times those extremes gives an upper bound on every score in the block. A query visits blocks in
descending order of bound and stops at the first bound below its k-th best score (Mallia, Suel and
Tonellotto, "Faster learned sparse retrieval with block-max pruning", 2024).

Pruning is most effective when vectors are sparse or adjacent ids have similar vectors. It never
affects the results.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.llm.batches import to_list_array, flatten_lists, ragged_indices
from faultlens.llm.vectors import TASKS_PER_CORE, is_finite, bounded_partition_size
from faultlens.session import materialize, ship_library

BLOCK_SIZE = 32
# Shard and query batch sizes count weights, so memory use does not grow with vector dimension.
SMALLEST_SHARD = 1 << 19
LARGEST_SHARD = 1 << 22
LARGEST_BATCH = 1 << 21
# Number of queries searched together, chosen to keep the working set in the CPU cache.
QUERIES_IN_STEP = 128

INDEX_SCHEMA = "shard int, ids array<long>, maxima array<long>, minima array<long>, forward array<long>"
LONG = np.iinfo(np.int64)


class Blocks(NamedTuple):
    """An index shard with blocks along the first axis. ``filled`` marks the non-padding ids."""

    ids: np.ndarray
    filled: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray
    forward: np.ndarray


def quantized(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to ``floor(scale * x)``; return null unless all are finite."""
    weights = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(embedding), weights)


def build_index(
    vectors_df: DataFrame, block_size: int = BLOCK_SIZE, shard_size: int | None = None
) -> DataFrame:
    """Build and materialize an index of integer ``weights`` by ``vec_id``, with one row per block.

    Rows with a null id, null weights or a null weight element are dropped. Duplicate ids are
    deduplicated, keeping the lexicographically smallest weights. Missing dimensions have weight 0.

    Each shard holds about ``shard_size`` vectors. The default scales with the table, up to a limit.
    """
    ship_library(vectors_df.sparkSession)
    num_vectors, num_terms = _get_matrix_shape(vectors_df)
    num_tasks = TASKS_PER_CORE * vectors_df.sparkSession.sparkContext.defaultParallelism
    target_shard_size = (
        bounded_partition_size(
            num_vectors * num_terms, num_tasks, SMALLEST_SHARD, LARGEST_SHARD
        )
        // num_terms
    )
    num_shards = _parts(num_vectors, shard_size or max(target_shard_size, block_size))
    id_range = F.call_function("div", F.col("vec_id"), F.lit(block_size))
    sharded_df = _clean_vectors(vectors_df).withColumn(
        "shard", F.pmod(F.hash(id_range), F.lit(num_shards))
    )
    return materialize(
        sharded_df.groupBy("shard").applyInArrow(
            lambda shard: _to_blocks(shard, block_size), INDEX_SCHEMA
        )
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    skip_own_id: bool = False,
    queries_per_task: int | None = None,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries follow the input schema and rules of ``build_index``. Ties go to the smaller ``vec_id``,
    and scores are clipped to the int64 range. Each task searches one shard for one query batch and
    emits at most ``k`` rows per query. The index is shuffled once per batch, so the default batch
    size is the largest that fits in a task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(index_df.sparkSession)
    max_shard_id, num_index_terms = index_df.agg(
        F.max("shard"), F.max(F.array_size("maxima"))
    ).first()
    num_shards = (max_shard_id or 0) + 1
    num_queries, num_terms = _get_matrix_shape(queries_df)
    num_batches = _parts(
        num_queries,
        queries_per_task
        or max(LARGEST_BATCH // max(num_terms, num_index_terms or 0), 1),
    )
    batched_queries_df = _clean_vectors(queries_df).withColumn(
        "batch", F.pmod(F.hash("vec_id"), F.lit(num_batches))
    )
    candidates_df = (
        _once_per(index_df, "batch", num_batches)
        .groupBy("shard", "batch")
        .cogroup(
            _once_per(batched_queries_df, "shard", num_shards).groupBy("shard", "batch")
        )
        .applyInArrow(
            lambda shard, batch: _search_shard(shard, batch, k, skip_own_id),
            "query_id long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = candidates_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def search_top_k(
    blocks: Blocks, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top ``k`` scores and their ids, padding missing scores with ``-inf``.

    Also returns the total number of blocks scored across all queries.
    """
    upper_bounds = (
        np.maximum(queries, 0) @ blocks.maxima.T
        + np.minimum(queries, 0) @ blocks.minima.T
    )
    upper_bounds = _clip_to_int64(upper_bounds)
    scores = np.full((len(queries), k), -np.inf, queries.dtype)
    ids = np.zeros((len(queries), k), np.int64)
    active = np.arange(len(queries))
    num_blocks_scored = 0
    for next_block in np.argsort(-upper_bounds, axis=1).T:
        # A block whose bound equals the k-th score may still contain a tie with a smaller id.
        active = active[upper_bounds[active, next_block[active]] >= scores[active, -1]]
        if not len(active):
            break
        block_indices = next_block[active]
        block_scores = _clip_to_int64(
            (blocks.forward[block_indices] @ queries[active, :, None])[:, :, 0]
        )
        block_scores[~blocks.filled[block_indices]] = -np.inf
        if excluded_ids is not None:
            block_scores[blocks.ids[block_indices] == excluded_ids[active, None]] = (
                -np.inf
            )
        num_blocks_scored += len(active)
        has_candidate = block_scores.max(axis=1) >= scores[active, -1]
        rows_to_update = active[has_candidate]
        merged_scores = np.hstack([scores[rows_to_update], block_scores[has_candidate]])
        merged_ids = np.hstack(
            [ids[rows_to_update], blocks.ids[block_indices[has_candidate]]]
        )
        top_indices = np.lexsort((merged_ids, -merged_scores))[:, :k]
        scores[rows_to_update] = np.take_along_axis(merged_scores, top_indices, axis=1)
        ids[rows_to_update] = np.take_along_axis(merged_ids, top_indices, axis=1)
    return scores, ids, num_blocks_scored


def _clean_vectors(vectors_df: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "weights", lambda x: x.isNotNull()
    )
    return (
        vectors_df.filter(is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("weights").cast("array<long>").alias("weights"))
    )


def _get_matrix_shape(vectors_df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum number of terms per vector (at least 1)."""
    num_rows, num_terms = vectors_df.agg(
        F.count("*"), F.max(F.array_size("weights"))
    ).first()
    return num_rows, num_terms or 1


def _parts(count: int, size: int) -> int:
    return max(math.ceil(count / size), 1)


def _once_per(df: DataFrame, name: str, count: int) -> DataFrame:
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(count - 1))))


def _to_blocks(shard: pa.Table, block_size: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    weights = _pad_to_matrix(*flatten_lists(shard["weights"]))
    block_starts = np.arange(0, len(weights), block_size)
    block_sizes = np.diff(block_starts, append=len(weights))
    term_counts = np.full(len(block_starts), weights.shape[1])
    return pa.table(
        {
            "shard": shard["shard"].take(block_starts),
            "ids": to_list_array(shard["vec_id"].to_numpy(), block_sizes),
            "maxima": to_list_array(
                np.maximum.reduceat(weights, block_starts).ravel(), term_counts
            ),
            "minima": to_list_array(
                np.minimum.reduceat(weights, block_starts).ravel(), term_counts
            ),
            "forward": to_list_array(weights.ravel(), block_sizes * term_counts),
        }
    )


def _search_shard(
    shard: pa.Table, batch: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if shard.num_rows and batch.num_rows:
        ids, maxima, minima, forward = (
            _pad_to_matrix(*flatten_lists(shard[name]))
            for name in ("ids", "maxima", "minima", "forward")
        )
        filled = np.arange(ids.shape[1]) < flatten_lists(shard["ids"])[1][:, None]
        num_terms = maxima.shape[1]
        queries = _pad_to_matrix(*flatten_lists(batch["weights"]), at_least=num_terms)[
            :, :num_terms
        ]
        exact_dtype = _select_exact_dtype(queries, forward)
        weights = maxima, minima, forward.reshape(*ids.shape, num_terms)
        blocks = Blocks(
            ids, filled, *(values.astype(exact_dtype) for values in weights)
        )
        for start in range(0, len(queries), QUERIES_IN_STEP):
            query_ids = batch["vec_id"].slice(start, QUERIES_IN_STEP).to_numpy()
            query_chunk = queries[start : start + QUERIES_IN_STEP].astype(exact_dtype)
            scores, top_ids, _ = search_top_k(
                blocks, query_chunk, k, query_ids if skip_own_id else None
            )
            is_hit = scores > -np.inf
            hit_query_ids = query_ids[is_hit.nonzero()[0]]
            hits.append(
                np.stack(
                    [hit_query_ids, top_ids[is_hit], scores[is_hit].astype(np.int64)]
                )
            )
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])


def _pad_to_matrix(
    values: np.ndarray, lengths: np.ndarray, at_least: int = 0
) -> np.ndarray:
    """Convert flattened lists to a zero-padded matrix with one row per list."""
    matrix = np.zeros((len(lengths), lengths.max(initial=at_least)), np.int64)
    matrix[ragged_indices(lengths)] = values
    return matrix


def _select_exact_dtype(queries: np.ndarray, weights: np.ndarray) -> type:
    """Return the fastest dtype that represents every partial sum of a score exactly."""
    max_l1_norm = np.abs(queries.astype(float)).sum(axis=1).max(initial=1)
    score_bound = max_l1_norm * max(
        float(weights.max(initial=1)), -float(weights.min(initial=0))
    )
    return (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**52 else object
    )


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return scores.clip(LONG.min, LONG.max) if scores.dtype == object else scores

"""Exact near-duplicate detection for embeddings, using int8 dot products as a prefilter.

A unit vector u is quantized to ``scale * codes`` with 8-bit codes, and its ``error`` is the norm of
the residual. By Cauchy-Schwarz, the dot product of two quantized vectors is within
``error_u + (1 + error_u) * error_v`` of their cosine similarity. Only pairs that could reach the
threshold under this bound are recomputed in double precision, so there are no false negatives.

Each label's vectors are partitioned into blocks, and each task multiplies one block pair, tile by
tile. Compute is quadratic in the label's size, while per-task memory and output rows are bounded.
Block size grows with the label up to that bound, and until then the shuffle size is linear.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.llm import graph
from faultlens.llm.batches import flatten_lists
from faultlens.llm.frames import salt_by_key
from faultlens.llm.vectors import TASKS_PER_CORE, is_finite, bounded_partition_size
from faultlens.session import materialize, ship_library

COMPARED_WITHIN = ["label", "length"]
# Block sizes are measured in vector elements. Only one tile at a time is held in double precision.
SMALLEST_BLOCK = 1 << 20
LARGEST_BLOCK = 1 << 23
COMPONENTS_AT_ONCE = 1 << 20
TILE_ROWS = 512
LARGEST_CODE = 127
# Tolerance for single-precision rounding error when computing the upper bound.
ROUNDING_SLACK = 1e-5


class Quantized(NamedTuple):
    """Unit vectors as int8 codes, with a per-vector scale and quantization error."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantized":
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scale = (np.abs(unit_vectors).max(axis=1) / LARGEST_CODE).astype(np.float32)
        codes = np.rint(unit_vectors / scale[:, None])
        error = np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)
        return cls(codes.astype(np.int8), scale, error.astype(np.float32))

    def take(self, indices: np.ndarray) -> "Quantized":
        return Quantized(*(values[indices] for values in self))

    def cosine_ceiling(self, other: "Quantized") -> np.ndarray:
        """Return an upper bound on the cosine similarity of each pair of vectors."""
        # BLAS has no integer matmul, but float sums are exact as long as they fit in the mantissa.
        dtype = (
            np.float32 if self.codes.shape[1] * LARGEST_CODE**2 < 2**24 else np.float64
        )
        product = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        error = self.error[:, None]
        estimate = product * self.scale[:, None] * other.scale
        return estimate + (error + ROUNDING_SLACK) + (1 + error) * other.error


class _BlockSlice(NamedTuple):
    """One side of a tile: the row indices of part of a block and their quantized vectors."""

    rows: np.ndarray
    quantized: Quantized


def near_duplicates(
    vectors: DataFrame, threshold: float = 0.98, components_per_block: int | None = None
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two vectors are linked if they have the same ``label`` and dimension, and are equal or have a
    cosine similarity of at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and the vector with that id is marked ``kept``.

    A vector has no links if its id or label is null, or if it is null, empty, zero or contains a
    null or non-finite element. Duplicate rows count as one vector and each gets the same result.
    """
    ship_library(vectors.sparkSession)
    is_comparable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.array(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    )
    hashed = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        "label",
        "embedding",
        F.when(is_comparable, digest).alias("digest"),
    )
    deduplicated = materialize(
        graph.deduplicate_by_digest(hashed, "label", "embedding")
    )
    link_stats = (
        _replicate_to_block_pairs(deduplicated.drop("digest"), components_per_block)
        .groupBy(*COMPARED_WITHIN, "first_piece", "second_piece")
        .applyInArrow(
            lambda pair: _link_blocks(pair, threshold), graph.LINK_STATS_SCHEMA
        )
    )
    return graph.with_components(hashed, deduplicated, link_stats).select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _choose_block_size(vectors: DataFrame) -> int:
    """Choose the elements per block so the largest label's block pairs saturate the cluster."""
    label_sizes = vectors.groupBy(*COMPARED_WITHIN).agg(
        F.sum("length").alias("components")
    )
    max_size = label_sizes.agg(F.max("components")).first()[0] or 0
    n_tasks = TASKS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism
    return bounded_partition_size(
        max_size, math.sqrt(2 * n_tasks), SMALLEST_BLOCK, LARGEST_BLOCK
    )


def _replicate_to_block_pairs(
    vectors: DataFrame, components_per_block: int | None
) -> DataFrame:
    """Replicate each vector to every block pair containing its block, including the self-pair."""
    with_length = vectors.withColumn("length", F.size("embedding"))
    block_size = components_per_block or _choose_block_size(with_length)
    salted = salt_by_key(
        with_length, COMPARED_WITHIN, "id", block_size, F.col("length")
    )
    other_block = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    return salted.withColumn("other", other_block).withColumns(
        {
            "first_piece": F.least("piece", "other"),
            "second_piece": F.greatest("piece", "other"),
        }
    )


def _link_blocks(pair: pa.Table, threshold: float) -> pa.Table:
    vectors = flatten_lists(pair["embedding"])[0].reshape(pair.num_rows, -1)
    accumulator = graph.LinkAccumulator(
        pair["id"].to_numpy(), pair["copies"].to_numpy()
    )
    for left, right in _iter_tiles(pair, vectors):
        is_candidate = left.quantized.cosine_ceiling(right.quantized) >= threshold
        if is_candidate.any():
            left_idx, right_idx = np.nonzero(
                np.triu(is_candidate, 1) if left is right else is_candidate
            )
            is_match = (
                _cosine_similarities(
                    vectors[left.rows], left_idx, vectors[right.rows], right_idx
                )
                >= threshold
            )
            accumulator.add(
                left.rows[left_idx[is_match]], right.rows[right_idx[is_match]]
            )
    return accumulator.to_table()


def _iter_tiles(
    pair: pa.Table, vectors: np.ndarray
) -> Iterator[tuple[_BlockSlice, _BlockSlice]]:
    """Iterate over slice pairs covering all vector pairs across two blocks, or within one block."""
    slice_rows = min(max(COMPONENTS_AT_ONCE // vectors.shape[1], 1), TILE_ROWS)

    def slice_block(block_id: int) -> list[_BlockSlice]:
        block = np.flatnonzero(pair["piece"].to_numpy() == block_id)
        chunks = (
            block[start : start + slice_rows]
            for start in range(0, len(block), slice_rows)
        )
        return [
            _BlockSlice(rows, Quantized.of(_to_scaled_float64(vectors[rows])))
            for rows in chunks
        ]

    first = pair["first_piece"][0].as_py()
    second = pair["second_piece"][0].as_py()
    if first == second:
        return itertools.combinations_with_replacement(slice_block(first), 2)
    return itertools.product(slice_block(first), slice_block(second))


def _cosine_similarities(
    vectors: np.ndarray, left_idx: np.ndarray, other: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute row-wise float64 cosine similarity of ``vectors[left_idx]`` and ``other[right_idx]``."""
    vectors = _to_scaled_float64(vectors)
    other = _to_scaled_float64(other)
    products = np.empty(len(left_idx))
    pairs_per_batch = max(COMPONENTS_AT_ONCE // vectors.shape[1], 1)
    for start in range(0, len(left_idx), pairs_per_batch):
        batch = slice(start, start + pairs_per_batch)
        products[batch] = np.einsum(
            "ij,ij->i", vectors[left_idx[batch]], other[right_idx[batch]]
        )
    return products / (
        np.linalg.norm(vectors, axis=1)[left_idx]
        * np.linalg.norm(other, axis=1)[right_idx]
    )


def _to_scaled_float64(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, keeping squares in range and cosines intact."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])

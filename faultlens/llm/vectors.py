"""Shared helpers for embedding operators."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Task durations vary, so several tasks per core are needed to keep all cores busy.
TASKS_PER_CORE = 4


def bounded_partition_size(
    total: int, n_partitions: float, min_size: int, max_size: int
) -> int:
    """Return ``total / n_partitions``, rounded up and clamped to ``[min_size, max_size]``.

    In an all-pairs comparison, each vector is shuffled once per partition. Use the fewest
    partitions that keep the cluster busy, as long as each still fits in a task's memory.
    """
    return min(max(math.ceil(total / n_partitions), min_size), max_size)


def is_finite(embedding: Column | str) -> Column:
    """Check that the vector is non-null and all its components are finite. Never returns null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.coalesce(F.forall(embedding, lambda x: F.abs(x) < math.inf), F.lit(False))

"""Detection of duplicate rows that a repeated load stored under new keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.operators.joins import lookup, sparse_lookup
from faultlens.session import materialize


def find_duplicate_rows(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return rows that match a row with a lower ``key`` on ``columns``, using null-safe equality.

    ``original_id`` is the lowest key in a duplicate group and ``copies`` is the group size. A first
    pass shuffles only row hashes to find candidates. These are then compared in full, so hash
    collisions do not affect the result.
    """
    rows = df.select(
        key, F.struct(*columns).alias("content"), F.xxhash64(*columns).alias("hash")
    )
    duplicate_hashes = materialize(
        rows.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidates = materialize(
        sparse_lookup(rows, duplicate_hashes, "hash", spread_by=key, how="left_semi")
    )
    groups = candidates.groupBy("content").agg(
        F.min(key).alias("original_id"), F.count("*").alias("copies")
    )
    return (
        lookup(candidates, groups, "content", spread_by=key)
        .filter(F.col(key) != F.col("original_id"))
        .select(key, "content.*", "original_id", "copies")
    )

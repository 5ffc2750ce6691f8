"""Size-bounded sharding by extendible hashing, using only DataFrame operations.

A bucket holds the documents whose hash starts with its ``depth``-bit prefix. Only buckets over the
byte limit are split, on the next bit, so other shards are unaffected as the corpus grows. A bucket
id is its prefix preceded by a 1 bit, so the children of bucket n are 2n and 2n + 1.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.shaping import unique_column_name
from faultlens.operators.joins import lookup
from faultlens.session import materialize

HASH_BITS = 62
# Additional prefix bits evaluated for oversized buckets in each pass over the document sizes.
BITS_PER_PASS = 4
SHARD_COLUMNS = ("shard", "depth", "shard_bytes")


def with_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add each document's ``shard``, with that shard's ``depth`` and text size (``shard_bytes``).

    Documents are hashed by id, or by text if the id is null. Null text counts as zero bytes, and
    duplicate rows each count towards the size. Rows with the same hash cannot be split, so a shard
    exceeds ``max_bytes`` only if it consists of one oversized document or duplicates of one document.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    sizes = materialize(
        docs.select(_full_hash().alias("hash"), n_bytes.alias("n_bytes"))
    )
    total_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    global_depth = math.ceil(math.log2(max(total_bytes / max_bytes, 1)))
    slot_col = unique_column_name(docs, "slot")
    buckets_col = unique_column_name(docs, "buckets")
    directory = _build_bucket_directory(
        _split_oversized_buckets(sizes, max_bytes, global_depth), global_depth
    )
    docs_with_slot = docs.withColumn(
        slot_col, _ancestor_bucket(_full_hash(), HASH_BITS, global_depth)
    )
    joined = lookup(
        docs_with_slot,
        materialize(directory.toDF(slot_col, buckets_col)),
        slot_col,
        "doc_id",
    )
    bucket = F.filter(
        buckets_col,
        lambda b: _ancestor_bucket(_full_hash(), HASH_BITS, b.depth) == b.shard,
    )[0]
    return joined.withColumns({name: bucket[name] for name in SHARD_COLUMNS}).drop(
        slot_col, buckets_col
    )


def write_shards(docs: DataFrame, folder: str, max_bytes: int) -> DataFrame:
    """Write one Parquet file per ``shard=<n>`` partition to a new folder and read the result back."""
    sharded = with_shards(docs, max_bytes)
    sharded.repartition("shard").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(sharded.schema).parquet(folder)


def _full_hash() -> Column:
    """Return a document's bucket id at the maximum depth."""
    doc_hash = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    return F.shiftrightunsigned(doc_hash, 64 - HASH_BITS) + (1 << HASH_BITS)


def _ancestor_bucket(
    bucket: Column, depth: Column | int, target_depth: Column | int
) -> Column:
    return F.call_function("shiftright", bucket, F.lit(depth - target_depth))


def _split_oversized_buckets(
    sizes: DataFrame, max_bytes: int, global_depth: int
) -> DataFrame:
    """Return the leaf buckets as ``SHARD_COLUMNS``. Later passes aggregate only oversized buckets."""
    leaf_dfs = []
    min_depth = 0
    max_depth = global_depth
    while True:
        max_depth = min(max_depth + BITS_PER_PASS, HASH_BITS)
        buckets = materialize(_buckets(sizes, min_depth, max_depth, max_bytes))
        leaf_dfs.append(buckets.filter(~F.col("splits")).select(*SHARD_COLUMNS))
        oversized = buckets.filter("splits").select("shard")
        if oversized.count() == 0:
            return reduce(DataFrame.union, leaf_dfs)
        join_condition = _ancestor_bucket(F.col("hash"), HASH_BITS, max_depth) == F.col(
            "shard"
        )
        sizes = materialize(sizes.join(oversized, join_condition, "left_semi"))
        min_depth = max_depth + 1


def _buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the leaf buckets in a depth range, plus buckets at ``max_depth`` that need splitting."""

    def agg_exprs(bytes_col: str, min_hash_col: str, max_hash_col: str) -> list[Column]:
        return [F.sum(bytes_col), F.min(min_hash_col), F.max(max_hash_col)]

    def needs_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    stat_cols = "shard_bytes", "lowest", "highest"
    nodes = (
        sizes.groupBy(_ancestor_bucket(F.col("hash"), HASH_BITS, max_depth))
        .agg(*agg_exprs("n_bytes", "hash", "hash"))
        .toDF("cell", *stat_cols)
        .withColumn("depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth))))
        .groupBy(_ancestor_bucket(F.col("cell"), max_depth, F.col("depth")), "depth")
        .agg(*agg_exprs(*stat_cols))
        .toDF("shard", "depth", *stat_cols)
    )
    sibling_window = Window.partitionBy(F.shiftright("shard", 1))
    exists = (F.col("depth") == 0) | needs_split(
        *(expr.over(sibling_window) for expr in agg_exprs(*stat_cols))
    )
    flagged = nodes.withColumns(
        {"exists": exists, "splits": needs_split(*map(F.col, stat_cols))}
    )
    return flagged.filter(
        F.col("exists") & (~F.col("splits") | (F.col("depth") == max_depth))
    )


def _build_bucket_directory(buckets: DataFrame, global_depth: int) -> DataFrame:
    """Map each ``global_depth``-bit prefix to the buckets that can contain its documents.

    A shallower bucket is listed under every prefix it covers. Deeper buckets share their prefix's
    entry, so that one skewed prefix does not repeatedly double the directory size.
    """
    depth, shard = F.col("depth"), F.col("shard")
    start_slot, stop_slot = (
        F.call_function("shiftleft", bound, global_depth - depth)
        for bound in (shard, shard + 1)
    )
    slots = F.when(
        depth < global_depth, F.sequence(start_slot, stop_slot - 1)
    ).otherwise(F.array(_ancestor_bucket(shard, depth, global_depth)))
    entries = buckets.withColumn("slot", F.explode(slots))
    return entries.groupBy("slot").agg(F.collect_list(F.struct(*SHARD_COLUMNS)))

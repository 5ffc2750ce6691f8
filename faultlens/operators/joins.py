"""Join and aggregation helpers that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.shaping import column_named, unique_column_name
from faultlens.operators import bloom
from faultlens.session import estimated_bytes, materialize, shuffle_partitions

# Salting the 1,000 most frequent keys leaves no unsalted key with more than 0.1% of the rows.
MAX_SALTED_KEYS = 1_000
KEY_SAMPLE_FRACTION = 0.01
# Salted groups hash to arbitrary partitions, so they must be much smaller than one to balance out.
SALTS_PER_PARTITION = 64
# A Bloom filter costs two passes over its keys, so require this ratio of data size to key size.
BLOOM_MIN_BENEFIT_RATIO = 2


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check Spark's size estimate against ``max_bytes`` (default: session broadcast threshold)."""
    if max_bytes is None:
        max_bytes = (
            df.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
    return estimated_bytes(df) <= max_bytes


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join facts to a lookup table with few rows per key, using an inner or left join type.

    The table is broadcast if it is small enough. Otherwise skewed keys are salted using the
    ``spread_by`` column of the facts, and only those keys' lookup rows are replicated. The salt is
    a hash, so it is deterministic across task retries.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return facts.join(F.broadcast(table), join_keys, how)
    n_salts = _estimate_salt_counts(facts, join_keys)
    if n_salts is None:
        return facts.join(table, join_keys, how)
    salt_col = unique_column_name(facts, "salt", table)
    salted_facts = facts.withColumn(salt_col, F.pmod(F.hash(spread_by), n_salts))
    replicated_table = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_table, [*join_keys, salt_col], how).drop(
        salt_col
    )


def sparse_lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str,
    spread_by: str | None = None,
    how: str = "inner",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Perform a ``lookup`` where few fact rows match, preserving the fact column order.

    If the table is too large to broadcast, a Bloom filter on its keys selects the candidate facts,
    and only those are shuffled. Left and anti joins read the remaining facts in a second scan, so
    both inputs should be materialized. Omit ``spread_by`` if the join key is unique in ``facts``.
    """

    def join_table(df: DataFrame) -> DataFrame:
        return (
            lookup(df, table, on, spread_by, how)
            if spread_by
            else df.join(table, on, how)
        )

    keys = table.select(on)
    if fits_broadcast(table, broadcast_bytes):
        joined = facts.join(F.broadcast(table), on, how)
    elif (bloom_filter := _plan_bloom_filter(facts, keys)) is None:
        joined = join_table(facts)
    else:
        joined = join_table(bloom_filter.keep(facts, keys))
        if how not in ("inner", "left_semi"):
            joined = joined.unionByName(
                bloom_filter.rule_out(facts, keys), allowMissingColumns=True
            )
    return joined.select(
        *map(column_named, dict.fromkeys([*facts.columns, *joined.columns]))
    )


def flag_matched_keys(
    facts: DataFrame, keys: DataFrame, on: str, spread_by: str, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether each row's key is in the unique ``keys``.

    If ``keys`` is too large to broadcast, the facts are joined to the unmatched keys instead. There
    are normally few of these, in which case only keys are shuffled, not fact rows.
    """
    lookup_keys, flag_on_match = keys.select(on), True
    if not fits_broadcast(lookup_keys):
        lookup_keys = materialize(find_unmatched_keys(facts, keys, on))
        flag_on_match = False
    joined = sparse_lookup(
        facts, lookup_keys.withColumn(flag, F.lit(True)), on, spread_by, "left"
    )
    return joined.withColumn(
        flag, F.col(on).isNotNull() & (F.col(flag).isNotNull() == flag_on_match)
    )


def find_unmatched_keys(facts: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return the distinct keys in ``facts`` that are not in ``keys``."""
    known_keys = prefilter(keys.select(on), facts, [on])
    return facts.select(on).distinct().join(known_keys, on, "left_anti")


def prefilter(df: DataFrame, filter_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop rows whose key is not in ``filter_df`` where possible without shuffling ``df``.

    This is only an optimization ahead of a step that would discard those rows anyway. Key sets too
    large to broadcast use a Bloom filter of bounded size. No rows are dropped if the keys exceed
    its capacity or are nearly as large as ``df`` itself.
    """
    keys = filter_df.select(*on)
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys.distinct()), list(on), "left_semi")
    bloom_filter = _plan_bloom_filter(df, keys)
    return bloom_filter.keep(df, keys) if bloom_filter else df


def split_skewed_keys(
    df: DataFrame, key_cols: Sequence[str], rows_per_task: int
) -> list[DataFrame]:
    """Split rows into non-skewed and skewed keys for aggregations that all include ``key_cols``.

    The first DataFrame is repartitioned by key to avoid further shuffles, averaging at most
    ``rows_per_task`` rows per partition to avoid spills. Skewed keys, if any, form a second that is
    not repartitioned, so each aggregation distributes it by its full grouping key.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(df.count() // rows_per_task + 1, parallelism)
    n_salts = _estimate_salt_counts(df, list(key_cols))
    if n_salts is None:
        return [df.repartition(n_partitions, *key_cols)]
    return [
        df.filter(n_salts == 1).repartition(n_partitions, *key_cols),
        df.filter(n_salts > 1),
    ]


def _plan_bloom_filter(df: DataFrame, keys: DataFrame) -> bloom.BloomFilter | None:
    if BLOOM_MIN_BENEFIT_RATIO * estimated_bytes(keys) > estimated_bytes(df):
        return None
    n_keys = keys.agg(F.approx_count_distinct(F.xxhash64(*keys.columns))).first()[0]
    return bloom.BloomFilter.sized_for(n_keys) if n_keys <= bloom.MAX_KEYS else None


def _estimate_salt_counts(facts: DataFrame, key_cols: list[str]) -> Column | None:
    """Estimate the number of salts for each key, in proportion to its share of all rows.

    Shares are estimated from a sample, which affects only data distribution and never the result.
    Returns None if no key is frequent enough to need salting.
    """
    key_hash = F.xxhash64(*key_cols)
    sample = facts.sample(KEY_SAMPLE_FRACTION, seed=0).select(
        key_hash.alias("key_hash")
    )
    repeated_keys = sample.rollup("key_hash").count().filter(F.col("count") > 1)
    key_counts = dict(repeated_keys.orderBy(F.desc("count")).take(MAX_SALTED_KEYS + 1))
    sample_size = key_counts.pop(None, 1)
    total_salts = SALTS_PER_PARTITION * shuffle_partitions(facts.sparkSession)
    # Allow at most one salt per sampled row, which is the resolution of the estimate.
    salt_counts = {
        key: min(total_salts * count // sample_size, count)
        for key, count in key_counts.items()
    }
    skewed_keys = {key: n for key, n in salt_counts.items() if n > 1}
    if not skewed_keys:
        return None
    salt_count_map = F.map_from_arrays(
        *(F.lit(np.array(column)) for column in zip(*skewed_keys.items()))
    )
    return F.when(key_hash.isin(*skewed_keys), salt_count_map[key_hash]).otherwise(1)

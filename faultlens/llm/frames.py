"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.operators.joins import lookup, sparse_lookup
from faultlens.session import materialize

# Id lists get a higher broadcast threshold because broadcasting them avoids shuffling full texts.
ID_BROADCAST_BYTES = 16 << 20


def salt_by_key(
    df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    target_cost: int,
    row_cost: Column | None = None,
) -> DataFrame:
    """Salt each key into buckets of about ``target_cost``, adding ``pieces`` and ``piece``.

    ``pieces`` is the key's bucket count and ``piece`` is the row's salt. Each row costs 1 by
    default. The salt is a hash of ``spread_by``, so it is deterministic across task retries.
    """
    total_cost = F.count("*") if row_cost is None else F.sum(row_cost)
    bucket_counts = df.groupBy(*key).agg(
        F.ceil(total_cost / target_cost).cast("int").alias("pieces")
    )
    skewed_keys = materialize(bucket_counts.filter(F.col("pieces") > 1))
    with_counts = lookup(df, skewed_keys, key, spread_by, "left").fillna({"pieces": 1})
    return with_counts.withColumn("piece", F.pmod(F.hash(spread_by), "pieces"))


def exclude_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, with minimal shuffling."""
    excluded_ids = materialize(ids.select("doc_id").distinct())
    return sparse_lookup(
        docs, excluded_ids, "doc_id", None, "left_anti", ID_BROADCAST_BYTES
    )

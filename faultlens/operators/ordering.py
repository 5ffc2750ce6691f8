"""Distributed prefix sums and row numbers for data too large to sort in a single task.

Rows are split into contiguous ranges of the sort order, called *slices*. Each slice is aggregated
independently, and only the per-slice totals are sorted globally to compute offsets. ``slice_by``
must be non-null, non-decreasing along ``order_by`` and equal for tied rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.shaping import as_column
from faultlens.session import materialize, shuffle_partitions

# Boundaries are sampled at random, so buckets must be much smaller than a partition to avoid skew.
BOUNDARIES_PER_PARTITION = 32
MAX_BOUNDARIES = 1 << 17


def with_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a slice ID by range partitioning, which balances slices even for clustered values.

    Spark samples the boundaries, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(output_col, F.spark_partition_id())
    )


def with_prefix_sums(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[Column | str],
    slice_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_overall`` for each named measure.

    ``<name>_before`` is the sum over the rows of the group that sort strictly earlier, so tied
    rows get the same value. ``<name>_overall`` is the group total.
    """
    keyed, keys = _with_slice_keys(df, slice_by, group_by)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    peers = window.rangeBetween(Window.currentRow, Window.currentRow)
    local_sums = {
        f"_in_{n}": F.sum(v).over(window) - F.sum(v).over(peers)
        for n, v in measures.items()
    }
    return (
        keyed.withColumns(local_sums)
        .join(_slice_offsets(keyed, measures, keys), keys, "left")
        .withColumns(
            {f"{n}_before": F.col(f"{n}_before") + F.col(f"_in_{n}") for n in measures}
        )
        .select(
            *df.columns,
            *(f"{n}_{suffix}" for n in measures for suffix in ("before", "overall")),
        )
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    slice_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Rank the rows of each group from 1. Ranks are consecutive unless there are ties."""
    keyed, keys = _with_slice_keys(df, slice_by, group_by)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        keyed.withColumn("_rank", F.rank().over(window))
        .join(_slice_offsets(keyed, {"_rows": F.lit(1)}, keys), keys, "left")
        .select(*df.columns, (F.col("_rows_before") + F.col("_rank")).alias(output_col))
    )


def with_row_numbers(
    df: DataFrame, output_col: str, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Number the rows of each group from 1 in a single shuffle, even with many or skewed groups.

    ``df`` should be materialized, with no null group keys and no ties. A bounded sample splits
    large groups into buckets, which are counted up front. The boundaries do not affect the result.
    """
    sort_key = F.struct(*order_by)
    num_bounds = min(
        BOUNDARIES_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_BOUNDARIES
    )
    is_sampled = F.xxhash64(group_col, sort_key) / 2.0**64 + 0.5 < num_bounds / max(
        df.count(), 1
    )
    sampled = (
        df.filter(is_sampled)
        .select(group_col, sort_key.alias("cut"))
        .limit(2 * num_bounds)
    )
    group_samples = sampled.groupBy(group_col).agg(
        F.sort_array(F.collect_list("cut")).alias("_cuts")
    )
    bounds = F.broadcast(materialize(group_samples.filter(F.size("_cuts") > 1)))

    def search_step(acc: Column, stride: Column) -> Column:
        """Run one step of a binary search for the number of boundaries at or before a row."""
        return F.when(
            F.get("_cuts", acc + stride - 1) <= sort_key, acc + stride
        ).otherwise(acc)

    strides = F.lit([2**bit for bit in reversed(range(num_bounds.bit_length() + 1))])
    bucket = F.when(F.isnull("_cuts"), 0).otherwise(
        F.aggregate(strides, F.lit(0), search_step)
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy(group_col).orderBy("_piece")
    )
    by_bucket = (
        df.join(bounds, group_col)
        .withColumn("_piece", bucket)
        .groupBy(group_col, "_piece")
    )
    offsets = by_bucket.agg((running_count - F.count("*")).alias("_before"))
    local_number = F.row_number().over(
        Window.partitionBy(group_col, "_piece").orderBy(*order_by)
    )
    return (
        df.join(bounds, group_col, "left")
        .withColumn("_piece", bucket)
        .withColumn("_number", local_number)
        .join(F.broadcast(offsets), [group_col, "_piece"], "left")
        .select(
            *df.columns,
            (F.coalesce("_before", F.lit(0)) + F.col("_number")).alias(output_col),
        )
    )


def exact_quantiles(
    df: DataFrame, value_col: str, group_by: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute the non-null ``count`` and exact nearest-rank quantiles for each group.

    The quantile at level q is the ceil(q * n)-th smallest of the n non-null values.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    sliced = with_range_slices(value_counts, [*group_by, value_col], "slice")
    count = F.col("count")
    cumulative = with_prefix_sums(
        sliced, {"count": count}, [value_col], ["slice"], group_by
    )

    def quantile(level: float) -> Column:
        reaches_level = F.col("count_before") + count >= level * F.col("count_overall")
        return F.min(F.when(reaches_level, F.col(value_col)))

    quantiles = (quantile(level).alias(name) for name, level in levels.items())
    return cumulative.groupBy(*group_by).agg(F.sum(count).alias("count"), *quantiles)


def _with_slice_keys(
    df: DataFrame, slice_by: Sequence[Column | str], group_by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add slice and group key columns, returning the DataFrame and the key names.

    The group key comes last and is a struct, so joins match even when one of its fields is null.
    """
    keys = {f"_slice{index}": as_column(expr) for index, expr in enumerate(slice_by)}
    if group_by:
        keys["_group"] = F.struct(*group_by)
    return df.withColumns(keys), list(keys)


def _slice_offsets(
    df: DataFrame, measures: Mapping[str, Column], keys: list[str]
) -> DataFrame:
    """Compute each slice's exclusive prefix sums and the totals for its group.

    The result is joined on the window's partition keys, so the input rows are shuffled only once.
    """
    window = Window.partitionBy(*(key for key in keys if key == "_group"))
    sums = df.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    return sums.select(
        *keys,
        *(
            (F.sum(n).over(window.orderBy(*keys)) - F.col(n)).alias(f"{n}_before")
            for n in measures
        ),
        *(F.sum(n).over(window).alias(f"{n}_overall") for n in measures),
    )

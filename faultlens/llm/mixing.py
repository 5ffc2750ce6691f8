"""Mix data sources to target weights, with a cap on the number of epochs per source.

The word budget is allocated by capped water-filling. Each document is repeated once per full epoch
in its source's target, and the remainder is filled by sampling documents in a seeded order. Sources
are kept in DataFrames, so there may be any number of them, and texts are not shuffled as long as
the source table is small enough to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.domain import SEED
from faultlens.functions.shaping import total, unique_column_name
from faultlens.operators.joins import lookup
from faultlens.operators.ordering import with_range_slices, with_rank, with_prefix_sums
from faultlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SAMPLE_KEY_RANGE = 2.0**63

# Takes one row per ``source`` and adds its ``weight``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0)))


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_cols = ["unnamed", "source"]
        flagged = sources.withColumn("unnamed", F.isnull("source"))
        sliced = with_range_slices(flagged, sort_cols, "slice")
        cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
        ranked = with_rank(sliced, "place", sort_cols, ["slice"])
        return ranked.select(
            *sources.columns, F.lit(list(cycle))[cycle_index].alias("weight")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: Weighting,
    max_epochs: int = 3,
    budget: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated to sources by
    weight. Each target is capped at ``max_epochs`` times the source size; any excess is
    redistributed by weight and goes unused only if every source is capped. A source's sampled size
    differs from its target by at most half a document.

    Null is treated as a separate source, and a null text has size 0. Sources with no words or no
    positive weight get no copies. Duplicate rows are each counted and get the same number of
    copies. A document's sample key depends only on the seed and its id (or its text if the id is
    null), so reruns are deterministic.
    """
    sizes = _sizes(docs, seed)
    rules = _build_sampling_rules(sizes, weight_fn, max_epochs, budget)
    planned = lookup(sizes, rules, "key", "draw")
    copies = _copies(F.col("draw"), F.col("rule")).alias("copies")
    return planned.select(
        "doc_id", "key.source", "size", "source_size", "target", copies
    )


def mix(
    docs: DataFrame,
    weight_fn: Weighting,
    max_epochs: int = 3,
    budget: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Repeat each row of ``docs`` by the number of copies that ``plan_mix`` assigns to it."""
    key = unique_column_name(docs, "key")
    rule = unique_column_name(docs, "rule")
    rules = _build_sampling_rules(
        _sizes(docs, seed), weight_fn, max_epochs, budget
    ).select("key", "rule")
    with_rules = lookup(
        docs.withColumn(key, _source_key()), rules.toDF(key, rule), key, "doc_id"
    )
    repeats = F.array_repeat(F.lit(True), _copies(_sample_key(seed), F.col(rule)))
    return with_rules.withColumn(rule, F.explode(repeats)).drop(key, rule)


def allocate_capped_budget(sources: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` column: each row's share of the budget by ``weight``, limited to ``cap``.

    Each iteration caps the sources whose share exceeds their limit and redistributes the remaining
    budget among the rest. Shares only increase, so the loop ends once no new source is capped.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("cap")
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale > cap
        aggregates = (
            F.count_if(is_capped),
            total(cap, is_capped),
            total(weight, ~is_capped),
        )
        n_capped, capped_total, uncapped_weight = sources.agg(*aggregates).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * scale, cap.cast("double"))
            )
        scale = max((budget - capped_total) / uncapped_weight, scale)
        prev_n_capped = n_capped


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source")


def _sample_key(seed: int) -> Column:
    """Return a document's seeded sort key for sampling, in ``[0, SAMPLE_KEY_RANGE)``."""
    fallback_text = F.when(F.col("doc_id").isNull(), F.col("text"))
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", fallback_text), 1)


def _copies(sample_key: Column, rule: Column) -> Column:
    return rule["epochs"] + F.when(sample_key <= rule["last_draw"], 1).otherwise(0)


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    columns = (
        _source_key().alias("key"),
        _sample_key(seed).alias("draw"),
        size.alias("size"),
    )
    return materialize(docs.select("doc_id", *columns))


def _build_sampling_rules(
    sizes: DataFrame, weight_fn: Weighting, max_epochs: int, budget: float
) -> DataFrame:
    """Return the size, target and sampling ``rule`` for each source ``key``.

    A rule holds the number of full ``epochs`` and ``last_draw``, the largest sample key that gets
    an extra copy.
    """
    counts = F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    sources = materialize(weight_fn(sizes.groupBy("key.source").agg(*counts)))
    word_budget = budget * sources.agg(total("source_size")).first()[0]
    allocated = allocate_capped_budget(
        sources.withColumn("cap", F.col("source_size") * max_epochs), word_budget
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = allocated.withColumns(
        {
            "key": _source_key(),
            "epochs": epochs.cast("int"),
            "remainder": F.col("target") - epochs * F.col("source_size"),
        }
    )
    rule = F.struct("epochs", "last_draw").alias("rule")
    with_cutoffs = targets.join(_find_sampling_cutoffs(sizes, targets), "key", "left")
    return materialize(with_cutoffs.select("key", "source_size", "target", rule))


def _find_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's largest sample key whose document midpoint fits in the target remainder.

    For a source of n documents, prefix sums use about sqrt(n) slices of sqrt(n) documents each.
    """
    key_sizes = sizes.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    joined = lookup(
        key_sizes, targets.select("key", "n_docs", "remainder"), "key", "draw"
    )
    slice_id = F.floor(F.col("draw") / SAMPLE_KEY_RANGE * F.sqrt("n_docs"))
    cumulative = with_prefix_sums(
        joined.filter(F.col("remainder") > 0),
        {"size": F.col("size")},
        ["draw"],
        [slice_id],
        ["key"],
    )
    sampled = cumulative.filter(
        F.col("size_before") + F.col("size") / 2 <= F.col("remainder")
    )
    return sampled.groupBy("key").agg(F.max("draw").alias("last_draw"))

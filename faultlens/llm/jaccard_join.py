"""Exact Jaccard self-join of documents on word shingles, using signature trees.

1. Deduplicate documents by shingle set, and keep only the shingles shared with another set.
2. Partition the remaining candidates into signature trees of bounded size, colocating likely
   matches in the same tree.
3. Find candidate tree pairs. The roots are too numerous and too wide to compare as bitmaps, so
   their bits are stored as rows and intersected with an equi-join on prefix shingles only. Root
   pairs whose maximum overlap is too small for their sizes are pruned before any set is shuffled.
4. In each task, traverse one candidate pair of trees, or one tree against itself.

Shingles are compared by 64-bit hashes. Group size is not capped: a near-duplicate group of any size
is split into trees, and all its links are counted without being materialized.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.shaping import make_struct
from faultlens.llm import graph, shared_shingles, signature_tree
from faultlens.llm.batches import flatten_lists
from faultlens.llm.frames import salt_by_key, exclude_documents
from faultlens.operators.joins import lookup
from faultlens.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SHINGLES_PER_TREE = 1 << 20
# Fixed overhead per leaf, in shingles. This also bounds the number of leaves in a tree.
LEAF_COST = 512
ROOTS_PER_PIECE = 1 << 10


def cluster_similar_documents(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    shingles_per_tree: int = SHINGLES_PER_TREE,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    A document's shingle set holds its distinct n-grams of ``width`` words, with A-Z lowercased; a
    shorter document has one shingle of all its words. Two documents are linked if their Jaccard
    similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component.

    A group of n near duplicates has up to n * n links to count. With ``count_links=False``,
    ``n_links`` is omitted and trees already known to be connected are not compared. The resulting
    components are the same.

    A document with no text, words or id has no links. Duplicate rows count as one document and
    each gets the same result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summaries = materialize(shared_shingles.summarize_shingle_sets(docs, width))
    deduplicated = materialize(graph.deduplicate_by_digest(summaries, "n_shingles"))
    texts = exclude_documents(
        docs.dropna(subset="doc_id"), _exact_duplicate_ids(summaries, deduplicated)
    )
    candidates = materialize(
        shared_shingles.candidates(texts, deduplicated, width, ratio)
    )
    shingle_sets = candidates.drop("n_leading").join(
        deduplicated.select("id", "copies"), "id"
    )

    def compare_trees(leaves: DataFrame, meetings: DataFrame) -> DataFrame:
        pairs = (
            _attendance(leaves, meetings)
            .join(shingle_sets, "id")
            .groupBy("first_tree", "second_tree")
        )
        return pairs.applyInArrow(
            lambda pair: _link_trees(pair, ratio), graph.LINK_STATS_SCHEMA
        )

    leaves = _partition_into_trees(
        _group_candidates(candidates, ratio), shingles_per_tree
    )
    if count_links or leaves.filter(F.col("pieces") > 1).count() == 0:
        link_stats = compare_trees(leaves, _candidate_tree_pairs(leaves, ratio))
    else:
        link_stats = _spanning_link_stats(
            leaves, compare_trees, ratio, shingles_per_tree
        )
    clustered = graph.with_components(summaries, deduplicated, link_stats).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )
    return clustered if count_links else clustered.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each component from ``cluster_similar_documents``.

    Duplicate rows are reduced to one. All rows with a null id are kept.
    """
    duplicates = materialize(
        cluster_similar_documents(docs, width, threshold, count_links=False)
        .dropna(subset="doc_id")
        .groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        repeated_ids, docs["doc_id"] == repeated_ids["doc_id"], "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id"]))


def _exact_duplicate_ids(summaries: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return each ``doc_id`` whose shingle set equals that of a document with a smaller id."""
    ids_with_digest = (
        summaries.filter(F.col("digest").isNotNull()).select("id").distinct()
    )
    return ids_with_digest.join(deduplicated, "id", "left_anti").toDF("doc_id")


def _group(anchor: Column, connected: bool) -> Column:
    """Build a group key for likely matches. ``connected`` marks a known connected component."""
    return make_struct(anchor=anchor, connected=F.lit(connected))


def _tree_key(group: Column, piece: Column) -> Column:
    return make_struct(group=group, piece=piece)


def _max_match_size(n_shingles: Column, overlap: Column, threshold: Fraction) -> Column:
    """Return the largest set size that can match a set of ``n_shingles`` with this overlap."""
    max_combined_size = (
        overlap * (threshold.numerator + threshold.denominator) / threshold.numerator
    )
    return F.floor(max_combined_size) - n_shingles


def _group_candidates(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each candidate a ``group`` and keep the prefix shingles (``leading``) that can match.

    The overlap of two sets is limited to their rarest common shingle and those after it. This
    gives each set a maximum match size (``reach``) at that shingle, and a link requires each set's
    size to be at most the other's ``reach``.

    Candidates with no qualifying shingle are dropped. The rest are grouped by the smallest id they
    share one with, which puts most near duplicates of a text under the same anchor.
    """
    size = F.col("n_shingles")
    max_match_size = F.col("reach")
    prefix_shingles = F.posexplode(F.slice("shared", 1, F.col("n_leading"))).alias(
        "at", "shingle"
    )
    prefixes = candidates.select(
        "id", size, F.size("shared").alias("n_shared"), prefix_shingles
    )
    max_overlap = (F.col("n_shared") - F.col("at")).cast("long")
    prefixes = prefixes.withColumn(
        "reach", _max_match_size(size, max_overlap, threshold)
    )
    anchors = (
        prefixes.groupBy("shingle")
        .agg(F.min("id"), F.min(size), F.max(max_match_size), F.count("*"))
        .toDF("shingle", "anchor", "smallest", "widest", "holders")
        .filter((F.col("holders") > 1) & (F.col("smallest") <= F.col("widest")))
        .drop("holders")
    )
    group = _group(F.min("anchor"), connected=False)
    return materialize(
        lookup(prefixes, materialize(anchors), "shingle", "id")
        .filter((size <= F.col("widest")) & (F.col("smallest") <= max_match_size))
        .groupBy("id", size)
        .agg(
            F.collect_list(F.struct("shingle", max_match_size)).alias("leading"),
            group.alias("group"),
        )
    )


def _partition_into_trees(members: DataFrame, shingles_per_tree: int) -> DataFrame:
    """Salt each group into ``pieces`` buckets. Each (``group``, ``piece``) identifies one tree."""
    return salt_by_key(
        members, ["group"], "id", shingles_per_tree, F.col("n_shingles") + LEAF_COST
    )


def _candidate_tree_pairs(leaves: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the tree pairs to compare: ``first_tree``, ``second_tree`` and ``common``.

    Two roots are paired if they share a prefix shingle for which each root's minimum set size is
    at most the other's maximum ``reach``; ``common`` lists those shingles. Each tree is also paired
    with itself, with a null ``common``. Trees in a connected group share one root, so they are not
    paired with themselves or each other. Shingles with many roots are salted to limit join skew.
    """
    group, piece = F.col("group"), F.col("piece")
    root = _tree_key(group, F.when(group["connected"], 0).otherwise(piece))
    roots = materialize(
        leaves.select("n_shingles", group, piece, F.inline("leading"))
        .groupBy("shingle", root)
        .agg(F.min("n_shingles"), F.max("reach"), F.collect_set(piece))
        .toDF("shingle", "root", "smallest", "widest", "trees")
    )
    salted = salt_by_key(roots, ["shingle"], "root", ROOTS_PER_PIECE)
    replicated = salted.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    first, second = (
        _tree_key(F.col(f"{side}.root.group"), F.col(f"{side}_piece")) for side in "ab"
    )
    cross_pairs = (
        salted.alias("a")
        .join(replicated.alias("b").hint("merge"), ["shingle", "piece"])
        .filter("a.root < b.root AND a.smallest <= b.widest AND b.smallest <= a.widest")
        .withColumn("a_piece", F.explode("a.trees"))
        .withColumn("b_piece", F.explode("b.trees"))
        .groupBy(first, second)
        .agg(F.collect_list("shingle"))
    )
    return _pair_trees_with_piece(leaves.filter(~group["connected"]), piece).union(
        cross_pairs
    )


def _pair_trees_with_piece(leaves: DataFrame, target_piece: Column) -> DataFrame:
    """Pair each tree with the ``target_piece`` tree of its group, without filtering any leaves."""
    first, second = (
        _tree_key(F.col("group"), piece) for piece in (target_piece, F.col("piece"))
    )
    pairs = leaves.select(
        first.alias("first_tree"), second.alias("second_tree")
    ).distinct()
    return pairs.withColumn("common", F.lit(None).cast("array<long>"))


def _spanning_link_stats(
    leaves: DataFrame,
    compare_trees: Callable[[DataFrame, DataFrame], DataFrame],
    threshold: Fraction,
    shingles_per_tree: int,
) -> DataFrame:
    """Compute link stats that span every component, in time linear in near-duplicate group size.

    The first pass compares each tree of a large group only with itself and the group's first tree.
    The large components it finds become connected groups, and a regular pass finds the rest.
    """
    large_groups = leaves.filter(F.col("pieces") > 1)
    initial_pairs = _pair_trees_with_piece(large_groups, F.col("piece")).union(
        _pair_trees_with_piece(large_groups, F.lit(0))
    )
    initial_stats = materialize(compare_trees(large_groups, initial_pairs.distinct()))
    members = leaves.drop("pieces", "piece").join(
        graph.components(initial_stats), "id", "left"
    )
    cost = F.col("n_shingles") + LEAF_COST
    root = F.coalesce("root", "id")
    salted = salt_by_key(
        members.withColumn("root", root), ["root"], "id", shingles_per_tree, cost
    )
    group = F.when(F.col("pieces") > 1, _group(root, connected=True)).otherwise(
        F.col("group")
    )
    regrouped = materialize(
        salted.select("id", "n_shingles", "leading", group.alias("group"))
    )
    new_leaves = _partition_into_trees(regrouped, shingles_per_tree)
    return initial_stats.union(
        compare_trees(new_leaves, _candidate_tree_pairs(new_leaves, threshold))
    )


def _attendance(leaves: DataFrame, meetings: DataFrame) -> DataFrame:
    """Replicate each leaf to the tree pairs in ``meetings`` where it could have a match.

    ``in_first`` marks leaves of the pair's first tree. A large tree that overlaps a small one by
    chance shuffles only the few relevant leaves.
    """
    tree_key = F.explode(F.array_distinct(F.array("first_tree", "second_tree")))
    keyed_leaves = leaves.withColumn("tree", _tree_key(F.col("group"), F.col("piece")))
    joined = lookup(
        keyed_leaves, materialize(meetings.withColumn("tree", tree_key)), "tree", "id"
    )
    can_match = F.isnull("common") | F.arrays_overlap("leading.shingle", "common")
    in_first = (F.col("tree") == F.col("first_tree")).alias("in_first")
    return joined.filter(can_match).select("id", "first_tree", "second_tree", in_first)


def _link_trees(pair: pa.Table, threshold: Fraction) -> pa.Table:
    """Build and traverse the signature trees for one tree pair, and return their link stats."""
    shingles, counts = flatten_lists(pair["shared"])
    bitmaps = signature_tree.token_bitmaps(shingles, counts)
    sizes = pair["n_shingles"].to_numpy()
    # Similar sets tend to share a minimum hash, so sorting by it keeps inner node bounds tight.
    order = np.lexsort(
        (sizes, np.minimum.reduceat(shingles, np.cumsum(counts) - counts))
    )
    in_first = pair["in_first"].to_numpy()[order]
    tree_rows = [rows for rows in (order[in_first], order[~in_first]) if len(rows)]
    trees = [
        signature_tree.build_tree(bitmaps[rows], sizes[rows]) for rows in tree_rows
    ]
    accumulator = graph.LinkAccumulator(
        pair["id"].to_numpy(), pair["copies"].to_numpy()
    )
    for left, right in signature_tree.find_similar_leaves(
        trees[0], trees[-1], threshold
    ):
        accumulator.add(tree_rows[0][left], tree_rows[-1][right])
    return accumulator.to_table()

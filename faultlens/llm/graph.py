"""Connected components of near duplicates, computed without materializing every link.

Exact duplicates are first reduced to a *representative*, the one with the smallest id. Each task
that compares representatives emits one row per linked representative, with its link count and the
smallest id reachable within the task. These rows span the same components as the full set of links.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.operators.joins import lookup
from faultlens.session import materialize

LINK_STATS_SCHEMA = "id long, links long, root long"


class LinkAccumulator:
    """Counts links among one task's representatives and tracks components with union-find."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._links = np.zeros(len(ids), np.int64)
        self._root = np.arange(len(ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the representatives at these indices. Each link must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def to_table(self) -> pa.Table:
        """Return one row per linked representative, in ``LINK_STATS_SCHEMA``."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._root, self._ids)
        columns = {"id": self._ids, "links": self._links, "root": min_ids[self._root]}
        return pa.table(
            {name: values[self._links > 0] for name, values in columns.items()}
        )


def deduplicate_by_digest(df: DataFrame, *content_cols: str) -> DataFrame:
    """Return the smallest ``id`` and the distinct id count (``copies``) per non-null ``digest``.

    ``content_cols`` are determined by the digest and are retained in the output.
    """
    return (
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest", *content_cols)
        .agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies"))
    )


def with_components(
    df: DataFrame, deduplicated: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to each row from its representative's link stats."""
    link_stats = materialize(link_stats)
    link_counts = link_stats.groupBy("id").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    linked = (
        deduplicated.join(link_counts, "id", "left")
        .join(components(link_stats), "id", "left")
        .filter(n_links > 0)
        .select(
            "digest",
            n_links.alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        )
    )
    return lookup(df, materialize(linked), "digest", "id", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "id"),
        }
    )


def components(edges: DataFrame) -> DataFrame:
    """Given (``id``, ``root``) edges, map each id to the smallest id in its connected component.

    The smallest id itself gets no row. Each iteration points a node at its grandparent, where a
    parent is the smallest neighbour, and moves its other edges up to connect the parents (Liu and
    Tarjan, "Simple concurrent labeling algorithms for connected components", 2019). Path lengths
    halve in each iteration, and no task collects all the edges of a node.
    """
    edges = _orient_edges(edges, "id", "root")
    while True:
        parents = materialize(edges.groupBy("id").agg(F.min("root").alias("lowest")))
        root_parents = parents.toDF("root", "above")
        with_parents = lookup(
            lookup(edges, parents, "id", "root"), root_parents, "root", "id", "left"
        )
        is_parent_edge = F.col("root") == F.col("lowest")
        if (
            with_parents.filter(~is_parent_edge | F.col("above").isNotNull()).count()
            == 0
        ):
            return parents.toDF("id", "root")
        next_edges = with_parents.select(
            F.when(is_parent_edge, F.col("id")).otherwise(F.col("lowest")).alias("one"),
            F.coalesce("above", "root").alias("other"),
        )
        edges = materialize(_orient_edges(next_edges, "one", "other").distinct())


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Drop self-loops and direct each edge from the larger id to the smaller."""
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("id"),
        F.least(src_col, dst_col).alias("root"),
    )

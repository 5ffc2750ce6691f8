"""Decision tree for test failures with exact split finding.

MLlib only considers bin edges as thresholds. Here every distinct value is a candidate, at a cost of
two passes per level. The first builds histograms of runs and failures. A split's gain is convex in
the counts on one side, so the gains at a bin's corner points bound every threshold in that bin
(Alsabti, Ranka and Singh, "CLOUDS: a decision tree classifier for large datasets", 1998). The
second pass aggregates by value, only in bins that could beat the best edge. Near ties are then
resolved with exact rational arithmetic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultlens.domain import failed
from faultlens.functions.ratios import percent
from faultlens.functions.shaping import explode_rows, double_array_literal
from faultlens.operators.ordering import with_range_slices, with_prefix_sums
from faultlens.session import materialize, run_concurrently, create_small_df

MAX_DEPTH = 5
MIN_RUNS = 500
# Deeper trees are not interpretable, and the number of histograms doubles with each level.
DEPTH_LIMIT = 10
# Must be a power of two. Affects only how much the second pass prunes, never the result.
BINS = 256
# Relative tolerances, set well above the floating-point error of the values they apply to.
COUNT_SLACK, GAIN_STEP = 2.0**-44, 2.0**-36

NODE_SCHEMA = "node_no int, test_runs bigint, fails bigint, feature string, threshold double, category string"
# One row per bin, with cumulative counts over that bin and all higher bins.
BIN_SCHEMA = "slot int, place int, bin int, runs_from bigint, fails_from bigint"


@dataclass(frozen=True)
class Split:
    """A split condition with the node's matching run and failure counts. Nulls never match."""

    feature: str
    threshold: float | None
    category: str | None
    runs: int
    fails: int

    def holds(self) -> Column:
        value = F.col(self.feature)
        return (
            value == self.category
            if self.threshold is None
            else value >= self.threshold
        )

    def __str__(self) -> str:
        if self.threshold is None:
            return f"{self.feature} = '{self.category}'"
        return f"{self.feature} >= {self.threshold}"


@dataclass
class Node:
    """A tree node. Node k routes runs matching its split to child 2k + 1 and the rest to 2k."""

    number: int
    runs: int
    fails: int
    split: Split | None = None

    def gain(self, split: Split) -> Fraction:
        """Return the split's impurity decrease, where impurity is ``fails * passes / runs``."""
        excess = split.fails * self.runs - self.fails * split.runs
        return Fraction(excess**2, self.runs * split.runs * (self.runs - split.runs))

    def best(self, splits: Sequence[Split]) -> Split | None:
        """Return the highest-gain split. Ties go to the lowest (feature, threshold, category)."""

        def sort_key(split: Split) -> tuple:
            return -self.gain(split), split.feature, split.threshold, split.category

        return min(splits, key=sort_key, default=None)

    def children(self) -> list["Node"]:
        if self.split is None:
            return []
        left = Node(
            2 * self.number, self.runs - self.split.runs, self.fails - self.split.fails
        )
        return [left, Node(2 * self.number + 1, self.split.runs, self.split.fails)]


def fit_tree(
    runs: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    max_depth: int = MAX_DEPTH,
    min_runs: int = MIN_RUNS,
) -> list[Node]:
    """Fit a decision tree on all runs and return its nodes ordered by number, root first.

    Requires at least one numeric and one categorical column. Splits test ``column >= value`` for
    numeric columns and ``column == value`` for categorical ones, using values present in the node.
    Each node takes the split with the largest impurity decrease that leaves at least ``min_runs``
    on both sides, and remains a leaf if no split reduces impurity.
    """
    if max_depth > DEPTH_LIMIT:
        raise ValueError(f"max_depth must be at most {DEPTH_LIMIT}")
    # Adding zero normalizes -0.0 to 0.0.
    numeric_exprs = (
        (F.col(name).cast("double") + 0.0).alias(name) for name in numeric_cols
    )
    df = materialize(
        runs.select(failed().alias("failed"), *numeric_exprs, *categorical_cols)
    )
    finder = _SplitFinder(df, numeric_cols, categorical_cols, max(min_runs, 1))
    tree = level = [Node(1, *df.agg(*_counts()).first())]
    for _ in range(max_depth):
        splittable = [
            n for n in level if n.runs >= 2 * min_runs and 0 < n.fails < n.runs
        ]
        if not splittable:
            break
        for node, split in zip(splittable, finder.best_splits(tree, splittable)):
            node.split = split
        level = [child for node in splittable for child in node.children()]
        tree = tree + level
    return tree


def predict_leaf(tree: Sequence[Node]) -> Column:
    """Return an expression for the node number of each run's leaf."""
    splits = {node.number: node.split for node in tree}

    def traverse(node_no: int) -> Column:
        if splits[node_no] is None:
            return F.lit(node_no)
        return F.when(splits[node_no].holds(), traverse(2 * node_no + 1)).otherwise(
            traverse(2 * node_no)
        )

    return traverse(1)


def node_table(spark: SparkSession, tree: Sequence[Node]) -> DataFrame:
    """Return one ``NODE_SCHEMA`` row per node. Split columns are null for leaves."""

    def get_split_fields(split: Split | None) -> tuple:
        return (
            (split.feature, split.threshold, split.category)
            if split
            else (None, None, None)
        )

    rows = [
        (node.number, node.runs, node.fails, *get_split_fields(node.split))
        for node in tree
    ]
    return create_small_df(spark, rows, NODE_SCHEMA)


def rule_table(spark: SparkSession, tree: Sequence[Node]) -> DataFrame:
    """Return each leaf with its decision path, ordered by descending failure rate."""
    paths = {1: []}
    for node in tree:
        for child, condition in zip(
            node.children(), (f"not ({node.split})", str(node.split))
        ):
            paths[child.number] = [*paths[node.number], condition]
    leaves = (node for node in tree if node.split is None)
    rows = [(n.number, " and ".join(paths[n.number]), n.runs, n.fails) for n in leaves]
    rules = create_small_df(
        spark, rows, "node_no int, rule string, test_runs bigint, fails bigint"
    )
    rules_with_rate = rules.withColumn("fail_rate_pct", percent("fails", "test_runs"))
    return rules_with_rate.orderBy(F.desc("fail_rate_pct"), "node_no")


class _SplitFinder:
    """Finds the best splits for a level's nodes in one batch. ``slot`` is a node's batch index."""

    def __init__(
        self,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        min_runs: int,
    ):
        self._rows, self._min_runs = df, min_runs
        self._numeric = list(numeric_cols)
        self._categorical = categorical_cols
        probabilities = (np.arange(1, BINS + 1) / BINS).tolist()
        edges = df.approxQuantile(self._numeric, probabilities, 1 / (4 * BINS))
        self._edges = np.array([col_edges or [0.0] * BINS for col_edges in edges])
        self._histograms: dict[int, np.ndarray] = {}

    def best_splits(
        self, tree: Sequence[Node], nodes: Sequence[Node]
    ) -> list[Split | None]:
        df = self._rows_in(tree, [node.number for node in nodes])
        actions = partial(self._count_bins, tree, nodes), partial(
            self._by_category, df, nodes
        )
        histogram, categorical_splits = run_concurrently(df.sparkSession, actions)
        candidate_bins = self._hopeful_bins(histogram, nodes, categorical_splits)
        numeric_splits = self._by_threshold(df, candidate_bins, nodes)
        return [
            node.best(a + b)
            for node, a, b in zip(nodes, categorical_splits, numeric_splits)
        ]

    def _rows_in(self, tree: Sequence[Node], node_numbers: list[int]) -> DataFrame:
        slot = F.array_position(F.lit(node_numbers), predict_leaf(tree)).cast("int") - 1
        return self._rows.withColumn("slot", slot).filter(F.col("slot") >= 0)

    def _values(self, df: DataFrame) -> DataFrame:
        """Unpivot the numeric features and drop nulls. ``place`` is the feature index."""
        exploded = F.posexplode(F.array(*self._numeric)).alias("place", "value")
        return df.select("slot", "failed", exploded).dropna(subset="value")

    def _in_bins(self, values: DataFrame) -> DataFrame:
        """Add each value's ``bin`` using a binary search over its feature's bin edges."""
        edges = double_array_literal(self._edges)
        values = values.withColumn("bin", F.lit(0))
        for bit in reversed(range(BINS.bit_length() - 1)):
            edge = edges[F.expr(f"place * {BINS} + bin + {2**bit - 1}")]
            # Keep bin non-nullable, or a join would add a null check that repeats the whole search.
            stride = F.when(edge <= F.col("value"), 2**bit).otherwise(0)
            values = values.withColumn("bin", F.col("bin") + stride)
        return values

    def _count_bins(self, tree: Sequence[Node], nodes: Sequence[Node]) -> np.ndarray:
        """Return run and failure histograms, each indexed by slot, feature and bin.

        Only the smaller sibling is aggregated. The other is derived by subtraction from the parent.
        """
        cache = self._histograms
        sizes = {node.number: (node.runs, node.number) for node in tree}
        smaller_siblings = list(
            {min({n.number, n.number ^ 1} - {0}, key=sizes.get) for n in nodes}
        )
        values = self._in_bins(self._values(self._rows_in(tree, smaller_siblings)))
        bin_counts = values.groupBy("slot", "place", "bin").agg(*_counts()).toArrow()
        *index, runs, fails = (column.to_numpy() for column in bin_counts.columns)
        histogram = np.zeros(
            (2, len(smaller_siblings), len(self._numeric), BINS), np.int64
        )
        histogram[:, *index] = runs, fails
        cache.update(zip(smaller_siblings, histogram.swapaxes(0, 1)))
        for node_no in {node.number for node in nodes} - cache.keys():
            cache[node_no] = cache[node_no // 2] - cache[node_no ^ 1]
        return np.stack([cache[node.number] for node in nodes], axis=1)

    def _by_category(self, df: DataFrame, nodes: Sequence[Node]) -> list[list[Split]]:
        exploded = explode_rows(
            {"feature": F.lit(n), "category": F.col(n)} for n in self._categorical
        )
        values = df.select("slot", "failed", exploded).dropna(subset="category")
        splits = values.groupBy("slot", "feature", "category").agg(*_counts())
        return self._leaders(
            splits.withColumn("threshold", F.lit(None).cast("double")), nodes
        )

    def _hopeful_bins(
        self,
        histogram: np.ndarray,
        nodes: Sequence[Node],
        known_splits: Sequence[Sequence[Split]],
    ) -> np.ndarray:
        """Return the candidate bins that may contain the best threshold, as ``BIN_SCHEMA`` rows."""
        node_runs, node_fails = np.array([(n.runs, n.fails) for n in nodes], float).T[
            ..., None, None
        ]
        max_runs = node_runs - self._min_runs

        def compute_gains(
            runs: np.ndarray, fails: np.ndarray, slack: float
        ) -> np.ndarray:
            excess = np.abs(fails - runs * node_fails / node_runs) + slack * node_runs
            return (
                np.maximum(excess, 0) ** 2
                * node_runs
                / np.maximum(runs * (node_runs - runs), 1)
            )

        runs, fails = histogram
        cum_runs, cum_fails = np.cumsum(histogram[..., ::-1], axis=-1)[..., ::-1]
        is_valid = (cum_runs >= self._min_runs) & (cum_runs <= max_runs)
        best_edge_gains = (
            compute_gains(cum_runs, cum_fails, -COUNT_SLACK) * is_valid
        ).max(axis=(1, 2))
        best_known_gains = [
            float(max(map(node.gain, splits), default=0))
            for node, splits in zip(nodes, known_splits)
        ]
        corners = product((0, runs - fails), (0, fails))
        bounds = [
            compute_gains(cum_runs - p - f, cum_fails - f, COUNT_SLACK)
            for p, f in corners
        ]
        is_candidate = (
            np.max(bounds, axis=0)
            >= np.maximum(best_edge_gains, best_known_gains)[:, None, None]
        )
        is_candidate &= (
            (runs > 0) & (cum_runs >= self._min_runs) & (cum_runs - runs < max_runs)
        )
        return np.column_stack(
            [*np.nonzero(is_candidate), cum_runs[is_candidate], cum_fails[is_candidate]]
        )

    def _is_among(self, bins: np.ndarray, n_slots: int) -> Column:
        """Return a predicate for values within the range ``bins`` spans per slot and feature."""
        (slot, feature_idx, bin_idx), float_max = bins.T[:3], np.finfo(float).max
        edges = np.pad(
            self._edges[:, :-1],
            ((0, 0), (1, 1)),
            constant_values=(-float_max, float_max),
        )
        lower, upper = (
            np.full((n_slots, len(edges)), sentinel)
            for sentinel in (float_max, -float_max)
        )
        np.minimum.at(lower, (slot, feature_idx), edges[feature_idx, bin_idx])
        np.maximum.at(upper, (slot, feature_idx), edges[feature_idx, bin_idx + 1])
        flat_idx = F.col("slot") * len(edges) + F.col("place")
        return F.col("value").between(
            double_array_literal(lower)[flat_idx], double_array_literal(upper)[flat_idx]
        )

    def _by_threshold(
        self, df: DataFrame, candidate_bins: np.ndarray, nodes: Sequence[Node]
    ) -> list[list[Split]]:
        bin_key = ["slot", "place", "bin"]
        count_cols = {name: F.col(name) for name in ("runs", "fails")}
        bins = F.broadcast(
            create_small_df(df.sparkSession, candidate_bins.tolist(), BIN_SCHEMA)
        )
        values = self._in_bins(
            self._values(df).filter(self._is_among(candidate_bins, len(nodes)))
        )
        value_counts = (
            values.join(bins, bin_key).groupBy(*bins.columns, "value").agg(*_counts())
        )
        sliced = with_range_slices(value_counts, [*bin_key, "value"], "slice")
        splits = with_prefix_sums(
            sliced, count_cols, ["value"], ["slice"], bin_key
        ).select(
            "slot",
            F.lit(self._numeric)[F.col("place")].alias("feature"),
            F.col("value").alias("threshold"),
            F.lit(None).cast("string").alias("category"),
            *(F.expr(f"{name}_from - {name}_before AS {name}") for name in count_cols),
        )
        return self._leaders(splits, nodes)

    def _leaders(self, splits: DataFrame, nodes: Sequence[Node]) -> list[list[Split]]:
        """Return each node's valid splits whose gain is within rounding tolerance of the best."""
        runs = F.col("runs")
        fails = F.col("fails")
        slot = F.col("slot")
        totals = np.array([(node.runs, node.fails) for node in nodes])
        node_runs, node_fails = (
            F.lit(counts)[slot].cast("decimal(18,0)") for counts in totals.T
        )
        excess = F.abs(node_runs * fails - node_fails * runs)
        log_gain = 2 * F.ln(excess) - F.ln(runs) - F.ln(node_runs - runs)
        gain_window = Window.partitionBy(slot).orderBy(
            F.floor(log_gain / GAIN_STEP).desc()
        )
        top_splits = (
            splits.filter(
                runs.between(self._min_runs, node_runs - self._min_runs) & (excess > 0)
            )
            .withColumn("step", F.dense_rank().over(gain_window))
            .filter(F.col("step") <= 2)
            .groupBy(slot, runs, fails)
            .agg(F.min(F.struct("feature", "threshold", "category")).alias("condition"))
        )
        splits_by_slot = [[] for _ in nodes]
        for row in top_splits.collect():
            splits_by_slot[row.slot].append(Split(*row.condition, row.runs, row.fails))
        return splits_by_slot


def _counts() -> tuple[Column, Column]:
    return F.count("*").alias("runs"), F.count_if("failed").alias("fails")

"""Document quality scoring with a Bradley-Terry ranking model.

A document's *strength* is a weighted sum of its text features, and one document is preferred to
another with probability ``sigmoid(strength difference)``. The weights minimise the logistic loss
on the feature differences of preference pairs. Strengths only give a relative order, so the
rejection threshold is a quantile of the strengths across the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.domain import SEED
from faultlens.llm.batches import to_list_array, flatten_lists, make_text_udf
from faultlens.llm.quality_features import N_FEATURES, text_features
from faultlens.models import newton
from faultlens.operators.joins import lookup
from faultlens.session import materialize, create_small_df

PASS_SCORE = 0.3
MAX_PAIRS = 20_000
PAIRS_PER_DOCUMENT = 4
L2_PENALTY = 1e-4
# Quantiles come from a histogram of strengths. Features are bounded, so the bin count is too.
STEPS_PER_STRENGTH = 256


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one fitted weight per text feature."""

    weights: np.ndarray

    def strength(self, spark: SparkSession, text: Column | str) -> Column:
        """Compute the strength of a text, treating null as empty."""

        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array((text_features(texts) * self.weights).sum(axis=1))

        return make_text_udf(spark, compute_strengths, "double")(text)


class StrengthQuantiles:
    """Fine-grained cumulative histograms of strength, for all documents and for each label."""

    def __init__(self, strengths: DataFrame, labels: DataFrame):
        quality = F.col("quality")
        histogram = (
            lookup(strengths, _unanimous_labels(labels), "doc_id", "strength", "left")
            .groupBy(F.floor(F.col("strength") * STEPS_PER_STRENGTH))
            .agg(F.count("*"), F.count_if(quality == 1), F.count_if(quality == 0))
        )
        counts = np.array(sorted(histogram.collect()) or [(0, 0, 0, 0)])
        starts = counts[:, 0] / STEPS_PER_STRENGTH
        ends = (counts[:, 0] + 1) / STEPS_PER_STRENGTH
        self._cuts = np.r_[starts[0] - 1, (ends[:-1] + starts[1:]) / 2, ends[-1] + 1]
        cumulative = np.cumsum(np.vstack([[0, 0, 0], counts[:, 1:]]), axis=0)
        self._shares = cumulative[:, 0] / max(cumulative[-1, 0], 1)
        self._good_lost = cumulative[:, 1]
        self._poor_kept = cumulative[-1, 2] - cumulative[:, 2]

    def quantile(self, fraction: float) -> float:
        """Return the highest threshold with at most ``fraction`` of all documents below it."""
        return float(
            self._cuts[np.searchsorted(self._shares, fraction, side="right") - 1]
        )

    def best_share(self) -> float:
        """Return the rejection rate that minimises the misclassification cost on the labels.

        Rejecting a good document costs more than keeping a poor one, as implied by ``PASS_SCORE``.
        Ties go to the middle threshold, unless rejecting nothing is also optimal. With no positive
        labels there are no preferences to learn from, so nothing is rejected.
        """
        if not self._good_lost.any():
            return 0.0
        cost = (1 - PASS_SCORE) * self._good_lost + PASS_SCORE * self._poor_kept
        best = np.flatnonzero(cost == cost.min())
        middle = best[
            np.abs(self._cuts[best] - self._cuts[best[[0, -1]]].mean()).argmin()
        ]
        return float(self._shares[middle if best[0] else 0])


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` and ``predicted`` for each document.

    ``labels`` assigns a ``quality`` of 1 (good) or 0 (poor) to some documents. The ranker is fitted
    on a sample of at most ``max_pairs`` labelled pairs; all other steps use every row. The score
    increases from 0 to 1 with strength and reaches ``PASS_SCORE`` at the ``reject_share`` quantile,
    at or above which ``predicted`` is 1. By default, ``reject_share`` is tuned on the labels.

    Scores depend only on the text, so identical texts tie, and rows with a null or duplicate id are
    scored normally. Null texts are treated as empty. The strength of empty texts is learned from
    labelled empty texts, and is 0 if there are none. Null labels, conflicting labels and labels
    with no matching document are ignored. Unless both classes remain, all strengths are 0 and
    nothing is rejected by default.
    """
    _, strengths, threshold = _fit_and_calibrate(docs, labels, reject_share, max_pairs)
    scored = strengths.withColumn(
        "score", _strength_to_score(F.col("strength"), threshold)
    )
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def keep_good_documents(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return the rows of ``docs`` for which ``score_documents`` predicts 1.

    Strengths are recomputed instead of joined back, to avoid shuffling the texts.
    """
    ranker, _, threshold = _fit_and_calibrate(docs, labels, reject_share, max_pairs)
    return docs.filter(
        _strength_to_score(ranker.strength(docs.sparkSession, "text"), threshold)
        >= PASS_SCORE
    )


def sample_preference_pairs(
    labels: DataFrame, max_pairs: int = MAX_PAIRS, seed: int = SEED
) -> DataFrame:
    """Sample up to ``max_pairs`` random pairs of a good ``winner`` and a poor ``loser``."""
    shuffled = _unanimous_labels(labels).orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    )
    per_class = max(max_pairs // PAIRS_PER_DOCUMENT, 1)
    good, poor = (
        [
            row.doc_id
            for row in shuffled.filter(F.col("quality") == quality).take(per_class)
        ]
        for quality in (1, 0)
    )
    n_pairs = min(
        PAIRS_PER_DOCUMENT * max(len(good), len(poor)), len(good) * len(poor), max_pairs
    )
    winners = np.resize(good, n_pairs).tolist()
    losers = np.random.default_rng(seed).permutation(np.resize(poor, n_pairs)).tolist()
    return create_small_df(
        labels.sparkSession, zip(winners, losers), "winner long, loser long"
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    seed: int = SEED,
) -> Ranker:
    """Fit a ranker on ``winner`` and ``loser`` id pairs, taken from labels or from raters.

    At most ``max_pairs`` pairs are randomly sampled to bound memory use. Pairs that reference a
    missing document are ignored. If no pairs remain, all weights are 0.
    """
    spark = docs.sparkSession
    valid_pairs = preferences.select("winner", "loser").dropna()
    pairs = valid_pairs.orderBy(F.xxhash64("winner", "loser", F.lit(seed))).take(
        max_pairs
    )
    doc_ids = create_small_df(
        spark, {(doc_id,) for pair in pairs for doc_id in pair}, "doc_id long"
    )
    features_udf = make_text_udf(spark, _feature_lists, "array<double>")
    feature_table = (
        docs.join(F.broadcast(doc_ids), "doc_id", "left_semi")
        .select("doc_id", features_udf("text").alias("features"))
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    features = flatten_lists(feature_table["features"])[0].reshape(-1, N_FEATURES)
    row_by_id = {
        doc_id: row for row, doc_id in enumerate(feature_table["doc_id"].to_pylist())
    }
    row_pairs = [
        (row_by_id[a], row_by_id[b]) for a, b in pairs if {a, b} <= row_by_id.keys()
    ]
    if not row_pairs:
        return Ranker(np.zeros(N_FEATURES))
    winners, losers = np.array(row_pairs).T
    return Ranker(_fit_weights(features[winners] - features[losers]))


def _fit_and_calibrate(
    docs: DataFrame, labels: DataFrame, reject_share: float | None, max_pairs: int
) -> tuple[Ranker, DataFrame, float]:
    """Return the fitted ranker, every document's strength and the rejection threshold."""
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    docs = docs.select("doc_id", "text")
    labels = materialize(
        _unanimous_labels(labels).join(docs.select("doc_id").distinct(), "doc_id")
    )
    ranker = fit_ranker(docs, sample_preference_pairs(labels, max_pairs), max_pairs)
    strength = ranker.strength(docs.sparkSession, "text")
    strengths = materialize(docs.select("doc_id", strength.alias("strength")))
    quantiles = StrengthQuantiles(strengths, labels)
    fraction = quantiles.best_share() if reject_share is None else reject_share
    return ranker, strengths, quantiles.quantile(fraction)


def _fit_weights(differences: np.ndarray) -> np.ndarray:
    """Minimise the mean logistic loss of the preferences plus a ridge penalty."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss = np.logaddexp(0, -differences @ weights)
        error_prob = -np.expm1(-loss)
        scaled_diffs = (
            differences * np.sqrt(error_prob * (1 - error_prob) / len(loss))[:, None]
        )
        return (
            loss.mean() + L2_PENALTY * weights @ weights / 2,
            L2_PENALTY * weights - error_prob @ differences / len(loss),
            scaled_diffs.T @ scaled_diffs + L2_PENALTY * np.eye(N_FEATURES),
        )

    return newton.minimize(objective, np.zeros(N_FEATURES), tolerance=1e-9)


def _strength_to_score(strength: Column, threshold: float) -> Column:
    log_odds = strength - threshold + math.log(PASS_SCORE / (1 - PASS_SCORE))
    return 1 / (1 + F.exp(-log_odds))


def _unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return one row per document whose valid labels are all 0 or all 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    means = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    return means.filter(F.col("quality").isin(0, 1))


def _feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(text_features(texts).ravel(), [N_FEATURES] * len(texts))

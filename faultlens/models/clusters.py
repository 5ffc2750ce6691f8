"""K-means clustering of failed runs by measurement signature.

MLlib's k-means uses a single initialization that depends on partitioning, and can converge to a
poor local optimum. This module runs multiple k-means++ restarts together on the full dataset. Each
iteration is a single aggregation that updates every restart that has not yet converged.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.domain import SEED, failed, log10_ber
from faultlens.models.encoding import z_scores
from faultlens.session import materialize, ship_library

SIGNATURE = ["temp_c", "ripple_mv", "q_factor", "eye_height_mv", "rx_power_dbm", "ber"]
LABELS = ["test_run_id", "failure_code"]
TALLIED = ["size", "moved", *SIGNATURE]
RESULT_SCHEMA = (
    "test_run_id bigint, failure_code string, cluster_no int, distance double"
)
STARTS = 24
MAX_ITERATIONS = 1_000
# A restart has converged when at most this fraction of points is closer to another cluster's mean.
SETTLED_SHARE = 0.008


class _KMeansResult(NamedTuple):
    """The centroids used to assign points, and the resulting cluster means and sizes."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def explained(self) -> float:
        """Return the between-cluster variance, rounded to remove noise from summation order."""
        return round(np.average((self.means**2).sum(axis=1), weights=self.sizes), 9)


def cluster_failure_signatures(
    runs: DataFrame, n_clusters: int = 5, seed: int = SEED
) -> DataFrame:
    """Return the cluster and distance to its mean for each failed run with complete readings.

    Readings are standardized, and clusters are numbered from 1, largest first. A cluster that
    mixes failure codes, or splits one, indicates a pattern that the codes do not capture.
    """
    ship_library(runs.sparkSession)
    failures = (
        runs.filter(failed()).dropna(subset=SIGNATURE).withColumn("ber", log10_ber())
    )
    readings = materialize(failures.select(*LABELS, *SIGNATURE))
    points = readings.withColumns(z_scores(readings, SIGNATURE))
    origin = np.zeros((1, len(SIGNATURE)))
    best = _KMeansResult(origin, origin, np.ones(1))
    if (initial_centroids := _init_centroids(points, n_clusters, seed)).size:
        best = max(
            _run_lloyd_iterations(points, initial_centroids),
            key=_KMeansResult.explained,
        )

    size_ranks = np.argsort(np.argsort(-best.sizes, kind="stable")).astype(np.int32) + 1

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _squared_distances(batch, best.centres).argmin(axis=-1)
            distance = np.sqrt(
                _squared_distances(batch, best.means)[np.arange(len(nearest)), nearest]
            )
            result = batch.select(LABELS).append_column(
                "cluster_no", pa.array(size_ranks[nearest])
            )
            yield result.append_column("distance", pa.array(distance))

    return points.mapInArrow(assign_clusters, RESULT_SCHEMA)


def _init_centroids(points: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    """Pick ``n_clusters`` initial centroids per restart, or fewer if distinct points run out."""
    centroids = np.zeros((STARTS, 0, len(SIGNATURE)))
    while centroids.shape[1] < n_clusters and len(
        sampled := _sample_next_centroids(points, centroids, seed)
    ):
        centroids = np.concatenate([centroids, sampled[:, None]], axis=1)
    return centroids


def _sample_next_centroids(
    points: DataFrame, centroids: np.ndarray, seed: int
) -> np.ndarray:
    """Sample one point per restart, weighted by squared distance to its nearest centroid.

    Each weight is divided by a hash-derived exponential variate, and the largest key is selected.
    """
    n_centroids = centroids.shape[1]

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = (
                _squared_distances(batch, centroids).min(axis=-1)
                if n_centroids
                else 1.0
            )
            keys = weights / batch["tracks"].flatten().to_numpy().reshape(-1, STARTS)
            selected = _coordinates(batch)[keys.argmax(axis=0)].tolist()
            yield pa.record_batch(
                {"start": range(STARTS), "pace": keys.max(0), "point": selected}
            )

    def sample_exponential(restart_id: Column) -> Column:
        bits = F.xxhash64("test_run_id", restart_id, F.lit(n_centroids), F.lit(seed))
        return -F.log((F.shiftrightunsigned(bits, 12) + 0.5) / 2**52)

    sampled_df = (
        points.withColumn(
            "tracks",
            F.transform(F.sequence(F.lit(1), F.lit(STARTS)), sample_exponential),
        )
        .mapInArrow(select_candidates, "start long, pace double, point array<double>")
        .filter(F.col("pace") > 0)
        .groupBy("start")
        .agg(F.max_by("point", "pace"))
    )
    return np.array([point for _, point in sorted(sampled_df.collect())])


def _run_lloyd_iterations(
    points: DataFrame, centroids: np.ndarray
) -> list[_KMeansResult]:
    """Run Lloyd's algorithm on the full dataset until every restart has converged."""
    results, (means, sizes, _) = [], _reassign_points(points, centroids, centroids)
    for _ in range(MAX_ITERATIONS):
        next_means, next_sizes, n_reassigned = _reassign_points(
            points, means, centroids
        )
        converged = n_reassigned <= SETTLED_SHARE * sizes.sum(axis=1)
        results += map(
            _KMeansResult, centroids[converged], means[converged], sizes[converged]
        )
        if converged.all():
            return results
        centroids = means[~converged]
        means = next_means[~converged]
        sizes = next_sizes[~converged]
    raise ArithmeticError(f"k-means has not settled after {MAX_ITERATIONS} iterations")


def _reassign_points(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign points to ``centroids``; return each restart's means, sizes and reassignment count."""
    n_bins = centroids.shape[0] * centroids.shape[1]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(TALLIED), n_bins))
        for batch in batches:
            nearest, prev_nearest = (
                _squared_distances(batch, c).argmin(axis=-1)
                for c in (centroids, prev_centroids)
            )
            bin_idx = (nearest + np.arange(0, n_bins, centroids.shape[1])).ravel()
            values = 1.0, nearest != prev_nearest, *_coordinates(batch).T[:, :, None]
            for row, value in zip(sums, values):
                row += np.bincount(
                    bin_idx, np.broadcast_to(value, nearest.shape).ravel(), n_bins
                )
        yield pa.record_batch([np.arange(n_bins), *sums], names=["cell", *TALLIED])

    schema = ", ".join(["cell long", *(f"{name} double" for name in TALLIED)])
    totals_df = (
        points.select(*SIGNATURE)
        .mapInArrow(aggregate_partition, schema)
        .groupBy("cell")
        .sum(*TALLIED)
    )
    totals = np.array(sorted(totals_df.collect())).reshape(*centroids.shape[:2], -1)
    _, sizes, n_reassigned, sums = np.split(totals, [1, 2, 3], axis=-1)
    means = np.divide(sums, sizes, out=centroids.copy(), where=sizes > 0)
    return means, sizes[:, :, 0], n_reassigned.sum(axis=(1, 2))


def _coordinates(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name] for name in SIGNATURE])


def _squared_distances(batch: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, shaped ``(n_points, *centroids.shape[:-1])``."""
    axes = zip(_coordinates(batch).T, np.moveaxis(centroids, -1, 0))
    return sum(
        np.subtract.outer(coords, centroid_coords) ** 2
        for coords, centroid_coords in axes
    )

"""Rank units by the anomaly scores of their burn-in traces.

Each hour of a unit's trace is a *segment*, described by the level (mean) and spread (log standard
deviation) of the four signals. A Gaussian fitted over all segments models normal behaviour. Spikes
increase the spread, stuck sensors reduce it, and inconsistent signals break the usual correlation
between levels. All three produce a large Mahalanobis distance.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.domain import log10_ber
from faultlens.functions.dates import SECONDS_PER_HOUR, ntz_epoch_seconds, time_bucket
from faultlens.functions.shaping import make_struct
from faultlens.operators.ordering import with_range_slices, with_rank
from faultlens.operators.telemetry import deduplicate_readings
from faultlens.schema import SENSOR_SIGNALS
from faultlens.session import materialize

# Sensor resolution, added to the standard deviation to avoid log(0) for a stuck sensor.
RESOLUTION = {"temp_c": 0.01, "vcore_v": 0.001, "ripple_mv": 0.1, "ber_snapshot": 0.01}
FEATURES = [
    f"{signal}_{stat}" for signal in SENSOR_SIGNALS for stat in ("level", "spread")
]
MIN_VALUES_FOR_SPREAD = 5
# One in 10,000 normal segments exceeds this distance (chi-squared, 8 degrees of freedom).
ANOMALY_DISTANCE_THRESHOLD = 5.64


@dataclass(frozen=True)
class GaussianBaseline:
    """Per-feature mean and scale, and the whitening matrix that decorrelates the features."""

    centre: np.ndarray
    scale: np.ndarray
    whitening: np.ndarray

    def score(self, segments: DataFrame) -> DataFrame:
        """Add the Mahalanobis ``distance`` and ``cause``, the feature with the largest |z-score|.

        Missing features are imputed with the mean.
        """
        z_scores = {
            f"z_{name}": F.coalesce((F.col(name) - centre) / scale, F.lit(0.0))
            for name, centre, scale in zip(
                FEATURES, self.centre.tolist(), self.scale.tolist()
            )
        }
        z_cols = [F.col(name) for name in z_scores]
        whitened = [
            sum(v * w for v, w in zip(z_cols, row) if w)
            for row in self.whitening.tolist()
        ]
        top_feature = F.greatest(
            *(make_struct(z=F.abs(v), name=F.lit(n)) for n, v in zip(FEATURES, z_cols))
        )
        scores = {
            "distance": F.sqrt(sum(x**2 for x in whitened)),
            "cause": top_feature["name"],
        }
        return segments.withColumns(z_scores).withColumns(scores).drop(*z_scores)


def extract_segment_features(telemetry: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each unit and hour that has readings."""
    features = []
    for signal in SENSOR_SIGNALS:
        log_stddev = F.log(F.stddev_pop(signal) + RESOLUTION[signal])
        features += [
            F.avg(signal),
            F.when(F.count(signal) >= MIN_VALUES_FOR_SPREAD, log_stddev),
        ]
    return (
        deduplicate_readings(telemetry, *SENSOR_SIGNALS)
        .withColumn("ber_snapshot", log10_ber("ber_snapshot"))
        .groupBy(
            "unit_serial",
            time_bucket(ntz_epoch_seconds("ts"), SECONDS_PER_HOUR).alias("hour"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.min("ts").alias("first_ts"),
            *(expr.alias(name) for name, expr in zip(FEATURES, features)),
        )
    )


def fit_baseline(segments: DataFrame) -> GaussianBaseline:
    """Fit a Gaussian, then refit without outliers so that they do not inflate the variance."""
    initial_fit = _fit_gaussian(segments)
    return _fit_gaussian(
        initial_fit.score(segments).filter(
            F.col("distance") <= ANOMALY_DISTANCE_THRESHOLD
        )
    )


def rank_units_by_anomaly(telemetry: DataFrame) -> DataFrame:
    """Return one row per unit with readings, where ``anomaly_rank`` 1 is the most anomalous.

    ``anomaly_score`` is the unit's maximum segment distance. That segment starts at ``worst_ts``.
    """
    segments = materialize(extract_segment_features(telemetry))
    worst_segment = F.max(F.struct("distance", "first_ts", "cause"))
    scored = fit_baseline(segments).score(segments)
    units = scored.groupBy("unit_serial").agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("segments"),
        F.count_if(F.col("distance") > ANOMALY_DISTANCE_THRESHOLD).alias(
            "unusual_segments"
        ),
        F.round(worst_segment["distance"], 6).alias("anomaly_score"),
        worst_segment["first_ts"].alias("worst_ts"),
        worst_segment["cause"].alias("main_cause"),
    )
    sort_cols = [F.desc("anomaly_score"), "unit_serial"]
    sliced = with_range_slices(units, sort_cols, "slice")
    return with_rank(sliced, "anomaly_rank", sort_cols, ["slice"]).drop("slice")


def _fit_gaussian(segments: DataFrame) -> GaussianBaseline:
    """Fit a multivariate Gaussian using pairwise covariances, since features can be null."""
    upper_idx = np.triu_indices(len(FEATURES))
    means, covariances = segments.agg(
        F.array(*(F.avg(name) for name in FEATURES)),
        F.array(*(F.covar_pop(FEATURES[i], FEATURES[j]) for i, j in zip(*upper_idx))),
    ).first()
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    covariance[upper_idx] = covariance.T[upper_idx] = [
        value or 0.0 for value in covariances
    ]
    scale = np.sqrt(covariance.diagonal())
    scale[scale < 1e-9] = 1.0
    correlation = covariance / np.outer(scale, scale)
    np.fill_diagonal(correlation, 1.0)
    # Pairwise estimates may not be positive definite, so clip the smallest eigenvalues.
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    precision = eigenvectors / np.maximum(eigenvalues, 0.01) @ eigenvectors.T
    centre = np.array([mean or 0.0 for mean in means])
    return GaussianBaseline(centre, scale, np.linalg.cholesky(precision).T)

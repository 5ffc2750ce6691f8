"""Feature drift since training and its effect on model scores.

Log odds are linear in the features, so the change in mean log odds decomposes exactly into one
contribution per feature: its coefficient times the change in its mean.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.models.logistic import Features
from faultlens.session import run_concurrently, create_small_df

# Indicator for rows whose category was not seen in training. It has no model coefficient.
UNSEEN_TYPE_FEATURE = "unseen_type"
FEATURE_STATS_SCHEMA = "feature string, coef double, training_mean double, training_sd double, current_mean double"


class Moments(NamedTuple):
    """A feature's mean and population standard deviation; both are None for empty input."""

    mean: float | None
    sd: float | None


def input_moments(rows: DataFrame, inputs: Features) -> dict[str, Moments]:
    """Compute the moments of every feature, including ``UNSEEN_TYPE_FEATURE``.

    ``rows`` is scanned twice, so materialize it first.
    """

    def get_indicator_moments(index: int | None) -> Moments:
        if not n_rows:
            return Moments(None, None)
        fraction = counts.get(index, 0) / n_rows
        return Moments(fraction, math.sqrt(fraction * (1 - fraction)))

    # Rounding errors when merging partitions can give a constant feature a nonzero stddev.
    agg_exprs = (
        F.array(F.avg(x), F.when(F.min(x) == F.max(x), 0.0).otherwise(F.stddev_pop(x)))
        for x in inputs.columns.values()
    )
    actions = (
        rows.agg(*agg_exprs).first,
        inputs.with_place(rows).groupBy("_place").count().collect,
    )
    column_stats, category_counts = run_concurrently(rows.sparkSession, actions)
    counts = dict(category_counts)
    n_rows = sum(counts.values())
    indices = [*range(len(inputs.indicator_names)), None]
    moments = [*map(Moments._make, column_stats), *map(get_indicator_moments, indices)]
    return dict(zip([*inputs.names, UNSEEN_TYPE_FEATURE], moments, strict=True))


def compute_feature_drift(
    spark: SparkSession,
    coefficients: Mapping[str, float],
    training: Mapping[str, Moments],
    current: Mapping[str, Moments],
) -> DataFrame:
    """Return drift metrics per feature, ordered by descending absolute effect on the scores.

    ``shift_sd`` is the change in mean, in training standard deviations, and is null if the feature
    was constant in training. ``log_odds_shift`` is its contribution to the change in mean log odds,
    and is null if it has no coefficient. Both are null if either dataset is empty.
    """
    rows = [
        (n, coefficients.get(n), *moments, current[n].mean)
        for n, moments in training.items()
    ]
    mean_shift = F.col("current_mean") - F.col("training_mean")
    return (
        create_small_df(spark, rows, FEATURE_STATS_SCHEMA)
        .withColumn("shift_sd", F.try_divide(mean_shift, "training_sd"))
        .withColumn("log_odds_shift", F.col("coef") * mean_shift)
        .orderBy(F.abs("log_odds_shift").desc(), "feature")
    )

"""Bootstrap confidence intervals for a Weibull fit to lifetimes."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.domain import SEED
from faultlens.functions.shaping import explode_rows, make_struct
from faultlens.models import weibull


def bootstrap_weibull_intervals(
    histogram: DataFrame,
    n_resamples: int = 500,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the shape, scale and median with percentile bootstrap confidence intervals.

    Sampling n lifetimes with replacement only changes the per-day counts, which are multinomial.
    Sampling those counts directly makes the cost independent of n. Resample 0 is the original
    sample, and resamples that cannot be fitted are skipped.
    """

    @F.pandas_udf("array<bigint>")
    def resample_counts(counts: pd.Series, resample_ids: pd.Series) -> pd.Series:
        def resample_row(units: np.ndarray, idx: int) -> np.ndarray:
            if idx == 0 or len(units) == 0:
                return units
            return np.random.default_rng([seed, idx]).multinomial(
                units.sum(), units / units.sum()
            )

        return pd.Series(map(resample_row, counts, resample_ids))

    resample_id = F.col("resample")
    bins = F.zip_with(
        "bins",
        resample_counts("bins.units", resample_id),
        lambda b, count: make_struct(age_days=b.age_days, units=count, failures=count),
    )
    n_partitions = min(
        n_resamples, histogram.sparkSession.sparkContext.defaultParallelism
    )
    resampled_df = (
        weibull.pack(histogram)
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples))))
        .repartition(n_partitions, resample_id)
        .withColumn("bins", F.filter(bins, lambda b: b.units > 0))
    )
    terms = {
        "shape": F.col("shape"),
        "scale_days": F.col("scale_days"),
        "median_days": weibull.quantile(0.5),
    }
    estimates_df = weibull.with_fit(resampled_df).select(
        resample_id,
        explode_rows(
            {"term": F.lit(name), "value": col} for name, col in terms.items()
        ),
    )
    bootstrap_value = F.when(resample_id > 0, F.col("value"))
    tail_prob = (1 - confidence) / 2
    return estimates_df.groupBy("term").agg(
        F.max(F.when(resample_id == 0, F.col("value"))).alias("estimate"),
        F.percentile(bootstrap_value, tail_prob).alias("ci_low"),
        F.percentile(bootstrap_value, 1 - tail_prob).alias("ci_high"),
    )

"""Measurement variation analysis: process capability, supplier lot outliers and gauge R&R."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.domain import failed, log10_ber
from faultlens.functions.shaping import make_struct, total
from faultlens.operators.enrich import join_run_attributes
from faultlens.operators.joins import lookup, split_skewed_keys
from faultlens.operators.merging import RUN_NATURAL_KEY
from faultlens.operators.ordering import exact_quantiles
from faultlens.operators.sets import union_by_name
from faultlens.operators.traceability import run_sort_key
from faultlens.schema import MEASUREMENTS, UNIT_MEASUREMENTS
from faultlens.session import materialize
from faultlens.sources.tables import Tables

QUARTILES = {"lower": 0.25, "median": 0.5, "upper": 0.75}
# The interquartile range (IQR) of a normal distribution, in standard deviations.
SIGMAS_PER_IQR = 1.35
# Tolerance added to the outlier threshold so that rounding error cannot flag a unit.
OUTLIER_MARGIN = 1e-9
# Number of values a task can aggregate in memory, even if each falls in a separate cell.
VALUES_PER_TASK = 500_000


def process_capability(
    tables: Tables, metrics: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Compute Cp and Cpk per product family, test type and metric using the current spec limits.

    Cp is the spec width divided by six standard deviations. Cpk is the distance from the mean to
    the nearer limit divided by three standard deviations. Both are null if there are no limits or
    the variance is zero.
    """
    keys = ["product_family", "test_type"]
    limit_struct = F.struct("lower_limit", "upper_limit")
    limits = (
        tables.spec_limit.groupBy(*keys)
        .pivot("metric", list(metrics))
        .agg(F.max_by(limit_struct, "spec_limit_id"))
        .select(*keys, F.struct(*metrics).alias("limits"))
    )

    def summarize_metric(metric: str) -> Column:
        value = F.col(metric)
        spec = F.col("limits")[metric]
        return make_struct(
            readings=F.count(value),
            mean_value=F.avg(value),
            std_dev=F.sqrt(
                F.try_divide(_sum_squared_deviations(value), F.count(value) - 1)
            ),
            lower_limit=F.max(spec.lower_limit),
            upper_limit=F.max(spec.upper_limit),
            out_of_spec=F.count_if(
                (value < spec.lower_limit) | (value > spec.upper_limit)
            ),
        ).alias(metric)

    lower, upper, mean, sigma = map(
        F.col, ("lower_limit", "upper_limit", "mean_value", "std_dev")
    )
    return (
        lookup(
            join_run_attributes(tables, ["product_family"]),
            limits,
            keys,
            "test_run_id",
            "left",
        )
        .groupBy(*keys)
        .agg(*map(summarize_metric, metrics))
        .unpivot(keys, list(metrics), "metric", "summary")
        .select(*keys, "metric", "summary.*")
        .filter(F.col("readings") > 0)
        .withColumn("cp", F.try_divide(upper - lower, 6 * sigma))
        .withColumn("cpk", F.try_divide(F.least(upper - mean, mean - lower), 3 * sigma))
    )


def lot_outlier_screen(
    tables: Tables, max_distance: float = 4.0, min_peers: int = 20
) -> DataFrame:
    """Screen each unit with a passed run for outlier measurements within its supplier lot.

    A unit's latest passed run of each test type is compared with those of the other units in its
    lot. Distance from the median is measured in robust standard deviations, derived from the exact
    IQR. Peer groups with fewer than ``min_peers`` values or a zero IQR are not screened.
    """
    unit_keys = ["unit_serial", "supplier_lot_id"]
    peer_keys = ["supplier_lot_id", "test_type", "metric"]
    latest_passes = materialize(
        tables.test_run.filter(~failed())
        .withColumn("ber", log10_ber())
        .groupBy("unit_serial", "test_type")
        .agg(F.max_by(F.array(*UNIT_MEASUREMENTS), run_sort_key()).alias("values"))
        .join(tables.built_unit.select(*unit_keys), "unit_serial")
    )
    values = latest_passes.select(
        *unit_keys, "test_type", F.posexplode("values").alias("metric", "value")
    )
    iqr = F.col("upper") - F.col("lower")
    distance = F.col("distance")
    quartiles = exact_quantiles(values, "value", peer_keys, QUARTILES)
    valid_quartiles = materialize(
        quartiles.filter((F.col("count") >= min_peers) & (iqr > 0))
    )
    return (
        lookup(values, valid_quartiles, peer_keys, "unit_serial", "left")
        .withColumn(
            "distance", SIGMAS_PER_IQR * F.abs(F.col("value") - F.col("median")) / iqr
        )
        .groupBy(*unit_keys)
        .agg(
            F.count(distance).alias("screened"),
            F.count_if(distance > max_distance + OUTLIER_MARGIN).alias("outliers"),
            F.max(distance).alias("max_distance"),
        )
    )


def gauge_repeatability(
    runs: DataFrame, metrics: Sequence[str] = UNIT_MEASUREMENTS
) -> DataFrame:
    """Estimate the variance caused by the test equipment (gauge R&R) per test type and metric.

    A *cell* holds one unit's values on one station. Repeatability is the within-cell variance and
    reproducibility is the variance between a unit's cells, estimated by unbalanced nested ANOVA.
    ``gauge_share`` is their sum divided by the total variance. Runs that were loaded more than
    once are deduplicated.

    Values are aggregated by cell, then by unit, then by test type. Except for skewed units, a
    single shuffle of the runs covers every aggregation up to the unit level.
    """
    runs = runs.withColumn("ber", log10_ber()).select(
        "test_run_id", *RUN_NATURAL_KEY, *metrics
    )
    splits = split_skewed_keys(
        runs, ["test_type", "unit_serial"], VALUES_PER_TASK // len(metrics)
    )
    aggregations = {
        "readings": total("n"),
        "units": F.count("*"),
        "cells": total("cells"),
        "in_cells": total("in_cells"),
        "between_cells": total("between_cells"),
        "between_units": _between_sum_of_squares(F.col("n"), F.col("mean")),
        "weight": total("weight"),
    }
    (
        readings,
        units,
        cells,
        ss_within_cells,
        ss_between_cells,
        ss_between_units,
        weight,
    ) = map(F.col, aggregations)
    repeatability = F.try_divide(ss_within_cells, readings - cells)
    estimate = F.try_divide(ss_between_cells - (cells - units) * repeatability, weight)
    reproducibility = F.when(
        cells > units, F.when(estimate < 0, 0.0).otherwise(estimate)
    )
    variance = F.try_divide(
        ss_within_cells + ss_between_cells + ss_between_units, readings - 1
    )
    return (
        union_by_name(_unit_moments(split, metrics) for split in splits)
        .groupBy("test_type", "metric_no")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(
            "test_type",
            F.lit(list(metrics))[F.col("metric_no")].alias("metric"),
            readings,
            units,
            cells,
            repeatability.alias("repeatability_var"),
            reproducibility.alias("reproducibility_var"),
            F.try_divide(repeatability + reproducibility, variance).alias(
                "gauge_share"
            ),
        )
    )


def _unit_moments(runs: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute count, mean and within/between-cell sums of squares by test type, unit and metric."""
    unit_keys = ["test_type", "unit_serial", "metric_no"]
    value, n, mean = map(F.col, ("value", "n", "mean"))
    cells = (
        runs.groupBy(*RUN_NATURAL_KEY)
        .agg(*(F.min_by(metric, "test_run_id").alias(metric) for metric in metrics))
        .select(
            *RUN_NATURAL_KEY,
            F.posexplode(F.array(*metrics)).alias("metric_no", "value"),
        )
        .filter(value.isNotNull())
        .groupBy(*unit_keys, "station_id")
        .agg(
            F.count("*").alias("n"),
            _pooled_mean(F.lit(1), value).alias("mean"),
            _sum_squared_deviations(value).alias("squares"),
        )
    )
    return cells.groupBy(*unit_keys).agg(
        F.sum(n).alias("n"),
        _pooled_mean(n, mean).alias("mean"),
        F.count("*").alias("cells"),
        F.sum("squares").alias("in_cells"),
        _between_sum_of_squares(n, mean).alias("between_cells"),
        (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("weight"),
    )


def _pooled_mean(n: Column, mean: Column) -> Column:
    """Average the group means weighted by ``n``, with no rounding error if they are all equal."""
    return F.when(F.min(mean) < F.max(mean), F.sum(n * mean) / F.sum(n)).otherwise(
        F.min(mean)
    )


def _between_sum_of_squares(n: Column, mean: Column) -> Column:
    """Sum ``n * (mean - pooled mean) ** 2`` over groups; exactly 0 if all means are equal.

    Uses covariances to compute the result in one pass. They are centred, which avoids the precision
    loss of a naive sum of squares when the variance is small relative to the mean.
    """
    ss_per_group = F.covar_pop(n * mean, mean) - _pooled_mean(n, mean) * F.covar_pop(
        n, mean
    )
    sum_of_squares = F.greatest(ss_per_group * F.count(mean), F.lit(0.0))
    return F.when(F.min(mean) < F.max(mean), sum_of_squares).otherwise(0.0)


def _sum_squared_deviations(value: Column) -> Column:
    """Sum the squared deviations from the group mean; exactly 0 if all values are equal."""
    return F.when(
        F.min(value) < F.max(value), F.var_pop(value) * F.count(value)
    ).otherwise(0.0)

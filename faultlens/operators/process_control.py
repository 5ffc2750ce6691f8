"""Statistical process control for monitoring stations and setting test limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.domain import log10_ber
from faultlens.functions.dates import month_start
from faultlens.functions.shaping import make_struct, total
from faultlens.operators.enrich import to_run_counts, sum_run_counts
from faultlens.operators.joins import lookup
from faultlens.schema import MEASUREMENTS
from faultlens.session import materialize

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# Tolerance above the control limit, so floating-point rounding cannot trigger an alarm.
ALARM_MARGIN = 1e-9


def station_control_chart(
    runs: DataFrame,
    baseline_days: int = 28,
    min_baseline_runs: int = 30,
    sigmas: float = 3.0,
) -> DataFrame:
    """Build a daily p-chart per station, flagging days above the rolling upper control limit."""
    keys = ["station_id", "test_date"]
    dated_runs = runs.withColumn("test_date", F.col("start_ts").cast("date"))
    daily_counts = sum_run_counts(to_run_counts(dated_runs, keys), keys)
    baseline_window = (
        Window.partitionBy("station_id")
        .orderBy(F.unix_date("test_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_runs = F.coalesce(F.sum("test_runs").over(baseline_window), F.lit(0))
    baseline_rate = F.when(
        baseline_runs >= min_baseline_runs,
        F.sum("fails").over(baseline_window) / baseline_runs,
    )
    rate = F.col("baseline_rate")
    excess = F.col("fails") / F.col("test_runs") - F.col("upper_limit")
    return (
        daily_counts.withColumns(
            {"baseline_runs": baseline_runs, "baseline_rate": baseline_rate}
        )
        .withColumn(
            "upper_limit",
            rate + sigmas * F.sqrt(rate * (1 - rate) / F.col("test_runs")),
        )
        .withColumn("alarm", F.coalesce(excess > ALARM_MARGIN, F.lit(False)))
    )


def measurement_quantiles(
    runs: DataFrame, metrics: Sequence[str] = MEASUREMENTS, rank_error: float = 0.0005
) -> DataFrame:
    """Compute the exact min/max and approximate ``QUANTILES`` of each measurement per test type.

    Each quantile is an observed value whose relative rank error is at most ``rank_error``.
    """
    levels = list(QUANTILES.values())
    accuracy = round(1 / rank_error)
    summaries = runs.groupBy("test_type").agg(
        *(
            make_struct(
                readings=F.count(metric),
                min_value=F.min(metric),
                quantiles=F.percentile_approx(metric, levels, accuracy),
                max_value=F.max(metric),
            ).alias(metric)
            for metric in metrics
        )
    )
    return (
        summaries.unpivot("test_type", list(metrics), "metric", "summary")
        .filter(F.col("summary.readings") > 0)
        .select(
            "test_type",
            "metric",
            "summary.readings",
            "summary.min_value",
            *(
                F.col("summary.quantiles")[i].alias(name)
                for i, name in enumerate(QUANTILES)
            ),
            "summary.max_value",
        )
    )


def measurement_correlations(
    runs: DataFrame, metrics: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Compute pairwise Pearson correlations of measurements, separately for passed and failed runs.

    Each pair uses the runs where both values are non-null, and ``ber`` is log-transformed. The
    correlation is null if either measurement is constant.

    Runs are first grouped by missing-value pattern. Within a group, all pairs use the same runs
    and share their means, so each run needs only one product per pair. Each pair then pools the
    moments of the groups that have both of its measurements.
    """
    metrics = sorted(metrics)
    a, b, size = F.col("a"), F.col("b"), F.col("size")
    means = F.col("means")
    metric_names = F.lit(metrics)
    both_present = means[a].isNotNull() & means[b].isNotNull()
    keys = ["pass_fail", "metric_a", "metric_b"]
    window = Window.partitionBy(*keys)

    def mean_offset(index: Column) -> Column:
        return means[index] - F.sum(size * means[index]).over(window) / F.sum(
            size
        ).over(window)

    def co_moment(first: str, second: str) -> Column:
        within_group = F.col("co_moments")[F.col(second)][F.col(first)]
        return F.sum(
            within_group + size * F.col(f"offset_{first}") * F.col(f"offset_{second}")
        )

    def varies(index: Column) -> Column:
        min_value = F.min(F.when(both_present, F.col("lows")[index]))
        return min_value < F.max(F.when(both_present, F.col("highs")[index]))

    corr = F.try_divide(
        co_moment("a", "b"), F.sqrt(co_moment("a", "a")) * F.sqrt(co_moment("b", "b"))
    )
    return (
        _moments_per_pattern(runs.withColumn("ber", log10_ber()), metrics)
        .select("*", F.posexplode(metric_names).alias("a", "metric_a"))
        .select("*", F.posexplode(metric_names).alias("b", "metric_b"))
        .filter(a < b)
        .withColumn("size", F.when(both_present, F.col("runs")))
        .withColumns({"offset_a": mean_offset(a), "offset_b": mean_offset(b)})
        .groupBy(*keys)
        .agg(
            total(size).alias("pairs"),
            F.when(varies(a) & varies(b), corr).alias("correlation"),
        )
    )


def distinct_units_tested(runs: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct units tested at each station.

    Used to scope containment when a station is found faulty. Monthly HyperLogLog sketches are
    merged for the cumulative count, so serials are never shuffled. 15 bits give a typical error
    of 0.6%.
    """
    monthly_sketches = runs.groupBy(
        "station_id", month_start("start_ts").alias("test_month")
    ).agg(
        F.count("*").alias("test_runs"),
        F.hll_sketch_agg(F.xxhash64("unit_serial"), sketch_bits).alias("units"),
    )
    window = Window.partitionBy("station_id").orderBy("test_month")
    return monthly_sketches.select(
        "station_id",
        "test_month",
        "test_runs",
        F.hll_sketch_estimate("units").alias("approx_units"),
        F.hll_sketch_estimate(F.hll_union_agg("units").over(window)).alias(
            "approx_units_to_date"
        ),
    )


def _moments_per_pattern(runs: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute ``means``, ``lows`` and ``highs`` arrays per test result and missing-value pattern.

    ``co_moments[j][i]``, for i <= j, is the sum of products of the deviations of metrics i and j.
    """
    keys = ["pass_fail", "pattern"]
    presence_bits = (
        F.col(m).isNotNull().cast("bigint") * 2**bit for bit, m in enumerate(metrics)
    )
    runs = runs.withColumn("pattern", sum(presence_bits))
    agg_fns = {"means": F.avg, "lows": F.min, "highs": F.max}
    stat_arrays = [
        F.array(*map(agg_fn, metrics)).alias(name) for name, agg_fn in agg_fns.items()
    ]
    group_stats = materialize(
        runs.groupBy(*keys).agg(F.count("*").alias("runs"), *stat_arrays)
    )

    deviations = lookup(
        runs, group_stats.select(*keys, "means"), keys, "test_run_id"
    ).selectExpr(
        *keys,
        *(f"coalesce({m} - get(means, {i}), 0) AS {m}" for i, m in enumerate(metrics)),
    )
    lower_triangle = [
        [f"sum({m} * {n})" for m in metrics[: j + 1]] for j, n in enumerate(metrics)
    ]
    co_moments = F.array(*(F.array(*map(F.expr, row)) for row in lower_triangle))
    return group_stats.join(
        deviations.groupBy(*keys).agg(co_moments.alias("co_moments")), keys
    )

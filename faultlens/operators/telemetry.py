"""Reports on burn-in sensor telemetry.

Readings can be heavily skewed toward one unit, so no step puts a unit's full time series in one
partition. Windows and joins operate on time blocks, which exchange only one summary row each.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultlens.domain import HIGH_TEMP, TEMP_LIMIT_C
from faultlens.functions.dates import SECONDS_PER_HOUR, ntz_epoch_seconds, time_bucket
from faultlens.functions.shaping import explode_rows, sum_columns
from faultlens.operators.joins import lookup
from faultlens.operators.sets import union_by_name
from faultlens.session import materialize

# Readings are aggregated per second, five minutes and six hours. Each width must divide the next.
SUMMARY_WIDTHS = (1, 300, 6 * SECONDS_PER_HOUR)


def deduplicate_readings(telemetry: DataFrame, *signals: str) -> DataFrame:
    """Return distinct readings with the given signals. Redelivered rows are exact duplicates."""
    return telemetry.select("telemetry_id", "unit_serial", "ts", *signals).distinct()


def burnin_run_conditions(
    runs: DataFrame, telemetry: DataFrame, test_type: str = "BURNIN"
) -> DataFrame:
    """Summarize the unit's readings between the start and end of each burn-in run.

    A direct range join would be quadratic for a unit with many runs and readings. Instead, each
    run's interval is split into blocks of ``SUMMARY_WIDTHS`` and joined to the block aggregates.
    """
    run_cols = ["test_run_id", "unit_serial", "pass_fail"]
    burnin_runs = runs.filter(F.col("test_type") == test_type)
    ranges = _split_into_block_ranges(burnin_runs, run_cols)
    blocks = _aggregate_blocks(telemetry)
    candidates = lookup(
        ranges, blocks, ["unit_serial", "width", "parent"], spread_by="test_run_id"
    )
    in_range = candidates.filter(
        (F.col("block") >= F.col("start")) & (F.col("block") < F.col("stop"))
    )
    return (
        union_by_name([in_range, burnin_runs.select(*run_cols)])
        .groupBy(*run_cols)
        .agg(
            *sum_columns("readings", "hot_readings"),
            F.try_divide(F.sum("temp_sum"), F.sum("temps")).alias("avg_temp_c"),
            F.max("max_ripple_mv").alias("max_ripple_mv"),
        )
    )


def burnin_anomalies(
    telemetry: DataFrame,
    lookback: int = SECONDS_PER_HOUR,
    min_baseline: int = 10,
    z_limit: float = 4.0,
) -> DataFrame:
    """Find temperatures more than ``z_limit`` standard deviations from the unit's rolling mean.

    A reading's baseline is the preceding ``lookback`` seconds. With time bucketed into blocks of
    that length, this is the tail of the previous block plus the head of the current one. Both are
    expanding window frames, so the cost per reading is independent of the sampling rate.
    """
    second = F.col("second")
    readings = (
        deduplicate_readings(telemetry.filter(F.col("temp_c").isNotNull()), "temp_c")
        .withColumn("carried", F.explode(F.lit([False, True])))
        .withColumn(
            "second", ntz_epoch_seconds("ts") + F.col("carried").cast("int") * lookback
        )
    )
    block_window = Window.partitionBy("unit_serial", "block")
    head_window = block_window.orderBy(second).rangeBetween(
        Window.unboundedPreceding, -1
    )
    tail_window = block_window.orderBy(second.desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_stats = (
        readings.withColumn("block", time_bucket(second, lookback))
        .withColumns(
            _moments("head", F.when(~F.col("carried"), F.col("temp_c")), head_window)
            | _moments("tail", F.when(F.col("carried"), F.col("temp_c")), tail_window)
        )
        .filter(~F.col("carried"))
    )

    head_size = F.col("head_size")
    tail_size = F.col("tail_size")
    size = head_size + tail_size
    delta = F.col("tail_mean") - F.col("head_mean")
    tail_weight = F.try_divide(tail_size, size)
    mean = F.col("head_mean") + delta * tail_weight
    sum_squares = (
        F.col("head_squares")
        + F.col("tail_squares")
        + delta * delta * head_size * tail_weight
    )
    z_score = F.try_divide(
        F.col("temp_c") - mean, F.sqrt(F.try_divide(sum_squares, size - 1))
    )
    has_variance = F.least("head_min", "tail_min") < F.greatest("head_max", "tail_max")
    return partial_stats.filter(
        (size >= min_baseline) & has_variance & (F.abs(z_score) > z_limit)
    ).select(
        "telemetry_id",
        "unit_serial",
        "ts",
        "temp_c",
        size.alias("baseline_readings"),
        mean.alias("baseline_mean"),
        z_score.alias("z_score"),
    )


def thermal_excursions(
    telemetry: DataFrame, threshold: float = TEMP_LIMIT_C, max_gap: int = 600
) -> DataFrame:
    """Sessionize consecutive readings at or above ``threshold`` into excursions, numbered per unit.

    A reading below the threshold or a gap of over ``max_gap`` seconds ends an excursion; a null
    does not. Excursions are detected within time blocks, then merged across block boundaries.
    """
    readings = (
        deduplicate_readings(telemetry.filter(F.col("temp_c").isNotNull()), "temp_c")
        .withColumns(
            {"second": ntz_epoch_seconds("ts"), "hot": F.col("temp_c") >= threshold}
        )
        .withColumn(
            "block", time_bucket(F.col("second"), max(SECONDS_PER_HOUR, max_gap))
        )
    )
    segments = materialize(_find_block_excursions(readings, max_gap))

    blocks = segments.groupBy("unit_serial", "block").agg(
        F.max("piece").alias("pieces"),
        F.max("opens_at").alias("opens_at"),
        F.max("closes_at").alias("closes_at"),
    )
    unit_window = Window.partitionBy("unit_serial").orderBy("block")
    gap_seconds = F.col("opens_at") - F.lag("closes_at").over(unit_window)
    new_excursions = F.col("pieces") - F.when(gap_seconds <= max_gap, 1).otherwise(0)
    offsets = blocks.withColumn("new_spells", new_excursions).select(
        "unit_serial",
        "block",
        (F.sum("new_spells").over(unit_window) - F.col("pieces")).alias("offset"),
    )
    return (
        segments.join(offsets, ["unit_serial", "block"])
        .groupBy(
            "unit_serial", (F.col("offset") + F.col("piece")).alias("excursion_no")
        )
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("readings").alias("readings"),
            F.max("peak_temp_c").alias("peak_temp_c"),
        )
    )


def _find_block_excursions(readings: DataFrame, max_gap: int) -> DataFrame:
    """Find and number the excursion segments within each time block.

    ``opens_at`` is set if the segment contains the block's first reading, ``closes_at`` if it
    contains the last.
    """
    block_window = Window.partitionBy("unit_serial", "block").orderBy(
        "second", "telemetry_id"
    )
    second, is_hot = F.col("second"), F.col("hot")
    prev_second = F.lag(second).over(block_window)
    is_continuation = F.lag(is_hot, default=False).over(block_window) & (
        second - prev_second <= max_gap
    )
    flagged = readings.withColumns(
        {
            "starts": is_hot & ~is_continuation,
            "opens_at": F.when(prev_second.isNull(), second),
            "closes_at": F.when(F.lead(second).over(block_window).isNull(), second),
        }
    )
    return (
        flagged.filter(is_hot)
        .withColumn("piece", F.count_if("starts").over(block_window))
        .groupBy("unit_serial", "block", "piece")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("readings"),
            F.max("temp_c").alias("peak_temp_c"),
            F.max("opens_at").alias("opens_at"),
            F.max("closes_at").alias("closes_at"),
        )
    )


def _moments(prefix: str, value: Column, window: WindowSpec) -> dict[str, Column]:
    """Build count, mean, sum of squared deviations, min and max columns over a window."""
    size = F.count(value).over(window)
    return {
        f"{prefix}_size": size,
        f"{prefix}_mean": F.coalesce(F.avg(value).over(window), F.lit(0.0)),
        f"{prefix}_squares": F.coalesce(
            F.var_pop(value).over(window) * size, F.lit(0.0)
        ),
        f"{prefix}_min": F.min(value).over(window),
        f"{prefix}_max": F.max(value).over(window),
    }


def _block_level_columns(width: int, second: Column) -> dict[str, Column]:
    """Build the ``width`` and ``parent`` join key columns for one block level.

    The parent is the next wider block containing ``second``. The widest blocks all have parent 0.
    """
    larger_widths = [other for other in SUMMARY_WIDTHS if other > width]
    parent = (
        time_bucket(second, larger_widths[0])
        if larger_widths
        else F.lit(0).cast("bigint")
    )
    return {"width": F.lit(width), "parent": parent}


def _aggregate_blocks(telemetry: DataFrame) -> DataFrame:
    """Aggregate readings per unit and time block at every width. ``block`` is the start second."""
    second = F.col("second")
    blocks = (
        _block_level_columns(w, second) | {"block": second - F.pmod(second, w)}
        for w in SUMMARY_WIDTHS
    )
    return (
        deduplicate_readings(telemetry, "temp_c", "ripple_mv")
        .withColumn("second", ntz_epoch_seconds("ts"))
        .select("*", explode_rows(blocks))
        .groupBy("unit_serial", "width", "parent", "block")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(HIGH_TEMP.holds()).alias("hot_readings"),
            F.count("temp_c").alias("temps"),
            F.sum("temp_c").alias("temp_sum"),
            F.max("ripple_mv").alias("max_ripple_mv"),
        )
    )


def _split_into_block_ranges(runs: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Split each run's interval into block-aligned ``[start, stop)`` ranges.

    Each width covers the leading and trailing remainders that do not fill a block of the next
    width, so every range falls within a single parent block.
    """

    def build_range(width: int, start: Column, stop: Column) -> dict[str, Column]:
        return _block_level_columns(width, start) | {"start": start, "stop": stop}

    bounds = {
        "run_start": ntz_epoch_seconds("start_ts"),
        "run_stop": ntz_epoch_seconds("end_ts") + 1,
    }
    runs, ranges = runs.withColumns(bounds), []
    start, stop = map(F.col, bounds)
    for width, parent_width in pairwise(SUMMARY_WIDTHS):
        rounded_up = F.least(start + F.pmod(-start, parent_width), stop)
        rounded_down = F.greatest(stop - F.pmod(stop, parent_width), rounded_up)
        bounds = {
            f"start_{parent_width}": rounded_up,
            f"stop_{parent_width}": rounded_down,
        }
        runs = runs.withColumns(bounds)
        inner_start, inner_stop = map(F.col, bounds)
        ranges += [
            build_range(width, start, inner_start),
            build_range(width, inner_stop, stop),
        ]
        start, stop = inner_start, inner_stop
    ranges.append(build_range(SUMMARY_WIDTHS[-1], start, stop))
    return runs.select(*keep_cols, explode_rows(ranges)).filter(
        F.col("start") < F.col("stop")
    )

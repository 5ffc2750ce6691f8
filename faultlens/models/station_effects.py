"""Estimate each station's measurement bias, controlling for the units it tested."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.shaping import total, sum_columns
from faultlens.operators.enrich import MASTER_DATA_BYTES
from faultlens.operators.joins import fits_broadcast, lookup
from faultlens.session import materialize, new_scratch_folder
from faultlens.sources.buckets import BucketSpec, bucket_count

MAX_STEPS = 1_000
TOLERANCE = 1e-10
# Units tested on more stations than this are treated as skewed keys and are not bucketed.
MAX_CELLS_TOGETHER = 10_000


def station_bias(runs: DataFrame, metric: str = "rx_power_dbm") -> DataFrame:
    """Return each station's raw mean reading and its expected reading for an average unit.

    Readings are modelled as fleet mean + unit effect + station effect and fitted by ridge
    regression. Given the station effects, the unit effects have a closed form, which leaves one
    equation per station. Neither units nor stations are collected to the driver, so this scales
    to any number of either.
    """
    n, amount = F.col("readings"), F.col("amount")
    cells = materialize(
        runs.filter(F.col(metric).isNotNull())
        .groupBy("unit_serial", "station_id")
        .agg(F.count("*").alias("readings"), F.sum(metric).alias("amount"))
    )
    fleet_mean = F.lit(
        cells.agg(F.try_divide(F.sum(amount), F.sum(n))).first()[0] or 0.0
    )
    bucketed_sums = BucketedUnitStationSums(cells)

    def with_matvec(stations: DataFrame) -> DataFrame:
        joined = stations.join(bucketed_sums.left_over_along(stations), "station_id")
        product = F.col("direction") + F.col("left_over")
        return joined.withColumn("product", product).drop("left_over")

    rhs = bucketed_sums.left_over(
        lambda df: df.withColumn("amount", amount - n * fleet_mean)
    )
    equations = (
        cells.groupBy("station_id")
        .agg(*sum_columns("readings", "amount"))
        .join(rhs.withColumnRenamed("left_over", "residual"), "station_id")
        .withColumn("diagonal", n + 1)
    )
    return _solve_conjugate_gradient(materialize(equations), with_matvec).select(
        "station_id",
        n,
        (amount / n).alias("raw_mean"),
        (fleet_mean + F.col("solution")).alias("adjusted_mean"),
        fleet_mean.alias("fleet_mean"),
    )


class BucketedUnitStationSums:
    """Sums per (unit, station) cell, bucketed once to avoid a shuffle in each solver iteration.

    Cells are bucketed by unit, so each unit effect is computed and applied within one bucket.
    Cells of skewed units stay distributed across partitions, and only their sums are shuffled.
    """

    def __init__(self, cells: DataFrame):
        spark = cells.sparkSession
        unit_key = ["unit_serial"]
        cell_counts = cells.groupBy(*unit_key).count()
        skewed_units = materialize(
            cell_counts.filter(F.col("count") > MAX_CELLS_TOGETHER)
        )
        self._spread = None
        if not skewed_units.isEmpty():
            self._spread = materialize(
                _join_station_table(cells, skewed_units, "unit_serial", "left_semi")
            )
            cells = _join_station_table(cells, skewed_units, "unit_serial", "left_anti")
        bucket_spec = BucketSpec(bucket_count(cells), unit_key)
        path = f"{new_scratch_folder(spark)}/cells"
        bucket_spec.write(cells, unit_key, path)
        self._bucketed = bucket_spec.read(spark, cells.schema.toDDL(), path)

    def left_over(self, with_amount: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Sum the ``amount`` set by ``with_amount`` per station, after subtracting unit effects."""
        amount = F.sum("amount")
        n = F.sum("readings")
        unit_window = Window.partitionBy("unit_serial")
        unit_effect = amount.over(unit_window) / (n.over(unit_window) + 1)
        cells = with_amount(self._bucketed).withColumn("effect", unit_effect)
        if self._spread is not None:
            skewed_cells = with_amount(self._spread)
            effects = skewed_cells.groupBy("unit_serial").agg(
                (amount / (n + 1)).alias("effect")
            )
            cells = cells.unionByName(
                _join_station_table(skewed_cells, materialize(effects), "unit_serial")
            )
        residual_sum = F.sum(F.col("amount") - F.col("readings") * F.col("effect"))
        return cells.groupBy("station_id").agg(residual_sum.alias("left_over"))

    def left_over_along(self, stations: DataFrame) -> DataFrame:
        """Compute ``left_over`` with each reading replaced by its station's ``direction``."""
        directions = stations.select("station_id", "direction")
        amount = F.col("readings") * F.col("direction")
        return self.left_over(
            lambda cells: _join_station_table(
                cells, directions, "station_id"
            ).withColumn("amount", amount)
        )


def _join_station_table(
    cells: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``table``, broadcasting up to the master data limit since stations are master data."""
    if fits_broadcast(table, MASTER_DATA_BYTES):
        return cells.join(F.broadcast(table), key, how)
    (other_key,) = {"unit_serial", "station_id"} - {key}
    return lookup(cells, table, key, other_key, how)


def _solve_conjugate_gradient(
    equations: DataFrame, with_matvec: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve a positive definite system with one row per unknown, adding a ``solution`` column.

    ``residual`` starts as the right-hand side, and ``diagonal`` is the preconditioner.
    ``with_matvec`` multiplies the matrix by ``direction`` and adds the result as ``product``.
    """
    residual, direction, product = map(F.col, ("residual", "direction", "product"))
    preconditioned = residual / F.col("diagonal")
    dot_terms = (
        residual * preconditioned,
        direction * product,
        product * preconditioned,
        product**2 / F.col("diagonal"),
    )
    state = equations.withColumns({"solution": F.lit(0.0), "direction": preconditioned})
    target_error = None
    for _ in range(MAX_STEPS):
        state = materialize(with_matvec(state))
        error, curvature, cross_term, quadratic_term = state.agg(
            *map(total, dot_terms)
        ).first()
        target_error = TOLERANCE**2 * error if target_error is None else target_error
        if error <= target_error:
            return state
        step_size = error / curvature
        # Derive the next error from the existing dot products to avoid another pass over the data.
        next_error = max(
            error - 2 * step_size * cross_term + step_size**2 * quadratic_term, 0.0
        )
        state = (
            state.withColumn("solution", F.col("solution") + step_size * direction)
            .withColumn("residual", residual - step_size * product)
            .withColumn("direction", preconditioned + next_error / error * direction)
        )
    raise ArithmeticError(f"no convergence after {MAX_STEPS} steps")

"""Change point detection for failure rates, using optimal partitioning of daily counts.

Spark aggregates runs to one row per series and day, so series length is bounded by the date range.
Each series is then segmented independently by dynamic programming within a single task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultlens.operators.enrich import sum_run_counts, aggregate_run_counts
from faultlens.session import ship_library
from faultlens.sources.tables import Tables

PERIOD_SCHEMA = (
    "period_no int, first_date date, last_date date, test_runs bigint, fails bigint"
)
# Total scores within this tolerance are treated as ties.
SCORE_TOLERANCE = 1e-6


def ramp_change_points(tables: Tables) -> DataFrame:
    """Find periods of constant failure rate for each product family and test type."""
    tables = tables.in_buckets()
    runs = tables.test_run.withColumn("day", F.col("start_ts").cast("date"))
    counts_df = aggregate_run_counts(
        tables.replacing(test_run=runs), ["product_family"], ["test_type", "day"]
    )
    return segment_by_failure_rate(counts_df, ["product_family", "test_type"])


def segment_by_failure_rate(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Segment each series of run counts by ``day`` to maximize the penalized likelihood.

    A period's score is the binomial log-likelihood at its own rate, minus the log of the series'
    total run count. Ties are broken by fewest periods, then by earliest change points.
    """
    ship_library(counts_df.sparkSession)

    def segment(daily_counts: pa.Table) -> pa.Table:
        daily_counts = daily_counts.sort_by("day")
        runs = daily_counts["test_runs"].to_numpy()
        fails = daily_counts["fails"].to_numpy()
        boundaries = np.array(find_segment_boundaries(runs, fails))
        starts = boundaries[:-1]
        columns = [
            *daily_counts.select(keys).take(starts).columns,
            np.arange(1, len(boundaries), dtype=np.int32),
            daily_counts["day"].take(starts),
            daily_counts["day"].take(boundaries[1:] - 1),
            np.add.reduceat(runs, starts),
            np.add.reduceat(fails, starts),
        ]
        return pa.table(columns, names=schema.names)

    schema = StructType(
        [*counts_df.select(*keys).schema, *StructType.fromDDL(PERIOD_SCHEMA)]
    )
    periods_df = (
        sum_run_counts(counts_df, [*keys, "day"])
        .groupBy(*keys)
        .applyInArrow(segment, schema)
    )
    return periods_df.withColumn("fail_rate", F.col("fails") / F.col("test_runs"))


def find_segment_boundaries(runs: np.ndarray, fails: np.ndarray) -> list[int]:
    """Return the start index of each period, followed by the total number of days."""
    n_days, cum_runs, cum_fails = len(runs), *(
        np.cumsum([0, *c]) for c in (runs, fails)
    )

    def score_periods(start: int) -> np.ndarray:
        """Score every candidate period beginning at ``start``, from shortest to longest."""
        n, f = (
            cumulative[start + 1 :] - cumulative[start]
            for cumulative in (cum_runs, cum_fails)
        )
        return sum(k * np.log(np.maximum(k, 1) / n) for k in (f, n - f)) - np.log(
            cum_runs[-1]
        )

    best_scores = np.zeros(n_days + 1)
    for start in reversed(range(n_days)):
        best_scores[start] = np.max(score_periods(start) + best_scores[start + 1 :])
    target_score = best_scores[0] - max(
        SCORE_TOLERANCE, n_days * np.spacing(abs(best_scores[0]))
    )

    # dp[k][i] is the best total score from day i onward using exactly k periods.
    dp = [np.array([-np.inf] * n_days + [0.0])]
    while dp[-1][0] < target_score:
        next_row = [
            np.max(score_periods(start) + dp[-1][start + 1 :])
            for start in range(n_days)
        ]
        dp.append(np.array([*next_row, -np.inf]))

    boundaries = [0]
    for suffix_scores in reversed(dp[:-1]):
        scores = score_periods(boundaries[-1])
        totals = scores + suffix_scores[boundaries[-1] + 1 :]
        end_offset = int(np.argmax(totals >= min(target_score, totals.max())))
        target_score -= scores[end_offset]
        boundaries.append(boundaries[-1] + end_offset + 1)
    return boundaries

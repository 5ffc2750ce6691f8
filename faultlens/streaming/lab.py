"""Streaming jobs for incoming lab test results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.domain import RISK_FACTORS, failed
from faultlens.functions.dates import instant_to_ntz, month_start
from faultlens.functions.ratios import lift
from faultlens.functions.shaping import sum_columns
from faultlens.operators.joins import lookup
from faultlens.operators.kpi import fail_rate_pct
from faultlens.operators.lift import CONTINGENCY, contingency, factor_counts
from faultlens.operators.traceability import run_sort_key
from faultlens.schema import TEST_RUN
from faultlens.session import cached, new_shared_folder
from faultlens.sources.store import TableStore
from faultlens.sources.tables import Tables
from faultlens.streaming.runner import (
    KeyedTable,
    append_compacting,
    apply_batches,
    read_stream,
    filter_by_keys,
    with_event_time,
)

SCORECARD = "monthly_scorecard"
FAILURE_LOG = "failure_log"
SERIES_KEY = ["unit_serial", "test_type"]


def station_failure_rate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    period: str = "24 hours",
    slide: str = "6 hours",
    lateness: str | None = None,
) -> DataFrame:
    """Incrementally update each station's failure rate over sliding windows of run end time.

    Returns the current table, including windows that are still open.
    """
    store = TableStore(spark, output_dir or new_shared_folder(spark, "station-rates"))
    rates = KeyedTable(store, "station_failure_rate", ["station_id", "period_start"])
    updates = (
        with_event_time(read_stream(spark, input_dir, TEST_RUN), "end_ts", lateness)
        .groupBy("station_id", F.window("event_time", period, slide))
        .agg(F.count("*").alias("test_runs"), F.count_if(failed()).alias("fails"))
        .withColumn("period_start", instant_to_ntz("window.start"))
        .select(*rates.key, "test_runs", "fails", fail_rate_pct())
    )
    apply_batches(updates, store, rates.name, rates.upsert, output_mode="update")
    return rates.read()


def monthly_scorecard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each risk factor's lift per test month.

    Counts are additive, so each micro-batch is aggregated like a batch report and merged into the
    small scorecard table. The stream itself is stateless. Returns the current table.
    """
    store = TableStore(spark, output_dir or new_shared_folder(spark, "scorecard"))
    tables = Tables.open(spark, input_dir)
    count_columns = ["n_present", "f_present", "n_absent", "f_absent"]

    def write_batch(batch: DataFrame) -> None:
        keys = ["test_month"]
        counts = contingency(
            factor_counts(tables.replacing(test_run=batch), by=keys), by=keys
        )
        if SCORECARD in store:
            counts = counts.unionByName(store.read(SCORECARD).drop("lift_ratio"))
        totals = counts.groupBy(*keys, "driver").agg(*sum_columns(*count_columns))
        store.replace(SCORECARD, totals.withColumn("lift_ratio", lift(*CONTINGENCY)))

    runs = read_stream(spark, input_dir, TEST_RUN).select(
        month_start("start_ts").alias("test_month"),
        "unit_serial",
        "station_id",
        "pass_fail",
        *(
            factor.column
            for factor in RISK_FACTORS
            if factor.column in TEST_RUN.field_names
        ),
    )
    apply_batches(runs, store, SCORECARD, write_batch)
    return store.read(SCORECARD)


def unit_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each unit's latest result per test type, and its failure count since the last pass.

    Runs are ordered by start time, not arrival time. A late-arriving pass can close some failures
    and leave later ones open, so failures are logged to a table; a list in per-unit state would be
    unbounded. Each micro-batch writes only its own failures and the status of the affected series
    (unit and test type). Returns the current status table.
    """
    store = TableStore(spark, output_dir or new_shared_folder(spark, "unit-status"))
    status = KeyedTable(store, "unit_status", SERIES_KEY)
    runs = read_stream(spark, input_dir, TEST_RUN).select(
        *SERIES_KEY, run_sort_key("pass_fail", "failure_code").alias("run")
    )
    apply_batches(runs, store, status.name, lambda batch: _update_status(status, batch))
    return status.read().select(
        *SERIES_KEY,
        "test_runs",
        *(
            F.col("last_run")[name].alias(f"last_{name}")
            for name in ("test_run_id", "start_ts", "pass_fail", "failure_code")
        ),
        "open_fails",
    )


def _update_status(status: KeyedTable, batch: DataFrame) -> None:
    """Upsert the status of each series in a micro-batch, and log the batch's open failures.

    A series that ends in a pass has no open failures, so failures are joined only to the other
    series. Open failures are computed once and reused for both the log and the counts.
    """
    store, run = status.store, F.col("run")
    passed = run["pass_fail"] == 1
    history = batch.select(
        *SERIES_KEY,
        F.lit(1).alias("test_runs"),
        run.alias("last_run"),
        F.when(passed, run).alias("last_pass"),
    )
    if status.name in store:
        batch_keys = batch.select(*SERIES_KEY).distinct()
        history = history.unionByName(status.read(batch_keys).drop("open_fails"))

    merged_status = history.groupBy(*SERIES_KEY).agg(
        F.sum("test_runs").alias("test_runs"),
        F.max("last_run").alias("last_run"),
        F.max("last_pass").alias("last_pass"),
    )

    def is_after_last_pass(column: str) -> Column:
        return F.col("last_pass").isNull() | (F.col(column) > F.col("last_pass"))

    def filter_open(runs: DataFrame, series: DataFrame, how: str) -> DataFrame:
        joined = lookup(
            runs, series.select(*SERIES_KEY, "last_pass"), SERIES_KEY, "run", how
        )
        return joined.filter(is_after_last_pass("run")).drop("last_pass")

    def drop_closed_failures(log: DataFrame) -> DataFrame:
        return filter_open(log, merged_status, "left").sortWithinPartitions(*SERIES_KEY)

    with cached(merged_status):
        failing = merged_status.filter(is_after_last_pass("last_run"))
        failures = batch.filter(~passed).withColumn("is_new", F.lit(True))
        if FAILURE_LOG in store:
            logged_failures = filter_by_keys(
                store.read(FAILURE_LOG), failing.select(*SERIES_KEY)
            )
            failures = failures.unionByName(
                logged_failures.withColumn("is_new", F.lit(False))
            )

        # Cache the failures because the join scans them twice, first to detect skewed keys.
        with cached(failures), cached(
            filter_open(failures, failing, "inner")
        ) as open_failures:
            new_failures = (
                open_failures.filter("is_new")
                .drop("is_new")
                .sortWithinPartitions(*SERIES_KEY)
            )
            append_compacting(
                store, FAILURE_LOG, new_failures, merge=drop_closed_failures
            )
            counts = open_failures.groupBy(*SERIES_KEY).agg(
                F.count("*").alias("open_fails")
            )
            status.upsert(
                merged_status.join(counts, SERIES_KEY, "left").fillna(0, ["open_fails"])
            )

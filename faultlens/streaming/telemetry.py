"""Streaming jobs for burn-in telemetry."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultlens.domain import HIGH_RIPPLE, HIGH_TEMP, failed
from faultlens.functions.dates import ntz_epoch_seconds, time_bucket
from faultlens.operators.joins import lookup, find_unmatched_keys
from faultlens.operators.sets import union_by_name
from faultlens.schema import BURNIN_TELEMETRY, TEST_RUN
from faultlens.session import cached, new_shared_folder
from faultlens.sources.store import TableStore
from faultlens.sources.tables import Tables
from faultlens.streaming.runner import (
    KeyedTable,
    append_compacting,
    apply_batches,
    read_stream,
    run_until_caught_up,
    with_event_time,
)

TELEMETRY_QUARANTINE = "unknown_unit_telemetry"
STRESS_SIGNALS = (HIGH_TEMP.column, HIGH_RIPPLE.column)


def ingest_telemetry(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Deduplicate and store incoming readings, quarantining those from unknown units.

    Returns a daily summary of all readings written so far.
    """
    store = TableStore(spark, output_dir or new_shared_folder(spark, "telemetry"))
    units = Tables.open(spark, input_dir).built_unit

    def write_batch(batch: DataFrame) -> None:
        with cached(batch), cached(
            find_unmatched_keys(batch, units, "unit_serial")
        ) as unmatched:
            # Materialize the cache so the joins are planned with accurate size statistics.
            unmatched.count()
            for name, how in (
                (BURNIN_TELEMETRY.name, "anti"),
                (TELEMETRY_QUARANTINE, "semi"),
            ):
                df = lookup(
                    batch, unmatched, "unit_serial", "telemetry_id", f"left_{how}"
                )
                append_compacting(store, name, df.select(*batch.columns))

    readings = _deduplicate_readings(
        read_stream(spark, input_dir, BURNIN_TELEMETRY), lateness
    )
    apply_batches(readings.drop("event_time"), store, "ingest_telemetry", write_batch)

    stored_readings = store.read(BURNIN_TELEMETRY.name).select(
        "ts", "unit_serial", "temp_c"
    )
    return (
        union_by_name([stored_readings, store.read(TELEMETRY_QUARANTINE).select("ts")])
        .groupBy(F.col("ts").cast("date").alias("reading_date"))
        .agg(
            F.count("unit_serial").alias("stored"),
            F.count_if(F.col("unit_serial").isNull()).alias("quarantined"),
            F.count_distinct("unit_serial").alias("units"),
            F.max("temp_c").alias("max_temp_c"),
        )
    )


def burnin_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_gap: int = 1_800,
    lateness: str | None = None,
) -> DataFrame:
    """Sessionize incoming readings per unit. A gap of over ``max_gap`` seconds ends a session.

    The stream keeps one aggregate per unit and slot, a tumbling window of ``max_gap`` seconds. A
    slot cannot span two sessions, so sessions are built by merging slots. Unlike ``session_window``,
    this spreads a hot key across tasks, needs no watermark, and writes only the updated slots.

    Returns the current sessions with their stress metrics.
    """
    store = TableStore(spark, output_dir or new_shared_folder(spark, "sessions"))
    slots = KeyedTable(store, "burnin_slots", ["unit_serial", "slot"])
    readings = read_stream(spark, input_dir, BURNIN_TELEMETRY).select(
        "telemetry_id", "unit_serial", "ts", "temp_c", "ripple_mv", "ber_snapshot"
    )
    slot_stats = (
        _deduplicate_readings(readings, lateness)
        .groupBy(
            "unit_serial", F.window("event_time", f"{max_gap} seconds").alias("slot")
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("readings"),
            F.count("temp_c").alias("temps"),
            F.sum("temp_c").alias("temp_sum"),
            F.max("ripple_mv").alias("max_ripple_mv"),
            F.max("ber_snapshot").alias("max_ber"),
        )
    )
    apply_batches(
        slot_stats, store, "burnin_sessions", slots.upsert, output_mode="update"
    )
    return _sessionize_slots(slots.read(), max_gap)


def failure_context(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lookback: int = 1_800,
    lateness: str | None = None,
) -> DataFrame:
    """Join incoming failures to high-stress readings from the preceding ``lookback`` seconds.

    Both streams are filtered before entering the state store. The join key is unit and time bucket,
    so a failure is compared with two buckets of readings instead of the unit's full history.

    Returns all matches written so far.
    """
    folder = output_dir or new_shared_folder(spark, "failure-context")
    failed_runs = read_stream(spark, input_dir, TEST_RUN).filter(failed())
    end_bucket = time_bucket(ntz_epoch_seconds("end_ts"), lookback)
    failures = with_event_time(failed_runs, "end_ts", lateness).select(
        "test_run_id",
        "unit_serial",
        F.col("event_time").alias("ended"),
        F.explode(F.array(end_bucket - 1, end_bucket)).alias("block"),
    )
    stress_readings = (
        read_stream(spark, input_dir, BURNIN_TELEMETRY)
        .filter(HIGH_TEMP.holds() | HIGH_RIPPLE.holds())
        .select("telemetry_id", "unit_serial", "ts", *STRESS_SIGNALS)
        .withColumn("block", time_bucket(ntz_epoch_seconds("ts"), lookback))
    )
    seconds_before = (F.unix_seconds("ended") - F.unix_seconds("event_time")).cast(
        "int"
    )
    matches = (
        failures.join(
            _deduplicate_readings(stress_readings, lateness), ["unit_serial", "block"]
        )
        .filter(
            f"event_time <= ended AND event_time >= ended - INTERVAL {lookback} SECONDS"
        )
        .withColumn("seconds_before", seconds_before)
        .select(
            "test_run_id",
            "telemetry_id",
            "unit_serial",
            "seconds_before",
            *STRESS_SIGNALS,
        )
    )
    path = f"{folder}/failure_context.parquet"
    writer = matches.writeStream.format("parquet").option("path", path)
    run_until_caught_up(spark, writer, f"{folder}/_checkpoints/failure_context")
    return spark.read.schema(matches.schema).parquet(path)


def _deduplicate_readings(readings: DataFrame, lateness: str | None) -> DataFrame:
    """Deduplicate readings by telemetry ID and event time.

    A redelivered reading has the same event time, which lets the watermark evict its state.
    ``dropDuplicates`` would shuffle all copies of a reading to one task, so each Arrow batch is
    deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["telemetry_id"], return_index=True)[1])

    events = with_event_time(
        readings.mapInArrow(deduplicate_batches, readings.schema), "ts", lateness
    )
    return events.dropDuplicates(["telemetry_id", "event_time"])


def _sessionize_slots(slots: DataFrame, max_gap: int) -> DataFrame:
    """Merge each unit's slots into sessions, splitting at gaps of over ``max_gap`` seconds.

    The number of slots per unit is bounded by elapsed time, regardless of the number of readings.
    """
    window = Window.partitionBy("unit_serial").orderBy("first_ts")
    gap_seconds = ntz_epoch_seconds("first_ts") - F.lag(
        ntz_epoch_seconds("last_ts")
    ).over(window)
    return (
        slots.withColumn("after_break", gap_seconds > max_gap)
        .withColumn("session", F.count_if("after_break").over(window))
        .groupBy("unit_serial", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("readings").alias("readings"),
            F.try_divide(F.sum("temp_sum"), F.sum("temps")).alias("avg_temp_c"),
            F.max("max_ripple_mv").alias("max_ripple_mv"),
            F.max("max_ber").alias("max_ber"),
        )
        .drop("session")
    )

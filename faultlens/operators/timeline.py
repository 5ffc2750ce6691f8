"""Combine test runs, sensor readings and field returns into one event timeline per unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.operators.ordering import with_row_numbers
from faultlens.operators.sets import union_by_name
from faultlens.schema import (
    BURNIN_TELEMETRY,
    EVENT_TABLES,
    FIELD_RETURN,
    TEST_RUN,
    Table,
)
from faultlens.sources.tables import Tables

# Source column for the event label, keyed by table.
EVENT_LABEL_COLUMNS = {TEST_RUN: "test_type", FIELD_RETURN: "symptom_code"}
EVENT_ORDER = ("event_ts", "source", "record_id")
EVENT_DETAIL_COLUMNS = ("pass_fail", "temp_c")


def distinct_records(tables: Tables, table: Table) -> DataFrame:
    """Return one row per primary key. Only telemetry can be redelivered under the same key."""
    return tables[table].distinct() if table == BURNIN_TELEMETRY else tables[table]


def unit_timeline(deduplicated_tables: Tables) -> DataFrame:
    """Return one event per ``distinct_records`` row, numbered per unit in ``event_no``.

    Events are ordered by timestamp, source table name and key. Returns are timestamped at midnight
    at the start of their return date. Units missing from ``built_unit`` are included.
    """
    events = union_by_name(
        _as_events(deduplicated_tables[table], table) for table in EVENT_TABLES
    )
    numbered = with_row_numbers(events, "event_no", "unit_serial", EVENT_ORDER)
    return numbered.select(
        "unit_serial", "event_no", *EVENT_ORDER, "label", *EVENT_DETAIL_COLUMNS
    )


def _as_events(df: DataFrame, table: Table) -> DataFrame:
    label_cols = (
        [F.col(EVENT_LABEL_COLUMNS[table]).alias("label")]
        if table in EVENT_LABEL_COLUMNS
        else []
    )
    return df.select(
        "unit_serial",
        F.col(table.event_time).cast("timestamp_ntz").alias("event_ts"),
        F.lit(table.name).alias("source"),
        F.col(table.key).alias("record_id"),
        *label_cols,
        *(name for name in EVENT_DETAIL_COLUMNS if name in table.field_names),
    )

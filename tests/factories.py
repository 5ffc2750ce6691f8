"""Row factories with typical defaults, so that tests override only the relevant fields."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from faultlens import Tables
from faultlens.schema import ALL_TABLES, SPEC_LIMIT, Table
from faultlens.sources.console_exports import EXPORT_SCHEMA
from faultlens.sources.delivery import LINE_SCHEMA

BUILD_DATE = date(2025, 1, 6)
START_TS = datetime(2025, 1, 7, 8)
LOAD_TS = datetime(2025, 1, 8, 2)

SCHEMAS = {table.name: table.ddl for table in (*ALL_TABLES, SPEC_LIMIT)} | {
    "master_line": LINE_SCHEMA,
    "feed_line": LINE_SCHEMA,
    "export_file": EXPORT_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_ids = count(1_000_000)


def after_start(**duration: float) -> datetime:
    return START_TS + timedelta(**duration)


def linecard(linecard_id=1, **changes) -> dict:
    return {
        "linecard_id": linecard_id,
        "product_family": "Alder",
        "hw_revision": "R1",
        "fw_version": "5.0.0",
        "optics_type": "LR",
        "data_rate_gbps": 400,
    } | changes


def lot(supplier_lot_id=1, **changes) -> dict:
    return {
        "supplier_lot_id": supplier_lot_id,
        "optic_vendor": "Clearway",
        "pcb_vendor": "Boardly",
        "lot_code": "L1",
        "lot_date": date(2024, 9, 1),
        "country": "CZ",
    } | changes


def station(station_id=1, **changes) -> dict:
    return {
        "station_id": station_id,
        "station_name": f"S{station_id}",
        "station_type": "ICT",
        "calibration_date": date(2024, 12, 1),
        "site": "North",
    } | changes


def unit(unit_serial="U1", **changes) -> dict:
    return {
        "unit_serial": unit_serial,
        "linecard_id": 1,
        "supplier_lot_id": 1,
        "manufacturing_site": "East",
        "operator_id": "E1",
        "build_date": BUILD_DATE,
    } | changes


def run(**changes) -> dict:
    return {
        "test_run_id": next(_ids),
        "unit_serial": "U1",
        "station_id": 1,
        "test_type": "ICT",
        "start_ts": START_TS,
        "end_ts": changes.get("start_ts", START_TS) + timedelta(minutes=10),
        "pass_fail": 1,
        "failure_code": None,
        "ber": 1e-10,
        "q_factor": 10.0,
        "eye_height_mv": 330.0,
        "rx_power_dbm": -7.0,
        "ripple_mv": 18.0,
        "temp_c": 55.0,
    } | changes


def failed_run(**changes) -> dict:
    return run(pass_fail=0, **changes)


def field_return(days=30, **changes) -> dict:
    return {
        "rma_id": next(_ids),
        "unit_serial": "U1",
        "return_date": BUILD_DATE + timedelta(days=days),
        "symptom_code": "NO_LINK",
        "confirmed_failure_mode": "THERMAL_DRIFT",
        "repair_action": "REWORK",
    } | changes


def reading(**changes) -> dict:
    return {
        "telemetry_id": next(_ids),
        "unit_serial": "U1",
        "ts": START_TS,
        "temp_c": 60.0,
        "vcore_v": 0.88,
        "ripple_mv": 20.0,
        "ber_snapshot": 1e-11,
    } | changes


def limits(metric: str, lower: float | None, upper: float | None, **changes) -> dict:
    return {
        "spec_limit_id": next(_ids),
        "product_family": "Alder",
        "test_type": "ICT",
        "metric": metric,
        "lower_limit": lower,
        "upper_limit": upper,
    } | changes


def export(report: str, text: str, snapshot: str = "s1") -> dict:
    name = f"{snapshot}/{report}.csv"
    return {
        "file_name": name,
        "snapshot_name": snapshot,
        "report": report,
        "file_text": text,
    }


def minimal_plant() -> dict[str, list[dict]]:
    return {
        "linecard": [linecard()],
        "supplier_lot": [lot()],
        "station": [station()],
        "built_unit": [unit()],
    }


def csv_line(table: Table, row: dict | str) -> str:
    """Format a row as a CSV line. Strings are returned unchanged."""
    if isinstance(row, str):
        return row
    return ",".join(
        "" if row.get(name) is None else str(row[name]) for name in table.field_names
    )


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in columns)
    return pa.Table.from_pylist(
        [{"created_utc": LOAD_TS} | row for row in rows], schema
    )


def make_tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    return Tables(
        lambda t: spark.createDataFrame(
            arrow_table(t.name, rows.get(t.name, [])), t.ddl
        )
    )


def write_tables(directory: Path, **rows: list[dict]) -> str:
    """Write each table as a single Parquet file. Unspecified tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def add_file(directory: Path, table_name: str, rows: list[dict]) -> Path:
    """Append rows to a table by writing a new Parquet file to its directory."""
    path = directory / f"{table_name}.parquet" / f"{next(_ids)}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), path)
    return path


def write_delivery(
    directory: Path, ending: str = "\n", **rows: list[dict | str]
) -> str:
    """Write one CSV file per table. Unspecified tables default to the ``minimal_plant`` rows."""
    directory.mkdir(parents=True, exist_ok=True)
    rows = minimal_plant() | rows
    for table in ALL_TABLES:
        lines = [",".join(table.field_names)]
        lines += [csv_line(table, row) for row in rows.get(table.name, [])]
        (directory / f"{table.name}.csv").write_bytes(
            ending.join([*lines, ""]).encode()
        )
    return str(directory)

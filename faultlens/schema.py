"""Schemas, primary keys and foreign keys of the seven tables.

linecard <------+                 +-- test_run --> station
                +-- built_unit <--+-- field_return
supplier_lot <--+                 +-- burnin_telemetry
"""

from dataclasses import dataclass

LOAD_TIME_COLUMN = "created_utc"
# Salt in bucketed runs and units, identifying which subset of a unit's runs a row belongs to.
UNIT_SALT_COLUMN = "unit_piece"

MEASUREMENTS = (
    "ber",
    "q_factor",
    "eye_height_mv",
    "eye_width_ps",
    "rx_power_dbm",
    "tx_power_dbm",
    "vcore_v",
    "vaux_v",
    "iin_a",
    "ripple_mv",
    "temp_c",
    "humidity_pct",
)
# Measurements of the unit itself, excluding ambient test conditions.
UNIT_MEASUREMENTS = tuple(
    name for name in MEASUREMENTS if name not in ("temp_c", "humidity_pct")
)
SENSOR_SIGNALS = ("temp_c", "vcore_v", "ripple_mv", "ber_snapshot")


@dataclass(frozen=True)
class Field:
    """A source column with its Spark SQL type and validation rules."""

    name: str
    dtype: str
    max_length: int | None = None
    required: bool = True
    is_bit: bool = False

    @property
    def kind(self) -> str:
        """The type name expected by ``functions.parsing.parse``."""
        return "bit" if self.is_bit else self.dtype


@dataclass(frozen=True)
class Table:
    """A table definition, with ``fields`` in source file order.

    Each foreign key has the same name as the parent table's primary key. For unit event tables,
    ``event_time`` names the event date or timestamp column.
    """

    name: str
    key: str
    fields: tuple[Field, ...]
    parents: tuple["Table", ...] = ()
    event_time: str | None = None

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def has_generated_key(self) -> bool:
        """Whether the primary key is a surrogate key generated at load time."""
        return self.key not in self.field_names

    @property
    def ddl(self) -> str:
        """The DDL schema of the stored table: key, source columns and load time."""
        key = [f"{self.key} bigint"] if self.has_generated_key else []
        fields = [f"{field.name} {field.dtype}" for field in self.fields]
        return ", ".join([*key, *fields, f"{LOAD_TIME_COLUMN} timestamp_ntz"])


LINECARD = Table(
    "linecard",
    key="linecard_id",
    fields=(
        Field("product_family", "string", 64),
        Field("hw_revision", "string", 32),
        Field("fw_version", "string", 32),
        Field("optics_type", "string", 16),
        Field("data_rate_gbps", "int"),
    ),
)

SUPPLIER_LOT = Table(
    "supplier_lot",
    key="supplier_lot_id",
    fields=(
        Field("optic_vendor", "string", 64),
        Field("pcb_vendor", "string", 64),
        Field("lot_code", "string", 64),
        Field("lot_date", "date"),
        Field("country", "string", 64, required=False),
    ),
)

STATION = Table(
    "station",
    key="station_id",
    fields=(
        Field("station_name", "string", 64),
        Field("station_type", "string", 32),
        Field("calibration_date", "date", required=False),
        Field("site", "string", 64, required=False),
    ),
)

BUILT_UNIT = Table(
    "built_unit",
    key="unit_serial",
    fields=(
        Field("unit_serial", "string", 64),
        Field("linecard_id", "bigint"),
        Field("supplier_lot_id", "bigint"),
        Field("manufacturing_site", "string", 64),
        Field("operator_id", "string", 64, required=False),
        Field("build_date", "date"),
    ),
    parents=(LINECARD, SUPPLIER_LOT),
)

TEST_RUN = Table(
    "test_run",
    key="test_run_id",
    fields=(
        Field("unit_serial", "string", 64),
        Field("station_id", "bigint"),
        Field("test_type", "string", 32),
        Field("start_ts", "timestamp_ntz"),
        Field("end_ts", "timestamp_ntz"),
        Field("pass_fail", "int", is_bit=True),
        Field("failure_code", "string", 64, required=False),
        *(Field(name, "double", required=False) for name in MEASUREMENTS),
    ),
    parents=(BUILT_UNIT, STATION),
    event_time="start_ts",
)

FIELD_RETURN = Table(
    "field_return",
    key="rma_id",
    fields=(
        Field("unit_serial", "string", 64),
        Field("return_date", "date"),
        Field("symptom_code", "string", 64),
        Field("confirmed_failure_mode", "string", 64, required=False),
        Field("repair_action", "string", 32),
        Field("notes", "string", 256, required=False),
    ),
    parents=(BUILT_UNIT,),
    event_time="return_date",
)

BURNIN_TELEMETRY = Table(
    "burnin_telemetry",
    key="telemetry_id",
    fields=(
        Field("unit_serial", "string", 64),
        Field("ts", "timestamp_ntz"),
        *(Field(name, "double", required=False) for name in SENSOR_SIGNALS),
    ),
    parents=(BUILT_UNIT,),
    event_time="ts",
)

# Maintained by test engineering, not part of a delivery. The highest ID holds the current limits.
SPEC_LIMIT = Table(
    "spec_limit",
    key="spec_limit_id",
    fields=(
        Field("product_family", "string", 64),
        Field("test_type", "string", 32),
        Field("metric", "string", 32),
        Field("lower_limit", "double", required=False),
        Field("upper_limit", "double", required=False),
    ),
)

# Unit and event tables grow with production volume; master data tables do not.
MASTER_TABLES = (LINECARD, SUPPLIER_LOT, STATION)
EVENT_TABLES = (TEST_RUN, FIELD_RETURN, BURNIN_TELEMETRY)
RECORD_TABLES = (BUILT_UNIT, *EVENT_TABLES)
ALL_TABLES = (*MASTER_TABLES, *RECORD_TABLES)


def table_named(name: str) -> Table:
    for table in ALL_TABLES:
        if table.name == name:
            return table
    raise ValueError(f"there is no table {name}")

"""Generate a small random plant dataset with ties, boundary values, nulls, duplicates and malformed lines.

Values are drawn from short lists to make collisions frequent. One unit accounts for a third of all
events, creating key skew. The corrupted lines and exports are synthetic.
"""

from datetime import date, datetime, timedelta
from random import Random

from faultlens.domain import FAILURE_MODES
from faultlens.schema import ALL_TABLES, MASTER_TABLES, MEASUREMENTS, Table
from tests import factories as make

SKEWED_UNIT = "U0"
SERIALS = [f"U{i}" for i in range(110)] + [
    "u1",
    "U1 ",
    "Ü2",
    "\uff35",
    "\U0001d518",
    "x" * 64,
]
CODES = [
    *FAILURE_MODES,
    "UNKNOWN",
    "thermal_drift",
    "THERMAL_DRIFT ",
    "",
    *"ABCD",
    None,
    None,
]
TEST_TYPES = ["ICT", "BURNIN", "BURNIN", "OPTICAL", "burnin", "AUDIT 2.0"]
# Midnights just before a DST transition, a month boundary and the Unix epoch.
DAYS = [
    datetime(2025, 3, 9),
    datetime(2024, 11, 3),
    datetime(2025, 2, 28),
    datetime(1969, 12, 31),
]
NOTES = [
    None,
    "",
    " a ",
    'say "hi", twice',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "c:\\",
    '"',
    "#温",
    "NULL",
]

BAD_FIELDS = [
    *[
        "",
        " ",
        " 7",
        "7 ",
        "+7",
        "-0",
        "07",
        "01",
        "2",
        "5.",
        ".5",
        ".",
        "1e3",
        "1E-400",
        "1e999",
    ],
    *[
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
        "1_0",
        "٣",
        "2147483648",
        "9223372036854775808",
        '"1"',
    ],
    *[
        "2025-02-29",
        "2024-02-29",
        "2025-1-5",
        "0000-01-01",
        "2025-01-05 ",
        "2025-01-05T01:02:03",
    ],
    *[
        "2025-01-05 24:00:00",
        "2025-01-05 23:59:60",
        "2025-03-09 02:30:00",
        "2025-01-05 01:02",
    ],
    *[
        "7\r",
        "7\u2028",
        "é" * 64,
        "\U0001d518" * 32,
        "y" * 65,
        "9" * 400,
        "NULL",
        "a,b",
    ],
]
EXPORT_NOISE = [
    *[
        "",
        " \t",
        "Msg 208, 16",
        "  Msg 1,2",
        "Msg,3",
        "Changed database context to 'x',5",
    ],
    *["(3 rows affected)", "----,----", "failure_code,fail_count"],
]
HEADERS = [
    "driver,x,lift_ratio",
    "lift_ratio,driver,driver",
    "driver,x,y",
    "Driver,,lift_ratio",
]
NUMERIC_STRINGS = [
    "1",
    "2",
    "2.0",
    ".5",
    "-3",
    "+4",
    "1e2",
    "0",
    "-0.0",
    "NULL",
    "",
    "1.2.3",
    " 1",
    "NaN",
]


def generate_plant_data(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = _generate_records(rng)
    tables |= _generate_delivery(rng, tables)
    return tables | {
        "export_file": _generate_exports(rng),
        "spec_limit": _generate_spec_limits(rng),
    }


def _generate_spec_limits(rng: Random) -> list[dict]:
    def random_spec_limit() -> dict:
        return make.limits(
            rng.choice([*MEASUREMENTS, "Temp_c"]),
            *rng.choices([None, 0.0, -1.5, 5.0, 75.0], k=2),
            product_family=rng.choice(["Alder", "Birch", "alder"]),
            test_type=rng.choice(TEST_TYPES),
        )

    return [random_spec_limit() for _ in range(250)]


def _generate_records(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice

    def random_serial() -> str:
        return (
            SKEWED_UNIT
            if rng.random() < 1 / 3
            else choice([*SERIALS[:60], *SERIALS[-7:], "?"])
        )

    def random_timestamp() -> datetime:
        intervals = rng.randrange(choice([40, 40, 900]))
        return choice(DAYS) + timedelta(
            seconds=300 * intervals + choice([0, 0, 0, 1, -1, 150])
        )

    def random_measurements() -> dict:
        values = {
            m: choice([None, 0.0, -0.0, -1.5, rng.uniform(1, 9)]) for m in MEASUREMENTS
        }
        return values | {
            "ber": choice([None, 0.0, 1e-13, 1e-12, 3e-9, 2e-10]),
            "temp_c": choice([None, 74.99, 75.0, 255.0, -40.0, 50.5, 61.0]),
            "ripple_mv": choice([None, 34.9, 35.0, 12.0, 18.5]),
            "vaux_v": choice([None, 1.8]),
            "humidity_pct": None,
        }

    def random_test_run() -> dict:
        start = random_timestamp()
        return make.run(
            unit_serial=random_serial(),
            station_id=choice([1, 1, 2, 3, 4, 5, 99]),
            test_type=choice(TEST_TYPES),
            start_ts=start,
            end_ts=start
            + timedelta(seconds=choice([-300, 0, 1, 299, 300, 1800, 7200, 200_000])),
            pass_fail=choice([0, 1, 1]),
            failure_code=choice(CODES),
            created_utc=datetime(2025, 3, 1)
            + timedelta(seconds=choice([-86_400, -1, 0, 5])),
            **random_measurements(),
        )

    def random_reading() -> dict:
        return make.reading(
            unit_serial=choice([SKEWED_UNIT, choice(SERIALS[:4]), random_serial()]),
            ts=random_timestamp(),
            temp_c=choice([None, 75.0, 80.1, 80.1, 74.9] * 12 + [190.0, 10.0]),
            ripple_mv=choice([None, 35.0, rng.uniform(5, 40)]),
            ber_snapshot=choice([None, 0.0, 1e-9]),
        )

    def random_field_return() -> dict:
        return make.field_return(
            unit_serial=random_serial(),
            return_date=choice([*(day.date() for day in DAYS[:3]), date(2025, 9, 29)])
            + timedelta(days=choice([0, 0, 1, 2, rng.randrange(90)])),
            confirmed_failure_mode=choice([*CODES, "FIELD_ONLY"]),
            repair_action=choice(["REWORK", "REPLACE", "NFF", "NFF ", "nff"]),
            notes=choice(NOTES),
        )

    def random_unit(unit_serial: str) -> dict:
        first_day = choice(
            [date(2024, 10, 29), date(2025, 2, 25)] * 3 + [date(2025, 9, 27)]
        )
        return make.unit(
            unit_serial,
            linecard_id=choice([1, 2, 3, 4] * 3 + [99]),
            supplier_lot_id=choice([1, 2, 3, 4] * 3 + [99]),
            manufacturing_site=choice(["East", "West"]),
            operator_id=choice([None, "E1", "E2"]),
            build_date=first_day + timedelta(days=rng.randrange(7)),
        )

    runs = [random_test_run() for _ in range(2_400)]
    runs += [runs[0]] * 150 + rng.sample(runs, 60)
    run_ids = rng.sample(range(-50, 10_000), len(runs))
    readings = [random_reading() for _ in range(4_000)]
    return {
        "linecard": [
            make.linecard(1),
            make.linecard(2, optics_type="SR"),
            make.linecard(3, product_family="Birch", fw_version="5.10.2"),
            make.linecard(4, hw_revision="R2", fw_version="5.10.2 "),
            make.linecard(5, product_family="Unused"),
        ],
        "supplier_lot": [
            make.lot(1, optic_vendor="OptiCore"),
            make.lot(2, optic_vendor="OptiCore", country=None),
            make.lot(3, optic_vendor="opticore"),
            make.lot(4, lot_code="L2"),
            make.lot(5, lot_code="Unused"),
        ],
        "station": [
            make.station(1, calibration_date=date(2024, 1, 31)),
            make.station(2, calibration_date=date(2024, 2, 1)),
            make.station(3, calibration_date=None),
            make.station(4, calibration_date=None, station_name="S3"),
            make.station(5),
            make.station(6),
        ],
        "built_unit": [
            make.unit(SKEWED_UNIT, build_date=date(2024, 11, 3)),
            *map(random_unit, SERIALS[1:]),
        ],
        "test_run": [
            row | {"test_run_id": run_id} for row, run_id in zip(runs, run_ids)
        ],
        "field_return": [random_field_return() for _ in range(240)],
        "burnin_telemetry": readings + rng.choices(readings, k=300),
    }


def _generate_delivery(
    rng: Random, existing_records: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    """Generate CSV lines for new and some existing records. File names exercise code point ordering."""
    new_records = _generate_records(rng)
    lines = {"master_line": [], "feed_line": []}
    for table in ALL_TABLES:
        rows = (
            existing_records[table.name][:60]
            + new_records[table.name][:500]
            + new_records[table.name][:20]
        )
        texts = [_corrupt_line(rng, table, make.csv_line(table, row)) for row in rows]
        archive, wrong_archive = list(lines)[:: 1 if table in MASTER_TABLES else -1]
        for file_index, name in enumerate(["b.csv", "B.csv", "a10.csv"]):
            source = {"table_name": table.name, "file_name": f"{table.name}/{name}"}
            header = "\ufeff" + ",".join(table.field_names)
            for index, text in enumerate([header, *texts[file_index::3]]):
                lines[archive].append(
                    source | {"line_no": 1 + index * 9_000, "line_text": text}
                )
        lines[wrong_archive].append(
            source | {"file_name": table.name, "line_no": 2, "line_text": texts[0]}
        )
    for archive_rows in lines.values():
        rng.shuffle(archive_rows)
    return lines


def _corrupt_line(rng: Random, table: Table, line: str) -> str:
    fields = line.split(",")
    random_value = rng.random()
    if random_value < (0.1 if table in MASTER_TABLES else 0.45):
        fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
    elif random_value > 0.92:
        fields = rng.choice(
            [fields[:-1], [*fields, ""], [""], [" "], table.field_names]
        )
    return ",".join(fields) + rng.choice(["", "\r"] * 9 + ["\r\r"])


def _generate_exports(rng: Random) -> list[dict]:
    choice = rng.choice

    def random_labels(count: int) -> list[str]:
        return [
            choice(["THERMAL_DRIFT", "b", "B", "É", "A ", "NULL", ""])
            for _ in range(count)
        ]

    def random_numbers(count: int) -> list[str]:
        return rng.choices(NUMERIC_STRINGS, k=count)

    weeks = [
        "2025-03-09 02:30:00.000",
        "2025-01-06 00:00:00.5",
        "2025-01-06 00:00:00.500000",
    ]
    invalid_weeks = [
        "2025-01-06 00:00:00",
        "2025-02-30 00:00:00.0",
        "2025-01-06 00:00:00.1234567",
    ]
    row_factories = {
        "overview": lambda: [
            choice([*NUMERIC_STRINGS, "."]),
            choice(["7", "007", "9" * 19, "-1", "1.0"]),
        ],
        "pareto": lambda: random_labels(1) + random_numbers(1),
        "weekly": lambda: [choice(weeks + invalid_weeks), *random_numbers(3)],
        "lots": lambda: random_labels(2) + random_numbers(4),
        "modes": lambda: random_labels(2) + random_numbers(5),
        "scorecard": lambda: random_numbers(3),
        "other": lambda: random_numbers(2),
    }
    files = []
    for snapshot in range(40):
        for report, make_row in rng.sample(
            list(row_factories.items()), choice([1, 6, 7, 7])
        ):
            lines = [
                ",".join(make_row() + choice([[]] * 9 + [["1"]]))
                for _ in range(choice([0, 3, 9, 60]))
            ]
            if report == "scorecard":
                lines.insert(0, choice(HEADERS))
            for _ in range(choice([0, 3])):
                lines.insert(rng.randint(0, len(lines)), choice(EXPORT_NOISE))
            text = choice(["\n", "\r\n", " \n\t"]).join(lines) + choice(["", "\n"])
            files.append(make.export(report, text, f"s{snapshot}"))
    return files

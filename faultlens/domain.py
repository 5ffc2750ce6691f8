"""The quality team's definitions of failures, confirmed faults and risk factors."""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds and suspect values checked by the standard reports.
TEMP_LIMIT_C = 75.0
RIPPLE_LIMIT_MV = 35.0
CALIBRATION_CUTOFF = date(2024, 2, 1)
SUSPECT_VENDOR = "OptiCore"
SUSPECT_FIRMWARE = "5.10.2"

# Failure modes that are analysed individually.
FAILURE_MODES = (
    "THERMAL_DRIFT",
    "VOLTAGE_RIPPLE",
    "OPTICS_DEGRADATION",
    "STATION_FALSE_FAIL",
    "FW_REGRESSION",
)

# Repair action code for a return in which no fault was found.
NO_FAULT_FOUND = "NFF"

# The smallest bit error rate that a tester can distinguish from zero.
BER_FLOOR = 1e-12

# Field return data is complete through this date.
OBSERVED_UNTIL = date(2025, 9, 30)

# Predictive models are trained on data before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2025, 3, 1)

SEED = 42


@dataclass(frozen=True)
class RiskFactor:
    """A boolean condition suspected of causing failures, called a *driver* in reports.

    ``column`` belongs to the test run or to its unit, line card, lot or station. ``label`` names
    the factor in report rows and ``flag`` names its 0/1 indicator column.
    """

    label: str
    flag: str
    column: str
    compare: Callable[[Column, Column], Column]
    value: object

    def holds(self) -> Column:
        """Return whether the condition is met; null inputs evaluate to false."""
        return F.coalesce(
            self.compare(F.col(self.column), F.lit(self.value)), F.lit(False)
        )


HIGH_TEMP = RiskFactor("HIGH_TEMP", "high_temp", "temp_c", operator.ge, TEMP_LIMIT_C)
HIGH_RIPPLE = RiskFactor(
    "HIGH_RIPPLE", "high_ripple", "ripple_mv", operator.ge, RIPPLE_LIMIT_MV
)
DRIFT_STATION = RiskFactor(
    "DRIFT_STATION",
    "drift_station",
    "calibration_date",
    operator.lt,
    CALIBRATION_CUTOFF,
)
SUSPECT_LOT = RiskFactor(
    "OPTIC_VENDOR_OPTICORE", "opti_vendor", "optic_vendor", operator.eq, SUSPECT_VENDOR
)
SUSPECT_BUILD = RiskFactor(
    "SUSPECT_FIRMWARE", "suspect_firmware", "fw_version", operator.eq, SUSPECT_FIRMWARE
)

RISK_FACTORS = (HIGH_TEMP, HIGH_RIPPLE, DRIFT_STATION, SUSPECT_LOT)


def failed() -> Column:
    """Return whether a test run failed: ``pass_fail`` is 1 for a pass and 0 for a failure."""
    return F.col("pass_fail") == 0


def is_no_fault_found() -> Column:
    """Return whether a field return was classified as no fault found (NFF)."""
    return F.col("repair_action") == NO_FAULT_FOUND


def log10_ber(column: str = "ber") -> Column:
    """Return log10 of the bit error rate, floored at ``BER_FLOOR`` to avoid log(0); null stays null."""
    ber = F.col(column)
    return F.log10(F.when(ber < BER_FLOOR, BER_FLOOR).otherwise(ber))

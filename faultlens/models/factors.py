"""Parse and serialize risk factors so that saved models and the CLI can define their own.

A *definition* is a column, a comparison operator and a value, separated by spaces:
``temp_c ge 70``. The value is the rest of the string, parsed as the column's data type.
"""

import operator
from collections.abc import Sequence
from datetime import date

from faultlens.domain import RISK_FACTORS, RiskFactor
from faultlens.schema import BUILT_UNIT, MASTER_TABLES, TEST_RUN

COMPARISON_OPERATORS = {
    name: getattr(operator, name) for name in ("lt", "le", "eq", "ne", "ge", "gt")
}
VALUE_PARSERS = {
    "double": float,
    "int": int,
    "bigint": int,
    "string": str,
    "date": date.fromisoformat,
}
# A factor on one of these columns would cause target leakage.
OUTCOME_COLUMNS = ("pass_fail", "failure_code")
COLUMN_PARSERS = {
    field.name: VALUE_PARSERS[field.dtype]
    for table in (TEST_RUN, BUILT_UNIT, *MASTER_TABLES)
    for field in table.fields
    if field.dtype in VALUE_PARSERS and field.name not in OUTCOME_COLUMNS
}


def parse_factor(flag: str, definition: str) -> RiskFactor:
    """Parse the factor named ``flag``, defined on a run, unit, line card, lot or station column."""
    if len(parts := definition.split(" ", 2)) < 3:
        raise ValueError(f"{flag} needs a column, a comparison and a value")
    column, op_name, raw_value = parts
    if column not in COLUMN_PARSERS:
        raise ValueError(f"{flag} cannot depend on {column}")
    if op_name not in COMPARISON_OPERATORS:
        raise ValueError(
            f"{flag} must compare by one of {', '.join(COMPARISON_OPERATORS)}"
        )
    compare = COMPARISON_OPERATORS[op_name]
    value = COLUMN_PARSERS[column](raw_value)
    return RiskFactor(flag.upper(), flag, column, compare, value)


def serialize_factor(factor: RiskFactor) -> str:
    """Serialize a factor to its definition, raising ValueError if it does not round-trip."""
    definition = (
        f"{factor.column} {getattr(factor.compare, '__name__', '?')} {factor.value}"
    )
    parsed = parse_factor(factor.flag, definition)
    if (parsed.compare, parsed.value) != (factor.compare, factor.value):
        raise ValueError(f"{factor.flag} is not what '{definition}' says")
    return definition


def parse_factors(text: str) -> list[RiskFactor]:
    """Parse a list of factors such as ``high_temp=temp_c ge 70;humid=humidity_pct ge 60``."""
    entries = (entry.partition("=") for entry in text.split(";"))
    return [
        parse_factor(flag.strip(), definition.lstrip())
        for flag, _, definition in entries
    ]


def merge_with_standard_factors(factors: Sequence[RiskFactor]) -> list[RiskFactor]:
    """Merge ``factors`` into the standard factors, overriding any with the same flag."""
    return list({factor.flag: factor for factor in (*RISK_FACTORS, *factors)}.values())

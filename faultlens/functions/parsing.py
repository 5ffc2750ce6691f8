"""Strict parsing of text fields into typed values.

Spark's casts are lenient: they trim spaces and accept ``NaN``, ``1d`` or ``2025-1``. Each field
is therefore validated against the exact format of its type before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]+"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Regex pattern and Spark data type for each field type.
TYPE_FORMATS = {
    "bit": ("[01]", "int"),
    "int": (_INTEGER, "int"),
    "bigint": (_INTEGER, "bigint"),
    "double": (_NUMBER, "double"),
    "date": (_DATE, "date"),
    "timestamp_ntz": (_TIMESTAMP, "timestamp_ntz"),
    "fractional_timestamp": (_TIMESTAMP + r"\.[0-9]{1,6}", "timestamp_ntz"),
}


def parse(text: Column, field_type: str) -> Column:
    """Parse ``text`` as ``field_type``, returning null if it is empty, malformed or out of range.

    ``field_type`` is ``"string"``, which leaves the text unchanged, or a key of ``TYPE_FORMATS``.
    """
    if field_type == "string":
        return F.when(text != "", text)
    pattern, dtype = TYPE_FORMATS[field_type]
    value = text.try_cast(dtype)
    is_valid = text.rlike(rf"\A{pattern}\z")
    if dtype == "double":
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)


def split_fields(line: Column | str) -> Column:
    """Split a line on every comma, without quote handling or trimming."""
    return F.split(line, ",")


def decode_path(path: Column | str) -> Column:
    """Percent-decode a file name or path from Spark's ``_metadata`` column."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))

"""Parsing, key assignment and validation for the lines of a CSV delivery.

``lines`` arguments are DataFrames returned by ``sources.delivery.read_lines``.
"""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.dates import ntz_literal
from faultlens.functions.parsing import TYPE_FORMATS, parse, split_fields
from faultlens.functions.shaping import evaluate_once
from faultlens.operators.joins import flag_matched_keys, sparse_lookup
from faultlens.operators.numbering import with_positions
from faultlens.schema import LOAD_TIME_COLUMN, Field, Table
from faultlens.session import materialize
from faultlens.sources.tables import Tables

# Rejection reasons, in the order they are checked.
MALFORMED = "malformed"
ORPHANED = "orphaned"
DUPLICATE = "duplicate"


def assign_keys(lines: DataFrame, output_col: str = "row_key") -> DataFrame:
    """Assign consecutive surrogate keys from 1 per table, ordered by file name and line number.

    Delivered files contain no IDs, so child rows reference their parent by this number. Invalid
    lines also get a key, since skipping them would point every later reference at the wrong parent.
    """
    return with_positions(lines, output_col)


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Add the table's typed columns and ``problems``, which is null for a well-formed line.

    ``problems`` lists every rule violation as ``column:rule``, separated by spaces. A line with the
    wrong number of fields has only ``*:field_count``. The typed columns of a malformed line should
    not be used.
    """
    raw_exprs = {
        field: f"get(fields, {index})" for index, field in enumerate(table.fields)
    }
    casts = [
        f"try_cast(nullif({raw}, '') AS {f.dtype}) AS {f.name}"
        for f, raw in raw_exprs.items()
    ]
    problems = (
        F.when(_matches_line_pattern(table) & _values_in_range(raw_exprs), None)
        .when(F.size("fields") != len(raw_exprs), "*:field_count")
        .otherwise(
            F.array_join(F.transform("fields", _build_field_validator(table)), " ")
        )
    )
    return (
        lines.withColumn("fields", evaluate_once(split_fields("line_text")))
        .selectExpr("*", *casts)
        .withColumn("problems", problems)
        .drop("fields")
    )


def is_well_formed() -> Column:
    """Return whether a row from ``parse_lines`` passes every validation rule."""
    return F.col("problems").isNull()


def delivery_sort_key(*extra_cols: str) -> Column:
    """Return a struct that sorts lines in delivery order, for use with ``min`` and ``max``."""
    return F.struct("file_name", "line_no", *extra_cols)


def reject_malformed(parsed: DataFrame) -> DataFrame:
    """Flag malformed lines in a new ``rejected_as`` column, which is null for accepted lines."""
    return parsed.withColumn("rejected_as", F.when(~is_well_formed(), MALFORMED))


def is_accepted() -> Column:
    return F.col("rejected_as").isNull()


def reject_orphans(validated: DataFrame, table: Table, loaded: Tables) -> DataFrame:
    """Flag lines as orphaned if a foreign key has no matching parent row in ``loaded``."""
    for parent in table.parents:
        flagged = flag_matched_keys(
            validated, loaded[parent], parent.key, "line_no", "has_parent"
        )
        problem = f"{parent.key}:reference"
        validated = _reject(flagged, ~F.col("has_parent"), ORPHANED, problem).drop(
            "has_parent"
        )
    return validated


def reject_duplicate_keys(validated: DataFrame, key: str) -> DataFrame:
    """Flag lines as duplicates if an earlier accepted line has the same ``key``."""
    grouped = validated.filter(is_accepted()).groupBy(key)
    first_seen = grouped.agg(
        F.when(F.count("*") > 1, F.min(delivery_sort_key())).alias("first")
    )
    joined = sparse_lookup(
        validated, materialize(first_seen.dropna()), key, "line_no", "left"
    )
    is_duplicate = delivery_sort_key() != F.col("first")
    return _reject(joined, is_duplicate, DUPLICATE, f"{key}:unique").drop("first")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source location, text and rejection reason."""
    return validated.filter(~is_accepted()).select(
        "table_name", "file_name", "line_no", "line_text", "rejected_as", "problems"
    )


def current_load_time() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(microsecond=0, tzinfo=None)


def stamp_load_time(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Set the same ``created_utc`` on all rows, defaulting to the current load time."""
    return df.withColumn(
        LOAD_TIME_COLUMN, ntz_literal(loaded_at or current_load_time())
    )


def promote_staged_rows(
    staged: DataFrame, table: Table, loaded_at: datetime | None = None
) -> DataFrame:
    """Project staged rows onto the target schema: key, delivered columns and load time."""
    key_cols = [table.key] if table.has_generated_key else []
    return stamp_load_time(staged.select(*key_cols, *table.field_names), loaded_at)


def _reject(
    validated: DataFrame, condition: Column, reason: str, problem: str
) -> DataFrame:
    """Reject lines matching ``condition``, preserving any existing rejection reason."""
    return validated.withColumns(
        {
            "rejected_as": F.coalesce("rejected_as", F.when(condition, reason)),
            "problems": F.coalesce("problems", F.when(condition, problem)),
        }
    )


def _matches_line_pattern(table: Table) -> Column:
    """Match the whole line against one regex, so only invalid lines need per-field validation."""

    def field_pattern(field: Field) -> str:
        pattern = (
            f"[^,]{{1,{field.max_length}}}+"
            if field.max_length
            else TYPE_FORMATS[field.kind][0]
        )
        return pattern if field.required else f"(?:{pattern})?+"

    return F.col("line_text").rlike(
        rf"\A{','.join(map(field_pattern, table.fields))}\z"
    )


def _values_in_range(raw_exprs: Mapping[Field, str]) -> Column:
    """Check for errors the regex cannot detect: numeric overflow and invalid calendar dates."""

    def in_range(field: Field) -> str:
        if field.dtype == "double":
            return f"abs({field.name}) < double('inf')"
        return f"{field.name} IS NOT NULL"

    return F.expr(
        " AND ".join(f"({raw} = '' OR {in_range(f)})" for f, raw in raw_exprs.items())
    )


def _build_field_validator(table: Table) -> Callable[[Column, Column], Column]:
    """Build a function mapping a field's text and index to ``column:rule``, or null if valid."""
    fields = dict(enumerate(table.fields))
    required_indices = [index for index, field in fields.items() if field.required]
    max_lengths = F.lit([field.max_length for field in table.fields])

    def validate_field(text: Column, index: Column) -> Column:
        rule = F.when(text == "", F.when(index.isin(required_indices), ":required"))
        rule = rule.when(F.length(text) > max_lengths[index], ":length")
        for kind in TYPE_FORMATS:
            if indices := [i for i, field in fields.items() if field.kind == kind]:
                rule = rule.when(
                    index.isin(indices) & parse(text, kind).isNull(), ":type"
                )
        return F.concat(F.lit(table.field_names)[index], rule)

    return validate_field

"""Normalize codes and serials that a case-insensitive database would treat as equal.

Columns with the same name share a *vocabulary*, as do failure codes and confirmed failure modes.
Equivalent values within a vocabulary are replaced by one *canonical* spelling. Reports can then
use plain comparisons, hashes and joins, and the spelling in their output is deterministic.

``matching`` defines equivalence. ``IGNORE_CASE`` trims trailing spaces and lowercases. Any Spark
collation name is also accepted, such as ``UNICODE_CI_AI_RTRIM`` to ignore accents as well.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultlens.domain import FAILURE_MODES, NO_FAULT_FOUND, SUSPECT_VENDOR
from faultlens.functions.shaping import explode_rows
from faultlens.operators.joins import fits_broadcast, lookup, sparse_lookup
from faultlens.operators.sets import union_by_name
from faultlens.schema import ALL_TABLES, BUILT_UNIT, Table
from faultlens.session import materialize, create_small_df
from faultlens.sources.tables import Tables

EXACT, IGNORE_CASE = "exact", "ignore_case"

FREE_TEXT = ("notes",)
SHARED_VOCABULARIES = {"confirmed_failure_mode": "failure_code"}
# Literal values that reports match against, keyed by vocabulary.
REPORTED_SPELLINGS = {
    "optic_vendor": (SUSPECT_VENDOR,),
    "repair_action": (NO_FAULT_FOUND,),
    "failure_code": FAILURE_MODES,
}


def open_tables(spark: SparkSession, folder: str, matching: str = EXACT) -> Tables:
    """Open the tables in ``folder``, normalizing spellings on read unless ``matching`` is exact."""
    tables = Tables.open(spark, folder)
    if matching == EXACT:
        return tables
    return conformed(tables, materialize(spelling_changes(tables, matching)))


def spelling_changes(tables: Tables, matching: str = IGNORE_CASE) -> DataFrame:
    """Return each non-canonical ``old_value`` per ``table_name`` and ``column_name``.

    ``new_value`` is the canonical spelling and ``rows_changed`` is the number of affected rows.
    The canonical spelling is, in order of precedence: the literal used by reports, the first
    equivalent built unit serial, or the most frequent spelling in the vocabulary, with ties broken
    by sort order. Built unit serials never change, so distinct units are never merged.

    Each table is scanned once, and only its distinct spellings are shuffled.
    """
    spark = tables.built_unit.sparkSession
    value = F.col("old_value")
    reported_rows = [
        (name, spelling)
        for name, spellings in REPORTED_SPELLINGS.items()
        for spelling in spellings
    ]
    reported = create_small_df(
        spark, reported_rows, "vocabulary string, old_value string"
    )
    counts = (
        F.count_if(F.col("table_name") == t.name).alias(t.name) for t in ALL_TABLES
    )
    spellings = (
        union_by_name(
            [*(_values(tables[table], table) for table in ALL_TABLES), reported]
        )
        .groupBy("vocabulary", value)
        .agg(F.bool_or(F.isnull("table_name")).alias("reported"), *counts)
    )

    is_built_serial = (F.col("vocabulary") == BUILT_UNIT.key) & (
        F.col(BUILT_UNIT.name) > 0
    )
    row_count = F.when(~is_built_serial, sum(F.col(table.name) for table in ALL_TABLES))
    match_window = Window.partitionBy("vocabulary", _match_key(value, matching))
    canonical_value = F.first(value).over(
        match_window.orderBy(
            F.desc("reported"), is_built_serial.desc(), row_count.desc(), value
        )
    )
    table_counts = explode_rows(
        {"table_name": F.lit(t.name), "rows_changed": F.col(t.name)} for t in ALL_TABLES
    )
    column_rows = [
        (table.name, *pair)
        for table in ALL_TABLES
        for pair in _get_column_vocabularies(table).items()
    ]
    column_lookup = create_small_df(
        spark, column_rows, "table_name string, column_name string, vocabulary string"
    )
    return (
        spellings.withColumn("new_value", canonical_value)
        .filter((value != F.col("new_value")) & ~is_built_serial)
        .select("vocabulary", value, "new_value", table_counts)
        .filter(F.col("rows_changed") > 0)
        .join(F.broadcast(column_lookup), ["table_name", "vocabulary"])
        .select("table_name", "column_name", value, "new_value", "rows_changed")
    )


def conformed(tables: Tables, changes: DataFrame) -> Tables:
    """Apply materialized ``spelling_changes`` to the tables, preserving every row.

    Only columns with changes are joined. If the full change set is too large to broadcast, each
    column's changes are materialized separately, so that many serial changes do not force a shuffle
    for the code columns. If a table's serial changes are still too large, only the rows that may
    match one are shuffled.
    """
    changed_columns = changes.select("table_name", "column_name").distinct().collect()

    def normalize_table(table: Table) -> DataFrame:
        df = tables[table]
        for column in sorted(
            column for name, column in changed_columns if name == table.name
        ):
            is_target_column = (F.col("table_name") == table.name) & (
                F.col("column_name") == column
            )
            mapping = changes.filter(is_target_column).select(
                F.col("old_value").alias(column), "new_value"
            )
            mapping = mapping if fits_broadcast(mapping) else materialize(mapping)
            # Grouping proves the keys are unique, so Spark prunes the join if the column is unused.
            unique_mapping = mapping.groupBy(column).agg(
                F.min("new_value").alias("new_value")
            )
            join_fn = sparse_lookup if column == BUILT_UNIT.key else lookup
            joined = join_fn(df, unique_mapping, column, table.key, "left")
            df = joined.withColumn(column, F.coalesce("new_value", column)).select(
                *df.columns
            )
        return df

    return Tables(normalize_table)


def _get_column_vocabularies(table: Table) -> dict[str, str]:
    """Map each string column of a table to its vocabulary, excluding free-text columns."""
    string_cols = [field.name for field in table.fields if field.dtype == "string"]
    return {
        name: SHARED_VOCABULARIES.get(name, name)
        for name in string_cols
        if name not in FREE_TEXT
    }


def _values(df: DataFrame, table: Table) -> DataFrame:
    columns = _get_column_vocabularies(table).items()
    values = explode_rows(
        {"vocabulary": F.lit(vocabulary), "old_value": F.col(name)}
        for name, vocabulary in columns
    )
    return df.select(F.lit(table.name).alias("table_name"), values).dropna(
        subset="old_value"
    )


def _match_key(value: Column, matching: str) -> Column:
    """Build a comparison key shared by all values that are equivalent under ``matching``."""
    if matching == IGNORE_CASE:
        return F.lower(F.rtrim(value))
    return value if matching == EXACT else F.collate(value, matching)

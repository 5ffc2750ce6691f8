"""Data quality checks for deliveries and stored tables, and dry-run previews of a load."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from faultlens.operators import constraints, loading
from faultlens.schema import ALL_TABLES, BUILT_UNIT, FIELD_RETURN, RECORD_TABLES, Table
from faultlens.sources.delivery import read_lines
from faultlens.sources.tables import Tables


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a delivery's missing, over-length and unparseable values per column."""
    delivery = {table: read_lines(spark, data_dir, table) for table in ALL_TABLES}
    return constraints.count_column_violations(delivery)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or missing primary keys in each stored table and in the delivered units."""
    tables = Tables.open(spark, data_dir)
    stored_keys = {table.name: tables[table].select(table.key) for table in ALL_TABLES}
    delivered_keys = constraints.extract_delivered_keys(
        read_lines(spark, data_dir, BUILT_UNIT)
    )
    return constraints.find_primary_key_violations(
        stored_keys | {"delivered_units": delivered_keys}
    )


def check_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    table: Table | None = None,
    loaded_since: datetime | None = None,
) -> DataFrame:
    """Count stored rows that reference a nonexistent unit, line card, lot or station.

    Use ``table`` or ``loaded_since`` to limit a routine check to one table or recently loaded rows.
    """
    child_tables = [table] if table else RECORD_TABLES
    return constraints.count_foreign_key_violations(
        Tables.open(spark, data_dir), child_tables, loaded_since
    )


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivered line a surrogate key based on its position in the files."""
    generated_key_tables = [table for table in ALL_TABLES if table.has_generated_key]
    return loading.assign_keys(
        read_lines(spark, data_dir, *generated_key_tables).drop("line_text")
    )


def promote_returns(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Preview the load of a delivery's well-formed field returns. ``loaded_at`` defaults to now."""
    lines = loading.assign_keys(
        read_lines(spark, data_dir, FIELD_RETURN), FIELD_RETURN.key
    )
    staged = loading.parse_lines(lines, FIELD_RETURN).filter(loading.is_well_formed())
    return loading.promote_staged_rows(staged, FIELD_RETURN, loaded_at)


def stamp_units(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add one load timestamp to a delivery's well-formed units. ``loaded_at`` defaults to now."""
    lines = read_lines(spark, data_dir, BUILT_UNIT)
    staged = loading.parse_lines(lines, BUILT_UNIT).filter(loading.is_well_formed())
    units = staged.select("file_name", "line_no", *BUILT_UNIT.field_names)
    return loading.stamp_load_time(units, loaded_at)

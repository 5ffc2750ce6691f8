"""Storage layout: clustering and salting for fast unit lookups and shuffle-free joins."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.operators.joins import lookup
from faultlens.schema import BUILT_UNIT, TEST_RUN, UNIT_SALT_COLUMN, Table

# Salted groups hash to arbitrary buckets, so they must be much smaller than one to balance out.
SALTS_PER_BUCKET = 32


def get_unit_sort_columns(table: Table) -> list[str]:
    """Return the columns that sort a table's events by unit, event time and primary key."""
    return [BUILT_UNIT.key, table.event_time, table.key]


def cluster_by_unit(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition and sort events by ``get_unit_sort_columns``; leave other tables unchanged.

    Once written, each file, row group and page covers a narrow range of serials, which enables data
    skipping with Parquet statistics. A skewed unit spans several files, one time range each.
    """
    if table.event_time is None:
        return df
    return df.repartitionByRange(*get_unit_sort_columns(table)).sortWithinPartitions(
        *get_unit_sort_columns(table)
    )


def get_file_serial_ranges(stored_df: DataFrame) -> DataFrame:
    """Return the ``first_serial`` and ``last_serial`` in each file of a stored table."""
    serial_col = BUILT_UNIT.key
    files = stored_df.groupBy(F.col("_metadata.file_name").alias("file_name"))
    return files.agg(
        F.min(serial_col).alias("first_serial"), F.max(serial_col).alias("last_serial")
    )


def find_skewed_units(runs: DataFrame, n_buckets: int) -> DataFrame:
    """Find units that need salting to balance the buckets, with their salt count in ``pieces``."""
    runs_per_salt = math.ceil((runs.count() + 1) / (SALTS_PER_BUCKET * n_buckets))
    n_salts = F.ceil(F.count("*") / runs_per_salt).cast("int").alias("pieces")
    return runs.groupBy(BUILT_UNIT.key).agg(n_salts).filter(F.col("pieces") > 1)


def salt_runs(runs: DataFrame, skewed_units: DataFrame) -> DataFrame:
    """Add a hash-based ``UNIT_SALT_COLUMN`` to each run; 0 for units not in ``skewed_units``."""
    salt = F.pmod(F.hash(TEST_RUN.key), F.coalesce("pieces", F.lit(1))).alias(
        UNIT_SALT_COLUMN
    )
    return lookup(runs, skewed_units, BUILT_UNIT.key, TEST_RUN.key, "left").select(
        *runs.columns, salt
    )


def replicate_units_per_salt(units: DataFrame, skewed_units: DataFrame) -> DataFrame:
    """Replicate each unit per ``UNIT_SALT_COLUMN`` value so runs can join on serial and salt."""
    salts = F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)).alias(
        UNIT_SALT_COLUMN
    )
    return lookup(units, skewed_units, BUILT_UNIT.key, BUILT_UNIT.key, "left").select(
        *units.columns, salts
    )

"""Enrichment of test runs with unit, line card, supplier lot and station attributes.

Callers specify the attributes they need, and only the tables that contain them are joined. A table
is broadcast only after a size check. The unit table grows with production, and a single unit, such
as a reference card used to check stations, can account for a large share of all runs. Above the
broadcast threshold, that join is therefore salted or the runs are pre-aggregated. Runs and units
stored in matching buckets are joined without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.domain import (
    HIGH_RIPPLE,
    HIGH_TEMP,
    RISK_FACTORS,
    SUSPECT_LOT,
    RiskFactor,
    failed,
)
from faultlens.functions.shaping import sum_columns
from faultlens.operators.joins import fits_broadcast, lookup
from faultlens.schema import BUILT_UNIT, MASTER_TABLES, UNIT_SALT_COLUMN
from faultlens.sources.tables import BUCKET_KEY, Tables

UNIT_RISK_FLAGS = (HIGH_TEMP.flag, HIGH_RIPPLE.flag, SUSPECT_LOT.flag)
# Master data is normally kilobytes. Above this size, skip the broadcast hint and let Spark shuffle.
MASTER_DATA_BYTES = 16 * 2**20


def with_master_data(
    df: DataFrame, tables: Tables, attributes: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join line card, lot and station attributes to rows that have the matching foreign keys."""
    for table in MASTER_TABLES:
        columns = [name for name in table.field_names if name in attributes]
        if columns:
            master = tables[table].select(table.key, *columns)
            if fits_broadcast(master, MASTER_DATA_BYTES):
                master = F.broadcast(master)
            df = df.join(master, table.key, how)
    return df


def with_flags(
    df: DataFrame, factors: Sequence[RiskFactor] = RISK_FACTORS
) -> DataFrame:
    """Add one flag column per risk factor: 1 if its condition is true, otherwise 0."""
    return df.withColumns(
        {factor.flag: factor.holds().cast("int") for factor in factors}
    )


def join_run_attributes(
    tables: Tables, attributes: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``attributes`` to test runs. An inner join drops runs that lack a required parent."""
    tables = tables.in_buckets()
    units = _select_unit_columns(tables, attributes)
    if UNIT_SALT_COLUMN in units.columns:
        runs = _join_buckets(tables.test_run, units, how)
    else:
        runs = lookup(tables.test_run, units, "unit_serial", "test_run_id", how)
    return with_master_data(runs, tables, attributes, how)


def get_flagged_runs(
    tables: Tables,
    factors: Sequence[RiskFactor] = RISK_FACTORS,
    attributes: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Return test runs with a 0/1 flag per risk factor and any additional ``attributes``."""
    required_cols = [*attributes, *(factor.column for factor in factors)]
    return with_flags(join_run_attributes(tables, required_cols, how), factors)


def enrich_runs(
    tables: Tables, factors: Sequence[RiskFactor] = RISK_FACTORS
) -> DataFrame:
    """Build the analysis table of runs with parent labels and risk flags, excluding orphan runs."""
    run_cols = ["test_run_id", "unit_serial", "test_type", "pass_fail", "failure_code"]
    labels = [
        "build_date",
        "product_family",
        "fw_version",
        "optic_vendor",
        "lot_code",
        "station_name",
    ]
    flags = [factor.flag for factor in factors]
    return get_flagged_runs(tables, factors, labels).select(*run_cols, *labels, *flags)


def to_run_counts(runs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Project each run to the ``keep`` columns plus additive ``test_runs`` and ``fails`` counts."""
    return runs.select(
        *keep,
        F.lit(1).cast("bigint").alias("test_runs"),
        failed().cast("bigint").alias("fails")
    )


def sum_run_counts(
    run_counts: DataFrame,
    by: Sequence[str],
    sets: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Sum run counts by the ``by`` columns, or by the given grouping ``sets`` of those columns.

    Columns outside a row's grouping set are null, and each has its bit set in ``grouping_id``.
    """
    sums = sum_columns("test_runs", "fails")
    if sets is None:
        return run_counts.groupBy(*by).agg(*sums)
    return run_counts.groupingSets(sets, *by).agg(
        *sums, F.grouping_id().alias("grouping_id")
    )


def aggregate_run_counts(
    tables: Tables,
    attributes: Sequence[str],
    keep: Sequence[str] = (),
    add_up: bool = True,
) -> DataFrame:
    """Return run counts for existing units, with ``attributes`` and the run columns in ``keep``.

    If the unit table is too large to broadcast, runs are pre-aggregated per unit. The join then
    shuffles only a few rows per unit, however often it was tested. If ``keep`` is nearly unique
    within a unit, this only adds a shuffle: set ``add_up=False`` to salt the join instead.
    """
    tables = tables.in_buckets()
    units = _select_unit_columns(tables, attributes)
    if UNIT_SALT_COLUMN in units.columns:
        run_counts = to_run_counts(tables.test_run, [*BUCKET_KEY, *keep])
        return with_master_data(_join_buckets(run_counts, units), tables, attributes)
    if not add_up:
        run_counts = to_run_counts(
            tables.test_run, ["test_run_id", "unit_serial", *keep]
        )
        joined = lookup(run_counts, units, "unit_serial", spread_by="test_run_id")
        return with_master_data(joined, tables, attributes)
    run_counts = to_run_counts(tables.test_run, ["unit_serial", *keep])
    if fits_broadcast(units):
        units = F.broadcast(units)
    else:
        run_counts = sum_run_counts(run_counts, ["unit_serial", *keep])
    return with_master_data(run_counts.join(units, "unit_serial"), tables, attributes)


def with_unit_risks(units: DataFrame, tables: Tables) -> DataFrame:
    """Add boolean ``UNIT_RISK_FLAGS``: any high-temperature or high-ripple run, and suspect lot."""
    stress_factors = (HIGH_TEMP, HIGH_RIPPLE)
    stressed_units = (
        tables.test_run.filter(HIGH_TEMP.holds() | HIGH_RIPPLE.holds())
        .groupBy("unit_serial")
        .agg(
            *(F.bool_or(factor.holds()).alias(factor.flag) for factor in stress_factors)
        )
    )
    return (
        with_master_data(units, tables, [SUSPECT_LOT.column], "left")
        .withColumn(SUSPECT_LOT.flag, SUSPECT_LOT.holds())
        .join(stressed_units, "unit_serial", "left")
        .fillna(False, [factor.flag for factor in stress_factors])
    )


def _join_buckets(runs: DataFrame, units: DataFrame, how: str = "inner") -> DataFrame:
    """Hash join bucketed runs and units. Each bucket's units fit in memory, avoiding a sort."""
    return runs.join(units.hint("shuffle_hash"), list(BUCKET_KEY), how).drop(
        UNIT_SALT_COLUMN
    )


def _select_unit_columns(tables: Tables, attributes: Sequence[str]) -> DataFrame:
    """Select the unit columns in ``attributes`` and the join keys needed to look up the rest."""
    required_cols = {*BUCKET_KEY, *attributes}
    required_cols |= {
        parent.key
        for parent in BUILT_UNIT.parents
        if required_cols & set(parent.field_names)
    }
    return tables.built_unit.select(
        *(name for name in tables.built_unit.columns if name in required_cols)
    )

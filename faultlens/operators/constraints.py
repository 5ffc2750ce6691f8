"""Checks for the column, primary key and foreign key constraints that files do not enforce."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.dates import ntz_literal
from faultlens.functions.shaping import any_of, explode_rows, total
from faultlens.operators.joins import fits_broadcast, prefilter
from faultlens.operators.loading import parse_lines, is_well_formed
from faultlens.operators.sets import union_by_name
from faultlens.schema import (
    BUILT_UNIT,
    LOAD_TIME_COLUMN,
    RECORD_TABLES,
    TEST_RUN,
    Table,
)
from faultlens.session import materialize
from faultlens.sources.tables import BUCKET_KEY, Tables


def count_column_violations(delivery: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the delivered lines that violate each column rule. A clean delivery returns no rows."""
    lines = union_by_name(
        parse_lines(lines, table).select("table_name", "problems")
        for table, lines in delivery.items()
    )
    problem = F.split("problem", ":")
    return (
        lines.groupBy("table_name", "problems")
        .count()
        .withColumn("problem", F.explode(F.split("problems", " ")))
        .groupBy(
            "table_name", problem[0].alias("column_name"), problem[1].alias("rule")
        )
        .agg(total("count").alias("violations"))
    )


def find_primary_key_violations(keys_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate and null keys in each source, given as a DataFrame of only its key column."""
    violations = []
    for source, df in keys_by_source.items():
        key = F.col(df.columns[0])
        counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
        violations.append(
            counts.filter(key.isNull() | (F.col("row_count") > 1)).select(
                F.lit(source).alias("source"),
                key.cast("string").alias("key_value"),
                "row_count",
            )
        )
    return union_by_name(violations)


def extract_delivered_keys(lines: DataFrame) -> DataFrame:
    """Extract the first field of every line, including malformed ones. Empty fields become null."""
    return lines.select(
        F.nullif(F.substring_index("line_text", ",", 1), F.lit("")).alias("key")
    )


def count_foreign_key_violations(
    tables: Tables,
    children: Sequence[Table] = RECORD_TABLES,
    loaded_since: datetime | None = None,
) -> DataFrame:
    """Count the stored orphan rows and distinct missing parent keys for each foreign key.

    Use ``children`` and ``loaded_since`` to restrict the tables and rows checked. Parent keys are
    prefiltered before the shuffle, so fewer referenced keys mean less shuffled data. The filter
    never drops a referenced key, so the counts are exact. Bucketed runs and units use a bucketed
    join, and only the missing serials are shuffled.
    """
    parents = (parent for child in children for parent in child.parents)
    children_by_parent = {
        parent: [c for c in children if parent in c.parents] for parent in parents
    }
    if not children_by_parent:
        raise ValueError("these tables have no foreign key")
    orphan_counts = []
    if TEST_RUN in children and (bucketed := tables.in_buckets()) is not tables:
        children_by_parent[BUILT_UNIT].remove(TEST_RUN)
        orphan_counts.append(_count_orphans_in_buckets(bucketed, loaded_since))
    for parent, child_tables in children_by_parent.items():
        if child_tables:
            orphan_counts.append(
                _count_orphans(tables, parent, child_tables, loaded_since)
            )
    return union_by_name(orphan_counts)


def count_delivery_violations(staged: Mapping[Table, DataFrame]) -> DataFrame:
    """Count total, malformed, orphaned and duplicate-key lines per table of parsed, keyed lines.

    Every well-formed line can serve as a parent, even if it is an orphan itself.
    """
    return union_by_name(_count_violations(staged, table) for table in staged)


def _count_orphans(
    tables: Tables,
    parent: Table,
    children: Sequence[Table],
    loaded_since: datetime | None,
) -> DataFrame:
    """Count orphans for all child tables together, so the parent table is joined only once."""
    child_keys = union_by_name(
        tables[child]
        .filter(_is_loaded_since(loaded_since))
        .select(parent.key, F.lit(True).alias(child.name))
        for child in children
    )
    ref_counts = child_keys.groupBy(parent.key).agg(
        *(F.count(c.name).alias(c.name) for c in children)
    )
    parent_keys = tables[parent].select(parent.key)
    if loaded_since or (TEST_RUN not in children and not fits_broadcast(parent_keys)):
        # Spark cannot estimate the distinct key count after a filter or in a large child table.
        child_keys = ref_counts = materialize(ref_counts)
    known_keys = prefilter(parent_keys, child_keys, [parent.key]).withColumn(
        "known", F.lit(True)
    )
    return ref_counts.join(known_keys, parent.key, "left").agg(
        _aggregate_orphan_counts(parent, children)
    )


def _count_orphans_in_buckets(
    bucketed: Tables, loaded_since: datetime | None
) -> DataFrame:
    """Count orphan runs, using one group for all matched units and one per missing unit."""
    ref_counts = (
        bucketed.test_run.filter(_is_loaded_since(loaded_since))
        .groupBy(*BUCKET_KEY)
        .count()
    )
    known_keys = bucketed.built_unit.select(*BUCKET_KEY, F.lit(True).alias("known"))
    return (
        ref_counts.join(known_keys.hint("shuffle_hash"), list(BUCKET_KEY), "left")
        .groupBy(
            "known",
            F.when(F.isnull("known"), F.col(BUILT_UNIT.key)).alias("missing_key"),
        )
        .agg(F.sum("count").alias(TEST_RUN.name))
        .agg(_aggregate_orphan_counts(BUILT_UNIT, [TEST_RUN]))
    )


def _is_loaded_since(loaded_since: datetime | None) -> Column:
    return (
        F.col(LOAD_TIME_COLUMN) >= ntz_literal(loaded_since)
        if loaded_since
        else F.lit(True)
    )


def _aggregate_orphan_counts(parent: Table, children: Sequence[Table]) -> Column:
    """Aggregate per-key row counts and ``known`` flags into one summary row per child table."""
    is_missing = F.col("known").isNull()
    return explode_rows(
        {
            "child_table": F.lit(child.name),
            "child_column": F.lit(parent.key),
            "child_rows": total(child.name),
            "orphans": total(child.name, where=is_missing),
            "missing_keys": F.count_if(is_missing & (F.col(child.name) > 0)),
        }
        for child in children
    )


def _count_violations(staged: Mapping[Table, DataFrame], table: Table) -> DataFrame:
    """Count violations, pre-aggregating by primary and foreign key to avoid repeated lookups."""
    primary_key = [] if table.has_generated_key else [table.key]
    foreign_keys = [parent.key for parent in table.parents]
    is_valid = F.col("sound")
    groups = (
        staged[table]
        .groupBy(is_well_formed().alias("sound"), *primary_key, *foreign_keys)
        .count()
    )
    for parent in table.parents:
        parent_keys = (
            staged[parent].filter(is_well_formed()).select(parent.key).distinct()
        )
        groups = groups.join(
            parent_keys.withColumn(parent.name, F.lit(True)), parent.key, "left"
        )
    is_orphan = any_of(F.col(parent.name).isNull() for parent in table.parents)
    n_duplicates = F.lit(0).cast("bigint")
    if primary_key:
        n_duplicates = total("count", where=is_valid) - F.count_distinct(
            F.when(is_valid, F.col(table.key))
        )
    return groups.agg(
        F.lit(table.name).alias("table_name"),
        total("count").alias("data_lines"),
        total("count", where=~is_valid).alias("malformed"),
        total("count", where=is_valid & is_orphan).alias("orphans"),
        n_duplicates.alias("duplicate_keys"),
    )

"""Load a CSV delivery into the seven tables.

The tables and the quarantine are committed atomically through a ``TableStore``, so an interrupted
run changes nothing and ``Tables.open`` on the output directory reads the last committed load.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.jobs.unit_layout import UnitLayout
from faultlens.operators import constraints, loading
from faultlens.operators.layout import cluster_by_unit
from faultlens.operators.sets import union_by_name
from faultlens.schema import ALL_TABLES, TEST_RUN, Table
from faultlens.session import (
    concurrently,
    new_shared_folder,
    run_concurrently,
    create_small_df,
)
from faultlens.sources.delivery import stage_lines
from faultlens.sources.store import TableStore
from faultlens.sources.tables import Tables

QUARANTINE = "quarantine"


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite all seven tables with a delivery, quarantining the lines that cannot be loaded.

    Event tables are clustered by unit and time. If ``buckets`` is set, runs and units are bucketed
    as in ``bucket_by_unit``.

    Returns one row per table with line counts by outcome.
    """
    store = TableStore(spark, output_dir or new_shared_folder(spark, "tables"))
    load_delivery(partial(read_keyed, spark, input_dir), store, buckets=buckets)
    return summarize_load(store)


def strict_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the tables only if the entire delivery is valid; otherwise leave them unchanged.

    Returns one row per table with its violation counts and whether the delivery was ``published``.
    """
    read_tasks = [partial(read_keyed, spark, input_dir, table) for table in ALL_TABLES]
    staged_tables = dict(zip(ALL_TABLES, run_concurrently(spark, read_tasks)))
    violations_df = constraints.count_delivery_violations(staged_tables)
    violation_rows = violations_df.collect()
    is_valid = not any(
        row.malformed or row.orphans or row.duplicate_keys for row in violation_rows
    )
    if is_valid:
        store = TableStore(spark, output_dir or new_shared_folder(spark, "tables"))
        load_delivery(staged_tables.get, store)
    return create_small_df(spark, violation_rows, violations_df.schema).withColumn(
        "published", F.lit(is_valid)
    )


def stage_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: Table = TEST_RUN,
) -> DataFrame:
    """Parse one table's delivery files into a typed staging table, quarantining malformed lines.

    Returns the staged rows with their source file and line number. Foreign keys are not validated.
    """
    store = TableStore(spark, output_dir or new_shared_folder(spark, "staging"))
    parsed_df = read_parsed(spark, input_dir, table)
    valid_df = parsed_df.filter(loading.is_accepted()).select(
        "file_name", "line_no", *table.field_names
    )
    staging_name = f"{table.name}_staged"
    store.replace_all(
        {
            staging_name: valid_df,
            quarantine_table_name(table): loading.get_rejected_lines(parsed_df),
        }
    )
    store.commit()
    return store.read(staging_name)


def read_parsed(spark: SparkSession, delivery_dir: str, table: Table) -> DataFrame:
    """Parse and materialize one table's delivery lines, marking malformed lines as rejected."""

    def parse_and_validate(lines_df: DataFrame) -> DataFrame:
        return loading.reject_malformed(loading.parse_lines(lines_df, table))

    return stage_lines(spark, delivery_dir, table, parse_and_validate)


def read_keyed(spark: SparkSession, delivery_dir: str, table: Table) -> DataFrame:
    """Read lines with ``read_parsed`` and assign surrogate keys if the table uses them."""
    lines_df = read_parsed(spark, delivery_dir, table)
    return (
        loading.assign_keys(lines_df, table.key)
        if table.has_generated_key
        else lines_df
    )


def load_delivery(
    get_keyed_lines: Callable[[Table], DataFrame],
    store: TableStore,
    fingerprint: int | None = None,
    buckets: int | None = None,
) -> None:
    """Validate foreign and primary keys, then publish the tables together with the quarantine.

    Tables are read concurrently, and each waits only for its parent tables to be written. All rows
    share one load timestamp. ``fingerprint`` is saved in the commit metadata as ``delivery``.
    """
    validation_futures = {}
    write_futures = {}
    loaded_at = loading.current_load_time()
    parent_tables = Tables(lambda table: write_futures[table].result())
    unit_layout = UnitLayout(store)

    def validate_table(table: Table) -> DataFrame:
        lines_df = loading.reject_orphans(get_keyed_lines(table), table, parent_tables)
        return (
            lines_df
            if table.has_generated_key
            else loading.reject_duplicate_keys(lines_df, table.key)
        )

    def write_table(table: Table) -> DataFrame:
        valid_df = loading.promote_staged_rows(
            validation_futures[table].result().filter(loading.is_accepted()),
            table,
            loaded_at,
        )
        if table != TEST_RUN:
            return store.replace(table.name, cluster_by_unit(valid_df, table))
        unit_layout.start_over(valid_df, buckets)
        unit_layout.match_units()
        return unit_layout.write_runs(valid_df)

    with concurrently(store.spark, threads=2 * len(ALL_TABLES)) as submit:
        for table in ALL_TABLES:
            validation_futures[table] = submit(validate_table, table)
            write_futures[table] = submit(write_table, table)
        rejected_dfs = (
            loading.get_rejected_lines(future.result())
            for future in validation_futures.values()
        )
        store.replace(QUARANTINE, union_by_name(rejected_dfs))
    for write_future in write_futures.values():
        write_future.result()
    unit_layout.commit(delivery=fingerprint)


def summarize_load(store: TableStore) -> DataFrame:
    """Count each table's lines by load outcome, using the written tables and quarantine."""

    def read_loaded_keys(table: Table) -> DataFrame:
        key_columns = [F.col(table.key).alias("key")] if table.has_generated_key else []
        label_columns = [
            F.lit(table.name).alias("table_name"),
            F.lit("loaded").alias("outcome"),
        ]
        return store.read(table.name).select(*label_columns, *key_columns)

    outcome = F.col("outcome")
    table_names_df = create_small_df(
        store.spark, [[t.name] for t in ALL_TABLES], "table_name string"
    )
    rejected_df = store.read(QUARANTINE).select(
        "table_name", F.col("rejected_as").alias("outcome")
    )
    return (
        union_by_name([*map(read_loaded_keys, ALL_TABLES), rejected_df, table_names_df])
        .groupBy("table_name")
        .agg(
            F.count(outcome).alias("data_lines"),
            F.count_if(outcome == "loaded").alias("loaded"),
            F.count_if(outcome == loading.MALFORMED).alias("malformed"),
            F.count_if(outcome == loading.ORPHANED).alias("orphaned"),
            F.count_if(outcome == loading.DUPLICATE).alias("duplicates"),
            F.max("key").alias("max_key"),
        )
    )


def quarantine_table_name(table: Table) -> str:
    """Return the name of the quarantine table used by single-table load jobs."""
    return f"{table.name}_{QUARANTINE}"

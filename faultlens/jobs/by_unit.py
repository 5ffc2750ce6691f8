"""Cluster and bucket records by unit for fast point lookups and shuffle-free joins."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.jobs.unit_layout import UnitLayout
from faultlens.operators import enrich, layout, timeline
from faultlens.operators.joins import sparse_lookup
from faultlens.operators.sets import union_by_name
from faultlens.schema import BUILT_UNIT, EVENT_TABLES, MASTER_TABLES, Table
from faultlens.session import (
    materialize,
    new_shared_folder,
    run_concurrently,
    create_small_df,
)
from faultlens.sources.buckets import bucket_count
from faultlens.sources.store import TableStore
from faultlens.sources.tables import Tables, table_paths

SERIAL_RANGES = "serial_ranges"
# Maximum number of serials to push down as a Parquet filter; larger sets use a join.
PUSHED_SERIALS = 1_000

# A sequence of serials, or a table of any size with a ``unit_serial`` column, such as a hold list.
Serials = Sequence[str] | DataFrame


def unit_timeline(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write runs, readings and returns sorted by unit and time, for ``fetch_units`` to read.

    The three tables keep all their columns, and redelivered readings are deduplicated. They
    replace earlier versions in one commit, along with a small index of each file's serial range.

    Returns all written records as one timeline, with a sequence number within each unit.
    """
    store = TableStore(spark, output_dir or new_shared_folder(spark, "timeline"))
    tables = Tables.open(spark, input_dir)

    def write_clustered(table: Table) -> DataFrame:
        records = layout.cluster_by_unit(
            timeline.distinct_records(tables, table), table
        )
        ranges = layout.get_file_serial_ranges(store.replace(table.name, records))
        (part,) = store.parts(table.name)
        return ranges.withColumn("part", F.lit(part))

    ranges = run_concurrently(
        spark, [partial(write_clustered, table) for table in EVENT_TABLES]
    )
    store.replace(SERIAL_RANGES, union_by_name(ranges))
    store.commit()
    return timeline.unit_timeline(Tables.published(store))


def fetch_units(spark: SparkSession, data_dir: str, serials: Serials) -> DataFrame:
    """Return the sorted timelines of the given units. Serials without records produce no rows."""
    events = timeline.unit_timeline(fetch_records(spark, data_dir, serials))
    return events.orderBy(BUILT_UNIT.key, "event_no")


def fetch_records(spark: SparkSession, data_dir: str, serials: Serials) -> Tables:
    """Return the runs, readings and field returns of the given units, with all their columns.

    For ``unit_timeline`` output, only files whose range includes a requested serial are opened.
    Any other data directory also works; for a load's output, file statistics skip most of the data.
    A large table of serials touches nearly every file, so all files are scanned, but little more
    than the matching records is shuffled. Null serials are ignored and duplicates count once.
    """
    store = TableStore(spark, data_dir)
    serial_col = BUILT_UNIT.key
    if isinstance(serials, DataFrame):
        records = _fetch_by_semi_join(
            store, materialize(serials.select(serial_col).dropna().distinct())
        )
    else:
        records = _fetch_by_serial_list(store, list(serials))
    return Tables(partial(timeline.distinct_records, records))


def bucket_by_unit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write test runs and their units to matching buckets so that reports avoid shuffling runs.

    Runs of a skewed unit are spread over many buckets, each with a copy of the unit's row. Pass
    the same data directory as input and output; a different output also receives the units and
    master data. The default bucket count depends on data size. Jobs that add or update runs and
    units preserve the bucketing; rerunning this job compacts their files and detects skew again.

    Returns the analysis table, built with a bucketed join.
    """
    store = TableStore(spark, output_dir or new_shared_folder(spark, "tables"))
    tables = Tables.open(spark, input_dir)
    unit_layout = UnitLayout(store)
    runs = tables.test_run
    parent_tables = (*MASTER_TABLES, BUILT_UNIT)
    tables_to_copy = [
        table
        for table in parent_tables
        if output_dir != input_dir or table.name not in store
    ]
    store.replace_all({table.name: tables[table] for table in tables_to_copy})
    unit_layout.start_over(runs, buckets or bucket_count(runs, tables.built_unit))
    run_concurrently(
        spark, [partial(unit_layout.write_runs, runs), unit_layout.match_units]
    )
    unit_layout.commit()
    return enrich.enrich_runs(Tables.published(store))


def _fetch_by_semi_join(store: TableStore, serials_df: DataFrame) -> Tables:
    if serials_df.count() <= PUSHED_SERIALS:
        return _fetch_by_serial_list(
            store, [serial for (serial,) in serials_df.collect()]
        )
    tables = Tables.published(store)
    return Tables(
        lambda t: sparse_lookup(
            tables[t], serials_df, BUILT_UNIT.key, t.key, "left_semi"
        )
    )


def _fetch_by_serial_list(store: TableStore, serials: list[str]) -> Tables:
    files_by_part = _prune_files_by_serial(store, serials)

    def get_paths_to_read(table: Table) -> list[str]:
        paths = []
        for path in table_paths(store, table):
            files = files_by_part.get(path.rpartition("/")[2])
            paths += [path] if files is None else [f"{path}/{name}" for name in files]
        return paths

    def fetch(table: Table) -> DataFrame:
        if not (paths := get_paths_to_read(table)):
            return create_small_df(store.spark, [], table.ddl)
        df = store.spark.read.schema(table.ddl).parquet(*paths)
        return df.filter(F.col(BUILT_UNIT.key).isin(serials))

    return Tables(fetch)


def _prune_files_by_serial(
    store: TableStore, serials: list[str]
) -> dict[str, list[str]]:
    """Map each table part with known serial ranges to the files that may contain ``serials``."""
    if SERIAL_RANGES not in store:
        return {}
    serial_array = F.lit(serials).cast("array<string>")
    in_range = F.exists(
        serial_array,
        lambda serial: serial.between(F.col("first_serial"), F.col("last_serial")),
    )
    files = F.collect_list(F.when(in_range, F.col("file_name")))
    return dict(store.read(SERIAL_RANGES).groupBy("part").agg(files).collect())

"""Jobs that update a stored table incrementally instead of reloading it.

Each job updates the table published in the output directory. If none exists yet, it starts from
the table in the input directory, which it never modifies. Deliveries are also read from the input
directory unless ``delivery_dir`` is set. Malformed lines are quarantined only once, even if the
delivery is reapplied. Existing bucketing of runs and units is preserved.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.dates import ntz_literal
from faultlens.jobs.refresh import quarantine_table_name, read_parsed
from faultlens.jobs.unit_layout import UnitLayout
from faultlens.operators import kpi, loading, merging
from faultlens.operators.duplicates import find_duplicate_rows
from faultlens.operators.enrich import to_run_counts, sum_run_counts
from faultlens.operators.joins import prefilter, sparse_lookup
from faultlens.schema import BUILT_UNIT, LOAD_TIME_COLUMN, TEST_RUN, Table
from faultlens.session import materialize, new_shared_folder, run_concurrently
from faultlens.sources.delivery import fingerprint_delivery
from faultlens.sources.growth import Coverage, IncrementalTable, with_rows
from faultlens.sources.store import TableStore
from faultlens.sources.tables import Tables

WEEKLY_TABLE = "weekly_failure_rate"
ORPHAN_RUNS_TABLE = "runs_without_unit"
FIRST_WEEKLY_CUTOFF = datetime(2025, 3, 1)


def upsert_units(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Upsert a delivery's new and corrected units into the unit table.

    Returns every unit with its ``outcome``: inserted, updated or unchanged.
    """
    store = TableStore(spark, output_dir or new_shared_folder(spark, "tables"))
    unit_layout = UnitLayout(store)
    parsed_lines = read_parsed(spark, delivery_dir or input_dir, BUILT_UNIT)
    merged = merging.upsert_units(
        _read_current_table(store, input_dir, BUILT_UNIT),
        parsed_lines.filter(loading.is_accepted()),
        loading.current_load_time(),
    )
    write_tasks = [
        partial(store.replace, BUILT_UNIT.name, merged.drop("outcome")),
        partial(
            _quarantine, store, BUILT_UNIT, parsed_lines, delivery_dir or input_dir
        ),
    ]
    run_concurrently(spark, write_tasks)
    unit_layout.match_units()
    unit_layout.commit()
    return merged.drop(LOAD_TIME_COLUMN)


def append_test_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Append a delivery's new test runs, continuing the table's surrogate keys without gaps.

    Returns the appended runs, each with its source file name and line number.
    """
    store = TableStore(spark, output_dir or new_shared_folder(spark, "tables"))
    existing_runs = _read_current_table(store, input_dir, TEST_RUN)
    key = TEST_RUN.key

    def find_new_runs() -> DataFrame:
        parsed_lines = read_parsed(spark, delivery_dir or input_dir, TEST_RUN)
        _quarantine(store, TEST_RUN, parsed_lines, delivery_dir or input_dir)
        return materialize(
            merging.unseen_runs(
                existing_runs, parsed_lines.filter(loading.is_accepted())
            )
        )

    def prepare_table() -> int:
        if TEST_RUN.name not in store:
            store.replace(TEST_RUN.name, existing_runs)
        return existing_runs.agg(F.max(key)).first()[0] or 0

    new_runs, max_key = run_concurrently(spark, [find_new_runs, prepare_table])
    keyed_runs = loading.assign_keys(new_runs, key).withColumn(
        key, F.col(key) + max_key
    )
    unit_layout = UnitLayout(store)
    unit_layout.write_runs(
        loading.promote_staged_rows(keyed_runs, TEST_RUN), append=True
    )
    unit_layout.commit()
    return keyed_runs.select(
        key,
        "file_name",
        "line_no",
        *merging.RUN_NATURAL_KEY,
        "pass_fail",
        "failure_code",
    )


def remove_reloaded_runs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the run table without the duplicates created by repeated loads.

    Returns the removed duplicates, each with the id of its original run.
    """
    store = TableStore(spark, output_dir or new_shared_folder(spark, "tables"))
    runs = _read_current_table(store, input_dir, TEST_RUN)
    key = TEST_RUN.key
    duplicate_rows = find_duplicate_rows(runs, key, TEST_RUN.field_names)
    removed_runs = materialize(
        duplicate_rows.select(key, "unit_serial", "original_id", "copies")
    )
    unit_layout = UnitLayout(store)
    unit_layout.write_runs(
        sparse_lookup(runs, removed_runs.select(key), key, how="left_anti")
    )
    unit_layout.commit()
    return removed_runs


def merge_weekly_failure_rate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_cutoff: datetime = FIRST_WEEKLY_CUTOFF,
) -> DataFrame:
    """Merge the runs loaded since the last update into the weekly failure-rate table.

    Late-arriving runs update their original weeks, and orphan runs are held in a side table until
    their unit is loaded. The initial build uses the runs loaded before ``first_cutoff``. Later
    updates read only new run files and shuffle only the units they reference. The table is rebuilt
    if a correction, refresh or cleanup has changed rows that were already processed.

    Returns every week with its ``outcome``: inserted, updated or unchanged.
    """
    store = TableStore(spark, output_dir or new_shared_folder(spark, "weekly"))
    source = TableStore(spark, input_dir)
    join_keys = [BUILT_UNIT.key]
    columns_by_table = {
        TEST_RUN: [*join_keys, "pass_fail"],
        BUILT_UNIT: [*join_keys, "build_date"],
    }
    runs, units = run_concurrently(
        spark,
        [partial(IncrementalTable, source, *item) for item in columns_by_table.items()],
    )

    def merge(new_runs: DataFrame, is_rebuild: bool) -> DataFrame:
        run_counts = to_run_counts(new_runs, join_keys)
        if not is_rebuild:
            run_counts = run_counts.union(store.read(ORPHAN_RUNS_TABLE))
        unit_counts = materialize(sum_run_counts(run_counts, join_keys))
        joined = materialize(
            unit_counts.join(
                prefilter(units.rows, unit_counts, join_keys), join_keys, "left"
            )
        )
        orphan_counts = joined.filter(F.isnull("build_date")).select(
            *run_counts.columns
        )
        weekly = kpi.weekly_counts(joined.dropna(subset="build_date"))
        merged = merging.merge_weekly_counts(
            weekly.limit(0) if is_rebuild else store.read(WEEKLY_TABLE), weekly
        )
        store.replace_all(
            {
                WEEKLY_TABLE: merged.select(*weekly.columns),
                ORPHAN_RUNS_TABLE: orphan_counts,
            }
        )
        return merged

    def update(
        prev_coverage: list[Coverage], new_runs: DataFrame, new_units: DataFrame
    ) -> DataFrame:
        tasks = [
            partial(merge, new_runs, is_rebuild=False),
            partial(runs.completed, prev_coverage[0], new_runs),
            partial(units.completed, prev_coverage[1], new_units),
        ]
        merged, *coverage = run_concurrently(spark, tasks)
        store.commit(coverage=coverage)
        return merged

    def rebuild(historical_runs: DataFrame) -> list[Coverage]:
        tasks = [
            partial(merge, historical_runs, is_rebuild=True),
            partial(with_rows, Coverage(), historical_runs),
            partial(units.completed, Coverage(), units.rows),
        ]
        _, *coverage = run_concurrently(spark, tasks)
        store.commit(coverage=coverage)
        return coverage

    if prev_coverage := [Coverage(*entry) for entry in store.marks.get("coverage", [])]:
        read_tasks = partial(runs.gained_since, prev_coverage[0]), partial(
            units.gained_since, prev_coverage[1]
        )
        new_runs, new_units = run_concurrently(spark, read_tasks)
        if new_runs is not None and new_units is not None:
            return update(prev_coverage, new_runs, new_units)
    is_historical = F.col(LOAD_TIME_COLUMN) < ntz_literal(first_cutoff)
    prev_coverage = rebuild(runs.rows.filter(is_historical))
    return update(prev_coverage, runs.rows.filter(~is_historical), units.rows.limit(0))


def _quarantine(
    store: TableStore, table: Table, judged: DataFrame, delivery_dir: str
) -> None:
    """Quarantine a delivery's rejected lines, tagged with its fingerprint, unless already present."""
    name = quarantine_table_name(table)
    fingerprint = fingerprint_delivery(store.spark, delivery_dir, [table])
    if (
        name not in store
        or store.read(name).filter(F.col("delivery") == fingerprint).isEmpty()
    ):
        rejected = loading.get_rejected_lines(judged)
        store.append(
            name, rejected.withColumn("delivery", F.lit(fingerprint).cast("bigint"))
        )


def _read_current_table(store: TableStore, input_dir: str, table: Table) -> DataFrame:
    if table.name in store:
        return store.read(table.name)
    return Tables.open(store.spark, input_dir)[table]

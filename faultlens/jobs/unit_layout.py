"""Write runs and units while preserving a store's physical layout across jobs."""

from functools import partial

from pyspark.sql import DataFrame

from faultlens.operators import layout
from faultlens.schema import BUILT_UNIT, TEST_RUN
from faultlens.sources.buckets import BucketSpec
from faultlens.sources.store import TableStore
from faultlens.sources.tables import (
    BUCKET_KEY,
    UNIT_SALTS_TABLE,
    bucket_metadata,
    current_buckets,
)

SKEWED_UNITS_TABLE = "busy_units"


class UnitLayout:
    """Buckets runs if the store is bucketed; otherwise clusters them by unit and time."""

    def __init__(self, store: TableStore):
        self._store = store
        self._buckets = current_buckets(store)

    def start_over(self, runs_df: DataFrame, num_buckets: int | None) -> None:
        """Reset or disable bucketing for these runs. Runs and units must then be rewritten."""
        self._buckets = BucketSpec(num_buckets, BUCKET_KEY) if num_buckets else None
        if num_buckets:
            self._store.replace(
                SKEWED_UNITS_TABLE, layout.find_skewed_units(runs_df, num_buckets)
            )

    def write_runs(self, runs_df: DataFrame, append: bool = False) -> DataFrame:
        """Overwrite or append to the test run table, and return the written rows."""
        write = self._store.append if append else self._store.replace
        if self._buckets is None:
            return write(TEST_RUN.name, layout.cluster_by_unit(runs_df, TEST_RUN))
        salted_df = layout.salt_runs(runs_df, self._store.read(SKEWED_UNITS_TABLE))
        write_bucketed = partial(
            self._buckets.write, salted_df, layout.get_unit_sort_columns(TEST_RUN)
        )
        return write(TEST_RUN.name, runs_df, write=write_bucketed)

    def match_units(self) -> None:
        """Rebuild the salted, bucketed copy of the unit table if bucketing is enabled."""
        if self._buckets is not None:
            salted_df = layout.replicate_units_per_salt(
                *map(self._store.read, (BUILT_UNIT.name, SKEWED_UNITS_TABLE))
            )
            write_bucketed = partial(self._buckets.write, salted_df, BUCKET_KEY)
            self._store.replace(UNIT_SALTS_TABLE, salted_df, write=write_bucketed)

    def commit(self, **marks) -> None:
        """Commit all pending writes, with metadata marking the store's buckets as up to date."""
        self._store.commit(**bucket_metadata(self._store, self._buckets), **marks)

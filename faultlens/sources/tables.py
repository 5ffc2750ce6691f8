"""Access to the input tables as a single collection of DataFrames."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from faultlens import schema
from faultlens.schema import Table
from faultlens.sources.buckets import BucketSpec
from faultlens.sources.store import TableStore

# The table that replicates each unit per salt value of its runs, and the bucket key of both tables.
UNIT_SALTS_TABLE = "built_unit_pieces"
BUCKET_KEY = (schema.BUILT_UNIT.key, schema.UNIT_SALT_COLUMN)


class Tables:
    """The input tables for every report. Tables are opened lazily, so unused ones may be absent."""

    def __init__(
        self, open_table: Callable[[Table], DataFrame], store: TableStore | None = None
    ):
        self._open_table = cache(open_table)
        self._store = store

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Tables":
        """Open the tables committed by a load in ``folder``, falling back to ``<table>.parquet``."""
        return cls.published(TableStore(spark, folder))

    @classmethod
    def published(cls, store: TableStore) -> "Tables":
        """Open the tables visible to ``store``, falling back to Parquet files in its folder."""

        def open_table(table: Table) -> DataFrame:
            if table.name in store:
                return store.read(table.name)
            return store.spark.read.schema(table.ddl).parquet(
                *table_paths(store, table)
            )

        return cls(open_table, store)

    @classmethod
    def of(cls, **dfs: DataFrame) -> "Tables":
        """Create a collection from arbitrary DataFrames, keyed by table name."""
        return cls(lambda table: dfs[table.name])

    def replacing(self, **dfs: DataFrame) -> "Tables":
        """Return a copy with some tables overridden, for example with one month's test runs."""
        return Tables(
            lambda table: dfs[table.name] if table.name in dfs else self[table]
        )

    def in_buckets(self) -> "Tables":
        """Return the tables for a bucketed join of runs to units, or self unless both are bucketed.

        When bucketed, both have a ``UNIT_SALT_COLUMN`` and must be joined on it and the unit serial.
        """
        store = self._store
        if store is None or (bucket_spec := current_buckets(store)) is None:
            return self

        def read_bucketed(name: str, table: Table) -> DataFrame:
            ddl = f"{table.ddl}, {schema.UNIT_SALT_COLUMN} int"
            return bucket_spec.read(store.spark, ddl, *store.paths(name))

        return self.replacing(
            test_run=read_bucketed(schema.TEST_RUN.name, schema.TEST_RUN),
            built_unit=read_bucketed(UNIT_SALTS_TABLE, schema.BUILT_UNIT),
        )

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    @property
    def linecard(self) -> DataFrame:
        return self[schema.LINECARD]

    @property
    def supplier_lot(self) -> DataFrame:
        return self[schema.SUPPLIER_LOT]

    @property
    def station(self) -> DataFrame:
        return self[schema.STATION]

    @property
    def built_unit(self) -> DataFrame:
        return self[schema.BUILT_UNIT]

    @property
    def test_run(self) -> DataFrame:
        return self[schema.TEST_RUN]

    @property
    def field_return(self) -> DataFrame:
        return self[schema.FIELD_RETURN]

    @property
    def burnin_telemetry(self) -> DataFrame:
        return self[schema.BURNIN_TELEMETRY]

    @property
    def spec_limit(self) -> DataFrame:
        return self[schema.SPEC_LIMIT]


def table_paths(store: TableStore, table: Table) -> list[str]:
    """Return the paths of a table's Parquet files or folders within a store's folder."""
    return store.paths(table.name) or [f"{store.folder}/{table.name}.parquet"]


def bucket_metadata(
    store: TableStore, bucket_spec: BucketSpec | None
) -> dict[str, object]:
    """Build commit metadata recording how the current runs and units are bucketed, if at all."""
    return {
        "buckets": bucket_spec and bucket_spec.count,
        "bucketed_parts": _run_and_unit_parts(store),
    }


def current_buckets(store: TableStore) -> BucketSpec | None:
    """Return the bucket spec of the runs and units, or None if either has unbucketed writes."""
    count = store.marks.get("buckets")
    parts = store.marks.get("bucketed_parts")
    return (
        BucketSpec(count, BUCKET_KEY)
        if count and parts == _run_and_unit_parts(store)
        else None
    )


def _run_and_unit_parts(store: TableStore) -> list[str]:
    return [*store.parts(schema.TEST_RUN.name), *store.parts(schema.BUILT_UNIT.name)]

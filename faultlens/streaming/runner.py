"""Shared streaming utilities: the file source, exactly-once micro-batch writes and keyed tables."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultlens.functions.dates import ntz_to_instant
from faultlens.schema import Table
from faultlens.session import create_small_df
from faultlens.sources import filesystem
from faultlens.sources.store import TableStore

# State can be large, so keep it on disk in RocksDB unless the session config overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, Spark skips new files whose modification time is more than a week old.
SOURCE_OPTIONS = {"maxFilesPerTrigger": 10_000, "maxFileAge": "36500d"}
# A table's newest folders are compacted once there are this many of comparable size.
FOLDERS_PER_MERGE = 8
# Maximum number of distinct leading key values to push down to a table scan as an IN filter.
KEYS_IN_SCAN = 1_000

_SETTINGS_LOCK = threading.Lock()


def read_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<table>.parquet``, a single file or an append-only folder, as a stream.

    Raises if the source is missing, since Spark would otherwise wait for it and return no rows.
    """
    source_path = f"{folder}/{table.name}.parquet"
    if table.name in TableStore(spark, folder):
        raise ValueError(
            f"{folder} holds {table.name} as a loaded table, which the next load may replace; "
            "a stream needs files that are only ever added to"
        )
    if not filesystem.exists(spark, source_path):
        raise FileNotFoundError(source_path)
    reader = spark.readStream.schema(table.ddl).options(**SOURCE_OPTIONS)
    # The file source accepts a single file only as a glob pattern, hence the braces.
    return reader.parquet(f"{folder}/{{{table.name}.parquet}}")


def with_event_time(
    stream: DataFrame, timestamp_column: str, lateness: str | None
) -> DataFrame:
    """Add ``event_time`` as an instant from an NTZ column, with a watermark if ``lateness`` is set."""
    events = stream.withColumn("event_time", ntz_to_instant(timestamp_column))
    return events.withWatermark("event_time", lateness) if lateness else events


def run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Process all data that has arrived since the checkpoint, then stop."""
    with _use_state_defaults(spark):
        query = (
            writer.trigger(availableNow=True)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def apply_batches(
    stream: DataFrame,
    store: TableStore,
    job_name: str,
    write: Callable[[DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Write each micro-batch of a stream to a store exactly once, using ``write``.

    The batch ID is committed atomically with the data. If the job fails after that commit but
    before Spark checkpoints it, Spark replays the batch and it is skipped based on its ID.
    """
    batch_id_key = f"{job_name}_batch"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.marks.get(batch_id_key, -1):
            # Stateful operators commit their state only when their output is consumed.
            batch.write.format("noop").mode("append").save()
        else:
            write(batch)
            store.commit(**{batch_id_key: batch_id})

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    run_until_caught_up(store.spark, writer, f"{store.folder}/_checkpoints/{job_name}")
    if batch_id_key not in store.marks:
        write(create_small_df(store.spark, [], stream.schema))
        store.commit(**{batch_id_key: -1})


def append_compacting(
    store: TableStore,
    name: str,
    df: DataFrame,
    merge: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append to a table, compacting so that its folder count stays logarithmic in its size.

    A folder is rewritten, through ``merge``, only when the newer folders together reach its size.
    Each row is therefore rewritten only a few times, and small batches never rewrite old data.
    """
    store.append(name, df)
    if len(paths := store.paths(name)) < FOLDERS_PER_MERGE:
        return
    sizes = [filesystem.size(store.spark, path) for path in paths]
    eligible_indices = (
        i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
    )
    paths_to_compact = paths[next(eligible_indices, len(paths)) :]
    if len(paths_to_compact) >= FOLDERS_PER_MERGE:
        rows_to_compact = store.spark.read.schema(df.schema).parquet(*paths_to_compact)
        store.append(
            name, merge(rows_to_compact), instead_of_last=len(paths_to_compact)
        )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys``, using a semi join.

    Files are sorted by key, so pushing down a small key set skips nearly all Parquet pages.
    """
    leading_key = keys.columns[0]
    key_values = [
        value for (value,) in keys.select(leading_key).distinct().take(KEYS_IN_SCAN + 1)
    ]
    if len(key_values) <= KEYS_IN_SCAN:
        df = df.filter(F.col(leading_key).isin(key_values))
    return df.join(keys, keys.columns, "left_semi")


class KeyedTable:
    """A merge-on-read table in a store that supports upserts by key.

    An upsert writes only the changed rows, and reads return the latest row for each key.
    """

    def __init__(self, store: TableStore, name: str, key: Sequence[str]):
        self.store = store
        self.name = name
        self.key = list(key)

    def upsert(self, updates: DataFrame) -> None:
        """Insert or replace rows. ``updates`` must have at most one row per key."""
        df = updates.withColumn("_version", F.lit(self.store.version + 1))
        append_compacting(
            self.store, self.name, df.sortWithinPartitions(*self.key), self._newest
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys``."""
        df = self.store.read(self.name)
        if keys is not None:
            df = filter_by_keys(df, keys.select(*self.key))
        if len(self.store.paths(self.name)) > 1:
            df = self._newest(df)
        return df.drop("_version")

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest version of each key. The window leaves partitions sorted by key."""
        row_num = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return df.withColumn("_age", row_num).filter(F.col("_age") == 1).drop("_age")


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STATE_DEFAULTS`` for any config keys that the session has not set.

    A streaming query copies the session config when it starts, so they can be unset right after.
    """
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_DEFAULTS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

"""Bucketed Parquet storage for shuffle-free joins and aggregations on the bucket key.

Spark reads bucketing metadata only from its catalog. Each folder is registered as an external table
only while it is being written or opened, so no metastore is required and no entries are left behind.
"""

import math
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from faultlens.session import estimated_bytes
from faultlens.sources import filesystem

BUCKET_BYTES = 256 << 20
MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hash-partitions rows into ``count`` buckets by the ``key`` columns."""

    count: int
    key: Sequence[str]

    def write(self, df: DataFrame, sort_columns: Sequence[str], path: str) -> None:
        """Write ``df`` to a new folder with one file per bucket, sorted by ``sort_columns``."""
        spark = df.sparkSession
        writer = df.repartition(self.count, *self.key).write.bucketBy(
            self.count, *self.key
        )
        with _temp_table_name(spark) as table_name:
            location = filesystem.qualify_path(spark, path)
            writer.sortBy(*sort_columns).saveAsTable(
                table_name, "parquet", path=location
            )

    def read(self, spark: SparkSession, schema: str, *paths: str) -> DataFrame:
        """Read one or more sibling folders written with this bucket spec.

        Uses a single glob pattern, since a union would lose the bucketing metadata.
        """
        folder_names = ",".join(map(posixpath.basename, paths))
        path = (
            f"{posixpath.dirname(paths[0])}/{{{folder_names}}}"
            if len(paths) > 1
            else paths[0]
        )
        escaped_path = (
            filesystem.qualify_path(spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet LOCATION '{escaped_path}' "
                f"CLUSTERED BY ({', '.join(self.key)}) INTO {self.count} BUCKETS"
            )
            return spark.table(table_name)


def bucket_count(*stored_dfs: DataFrame) -> int:
    """Choose a bucket count that uses every core and keeps buckets within ``BUCKET_BYTES``.

    The count is capped at Spark's configured maximum.
    """
    spark = stored_dfs[0].sparkSession
    count_by_size = math.ceil(sum(map(estimated_bytes, stored_dfs)) / BUCKET_BYTES)
    target_count = max(count_by_size, spark.sparkContext.defaultParallelism)
    return min(target_count, int(spark.conf.get(MAX_BUCKETS_CONF)))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Dropping an external table keeps its files, and DataFrames already read from it remain valid.
    """
    table_name = f"faultlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

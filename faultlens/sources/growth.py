"""Incremental reads: find rows appended since a job's last run and detect changes to older rows.

A job tracks the data it has processed in a ``Coverage``, with digests of the files and the rows.
While all processed files remain unchanged, only new files are read. A full scan is needed only
after a rewrite, to distinguish a compaction from a data change.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.dates import ntz_literal
from faultlens.schema import LOAD_TIME_COLUMN, Table
from faultlens.sources.store import TableStore
from faultlens.sources.tables import Tables, table_paths


class Coverage(NamedTuple):
    """High-water marks and digests of processed rows and their files.

    The marks are the latest row load time and the latest file modification time (in microseconds).
    Digests are sums of hashes, so they can be updated by adding the digest of new rows.
    """

    loaded_through: str | None = None
    rows: int = 0
    changed_through: int = 0
    files: int | None = None


class IncrementalTable:
    """A point-in-time snapshot of a stored table's selected columns and load time."""

    def __init__(self, store: TableStore, table: Table, columns: Sequence[str]):
        self._files = store.spark.read.load(table_paths(store, table), "binaryFile")
        max_mtime = F.coalesce(F.unix_micros(F.max("modificationTime")), F.lit(0))
        self._newest, self._digest = self._files.agg(
            max_mtime, self._file_digest()
        ).first()
        self._stored = Tables.published(store)[table]
        self._columns = [*columns, LOAD_TIME_COLUMN]
        self.rows = self._rows_of_files(after=None)

    def gained_since(self, known: Coverage) -> DataFrame | None:
        """Return the rows added since ``known``, or None if any processed row has changed."""
        is_old_file = F.col("modificationTime") <= _timestamp_literal(
            known.changed_through
        )
        if (
            self._files.filter(is_old_file).agg(self._file_digest()).first()[0]
            == known.files
        ):
            return self._rows_of_files(after=known.changed_through)
        high_water_mark = known.loaded_through
        is_processed = (
            F.col(LOAD_TIME_COLUMN) <= ntz_literal(high_water_mark)
            if high_water_mark
            else F.lit(False)
        )
        is_unchanged = (
            with_rows(Coverage(), self.rows.filter(is_processed)).rows == known.rows
        )
        return self.rows.filter(~is_processed) if is_unchanged else None

    def completed(self, known: Coverage, new_rows: DataFrame) -> Coverage:
        """Return the coverage of the full table, given all rows added since ``known``."""
        coverage = with_rows(known, new_rows)
        return coverage._replace(changed_through=self._newest, files=int(self._digest))

    def _file_digest(self) -> Column:
        return _digest("path", "length", "modificationTime")

    def _rows_of_files(self, after: int | None) -> DataFrame:
        """Return the snapshot's rows, limited to files modified later than ``after`` if given.

        Spark applies these metadata filters to the file listing, so pruned files are never opened.
        """
        mtime = F.col("_metadata.file_modification_time")
        rows = self._stored.filter(mtime <= _timestamp_literal(self._newest))
        if after is not None:
            rows = rows.filter(mtime > _timestamp_literal(after))
        return rows.select(*self._columns)


def with_rows(known: Coverage, rows: DataFrame) -> Coverage:
    """Return ``known`` extended to cover ``rows``, with the file fields reset to their defaults."""
    max_load_time, digest = rows.agg(
        F.max(LOAD_TIME_COLUMN).cast("string"), _digest(*rows.columns)
    ).first()
    high_water_mark = max(
        filter(None, [known.loaded_through, max_load_time]), default=None
    )
    return Coverage(high_water_mark, known.rows + int(digest))


def _digest(*columns: str) -> Column:
    return F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(28,0)")), F.lit(0))


def _timestamp_literal(microseconds: int) -> Column:
    return F.timestamp_micros(F.lit(microseconds))

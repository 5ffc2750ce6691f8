"""Atomic commits across multiple Parquet tables.

Overwriting a Parquet folder in place loses the table if the job fails mid-write, and cannot update
two tables atomically. Jobs therefore write to new folders and commit by adding a small manifest
that lists each table's folders. Readers use the latest manifest and never see uncommitted data.
"""

import json
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faultlens.session import run_concurrently
from faultlens.sources import filesystem

# Writes a table's rows to the given folder using a custom Parquet layout.
Writer = Callable[[str], None]


class TableStore:
    """A versioned set of tables in one folder. Supports a single writer at a time.

    Writes from ``replace`` and ``append`` are visible to this instance immediately, and to other
    readers after ``commit``. ``marks`` holds metadata that previous commits recorded about their
    input, which lets a rerun job skip work it has already done.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        names = filesystem.list_names(spark, f"{folder}/_manifests")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self.version = max(versions, default=0)
        manifest = {"tables": {}, "marks": {}}
        if self.version:
            manifest = json.loads(
                filesystem.read_text(spark, self._manifest_path(self.version))
            )
        self._tables: dict[str, dict] = manifest["tables"]
        self.marks: dict = manifest["marks"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def parts(self, name: str) -> list[str]:
        """Return the names of a table's Parquet folders, oldest first.

        Folders are immutable and their names are never reused.
        """
        return self._tables[name]["parts"] if name in self else []

    def paths(self, name: str) -> list[str]:
        return [f"{self.folder}/{name}/{part}" for part in self.parts(name)]

    def read(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(*self.paths(name))

    def replace(
        self, name: str, df: DataFrame, write: Writer | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write(name, df, write, keep=[])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        instead_of_last: int = 0,
        write: Writer | None = None,
    ) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and return the written rows.

        The new folder replaces the table's last ``instead_of_last`` folders, as in compaction.
        """
        parts = self.parts(name)
        return self._write(name, df, write, keep=parts[: len(parts) - instead_of_last])

    def commit(self, **marks) -> None:
        """Commit all pending writes. Fails if another writer has committed in the meantime."""
        manifest = json.dumps(
            {"tables": self._tables, "marks": self.marks | marks}
        ).encode()
        filesystem.create_file(
            self.spark, self._manifest_path(self.version + 1), manifest
        )
        self.marks |= marks
        self.version += 1

    def _write(
        self, name: str, df: DataFrame, write: Writer | None, keep: list[str]
    ) -> DataFrame:
        part = filesystem.unique_name(f"{self.version + 1:08d}")
        path = f"{self.folder}/{name}/{part}"
        (write or df.write.parquet)(path)
        self._tables[name] = {"schema": df.schema.jsonValue(), "parts": [*keep, part]}
        return self.spark.read.schema(df.schema).parquet(path)

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/_manifests/{version:08d}.json"

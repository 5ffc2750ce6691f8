"""Report writers for CSV, text and Parquet output.

Each writer takes an output folder and a name and writes ``<name>.<format>`` inside it. Output is
staged and renamed to its final path only when complete. The previous version is kept as
``_replaced-...``, which Spark's readers ignore.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultlens.sources import filesystem

# RFC 4180 quoting: inner quotes are doubled, and backslashes and spaces are ordinary characters.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write CSV files, each with a header, and return a DataFrame that reads them back.

    Nulls and empty strings are both written as empty fields, which read back as null. Arrays are
    serialized as JSON.
    """
    array_columns = [column for column, dtype in df.dtypes if dtype.startswith("array")]
    df = df.withColumns({column: F.to_json(column) for column in array_columns})
    writer = df.write.options(**CSV_DIALECT, emptyValue="")
    path = _replace(df.sparkSession, folder, f"{name}.csv", writer.csv)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by ``write_csv``, failing on malformed rows."""
    reader = spark.read.options(**CSV_DIALECT, multiLine=True, mode="FAILFAST")
    return reader.schema(schema).csv(path)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a Parquet table and return the written rows."""
    path = _replace(df.sparkSession, folder, f"{name}.parquet", df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text(lines: DataFrame, folder: str, name: str) -> None:
    """Write ``line_text`` to a single text file, ordered by ``line_no``."""
    sorted_lines = lines.coalesce(1).sortWithinPartitions("line_no").select("line_text")
    _replace(lines.sparkSession, folder, f"{name}.txt", sorted_lines.write.text)


def publish(report: DataFrame, folder: str, name: str) -> DataFrame:
    """Compute a report once, write it as Parquet and as CSV, and return the written rows.

    Part files are numbered in partition order, which preserves the report's sort order.
    """
    written_df = write_table(report, folder, name)
    if len(written_df.inputFiles()) > 1:
        written_df = written_df.orderBy("_metadata.file_name", "_metadata.row_index")
    write_csv(written_df, folder, name)
    return written_df


def _replace(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> str:
    path = f"{folder}/{name}"
    version = filesystem.unique_name(name)
    write(f"{folder}/_draft-{version}")
    if filesystem.exists(spark, path):
        filesystem.rename(spark, path, f"{folder}/_replaced-{version}")
    filesystem.rename(spark, f"{folder}/_draft-{version}", path)
    return path

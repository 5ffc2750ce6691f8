"""Line-based reader for CSV deliveries.

For each table, a delivery folder contains ``<table>.csv`` or a ``<table>/`` folder of CSV files.
Alternatively, the same lines may be archived in ``master_line.parquet`` and ``feed_line.parquet``.

Files are read as text because Spark's CSV reader provides no line numbers, which are needed for
keys and the quarantine, and does not report which validation rule a line fails.
``operators.loading.parse_lines`` then applies each table's declared schema.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultlens.functions.parsing import decode_path
from faultlens.operators.sets import union_by_name
from faultlens.schema import ALL_TABLES, MASTER_TABLES, RECORD_TABLES, Table
from faultlens.session import materialize
from faultlens.sources import filesystem

LINE_SCHEMA = "table_name string, file_name string, line_no bigint, line_text string"
LINE_ARCHIVES = {
    "master_line.parquet": MASTER_TABLES,
    "feed_line.parquet": RECORD_TABLES,
}

# Star-schema aliases that are also accepted as a table's file or folder name.
WAREHOUSE_NAMES = {
    "linecard": "dim_linecard",
    "supplier_lot": "dim_supplier_lot",
    "station": "dim_station",
    "built_unit": "dim_unit",
    "test_run": "fact_testrun",
    "field_return": "fact_fieldreturn",
    "burnin_telemetry": "fact_burnin_telemetry",
}


def read_lines(spark: SparkSession, folder: str, *tables: Table) -> DataFrame:
    """Return the data lines of the given tables in ``LINE_SCHEMA``.

    Skips empty lines and the first line (the header) of each file. Accepts both LF and CRLF line
    endings.
    """

    def read_source(source_name: str, table_names: list[str]) -> DataFrame:
        lines = _scan(spark, folder, source_name, table_names)
        return _extract_data_lines(
            lines if source_name in LINE_ARCHIVES else materialize(lines)
        )

    return union_by_name(
        read_source(source_name, table_names)
        for source_name, table_names in _find_table_sources(
            spark, folder, tables
        ).items()
    )


def stage_lines(
    spark: SparkSession,
    folder: str,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Materialize a table's data lines with the columns ``transform`` derives from ``line_text``.

    The transform is applied during the scan, so the delivery is read once and written once.
    """
    ((source_name, table_names),) = _find_table_sources(spark, folder, [table]).items()
    return _extract_data_lines(
        materialize(transform(_scan(spark, folder, source_name, table_names)))
    )


def fingerprint_delivery(
    spark: SparkSession, folder: str, tables: Sequence[Table] = ALL_TABLES
) -> int:
    """Hash the paths, sizes and modification times of a delivery's files."""
    paths = [f"{folder}/{name}" for name in _find_table_sources(spark, folder, tables)]
    file_hash = F.xxhash64("path", "length", "modificationTime")
    return (
        spark.read.load(paths, "binaryFile").agg(F.bit_xor(file_hash)).first()[0] or 0
    )


def _find_table_sources(
    spark: SparkSession, folder: str, tables: Sequence[Table]
) -> dict[str, list[str]]:
    """Map each source file or subfolder to the names of the requested tables it contains.

    Each table must have exactly one source, so a wrong path cannot load as an empty delivery.
    """
    names = filesystem.list_names(spark, folder)
    tables_by_source = {}
    for table in tables:
        stems = (table.name, WAREHOUSE_NAMES[table.name])
        matches = [name for name in names if table in LINE_ARCHIVES.get(name, ())]
        matches = matches or [
            name for name in names if name.removesuffix(".csv") in stems
        ]
        if len(matches) != 1:
            raise ValueError(
                f"expected one file or folder for {table.name} in {folder}: {matches}"
            )
        tables_by_source.setdefault(matches[0], []).append(table.name)
    return tables_by_source


def _scan(
    spark: SparkSession, folder: str, source_name: str, table_names: list[str]
) -> DataFrame:
    """Read the tables' lines from one source file or subfolder, stripping line endings.

    CSV lines have no ``line_no`` yet. Large files are read in parallel blocks, with consecutive row
    IDs within each block. The IDs are not stable across scans, so the result must be materialized.
    """
    if source_name in LINE_ARCHIVES:
        archive = spark.read.schema(LINE_SCHEMA).parquet(f"{folder}/{source_name}")
        lines = archive.filter(F.col("table_name").isin(table_names))
    else:
        subfolder = "" if source_name.endswith(".csv") else f"{source_name}/"
        lines = spark.read.text(f"{folder}/{source_name}", lineSep="\n").select(
            F.lit(table_names[0]).alias("table_name"),
            F.concat(F.lit(subfolder), decode_path("_metadata.file_name")).alias(
                "file_name"
            ),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line_text"),
        )
    text = F.col("line_text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return lines.withColumn("line_text", stripped_text)


def _extract_data_lines(raw_lines: DataFrame) -> DataFrame:
    lines = (
        raw_lines if "line_no" in raw_lines.columns else _with_line_numbers(raw_lines)
    )
    return lines.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))


def _with_line_numbers(materialized_df: DataFrame) -> DataFrame:
    """Convert row IDs to line numbers, using per-block offsets to avoid shuffling the text."""
    block_keys = ["file_name", "block"]
    last_line_no = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = materialized_df.groupBy(*block_keys).agg(
        (last_line_no - F.max("row_id")).alias("offset")
    )
    line_no = (F.col("row_id") + F.col("offset")).alias("line_no")
    other_columns = materialized_df.drop("table_name", *block_keys, "row_id").columns
    joined_df = materialized_df.join(materialize(offsets), block_keys)
    return joined_df.select("table_name", "file_name", line_no, *other_columns)

"""Reader for folders of small report files exported from a database console."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.sources import filesystem
from faultlens.sources.small_files import read_small_files

EXPORT_SCHEMA = (
    "file_name string, snapshot_name string, report string, file_text string"
)
EXPORT_ARCHIVE = "export_file.parquet"
_EXPORT_PATH = r"(([^/]+)/([^/]+)\.csv)(?:/part-[^/]+)?\z"


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per export in ``EXPORT_SCHEMA``. Zero-byte files have empty ``file_text``.

    The folder contains ``<snapshot>/<report>.csv`` entries, each a file or a Spark output folder
    with one part file. Alternatively, the same files may be archived in ``export_file.parquet``.
    """
    archive_path = f"{folder}/{EXPORT_ARCHIVE}"
    if filesystem.exists(spark, archive_path):
        return spark.read.schema(EXPORT_SCHEMA).parquet(archive_path)
    capture_groups = enumerate(("file_name", "snapshot_name", "report"), start=1)
    return read_small_files(spark, folder, ".csv").select(
        *(
            F.regexp_extract("path", _EXPORT_PATH, group).alias(name)
            for group, name in capture_groups
        ),
        F.make_valid_utf8(F.col("content").cast("string")).alias("file_text"),
    )

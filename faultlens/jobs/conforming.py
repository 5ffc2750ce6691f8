"""Rewrite the tables with a canonical spelling for each code and serial."""

from pyspark.sql import DataFrame, SparkSession

from faultlens.operators import spellings
from faultlens.schema import ALL_TABLES
from faultlens.session import new_shared_folder
from faultlens.sources.store import TableStore
from faultlens.sources.tables import Tables

SPELLING_CHANGES_TABLE = "spelling_changes"


def conform_spellings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    matching: str = spellings.IGNORE_CASE,
) -> DataFrame:
    """Publish the seven tables, normalizing values that differ only in case or trailing spaces.

    Reports then match these values as a case-insensitive database would. All rows and all other
    values are preserved. ``matching`` may also be a Spark collation name.

    Returns and also publishes each changed value with its canonical spelling and row count.
    """
    store = TableStore(spark, output_dir or new_shared_folder(spark, "tables"))
    tables = Tables.open(spark, input_dir)
    changes = store.replace(
        SPELLING_CHANGES_TABLE, spellings.spelling_changes(tables, matching)
    )
    conformed = spellings.conformed(tables, changes)
    store.replace_all({table.name: conformed[table] for table in ALL_TABLES})
    store.commit()
    return changes

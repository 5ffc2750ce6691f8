"""One-hot encoding and standardization of model features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from faultlens.functions.shaping import make_struct
from faultlens.operators.joins import lookup
from faultlens.session import new_scratch_folder, create_small_df

# Value of the ``type`` field that marks an MLlib vector as sparse.
SPARSE_VECTOR_TYPE = 0


@dataclass(frozen=True)
class Category:
    """One-hot encoder for a column with an open set of values. No baseline category is dropped.

    The model already holds a name and weight per value, so the vocabulary is kept alongside it.
    Rows are indexed by a join, whose per-row cost does not depend on cardinality.
    """

    column: str
    values: Sequence[str]
    prefix: str

    @classmethod
    def of(cls, df: DataFrame, column: str, prefix: str) -> "Category":
        """Build an encoder from a column's distinct non-null values, sorted by code point."""
        values = df.select(column).dropna().distinct().collect()
        return cls(column, sorted(value for (value,) in values), prefix)

    @property
    def names(self) -> list[str]:
        return [self.prefix + value for value in self.values]

    def with_place(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's zero-based category index, or null for an unseen value."""
        schema = f"{output_col} int, {self.column} string"
        index_df = create_small_df(df.sparkSession, enumerate(self.values), schema)
        return lookup(df, index_df, self.column, spread_by=df.columns[0], how="left")

    def indicator_array(self, index: Column) -> Column:
        """One-hot encode the category ``index`` as a dense array."""
        before, after = (
            F.array_repeat(F.lit(0), n) for n in (index, len(self.values) - 1 - index)
        )
        return F.concat(before, F.array(F.lit(1)), after)

    def indicator_vector(self, index: Column, leading: Sequence[Column] = ()) -> Column:
        """Build a sparse MLlib vector struct of the ``leading`` values followed by the indicators.

        Only the active indicator is stored; none is stored if ``index`` is null.
        """
        indices = F.array_compact(
            F.array(*map(F.lit, range(len(leading))), len(leading) + index)
        )
        values = F.array(*(value.cast("double") for value in leading), F.lit(1.0))
        return make_struct(
            type=F.lit(SPARSE_VECTOR_TYPE).cast("tinyint"),
            size=F.lit(len(leading) + len(self.values)),
            indices=indices,
            values=F.slice(values, 1, F.size(indices)),
        )

    def indicator_columns(self, taken: Sequence[str] = ()) -> list[Column]:
        """Return one named indicator column per category value.

        Spark column names are case-insensitive, so underscores are appended to any name that
        collides with an earlier indicator or with a name in ``taken``.
        """
        used_names = {name.lower() for name in taken}
        columns = []
        for name, value in zip(self.names, self.values):
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            columns.append(F.col(self.column).eqNullSafe(value).cast("int").alias(name))
        return columns


def materialize_for_mllib(df: DataFrame, column: str) -> DataFrame:
    """Write ``df`` to Parquet and read its ``indicator_vector`` column back as ``VectorUDT``.

    Both types have the same Parquet representation, so no per-row conversion is needed.
    """
    path = f"{new_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    fields = [
        StructField(column, VectorUDT()) if f.name == column else f for f in df.schema
    ]
    return df.sparkSession.read.schema(StructType(fields)).parquet(path)


def z_scores(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return z-score expressions fitted on ``df``. Nulls and constant columns map to 0."""

    def build_stats_expr(name: str) -> Column:
        # Rounding errors when merging partitions can give a constant column a nonzero stddev.
        return F.array(
            F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        )

    moments = df.agg(*map(build_stats_expr, columns)).first()
    zero = F.lit(0.0)
    return {
        name: F.coalesce((F.col(name) - mean) / stddev, zero) if stddev else zero
        for name, (mean, stddev) in zip(columns, moments)
    }

"""Expressions that build rows and aggregates from lists of column names."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains a dot or a backtick."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str, *other_dfs: DataFrame) -> str:
    """Return a temporary column name that is not already used in ``df`` or ``other_dfs``."""
    existing_names = {
        column.lower() for frame in (df, *other_dfs) for column in frame.columns
    }
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def double_array_literal(values: np.ndarray, nested: bool = False) -> Column:
    """Build a flat array literal of doubles, or one inner array per leading index if ``nested``.

    Values are serialized as one JSON string because ``lit`` makes a JVM call for every element.
    """
    reshaped = values.reshape(len(values), -1) if nested else values.ravel()
    dtype = "array<array<double>>" if nested else "array<double>"
    return F.from_json(F.lit(json.dumps(reshaped.tolist())), dtype)


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into the given rows, using their keys as column names."""
    return F.inline(F.array(*(make_struct(**row) for row in rows)))


def total(count: Column | str, where: Column | None = None) -> Column:
    """Sum a count column over the rows matching ``where``, returning 0 if there are none."""
    return F.coalesce(
        F.sum(count if where is None else F.when(where, as_column(count))), F.lit(0)
    )


def sum_columns(*count_cols: str) -> list[Column]:
    """Sum each count column, aliasing the result to the original column name."""
    return [total(name).alias(name) for name in count_cols]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator, for use in ``withColumn``.

    Spark inlines a plain expression into every downstream filter that references it, evaluating
    it many times per row. Generator output is not inlined.
    """
    return F.explode(F.array(expr))

"""Table rewrites as pure transforms.

Updates, deletes and schema changes return a new DataFrame; the caller writes
it to a new location. Nothing is changed in place, so a job never overwrites
the table it reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _type_of(df: DataFrame, column: str) -> T.DataType:
    return df.schema[column].dataType


def update_where(df: DataFrame, column: str, predicate: Column, value: Column) -> DataFrame:
    """Set ``column`` to ``value`` where ``predicate`` is true; keep its type and position.

    The new value is cast to the column's type, so the untouched rows are never coerced.
    """
    cast = value.cast(_type_of(df, column))
    return df.withColumn(column, F.when(predicate, cast).otherwise(F.col(column)))


def update_columns(df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite several columns on every row; the assignments read the old values."""
    return df.withColumns(dict(assignments))


def update_join(df: DataFrame, source: DataFrame, keys: Sequence[str], column: str,
                value: str, order: str | None = None, predicate: Column | None = None) -> DataFrame:
    """Set ``column`` from the matching row of ``source`` (where ``predicate`` holds).

    ``source`` is first reduced to one row per key (the smallest ``order``, or
    the smallest value), so the row count is unchanged.
    """
    pick = F.struct(F.col(order), F.col(value)) if order else F.struct(F.col(value))
    reduced = (source.where(F.col(value).isNotNull()).groupBy(*keys)
               .agg(F.min(pick).alias("__match")))
    joined = df.join(reduced, list(keys), "left")
    matched = F.col("__match").isNotNull()
    cond = matched if predicate is None else matched & predicate
    return (joined.withColumn(column, F.when(cond, F.col(f"__match.{value}")
                                              .cast(_type_of(df, column))).otherwise(F.col(column)))
            .select(*df.columns))


def delete_by_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Remove rows whose key appears in ``keys`` (``DELETE ... WHERE k IN (...)``)."""
    return df.join(keys, on, "left_anti").select(*df.columns)


def keep_by_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Keep rows whose key appears in ``keys`` (``WHERE k IN (subquery)``)."""
    return df.join(keys, on, "left_semi").select(*df.columns)


def add_columns(df: DataFrame, columns: Mapping[str, str | T.DataType]) -> DataFrame:
    """Append typed columns filled with NULL."""
    return df.withColumns({name: F.lit(None).cast(dtype) for name, dtype in columns.items()})


def change_column_type(df: DataFrame, column: str, dtype: str | T.DataType) -> DataFrame:
    """Convert a column to ``dtype`` in place (its position is kept)."""
    return df.withColumn(column, F.col(column).cast(dtype))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns, failing on a name the table does not have."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.drop(*columns)


def reorder_columns(df: DataFrame, moves: Sequence[tuple[str, str]]) -> DataFrame:
    """Move each column right after another, applying the moves in sequence."""
    order = list(df.columns)
    for column, after in moves:
        order.remove(column)
        order.insert(order.index(after) + 1, column)
    return df.select(*order)


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position (a CTE's column list)."""
    return df.toDF(*names)


def preview_change(before: DataFrame, after: DataFrame, id_col: str) -> DataFrame:
    """Rows a step would alter or remove: ``id_col``, ``change`` (``changed`` or
    ``removed``) and, per changed column, the old and new values as text.

    Rows are matched by id; columns compare NULL-safely. Ids are expected to
    be unique, or repeated only by identical copies.
    """
    shared = [c for c in before.columns if c in after.columns and c != id_col]
    b = before.dropDuplicates().select(id_col, *[F.col(c).alias(f"b::{c}") for c in shared])
    a = after.dropDuplicates().select(id_col, *[F.col(c).alias(f"a::{c}") for c in shared],
                                      F.lit(True).alias("__present"))
    joined = b.join(a, id_col, "left")
    differs = [~F.col(f"b::{c}").eqNullSafe(F.col(f"a::{c}")) for c in shared]
    any_diff = F.lit(False)
    for d in differs:
        any_diff = any_diff | d
    changes = F.filter(
        F.array(*[F.when(d, F.struct(F.lit(c).alias("column"),
                                     F.col(f"b::{c}").cast("string").alias("old"),
                                     F.col(f"a::{c}").cast("string").alias("new")))
                  for c, d in zip(shared, differs)]),
        lambda x: x.isNotNull())
    return (
        joined.where(F.col("__present").isNull() | any_diff)
        .select(id_col,
                F.when(F.col("__present").isNull(), F.lit("removed")).otherwise(F.lit("changed"))
                .alias("change"),
                F.when(F.col("__present").isNotNull(), changes).alias("columns"))
    )

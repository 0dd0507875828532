"""Duplicate detection within groups of equal key values (NULLs equal)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwash.operators.latest import first_per_group
from panelwash.operators.numbering import expand_copies, running_total


def number_within_groups(df: DataFrame, keys: Sequence[str], order_col: str,
                         name: str = "row_num") -> DataFrame:
    """Number each group's rows 1, 2, ... by ``order_col`` ascending (binary order).

    A window per group: each group is ordered in one task, so use it where
    groups are known to be small; ``find_duplicates`` numbers arbitrarily large
    groups with a distributed running count instead.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc_nulls_first())
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def find_duplicates(df: DataFrame, keys: Sequence[str], order_col: str,
                    name: str = "row_num") -> DataFrame:
    """Every row after the first of its group, with its number in the group.

    Identical rows are first collapsed into one row with a copy count (a hash
    aggregation that merges copies inside each map task), so a record repeated
    many times costs one row. Positions come from a running count over all
    groups in (keys, ``order_col``) order, computed range by range, minus each
    group's starting offset (joined NULL-safely on the keys); no window runs
    per group. Copies take consecutive numbers, and rows numbered 2 or more
    are expanded back, spread over the tasks. A report only: the input is not
    changed.
    """
    columns = df.columns
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(order_col).asc_nulls_first()]
    upto = running_total(counted, order, "__copies", "__upto")
    bases = upto.groupBy(*keys).agg(F.min(F.col("__upto") - F.col("__copies")).alias("__base"))
    bases = bases.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)], "__base")
    cond = [upto[k].eqNullSafe(bases[f"__key_{i}"]) for i, k in enumerate(keys)]
    ends = (
        upto.join(bases, cond)
        .withColumn("__last", F.col("__upto") - F.col("__base"))
        .withColumn("__from", F.greatest(F.col("__last") - F.col("__copies") + 1, F.lit(2)))
        .select(*columns, "__from", "__last")
    )
    return (
        expand_copies(ends, "__from", "__last", name)
        .select(*columns, F.col(name).cast("bigint").alias(name))
    )


def drop_duplicates(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep only the first row of each group by ``order_col``.

    Unlike ``dropDuplicates`` the kept row is determined, and the
    ``row_number() = 1`` form lets Spark drop losing rows before the shuffle.
    """
    return first_per_group(df, keys, [F.col(order_col).asc_nulls_first()])


def removed_by_dedup(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Distinct ``order_col`` values that deduplication removes entirely (a kept
    record's own repeats do not count, since the record stays)."""
    kept = drop_duplicates(df, keys, order_col).select(order_col)
    return df.select(order_col).distinct().join(kept, order_col, "left_anti")

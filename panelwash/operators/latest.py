"""Latest and first row per key.

Both are written as ``row_number() ... = 1`` so Spark plans a partial
``WindowGroupLimit`` before the shuffle: each map task keeps only its own best
row per key, which collapses hot keys and exact repeats before any data moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_number"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per distinct ``keys``: the one with the greatest ``order_col``.

    Rows tied on the keys and ``order_col`` must be identical repeats; any one is kept.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group of ``keys`` (NULLs equal) under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)

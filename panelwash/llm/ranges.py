"""Numbers and running values within groups, also where one group holds most of the rows.

Rows are dealt into ranges of (group, order) and written once, so a large group is
spread over many tasks. Within a range the values run on by themselves; of all the
groups in a range only the first can have rows in earlier ranges, so what has to be
added is one row per range at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwash.operators.numbering import shuffle_partitions
from panelwash.sources.tables import fresh_location, write_table


def in_ranges(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """The rows of ``df`` written in ranges of (``group``, ``order``), NULL first, with their ``range``."""
    spark = df.sparkSession
    ranged = df.repartitionByRange(shuffle_partitions(spark), group, *order).withColumn("range", F.spark_partition_id())
    return write_table(ranged, fresh_location(spark, name))


def _running(rows: DataFrame, group: str, order: Sequence[str], values: dict[str, Column], fold, combine) -> DataFrame:
    so_far = Window.partitionBy("range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("of_group").orderBy("of_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(F.col("range").alias("of_range"), F.col(group).alias("of_group")).agg(
        *[fold(value).alias(f"of_{name}") for name, value in values.items()])
    carried = totals.select(
        "of_range", "of_group", F.count("*").over(earlier).alias("ranges"),
        *[fold(f"of_{name}").over(earlier).alias(f"of_{name}") for name in values]).where("ranges > 0").drop("ranges")
    # One row per range at most, however many rows and groups there are.
    return rows.withColumns({name: fold(value).over(so_far) for name, value in values.items()}).join(
        F.broadcast(carried), (F.col("range") == F.col("of_range")) & F.col(group).eqNullSafe(F.col("of_group")), "left",
    ).withColumns({name: combine(F.col(name), F.coalesce(f"of_{name}", F.lit(0))) for name in values}).drop(*carried.columns)


def number_in_groups(rows: DataFrame, group: str, order: Sequence[str], name: str = "position") -> DataFrame:
    """Number the rows of each group from 1; ``rows`` come from ``in_ranges`` with the same order."""
    return _running(rows, group, order, {name: F.lit(1).cast("bigint")}, F.sum, lambda own, before: own + before)


def running_xor(rows: DataFrame, group: str, order: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Add the XOR of each of ``values`` over the rows of the group up to this one."""
    return _running(rows, group, order, values, F.bit_xor, lambda own, before: own.bitwiseXOR(before))

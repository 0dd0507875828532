"""Numbering rows 1..n in a total order without funnelling them through one task,
and expanding counted rows back into copies without one task doing it all.

Numbering: the rows are range-partitioned on the ordering (Spark samples the
bounds), numbered within their range and written once. Both the result and the
sizes of the ranges come from that written copy, since a second range shuffle
would sample other bounds. Each range then adds the number of rows in the ranges
before it; the sizes have one row per range, so they are bounded by the
partition count, not by the data.

Expansion: a row standing for ``k`` copies is first split into chunks of at
most ``chunk`` copies, the chunks are spread round-robin over the tasks, and
each chunk is exploded where it lands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwash.sources.tables import fresh_location, write_table

EXPAND_CHUNK = 100_000
DEFAULT_RANGES = 200


def shuffle_partitions(spark) -> int:
    """The session's shuffle partition count, or a default when it is not a number
    (some platforms set it to ``auto``)."""
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return DEFAULT_RANGES


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order
    (break ties with key columns).

    After the range shuffle each partition is sorted; ``monotonically_increasing_id``
    then counts rows within the partition in that order (its low 33 bits), so
    the local number needs no second shuffle.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("__range", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id()
                    - F.col("__range").cast("bigint") * F.lit(1 << 33) + 1)
    )
    return _offset_ranges(ranged, "__local", F.max("__local"), name)


def _offset_ranges(ranged: DataFrame, local: str, size: Column, name: str) -> DataFrame:
    """Write rows that carry their ``__range`` and a running value ``local`` within it, and
    add to each row the sizes of the ranges before its own."""
    ranged = write_table(ranged, fresh_location(ranged.sparkSession, "ranged_rows"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("__range").agg(size.alias("__size")).select(
        "__range", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    # One offset row per range: the broadcast side is bounded by the partition count.
    return (
        ranged.join(F.broadcast(offsets), "__range")
        .withColumn(name, (F.col("__offset") + F.col(local)).cast("bigint"))
        .drop("__range", "__local", "__offset")
    )


def running_total(df: DataFrame, order: Sequence[Column], weight: str,
                  name: str = "running_total", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = the sum of ``weight`` over all rows up to this one in ``order``
    (a total order), computed per range and offset by the ranges before it."""
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn("__range", F.spark_partition_id())
    upto = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return _offset_ranges(ranged.withColumn("__local", F.sum(weight).over(upto)), "__local", F.sum(weight), name)


def expand_copies(df: DataFrame, first: str, last: str, name: str,
                  chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One output row per number in ``first..last`` of each row, in column ``name``.

    Rows are cut into chunks of at most ``chunk`` numbers that are spread over the
    tasks before exploding; a row without numbers gives none.
    """
    chunks = (
        df.where(F.col(first) <= F.col(last))
        .withColumn("__chunk_from", F.explode(F.sequence(F.col(first), F.col(last), F.lit(chunk))))
        .withColumn("__chunk_to", F.least(F.col("__chunk_from") + (chunk - 1), F.col(last)))
        .repartition(shuffle_partitions(df.sparkSession))
    )
    return (chunks.withColumn(name, F.explode(F.sequence("__chunk_from", "__chunk_to")))
            .drop("__chunk_from", "__chunk_to"))

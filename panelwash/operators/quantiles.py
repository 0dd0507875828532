"""Exact medians without gathering a group's values in one place.

Values are first counted per (group, value) -- a hash aggregation that Spark
pre-aggregates map-side -- so a group with a large share of the rows costs one
row per distinct value. A running count over all groups in (group, value)
order is then computed range by range, each group's count and starting offset
come from one aggregation, and the rows that hold the middle positions are
found with an equi-join on the group keys (split by adaptive execution when a
group is large). No window runs per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.operators.numbering import running_total


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group of ``keys``: the median of non-NULL ``value`` (mean of the two middle
    values for an even count), with the count of values in column ``__n``."""
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value).asc()]
    upto = running_total(counts, order, "__c", "__upto")
    groups = upto.groupBy(*keys).agg(
        F.min(F.col("__upto") - F.col("__c")).alias("__base"), F.sum("__c").alias("__n"))
    located = upto.join(groups, list(keys)).withColumn("__upto", F.col("__upto") - F.col("__base"))
    lower = F.floor((F.col("__n") + 1) / 2)
    upper = F.floor(F.col("__n") / 2) + 1
    first_pos = F.col("__upto") - F.col("__c") + 1

    def covers(pos):
        return (first_pos <= pos) & (F.col("__upto") >= pos)

    middle = located.where(covers(lower) | covers(upper))
    return (
        middle.groupBy(*keys)
        .agg(
            F.max("__n").alias("__n"),
            F.max(F.when(covers(lower), F.col(value))).alias("__lo"),
            F.max(F.when(covers(upper), F.col(value))).alias("__hi"),
        )
        .select(*keys, "__n",
                ((F.col("__lo").cast("double") + F.col("__hi").cast("double")) / 2).alias(name))
    )

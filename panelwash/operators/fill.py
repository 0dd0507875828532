"""Filling a missing value from sibling rows that share a key.

The donor for a key is found by one aggregation (the smallest id among rows
that have a value), which Spark pre-aggregates in every map task, so a key
held by a large share of the rows costs one row per task in the shuffle.
Only the rows that miss a value are joined with the donors; every other row
passes through without moving. Pairs of rows are never enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DONOR = "__donor"


def donors_by_key(df: DataFrame, key: str, id_col: str, column: str) -> DataFrame:
    """Per key, the row with the smallest ``id_col`` (binary text order) among rows
    that have a non-NULL ``column``: columns ``key``, ``__donor`` (struct of id, value)."""
    return (
        df.where(F.col(column).isNotNull() & F.col(id_col).isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(F.col(id_col).alias("id"), F.col(column).alias("value"))).alias(_DONOR))
    )


def fill_from_siblings(df: DataFrame, key: str, id_col: str, column: str,
                       donor_id_col: str | None = None) -> DataFrame:
    """Fill NULL ``column`` from the sibling with the smallest id on the same key.

    A row receives a value when its ``column`` is NULL and both ``key`` and
    ``id_col`` are non-NULL; donors are judged on the input, so filled values
    never donate and applying the fill twice changes nothing more. Rows that
    share an id are expected to be identical copies, so a row that misses the
    value never shares its id with a donor. The row count and every other
    column are kept. With ``donor_id_col`` set, that column holds the donor's id
    for filled rows and NULL elsewhere.
    """
    receives = F.col(column).isNull() & F.col(key).isNotNull() & F.col(id_col).isNotNull()
    columns = df.columns
    donors = donors_by_key(df, key, id_col, column)

    passed = df.where(~receives)
    filled = (
        df.where(receives)
        .join(donors, key, "left")
        .withColumn(column, F.col(f"{_DONOR}.value"))
    )
    if donor_id_col is None:
        return passed.select(columns).unionByName(filled.select(columns))
    passed = passed.withColumn(donor_id_col, F.lit(None).cast("string"))
    filled = filled.withColumn(donor_id_col, F.col(f"{_DONOR}.id"))
    out = columns + [donor_id_col]
    return passed.select(out).unionByName(filled.select(out))


def fill_candidates(df: DataFrame, key: str, id_col: str, column: str) -> DataFrame:
    """Every (row missing ``column``, other row on the same key) pair with the value
    the other row would supply.

    The result is the listing itself, so its size is the sum over keys of
    missing rows times key size; it is an equi-join on ``key`` with an
    inequality residual on the ids, never a cross join.
    """
    receivers = df.where(F.col(column).isNull()).select(id_col, key, column)
    others = df.select(
        F.col(id_col).alias("donor_id"),
        F.col(key).alias("donor_parcel"),
        F.col(column).alias("donor_address"),
    )
    cond = (receivers[key] == others["donor_parcel"]) & (receivers[id_col] != others["donor_id"])
    return (
        receivers.join(others, cond, "inner")
        .select(
            id_col, key, column, "donor_id", "donor_parcel", "donor_address",
            F.coalesce(F.col(column), F.col("donor_address")).alias("filler"),
        )
    )

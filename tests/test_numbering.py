"""Distributed 1..n numbering and copy expansion against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from panelwash.operators.duplicates import find_duplicates
from panelwash.operators.numbering import expand_copies, number_rows, running_total


def test_number_rows_follows_a_total_order(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1.5, 2.0, 3.25]), f"loc{i:04d}", rng.choice([None, 10, 20]))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "v double, loc string, pop bigint")
    order = [F.col("v").desc_nulls_last(), F.col("loc").asc(), F.col("pop").asc_nulls_first()]
    got = [(r["v"], r["loc"], r["pop"], r["rn"])
           for r in number_rows(df, order, "rn", partitions=7).orderBy("rn").collect()]

    def key(r):
        return (r[0] is None, -(r[0] or 0), r[1], (r[2] is not None, r[2] or 0))

    assert [g[:3] for g in got] == sorted(rows, key=key)
    assert [g[3] for g in got] == list(range(1, len(rows) + 1))


def test_expand_copies_splits_large_counts(spark):
    df = spark.createDataFrame([(1, 3), (5, 4), (2, 25003)], "a bigint, b bigint")
    out = expand_copies(df, "a", "b", "n", chunk=1000)
    assert sorted(r["n"] for r in out.where("a = 2").collect()) == list(range(2, 25004))
    assert out.where("a = 1").count() == 3 and out.where("a = 5").count() == 0


def test_find_duplicates_numbers_copies_consecutively(spark):
    # A made-up group: one record repeated 5000 times, and two other records.
    rows = [("k", "10", "x")] * 5000 + [("k", "9", "y"), ("k", "11", "z"), ("j", "1", "w")]
    df = spark.createDataFrame(rows, "key string, id string, v string")
    got = find_duplicates(df, ["key"], "id").collect()
    numbers = sorted(r["row_num"] for r in got)
    assert numbers == list(range(2, 5003))
    assert {r["id"] for r in got if r["row_num"] > 5000} == {"11", "9"}
    assert sum(1 for r in got if r["id"] == "10") == 4999


def test_numbers_are_exact_beyond_the_range_sample(spark):
    """A table larger than the sample that sets the range bounds, with an extra column."""
    n = 1_000_000
    df = spark.range(n, numPartitions=16).select(
        F.xxhash64("id").alias("key"), F.lit(1).alias("one"), F.concat(F.lit("extra "), "id").alias("extra"))
    for numbered in (number_rows(df, [F.col("key")], "place"), running_total(df, [F.col("key")], "one", "place")):
        found = numbered.agg(F.min("place"), F.max("place"), F.count_distinct("place")).first()
        assert tuple(found) == (1, n, n)

"""Connected components against union-find, and keyed upserts."""

from __future__ import annotations

import random
from datetime import datetime

from panelwash.operators.components import connected_components
from panelwash.operators.merge import merge_batches, upsert_latest


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {node: min(members) for members in groups.values() for node in members}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    # A long chain and a star, the slow shapes for label propagation.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    edges += [("hub", f"s{i:02d}") for i in range(30)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_upsert_keeps_latest_and_stored_on_ties(spark):
    # Made-up versioned rows: an older update, an equal one, and a new key.
    cols = "k string, v bigint, at timestamp_ntz"
    t1, t2 = datetime(2021, 1, 1), datetime(2021, 1, 2)
    stored = spark.createDataFrame([("a", 1, t2), ("b", 1, t1)], cols)
    updates = spark.createDataFrame(
        [("a", 9, t1), ("a", 8, t2), ("b", 2, t2), ("c", 3, t1), ("c", 4, t2)], cols)
    got = sorted(tuple(r) for r in upsert_latest(stored, updates, ["k"], "at").collect())
    assert got == [("a", 1, t2), ("b", 2, t2), ("c", 4, t2)]


def test_merge_batches_in_any_order_give_the_same_table(spark, tmp_path):
    cols = "k string, v bigint, at timestamp_ntz"
    rows = [(k, i, datetime(2021, 1, 1 + i)) for i, k in enumerate("abcabcab")]
    df = spark.createDataFrame(rows, cols)
    first = df.where("v < 3")
    rest_a, rest_b = df.where("v >= 3 AND v < 6"), df.where("v >= 6")
    one = merge_batches(first, [rest_a, rest_b], ["k"], "at",
                        [str(tmp_path / f"x{i}") for i in range(3)])
    two = merge_batches(first, [rest_b, rest_a, rest_b], ["k"], "at",
                        [str(tmp_path / f"y{i}") for i in range(4)])
    assert sorted(one.collect()) == sorted(two.collect())
    assert sorted(r["v"] for r in one.collect()) == [5, 6, 7]


def test_rule_matched_sales_links_through_any_rule(spark):
    from pyspark.sql import functions as F

    from panelwash.plans.entities import rule_matched_sales
    from panelwash.sources.schemas import SALES_STAGING_COLUMNS

    # Made-up sales: 1 and 2 differ only in id and address spelling; 3 lacks the
    # address and price but shares 2's deed and parcel; 4 is another sale.
    rows = [
        ("1", "P1", "12 OAK ST, ELM", "March 5, 2015", "100", "D1"),
        ("2", "P1", "12  oak st, ELM", "March 5, 2015", "$100", "D2"),
        ("3", "P1", None, "March 5, 2015", None, "D2"),
        ("4", "P1", "12 OAK ST, ELM", "June 1, 2016", "100", "D4"),
    ]
    short = ["UniqueID", "ParcelID", "PropertyAddress", "SaleDate", "SalePrice", "LegalReference"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in short))
    df = df.select(*[F.col(c) if c in short else F.lit(None).cast("string").alias(c)
                     for c in SALES_STAGING_COLUMNS])
    got = {r["UniqueID"]: (r["sale_id"], r["records"]) for r in rule_matched_sales(df).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 1)}

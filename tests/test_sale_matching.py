"""Matching sale records: against held-out judged pairs, and the laws of the consolidated table."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from conftest import source_dir
from panelwash.plans import sale_matching as M
from panelwash.plans.entities import rule_matched_sales
from panelwash.sources.tables import read_table

ENTRY = "UniqueID string, ParcelID string, PropertyAddress string, LegalReference string, OwnerName string, SaleDate date, SalePrice bigint"


@pytest.fixture(scope="module")
def entries(spark):
    return read_table(spark, source_dir("sf0.01"), "sale_entries")


@pytest.fixture(scope="module")
def judged(spark):
    """Judged pairs, a third of them held out."""
    pairs = read_table(spark, source_dir("sf0.01"), "entry_pairs")
    held = F.pmod(F.xxhash64("UniqueID", "OtherID"), F.lit(3)) == 0
    return pairs.where(~held), pairs.where(held)


@pytest.fixture(scope="module")
def matched(entries, judged):
    return M.match_sales(entries, M.fit_sale_matcher(entries, judged[0])).cache()


def precision_and_recall(matched, pairs):
    one, other = (matched.select(F.col("UniqueID").alias(name), F.col("sale_id").alias(f"sale_of_{name}")) for name in ("UniqueID", "OtherID"))
    together = F.col("sale_of_UniqueID") == F.col("sale_of_OtherID")
    hits, found, true = pairs.join(one, "UniqueID").join(other, "OtherID").agg(
        F.count_if(together & F.col("same_sale")), F.count_if(together), F.count_if("same_sale")).first()
    return hits / found, hits / true


def test_learned_matches_beat_fixed_rules_on_held_out_pairs(entries, judged, matched):
    precision, recall = precision_and_recall(matched, judged[1])
    rules = rule_matched_sales(entries.withColumn("SaleDate", F.date_format("SaleDate", "MMMM d, yyyy"))
                               .withColumn("SalePrice", F.col("SalePrice").cast("string")))
    _, recall_of_rules = precision_and_recall(rules, judged[1])
    assert precision > 0.95 and recall > 0.92
    assert recall > recall_of_rules + 0.15


def test_consolidated_table_keeps_every_record_once(entries, matched):
    sales = M.consolidate_sale_entries(entries, matched).cache()
    ids = sales.select("sale_id", F.explode("record_ids").alias("UniqueID"))
    assert ids.count() == ids.select("UniqueID").distinct().count() == entries.count()
    assert sales.where("sale_id != record_ids[0] OR record_ids != array_sort(record_ids)").isEmpty()
    alone = sales.where("size(record_ids) = 1").select("sale_id", *M.FIELDS)
    assert alone.exceptAll(entries.select("UniqueID", *M.FIELDS)).isEmpty()


def test_consolidated_values_are_the_most_frequent(spark):
    """Made-up records of one sale: two spellings tie, one price wins, one field is missing everywhere."""
    day = date(2015, 3, 19)
    entries = spark.createDataFrame([
        ("10", "1", "5 OAK ST", None, "B, C", day, 100), ("2", "1", "5 OAK STREET", None, None, day, 101),
        ("3", None, None, None, "b, c", None, 101), ("4", "9", "X", "D", "Y", day, 1)], ENTRY)
    matched = spark.createDataFrame([("10", "10", 3), ("2", "10", 3), ("3", "10", 3), ("4", "4", 1)], "UniqueID string, sale_id string, records bigint")
    assert sorted(tuple(r) for r in M.consolidate_sale_entries(entries, matched).collect()) == [
        ("10", ["10", "2", "3"], "1", "5 OAK ST", None, "B, C", day, 101), ("4", ["4"], "9", "X", "D", "Y", day, 1)]


def test_identical_records_are_one_sale(spark, entries, judged):
    model = M.fit_sale_matcher(entries, judged[0])
    rows = [(str(i), None, "5 OAK ST", None, None, None, None) for i in range(300)] + [("x", None, None, None, None, None, None)]
    got = M.match_sales(spark.createDataFrame(rows, ENTRY), model).groupBy("sale_id").count().collect()
    assert sorted(tuple(r) for r in got) == [("0", 300), ("x", 1)]

"""Sales cleaning on a small made-up staging table with known answers, and properties."""

from __future__ import annotations

import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from conftest import source_dir
from panelwash.operators.quantiles import exact_median
from panelwash.plans import sales as S
from panelwash.plans import sales_reports as R
from panelwash.sources.schemas import CLEAN_SALES_COLUMNS, SALES_STAGING_COLUMNS
from panelwash.sources.tables import read_table

# Made-up staged sales: blank and null-word addresses, a parcel with several
# donors and one with none, dates in odd forms, a row without a delimiter,
# owner addresses with too few and too many fields, and an exact repeat.
ROWS = [
    ("9", "P1", "1 OAK ST, ELMTON", "March 5, 2015", "100", "L1", "Y", "1 OAK ST, ELMTON, TN"),
    ("10", "P1", "", "march 05, 2015", "100", "L1", "n", "null"),
    ("11", "P2", "2 ASH ST, ELMTON", "June 1, 2016", "$1,200", "L2", "Yes", "2 ASH ST, ELMTON"),
    ("12", "P2", "4 ASH ST, ELMTON", "June 2, 2016", "80", "L3", "No", "PO BOX 7"),
    ("13", "P2", "NULL", "February 30, 2015", "50", "", "N", "A, B, C, D"),
    ("14", "P3", "", "", "60", "", "", ""),
    ("15", "P3", "null", "March 5 2015", "70", "", "N", ""),
    ("16", "P4", "3 ELM ST", "July 4, 2014", "90", "L4", "N", ""),
    ("16", "P4", "3 ELM ST", "July 4, 2014", "90", "L4", "N", ""),
]
SHORT = ["UniqueID", "ParcelID", "PropertyAddress", "SaleDate", "SalePrice", "LegalReference",
         "SoldAsVacant", "OwnerAddress"]


@pytest.fixture(scope="module")
def staging(spark):
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in SHORT))
    # The columns the cases do not use are blank, as unfilled assessment fields are.
    return df.select(*[F.col(c) if c in SHORT else F.lit("").alias(c) for c in SALES_STAGING_COLUMNS])


def _rows(df, *cols):
    return {r["UniqueID"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_null_tokens(staging):
    got = _rows(S.normalize_null_tokens(staging), "PropertyAddress")
    assert [k for k, v in sorted(got.items(), key=lambda kv: int(kv[0])) if v[0] is None] == [
        "10", "13", "14", "15"]


def test_dates_and_rejects(staging):
    got = _rows(S.staged_dated(staging), "SaleDate")
    assert got["9"] == (date(2015, 3, 5),) and got["10"] == (date(2015, 3, 5),)
    assert got["13"] == (None,) and got["14"] == (None,) and got["15"] == (None,)
    rejects = {(r["UniqueID"], r["SaleDate"]) for r in
               S.sale_date_rejects(S.normalize_null_tokens(staging)).collect()}
    assert rejects == {("13", "February 30, 2015"), ("15", "March 5 2015")}


def test_fill_from_siblings(staging):
    got = _rows(S.fill_property_address(S.staged_dated(staging)), "PropertyAddress")
    assert got["10"] == ("1 OAK ST, ELMTON",)
    assert got["13"] == ("2 ASH ST, ELMTON",)
    assert got["14"] == (None,) and got["15"] == (None,)


def test_preview_agrees_with_fill(staging):
    preview = {r["UniqueID"]: (r["new_address"], r["donor_id"])
               for r in S.preview_address_fill(staging).collect()}
    assert preview == {"10": ("1 OAK ST, ELMTON", "9"), "13": ("2 ASH ST, ELMTON", "11")}


def test_address_splits(staging):
    wide = S.cleaned_wide(staging)
    got = _rows(wide, "Property_Address", "Property_City", "Owner_Address", "Owner_City",
                "Owner_State")
    assert got["16"][:2] == ("3 ELM ST", "3 ELM ST")
    assert got["9"][2:] == ("1 OAK ST", " ELMTON", " TN")
    assert got["11"][2:] == ("2 ASH ST", " ELMTON", " ELMTON")
    assert got["12"][2:] == ("PO BOX 7", "PO BOX 7", "PO BOX 7")
    assert got["13"][2:] == ("A", " B", " D")


def test_recode(staging):
    got = _rows(S.cleaned_wide(staging), "SoldAsVacant")
    assert got["9"] == ("Yes",) and got["10"] == ("No",) and got["14"] == (None,)
    assert got["11"] == ("Yes",) and got["12"] == ("No",)


def test_duplicates_after_parse_and_fill(staging):
    dups = S.find_duplicate_sales(S.cleaned_wide(staging)).collect()
    # 10 matches 9 only after its date is parsed and its address filled; text
    # order puts "10" first, so 9 is the duplicate. 16 is an exact repeat.
    assert sorted((r["UniqueID"], r["row_num"]) for r in dups) == [("16", 2), ("9", 2)]


def test_dedup_partitions_the_input(staging):
    clean = S.clean_sales(staging)
    dedup = S.clean_sales_deduplicated(staging)
    dups = S.find_duplicate_sales(S.cleaned_wide(staging))
    assert clean.count() == dedup.count() + dups.count()
    assert dedup.select("UniqueID").distinct().count() == dedup.count()
    assert dedup.columns == CLEAN_SALES_COLUMNS
    assert [r[0] for r in S.removed_duplicate_ids(staging).collect()] == ["9"]


def test_steps_are_idempotent(staging):
    once = S.normalize_null_tokens(staging)
    assert sorted(once.collect()) == sorted(S.normalize_null_tokens(once).collect())
    dated = S.staged_dated(staging)
    filled = S.fill_property_address(dated)
    assert sorted(filled.collect()) == sorted(S.fill_property_address(filled).collect())
    recoded = S.recode_sold_as_vacant(once)
    assert sorted(recoded.collect()) == sorted(S.recode_sold_as_vacant(recoded).collect())


def test_fill_keeps_rows_and_values(spark):
    staged = S.staged_dated(read_table(spark, source_dir("odd"), "sales_staging"))
    filled = S.fill_property_address(staged)
    assert filled.count() == staged.count()
    before = staged.where(F.col("PropertyAddress").isNotNull()) \
        .groupBy("UniqueID", "PropertyAddress").count()
    after = filled.groupBy("UniqueID", "PropertyAddress").count()
    assert before.join(after, ["UniqueID", "PropertyAddress", "count"], "left_anti").count() == 0


def test_no_y_or_n_after_recode(spark):
    values = [r[0] for r in S.run_vacant_flag_values(spark, source_dir("odd")).collect()]
    assert not {"Y", "y", "N", "n"} & set(values)


def test_results_do_not_depend_on_partitioning(spark):
    staging = read_table(spark, source_dir("sf0.01"), "sales_staging")
    one = sorted(S.clean_sales_deduplicated(staging.coalesce(1)).collect())
    many = sorted(S.clean_sales_deduplicated(staging.repartition(13)).collect())
    assert one == many


def test_exact_median_against_python(spark):
    rows = [("a", v) for v in [5, 1, 3, 3, 10, 2]] + [("b", 7)] + [("c", v) for v in [1, 2]]
    df = spark.createDataFrame(rows, "k string, price bigint")
    got = {r["k"]: r["median"] for r in exact_median(df, ["k"], "price").collect()}
    want = {k: statistics.median([v for kk, v in rows if kk == k]) for k in "abc"}
    assert got == want


def test_approximate_median_within_rank_error(spark):
    folder = source_dir("sf0.01")
    approx = {r["Property_City"]: (r["n"], r["approx_median_price"])
              for r in R.run_approx_median_sale_price_by_city(spark, folder).collect()}
    dedup = S.clean_sales_deduplicated(read_table(spark, folder, "sales_staging"))
    prices = dedup.select("Property_City", R.sale_price().alias("p")).where(
        "Property_City IS NOT NULL AND p IS NOT NULL").collect()
    for city, (n, median) in approx.items():
        values = sorted(r["p"] for r in prices if r["Property_City"] == city)
        assert n == len(values)
        target = -(-n // 2)
        positions = [i + 1 for i, v in enumerate(values) if v == median]
        assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_approximate_owner_counts_within_error(spark):
    folder = source_dir("sf0.01")
    clean = S.clean_sales(read_table(spark, folder, "sales_staging"))
    exact = {r[0]: r[1] for r in clean.where("Property_City IS NOT NULL")
             .groupBy("Property_City").agg(F.count_distinct("OwnerName")).collect()}
    for r in R.approx_distinct_owners(clean).collect():
        truth = exact[r["Property_City"]]
        allowed = 2 if truth < 40 else 0.05 * truth
        assert abs(r["approx_owners"] - truth) <= allowed

"""Assessment studies and outbreak waves on small made-up tables worked out by hand."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from statistics import median

import pytest

from panelwash.plans import assessments as A
from panelwash.plans.panel_trends import epidemic_waves
from panelwash.sources.schemas import CASE_REPORT_SCHEMA
from panelwash.sources.tables import own_locations
from test_known_answers import table

SALES = ("UniqueID string, ParcelID string, Property_City string, LandUse string, SaleDate date, SalePrice bigint, "
         "LandValue bigint, BuildingValue bigint")


def sale(name, parcel, sold, price, assessed, city="A"):
    return name, parcel, city, "HOME", sold, price, assessed, 0 if assessed is not None else None


def test_ratio_study_of_one_city(spark):
    """Ratios 0.5, 1 and 2; the sales without a market price or an assessment don't count."""
    when = date(2015, 1, 1)
    rows = [sale("1", "p", when, 200, 100), sale("2", "q", when, 100, 100), sale("3", "r", when, 50, 100), sale("4", "r", when, 9, 100),
            sale("5", "r", when, 1001, 100), sale("6", "s", when, None, 100), sale("7", "s", when, 100, None), sale("8", "s", when, 5, 0, "B")]
    got = [tuple(r) for r in A.assessment_ratio_study(spark.createDataFrame(rows, SALES)).collect()]
    assert got == [("A", 3, 1.0, pytest.approx(50), pytest.approx((3.5 / 3) / (300 / 350)))]


def test_comparables_are_the_nearest_recent_sales_of_other_parcels(spark):
    day = date(2016, 6, 1)
    rows = [
        sale("s", "own", day, 1, 100), sale("o", "own", day - timedelta(5), 100, 100),
        # Same distance: the later sale wins, then the smaller id.
        *[sale(f"c{i}", f"c{i}", day - timedelta(days), price, value) for i, (days, price, value) in enumerate(
            [(365, 100, 100), (1, 220, 110), (2, 270, 90), (3, 440, 110), (3, 450, 90), (4, 990, 110)])],
        sale("late", "x", day, 100, 100), sale("old", "y", day - timedelta(366), 100, 100), sale("odd", "z", day - timedelta(9), 9, 100),
        sale("none", "z", day, None, 7, "B"), sale("bare", "z", day, 5, None)]
    got = {r["UniqueID"]: tuple(r)[1:] for r in A.comparable_sales(spark.createDataFrame(rows, SALES)).collect()}
    assert got["s"] == (1, 5, pytest.approx(300))
    assert got["none"] == (None, 0, None) and "bare" not in got and len(got) == len(rows) - 1


def test_comparables_where_one_parcel_has_most_sales(spark):
    rng = random.Random(3)
    rows = [sale(f"{i:03}", "hot" if i % 3 else f"p{i % 20}", date(2015, 1, 1) + timedelta(rng.randint(0, 800)),
                 rng.randint(50, 200), rng.choice([100, 100, rng.randint(90, 110)])) for i in range(400)]
    got = {r["UniqueID"]: tuple(r)[2:] for r in A.comparable_sales(spark.createDataFrame(rows, SALES)).collect()}
    for name, parcel, _, _, sold, _, value, _ in rows:
        near = sorted((abs(r[6] - value), -r[4].toordinal(), r[0], r[5] / r[6]) for r in rows
                      if r[1] != parcel and 1 <= (sold - r[4]).days <= 365)[:5]
        ratios = [r[3] for r in near]
        assert got[name] == (len(near), pytest.approx(median(ratios) * value) if ratios else None)


def test_comparables_in_a_large_market_take_few_rows_per_sale(spark):
    """Sales of six years; those of the first months have few recent ones before them."""
    rng = random.Random(5)
    rows = [sale(f"{i:04}", f"p{rng.randint(0, 1500)}", date(2013, 1, 1) + timedelta(rng.randint(0, 2190)),
                 rng.randint(50, 400), rng.randint(100, 300)) for i in range(3000)]
    earlier = own_locations()
    got = {r["UniqueID"]: tuple(r)[2:] for r in A.comparable_sales(spark.createDataFrame(rows, SALES)).collect()}
    written = sum(spark.read.parquet(path).count() for path in own_locations() - earlier)
    assert written < 10 * len(rows)
    for name, parcel, _, _, sold, _, value, _ in rows:
        near = sorted((abs(r[6] - value), -r[4].toordinal(), r[0], r[5] / r[6]) for r in rows
                      if r[1] != parcel and 1 <= (sold - r[4]).days <= 365)[:5]
        ratios = [r[3] for r in near]
        assert got[name] == (len(near), pytest.approx(median(ratios) * value) if ratios else None)
    subjects = A._assessed(spark.createDataFrame(rows, SALES)).selectExpr("*", "datediff(SaleDate, DATE'1970-01-01') AS day")
    settled = A._nearest_by_value(subjects).where("settled").count()
    assert 0.9 * len(rows) < settled < len(rows)


def test_waves_part_at_the_lowest_day(spark):
    """Weekly reports, so that each day's average is its own count. The equal value 63 days on is a peak of its own."""
    start = datetime(2021, 1, 1)
    counts = [0, 7, 3, 1, 1, 2, 2, 2, 2, 2, 7, None, 5]
    rows = [{"location": "a", "date": start + timedelta(7 * i), "new_cases": n, "new_deaths": 1 if i < 4 else None} for i, n in enumerate(counts)]
    rows.append({"location": "flat", "date": start, "new_cases": 0})
    got = [tuple(r) for r in epidemic_waves(table(spark, CASE_REPORT_SCHEMA, rows)).orderBy("wave").collect()]

    def week(i):
        return start + timedelta(7 * i)

    assert got == [("a", 1, week(0), week(1), week(3), 7.0, 11, 4, pytest.approx(400 / 11)), ("a", 2, week(4), week(10), week(12), 7.0, 23, None, None)]

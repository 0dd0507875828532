"""Reports on small made-up tables whose answers can be worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import types as T

from panelwash.plans import panel as P
from panelwash.plans import panel_trends, sales_reports
from panelwash.sources.schemas import CASE_REPORT_SCHEMA, CLEAN_SALES_COLUMNS, DOSE_REPORT_SCHEMA

CLEAN_SALES_SCHEMA = T.StructType([
    T.StructField(c, T.DateType() if c == "SaleDate" else T.StringType()) for c in CLEAN_SALES_COLUMNS])


def table(spark, schema, rows):
    """Rows given as the columns they fill; the others are NULL."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def day(number):
    return datetime(2021, 1, 1) + timedelta(days=number - 1)


def test_longest_reproduction_spell(spark):
    rates = {"tied": {1: 1.5, 2: 1.1, 3: None, 5: 1.2, 6: 1.3, 7: 1.0}, "gap": {1: 1.1, 3: 1.1}, "low": {1: 0.9}}
    cases = table(spark, CASE_REPORT_SCHEMA, [
        {"location": place, "date": day(d), "reproduction_rate": rate} for place in rates for d, rate in rates[place].items()])
    got = panel_trends.reproduction_spells(cases).select("location", "start_date", "end_date", "days").collect()
    assert sorted(map(tuple, got)) == [("gap", day(1), day(1), 1), ("tied", day(1), day(2), 2)]


def test_half_coverage_and_the_deaths_around_it(spark):
    half_day = 120
    deaths = {half_day - 91: 1000, half_day - 90: 5, half_day - 1: 7, half_day: 11, half_day + 89: 13, half_day + 90: 1000}
    cases = [{"location": "A", "continent": "Asia", "date": day(d), "population": 100, "new_deaths": n} for d, n in deaths.items()]
    # B has no first dose date and no deaths; a continent's own row and one without a continent don't count.
    cases += [{"location": place, "continent": continent, "date": day(5), "population": 100}
              for place, continent in (("B", "Asia"), ("europe", "Europe"), ("World", None))]
    doses = [{"location": "A", "date": day(half_day - 1), "people_fully_vaccinated": 49},
             {"location": "A", "date": day(half_day), "people_fully_vaccinated": 50},
             {"location": "A", "date": day(half_day + 89), "people_fully_vaccinated": 90}]
    doses += [{"location": place, "date": day(5), "people_fully_vaccinated": 80} for place in ("B", "europe", "World")]
    cases, doses = table(spark, CASE_REPORT_SCHEMA, cases), table(spark, DOSE_REPORT_SCHEMA, doses)
    first = spark.createDataFrame([("A", day(20))], "location string, first_dose_date timestamp_ntz")
    half = P.days_to_half_coverage(P.joined_panel(cases, doses), first)
    assert sorted(map(tuple, half.select("location", "half_coverage_date", "population", "days_since_first_dose").collect())) == [
        ("A", day(half_day), 100, half_day - 20), ("B", day(5), 100, None)]
    around = P.deaths_around_half_coverage(cases, half).select(
        "location", "deaths_before", "deaths_after", "before_per_million", "after_per_million")
    assert sorted(map(tuple, around.collect())) == [("A", 12, 24, 120_000.0, 240_000.0), ("B", None, None, None, None)]


def test_sale_history_and_growth_between_sales(spark):
    early, late = date(2014, 1, 1), date(2015, 1, 1)
    sales = [("2", "P1", early, "$200"), ("1", "P1", early, "100"), ("3", "P1", late, "$1,000"), ("4", "P1", late, "n/a"),
             ("5", "P1", None, "100"), ("6", "P2", None, "100"), ("7", None, early, "100"), ("8", "P3", early, "0"), ("9", "P3", late, "5")]
    clean = table(spark, CLEAN_SALES_SCHEMA, [
        dict(zip(("UniqueID", "ParcelID", "SaleDate", "SalePrice"), sale)) for sale in sales])
    history = sales_reports.parcel_sale_history(clean).select("ParcelID", "sales", "sale_dates").collect()
    assert sorted(map(tuple, history)) == [
        ("P1", 5, "2014-01-01;2014-01-01;2015-01-01;2015-01-01"), ("P2", 1, None), ("P3", 2, "2014-01-01;2015-01-01")]
    growth = {r["UniqueID"]: r for r in sales_reports.repeat_sale_appreciation(clean).collect()}
    assert set(growth) == {"2", "3"}
    assert growth["2"]["annual_growth"] is None and growth["2"]["previous_price"] == 100
    assert growth["3"]["previous_price"] == 200
    assert growth["3"]["annual_growth"] == pytest.approx(5 ** (365.25 / 365) - 1)

"""Panel and price studies on small made-up tables worked out by hand, and their laws on larger ones."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from conftest import source_dir
from panelwash.plans import panel_studies as S
from panelwash.plans import price_index
from panelwash.plans.panel import current_cases, current_doses
from panelwash.sources.schemas import CASE_REPORT_SCHEMA, DOSE_REPORT_SCHEMA
from test_known_answers import table


def day(month, n, hour=0):
    return datetime(2021, month, n, hour)


def report(place, when, arrived, cases, continent="Asia"):
    return {"location": place, "date": when, "reported_at": arrived, "new_cases": cases, "continent": continent}


def test_restated_totals_compare_with_what_was_known_a_week_after_month_end(spark):
    reports = table(spark, CASE_REPORT_SCHEMA, [
        report("a", day(1, 5), day(1, 6), 10), report("a", day(1, 5), day(2, 7, 23), 20), report("a", day(1, 5), day(2, 8), 30),
        report("b", day(1, 31), day(2, 9), 5), report("a", day(2, 1), day(4, 1), 7), report("b", day(3, 1), day(3, 2), 0),
        report("b", day(3, 1), day(5, 2), 4), report("c", day(1, 5), day(1, 6), 50, None)])
    got = {r["month"]: tuple(r)[2:] for r in S.restated_monthly_cases(reports).collect()}
    assert got == {date(2021, 1, 1): (20, 35, 75.0), date(2021, 2, 1): (None, 7, None), date(2021, 3, 1): (0, 4, None)}


def test_death_rate_drivers_share_mean_ranks(spark):
    """Ranks of density 1, 2.5, 2.5, 4 against ranks of deaths 1, 2, 3, 4."""
    cases = table(spark, CASE_REPORT_SCHEMA, [
        {"location": p, "date": day(1, 1), "continent": "Asia", "total_deaths_per_million": rate}
        for p, rate in zip("abcd", (1.0, 2.0, 3.0, 9.0))] + [{"location": "World", "date": day(1, 1), "total_deaths_per_million": 99.0}])
    doses = table(spark, DOSE_REPORT_SCHEMA, [
        {"location": p, "date": day(1, n), "population_density": value, "median_age": 30.0, "gdp_per_capita": float("nan")}
        for p, n, value in (("a", 1, 5.0), ("a", 2, None), ("b", 1, 9.0), ("b", 2, 7.0), ("c", 1, 7.0), ("d", 1, 8.0), ("World", 1, 1.0))])
    got = {r["attribute"]: tuple(r)[1:] for r in S.death_rate_drivers(cases, doses).collect()}
    assert len(got) == 14
    assert got["population_density"] == (4, pytest.approx(4.5 / math.sqrt(4.5 * 5)))
    assert got["median_age"] == (4, None) and got["gdp_per_capita"] == (0, None)


def test_corrected_series_keeps_its_laws(spark):
    made = table(spark, CASE_REPORT_SCHEMA, [
        {"location": "a", "date": day(1, n), "total_cases": total} for n, total in ((1, 5), (2, 9), (4, None), (5, 7), (9, 8))])
    assert [tuple(r)[2:] for r in S.corrected_case_series(made).orderBy("date").collect()] == [(5, 5, 5), (9, 7, 2), (7, 7, 0), (8, 8, 1)]
    series = S.corrected_case_series(current_cases(spark, source_dir("sf0.01"))).cache()
    assert series.where("corrected_total > reported_total").isEmpty()
    totals = series.groupBy("location").agg(
        F.sum("corrected_new").alias("sum"), F.max_by("reported_total", "date").alias("last"),
        F.min(F.when(F.col("corrected_new") != F.col("corrected_total"), F.col("corrected_new"))).alias("smallest"))
    assert totals.where("sum != last OR smallest < 0").isEmpty()


def test_gap_free_panel_carries_values_forward(spark):
    cases = table(spark, CASE_REPORT_SCHEMA, [
        {"location": "a", "date": day(1, 2), "total_cases": 5}, {"location": "a", "date": day(1, 5), "population": 50, "total_deaths": 1}])
    doses = table(spark, DOSE_REPORT_SCHEMA, [
        {"location": "a", "date": day(1, n), "people_fully_vaccinated": v} for n, v in ((1, 10), (4, 25), (9, 99))])
    assert [tuple(r)[1:] for r in S.gap_free_panel(cases, doses).orderBy("date").collect()] == [
        (day(1, 2), True, None, 5, None, 10, None), (day(1, 3), False, None, 5, None, 10, None),
        (day(1, 4), False, None, 5, None, 25, None), (day(1, 5), True, 50, 5, 1, 25, 50.0)]
    panel = S.gap_free_panel(current_cases(spark, source_dir("sf0.01")), current_doses(spark, source_dir("sf0.01")))
    counts = panel.groupBy("location").agg(
        F.count("*").alias("n"), F.count_distinct("date").alias("days"), F.datediff(F.max("date"), F.min("date")).alias("span"))
    assert counts.where("n != days OR n != span + 1").isEmpty()


def test_price_index_fits_linked_years(spark):
    """Prices double from 2014 to 2015 and again to 2016; 2018 and 2019 are linked to each other only."""
    rows = [(2014, 2015, 100, 200), (2014, 2016, 100, 400), (2015, 2016, 50, 100), (2018, 2019, 10, 30), (2016, 2016, 100, 900)]
    sales = spark.createDataFrame(
        [(date(a, 1, 1), date(b, 6, 1), p, q, 0.1) for a, b, p, q in rows] + [(date(2013, 1, 1), date(2013, 1, 1), 1, 9, None)],
        "previous_date date, sale_date date, previous_price bigint, price bigint, annual_growth double")
    got = {r["year"]: (r["price_index"] and round(r["price_index"], 6), r["resales"]) for r in price_index.repeat_sale_price_index(sales).collect()}
    assert got == {2014: (100.0, 0), 2015: (200.0, 1), 2016: (400.0, 3), 2018: (None, 0), 2019: (None, 1)}
    assert price_index.repeat_sale_price_index(sales.limit(0)).count() == 0


def test_price_index_weighs_every_resale_the_same():
    """Of three direct moves, one disagrees: the level is their mean."""
    levels = price_index.yearly_levels([(2014, 2015, 3, 0.1 + 0.1 + 0.4)])
    assert levels == {2014: 0.0, 2015: pytest.approx(0.2)}

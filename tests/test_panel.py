"""Panel analyses on a small made-up panel with known answers, and result order."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from conftest import source_dir
from panelwash.plans import panel as P
from panelwash.plans import panel_quality as Q
from panelwash.plans import panel_trends as T

D1, D2, D3, D4 = (datetime(2021, 1, d) for d in (1, 2, 3, 4))
ARRIVED = datetime(2021, 2, 1)
EARLIER = datetime(2021, 1, 20)

CASE_COLUMNS = ("location string, continent string, date timestamp_ntz, population bigint, "
                "total_cases bigint, new_cases bigint, total_deaths bigint, new_deaths bigint, "
                "reported_at timestamp_ntz")
DOSE_COLUMNS = ("location string, date timestamp_ntz, new_vaccinations bigint, "
                "people_fully_vaccinated bigint, total_vaccinations bigint, reported_at timestamp_ntz")

# A made-up panel: NULL and zero divisors, a rounding tie, a negative
# correction, a NULL population and a world total row among countries.
CASES = [
    ("Alpha", "North", D1, 1000, None, None, None, None, ARRIVED),
    ("Alpha", "North", D2, 1000, 0, 0, 0, 0, ARRIVED),
    ("Alpha", "North", D3, 1000, 30, 30, 1, 1, ARRIVED),
    ("Alpha", "North", D4, 1000, 25, -5, 1, 0, ARRIVED),
    ("Beta", "North", D1, 100000, 20000, 20000, 201, 201, ARRIVED),
    ("Gamma", "South", D1, None, 5, 5, None, None, ARRIVED),
    ("World", None, D1, 101000, 20005, 20005, 201, 201, ARRIVED),
    # Superseded report and an exact repeat: only the latest report counts.
    ("Beta", "North", D1, 100000, 99999, 99999, 9, 9, EARLIER),
    ("Beta", "North", D1, 100000, 20000, 20000, 201, 201, ARRIVED),
]
DOSES = [
    ("Alpha", D1, None, None, None, ARRIVED),
    ("Alpha", D2, 1200, 100, 1200, ARRIVED),
    ("Alpha", D3, None, 400, None, ARRIVED),
    ("Alpha", D4, -100, None, 1100, ARRIVED),
]


@pytest.fixture(scope="module")
def cases(spark):
    return P.current_reports(spark.createDataFrame(CASES, CASE_COLUMNS))


@pytest.fixture(scope="module")
def doses(spark):
    return P.current_reports(spark.createDataFrame(DOSES, DOSE_COLUMNS))


def _by(rows, *cols):
    return [tuple(r[c] for c in cols) for r in rows]


def test_current_reports_keep_latest(cases):
    assert cases.count() == 7
    beta = cases.where("location = 'Beta'").collect()
    assert _by(beta, "total_cases", "reported_at") == [(20000, ARRIVED)]


def test_fatality_rate_series_values_and_order(cases):
    rows = P.fatality_rate_series(cases, "%ALPHA%").collect()
    assert _by(rows, "date", "death_percent") == [(D1, None), (D2, None), (D3, 3.33), (D4, 4.0)]
    beta = P.fatality_rate_series(cases, "beta").collect()
    assert beta[0]["death_percent"] == 1.01


def test_ranked_infection_rate_keeps_totals_and_puts_nulls_last(cases):
    rows = P.ranked_infection_rate(cases).collect()
    assert _by(rows, "rank", "location") == [(1, "Beta"), (2, "World"), (3, "Alpha"), (4, "Gamma")]


def test_continent_totals_and_global_rate(cases):
    assert sorted(_by(P.cases_by_continent(cases).collect(), "continent", "total_cases")) == [
        ("North", 20025), ("South", 5)]
    row = P.global_fatality_rate(cases).collect()[0]
    assert (row["total_cases"], row["total_deaths"]) == (20030, 202)


def test_global_rate_is_one_row_on_empty_input(cases):
    rows = P.global_fatality_rate(cases.where("false")).collect()
    assert len(rows) == 1 and rows[0]["total_cases"] is None and rows[0]["death_percentage"] is None


def test_rolling_doses_skip_nulls_and_count_corrections(cases, doses):
    rows = P.rolling_doses(P.joined_panel(cases, doses)).orderBy("date").collect()
    assert _by(rows, "rolling_count_vaccinated") == [(None,), (1200,), (1200,), (1100,)]


def test_dose_coverage_peak_is_not_the_sum(cases, doses):
    cov = P.dose_coverage(P.rolling_doses(P.joined_panel(cases, doses))).collect()
    assert _by(cov, "location", "total_vaccinated", "percentage_vaccinated") == [
        ("Alpha", 1200, 120.0)]
    flagged = P.coverage_bound_check(
        P.dose_coverage(P.rolling_doses(P.joined_panel(cases, doses)))).collect()
    assert [r["location"] for r in flagged] == ["Alpha"]


def test_full_coverage_peak_is_not_the_last_value(cases, doses):
    rows = P.full_coverage(P.joined_panel(cases, doses)).collect()
    assert _by(rows, "count_of_fully_vaccinated", "vaccinated_percentage") == [(400, 40.0)]


def test_peak_deaths_exclude_totals_ignoring_case(cases):
    names = {r["location"] for r in P.peak_deaths_by_location(cases, ["world"]).collect()}
    assert names == {"Alpha", "Beta", "Gamma"}


def test_sorted_outputs_are_sorted(spark):
    folder = source_dir("sf0.01")
    ranks = [r["rank"] for r in P.run_ranked_infection_rate(spark, folder).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    series = P.run_fatality_rate_series(spark, folder).select("location", "date").collect()
    assert series == sorted(series)
    shares = [r[0] for r in P.run_dose_coverage(spark, folder)
              .select("percentage_vaccinated").collect()]
    present = [s for s in shares if s is not None]
    assert present == sorted(present, reverse=True)
    assert shares[len(present):] == [None] * (len(shares) - len(present))


def test_quality_checks_on_made_up_panel(cases):
    neg = Q.negative_corrections(cases).collect()
    assert _by(neg, "location", "date") == [("Alpha", D4)]
    gaps = {r["location"]: r["missing_days"] for r in Q.panel_gaps(cases).collect()}
    assert gaps["Alpha"] == 0
    mismatch = Q.cumulative_mismatch(cases).collect()
    assert mismatch == []


def test_seven_day_average_skips_missing_values(cases):
    rows = T.seven_day_average_cases(cases).where("location = 'Alpha'").orderBy("date").collect()
    assert _by(rows, "days_in_window", "avg_new_cases_7d") == [
        (0, None), (1, 0.0), (2, 15.0), (3, 25 / 3)]


def test_current_reports_plan_limits_before_the_shuffle(spark):
    folder = source_dir("sf0.001")
    plan = P.current_cases(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_approximate_quantiles_within_rank_error(spark):
    folder = source_dir("sf0.01")
    cases = P.current_cases(spark, folder)
    rows = cases.where("continent IS NOT NULL AND new_cases_per_million IS NOT NULL") \
        .select("continent", "new_cases_per_million").collect()
    for r in T.run_approx_case_rate_quantiles(spark, folder).collect():
        values = sorted(x["new_cases_per_million"] for x in rows if x["continent"] == r["continent"])
        assert r["n"] == len(values)
        for q, got in ((0.5, r["approx_median"]), (0.9, r["approx_p90"])):
            target = math.ceil(q * len(values))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(values)

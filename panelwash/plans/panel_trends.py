"""Trends over the current panel: smoothing, growth, peaks, spells, rankings and lags.

Per-location windows run over current rows, at most one per calendar day, so a
window partition is bounded by the length of the series whatever the report
volume. Ranks per continent use ``rank() <= k``, which Spark pre-filters in
every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwash.functions import calendar_day, month_start
from panelwash.functions import not_in_ignore_case, percent
from panelwash.plans.panel import (
    CONTINENT_NAMES,
    CURRENT_CASES_SQL,
    CURRENT_DOSES_SQL,
    JOINED_SQL,
    current_cases,
    current_doses,
    joined_panel,
)

# Accuracy of approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def seven_day_average_cases(cases: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-calendar-day mean of new cases; missing days are not zeros."""
    w = (Window.partitionBy("location").orderBy(calendar_day("date"))
         .rangeBetween(-(days - 1), Window.currentRow))
    return cases.select(
        "location", "date",
        F.count("new_cases").over(w).alias("days_in_window"),
        F.avg("new_cases").over(w).alias("avg_new_cases_7d"),
    )


def epidemic_waves(cases: DataFrame, apart: int = 60) -> DataFrame:
    """Each location's outbreak cut into waves, one around every peak of the 7-day average.

    A peak tops the ``apart`` days before it and is matched by none of those after it. Waves part
    at the lowest day between their peaks. Everything runs in windows over a location's days,
    so the reports are shuffled once.
    """
    place = Window.partitionBy("location")
    by_day = place.orderBy(calendar_day("date"))
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    average = F.avg("new_cases").over(by_day.rangeBetween(-6, Window.currentRow))
    days = cases.select("location", "date", "new_cases", "new_deaths", average.alias("level")).where("level IS NOT NULL")

    earlier, later = F.max("level").over(by_day.rangeBetween(-apart, -1)), F.max("level").over(by_day.rangeBetween(1, apart))
    peak = (F.col("level") > 0) & F.coalesce(F.col("level") > earlier, F.lit(True)) & F.coalesce(F.col("level") >= later, F.lit(True))
    days = days.withColumn("is_peak", peak)
    days = days.withColumn("peaks_before", F.coalesce(F.count_if("is_peak").over(before), F.lit(0)))
    # The days after a peak, up to the next one.
    climb = Window.partitionBy("location", "peaks_before")
    lowest = F.min_by("date", F.struct("level", -calendar_day("date"))).over(climb)
    starts = F.when(F.col("peaks_before") == 0, F.min("date").over(place)).when(F.max("is_peak").over(climb), lowest)
    days = days.withColumn("start", starts).withColumn("wave", F.count_if(F.col("date") == F.col("start")).over(so_far))
    waves = days.groupBy("location", "wave").agg(
        F.min("date").alias("start_date"), F.max(F.when(F.col("is_peak"), F.col("date"))).alias("peak_date"),
        F.max("date").alias("end_date"), F.max(F.when(F.col("is_peak"), F.col("level"))).alias("peak_avg"),
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    # A location without a peak has no wave.
    return waves.where("peak_date IS NOT NULL").withColumn("fatality_percent", F.try_divide(
        F.col("new_deaths").cast("double"), F.col("new_cases").cast("double")) * 100)


def week_over_week_growth(cases: DataFrame) -> DataFrame:
    """Weekly (Monday to Sunday) new cases per location and growth over the week before."""
    weekly = (
        cases.groupBy("location", F.trunc(F.col("date").cast("date"), "week").alias("week_start"))
        .agg(F.sum("new_cases").alias("weekly_new_cases"))
    )
    w = Window.partitionBy("location").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_cases = F.lag("weekly_new_cases").over(w)
    return (
        weekly.withColumn(
            "previous_week_cases",
            F.when(prev_week == F.date_sub("week_start", 7), prev_cases),
        )
        .withColumn(
            "growth",
            F.try_divide(F.col("weekly_new_cases").cast("double"),
                         F.col("previous_week_cases").cast("double")) - 1,
        )
    )


def monthly_continent_summary(cases: DataFrame) -> DataFrame:
    """Monthly new cases, new deaths, reporting locations and fatality per continent."""
    rows = cases.where(F.col("continent").isNotNull())
    return (
        rows.groupBy("continent", month_start("date").alias("month"))
        .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
             F.count_distinct("location").alias("locations"))
        .withColumn(
            "fatality_percent",
            F.try_divide(F.col("new_deaths").cast("double"), F.col("new_cases").cast("double")) * 100.0,
        )
    )


def _highest_first(measure: str, integer: bool = False):
    """A struct whose minimum is the row with the largest ``measure`` and, among
    equal values, the earliest date (NULL measures give NULL and are skipped).
    Integer values are negated in decimal arithmetic, so none can overflow."""
    value = F.col(measure)
    negated = -value.cast("decimal(38,0)") if integer else -value
    return F.when(value.isNotNull(), F.struct(negated.alias("neg"), F.col("date").alias("day")))


def peak_new_cases_day(cases: DataFrame) -> DataFrame:
    """Per location, the largest daily new case count and the first day it occurred.

    One aggregation with map-side pre-aggregation: the minimum of (negated
    count, date) is the peak and its earliest day.
    """
    best = F.min(_highest_first("new_cases", integer=True)).alias("__best")
    return cases.groupBy("location").agg(best).select(
        "location",
        (-F.col("__best.neg")).cast("bigint").alias("max_new_cases"),
        F.col("__best.day").alias("peak_date"),
    )


def hospital_load_peaks(cases: DataFrame) -> DataFrame:
    """Per location with hospital data: peak occupancy per million, its first day, peak ICU."""
    return (
        cases.groupBy("location")
        .agg(F.min(_highest_first("hosp_patients_per_million")).alias("__best"),
             F.max("icu_patients_per_million").alias("peak_icu_per_million"))
        .where(F.col("__best").isNotNull())
        .select(
            "location",
            (F.lit(0.0) - F.col("__best.neg")).alias("peak_hosp_per_million"),
            F.col("__best.day").alias("peak_date"),
            "peak_icu_per_million",
        )
    )


def top_locations_per_continent(cases: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` countries with the highest peak deaths per million in each continent;
    equal values share a rank, so ties can give more than ``k`` rows."""
    peaks = (
        cases.where(F.col("continent").isNotNull())
        .groupBy("continent", "location")
        .agg(F.max("total_deaths_per_million").alias("deaths_per_million"))
        .where(F.col("deaths_per_million").isNotNull())
    )
    w = Window.partitionBy("continent").orderBy(F.col("deaths_per_million").desc())
    return peaks.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k) \
        .withColumn("rank", F.col("rank").cast("int"))


def reproduction_spells(cases: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Per location, the longest run of consecutive days with reproduction rate above
    ``threshold`` (earliest on ties). Consecutive days share ``day - row_number``."""
    above = cases.where(F.col("reproduction_rate") > threshold).select(
        "location", "date", calendar_day("date").alias("__day"))
    w = Window.partitionBy("location").orderBy("__day")
    islands = above.withColumn("__island", F.col("__day") - F.row_number().over(w))
    spells = (
        islands.groupBy("location", "__island")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
             F.count(F.lit(1)).alias("days"))
    )
    # The longest spell, earliest on ties, is the minimum of (-days, start).
    best = F.min(F.struct((-F.col("days")).alias("neg"), "start_date", "end_date")).alias("__best")
    return spells.groupBy("location").agg(best).select(
        "location", F.col("__best.start_date").alias("start_date"),
        F.col("__best.end_date").alias("end_date"), (-F.col("__best.neg")).alias("days"))


def case_death_lag_correlation(cases: DataFrame, lag_days: int = 14) -> DataFrame:
    """Per location: Pearson correlation of new cases with new deaths ``lag_days`` later.

    An equi-join of the panel with itself shifted by the lag; NULL with fewer
    than three pairs or a constant series. The coefficient is the population
    covariance over the product of population deviations, divided with
    ``try_divide`` because ``corr`` raises on a constant series under ANSI mode.
    """
    x = cases.where(F.col("new_cases").isNotNull()).select(
        "location", (calendar_day("date") + lag_days).alias("__day"), F.col("new_cases").alias("x"))
    y = cases.where(F.col("new_deaths").isNotNull()).select(
        "location", calendar_day("date").alias("__day"), F.col("new_deaths").alias("y"))
    pairs = x.join(y, ["location", "__day"], "inner")
    return (
        pairs.groupBy("location")
        .agg(F.count(F.lit(1)).alias("pairs"),
             F.try_divide(F.covar_pop("x", "y"),
                          F.stddev_pop("x") * F.stddev_pop("y")).alias("__r"),
             F.min("x").alias("__x0"), F.max("x").alias("__x1"),
             F.min("y").alias("__y0"), F.max("y").alias("__y1"))
        .select(
            "location", "pairs",
            F.when((F.col("pairs") >= 3) & (F.col("__x0") < F.col("__x1"))
                   & (F.col("__y0") < F.col("__y1")), F.col("__r")).alias("correlation"),
        )
    )


def test_positivity_by_month(doses: DataFrame) -> DataFrame:
    """Monthly tests and mean positivity per location over days with either reported."""
    rows = doses.where(F.col("new_tests").isNotNull() | F.col("positive_rate").isNotNull())
    return (
        rows.groupBy("location", month_start("date").alias("month"))
        .agg(F.sum("new_tests").alias("tests"), F.avg("positive_rate").alias("mean_positive_rate"),
             F.count(F.lit(1)).alias("report_days"))
    )


def approx_case_rate_quantiles(cases: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of daily new cases per million per continent."""
    rows = cases.where(F.col("continent").isNotNull() & F.col("new_cases_per_million").isNotNull())
    q = F.percentile_approx("new_cases_per_million", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        rows.groupBy("continent")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select("continent", "n", F.col("__q")[0].alias("approx_median"),
                F.col("__q")[1].alias("approx_p90"))
    )


def continent_vaccination_progress(joined: DataFrame) -> DataFrame:
    """Per continent and month: countries reporting, their fully vaccinated people
    (each country's peak in the month) and that as a share of their population."""
    countries = (
        joined.where(F.col("continent").isNotNull() & not_in_ignore_case("location", CONTINENT_NAMES))
        .groupBy("continent", "location", month_start("date").alias("month"))
        .agg(F.max("people_fully_vaccinated").alias("__fully"), F.max("population").alias("__pop"))
        .where(F.col("__fully").isNotNull() & F.col("__pop").isNotNull())
    )
    return (
        countries.groupBy("continent", "month")
        .agg(F.count(F.lit(1)).alias("countries"),
             F.sum("__fully").alias("fully_vaccinated"), F.sum("__pop").alias("population"))
        .withColumn("vaccinated_share", percent("fully_vaccinated", "population"))
    )


# ---------------------------------------------------------------------------
# Runners


def run_seven_day_average_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return seven_day_average_cases(current_cases(spark, source_dir))


def run_epidemic_waves(spark: SparkSession, source_dir: str) -> DataFrame:
    return epidemic_waves(current_cases(spark, source_dir))


def run_week_over_week_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return week_over_week_growth(current_cases(spark, source_dir))


def run_monthly_continent_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_continent_summary(current_cases(spark, source_dir))


def run_peak_new_cases_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_new_cases_day(current_cases(spark, source_dir))


def run_hospital_load_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return hospital_load_peaks(current_cases(spark, source_dir))


def run_top_locations_per_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_locations_per_continent(current_cases(spark, source_dir))


def run_reproduction_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    return reproduction_spells(current_cases(spark, source_dir))


def run_case_death_lag_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_death_lag_correlation(current_cases(spark, source_dir))


def run_test_positivity_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return test_positivity_by_month(current_doses(spark, source_dir))


def run_continent_vaccination_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    return continent_vaccination_progress(
        joined_panel(current_cases(spark, source_dir), current_doses(spark, source_dir)))


def run_approx_case_rate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_case_rate_quantiles(current_cases(spark, source_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_CUR = CURRENT_CASES_SQL

SEVEN_DAY_AVERAGE_CASES_SQL = f"""
SELECT location, date,
       count(new_cases) OVER w AS days_in_window, avg(new_cases) OVER w AS avg_new_cases_7d
FROM ({_CUR})
WINDOW w AS (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

EPIDEMIC_WAVES_SQL = f"""
WITH a AS (
  SELECT location, date, new_cases, new_deaths, avg(new_cases) OVER (
    PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS level
  FROM ({_CUR}) QUALIFY level IS NOT NULL),
p AS (
  SELECT a.location, a.date, a.level, row_number() OVER (PARTITION BY a.location ORDER BY a.date) AS wave,
         lag(a.date) OVER (PARTITION BY a.location ORDER BY a.date) AS previous
  FROM a WHERE level > 0 AND NOT EXISTS (
    SELECT 1 FROM a o WHERE o.location = a.location
      AND (o.date BETWEEN a.date - INTERVAL 60 DAY AND a.date - INTERVAL 1 DAY AND o.level >= a.level
           OR o.date BETWEEN a.date + INTERVAL 1 DAY AND a.date + INTERVAL 60 DAY AND o.level > a.level))),
s AS (
  SELECT p.location, p.wave, p.date AS peak_date, p.level AS peak_avg,
         CASE WHEN previous IS NULL THEN (SELECT min(date) FROM a WHERE a.location = p.location)
              ELSE (SELECT a.date FROM a WHERE a.location = p.location AND a.date > p.previous AND a.date <= p.date
                    ORDER BY a.level, a.date DESC LIMIT 1) END AS start_date
  FROM p),
w AS (SELECT *, lead(start_date) OVER (PARTITION BY location ORDER BY wave) AS next_start FROM s)
SELECT w.location, w.wave, w.start_date, w.peak_date, max(a.date) AS end_date, w.peak_avg,
       sum(a.new_cases)::BIGINT AS new_cases, sum(a.new_deaths)::BIGINT AS new_deaths,
       sum(a.new_deaths)::DOUBLE / nullif(sum(a.new_cases), 0)::DOUBLE * 100 AS fatality_percent
FROM w JOIN a ON a.location = w.location AND a.date >= w.start_date AND (w.next_start IS NULL OR a.date < w.next_start)
GROUP BY w.location, w.wave, w.start_date, w.peak_date, w.peak_avg
"""

WEEK_OVER_WEEK_GROWTH_SQL = f"""
WITH weekly AS (
  SELECT location, date_trunc('week', date)::DATE AS week_start, sum(new_cases)::BIGINT AS weekly_new_cases
  FROM ({_CUR}) GROUP BY 1, 2)
SELECT w.location, w.week_start, w.weekly_new_cases, p.weekly_new_cases AS previous_week_cases,
       w.weekly_new_cases::DOUBLE / nullif(p.weekly_new_cases, 0)::DOUBLE - 1 AS growth
FROM weekly w LEFT JOIN weekly p ON p.location = w.location AND p.week_start = w.week_start - 7
"""

MONTHLY_CONTINENT_SUMMARY_SQL = f"""
SELECT continent, date_trunc('month', date)::DATE AS month, sum(new_cases)::BIGINT AS new_cases,
       sum(new_deaths)::BIGINT AS new_deaths, count(DISTINCT location) AS locations,
       sum(new_deaths)::DOUBLE / nullif(sum(new_cases), 0)::DOUBLE * 100.0 AS fatality_percent
FROM ({_CUR}) WHERE continent IS NOT NULL GROUP BY 1, 2
"""

PEAK_NEW_CASES_DAY_SQL = f"""
SELECT location, max(new_cases) AS max_new_cases,
       min(date) FILTER (WHERE new_cases = top) AS peak_date
FROM (SELECT *, max(new_cases) OVER (PARTITION BY location) AS top FROM ({_CUR}))
GROUP BY location
"""

HOSPITAL_LOAD_PEAKS_SQL = f"""
SELECT location, max(hosp_patients_per_million) AS peak_hosp_per_million,
       min(date) FILTER (WHERE hosp_patients_per_million = top) AS peak_date,
       max(icu_patients_per_million) AS peak_icu_per_million
FROM (SELECT *, max(hosp_patients_per_million) OVER (PARTITION BY location) AS top FROM ({_CUR}))
GROUP BY location HAVING max(hosp_patients_per_million) IS NOT NULL
"""

TOP_LOCATIONS_PER_CONTINENT_SQL = f"""
SELECT * FROM (
  SELECT continent, location, deaths_per_million,
         (rank() OVER (PARTITION BY continent ORDER BY deaths_per_million DESC))::INTEGER AS rank
  FROM (SELECT continent, location, max(total_deaths_per_million) AS deaths_per_million
        FROM ({_CUR}) WHERE continent IS NOT NULL GROUP BY 1, 2)
  WHERE deaths_per_million IS NOT NULL)
WHERE rank <= 3
"""

REPRODUCTION_SPELLS_SQL = f"""
WITH above AS (
  SELECT location, date, datediff('day', DATE '1970-01-01', date)
         - row_number() OVER (PARTITION BY location ORDER BY date) AS island
  FROM ({_CUR}) WHERE reproduction_rate > 1),
spells AS (SELECT location, island, min(date) AS start_date, max(date) AS end_date, count(*) AS days
           FROM above GROUP BY 1, 2)
SELECT location, start_date, end_date, days FROM spells
QUALIFY row_number() OVER (PARTITION BY location ORDER BY days DESC, start_date) = 1
"""

CASE_DEATH_LAG_CORRELATION_SQL = f"""
WITH cur AS ({_CUR}),
pairs AS (SELECT a.location, a.new_cases AS x, b.new_deaths AS y
          FROM cur a JOIN cur b ON a.location = b.location AND b.date = a.date + INTERVAL 14 DAY
          WHERE a.new_cases IS NOT NULL AND b.new_deaths IS NOT NULL)
SELECT location, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY location
"""

TEST_POSITIVITY_BY_MONTH_SQL = f"""
SELECT location, date_trunc('month', date)::DATE AS month, sum(new_tests)::BIGINT AS tests,
       avg(positive_rate) AS mean_positive_rate, count(*) AS report_days
FROM ({CURRENT_DOSES_SQL}) WHERE new_tests IS NOT NULL OR positive_rate IS NOT NULL GROUP BY 1, 2
"""

CONTINENT_VACCINATION_PROGRESS_SQL = f"""
WITH c AS (
  SELECT continent, location, date_trunc('month', date)::DATE AS month,
         max(people_fully_vaccinated) AS fully, max(population) AS pop
  FROM ({JOINED_SQL})
  WHERE continent IS NOT NULL
    AND lower(location) NOT IN ('north america', 'south america', 'asia', 'africa', 'europe', 'oceania')
  GROUP BY 1, 2, 3)
SELECT continent, month, count(*) AS countries, sum(fully)::BIGINT AS fully_vaccinated,
       sum(pop)::BIGINT AS population,
       sum(fully)::DOUBLE / nullif(sum(pop), 0)::DOUBLE * 100.0 AS vaccinated_share
FROM c WHERE fully IS NOT NULL AND pop IS NOT NULL GROUP BY 1, 2
"""

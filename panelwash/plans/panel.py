"""Exploration of the outbreak panel: current reports, rates, peaks, rankings,
running totals and coverage.

Every analysis reads the *current* panel: the report feeds carry many reports
per location and day, and only the one that arrived last counts. The reduction
shuffles on ``(location, date)``, which spreads even a location that holds a
large share of all reports over many tasks; a partial ``WindowGroupLimit``
drops superseded reports before the shuffle. After it a location has at most
one row per calendar day, which bounds every per-location window below.

Joins are plain equi-joins without broadcast hints: adaptive execution turns
them into broadcast joins at run time when one side's measured size is under
its threshold and keeps a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwash.functions import (
    equals_ignore_case,
    like_ignore_case,
    not_in_ignore_case,
    percent,
    ratio,
    rounded_percent,
)
from panelwash.operators.latest import latest_per_key
from panelwash.operators.numbering import number_rows
from panelwash.sources.tables import fresh_location, publish_view, read_table, write_table

# Total rows that sit among countries in the case feed: the six continents in
# the spelling the exploration used, plus the world and two groupings.
TOTAL_ROW_NAMES = (
    "Europe", "oceania", "North America", "South America", "Asia", "Africa",
    "International", "World", "European Union",
)

# The six continent names excluded from the per-country coverage results.
CONTINENT_NAMES = ("North America", "South America", "Asia", "Africa", "Europe", "Oceania")

# Continent total rows exactly as the case feed names them.
CONTINENT_ROW_NAMES = ("Africa", "Asia", "Europe", "North America", "South America", "Oceania")

PANEL_KEYS = ("location", "date")

# Names under which the exploration results are published as views.
VIEW_NAMES = {
    "fatality_rate_series": "location_death_percent",
    "infection_rate_series": "location_infected_percent",
    "peak_infection_rate": "countries_highest_infected",
    "peak_deaths_by_location": "countries_highest_death_count",
    "cases_by_continent": "continents_death_count",
    "global_fatality_rate": "global_cases",
    "full_coverage": "countries_vaccinated_percentage",
}

# ---------------------------------------------------------------------------
# Current panels


def current_reports(reports: DataFrame) -> DataFrame:
    """One row per ``(location, date)``: the report with the latest ``reported_at``."""
    return latest_per_key(reports, PANEL_KEYS, "reported_at")


def current_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_reports(read_table(spark, source_dir, "case_reports"))


def current_doses(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_reports(read_table(spark, source_dir, "dose_reports"))


def joined_panel(cases: DataFrame, doses: DataFrame) -> DataFrame:
    """Pair each current case row with the current dose row of the same location and day.

    Both inputs come out of the current-report reduction hash-partitioned on
    ``(location, date)``, so this join needs no further shuffle.
    """
    c = cases.select("location", "date", "continent", "population", "new_cases", "new_deaths")
    d = doses.select("location", "date", "new_vaccinations", "people_fully_vaccinated")
    return c.join(d, list(PANEL_KEYS), "inner")


# ---------------------------------------------------------------------------
# Rate series


def fatality_rate_series(cases: DataFrame, pattern: str) -> DataFrame:
    """Daily death percentage among confirmed cases for locations matching ``pattern``."""
    return (
        cases.where(like_ignore_case("location", pattern))
        .select(
            "location", "date", "total_cases", "new_cases", "total_deaths", "population",
            rounded_percent("total_deaths", "total_cases", 2).alias("death_percent"),
        )
        .orderBy("location", "date")
    )


def infection_rate_series(cases: DataFrame, location: str) -> DataFrame:
    """Daily share of the population infected for one location (name ignoring case)."""
    return (
        cases.where(equals_ignore_case("location", location))
        .select(
            "location", "date", "population", "total_cases",
            rounded_percent("total_cases", "population", 4).alias("infected_percentage"),
        )
        .orderBy("location", "date")
    )


# ---------------------------------------------------------------------------
# Peaks and rankings


def peak_infection_rate(cases: DataFrame) -> DataFrame:
    """Highest case count and highest infected share per (location, population)."""
    return (
        cases.groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("highest_infection_count"),
            (F.max(ratio("total_cases", "population")) * F.lit(100.0))
            .alias("infected_population_percentage"),
        )
        .orderBy(F.col("infected_population_percentage").desc_nulls_last())
    )


def ranked_infection_rate(cases: DataFrame) -> DataFrame:
    """``peak_infection_rate`` numbered 1..n by share, ties by location then population.

    The numbering is distributed: the peaks are range-partitioned on the order,
    each range is numbered locally and offset by the sizes of the ranges before it.
    """
    peaks = peak_infection_rate(cases)
    order = [
        F.col("infected_population_percentage").desc_nulls_last(),
        F.col("location").asc(),
        F.col("population").asc_nulls_first(),
    ]
    return (
        number_rows(peaks, order, "rank")
        .select("rank", "location", "population", "highest_infection_count",
                "infected_population_percentage")
        .orderBy("rank")
    )


def peak_deaths_by_location(cases: DataFrame, excluded: Sequence[str] = TOTAL_ROW_NAMES) -> DataFrame:
    """Peak cumulative deaths per location, leaving out the listed total rows."""
    return (
        cases.where(not_in_ignore_case("location", excluded))
        .groupBy("location")
        .agg(F.max("total_deaths").alias("total_death_count"))
        .orderBy(F.col("total_death_count").desc_nulls_last())
    )


def peak_deaths_per_capita(cases: DataFrame, excluded: Sequence[str] = TOTAL_ROW_NAMES) -> DataFrame:
    """Peak cumulative deaths per (location, population) and as a share of population."""
    return (
        cases.where(not_in_ignore_case("location", excluded))
        .groupBy("location", "population")
        .agg(F.max("total_deaths").alias("total_death_count"))
        .withColumn("population_death_percentage", percent("total_death_count", "population"))
        .orderBy(F.col("total_death_count").desc_nulls_last())
    )


# ---------------------------------------------------------------------------
# Totals


def totals_by_continent(cases: DataFrame, measure: str, name: str) -> DataFrame:
    """Sum of ``measure`` per continent over rows that name one, highest first."""
    return (
        cases.where(F.col("continent").isNotNull())
        .groupBy("continent")
        .agg(F.sum(measure).alias(name))
        .orderBy(F.col(name).desc_nulls_last())
    )


def cases_by_continent(cases: DataFrame) -> DataFrame:
    """Sum of daily new cases per continent, highest first."""
    return totals_by_continent(cases, "new_cases", "total_cases")


def deaths_by_continent(cases: DataFrame) -> DataFrame:
    """Sum of daily new deaths per continent, highest first."""
    return totals_by_continent(cases, "new_deaths", "total_deaths")


def global_fatality_rate(cases: DataFrame) -> DataFrame:
    """One row: new cases, new deaths and deaths per case over country rows."""
    return (
        cases.where(F.col("continent").isNotNull())
        .agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"))
        .withColumn("death_percentage", percent("total_deaths", "total_cases"))
    )


def daily_fatality_rate(cases: DataFrame) -> DataFrame:
    """Per date: new cases, new deaths and deaths per case over country rows."""
    return (
        cases.where(F.col("continent").isNotNull())
        .groupBy("date")
        .agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"))
        .withColumn("death_percentage", percent("total_deaths", "total_cases"))
        .orderBy("date")
    )


# ---------------------------------------------------------------------------
# Vaccination coverage


def rolling_doses(joined: DataFrame) -> DataFrame:
    """Running total of new doses per location by date over joined country rows.

    The frame is ``RANGE UNBOUNDED PRECEDING .. CURRENT ROW``: NULL doses are
    skipped and the total stays NULL until a first value is seen.
    """
    w = (Window.partitionBy("location").orderBy("date")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        joined.where(F.col("continent").isNotNull())
        .select(
            "continent", "location", "date", "population", "new_vaccinations",
            F.sum("new_vaccinations").over(w).alias("rolling_count_vaccinated"),
        )
    )


def dose_coverage(rolling: DataFrame, excluded: Sequence[str] = CONTINENT_NAMES) -> DataFrame:
    """Peak running dose total per country and its unrounded share of population.

    Doses are not people, so shares above 100 are expected; see ``coverage_bound_check``.
    The grouping keys start with ``location``, so it reuses the window's partitioning.
    """
    return (
        rolling.where(not_in_ignore_case("location", excluded))
        .groupBy("location", "continent", "population")
        .agg(F.max("rolling_count_vaccinated").alias("total_vaccinated"))
        .select(
            "location", "population", "total_vaccinated",
            percent("total_vaccinated", "population").alias("percentage_vaccinated"),
        )
        .orderBy(F.col("percentage_vaccinated").desc_nulls_last())
    )


def coverage_bound_check(coverage: DataFrame, share: str = "percentage_vaccinated",
                         bound: float = 100.0) -> DataFrame:
    """Rows whose share exceeds ``bound`` (strictly): impossible coverage, faulty counts."""
    return coverage.where(F.col(share) > F.lit(bound))


def full_coverage(joined: DataFrame, excluded: Sequence[str] = CONTINENT_NAMES) -> DataFrame:
    """Peak fully vaccinated count per country and its share of population to 2 places."""
    return (
        joined.where(F.col("continent").isNotNull() & not_in_ignore_case("location", excluded))
        .groupBy("continent", "location", "population")
        .agg(F.max("people_fully_vaccinated").alias("count_of_fully_vaccinated"))
        .select(
            "continent", "location", "count_of_fully_vaccinated", "population",
            rounded_percent("count_of_fully_vaccinated", "population", 2)
            .alias("vaccinated_percentage"),
        )
        .orderBy(F.col("vaccinated_percentage").desc_nulls_last())
    )


def first_vaccination_date(doses: DataFrame) -> DataFrame:
    """Per location, the first day with any dose reported."""
    return (
        doses.where((F.col("new_vaccinations") > 0) | (F.col("total_vaccinations") > 0))
        .groupBy("location")
        .agg(F.min("date").alias("first_dose_date"))
    )


def days_to_half_coverage(joined: DataFrame, first_doses: DataFrame,
                          excluded: Sequence[str] = CONTINENT_NAMES) -> DataFrame:
    """Per country, the first day on which at least half the population was fully
    vaccinated, and the whole days since its first dose."""
    half = (
        joined.where(F.col("continent").isNotNull() & not_in_ignore_case("location", excluded))
        .where((F.col("people_fully_vaccinated") * 2 >= F.col("population"))
               & (F.col("population") > 0))
        .groupBy("location")
        .agg(F.min(F.struct("date", "population")).alias("first_half"))
        .select("location", F.col("first_half.date").alias("half_coverage_date"),
                F.col("first_half.population").alias("population"))
    )
    return (
        half.join(first_doses, "location", "left")
        .select(
            "location", "half_coverage_date", "population",
            F.datediff(F.col("half_coverage_date").cast("date"),
                       F.col("first_dose_date").cast("date")).alias("days_since_first_dose"),
        )
    )


def deaths_around_half_coverage(cases: DataFrame, half: DataFrame, days: int = 90) -> DataFrame:
    """Deaths per million in the ``days`` before and from the half-coverage day."""
    h = F.col("half_coverage_date")
    before = (F.col("date") >= h - F.expr(f"INTERVAL {days} DAYS")) & (F.col("date") < h)
    after = (F.col("date") >= h) & (F.col("date") < h + F.expr(f"INTERVAL {days} DAYS"))
    windowed = (
        cases.select("location", "date", "new_deaths")
        .join(half.select("location", "half_coverage_date", "population"), "location", "inner")
        .where(before | after)
    )
    sums = windowed.groupBy("location").agg(
        F.sum(F.when(before, F.col("new_deaths"))).alias("deaths_before"),
        F.sum(F.when(after, F.col("new_deaths"))).alias("deaths_after"),
    )
    per_million = F.lit(1_000_000.0)
    return (
        half.select("location", "half_coverage_date", "population")
        .join(sums, "location", "left")
        .select(
            "location", "half_coverage_date", "deaths_before", "deaths_after",
            (F.col("deaths_before") * per_million / F.col("population")).alias("before_per_million"),
            (F.col("deaths_after") * per_million / F.col("population")).alias("after_per_million"),
        )
    )


# ---------------------------------------------------------------------------
# Runners: read the feeds from a source folder and run one analysis.


def run_current_case_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the current case panel to a new location and return it read back."""
    return write_table(current_cases(spark, source_dir), fresh_location(spark, "current_case_panel"))


def run_current_dose_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the current dose panel to a new location and return it read back."""
    return write_table(current_doses(spark, source_dir), fresh_location(spark, "current_dose_panel"))


def run_joined_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return joined_panel(current_cases(spark, source_dir), current_doses(spark, source_dir))


def run_fatality_rate_series(spark: SparkSession, source_dir: str,
                             pattern: str = "%norvassa%") -> DataFrame:
    return publish_view(fatality_rate_series(current_cases(spark, source_dir), pattern),
                        VIEW_NAMES["fatality_rate_series"])


def run_infection_rate_series(spark: SparkSession, source_dir: str,
                              location: str = "norvassa") -> DataFrame:
    return publish_view(infection_rate_series(current_cases(spark, source_dir), location),
                        VIEW_NAMES["infection_rate_series"])


def run_peak_infection_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_view(peak_infection_rate(current_cases(spark, source_dir)),
                        VIEW_NAMES["peak_infection_rate"])


def run_ranked_infection_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return ranked_infection_rate(current_cases(spark, source_dir))


def run_peak_deaths_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_view(peak_deaths_by_location(current_cases(spark, source_dir)),
                        VIEW_NAMES["peak_deaths_by_location"])


def run_peak_deaths_per_capita(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_deaths_per_capita(current_cases(spark, source_dir))


def run_cases_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_view(cases_by_continent(current_cases(spark, source_dir)),
                        VIEW_NAMES["cases_by_continent"])


def run_deaths_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    return deaths_by_continent(current_cases(spark, source_dir))


def run_global_fatality_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_view(global_fatality_rate(current_cases(spark, source_dir)),
                        VIEW_NAMES["global_fatality_rate"])


def run_daily_fatality_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_fatality_rate(current_cases(spark, source_dir))


def run_rolling_doses(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_doses(run_joined_panel(spark, source_dir))


def run_dose_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return dose_coverage(run_rolling_doses(spark, source_dir))


def run_coverage_bound_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return coverage_bound_check(run_dose_coverage(spark, source_dir))


def run_full_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_view(full_coverage(run_joined_panel(spark, source_dir)),
                        VIEW_NAMES["full_coverage"])


def run_first_vaccination_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_vaccination_date(current_doses(spark, source_dir))


def run_days_to_half_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    doses = current_doses(spark, source_dir)
    joined = joined_panel(current_cases(spark, source_dir), doses)
    return days_to_half_coverage(joined, first_vaccination_date(doses))


def run_deaths_around_half_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    cases = current_cases(spark, source_dir)
    doses = current_doses(spark, source_dir)
    half = days_to_half_coverage(joined_panel(cases, doses), first_vaccination_date(doses))
    return deaths_around_half_coverage(cases, half)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

CURRENT_CASES_SQL = """
SELECT * FROM case_reports
QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1
"""

CURRENT_DOSES_SQL = """
SELECT * FROM dose_reports
QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1
"""

JOINED_SQL = f"""
SELECT c.location, c.date, c.continent, c.population, c.new_cases, c.new_deaths,
       d.new_vaccinations, d.people_fully_vaccinated
FROM ({CURRENT_CASES_SQL}) c JOIN ({CURRENT_DOSES_SQL}) d
  ON c.location = d.location AND c.date = d.date
"""


def _duck_rounded_percent(a: str, b: str, places: int) -> str:
    k = 2 * 100 * 10**places
    return (f"CASE WHEN {a} IS NULL OR {b} IS NULL OR {b} = 0 THEN NULL ELSE "
            f"(sign({a}) * sign({b}) * ((abs({a})::HUGEINT * {k} + abs({b})) // "
            f"(2 * abs({b})::HUGEINT)))::DOUBLE / {float(10**places)} END")


def _duck_percent(a: str, b: str) -> str:
    return f"{a}::DOUBLE / nullif({b}, 0)::DOUBLE * 100.0"


def _duck_in_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.lower() + "'" for v in values)


CURRENT_CASE_PANEL_SQL = CURRENT_CASES_SQL
CURRENT_DOSE_PANEL_SQL = CURRENT_DOSES_SQL
JOINED_PANEL_SQL = JOINED_SQL

FATALITY_RATE_SERIES_SQL = f"""
SELECT location, date, total_cases, new_cases, total_deaths, population,
       {_duck_rounded_percent('total_deaths', 'total_cases', 2)} AS death_percent
FROM ({CURRENT_CASES_SQL}) WHERE location ILIKE '%norvassa%'
ORDER BY location, date
"""

INFECTION_RATE_SERIES_SQL = f"""
SELECT location, date, population, total_cases,
       {_duck_rounded_percent('total_cases', 'population', 4)} AS infected_percentage
FROM ({CURRENT_CASES_SQL}) WHERE lower(location) = 'norvassa'
ORDER BY location, date
"""

PEAK_INFECTION_RATE_SQL = f"""
SELECT location, population, max(total_cases) AS highest_infection_count,
       max(total_cases::DOUBLE / nullif(population, 0)::DOUBLE) * 100.0 AS infected_population_percentage
FROM ({CURRENT_CASES_SQL}) GROUP BY location, population
ORDER BY infected_population_percentage DESC NULLS LAST
"""

RANKED_INFECTION_RATE_SQL = f"""
SELECT row_number() OVER (ORDER BY infected_population_percentage DESC NULLS LAST,
                                   location ASC, population ASC NULLS FIRST)::BIGINT AS rank,
       location, population, highest_infection_count, infected_population_percentage
FROM ({PEAK_INFECTION_RATE_SQL}) ORDER BY rank
"""

PEAK_DEATHS_BY_LOCATION_SQL = f"""
SELECT location, max(total_deaths) AS total_death_count
FROM ({CURRENT_CASES_SQL}) WHERE lower(location) NOT IN ({_duck_in_list(TOTAL_ROW_NAMES)})
GROUP BY location ORDER BY total_death_count DESC NULLS LAST
"""

PEAK_DEATHS_PER_CAPITA_SQL = f"""
SELECT location, population, max(total_deaths) AS total_death_count,
       {_duck_percent('max(total_deaths)', 'population')} AS population_death_percentage
FROM ({CURRENT_CASES_SQL}) WHERE lower(location) NOT IN ({_duck_in_list(TOTAL_ROW_NAMES)})
GROUP BY location, population ORDER BY total_death_count DESC NULLS LAST
"""

CASES_BY_CONTINENT_SQL = f"""
SELECT continent, sum(new_cases)::BIGINT AS total_cases FROM ({CURRENT_CASES_SQL})
WHERE continent IS NOT NULL GROUP BY continent ORDER BY total_cases DESC NULLS LAST
"""

DEATHS_BY_CONTINENT_SQL = f"""
SELECT continent, sum(new_deaths)::BIGINT AS total_deaths FROM ({CURRENT_CASES_SQL})
WHERE continent IS NOT NULL GROUP BY continent ORDER BY total_deaths DESC NULLS LAST
"""

GLOBAL_FATALITY_RATE_SQL = f"""
SELECT sum(new_cases)::BIGINT AS total_cases, sum(new_deaths)::BIGINT AS total_deaths,
       {_duck_percent('sum(new_deaths)', 'sum(new_cases)')} AS death_percentage
FROM ({CURRENT_CASES_SQL}) WHERE continent IS NOT NULL
"""

DAILY_FATALITY_RATE_SQL = f"""
SELECT date, sum(new_cases)::BIGINT AS total_cases, sum(new_deaths)::BIGINT AS total_deaths,
       {_duck_percent('sum(new_deaths)', 'sum(new_cases)')} AS death_percentage
FROM ({CURRENT_CASES_SQL}) WHERE continent IS NOT NULL GROUP BY date ORDER BY date
"""

ROLLING_DOSES_SQL = f"""
SELECT continent, location, date, population, new_vaccinations,
       sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS rolling_count_vaccinated
FROM ({JOINED_SQL}) WHERE continent IS NOT NULL
"""

DOSE_COVERAGE_SQL = f"""
SELECT location, population, max(rolling_count_vaccinated) AS total_vaccinated,
       {_duck_percent('max(rolling_count_vaccinated)', 'population')} AS percentage_vaccinated
FROM ({ROLLING_DOSES_SQL}) WHERE lower(location) NOT IN ({_duck_in_list(CONTINENT_NAMES)})
GROUP BY location, continent, population ORDER BY percentage_vaccinated DESC NULLS LAST
"""

COVERAGE_BOUND_CHECK_SQL = f"""
SELECT * FROM ({DOSE_COVERAGE_SQL}) WHERE percentage_vaccinated > 100
"""

FULL_COVERAGE_SQL = f"""
SELECT continent, location, max(people_fully_vaccinated) AS count_of_fully_vaccinated, population,
       {_duck_rounded_percent('max(people_fully_vaccinated)', 'population', 2)} AS vaccinated_percentage
FROM ({JOINED_SQL})
WHERE continent IS NOT NULL AND lower(location) NOT IN ({_duck_in_list(CONTINENT_NAMES)})
GROUP BY continent, location, population ORDER BY vaccinated_percentage DESC NULLS LAST
"""

FIRST_VACCINATION_DATE_SQL = f"""
SELECT location, min(date) AS first_dose_date FROM ({CURRENT_DOSES_SQL})
WHERE new_vaccinations > 0 OR total_vaccinations > 0 GROUP BY location
"""

DAYS_TO_HALF_COVERAGE_SQL = f"""
WITH half AS (
  SELECT location, arg_min(date, date) AS half_coverage_date, arg_min(population, date) AS population
  FROM ({JOINED_SQL})
  WHERE people_fully_vaccinated * 2 >= population AND population > 0
    AND continent IS NOT NULL AND lower(location) NOT IN ({_duck_in_list(CONTINENT_NAMES)})
  GROUP BY location)
SELECT h.location, h.half_coverage_date, h.population,
       datediff('day', f.first_dose_date, h.half_coverage_date)::INTEGER AS days_since_first_dose
FROM half h LEFT JOIN ({FIRST_VACCINATION_DATE_SQL}) f ON h.location = f.location
"""

DEATHS_AROUND_HALF_COVERAGE_SQL = f"""
WITH half AS ({DAYS_TO_HALF_COVERAGE_SQL}),
sums AS (
  SELECT h.location,
         sum(CASE WHEN c.date >= h.half_coverage_date - INTERVAL 90 DAY
                   AND c.date < h.half_coverage_date THEN c.new_deaths END)::BIGINT AS deaths_before,
         sum(CASE WHEN c.date >= h.half_coverage_date
                   AND c.date < h.half_coverage_date + INTERVAL 90 DAY THEN c.new_deaths END)::BIGINT AS deaths_after
  FROM half h JOIN ({CURRENT_CASES_SQL}) c ON c.location = h.location
  GROUP BY h.location)
SELECT h.location, h.half_coverage_date, s.deaths_before, s.deaths_after,
       s.deaths_before::DOUBLE * 1000000.0::DOUBLE / h.population::DOUBLE AS before_per_million,
       s.deaths_after::DOUBLE * 1000000.0::DOUBLE / h.population::DOUBLE AS after_per_million
FROM half h LEFT JOIN sums s ON h.location = s.location
"""

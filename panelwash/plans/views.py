"""Publishing the exploration results as named views and as a durable snapshot.

The views are catalog views in SQL over the stored report files: other sessions
can read them, every read looks at the files that are there, and publishing
again replaces them. The coverage snapshot, by contrast, is computed once and
kept as a table, so later readers do not recompute it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.plans import panel as P
from panelwash.sources.schemas import COVERAGE_SNAPSHOT_SCHEMA
from panelwash.sources.tables import read_table, snapshot_table, table_path

COVERAGE_SNAPSHOT = "percentage_vaccinated_population"

# The seven published views, in publication order.
EXPLORATION_VIEWS = tuple(P.VIEW_NAMES.values())

# Definitions over {cases} and {doses}, the current reports. {in_continents} and
# {in_totals} are lists of lower-case names.
VIEW_DEFINITIONS = {
    "fatality_rate_series": """
        SELECT location, date, total_cases, new_cases, total_deaths, population,
               {death_percent} AS death_percent
        FROM {cases} WHERE lower(location) LIKE lower({pattern}) ORDER BY location, date""",
    "infection_rate_series": """
        SELECT location, date, population, total_cases, {infected_percent} AS infected_percentage
        FROM {cases} WHERE lower(location) = lower({location}) ORDER BY location, date""",
    "peak_infection_rate": """
        SELECT location, population, max(total_cases) AS highest_infection_count,
               max(try_divide(CAST(total_cases AS DOUBLE), CAST(population AS DOUBLE))) * 100
                   AS infected_population_percentage
        FROM {cases} GROUP BY location, population ORDER BY infected_population_percentage DESC NULLS LAST""",
    "peak_deaths_by_location": """
        SELECT location, max(total_deaths) AS total_death_count
        FROM {cases} WHERE lower(location) NOT IN ({in_totals})
        GROUP BY location ORDER BY total_death_count DESC NULLS LAST""",
    "cases_by_continent": """
        SELECT continent, sum(new_cases) AS total_cases
        FROM {cases} WHERE continent IS NOT NULL GROUP BY continent ORDER BY total_cases DESC NULLS LAST""",
    "global_fatality_rate": """
        SELECT sum(new_cases) AS total_cases, sum(new_deaths) AS total_deaths,
               try_divide(CAST(sum(new_deaths) AS DOUBLE), CAST(sum(new_cases) AS DOUBLE)) * 100 AS death_percentage
        FROM {cases} WHERE continent IS NOT NULL""",
    "full_coverage": """
        SELECT continent, location, fully AS count_of_fully_vaccinated, population,
               {vaccinated_percent} AS vaccinated_percentage
        FROM (SELECT c.continent, c.location, c.population, max(d.people_fully_vaccinated) AS fully
              FROM {cases} c JOIN {doses} d ON c.location = d.location AND c.date = d.date
              WHERE c.continent IS NOT NULL AND lower(c.location) NOT IN ({in_continents})
              GROUP BY c.continent, c.location, c.population)
        ORDER BY vaccinated_percentage DESC NULLS LAST""",
}


def _current_sql(path: str) -> str:
    """The latest report of each location and day among the files at ``path``."""
    quoted = path.replace("`", "``")
    return f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC)
                AS recency FROM parquet.`{quoted}`) WHERE recency = 1)"""


def _percent_sql(part: str, whole: str, places: int = 2) -> str:
    """``part / whole`` in percent, rounded half away from zero to ``places`` in whole numbers."""
    a, b = (f"CAST({c} AS DECIMAL(38,0))" for c in (part, whole))
    return (f"CASE WHEN {whole} != 0 THEN sign({part}) * sign({whole})"
            f" * ((abs({a}) * {200 * 10**places} + abs({b})) div (abs({b}) * 2)) / {10**places}D END")


def _text_sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_views(spark: SparkSession, cases: str, doses: str, pattern: str = "%norvassa%",
                  location: str = "norvassa", database: str | None = None) -> list[str]:
    """Publish the seven views over two SQL relations of current rows and return their names."""
    parts = {
        "cases": cases, "doses": doses,
        "pattern": _text_sql(pattern), "location": _text_sql(location),
        "in_continents": ", ".join(_text_sql(name.lower()) for name in P.CONTINENT_NAMES),
        "in_totals": ", ".join(_text_sql(name.lower()) for name in P.TOTAL_ROW_NAMES),
        "death_percent": _percent_sql("total_deaths", "total_cases"),
        "infected_percent": _percent_sql("total_cases", "population", 4),
        "vaccinated_percent": _percent_sql("fully", "population"),
    }
    names = []
    for query, name in P.VIEW_NAMES.items():
        if database is None:
            # A session view of the same name would hide the published one.
            spark.catalog.dropTempView(name)
        names.append(name if database is None else f"`{database}`.{name}")
        spark.sql(f"CREATE OR REPLACE VIEW {names[-1]} AS {VIEW_DEFINITIONS[query].format(**parts)}")
    return names


def publish_exploration_views(spark: SparkSession, case_path: str, dose_path: str,
                              pattern: str = "%norvassa%", location: str = "norvassa") -> DataFrame:
    """Publish the seven views over the report files and return each view's row count."""
    publish_views(spark, _current_sql(case_path), _current_sql(dose_path), pattern, location)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("view_name"), "row_count")
        for name in EXPLORATION_VIEWS
    ]
    return reduce(DataFrame.unionByName, counts)


def full_coverage_snapshot(case_reports: DataFrame, dose_reports: DataFrame,
                           location: str | None = None) -> DataFrame:
    """Materialise full coverage once as table ``percentage_vaccinated_population``.

    The copy that an earlier call made is replaced; the five columns are cast by
    position to the snapshot's declared types; text is stored unpadded.
    """
    coverage = P.full_coverage(P.joined_panel(P.current_reports(case_reports),
                                              P.current_reports(dose_reports)))
    return snapshot_table(coverage, COVERAGE_SNAPSHOT, COVERAGE_SNAPSHOT_SCHEMA, location)


def run_publish_exploration_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_exploration_views(spark, table_path(source_dir, "case_reports"), table_path(source_dir, "dose_reports"))


def run_full_coverage_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return full_coverage_snapshot(read_table(spark, source_dir, "case_reports"),
                                  read_table(spark, source_dir, "dose_reports"))


FULL_COVERAGE_SNAPSHOT_SQL = P.FULL_COVERAGE_SQL

PUBLISH_EXPLORATION_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("location_death_percent", P.FATALITY_RATE_SERIES_SQL),
        ("location_infected_percent", P.INFECTION_RATE_SERIES_SQL),
        ("countries_highest_infected", P.PEAK_INFECTION_RATE_SQL),
        ("countries_highest_death_count", P.PEAK_DEATHS_BY_LOCATION_SQL),
        ("continents_death_count", P.CASES_BY_CONTINENT_SQL),
        ("global_cases", P.GLOBAL_FATALITY_RATE_SQL),
        ("countries_vaccinated_percentage", P.FULL_COVERAGE_SQL),
    ]
)

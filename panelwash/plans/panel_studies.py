"""Studies of the panel beyond its latest figures: how published totals were restated,
what goes along with high death rates, and series repaired for summing and charting.

Each location has at most one current row per calendar day, which bounds the windows
per location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwash.functions import month_start
from panelwash.plans.panel import CURRENT_CASES_SQL, CURRENT_DOSES_SQL, PANEL_KEYS, current_cases, current_doses
from panelwash.sources.schemas import DOSE_EXPORT_FIELDS
from panelwash.sources.tables import fresh_location, read_table, write_table

_names = [name for name, _ in DOSE_EXPORT_FIELDS]
# The columns of a dose report that describe the country and not the day.
COUNTRY_ATTRIBUTES = tuple(_names[_names.index("population_density"):])

# Days into the next month at which a month's first figure is taken.
FIRST_FIGURE_DAYS = 7


def restated_monthly_cases(reports: DataFrame) -> DataFrame:
    """Per continent and month, the new cases as known a week after month end, and today's figure.

    Which reports had arrived by then depends on the day a report describes, so one pass over
    the reports finds both the first and the current row of every location and day.
    """
    known = F.col("reported_at") < F.add_months(F.trunc("date", "month"), 1) + F.expr(f"INTERVAL {FIRST_FIGURE_DAYS} DAYS")
    figure = F.struct("continent", "new_cases")
    days = reports.groupBy(*PANEL_KEYS).agg(
        F.max_by(figure, "reported_at").alias("current"),
        F.max_by(figure, F.when(known, F.col("reported_at"))).alias("first"))
    figures = days.select(month_start("date").alias("month"), F.explode(F.array(
        F.struct(F.lit(True).alias("is_current"), "current.*"), F.struct(F.lit(False).alias("is_current"), "first.*"))).alias("figure"))
    return (
        figures.select("month", "figure.*").where("continent IS NOT NULL").groupBy("continent", "month")
        .agg(F.sum(F.when(~F.col("is_current"), F.col("new_cases"))).alias("first_cases"),
             F.sum(F.when(F.col("is_current"), F.col("new_cases"))).alias("current_cases"),
             F.count_if("is_current").alias("rows"))
        .where("rows > 0").drop("rows")
        .withColumn("restated_percent", F.try_divide(
            (F.col("current_cases") - F.col("first_cases")).cast("double"), F.col("first_cases").cast("double")) * 100))


def death_rate_drivers(cases: DataFrame, doses: DataFrame) -> DataFrame:
    """Per country attribute, its rank correlation with the highest deaths per million.

    Equal values share their mean rank. An attribute is NULL with fewer than three countries,
    or where all countries have one value.
    """
    def filled(column):
        return F.when(~F.isnan(column), F.col(column))

    rates = cases.groupBy("location").agg(
        F.max(filled("total_deaths_per_million")).alias("rate"), F.count("continent").alias("in_continent"),
    ).where("in_continent > 0 AND rate IS NOT NULL").drop("in_continent")
    attributes = doses.groupBy("location").agg(*[
        F.max_by(name, F.when(filled(name).isNotNull(), F.col("date"))).alias(name) for name in COUNTRY_ATTRIBUTES])
    values = attributes.select("location", F.explode(F.array(*[
        F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value")) for name in COUNTRY_ATTRIBUTES])).alias("of")).select(
        "location", "of.*").where("value IS NOT NULL").join(rates, "location")

    def mean_rank(column):
        ties = F.count("*").over(Window.partitionBy("attribute", column))
        return F.rank().over(Window.partitionBy("attribute").orderBy(column)) + (ties - 1) / 2

    ranked = values.select("attribute", mean_rank("value").alias("a"), mean_rank("rate").alias("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    found = ranked.groupBy("attribute").agg(
        F.count("*").alias("countries"),
        F.when((F.count("*") >= 3) & (F.min("a") < F.max("a")) & (F.min("b") < F.max("b")), correlation).alias("rank_correlation"))
    names = cases.sparkSession.range(1).select(F.explode(F.array(*[F.lit(name) for name in COUNTRY_ATTRIBUTES])).alias("attribute"))
    return names.join(found, "attribute", "left").fillna(0, ["countries"])


def corrected_case_series(cases: DataFrame) -> DataFrame:
    """Cumulative cases with every downward correction worked back into the days before it.

    A day's corrected total is the smallest total reported on it or later, so it never falls
    and ends at the last reported total; the daily counts are its steps.
    """
    by_day = Window.partitionBy("location").orderBy("date")
    onwards = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        cases.where("total_cases IS NOT NULL")
        .select("location", "date", F.col("total_cases").alias("reported_total"), F.min("total_cases").over(onwards).alias("corrected_total"))
        .withColumn("corrected_new", F.col("corrected_total") - F.lag("corrected_total", 1, 0).over(by_day)))


def gap_free_panel(cases: DataFrame, doses: DataFrame) -> DataFrame:
    """A row for every location and calendar day between its first and last report.

    Counts are carried forward over days without a report or without a value, never back."""
    known = cases.select("location", "date", "population", "total_cases", "total_deaths", F.lit(True).alias("reported"))
    vaccinated = doses.select("location", "date", "people_fully_vaccinated").where("people_fully_vaccinated IS NOT NULL")
    spans = cases.groupBy("location").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spans.select("location", F.explode(F.expr("sequence(first, last, INTERVAL 1 DAY)")).alias("date"))
    # Vaccinations reported before the first case day count too, so they join as days of their own.
    rows = days.withColumn("listed", F.lit(True)).join(known, list(PANEL_KEYS), "left").join(vaccinated, list(PANEL_KEYS), "full")
    so_far = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = [F.last(name, ignorenulls=True).over(so_far).alias(name)
               for name in ("population", "total_cases", "total_deaths", "people_fully_vaccinated")]
    return rows.select("location", "date", "listed", F.coalesce("reported", F.lit(False)).alias("reported"), *carried).where("listed").drop(
        "listed").withColumn("vaccinated_percentage", F.try_divide(
            F.col("people_fully_vaccinated").cast("double"), F.col("population").cast("double")) * 100)


def run_restated_monthly_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return restated_monthly_cases(read_table(spark, source_dir, "case_reports"))


def run_death_rate_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return death_rate_drivers(current_cases(spark, source_dir), current_doses(spark, source_dir))


def run_corrected_case_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return corrected_case_series(current_cases(spark, source_dir))


def run_gap_free_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the gap-free panel as a table and read it back."""
    panel = gap_free_panel(current_cases(spark, source_dir), current_doses(spark, source_dir))
    return write_table(panel, fresh_location(spark, "gap_free_panel"))


RESTATED_MONTHLY_CASES_SQL = f"""
WITH early AS (
  SELECT * FROM case_reports WHERE reported_at < date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1),
f AS (SELECT continent, date_trunc('month', date)::DATE AS month, sum(new_cases)::BIGINT AS first_cases FROM early
      WHERE continent IS NOT NULL GROUP BY 1, 2),
c AS (SELECT continent, date_trunc('month', date)::DATE AS month, sum(new_cases)::BIGINT AS current_cases FROM ({CURRENT_CASES_SQL})
      WHERE continent IS NOT NULL GROUP BY 1, 2)
SELECT c.continent, c.month, first_cases, current_cases,
       (current_cases - first_cases)::DOUBLE / nullif(first_cases, 0)::DOUBLE * 100 AS restated_percent
FROM c LEFT JOIN f ON c.continent = f.continent AND c.month = f.month
"""

CORRECTED_CASE_SERIES_SQL = f"""
WITH t AS (SELECT location, date, total_cases AS reported_total,
                  min(total_cases) OVER (PARTITION BY location ORDER BY date DESC ROWS UNBOUNDED PRECEDING) AS corrected_total
           FROM ({CURRENT_CASES_SQL}) WHERE total_cases IS NOT NULL)
SELECT *, corrected_total - coalesce(lag(corrected_total) OVER (PARTITION BY location ORDER BY date), 0) AS corrected_new FROM t
"""

_ATTRIBUTES = " UNION ALL ".join(f"""
SELECT '{name}' AS attribute, location, {name} AS value FROM ({CURRENT_DOSES_SQL})
WHERE {name} IS NOT NULL AND NOT isnan({name}) QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC) = 1"""
                                 for name in COUNTRY_ATTRIBUTES)

DEATH_RATE_DRIVERS_SQL = f"""
WITH rates AS (
  SELECT location, max(CASE WHEN NOT isnan(total_deaths_per_million) THEN total_deaths_per_million END) AS rate
  FROM ({CURRENT_CASES_SQL}) GROUP BY location HAVING count(continent) > 0),
v AS (SELECT a.attribute, a.value, r.rate FROM ({_ATTRIBUTES}) a JOIN rates r ON a.location = r.location WHERE r.rate IS NOT NULL),
k AS (SELECT attribute,
             rank() OVER (PARTITION BY attribute ORDER BY value) + (count(*) OVER (PARTITION BY attribute, value) - 1) / 2.0 AS a,
             rank() OVER (PARTITION BY attribute ORDER BY rate) + (count(*) OVER (PARTITION BY attribute, rate) - 1) / 2.0 AS b FROM v),
s AS (SELECT attribute, count(*) AS countries,
             CASE WHEN count(*) >= 3 AND min(a) < max(a) AND min(b) < max(b) THEN corr(a::DOUBLE, b::DOUBLE) END AS rank_correlation
      FROM k GROUP BY attribute),
n AS ({" UNION ALL ".join(f"SELECT '{name}' AS attribute" for name in COUNTRY_ATTRIBUTES)})
SELECT n.attribute, coalesce(s.countries, 0) AS countries, s.rank_correlation FROM n LEFT JOIN s ON n.attribute = s.attribute
"""

"""Data-quality checks of the report feeds.

Some checks read every received report (repeats, revisions, delays, null
profile); the others read the current panel. All are aggregations with
map-side pre-aggregation or windows over one location's current rows, whose
size is bounded by its number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwash.functions import whole_days_between
from panelwash.plans.panel import CONTINENT_ROW_NAMES, current_cases
from panelwash.plans.panel import CURRENT_CASES_SQL
from panelwash.sources.schemas import CASE_REPORT_COLUMNS
from panelwash.sources.tables import read_table


def aggregate_reconciliation(cases: DataFrame, continents=CONTINENT_ROW_NAMES) -> DataFrame:
    """Each continent total row's daily new cases against the sum over its countries."""
    totals = cases.where(F.col("location").isin(list(continents))).select(
        "location", "date", F.col("new_cases").alias("reported_new_cases"))
    countries = (
        cases.where(F.col("continent").isNotNull())
        .groupBy(F.col("continent").alias("location"), "date")
        .agg(F.sum("new_cases").alias("country_new_cases"))
    )
    return (
        totals.join(countries, ["location", "date"], "left")
        .withColumn("difference", F.col("reported_new_cases") - F.col("country_new_cases"))
    )


def negative_corrections(cases: DataFrame) -> DataFrame:
    """Current location-days whose daily case or death count is negative."""
    return cases.where((F.col("new_cases") < 0) | (F.col("new_deaths") < 0)).select(
        "location", "date", "new_cases", "new_deaths", "total_cases")


def cumulative_mismatch(cases: DataFrame) -> DataFrame:
    """Days whose cumulative count is not the previous day's plus the day's new cases."""
    w = Window.partitionBy("location").orderBy("date")
    prev_date = F.lag("date").over(w)
    prev_total = F.lag("total_cases").over(w)
    with_prev = cases.select(
        "location", "date", "new_cases", "total_cases",
        F.when(prev_date == F.col("date") - F.expr("INTERVAL 1 DAY"), prev_total).alias("previous_total"),
        (prev_date == F.col("date") - F.expr("INTERVAL 1 DAY")).alias("__has_previous"),
    )
    gap = F.col("total_cases") - F.col("previous_total") - F.col("new_cases")
    return (
        with_prev.where(F.col("__has_previous") & F.col("previous_total").isNotNull()
                        & F.col("new_cases").isNotNull() & F.col("total_cases").isNotNull()
                        & (gap != 0))
        .select("location", "date", "previous_total", "new_cases", "total_cases", gap.alias("gap"))
    )


def panel_gaps(cases: DataFrame) -> DataFrame:
    """Span of reported days per location and the calendar days inside it with no report.

    Current rows are unique per (location, date), so counting rows counts distinct dates.
    """
    spans = cases.groupBy("location").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("reported_days"),
    )
    span_days = F.datediff(F.col("last_date").cast("date"), F.col("first_date").cast("date")) + 1
    return spans.withColumn("missing_days", (span_days - F.col("reported_days")).cast("bigint"))


def late_reports(reports: DataFrame, late_days: int = 3) -> DataFrame:
    """Per location: reports, reports arriving ``late_days`` or more after their day,
    and the longest delay in whole days."""
    late = F.col("reported_at") >= F.col("date") + F.expr(f"INTERVAL {late_days} DAYS")
    return reports.groupBy("location").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(late, 1)).alias("late_reports"),
        F.max(whole_days_between("date", "reported_at")).alias("max_delay_days"),
    )


def location_attribute_conflicts(reports: DataFrame) -> DataFrame:
    """Locations reported with more than one code, continent or population."""
    return (
        reports.groupBy("location")
        .agg(F.count_distinct("iso_code").alias("iso_codes"),
             F.count_distinct("continent").alias("continents"),
             F.count_distinct("population").alias("populations"))
        .where((F.col("iso_codes") > 1) | (F.col("continents") > 1) | (F.col("populations") > 1))
    )


def revision_history(reports: DataFrame) -> DataFrame:
    """Location-days reported at two or more instants, and how the case count moved."""
    return (
        reports.groupBy("location", "date")
        .agg(
            F.count_distinct("reported_at").alias("versions"),
            F.min("reported_at").alias("first_reported_at"),
            F.max("reported_at").alias("last_reported_at"),
            F.min(F.struct("reported_at", "total_cases")).alias("__first"),
            F.max(F.struct("reported_at", "total_cases")).alias("__last"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "location", "date", "versions", "first_reported_at", "last_reported_at",
            F.col("__first.total_cases").alias("first_total_cases"),
            F.col("__last.total_cases").alias("last_total_cases"),
            (F.col("__last.total_cases") - F.col("__first.total_cases")).alias("change"),
        )
    )


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Per location with exact repeats: rows, distinct rows and the repeats among them.

    Rows are first counted per distinct full row (NULLs equal), pre-aggregated
    in every map task, then summed per location.
    """
    per_row = reports.groupBy(*reports.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        per_row.groupBy("location")
        .agg(F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
        .where(F.col("repeated") > 0)
    )


def population_revisions(cases: DataFrame) -> DataFrame:
    """For locations whose population changes, each value and the days it was used."""
    per_value = (
        cases.where(F.col("population").isNotNull())
        .groupBy("location", "population")
        .agg(F.min("date").alias("from_date"), F.max("date").alias("to_date"),
             F.count(F.lit(1)).alias("days"))
    )
    values = F.count(F.lit(1)).over(Window.partitionBy("location"))
    return per_value.withColumn("__values", values).where(F.col("__values") >= 2).drop("__values")


def panel_null_profile(reports: DataFrame, columns=None) -> DataFrame:
    """Per column: rows where it is NULL, and all rows. One pass over the feed."""
    cols = list(columns or [c for c in CASE_REPORT_COLUMNS if c in reports.columns])
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(f"null::{c}") for c in cols
    ]
    stack = ", ".join(f"'{c}', `null::{c}`" for c in cols)
    return reports.agg(*aggs).selectExpr(
        f"stack({len(cols)}, {stack}) AS (column_name, null_rows)", "total_rows")


# ---------------------------------------------------------------------------
# Runners


def _reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "case_reports")


def run_aggregate_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return aggregate_reconciliation(current_cases(spark, source_dir))


def run_negative_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return negative_corrections(current_cases(spark, source_dir))


def run_cumulative_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return cumulative_mismatch(current_cases(spark, source_dir))


def run_panel_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel_gaps(current_cases(spark, source_dir))


def run_late_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_reports(_reports(spark, source_dir))


def run_location_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return location_attribute_conflicts(_reports(spark, source_dir))


def run_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return revision_history(_reports(spark, source_dir))


def run_duplicate_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_reports(_reports(spark, source_dir))


def run_population_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return population_revisions(current_cases(spark, source_dir))


def run_panel_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel_null_profile(_reports(spark, source_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_CUR = CURRENT_CASES_SQL

AGGREGATE_RECONCILIATION_SQL = f"""
WITH cur AS ({_CUR}),
countries AS (SELECT continent AS location, date, sum(new_cases)::BIGINT AS country_new_cases
              FROM cur WHERE continent IS NOT NULL GROUP BY 1, 2)
SELECT t.location, t.date, t.new_cases AS reported_new_cases, c.country_new_cases,
       t.new_cases - c.country_new_cases AS difference
FROM cur t LEFT JOIN countries c ON t.location = c.location AND t.date = c.date
WHERE t.location IN ('Africa', 'Asia', 'Europe', 'North America', 'South America', 'Oceania')
"""

NEGATIVE_CORRECTIONS_SQL = f"""
SELECT location, date, new_cases, new_deaths, total_cases FROM ({_CUR})
WHERE new_cases < 0 OR new_deaths < 0
"""

CUMULATIVE_MISMATCH_SQL = f"""
SELECT r.location, r.date, p.total_cases AS previous_total, r.new_cases, r.total_cases,
       r.total_cases - p.total_cases - r.new_cases AS gap
FROM ({_CUR}) r JOIN ({_CUR}) p ON r.location = p.location AND p.date = r.date - INTERVAL 1 DAY
WHERE p.total_cases IS NOT NULL AND r.new_cases IS NOT NULL AND r.total_cases IS NOT NULL
  AND p.total_cases + r.new_cases <> r.total_cases
"""

PANEL_GAPS_SQL = f"""
SELECT location, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS reported_days,
       (datediff('day', min(date), max(date)) + 1 - count(DISTINCT date))::BIGINT AS missing_days
FROM ({_CUR}) GROUP BY location
"""

LATE_REPORTS_SQL = """
SELECT location, count(*) AS reports,
       count(*) FILTER (WHERE reported_at >= date + INTERVAL 3 DAY) AS late_reports,
       max(CAST(trunc((epoch_us(reported_at) - epoch_us(date)) / 86400000000.0) AS BIGINT)) AS max_delay_days
FROM case_reports GROUP BY location
"""

LOCATION_ATTRIBUTE_CONFLICTS_SQL = """
SELECT location, count(DISTINCT iso_code) AS iso_codes, count(DISTINCT continent) AS continents,
       count(DISTINCT population) AS populations
FROM case_reports GROUP BY location
HAVING count(DISTINCT iso_code) > 1 OR count(DISTINCT continent) > 1 OR count(DISTINCT population) > 1
"""

REVISION_HISTORY_SQL = """
SELECT location, date, count(DISTINCT reported_at) AS versions,
       min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at,
       arg_min_null(total_cases, reported_at) AS first_total_cases,
       arg_max_null(total_cases, reported_at) AS last_total_cases,
       arg_max_null(total_cases, reported_at) - arg_min_null(total_cases, reported_at) AS change
FROM case_reports GROUP BY location, date HAVING count(DISTINCT reported_at) >= 2
"""

DUPLICATE_REPORTS_SQL = """
SELECT location, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS repeated
FROM (SELECT *, count(*) AS n FROM case_reports GROUP BY ALL) GROUP BY location
HAVING sum(n) > count(*)
"""

POPULATION_REVISIONS_SQL = f"""
SELECT * FROM (
  SELECT location, population, min(date) AS from_date, max(date) AS to_date, count(*) AS days
  FROM ({_CUR}) WHERE population IS NOT NULL GROUP BY location, population)
QUALIFY count(*) OVER (PARTITION BY location) >= 2
"""

PANEL_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) AS total_rows FROM case_reports"
    for c in CASE_REPORT_COLUMNS
)

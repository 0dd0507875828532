"""Short-term forecast of daily new cases per location.

For each location a straight line is fitted by weighted least squares to the
daily new cases of its whole current history and extended ``horizon`` days past
its last reported day (negative values are clipped to zero). The weight of a
day halves with every ``half_life`` days of age, so recent days count most. The
fit needs only five weighted sums per location, so it is one
aggregation -- pre-aggregated in every map task -- with no per-location Python
and no location held in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.functions import calendar_day
from panelwash.plans.panel import current_cases

HORIZON_DAYS = 14
HALF_LIFE_DAYS = 7.0


def trend_fit(cases: DataFrame, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Per location: last reported day, days used, intercept and slope of new cases
    against day offset (0 on the last day, negative before)."""
    day = calendar_day("date")
    last = cases.groupBy("location").agg(F.max(day).alias("last_day"))
    history = (
        cases.where(F.col("new_cases").isNotNull())
        .select("location", day.alias("__day"), F.col("new_cases").cast("double").alias("y"))
        .join(last, "location")
        .withColumn("t", (F.col("__day") - F.col("last_day")).cast("double"))
        .withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life))
    )
    sums = history.groupBy("location", "last_day").agg(
        F.count(F.lit(1)).alias("days_used"), F.sum("w").alias("sw"),
        F.sum(F.col("w") * F.col("t")).alias("st"), F.sum(F.col("w") * F.col("y")).alias("sy"),
        F.sum(F.col("w") * F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("w") * F.col("t") * F.col("y")).alias("sty"),
    )
    n = F.col("sw")
    slope = F.coalesce(F.try_divide(n * F.col("sty") - F.col("st") * F.col("sy"),
                                    n * F.col("stt") - F.col("st") * F.col("st")), F.lit(0.0))
    return (
        sums.withColumn("slope", slope)
        .withColumn("intercept", F.coalesce(
            F.try_divide(F.col("sy") - F.col("slope") * F.col("st"), n), F.lit(0.0)))
        .select("location", "last_day", "days_used", "intercept", "slope")
    )


def new_case_forecast(cases: DataFrame, horizon: int = HORIZON_DAYS,
                      half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Forecast daily new cases for the ``horizon`` days after each location's last day."""
    fit = trend_fit(cases, half_life)
    ahead = fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select(
        "location",
        F.date_add(F.date_from_unix_date("last_day"), F.col("horizon")).cast("timestamp_ntz")
        .alias("forecast_date"),
        "horizon",
        F.greatest(F.col("intercept") + F.col("slope") * F.col("horizon"), F.lit(0.0))
        .alias("forecast_new_cases"),
        F.col("days_used").alias("fitted_days"),
    )


def forecast_error(cases: DataFrame, horizon: int = HORIZON_DAYS,
                   half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Held-out check: fit on each location's history without its last ``horizon`` days
    and compare with those days. Returns the mean absolute error of the forecast and
    of the last-week mean used as a flat baseline, over all held-out days."""
    day = calendar_day("date")
    last = cases.groupBy("location").agg(F.max(day).alias("__end"))
    marked = cases.join(last, "location").withColumn("__day", day)
    train = marked.where(F.col("__day") <= F.col("__end") - horizon).drop("__day", "__end")
    test = marked.where(F.col("__day") > F.col("__end") - horizon) \
        .where(F.col("new_cases").isNotNull())
    predicted = new_case_forecast(train, horizon, half_life)
    baseline = (
        marked.where((F.col("__day") <= F.col("__end") - horizon)
                     & (F.col("__day") > F.col("__end") - horizon - 7))
        .groupBy("location").agg(F.avg("new_cases").alias("__flat"))
    )
    joined = (
        test.select("location", "date", F.col("new_cases").cast("double").alias("actual"))
        .join(predicted.select("location", F.col("forecast_date").alias("date"),
                               "forecast_new_cases"), ["location", "date"])
        .join(baseline, "location")
    )
    return joined.agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("forecast_new_cases") - F.col("actual"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("__flat") - F.col("actual"))).alias("baseline_mae"),
    )


def run_new_case_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_case_forecast(current_cases(spark, source_dir))

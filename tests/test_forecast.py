"""The case forecast against numpy's least squares, and on held-out days."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from conftest import source_dir
from panelwash.functions import calendar_day
from panelwash.plans import forecast as FC
from panelwash.plans.panel import current_cases


def test_trend_fit_matches_numpy(spark):
    cases = current_cases(spark, source_dir("sf0.001"))
    fits = {r["location"]: r for r in FC.trend_fit(cases).collect()}
    rows = cases.select("location", calendar_day("date").alias("d"), "new_cases") \
        .where(F.col("new_cases").isNotNull()).collect()
    checked = 0
    for location, fit in fits.items():
        pts = [(r["d"], r["new_cases"]) for r in rows if r["location"] == location]
        last = max(d for d, _ in pts)
        used = [(d - last, y) for d, y in pts]
        assert fit["days_used"] == len(used)
        if len({t for t, _ in used}) >= 2:
            slope, intercept = np.polyfit([t for t, _ in used], [y for _, y in used], 1,
                                          w=[2 ** (t / FC.HALF_LIFE_DAYS / 2) for t, _ in used])
            assert abs(fit["slope"] - slope) <= 1e-6 * max(1.0, abs(slope))
            assert abs(fit["intercept"] - intercept) <= 1e-6 * max(1.0, abs(intercept))
            checked += 1
    assert checked > 0


def test_forecast_covers_the_horizon(spark):
    out = FC.run_new_case_forecast(spark, source_dir("sf0.001"))
    per_location = out.groupBy("location").agg(F.count(F.lit(1)).alias("n"),
                                                F.min("forecast_new_cases").alias("low")).collect()
    assert per_location and all(r["n"] == FC.HORIZON_DAYS and r["low"] >= 0 for r in per_location)


def test_held_out_error_is_measured(spark):
    row = FC.forecast_error(current_cases(spark, source_dir("sf0.01"))).collect()[0]
    assert row["days"] > 0
    assert row["forecast_mae"] < row["baseline_mae"]


def test_old_reports_change_the_fit(spark):
    # Made-up counts: a flat month, with or without a high day three months earlier.
    month = [("A", f"2021-05-{d:02d}", 10) for d in range(1, 31)]
    fits = []
    for rows in (month, [("A", "2021-02-01", 100_000), *month]):
        cases = spark.createDataFrame(rows, "location string, day string, new_cases bigint").withColumn(
            "date", F.col("day").cast("timestamp_ntz"))
        fits.append(FC.trend_fit(cases).first())
    assert fits[0]["days_used"] == 30 and fits[1]["days_used"] == 31
    assert abs(fits[0]["slope"]) < 1e-9 and fits[1]["slope"] != fits[0]["slope"]

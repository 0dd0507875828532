"""Published views and the coverage snapshot: republishing replaces, reads re-evaluate."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import canonical, source_dir
from panelwash.plans import panel as P
from panelwash.plans import views as V
from panelwash.sources.tables import read_table, remove_own_table, shared_root, snapshot_table, table_path


def test_published_views_equal_the_analyses(spark):
    paths = [table_path(source_dir("sf0.001"), name) for name in ("case_reports", "dose_reports")]
    cases, doses = (P.current_reports(spark.read.parquet(path)) for path in paths)
    direct = {
        "fatality_rate_series": P.fatality_rate_series(cases, "%norvassa%"),
        "infection_rate_series": P.infection_rate_series(cases, "norvassa"),
        "peak_infection_rate": P.peak_infection_rate(cases),
        "peak_deaths_by_location": P.peak_deaths_by_location(cases),
        "cases_by_continent": P.cases_by_continent(cases),
        "global_fatality_rate": P.global_fatality_rate(cases),
        "full_coverage": P.full_coverage(P.joined_panel(cases, doses)),
    }
    for _ in range(2):
        counts = {r["view_name"]: r["row_count"] for r in V.publish_exploration_views(spark, *paths).collect()}
        assert set(counts) == set(V.EXPLORATION_VIEWS)
    for query, want in direct.items():
        view = spark.newSession().table(P.VIEW_NAMES[query])
        assert view.columns == want.columns
        assert canonical(view.collect()) == canonical(want.collect()), query
        assert counts[P.VIEW_NAMES[query]] == want.count()


def test_views_show_reports_that_arrive_later(spark, tmp_path):
    feed = str(tmp_path / "feed")
    cases = read_table(spark, source_dir("sf0.001"), "case_reports")
    cases.write.parquet(feed)
    V.publish_exploration_views(spark, feed, table_path(source_dir("sf0.001"), "dose_reports"))
    before = sum(r["total_cases"] for r in spark.table("continents_death_count").collect())
    # A made-up later report for an existing location-day adds one case.
    row = P.current_reports(cases).where(F.col("continent").isNotNull()).orderBy("location", "date").limit(1)
    newer = row.withColumn("new_cases", F.coalesce("new_cases", F.lit(0)) + 1) \
        .withColumn("reported_at", F.col("reported_at") + F.expr("INTERVAL 1 DAY"))
    newer.select(cases.columns).write.mode("append").parquet(feed)
    assert sum(r["total_cases"] for r in spark.table("continents_death_count").collect()) == before + 1


def copies(spark, name):
    folder = os.path.join(shared_root(spark).removeprefix("file:"), "panelwash", name)
    return sorted(os.listdir(folder)) if os.path.isdir(folder) else []


def test_snapshot_equals_full_coverage_and_replaces_itself(spark):
    cases = read_table(spark, source_dir("sf0.001"), "case_reports")
    doses = read_table(spark, source_dir("sf0.001"), "dose_reports")
    first = sorted(V.full_coverage_snapshot(cases, doses).collect())
    kept = copies(spark, V.COVERAGE_SNAPSHOT)
    second = V.full_coverage_snapshot(cases, doses)
    assert len(copies(spark, V.COVERAGE_SNAPSHOT)) == len(kept) == 1 and copies(spark, V.COVERAGE_SNAPSHOT) != kept
    direct = P.full_coverage(P.joined_panel(P.current_reports(cases), P.current_reports(doses)))
    assert first == sorted(direct.collect()) == sorted(second.collect())
    assert spark.table(V.COVERAGE_SNAPSHOT).count() == direct.count()


def test_failed_snapshot_leaves_the_earlier_copy(spark):
    snapshot_table(spark.range(3), "kept_snapshot")
    failing = spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        snapshot_table(failing, "kept_snapshot")
    assert spark.table("kept_snapshot").count() == 3


def test_only_own_tables_are_removed(spark, tmp_path):
    location = str(tmp_path / "theirs")
    spark.range(1).write.parquet(location)
    with pytest.raises(ValueError):
        remove_own_table(spark, location)
    snapshot_table(spark.range(2), "given_place", location=str(tmp_path / "given"))
    snapshot_table(spark.range(4), "given_place")
    assert spark.read.parquet(str(tmp_path / "given")).count() == 2

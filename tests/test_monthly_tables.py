"""Tables kept by calendar month, the jobs that merge into them, and streams over folder tables."""

from __future__ import annotations

import os
from datetime import datetime, date

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, canonical, source_dir
from panelwash.plans import revisions as V
from panelwash.plans.ingest import run_load_case_files, run_upsert_clean_sales
from panelwash.sources.schemas import CASE_REPORT_SCHEMA, UPLOAD_LINES_SCHEMA
from panelwash.sources.tables import read_table, table_path
from panelwash.sources.versioned import VersionedTable
from panelwash.streaming import ingest_stream as IS
from panelwash.streaming import panel_stream as PS

PANEL = "location string, date timestamp_ntz, new_cases bigint"
FILED = PANEL + ", file_name string, line_no bigint"


def day(month, n):
    return datetime(2021, month, n)


def folders(table):
    return {name: sorted(os.listdir(f"{table.location}/versions/{name}")) for name in sorted(os.listdir(f"{table.location}/versions"))}


def test_backfill_writes_only_months_with_arrived_records(spark, tmp_path):
    """Made-up panel of three months; files bring a new day, a correction and two records for one day."""
    table = VersionedTable(str(tmp_path / "panel"), "date")
    table.commit(spark.createDataFrame([("a", day(1, 1), 5), ("a", day(2, 1), 7), ("b", day(2, 1), None), ("a", day(3, 1), 1)], PANEL), 0)
    records = spark.createDataFrame([
        ("a", day(2, 1), 70, "cases_2", 3), ("a", day(2, 1), 71, "cases_10", 9), ("b", day(2, 9), 2, "cases_2", 4),
        ("c", day(4, 1), None, "cases_2", 5), (None, day(1, 1), 9, "cases_2", 6), ("a", None, 9, "cases_2", 7)], FILED)
    want = [(date(2021, 1, 1), 1, 0, 0, 5), (date(2021, 2, 1), 3, 1, 1, 72), (date(2021, 3, 1), 1, 0, 0, 1), (date(2021, 4, 1), 1, 1, 0, None)]
    assert sorted(tuple(r) for r in V.backfill_case_months(table, records, 1).collect()) == want
    first, second = folders(table).values()
    assert [len([f for f in names if f.startswith("__part")]) for names in (first, second)] == [3, 2]
    merged = canonical(table.current(spark).collect())
    again = V.backfill_case_months(table, records, 2).orderBy("month").collect()
    assert canonical(table.current(spark).collect()) == merged
    assert [tuple(r)[2:4] for r in again] == [(0, 0), (0, 2), (0, 0), (0, 1)]


def test_merged_revisions_equal_the_current_panel(spark, tmp_path):
    reports = read_table(spark, source_dir("sf0.001"), "case_reports")
    merged = V.merge_case_revisions(reports, VersionedTable(str(tmp_path / "panel"), "date"))
    assert_same_rows(merged.select(reports.columns), V.MERGE_CASE_REVISIONS_SQL, source_dir("sf0.001"))


@pytest.fixture(scope="module")
def in_parts(spark, tmp_path_factory):
    """The sf0.001 tables that the streams read, each as a folder of several part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("case_reports", "upload_lines", "sales_staging"):
        read_table(spark, source_dir("sf0.001"), name).repartition(3).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("run, sql", [
    (PS.run_stream_current_panel, PS.STREAM_CURRENT_PANEL_SQL),
    (PS.run_stream_daily_cases_by_continent, PS.STREAM_DAILY_CASES_BY_CONTINENT_SQL),
    (PS.run_stream_late_report_alerts, PS.STREAM_LATE_REPORT_ALERTS_SQL)])
def test_panel_streams_read_folder_tables(spark, in_parts, run, sql):
    assert_same_rows(run(spark, in_parts), sql, source_dir("sf0.001"))


@pytest.mark.parametrize("stream, batch", [
    (IS.run_stream_case_file_ingest, run_load_case_files), (IS.run_stream_sales_upsert, run_upsert_clean_sales)])
def test_ingest_streams_read_folder_tables(spark, in_parts, stream, batch):
    got, want = stream(spark, in_parts), batch(spark, source_dir("sf0.001"))
    assert canonical(got.select(want.columns).collect()) == canonical(want.collect())


def test_streams_of_empty_feeds_give_empty_tables(spark, tmp_path):
    for name, schema in (("case_reports", CASE_REPORT_SCHEMA), ("upload_lines", UPLOAD_LINES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(table_path(str(tmp_path), name))
    for run in (PS.run_stream_current_panel, PS.run_stream_daily_cases_by_continent, PS.run_stream_late_report_alerts,
                IS.run_stream_case_file_ingest):
        assert run(spark, str(tmp_path)).count() == 0


def test_month_of_a_missing_date_is_kept(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "panel"), "date")
    table.commit(spark.createDataFrame([("a", None, 1), ("a", day(1, 1), 2)], PANEL), 0)
    table.commit(spark.createDataFrame([("b", None, 3)], PANEL), 1)
    assert sorted(r["new_cases"] for r in table.current(spark).collect()) == [2, 3]
    assert not table.commit(spark.createDataFrame([("b", None, 4)], PANEL), 1)
    assert table.current(spark, months_of=table.current(spark).where(F.col("date").isNotNull())).count() == 1

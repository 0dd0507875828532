"""Appending arrived files to the exploration tables, seen through views from other sessions."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from conftest import canonical, source_dir
from panelwash.plans import panel as P
from panelwash.plans import refresh as R
from panelwash.plans.ingest import load_typed_files
from panelwash.sources import upload_lines as U
from panelwash.sources.schemas import CASE_EXPORT_SCHEMA
from panelwash.sources.tables import fresh_location, read_table


@pytest.fixture
def tables(spark):
    return R.ExplorationTables(f"exploration_{uuid.uuid4().hex}")


@pytest.fixture(scope="module")
def inputs(spark):
    folder = source_dir("sf0.001")
    return P.current_cases(spark, folder), P.current_doses(spark, folder), read_table(spark, folder, "upload_lines")


def expected_current_cases(spark, cases, lines):
    """The current rows picked in Python from the loaded records."""
    good = load_typed_files(U.check_case_lines(lines), CASE_EXPORT_SCHEMA, fresh_location(spark, "expected_cases")).good
    current = {(r["location"], r["date"]): tuple(r)[:26] for r in cases.collect()}
    arrived = [r for r in good.collect() if r["location"] is not None and r["date"] is not None]
    for row in sorted(arrived, key=lambda r: (r["file_name"].encode(), r["line_no"])):
        current[row["location"], row["date"]] = tuple(row)[:26]
    return spark.createDataFrame(list(current.values()), CASE_EXPORT_SCHEMA)


def peaks(session, tables):
    return canonical(tables.view(session, "countries_highest_infected").collect())


def test_a_second_session_sees_files_appended_later(spark, tables, inputs):
    cases, doses, lines = inputs
    names = sorted(r["file_name"] for r in U.files_of_kind(lines, "cases").select("file_name").distinct().collect())
    early = lines.where(F.col("file_name") < names[len(names) // 2])
    R.refresh_exploration(tables, cases, doses, early)
    reader = spark.newSession()
    assert peaks(reader, tables) == canonical(P.peak_infection_rate(expected_current_cases(spark, cases, early)).collect())
    # Only the tables grow; nothing is published again.
    assert tables.append_files(lines, "cases")
    want = canonical(P.peak_infection_rate(expected_current_cases(spark, cases, lines)).collect())
    assert peaks(spark.newSession(), tables) == want
    assert len(spark.newSession().catalog.listTables(tables.database)) == 4 + len(P.VIEW_NAMES)


def test_a_second_run_appends_nothing_and_rejects_are_kept(spark, tables, inputs):
    sizes = []
    for _ in range(2):
        R.refresh_exploration(tables, *inputs)
        sizes.append([tables.view(spark, name).count() for name in ("case_records", "dose_records", R.REJECTS, R.LEDGER)])
    assert sizes[0] == sizes[1] and sizes[0][2] > 0


def test_a_stopped_run_leaves_nothing_that_counts(spark, tables, inputs, monkeypatch):
    cases, doses, lines = inputs
    tables.declare(spark)
    tables.start(cases, doses)
    tables.publish(spark)
    before = peaks(spark, tables)

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(R.ExplorationTables, "_commit", stop)
        with pytest.raises(RuntimeError):
            tables.append_files(lines, "cases")
    assert tables.view(spark, "case_records").count() > cases.count()
    assert peaks(spark.newSession(), tables) == before
    assert tables.append_files(lines, "cases")
    assert peaks(spark.newSession(), tables) == canonical(
        P.peak_infection_rate(expected_current_cases(spark, cases, lines)).collect())

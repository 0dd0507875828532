"""Streaming jobs fed by arrival folders the tests build, including restarts."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import source_dir
from panelwash.plans.panel import current_reports
from panelwash.sources.schemas import CASE_REPORT_COLUMNS
from panelwash.sources.tables import read_table
from panelwash.sources.versioned import VersionedTable
from panelwash.streaming import panel_stream as PS


@pytest.fixture(scope="module")
def reports(spark):
    return read_table(spark, source_dir("sf0.001"), "case_reports")


def _arrive(df, folder, name):
    df.write.parquet(f"{folder}/{name}")


def test_current_panel_survives_restart_and_out_of_order_reports(spark, reports, tmp_path):
    feed = tmp_path / "feed"
    cutoff = F.lit("2021-01-01 00:00:00").cast("timestamp_ntz")
    # Newer reports arrive first, older ones (and repeats) after a restart.
    _arrive(reports.where(F.col("reported_at") >= cutoff), feed, "a")
    panel = VersionedTable(str(tmp_path / "panel"))
    checkpoint = str(tmp_path / "checkpoint")
    PS.current_panel_stream(PS.report_stream(spark, str(feed), glob="*.parquet"),
                            panel, checkpoint).awaitTermination()
    _arrive(reports.where(F.col("reported_at") < cutoff), feed, "b")
    _arrive(reports.limit(50), feed, "c")
    PS.current_panel_stream(PS.report_stream(spark, str(feed), glob="*.parquet"),
                            panel, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in panel.current(spark).select(*CASE_REPORT_COLUMNS).collect())
    want = sorted(tuple(r) for r in current_reports(reports).select(*CASE_REPORT_COLUMNS).collect())
    assert got == want


def test_replayed_version_is_not_committed_twice(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "t"))
    df = spark.createDataFrame([(1,)], "x int")
    assert table.commit(df, 0) is True
    assert table.commit(spark.createDataFrame([(2,)], "x int"), 0) is False
    assert [r["x"] for r in table.current(spark).collect()] == [1]


def test_daily_totals_drop_late_reports(spark, reports, tmp_path):
    feed = tmp_path / "feed"
    halves = reports.randomSplit([0.5, 0.5], seed=3)
    _arrive(halves[0], feed, "a")
    totals = VersionedTable(str(tmp_path / "totals"))
    kept = VersionedTable(str(tmp_path / "kept"))
    checkpoint = str(tmp_path / "checkpoint")
    PS.daily_cases_by_continent_stream(PS.report_stream(spark, str(feed)), kept, totals,
                                       checkpoint).awaitTermination()
    _arrive(halves[1], feed, "b")
    PS.daily_cases_by_continent_stream(PS.report_stream(spark, str(feed)), kept, totals,
                                       checkpoint).awaitTermination()
    on_time = reports.where(F.col("reported_at") <= F.col("date") + F.expr("INTERVAL 14 DAYS"))
    want = sorted(tuple(r) for r in PS.daily_totals(current_reports(on_time)).collect())
    assert sorted(tuple(r) for r in totals.current(spark).collect()) == want


def test_late_alerts_list_every_late_row(spark, reports, tmp_path):
    feed = tmp_path / "feed"
    _arrive(reports, feed, "a")
    out, checkpoint = str(tmp_path / "alerts"), str(tmp_path / "checkpoint")
    PS.late_report_alerts_stream(PS.report_stream(spark, str(feed)), out, checkpoint).awaitTermination()
    PS.late_report_alerts_stream(PS.report_stream(spark, str(feed)), out, checkpoint).awaitTermination()
    got = spark.read.parquet(out)
    late = reports.where(F.col("reported_at") > F.col("date") + F.expr("INTERVAL 14 DAYS"))
    assert got.count() == late.count()
    assert all(r["delay_days"] >= 14 for r in got.collect())
    assert datetime(1970, 1, 1) < min(r["date"] for r in got.collect())


def test_case_file_stream_emits_each_record_once(spark, tmp_path):
    from panelwash.sources import upload_lines as U
    from panelwash.sources.schemas import CASE_EXPORT_SCHEMA
    from panelwash.streaming import ingest_stream as IS

    lines = read_table(spark, source_dir("sf0.01"), "upload_lines")
    parts = lines.randomSplit([0.4, 0.3, 0.3], seed=11)
    feed = tmp_path / "feed"
    sink = IS.CaseFileStream(str(tmp_path / "table"))
    checkpoint = str(tmp_path / "checkpoint")
    # Lines arrive in three uneven, unordered parts, with a restart after each.
    for i, part in enumerate(parts):
        _arrive(part, feed, f"part{i}")
        IS.case_file_stream(IS.line_stream(spark, str(feed)), sink, checkpoint).awaitTermination()
    want = U.store_checked(U.check_case_lines(lines), str(tmp_path / "batch"), CASE_EXPORT_SCHEMA)
    got = sink.table(spark)
    names = [f.name for f in CASE_EXPORT_SCHEMA.fields] + ["file_name", "line_no"]
    assert sorted(tuple(r) for r in got.select(*names).collect()) == \
        sorted(tuple(r) for r in want.good.select(*names).collect())
    assert sink.quarantine(spark).count() == want.bad.count()


def test_sales_stream_merge_matches_batch_merge_however_lines_are_split(spark, tmp_path):
    from panelwash.plans import ingest as I
    from panelwash.plans import sales as S
    from panelwash.streaming import ingest_stream as IS

    folder = source_dir("sf0.01")
    staging = read_table(spark, folder, "sales_staging")
    lines = read_table(spark, folder, "upload_lines")
    want = sorted(tuple(r) for r in I.upsert_clean_sales(staging, lines).collect())
    for name, weights in {"one": [1.0], "four": [0.4, 0.3, 0.2, 0.1]}.items():
        feed = tmp_path / name
        sink = IS.SalesUpsertStream(str(tmp_path / f"table-{name}"))
        sink.start(S.clean_sales_deduplicated(staging))
        for i, part in enumerate(lines.randomSplit(weights, seed=4)):
            _arrive(part, feed, f"part{i}")
            IS.case_file_stream(IS.line_stream(spark, str(feed)), sink,
                                str(tmp_path / f"checkpoint-{name}")).awaitTermination()
        sink.finish(spark)
        assert sorted(tuple(r) for r in sink.table(spark).collect()) == want, name


def test_finishing_handles_the_last_record_of_each_file_once(spark, tmp_path):
    from panelwash.sources import upload_lines as U
    from panelwash.sources.schemas import CASE_EXPORT_SCHEMA, UPLOAD_LINES_SCHEMA
    from panelwash.streaming import ingest_stream as IS

    # Made-up files: no final line break, a quote that never closes, a missing line.
    header = ",".join(CASE_EXPORT_SCHEMA.names) + "\n"
    row = "X,Asia,Xland,2021-01-0{}" + "," * 22
    lines = [(f"cases_{kind}.csv", 1, header) for kind in "abc"] + [
        ("cases_a.csv", 2, row.format(1) + "\n"), ("cases_a.csv", 3, row.format(2)),
        ("cases_b.csv", 2, row.format(1) + "\n"), ("cases_b.csv", 3, '"' + row.format(2) + "\n"),
        ("cases_b.csv", 4, row.format(3) + "\n"),
        ("cases_c.csv", 2, row.format(1)), ("cases_c.csv", 4, row.format(3) + "\n")]
    lines = spark.createDataFrame(lines, UPLOAD_LINES_SCHEMA)
    _arrive(lines, tmp_path / "feed", "all")
    sink = IS.CaseFileStream(str(tmp_path / "table"))
    IS.case_file_stream(IS.line_stream(spark, str(tmp_path / "feed")), sink,
                        str(tmp_path / "checkpoint")).awaitTermination()
    assert sink.table(spark).count() == 2
    sink.finish(spark)
    sink.finish(spark)
    whole = lines.where("file_name != 'cases_c.csv'")
    want = U.store_checked(U.check_case_lines(whole), str(tmp_path / "batch"), CASE_EXPORT_SCHEMA)
    places = lambda df: sorted((r["file_name"], r["line_no"]) for r in df.collect())
    assert places(sink.table(spark)) == places(want.good) == [("cases_a.csv", 2), ("cases_a.csv", 3), ("cases_b.csv", 2)]
    assert places(sink.quarantine(spark)) == places(want.bad) == [("cases_b.csv", 3)]


def test_case_file_stream_with_lines_arriving_backwards(spark, tmp_path):
    from panelwash.sources import upload_lines as U
    from panelwash.sources.schemas import CASE_EXPORT_SCHEMA
    from panelwash.streaming import ingest_stream as IS

    lines = read_table(spark, source_dir("sf0.001"), "upload_lines")
    feed = tmp_path / "feed"
    sink = IS.CaseFileStream(str(tmp_path / "table"))
    checkpoint = str(tmp_path / "checkpoint")
    top = lines.agg(F.max("line_no")).collect()[0][0]
    cuts = [top + 1, top * 3 // 4, top // 2, top // 4, 0]
    # The last quarter of every file arrives first, the first quarter last.
    for i in range(4):
        part = lines.where((F.col("line_no") >= cuts[i + 1]) & (F.col("line_no") < cuts[i]))
        _arrive(part, feed, f"part{i}")
        IS.case_file_stream(IS.line_stream(spark, str(feed)), sink, checkpoint).awaitTermination()
        if i < 3:
            # Line 1 has not arrived, so no record can be final yet.
            assert sink.frontier(spark).count() == 0
    want = U.store_checked(U.check_case_lines(lines), str(tmp_path / "batch"), CASE_EXPORT_SCHEMA)
    names = [f.name for f in CASE_EXPORT_SCHEMA.fields] + ["file_name", "line_no"]
    assert sorted(tuple(r) for r in sink.table(spark).select(*names).collect()) == \
        sorted(tuple(r) for r in want.good.select(*names).collect())


@pytest.mark.parametrize("sink_type", ["CaseFileStream", "SalesUpsertStream"])
def test_commit_reads_the_records_in_several_tasks(spark, tmp_path, sink_type):
    """One task for all records would need memory for each of their partitions at once."""
    from panelwash.streaming import ingest_stream as IS

    context, group = spark.sparkContext, f"commit-{tmp_path}"

    class Watched(getattr(IS, sink_type)):
        def handle(self, records, tag):
            super().handle(records, tag)
            context.setJobGroup(group, "what follows the records' own step")

    sink = Watched(str(tmp_path / "table"))
    try:
        sink.process(read_table(spark, source_dir("sf0.001"), "upload_lines"), 0)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    assert max(stage.numCompletedTasks for stage in stages if stage) > 1
    commits = [path for path in (tmp_path / "table" / "commits").rglob("*.parquet")]
    assert len(commits) == 1 and sink.frontier(spark).count() > 0

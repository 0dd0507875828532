"""Maintaining the stored case panel: merging later reports and arrived files.

The panel is kept by calendar month, and a merge reads and writes only the months
that it brings rows for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.operators.latest import latest_per_key
from panelwash.operators.merge import upsert_latest
from panelwash.plans.ingest import load_typed_files
from panelwash.plans.panel import CURRENT_CASES_SQL, PANEL_KEYS, current_cases, current_reports
from panelwash.sources import upload_lines as U
from panelwash.sources.schemas import CASE_EXPORT_SCHEMA
from panelwash.sources.tables import fresh_location, read_table, write_table
from panelwash.sources.versioned import VersionedTable

INITIAL_CUTOFF = "2021-01-01 00:00:00"


def merge_case_revisions(reports: DataFrame, panel: VersionedTable, cutoff: str = INITIAL_CUTOFF) -> DataFrame:
    """Start ``panel`` from the current rows of reports received before ``cutoff`` and merge the
    rest in two batches (the rest of the cutoff's year, then everything later).

    A report inserts a new key or replaces the stored row only when it arrived
    later; the final table equals the current panel over all reports.
    """
    at = F.col("reported_at")
    start = F.lit(cutoff).cast("timestamp_ntz")
    year_end = F.lit(f"{int(cutoff[:4]) + 1}-01-01 00:00:00").cast("timestamp_ntz")
    panel.commit(current_reports(reports.where(at < start)), 0)
    for number, batch in enumerate([reports.where((at >= start) & (at < year_end)), reports.where(at >= year_end)], 1):
        stored = panel.current(reports.sparkSession, months_of=batch)
        merged = current_reports(batch) if stored is None else upsert_latest(stored, batch, PANEL_KEYS, "reported_at")
        panel.commit(merged, number)
    return panel.current_or_empty(reports.sparkSession, reports.schema)


def backfill_case_months(panel: VersionedTable, records: DataFrame, version: int) -> DataFrame:
    """Merge case records of arrived files into the stored ``panel`` and report each month.

    ``records`` has the panel's columns, ``file_name`` and ``line_no``. The last record of a
    location and day, by file name and line, is inserted or takes the stored row's place;
    records without location or date are left out. A version that was merged before isn't
    merged again. The report has a row per month of the merged panel: its
    ``location_days``, how many of them this merge ``inserted`` or ``replaced``, and the sum of
    ``new_cases``.
    """
    spark = records.sparkSession
    dated = records.where("location IS NOT NULL AND date IS NOT NULL").withColumn("__line", F.struct("file_name", "line_no"))
    arrived = latest_per_key(dated, PANEL_KEYS, "__line").drop("__line", "file_name", "line_no")
    stored = panel.current(spark, months_of=arrived)
    known = arrived.select(*PANEL_KEYS).limit(0) if stored is None else stored.select(*PANEL_KEYS)
    # Written down, since the merge and the report both read them.
    arrived = write_table(arrived.join(known.withColumn("stored", F.lit(True)), list(PANEL_KEYS), "left"),
                          fresh_location(spark, "arrived_case_days"))
    rows = arrived.drop("stored")
    if stored is not None:
        rows = stored.join(rows, list(PANEL_KEYS), "left_anti").select(rows.columns).unionByName(rows)
    panel.commit(rows, version)

    month = F.trunc("date", "month").alias("month")
    changes = arrived.groupBy(month).agg(F.count_if(F.col("stored").isNull()).alias("inserted"), F.count_if("stored").alias("replaced"))
    merged = panel.current_or_empty(spark, rows.schema)
    return (
        merged.groupBy(month).agg(F.count("*").alias("location_days"), F.sum("new_cases").alias("new_cases"))
        .join(changes, "month", "left").fillna(0, ["inserted", "replaced"])
        .select("month", "location_days", "inserted", "replaced", "new_cases"))


def run_merge_case_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    panel = VersionedTable(fresh_location(spark, "case_panel_merged"), "date")
    return merge_case_revisions(read_table(spark, source_dir, "case_reports"), panel)


def run_backfill_case_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start a panel by month from the current cases and merge the arrived case files into it."""
    panel = VersionedTable(fresh_location(spark, "case_panel_by_month"), "date")
    panel.commit(current_cases(spark, source_dir).drop("reported_at"), 0)
    checked = U.check_case_lines(read_table(spark, source_dir, "upload_lines"))
    records = load_typed_files(checked, CASE_EXPORT_SCHEMA, fresh_location(spark, "case_files")).good
    return backfill_case_months(panel, records, 1)


MERGE_CASE_REVISIONS_SQL = CURRENT_CASES_SQL

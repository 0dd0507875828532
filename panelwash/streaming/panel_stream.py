"""Structured Streaming jobs over the case report feed.

* ``current_panel_stream`` keeps the latest report per (location, date) in the
  streaming state store and upserts every micro-batch's changed keys into a
  versioned panel table. A restart resumes from the checkpoint; a replayed
  batch finds its version committed and changes nothing, and an older or
  repeated report never replaces a newer one.
* ``daily_cases_by_continent_stream`` drops reports that arrive more than 14
  days after their day, keeps the latest counting report per key, and
  recomputes the continent totals of every day a batch touched.
* ``late_report_alerts_stream`` is a stateless side output of reports that
  arrived too late, written to an exactly-once file sink.

The feed is a folder of Parquet files; ``glob`` picks the files to read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelwash.functions import whole_days_between
from panelwash.operators.merge import upsert_latest
from panelwash.sources.schemas import CASE_REPORT_SCHEMA
from panelwash.sources.tables import fresh_location, stream_path
from panelwash.sources.versioned import VersionedTable

PANEL_KEYS = ("location", "date")
LATE_AFTER_DAYS = 14
DAILY_TOTALS_SCHEMA = T.StructType([
    T.StructField("continent", T.StringType()), T.StructField("date", T.TimestampNTZType()),
    T.StructField("new_cases", T.LongType()), T.StructField("locations", T.LongType())])


def report_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The case report feed in ``folder`` (and its subfolders, one per arrival) as a
    stream with the declared schema."""
    reader = (spark.readStream.schema(CASE_REPORT_SCHEMA)
              .option("pathGlobFilter", glob).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def latest_by_key(stream: DataFrame, keys: Sequence[str] = PANEL_KEYS,
                  version: str = "reported_at") -> DataFrame:
    """Streaming state of the latest row per key: ``max_by`` over the version.

    The other columns stay packed in the struct ``__latest``; ``unpack_latest``
    restores the row layout inside each micro-batch. Rows tied on the version
    must be identical repeats.
    """
    others = [c for c in stream.columns if c not in keys and c != version]
    return stream.groupBy(*keys).agg(
        F.max(version).alias(version),
        F.max_by(F.struct(*others), F.col(version)).alias("__latest"),
    )


def unpack_latest(batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of a ``latest_by_key`` micro-batch in the original column order."""
    return batch.select("*", "__latest.*").drop("__latest").select(*columns)


def merge_rows(table: VersionedTable, rows: DataFrame, keys: Sequence[str], version: str, number: int) -> None:
    """Merge persisted ``rows`` into ``table`` as version ``number``; a table kept in months
    reads and writes only the months of these rows."""
    stored = table.current(rows.sparkSession, months_of=rows)
    table.commit(rows if stored is None else upsert_latest(stored, rows, keys, version), number)
    rows.unpersist()


def upsert_batches(table: VersionedTable, keys: Sequence[str], version: str,
                   columns: Sequence[str]) -> Callable:
    """A ``foreachBatch`` function that merges each batch into ``table`` as version batch_id."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if table.has_version(spark, batch_id):
            return
        merge_rows(table, unpack_latest(batch, columns).persist(), keys, version, batch_id)
    return sink


def current_panel_stream(stream: DataFrame, panel: VersionedTable, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the job that keeps ``panel`` equal to the current report per key."""
    writer = (
        latest_by_key(stream).writeStream.outputMode("update")
        .foreachBatch(upsert_batches(panel, PANEL_KEYS, "reported_at", stream.columns))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def counting_reports(stream: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Reports that arrived within ``days`` of the day they describe."""
    return stream.where(F.col("reported_at") <= F.col("date") + F.expr(f"INTERVAL {days} DAYS"))


def daily_totals(kept: DataFrame) -> DataFrame:
    """New cases and kept reports per continent and day."""
    return (
        kept.where(F.col("continent").isNotNull())
        .groupBy("continent", "date")
        .agg(F.sum("new_cases").alias("new_cases"), F.count(F.lit(1)).alias("locations"))
    )


def daily_cases_by_continent_stream(stream: DataFrame, kept: VersionedTable,
                                    totals: VersionedTable, checkpoint: str,
                                    available_now: bool = True) -> StreamingQuery:
    """Start the job that keeps ``totals`` equal to the daily continent totals of the
    latest report per key among reports at most 14 days late."""
    reports = counting_reports(stream).select("location", "date", "continent", "new_cases",
                                              "reported_at")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if totals.has_version(spark, batch_id):
            return
        rows = unpack_latest(batch, reports.columns).persist()
        touched = rows.select("date").distinct().persist()
        touched.count()
        merge_rows(kept, rows, PANEL_KEYS, "reported_at", batch_id)
        now = kept.current(spark, months_of=touched)
        if now is not None:
            fresh = daily_totals(now.join(touched, "date", "left_semi"))
            previous = totals.current(spark, months_of=touched)
            if previous is not None:
                fresh = previous.join(touched, "date", "left_anti").select(*fresh.columns).unionByName(fresh)
            totals.commit(fresh, batch_id)
        touched.unpersist()

    writer = (
        latest_by_key(reports).writeStream.outputMode("update").foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def late_report_alerts(stream: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Every report arriving more than ``days`` after its day, with its delay in whole days."""
    late = F.col("reported_at") > F.col("date") + F.expr(f"INTERVAL {days} DAYS")
    return stream.where(late).select(
        "location", "date", "reported_at", "total_cases", "new_cases",
        whole_days_between("date", "reported_at").alias("delay_days"),
    )


def late_report_alerts_stream(stream: DataFrame, path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Start the side output of late reports into the Parquet folder ``path``."""
    writer = (
        late_report_alerts(stream).writeStream.format("parquet").outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------------------
# Runners: read the source folder's case_reports table as a stream, run the
# job until the available input is processed, and return its table.


def _job_folder(spark: SparkSession, name: str) -> str:
    return fresh_location(spark, name)


def run_stream_current_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _job_folder(spark, "stream_current_panel")
    panel = VersionedTable(f"{base}/panel", "date")
    stream = report_stream(spark, stream_path(source_dir, "case_reports"))
    current_panel_stream(stream, panel, f"{base}/checkpoint").awaitTermination()
    return panel.current_or_empty(spark, CASE_REPORT_SCHEMA)


def run_stream_daily_cases_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _job_folder(spark, "stream_daily_cases_by_continent")
    totals = VersionedTable(f"{base}/totals", "date")
    stream = report_stream(spark, stream_path(source_dir, "case_reports"))
    daily_cases_by_continent_stream(stream, VersionedTable(f"{base}/kept", "date"), totals,
                                    f"{base}/checkpoint").awaitTermination()
    return totals.current_or_empty(spark, DAILY_TOTALS_SCHEMA)


def run_stream_late_report_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _job_folder(spark, "stream_late_report_alerts")
    stream = report_stream(spark, stream_path(source_dir, "case_reports"))
    late_report_alerts_stream(stream, f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(late_report_alerts(stream).schema).parquet(f"{base}/alerts")


STREAM_CURRENT_PANEL_SQL = """
SELECT * FROM case_reports
QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1
"""

STREAM_DAILY_CASES_BY_CONTINENT_SQL = """
SELECT continent, date, sum(new_cases)::BIGINT AS new_cases, count(*) AS locations
FROM (SELECT * FROM case_reports WHERE reported_at <= date + INTERVAL 14 DAY
      QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1)
WHERE continent IS NOT NULL GROUP BY continent, date
"""

STREAM_LATE_REPORT_ALERTS_SQL = """
SELECT location, date, reported_at, total_cases, new_cases,
       CAST(trunc((epoch_us(reported_at) - epoch_us(date)) / 86400000000.0) AS BIGINT) AS delay_days
FROM case_reports WHERE reported_at > date + INTERVAL 14 DAY
"""

"""Streaming ingest of CSV exports whose lines arrive in any order.

Each micro-batch of lines is appended to an arrival store. For every file the
batch touched, the job finds the contiguous prefix of lines that has arrived
(line 1 up to the first missing line) and assembles the records in it with
the same two-level scan as the batch loader. A record is final once its
terminating line break (outside quotes) has arrived; the last record of a
prefix is held back until then, or until ``finish`` says that the input is
complete. New final records are handed to the sink -- case records are checked
against the typed layout and written once, partitioned into loaded rows and
quarantine; sales records are written as staged text -- and then the batch is
committed:

    lines/attempt=<id>/file_name=<f>/...            arrived lines (repeats collapse on read)
    data/batch=<batch>-<id>/...                     the records of one micro-batch
    started/...                                     the clean sales table before any arrival
    commits/batch=<batch>-<id>/...                  per file, the line after its last handled
                                                    record; written last

Each file's frontier -- the line after its last committed record -- is a
record boundary, so a batch reads only the lines from there on.
A replayed micro-batch finds its commit and does nothing; an attempt stopped
before its commit is ignored by readers and redone. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from panelwash.plans import sales as S
from panelwash.plans.ingest import merge_new_sales
from panelwash.sources import upload_lines as U
from panelwash.sources.schemas import (
    CASE_EXPORT_SCHEMA,
    SALES_STAGING_COLUMNS,
    UPLOAD_LINES_SCHEMA,
)
from panelwash.sources.tables import fresh_location, read_table, stream_path
from panelwash.sources.versioned import VersionedTable


def line_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving upload lines in ``folder`` (and its subfolders) as a stream."""
    reader = (spark.readStream.schema(UPLOAD_LINES_SCHEMA)
              .option("pathGlobFilter", glob).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def complete_records(lines: DataFrame, starts: DataFrame, at_end: bool = False) -> DataFrame:
    """Records of each file's arrived lines that are final.

    ``lines`` holds the distinct arrived lines of some files from each file's
    ``__from`` line on (given per file in ``starts``), where ``__from`` is a
    record boundary (1 at the start of a file).
    The usable part runs from ``__from`` to the line before the first missing
    one; its last record counts only once its terminating line has arrived, or
    ``at_end`` of the input if no earlier line of the file is missing.
    Returns ``file_name``, ``line_no`` (record start), ``record``, ``is_header``
    (only when reading from the start of the file) and ``next_line`` (the line
    after the record).
    """
    present = lines.select("file_name", "line_no")
    sentinels = starts.select("file_name", (F.col("__from") - 1).alias("line_no"))
    nexts = present.select("file_name", (F.col("line_no") - 1).alias("line_no"))
    gaps = (present.unionByName(sentinels).join(nexts, ["file_name", "line_no"], "left_anti")
            .groupBy("file_name").agg(F.min("line_no").alias("__prefix_end"),
                                      (F.count(F.lit(1)) == 1).alias("__whole")))
    prefix = (lines.join(gaps, "file_name")
              .where(F.col("line_no") <= F.col("__prefix_end")).drop("__prefix_end"))

    odd_quotes = (F.length("line") - F.length(F.regexp_replace("line", '"', ""))) % 2
    closing = prefix.groupBy("file_name").agg(
        (F.sum(odd_quotes) % 2 == 0).alias("__even"),
        F.max_by(F.col("line").endswith("\n"), F.col("line_no")).alias("__terminated"),
        F.max("line_no").alias("__end"),
        F.min("__from").alias("__from"),
        F.max("__whole").alias("__whole"),
    )
    records = U.assemble_records(prefix.drop("__from"), with_end=True)
    last = records.groupBy("file_name").agg(F.max("line_no").alias("__last_start"))
    return (
        records.join(closing, "file_name").join(last, "file_name")
        .where((F.col("line_no") < F.col("__last_start"))
               | (F.col("__even") & F.col("__terminated"))
               | (F.lit(at_end) & F.col("__whole")))
        .select("file_name", "line_no", "record",
                (F.col("is_header") & (F.col("__from") == 1)).alias("is_header"),
                (F.col("last_line") + 1).alias("next_line"))
    )


@dataclass(frozen=True)
class LineRecordStream:
    """The state folders of one streaming ingest of ``<kind>_`` files; subclasses
    decide what happens to each micro-batch's newly complete records (``handle``)."""
    location: str
    kind: str = "cases"

    def _read(self, spark: SparkSession, part: str) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.location}/{part}")
        except AnalysisException:
            return None

    def _commits(self, spark: SparkSession) -> DataFrame | None:
        return self._read(spark, "commits")

    def _committed_batches(self, spark: SparkSession) -> DataFrame | None:
        commits = self._commits(spark)
        return None if commits is None else commits.select("batch").distinct()

    def frontier(self, spark: SparkSession) -> DataFrame | None:
        """Per file, the line after its last committed record (a record boundary)."""
        commits = self._commits(spark)
        if commits is None:
            return None
        return (commits.where(F.col("file_name").isNotNull())
                .groupBy("file_name").agg(F.max("next_line").alias("next_line")))

    def _has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        committed = self._committed_batches(spark)
        return committed is not None and not committed.where(
            F.col("batch").startswith(f"{batch_id:020d}-")).isEmpty()

    def handle(self, records: DataFrame, tag: str) -> None:
        raise NotImplementedError

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` step: store lines, handle newly final records, commit.

        Only lines at or after each touched file's frontier are read, and the
        arrival store is partitioned by file so those reads prune to the
        touched files; a batch costs the new lines plus any lines still
        waiting for an earlier one.
        """
        spark = batch.sparkSession
        if self._has_batch(spark, batch_id):
            return
        arrivals = U.files_of_kind(batch, self.kind)
        (arrivals.write.partitionBy("file_name")
         .parquet(f"{self.location}/lines/attempt={uuid.uuid4().hex}"))
        self._advance(arrivals.select("file_name").distinct(), f"{batch_id:020d}")

    def finish(self, spark: SparkSession) -> None:
        """Handle the records still held back, once no more lines will come.

        The last record of a file may lack its line break or closing quote. Files
        with missing lines keep waiting. Finishing again changes nothing.
        """
        stored = self._read(spark, "lines")
        if stored is not None:
            self._advance(stored.select(F.col("file_name").cast("string")).distinct(), "finish", at_end=True)

    def _advance(self, touched: DataFrame, batch: str, at_end: bool = False) -> None:
        """Handle and commit the newly final records of the ``touched`` files."""
        spark = touched.sparkSession
        frontier = self.frontier(spark)
        todo = touched if frontier is None else touched.join(frontier, "file_name", "left")
        todo = todo.select("file_name", F.coalesce(
            F.col("next_line") if frontier is not None else F.lit(None).cast("bigint"),
            F.lit(1).cast("bigint")).alias("__from"))
        # Read with a declared schema so that folder names stay text (a file
        # named with digits only must not become a number).
        stored_lines = spark.read.schema(
            "line_no bigint, line string, attempt string, file_name string"
        ).parquet(f"{self.location}/lines")
        arrived = (
            stored_lines.drop("attempt")
            .join(todo, "file_name")
            .where(F.col("line_no") >= F.col("__from"))
            .dropDuplicates(["file_name", "line_no"])
            .persist()
        )
        records = complete_records(arrived, todo, at_end).persist()
        tag = f"{batch}-{uuid.uuid4().hex}"
        self.handle(records, tag)
        advanced = records.groupBy("file_name").agg(F.max("next_line").alias("next_line"))
        marker = spark.createDataFrame([(None, None)], "file_name string, next_line bigint")
        # A commit is one file, so that it appears whole or not at all. Only its few rows
        # per file go to one task; the records are read where they are.
        (advanced.unionByName(marker).repartition(1).write
         .parquet(f"{self.location}/commits/batch={tag}"))
        records.unpersist()
        arrived.unpersist()


@dataclass(frozen=True)
class CaseFileStream(LineRecordStream):
    """Typed case rows and quarantine of the records that complete in each batch."""

    def handle(self, records: DataFrame, tag: str) -> None:
        checked = U.check_typed(records, CASE_EXPORT_SCHEMA)
        checked.write.partitionBy("status").parquet(f"{self.location}/data/batch={tag}")

    def _committed(self, spark: SparkSession) -> U.ParsedLoad | None:
        data = self._read(spark, "data")
        batches = self._committed_batches(spark)
        if data is None or batches is None:
            return None
        rows = data.join(batches, "batch", "left_semi").drop("batch")
        return U.read_checked(rows, CASE_EXPORT_SCHEMA)

    def table(self, spark: SparkSession) -> DataFrame:
        """Typed case rows of every committed record; none before the first."""
        committed = self._committed(spark)
        if committed is None:
            origin = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
            return spark.createDataFrame([], T.StructType(CASE_EXPORT_SCHEMA.fields + origin))
        return committed.good

    def quarantine(self, spark: SparkSession) -> DataFrame | None:
        committed = self._committed(spark)
        return None if committed is None else committed.bad


@dataclass(frozen=True)
class SalesUpsertStream(LineRecordStream):
    """Merges arriving sales records into a clean table by UniqueID.

    A micro-batch only appends its records as staged text. Reading the table picks
    the latest (file, line) of each UniqueID and cleans these records together, so
    the result doesn't depend on how the lines were split into batches, and no
    batch rewrites the table. Started from a cleaned staging table (``start``)."""
    kind: str = "sales"

    @property
    def started(self) -> VersionedTable:
        return VersionedTable(f"{self.location}/started")

    def start(self, started: DataFrame) -> None:
        """Keep the starting clean table; a later call changes nothing."""
        self.started.commit(started, 0)

    def handle(self, records: DataFrame, tag: str) -> None:
        staged = U.bind_text(records, null_words=True).where(~F.col("malformed"))
        staged.drop("malformed").write.parquet(f"{self.location}/data/batch={tag}")

    def table(self, spark: SparkSession) -> DataFrame:
        """The merged clean table (21 columns)."""
        started = self.started.current(spark)
        if started is None:
            raise ValueError(f"{self.location} has no starting table")
        data, batches = self._read(spark, "data"), self._committed_batches(spark)
        if data is None or batches is None:
            return started
        arrived = data.join(batches, "batch", "left_semi").select(
            *SALES_STAGING_COLUMNS, F.struct("file_name", "line_no").alias("__version"))
        return merge_new_sales(started, arrived)


def case_file_stream(stream: DataFrame, sink: LineRecordStream, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start the streaming ingest of ``sink.kind`` files into ``sink``."""
    writer = stream.writeStream.foreachBatch(sink.process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_stream_case_file_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    base = fresh_location(spark, "stream_case_file_ingest")
    sink = CaseFileStream(f"{base}/table")
    stream = line_stream(spark, stream_path(source_dir, "upload_lines"))
    case_file_stream(stream, sink, f"{base}/checkpoint").awaitTermination()
    sink.finish(spark)
    return sink.table(spark)


def run_stream_sales_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    base = fresh_location(spark, "stream_sales_upsert")
    sink = SalesUpsertStream(f"{base}/table")
    sink.start(S.clean_sales_deduplicated(read_table(spark, source_dir, "sales_staging")))
    stream = line_stream(spark, stream_path(source_dir, "upload_lines"))
    case_file_stream(stream, sink, f"{base}/checkpoint").awaitTermination()
    sink.finish(spark)
    return sink.table(spark)

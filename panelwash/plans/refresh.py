"""Keeping the exploration up to date: arrived files are appended to declared tables,
and views that any session can read show the current rows.

One database holds everything:

* ``case_records`` and ``dose_records``, the typed tables. Besides the columns of the
  export a row keeps the file and line it came from, and the batch that appended it.
* ``rejected_records``, the records that do not fit their layout.
* ``loaded_files``, the files of each batch. This entry is written last and is what
  makes a batch count, so a run that stops half-way leaves rows that nobody sees, and
  the next run appends those files as a new batch. A file is appended once.
* the seven exploration views.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwash.plans import panel as P
from panelwash.plans.views import publish_views
from panelwash.sources import upload_lines as U
from panelwash.sources.schemas import CASE_EXPORT_SCHEMA, DOSE_EXPORT_SCHEMA
from panelwash.sources.tables import create_table, fresh_location, insert_select, read_table, remove_own_table, write_table

# How the records of each kind of file are checked, and where they go.
KINDS = {
    "cases": ("case_records", CASE_EXPORT_SCHEMA, U.check_case_lines),
    "doses": ("dose_records", DOSE_EXPORT_SCHEMA, U.check_dose_lines),
}
REJECTS, LEDGER = "rejected_records", "loaded_files"


def _schema(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


ORIGIN = _schema(file_name=T.StringType(), line_no=T.LongType(), batch=T.StringType())
REJECT_SCHEMA = _schema(file_name=T.StringType(), line_no=T.LongType(), record=T.StringType(), reason=T.StringType(), batch=T.StringType())
LEDGER_SCHEMA = _schema(kind=T.StringType(), file_name=T.StringType(), batch=T.StringType())


@dataclass(frozen=True)
class ExplorationTables:
    """The tables and views of one ``database``."""
    database: str

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def declare(self, spark: SparkSession) -> None:
        """Create the database and its tables where they are missing."""
        for table, schema, _ in KINDS.values():
            create_table(spark, table, T.StructType(schema.fields + ORIGIN.fields), self.database)
        create_table(spark, REJECTS, REJECT_SCHEMA, self.database)
        create_table(spark, LEDGER, LEDGER_SCHEMA, self.database)

    def start(self, cases: DataFrame, doses: DataFrame) -> None:
        """Fill the empty tables with the current panels; tables that were started keep their rows."""
        spark = cases.sparkSession
        started = spark.table(self._name(LEDGER)).where("file_name IS NULL")
        for kind, panel in (("cases", cases), ("doses", doses)):
            table, schema, _ = KINDS[kind]
            if started.where(F.col("kind") == kind).isEmpty():
                batch = uuid.uuid4().hex
                insert_select(panel.select(*schema.names, F.lit(None), F.lit(None), F.lit(batch)), self._name(table))
                self._commit(spark.range(1).select(F.lit(None)), kind, batch)

    def _commit(self, files: DataFrame, kind: str, batch: str) -> None:
        insert_select(files.select(F.lit(kind), files.columns[0], F.lit(batch)), self._name(LEDGER))

    def append_files(self, lines: DataFrame, kind: str) -> bool:
        """Append the records of all files of ``kind`` that were not appended before.

        Returns whether there were any."""
        spark = lines.sparkSession
        table, schema, check = KINDS[kind]
        loaded = spark.table(self._name(LEDGER)).where(F.col("kind") == kind).select("file_name")
        # Written down first, so that files arriving meanwhile wait for the next run.
        scratch = fresh_location(spark, "pending_files"), fresh_location(spark, "checked_records")
        pending = write_table(U.files_of_kind(lines, kind).select("file_name").distinct().join(loaded, "file_name", "left_anti"), scratch[0])
        if pending.isEmpty():
            remove_own_table(spark, scratch[0])
            return False
        batch = uuid.uuid4().hex
        checked = U.store_checked(check(lines.join(pending, "file_name", "left_semi")), scratch[1], schema)
        insert_select(checked.good.withColumn("batch", F.lit(batch)), self._name(table))
        insert_select(checked.bad.withColumn("batch", F.lit(batch)), self._name(REJECTS))
        self._commit(pending, kind, batch)
        for location in scratch:
            remove_own_table(spark, location)
        return True

    def _current_sql(self, kind: str) -> str:
        """The current row of each location and day: the record from the last line of the last
        file, or the row the table started with."""
        table, schema, _ = KINDS[kind]
        return f"""(SELECT {", ".join(schema.names)} FROM (
            SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY file_name DESC NULLS LAST, line_no DESC) AS recency
            FROM {self._name(table)}
            WHERE location IS NOT NULL AND date IS NOT NULL AND batch IN (SELECT batch FROM {self._name(LEDGER)})) WHERE recency = 1)"""

    def publish(self, spark: SparkSession) -> list[str]:
        """Publish the seven views; they show later appends without being published again."""
        return publish_views(spark, self._current_sql("cases"), self._current_sql("doses"), database=self.database)

    def view(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self._name(name))


def refresh_exploration(tables: ExplorationTables, cases: DataFrame, doses: DataFrame, lines: DataFrame) -> None:
    """Declare and start the tables, append the arrived files and publish the views.

    ``cases`` and ``doses`` are the current panels that new tables start with."""
    spark = lines.sparkSession
    tables.declare(spark)
    tables.start(cases, doses)
    for kind in KINDS:
        tables.append_files(lines, kind)
    tables.publish(spark)


def run_refresh_exploration_from_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a new exploration database and read its infection peaks from another session."""
    tables = ExplorationTables(f"exploration_{uuid.uuid4().hex}")
    refresh_exploration(tables, P.current_cases(spark, source_dir), P.current_doses(spark, source_dir),
                        read_table(spark, source_dir, "upload_lines"))
    return tables.view(spark.newSession(), P.VIEW_NAMES["peak_infection_rate"])

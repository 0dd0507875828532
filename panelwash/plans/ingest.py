"""Load jobs for CSV exports that arrive as raw lines.

* ``load_case_files`` / ``load_dose_files`` -- typed tables plus a quarantine of
  bad records (wrong field count or a value that fails its type).
* ``load_sales_files`` -- the staging table of 19 text columns with a
  ``malformed`` flag; nothing aborts the load.
* ``load_sales_null_tokens`` -- the same staging with blank and null-word
  fields turned into NULL as they are loaded.
* ``csv_reject_report`` -- per file, records read, loaded and rejected.
* ``incremental_case_load`` -- the typed case load run file batch by file
  batch with a ledger, so that a stopped and restarted job loads every file
  exactly once.
* ``upsert_clean_sales`` -- newly arrived sales merged into the deduplicated
  clean table by UniqueID.
* ``sales_correction_report`` -- what that merge changes in sales already
  there, field by field, for review before it is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.operators.latest import latest_per_key
from panelwash.plans import sales as S
from panelwash.sources import upload_lines as U
from panelwash.sources.incremental import FileLedgerLoad
from panelwash.sources.schemas import CASE_EXPORT_SCHEMA, DOSE_EXPORT_SCHEMA, SALES_STAGING_COLUMNS
from panelwash.sources.tables import fresh_location, read_table, write_table


def load_typed_files(checked: DataFrame, schema, location: str) -> U.ParsedLoad:
    """Write checked records once, partitioned into loaded rows and quarantine."""
    return U.store_checked(checked, location, schema)


def csv_reject_report(lines: DataFrame) -> DataFrame:
    """Per arrived file: records after the header, and how many each load takes or rejects.

    Case and dose records are judged by their typed layouts, sales records by
    their field count; a file of another kind loads nothing.
    """
    records = U.tokenized(U.assemble_records(lines).where(~F.col("is_header")))
    kind = U.file_kind(F.col("file_name"))
    _, case_ok, _ = U.typed_fields(F.col("__raw"), F.col("__f"), CASE_EXPORT_SCHEMA)
    _, dose_ok, _ = U.typed_fields(F.col("__raw"), F.col("__f"), DOSE_EXPORT_SCHEMA)
    sales_ok = F.size("__raw") == len(SALES_STAGING_COLUMNS)
    loaded = (F.when(kind == "cases", case_ok).when(kind == "doses", dose_ok)
              .when(kind == "sales", sales_ok).otherwise(F.lit(False)))
    counts = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(loaded, 1)).alias("loaded"))
    files = lines.select("file_name").distinct()
    return (
        files.join(counts, "file_name", "left")
        .select(
            "file_name", kind.alias("kind"),
            F.coalesce("records", F.lit(0)).alias("records"),
            F.coalesce("loaded", F.lit(0)).alias("loaded"),
        )
        .withColumn("rejected", F.col("records") - F.col("loaded"))
    )


def case_file_loader(location: str, files_per_batch: int = 1000) -> FileLedgerLoad:
    """The exactly-once loader of ``cases_`` files into the table at ``location``."""
    return FileLedgerLoad(location=location, kind="cases", check=U.check_case_lines,
                          schema=CASE_EXPORT_SCHEMA, files_per_batch=files_per_batch)


def new_sales_records(lines: DataFrame) -> DataFrame:
    """Arrived sales records with exactly 19 fields, the latest (file, line) per UniqueID,
    with null tokens turned into NULL."""
    staged = U.bind_text(U.assemble_records(U.files_of_kind(lines, "sales")), null_words=True)
    return (
        staged.where(~F.col("malformed"))
        .withColumn("__version", F.struct("file_name", "line_no"))
        .select(*SALES_STAGING_COLUMNS, "__version")
    )


def upsert_clean_sales(staging: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge newly arrived sales into the deduplicated clean table by UniqueID.

    Merging the same arrivals twice gives the same table.
    """
    return merge_new_sales(S.clean_sales_deduplicated(staging), new_sales_records(lines))


def clean_arrivals(arrived: DataFrame) -> DataFrame:
    """The latest arrived record per UniqueID, cleaned."""
    return S.clean_sales(latest_per_key(arrived, ["UniqueID"], "__version").drop("__version"))


def sales_correction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per sale in both clean tables and column whose value differs, with both values as text.

    NULL equals NULL and differs from everything else."""
    columns = [name for name in before.columns if name != "UniqueID"]

    def values(table: DataFrame, name: str) -> DataFrame:
        return table.select("UniqueID", F.struct(*[F.col(c).cast("string").alias(c) for c in columns]).alias(name))

    fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value"))
                       for c in columns])
    changed = F.filter(fields, lambda field: ~field["old_value"].eqNullSafe(field["new_value"]))
    return values(before, "old").join(values(after, "new"), "UniqueID").select("UniqueID", F.inline(changed))


def merge_new_sales(started: DataFrame, arrived: DataFrame) -> DataFrame:
    """Replace and add rows of the clean table ``started`` by the latest ``arrived`` records.

    The new records are cleaned on their own (address donors only among them) and
    written once, since the merge reads them twice.
    """
    cleaned_new = write_table(clean_arrivals(arrived), fresh_location(arrived.sparkSession, "new_clean_sales"))
    replaced = started.join(cleaned_new.select("UniqueID"), "UniqueID", "left_anti")
    return replaced.unionByName(cleaned_new)


# ---------------------------------------------------------------------------
# Runners


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "upload_lines")


def run_load_case_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_typed_files(U.check_case_lines(_lines(spark, source_dir)), CASE_EXPORT_SCHEMA,
                            fresh_location(spark, "case_files")).good


def run_load_dose_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_typed_files(U.check_dose_lines(_lines(spark, source_dir)), DOSE_EXPORT_SCHEMA,
                            fresh_location(spark, "dose_files")).good


def run_load_sales_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_table(U.load_sales_lines(_lines(spark, source_dir)),
                       fresh_location(spark, "sales_files"))


def run_load_sales_null_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = U.load_sales_lines(_lines(spark, source_dir), null_words=True).drop("malformed")
    return write_table(staged, fresh_location(spark, "sales_files_null_tokens"))


def run_csv_reject_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return csv_reject_report(_lines(spark, source_dir))


def run_incremental_case_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every case file once, then run again with nothing new; return the table."""
    loader = case_file_loader(fresh_location(spark, "incremental_case_load"))
    lines = _lines(spark, source_dir)
    loader.run(lines)
    loader.run(lines)
    return loader.table(spark)


def run_upsert_clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    merged = upsert_clean_sales(read_table(spark, source_dir, "sales_staging"),
                                _lines(spark, source_dir))
    return write_table(merged, fresh_location(spark, "clean_sales_merged"))


def run_sales_correction_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrections by the arrived files. Sales that no arrived record names cannot change, so only arrivals are compared."""
    arrived = clean_arrivals(new_sales_records(_lines(spark, source_dir)))
    return sales_correction_report(S.clean_sales_deduplicated(read_table(spark, source_dir, "sales_staging")), arrived)

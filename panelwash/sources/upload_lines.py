"""Loading CSV exports that arrive as a table of raw lines.

An uploaded file is stored as one row per physical line: ``file_name``,
``line_no`` (1-based) and ``line`` (with its terminator). A quoted field may
hold a line break, so a record can span lines; whether a line starts a new
record depends on the parity of quote characters in every line before it.

That parity is a prefix scan over the file. It is computed in two levels so
that no task ever holds a whole file: lines are grouped into blocks of
``BLOCK_LINES``, each block's parity is aggregated, a window over the (small)
per-file block table gives each block its starting parity, and a window inside
each block finishes the scan. The same two levels find, for a line that
continues a record, the line where that record started. Records are then
assembled by grouping their few lines, split into fields with one regular
expression, and bound by position to a declared schema.

Everything is built-in Spark SQL; no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwash.functions import null_tokens
from panelwash.sources.schemas import CASE_EXPORT_SCHEMA, DOSE_EXPORT_SCHEMA, SALES_STAGING_COLUMNS

BLOCK_LINES = 4096

# One CSV field after a comma (the record gets one in front): a quoted field
# (doubled quotes inside) or an unquoted run without commas. Possessive
# quantifiers keep the matcher from recursing on long fields.
FIELD_PATTERN = r'(?s),("(?:[^"]++|"")*+"|[^,]*+)'

# Typed text forms: an optional sign and digits; a plain decimal number; a day
# with an optional midnight time.
BIGINT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"

NULL_FIELD = "\\N"


LOADED = "loaded"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class ParsedLoad:
    """Good rows bound to the schema and quarantined bad records."""
    good: DataFrame
    bad: DataFrame


def files_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of files whose name starts with ``<kind>_``."""
    return lines.where(F.col("file_name").startswith(f"{kind}_"))


def file_kind(file_name: Column) -> Column:
    """The text before the first ``_`` of a file name (``cases``, ``doses``, ``sales``)."""
    return F.substring_index(file_name, "_", 1)


def assemble_records(lines: DataFrame, block_lines: int = BLOCK_LINES,
                     with_end: bool = False) -> DataFrame:
    """Join physical lines into CSV records.

    Returns ``file_name``, ``line_no`` (the line where the record starts),
    ``record`` (its text without the final line terminator) and ``is_header``
    (the first non-empty record of its file), and with ``with_end`` also
    ``last_line``, the record's last line. Empty records are dropped.

    A line starts a record when the quote parity before it is even. Within a
    block, ``__e`` is the parity of the block's earlier lines; one aggregate
    per block then gives the block's own parity, its last line with each value
    of ``__e`` and its first non-blank line, and one window over the small
    per-file block table turns these into the block's incoming parity, the
    last record start before it and the file's header line. The lines are
    shuffled twice: by block, and by record.
    """
    odd_quotes = (F.length("line") - F.length(F.regexp_replace("line", '"', ""))) % 2
    in_block = Window.partitionBy("file_name", "__block").orderBy("line_no")
    scanned = (
        lines.select(
            "file_name", "line_no", "line",
            odd_quotes.cast("int").alias("__q"),
            F.floor(F.col("line_no") / block_lines).alias("__block"),
        )
        .withColumn("__e", F.coalesce(
            F.sum("__q").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2)
    )
    blank = F.col("line").rlike(r"^\r?\n?$")
    blocks = scanned.groupBy("file_name", "__block").agg(
        (F.sum("__q") % 2).alias("__bq"),
        F.max(F.when(F.col("__e") == 0, F.col("line_no"))).alias("__last0"),
        F.max(F.when(F.col("__e") == 1, F.col("line_no"))).alias("__last1"),
        F.min(F.when(~blank, F.col("line_no"))).alias("__first_text"),
    )
    per_file = Window.partitionBy("file_name").orderBy("__block")
    earlier = per_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        blocks.withColumn("__off", F.coalesce(F.sum("__bq").over(earlier), F.lit(0)) % 2)
        .withColumn("__last_start", F.when(F.col("__off") == 0, F.col("__last0"))
                    .otherwise(F.col("__last1")))
        .withColumn("__prev_start", F.max("__last_start").over(earlier))
        .withColumn("__header_line", F.min("__first_text").over(
            per_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("file_name", "__block", "__off", "__prev_start", "__header_line")
    )
    # The lines are already partitioned by block, so only the block table moves
    # (or is broadcast, when adaptive execution measures it small enough).
    starts = (
        scanned.join(blocks, ["file_name", "__block"])
        .withColumn("__is_start", F.col("__e") == F.col("__off"))
        .withColumn("__start", F.coalesce(
            F.max(F.when(F.col("__is_start"), F.col("line_no"))).over(
                in_block.rowsBetween(Window.unboundedPreceding, 0)),
            F.col("__prev_start")))
    )
    records = (
        starts.groupBy("file_name", F.col("__start").alias("line_no"))
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__parts"),
             F.first("__header_line").alias("__header_line"),
             F.max("line_no").alias("last_line"))
        .select(
            "file_name", "line_no",
            F.regexp_replace(
                F.array_join(F.transform("__parts", lambda p: p["line"]), ""), r"\r?\n$", ""
            ).alias("record"),
            (F.col("line_no") == F.col("__header_line")).alias("is_header"),
            "last_line",
        )
        .where(F.col("record") != "")
    )
    return records if with_end else records.drop("last_line")


def split_fields(record: Column) -> Column:
    """The record's fields as an array of raw tokens (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(token: Column) -> Column:
    """Remove enclosing quotes and turn doubled quotes into one."""
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(token)


def _typed(value: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, True when a non-NULL value fails its type)."""
    if isinstance(dtype, T.LongType):
        typed = F.when(value.rlike(BIGINT_PATTERN), value.try_cast("bigint"))
    elif isinstance(dtype, T.DoubleType):
        typed = F.when(value.rlike(DOUBLE_PATTERN), value.try_cast("double"))
    elif isinstance(dtype, T.TimestampNTZType):
        day = F.try_to_date(F.substring(value, 1, 10), "yyyy-MM-dd")
        typed = F.when(value.rlike(DATE_PATTERN), day.cast("timestamp_ntz"))
    else:
        typed = value
    return typed, value.isNotNull() & typed.isNull()


def typed_fields(raw: Column, text: Column, schema: T.StructType) -> tuple[list[Column], Column, Column]:
    """Bind raw tokens ``raw`` (and their unquoted ``text``) by position to ``schema``.

    Returns the typed columns, a flag that the record is good, and the reason
    it is not. A field that is empty or ``\\N`` is NULL. A record is bad when its
    field count differs from the schema or a non-NULL field fails its type.
    """
    values = []
    failed_any = F.lit(False)
    for i, field in enumerate(schema.fields):
        value_text = F.get(text, i)
        token = F.get(raw, i)
        value = F.when((value_text != "") & (token != NULL_FIELD), value_text)
        typed, failed = _typed(value, field.dataType)
        values.append(typed.alias(field.name))
        failed_any = failed_any | F.coalesce(failed, F.lit(False))
    count_ok = F.size(raw) == len(schema.fields)
    good = count_ok & ~failed_any
    reason = (F.when(~count_ok, F.concat(F.lit("field count "), F.size(raw).cast("string")))
              .when(failed_any, F.lit("field type")))
    return values, good, reason


def tokenized(records: DataFrame) -> DataFrame:
    """Records with ``__raw`` (tokens as written) and ``__f`` (unquoted tokens)."""
    return (
        records.withColumn("__raw", split_fields(F.col("record")))
        .withColumn("__f", F.transform("__raw", unquote))
    )


def check_typed(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind non-header records by position to ``schema`` and mark each one.

    Returns the typed columns, ``file_name``, ``line_no``, the raw ``record``
    text, a ``reason`` for bad records and ``status`` (``loaded`` or
    ``quarantined``). No row is filtered here: a filter on the status would be
    pushed below the field split and repeat it for every column, so callers
    write the checked rows once, partitioned by status (``store_checked``).
    """
    body = tokenized(records.where(~F.col("is_header")))
    values, good, reason = typed_fields(F.col("__raw"), F.col("__f"), schema)
    return body.select(
        *values, "file_name", "line_no", "record", reason.alias("reason"),
        F.when(good, F.lit(LOADED)).otherwise(F.lit(QUARANTINED)).alias("status"),
    )


def store_checked(checked: DataFrame, location: str, schema: T.StructType) -> ParsedLoad:
    """Write checked records once to ``location`` partitioned by status; return the good
    rows and the quarantine read back from their partitions."""
    checked.write.mode("errorifexists").partitionBy("status").parquet(location)
    # Without any record there is no file to take the columns from.
    return read_checked(checked.sparkSession.read.schema(checked.schema).parquet(location), schema)


def read_checked(stored: DataFrame, schema: T.StructType) -> ParsedLoad:
    """Split stored checked records into good rows and quarantined records."""
    names = [f.name for f in schema.fields]
    return ParsedLoad(
        good=stored.where(F.col("status") == LOADED).select(*names, "file_name", "line_no"),
        bad=stored.where(F.col("status") == QUARANTINED)
        .select("file_name", "line_no", "record", "reason"),
    )


def bind_text(records: DataFrame, columns=SALES_STAGING_COLUMNS, null_words: bool = False) -> DataFrame:
    """Bind non-header records by position to text columns.

    Missing trailing fields are NULL, extra fields are dropped and ``\\N`` is
    NULL; an empty field stays ``''`` unless ``null_words`` also turns blank
    and null-word fields into NULL. Nothing is trimmed. ``malformed`` flags a
    record whose field count differs from the column count.
    """
    parsed = tokenized(records.where(~F.col("is_header")))
    values = []
    for i, name in enumerate(columns):
        token = F.get(F.col("__raw"), i)
        value = F.when(token != NULL_FIELD, F.get(F.col("__f"), i))
        if null_words:
            value = null_tokens(value)
        values.append(value.alias(name))
    return parsed.select(
        *values, "file_name", "line_no",
        (F.size("__raw") != len(columns)).alias("malformed"),
    )


def check_case_lines(lines: DataFrame) -> DataFrame:
    """Checked case records of the ``cases_`` files."""
    return check_typed(assemble_records(files_of_kind(lines, "cases")), CASE_EXPORT_SCHEMA)


def check_dose_lines(lines: DataFrame) -> DataFrame:
    """Checked dose records of the ``doses_`` files."""
    return check_typed(assemble_records(files_of_kind(lines, "doses")), DOSE_EXPORT_SCHEMA)


def load_sales_lines(lines: DataFrame, null_words: bool = False) -> DataFrame:
    """Staged text rows, with a malformed flag, from the ``sales_`` files."""
    return bind_text(assemble_records(files_of_kind(lines, "sales")), null_words=null_words)

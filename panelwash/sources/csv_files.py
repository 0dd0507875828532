"""Loading delimited files with Spark's CSV reader against declared schemas.

Fields bind by position and the header line is skipped. Fields are
comma-separated and ``"``-quoted, a doubled quote is one quote, and a blank
field is NULL. ``multi_line`` must be set for files whose quoted fields hold
line breaks; it stops a file being split across tasks, so it is off by
default. Files that arrive as rows of a line table are loaded by
``panelwash.sources.upload_lines`` instead, which handles such fields without
reading a file in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwash.sources.upload_lines import ParsedLoad

CORRUPT = "_corrupt_record"


def _reader(spark: SparkSession, schema: T.StructType, mode: str, escape: str,
            multi_line: bool, null_value: str | None):
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", escape)
        .option("mode", mode)
        .option("multiLine", multi_line)
        .option("enforceSchema", True)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader


def load_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   escape: str = '"', multi_line: bool = False,
                   null_value: str | None = None) -> DataFrame:
    """Read files into the declared ``schema``; a record that does not fit raises."""
    return _reader(spark, schema, "FAILFAST", escape, multi_line, null_value).csv(paths)


def load_csv_with_rejects(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                          escape: str = '"', multi_line: bool = False,
                          null_value: str | None = None) -> ParsedLoad:
    """Read files into ``schema`` keeping going: good rows, and rejected raw records.

    The reader's corrupt-record column flags records with a wrong field count
    or a value that fails its type. The rows are cached once so that both
    outputs read the files a single time.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    rows = (_reader(spark, with_corrupt, "PERMISSIVE", escape, multi_line, null_value)
            .option("columnNameOfCorruptRecord", CORRUPT).csv(paths)
            .withColumn("file_name", F.input_file_name())
            .cache())
    names = [f.name for f in schema.fields]
    return ParsedLoad(
        good=rows.where(F.col(CORRUPT).isNull()).select(*names),
        bad=rows.where(F.col(CORRUPT).isNotNull()).select("file_name", F.col(CORRUPT).alias("record")),
    )


def load_csv_staging(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                     escape: str = '"', multi_line: bool = False) -> DataFrame:
    """Read files as text columns without aborting; ``malformed`` flags records whose
    field count differs from ``columns``. Blank fields stay ``''`` here."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns]
                          + [T.StructField(CORRUPT, T.StringType(), True)])
    rows = (_reader(spark, schema, "PERMISSIVE", escape, multi_line, None)
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("emptyValue", "")
            .csv(paths))
    return rows.select(*columns, F.col(CORRUPT).isNotNull().alias("malformed"))


def load_with_transforms(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                         transforms: Mapping[str, Column], escape: str = '"',
                         multi_line: bool = False) -> DataFrame:
    """Stage files as text and apply an expression per column while loading."""
    staged = load_csv_staging(spark, paths, columns, escape, multi_line)
    return staged.withColumns(dict(transforms))

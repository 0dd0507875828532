"""A table kept as numbered versions in a shared folder.

Each commit writes new contents to a new folder and then a small commit record
naming it; readers take the highest committed version. A commit interrupted
before its record is written is invisible, and committing the same version number
twice keeps the first (so a replayed streaming batch changes nothing). Old
versions are kept; nothing is deleted.

A table may be kept in calendar months of a date column. A commit then writes only
the months of the rows it is given, and readers take the highest version of each
month, so a small batch costs as much as the months it touches and not as the table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

PART = "__part"


@dataclass(frozen=True)
class VersionedTable:
    location: str
    month_of: str | None = None

    def _commits(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.option("recursiveFileLookup", "true").parquet(f"{self.location}/commits")
        except AnalysisException:
            return None

    def _with_part(self, df: DataFrame) -> DataFrame:
        # The word in front keeps Spark from reading a month as a date.
        return df.withColumn(PART, F.coalesce(F.concat(F.lit("month-"), F.date_format(self.month_of, "yyyy-MM")), F.lit("undated")))

    def _parts(self, df: DataFrame) -> list[str]:
        """The months in ``df``: as many as the calendar has, however many rows there are."""
        return [row[PART] for row in df.select(PART).distinct().collect()]

    def has_version(self, spark: SparkSession, version: int) -> bool:
        commits = self._commits(spark)
        return commits is not None and not commits.where(F.col("version") == version).isEmpty()

    def current(self, spark: SparkSession, months_of: DataFrame | None = None) -> DataFrame | None:
        """The committed contents, or None before the first rows.

        With ``months_of``, a table kept in months gives only the months of those rows."""
        commits = self._commits(spark)
        if commits is None:
            return None
        if self.month_of and months_of is not None:
            commits = commits.where(F.col("part").isin(self._parts(self._with_part(months_of))))
        latest = commits.where("path IS NOT NULL").groupBy("part").agg(F.min(F.struct(-F.col("version"), "path")).alias("latest"))
        paths = [row["path"] for row in latest.select("latest.path").collect()]
        return spark.read.parquet(*paths) if paths else None

    def current_or_empty(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The committed contents; before the first rows an empty table of ``schema``."""
        current = self.current(spark)
        return spark.createDataFrame([], schema) if current is None else current

    def commit(self, df: DataFrame, version: int) -> bool:
        """Write ``df`` as ``version``; False (and nothing written) if it is committed already."""
        spark = df.sparkSession
        if self.has_version(spark, version):
            return False
        path = f"{self.location}/versions/{version:020d}-{uuid.uuid4().hex}"
        if self.month_of:
            written = self._with_part(df)
            written.write.mode("errorifexists").partitionBy(PART).parquet(path)
            parts = self._parts(spark.read.schema(written.schema).parquet(path))
            entries = [(version, part, f"{path}/{PART}={part}") for part in parts] or [(version, None, None)]
        else:
            df.write.mode("errorifexists").parquet(path)
            entries = [(version, None, path)]
        (spark.createDataFrame(entries, "version long, part string, path string")
         .coalesce(1).write.mode("errorifexists")
         .parquet(f"{self.location}/commits/{version:020d}-{uuid.uuid4().hex}"))
        return True

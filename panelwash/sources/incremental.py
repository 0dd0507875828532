"""Exactly-once loading of arrived files with a ledger of loaded files.

Layout under the table's location::

    data/batch=<id>/status=loaded/...       typed rows of one batch of files
    data/batch=<id>/status=quarantined/...  bad records of that batch
    ledger/batch=<id>/...                   the files of the batch; written last

A batch counts only once its ledger entry exists: the ledger write is the
commit. A job stopped before that leaves an uncommitted batch that readers
ignore, and its files are loaded again by the next run under a new batch id.
Files already in the ledger are skipped, so a run with nothing new changes
nothing. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from panelwash.sources.upload_lines import ParsedLoad, files_of_kind, read_checked


@dataclass
class FileLedgerLoad:
    location: str
    kind: str
    check: Callable[[DataFrame], DataFrame]
    schema: T.StructType
    files_per_batch: int = 1000

    def _read(self, spark: SparkSession, part: str) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.location}/{part}")
        except AnalysisException:
            return None

    def loaded_files(self, spark: SparkSession) -> DataFrame | None:
        """(file_name, batch) of every committed file."""
        return self._read(spark, "ledger")

    def run(self, lines: DataFrame, max_batches: int | None = None) -> int:
        """Load pending files batch by batch; return the number of batches committed."""
        spark = lines.sparkSession
        committed = 0
        while max_batches is None or committed < max_batches:
            files = files_of_kind(lines, self.kind).select("file_name").distinct()
            done = self.loaded_files(spark)
            if done is not None:
                files = files.join(done.select("file_name"), "file_name", "left_anti")
            names = [r.file_name for r in
                     files.orderBy("file_name").limit(self.files_per_batch).collect()]
            if not names:
                break
            batch = f"b{uuid.uuid4().hex}"
            checked = self.check(lines.where(F.col("file_name").isin(names)))
            (checked.write.mode("errorifexists").partitionBy("status")
             .parquet(f"{self.location}/data/batch={batch}"))
            (spark.createDataFrame([(n,) for n in names], "file_name string")
             .coalesce(1).write.mode("errorifexists")
             .parquet(f"{self.location}/ledger/batch={batch}"))
            committed += 1
        return committed

    def _committed(self, spark: SparkSession) -> ParsedLoad | None:
        rows = self._read(spark, "data")
        done = self.loaded_files(spark)
        if rows is None or done is None:
            return None
        batches = done.select("batch").distinct()
        return read_checked(rows.join(batches, "batch", "left_semi").drop("batch"), self.schema)

    def table(self, spark: SparkSession) -> DataFrame:
        """The loaded rows of every committed batch."""
        committed = self._committed(spark)
        if committed is None:
            raise ValueError(f"nothing has been loaded into {self.location}")
        return committed.good

    def quarantine(self, spark: SparkSession) -> DataFrame | None:
        """The bad records of every committed batch."""
        committed = self._committed(spark)
        return None if committed is None else committed.bad

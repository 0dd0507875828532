"""Keyed upserts of versioned rows.

A stored table and a batch of updates are combined by key, keeping per key
the row with the greatest version; on equal versions the stored row stays.
The result is written as a new version of the table (never over the one it
was read from), so a failed merge leaves the previous version intact and a
re-run of the same batch gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwash.sources.tables import write_table

_ORIGIN = "__stored"


def upsert_latest(stored: DataFrame, updates: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Per key, the row with the greatest ``version`` among stored and update rows.

    An update whose version is equal to or earlier than the stored row's
    changes nothing; a new key is inserted. Both inputs need the same columns.
    """
    columns = stored.columns
    both = (
        stored.select(*columns, F.lit(1).alias(_ORIGIN))
        .unionByName(updates.select(*columns, F.lit(0).alias(_ORIGIN)))
    )
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last(), F.col(_ORIGIN).desc())
    return (
        both.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .select(*columns)
    )


def merge_batches(initial: DataFrame, batches: Sequence[DataFrame], keys: Sequence[str],
                  version: str, locations: Sequence[str]) -> DataFrame:
    """Write ``initial`` and then one merged version per batch; return the last version.

    ``locations`` gives a new location for every version (``len(batches) + 1``).
    Each merge reads the version written before it, which cuts the lineage.
    """
    if len(locations) != len(batches) + 1:
        raise ValueError("one location per version is needed")
    table = write_table(initial, locations[0])
    for batch, location in zip(batches, locations[1:]):
        table = write_table(upsert_latest(table, batch, keys, version), location)
    return table

"""Names for columns that an operator adds to a table of any layout."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name

"""Session settings for running the jobs on a cluster.

The jobs read every setting from the session they are given and set none
themselves. ``recommended_settings`` gives a starting point sized from the
input volume: adaptive execution on (runtime broadcast decisions behind a
measured size, partition coalescing, skew-join splitting), shuffle partitions
sized so that a partition holds about ``target_partition_bytes`` of input, and
scans split into partitions of the same size.
"""

from __future__ import annotations

MB = 1 << 20


def recommended_settings(input_bytes: int, target_partition_bytes: int = 128 * MB,
                         min_partitions: int = 200) -> dict[str, str]:
    """Spark settings for jobs reading about ``input_bytes`` of Parquet."""
    partitions = max(min_partitions, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
    }


def apply_settings(spark, settings: dict[str, str]) -> None:
    """Apply runtime SQL settings to an existing session."""
    for key, value in settings.items():
        spark.conf.set(key, value)

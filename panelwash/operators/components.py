"""Connected components of an edge list, as iterated DataFrame joins.

Records that share a value are linked through a node for that value (a
record-to-value edge), so a value shared by many records costs one edge per
record instead of one per pair.

The algorithm keeps a parent label per node (initially the node itself) and
alternates two steps until no edge joins two different labels. Every round
merges at least two labels, so it always ends:

* hook: every label that shares an edge with a smaller label is pointed at
  the smallest such label (the larger label always points at the smaller,
  so no cycle can form);
* shortcut: every node takes its label's label, repeated until stable, so
  that labels are roots again.

Each round ends by writing the labels to the session's checkpoint folder,
which cuts the lineage; executors lost mid-job recompute at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwash.sources.tables import fresh_location, write_table


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably: ``checkpoint()`` into the context's checkpoint
    folder when it has one, else a table in a new location of the shared folder."""
    spark = df.sparkSession
    try:
        has_folder = bool(spark.sparkContext.getCheckpointDir())
    except Exception:
        # Sessions without a SparkContext handle (Spark Connect) write a table instead.
        has_folder = False
    if has_folder:
        return df.checkpoint(eager=True)
    return write_table(df, fresh_location(spark, "components"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected ``edges`` (columns ``src``, ``dst``,
    string node ids) with the smallest node id of its component.

    Returns ``node`` and ``component``.
    """
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    edges = _cut(edges)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    labels = _cut(nodes.distinct().withColumn("label", F.col("node")))

    while True:
        ends = (
            edges.join(labels.withColumnRenamed("node", "src").withColumnRenamed("label", "ls"), "src")
            .join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "ld"), "dst")
            .where(F.col("ls") != F.col("ld"))
        )
        hooks = (
            ends.select(F.greatest("ls", "ld").alias("label"), F.least("ls", "ld").alias("target"))
            .groupBy("label").agg(F.min("target").alias("target"))
        )
        hooks = _cut(hooks)
        if hooks.isEmpty():
            break
        labels = (
            labels.join(hooks, "label", "left")
            .select("node", F.coalesce("target", "label").alias("label"))
        )
        labels = _cut(labels)
        labels = _shortcut(labels)
    return labels.withColumnRenamed("label", "component")


def _shortcut(labels: DataFrame) -> DataFrame:
    """Point every node at its root by repeatedly taking the label's label."""
    while True:
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = labels.join(parents, "label", "left").select(
            "node", "label", F.coalesce("grand", "label").alias("grand"))
        jumped = _cut(jumped)
        if jumped.where(F.col("grand") != F.col("label")).isEmpty():
            return jumped.select("node", "label")
        labels = jumped.select("node", F.col("grand").alias("label"))

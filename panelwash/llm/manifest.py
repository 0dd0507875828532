"""A hash tree over a table: proves that a row belongs to it, and shows which rows were changed.

Every row is a leaf. The rows of a group (say, a language) are ordered by key and two
neighbours at a time become their hash until one is left, the group's root; the group
roots, ordered by group, give the root of the table in the same way.

The tree is built in aligned blocks of leaves, then blocks of block roots, and so on, so a
task holds one block of a tree of any height. What lies above a block reaches it as the
path of its root. Inside a block the tree is persistent: its nodes never change. A row that
arrives with other content makes a version of its own, which copies the ancestors of that
leaf and shares all other nodes; above the block the version goes on along the path.

Defined results: a NULL value differs from every value and from empty text; a NULL group
is a group of its own, before all others; NULL keys come first, and rows that share a key
are ordered by their hash; an empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwash.llm.ranges import in_ranges, number_in_groups
from panelwash.sources.tables import fresh_location, write_table

# A block has up to 2**HEIGHT leaves.
HEIGHT = 10
# Steps of a path: the neighbour is on the left, on the right, or there is none.
LEFT, RIGHT, ALONE = "<", ">", "="

# A node is its digest and its children; one that was alone has no right child.
Node = tuple[str, "Node | None", "Node | None"]


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or a dash for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _parent(left: Node, right: Node | None) -> Node:
    return sha256((left[0] + (right[0] if right else "")).encode()).hexdigest(), left, right


def build(leaves: Sequence[str], height: int | None = None) -> tuple[Node, int]:
    """The root over ``leaves`` and its height: just high enough, unless a height is given."""
    row: list[Node] = [(leaf, None, None) for leaf in leaves]
    built = 0
    while len(row) > 1 if height is None else built < height:
        row = [_parent(row[i], row[i + 1] if i + 1 < len(row) else None) for i in range(0, len(row), 2)]
        built += 1
    return row[0], built


def replaced(root: Node, height: int, place: int, leaf: str) -> Node:
    """The version of the tree with another leaf at ``place``: new ancestors, all else shared."""
    if not height:
        return leaf, None, None
    _, left, right = root
    if place >> (height - 1) & 1:
        return _parent(left, replaced(right, height - 1, place, leaf))
    return _parent(replaced(left, height - 1, place, leaf), right)


def path(root: Node, height: int, place: int) -> list[str]:
    """The neighbours on the way from the leaf at ``place`` up to the root."""
    steps = []
    for level in reversed(range(height)):
        _, left, right = root
        if place >> level & 1:
            steps.append(LEFT + left[0])
            root = right
        else:
            steps.append(RIGHT + right[0] if right else ALONE)
            root = left
    return steps[::-1]


def folded(digest: str, steps: Sequence[str]) -> str:
    """The root that a digest leads to along a path."""
    for step in steps:
        digest = sha256((step[1:] + digest if step[0] == LEFT else digest + step[1:]).encode()).hexdigest()
    return digest


def _block(nodes: pa.Table) -> tuple[Node, int, int]:
    """Root, height and first place of a block; ``nodes`` are in order.

    Only the first block of a tree can be a whole tree, and then it has fewer leaves than fit."""
    first = nodes["place"][0].as_py()
    whole = first == 0 and nodes.num_rows < 1 << HEIGHT
    return *build(nodes["digest"].to_pylist(), None if whole else HEIGHT), first


def _root(nodes: pa.Table) -> pa.Table:
    root, _, first = _block(nodes.sort_by("place"))
    return pa.table({"tree": nodes["tree"][:1], "place": [first >> HEIGHT], "digest": [root[0]]})


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Each node's path up to the root of the table, and the root its changed version leads to."""
    nodes = nodes.sort_by("place")
    root, height, first = _block(nodes)
    outer, top = above["path"][0].as_py(), above["root"][0].as_py()
    paths, roots = [], []
    unchanged = folded(root[0], outer)
    for place, (leaf, changed) in enumerate(zip(nodes["digest"].to_pylist(), nodes["changed"].to_pylist())):
        paths.append(path(root, height, place) + outer)
        other = changed is not None and changed != leaf
        roots.append(folded(replaced(root, height, place, changed)[0], outer) if other else unchanged)
    n = nodes.num_rows
    return pa.table({
        "tree": nodes["tree"], "place": nodes["place"], "key": nodes["key"], "digest": nodes["digest"],
        "subroot": pa.array([above["subroot"][0].as_py()] * n, pa.string()), "root": pa.array([top] * n, pa.string()),
        "path": pa.array(paths, pa.list_(pa.string())), "folded_root": pa.array(roots, pa.string())})


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, their block roots, the roots of blocks of those, up to one node per tree."""
    spark = nodes.sparkSession
    tiers = [nodes]
    while True:
        blocks = tiers[-1].select("tree", "place", "digest").groupBy("tree", F.shiftright("place", HEIGHT))
        tiers.append(write_table(blocks.applyInArrow(_root, "tree string, place bigint, digest string"),
                                 fresh_location(spark, "block_roots")))
        if tiers[-1].where("place > 0").isEmpty():
            return tiers


def _with_paths(tiers: list[DataFrame], top: DataFrame, key_type: str) -> DataFrame:
    """The nodes of the lowest tier with their paths, handed down from ``top`` tier by tier."""
    schema = (f"tree string, place bigint, key {key_type}, digest string, subroot string, root string, path array<string>, "
              "folded_root string")
    for nodes in reversed(tiers[:-1]):
        if "changed" not in nodes.columns:
            nodes = nodes.select("*", F.lit(None).cast(key_type).alias("key"), F.lit(None).cast("string").alias("changed"))
        blocks = nodes.select("tree", "place", "key", "digest", "changed").groupBy("tree", F.shiftright("place", HEIGHT))
        top = blocks.cogroup(top.select("tree", "place", "subroot", "root", "path").groupBy("tree", "place")).applyInArrow(_paths, schema)
    return top


def manifest(rows: DataFrame) -> DataFrame:
    """The tree over ``rows`` (``group``, ``key``, ``digest`` and ``changed``).

    ``digest`` is the row as recorded, ``changed`` as it arrived; NULL stands for unchanged.
    Returns per row ``key``, ``digest``, the group's ``subroot``, the ``root`` of the table, the
    ``path`` from the row to it, and ``folded_root``, the root that the arrived row leads to.
    """
    spark = rows.sparkSession
    # A sign before each group keeps the missing one apart, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    rows = write_table(rows.select(tree.alias("tree"), "key", "digest", "changed"), fresh_location(spark, "leaf_digests"))
    key_type = rows.schema["key"].dataType.simpleString()
    order = ["key", "digest"]
    leaves = number_in_groups(in_ranges(rows, "tree", order, "ordered_leaves"), "tree", order).withColumn("place", F.col("position") - 1)
    tiers = _tiers(leaves)

    # The group roots are the leaves of one more tree.
    groups = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    groups = write_table(number_in_groups(in_ranges(groups, "tree", ["of"], "group_roots"), "tree", ["of"]).select(
        "tree", (F.col("position") - 1).alias("place"), "of", "digest"), fresh_location(spark, "ordered_group_roots"))
    above = _tiers(groups.drop("of"))
    top = above[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast("array<string>").alias("path"))
    subroots = groups.select("of", "place", F.col("digest").alias("subroot")).join(
        _with_paths(above, top, key_type).select("place", "root", "path"), "place").select(
        F.col("of").alias("tree"), F.lit(0).cast("bigint").alias("place"), "subroot", "root", "path")
    return _with_paths(tiers, subroots, key_type).select("key", "digest", "subroot", "root", "path", "folded_root")


def proof_digest(path: Column) -> Column:
    """SHA-256 of all neighbours on a path, from the row to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.substring(step, 2, 64)), ""), 256)

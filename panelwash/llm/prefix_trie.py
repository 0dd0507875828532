"""How much of their openings conversations share, as a trie of turns.

A node of the trie is a sequence of turns with which at least one conversation starts.
For each node: how many conversations start with it, how many ways it goes on, and how
many characters a store that keeps every shared turn once would save below it.

1. Every turn of every conversation gets a digest of the turns up to it: the XOR of
   one hash per turn and place, which gives the digest before the turn as well.
2. Equal digests are one node. What a node adds to the sums of the nodes above it is
   put down to the smallest conversation through it.
3. Conversations are dealt into shards. A shard numbers its distinct digests with a
   minimal perfect hash, scatters the counts into flat arrays and adds them up through
   an array of parents, deepest nodes first. Shards share no state: a node that
   several shards meet has one partial sum in each, and these are added.

A conversation goes to a shard in stretches of turns. What later stretches hold is added
at the end of each earlier one, so a very long conversation is spread over shards too.

Turns are ordered by turn number, NULL first, then by role and text. Defined results: a
NULL role or text is empty; rows with a NULL conversation id are left out; without
conversations there is no node, otherwise the root, of depth 0, is one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from panelwash.llm.ranges import in_ranges, number_in_groups, running_xor
from panelwash.llm.words import BASE, mixed
from panelwash.operators.numbering import shuffle_partitions
from panelwash.sources.tables import fresh_location, write_table

# Turns of one conversation that go to a shard together, and turns per shard.
STRETCH_TURNS = 2048
SHARD_TURNS = 100_000
# Ids that are joined into one piece of text before a digest is taken over all pieces.
PIECE_IDS = 4096
KEY = ("key_a", "key_b")


class NodeSlots:
    """A minimal perfect hash of pairs of numbers: each distinct pair has its own slot 0..size-1.

    Keys that fall into a place of their own get the next free slot there; the others try
    again on the next level. Slots keep their pair, so a pair that was never put in is found out."""

    def __init__(self, a: np.ndarray, b: np.ndarray):
        for self._seed in count(1):
            left = np.unique(self._mix(a, b))
            self.size, self._levels, used = len(left), [], 0
            while len(left):
                places = self._places(left, len(self._levels), 2 * len(left))
                alone = np.bincount(places, minlength=2 * len(left)) == 1
                self._levels.append(np.where(alone, used + np.cumsum(alone) - 1, -1))
                used += int(alone.sum())
                left = left[~alone[places]]
            slots = self._slots(a, b)
            self.a, self.b = np.zeros(self.size, a.dtype), np.zeros(self.size, b.dtype)
            self.a[slots], self.b[slots] = a, b
            # Two pairs with one mixed key would share a slot; another seed parts them.
            if np.array_equal(self.a[slots], a) and np.array_equal(self.b[slots], b):
                break

    def _mix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mixed(mixed(a.view(np.uint64) + np.uint64(self._seed)) ^ b.view(np.uint64))

    def _places(self, keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level + 1) * BASE % (1 << 64))
        return (mixed(keys ^ salt) % np.uint64(size)).astype(np.int64)

    def _slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = self._mix(a, b)
        slots = np.full(len(keys), -1)
        for level, table in enumerate(self._levels):
            open_keys = np.flatnonzero(slots < 0)
            slots[open_keys] = table[self._places(keys[open_keys], level, len(table))]
        return slots

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each pair, -1 for pairs without one."""
        slots = self._slots(a, b)
        known = (slots >= 0) & (self.a[slots] == a) & (self.b[slots] == b) if self.size else slots >= 0
        return np.where(known, slots, -1)


def _sums_below(rows: pa.Table, stretch_turns: int) -> pa.Table:
    """Per distinct node of a shard, what the shard's nodes from it downwards add up to."""
    a, b, up_a, up_b, depth, leaves, saved = (rows[c].to_numpy() for c in (*KEY, "up_a", "up_b", "depth", "leaves", "saved"))
    nodes = NodeSlots(a, b)
    slots = nodes.find(a, b)
    parents, depths = np.full(nodes.size, -1), np.zeros(nodes.size, np.int64)
    # Above the first turn of a stretch the sums are carried on by the stretch before.
    parents[slots] = np.where((depth - 1) % stretch_turns == 0, -1, nodes.find(up_a, up_b))
    depths[slots] = depth
    sums = np.zeros((2, nodes.size), np.int64)
    np.add.at(sums[0], slots, leaves)
    np.add.at(sums[1], slots, saved)
    order = np.argsort(-depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        level = level[parents[level] >= 0]
        for total in sums:
            np.add.at(total, parents[level], total[level])
    return pa.table({"key_a": nodes.a, "key_b": nodes.b, "leaves": sums[0], "saved": sums[1]})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the pieces of each node, which follow each other in order."""
    open_key, digest = None, None

    def row(keys: list, digests: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
                                           pa.array(digests, pa.string())], names=[*KEY, "ends_sha256"])

    for batch in batches:
        keys, digests = [], []
        for key_a, key_b, piece in zip(*(batch.column(c).to_pylist() for c in (*KEY, "piece"))):
            if (key_a, key_b) == open_key:
                digest.update(b"," + piece.encode())
                continue
            if digest:
                keys.append(open_key)
                digests.append(digest.hexdigest())
            open_key, digest = (key_a, key_b), sha256(piece.encode())
        yield row(keys, digests)
    if digest:
        yield row([open_key], [digest.hexdigest()])


def number_turns(conversations: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``position``, ``role``, ``text``) of each conversation, numbered from 1."""
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["turn", "role", "text"]
    return number_in_groups(in_ranges(turns, "conv_id", order, "ordered_turns"), "conv_id", order).select(
        "conv_id", "position", "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn of a conversation its ``depth`` and the digests of the turns up to it and before it."""
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    steps = turns.select("conv_id", F.col("position").alias("depth"), F.sha2(content, 256).alias("digest"), F.length("text").cast("bigint").alias("size"))
    ranged = in_ranges(steps, "conv_id", ["depth"], "turn_digests")
    step = {name: F.xxhash64("digest", "depth", F.lit(name)) for name in KEY}
    return running_xor(ranged, "conv_id", ["depth"], step).select(
        "conv_id", "depth", "size", *KEY, *[F.col(name).bitwiseXOR(step[name]).alias(f"up_{name[-1]}") for name in KEY])


def _ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids (``conv_id``) of each node, ascending and separated by commas."""
    pieces = ends.groupBy(*KEY, F.floor(F.col("conv_id") / PIECE_IDS).alias("place")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece"))
    return pieces.repartition(shuffle_partitions(ends.sparkSession), *KEY).sortWithinPartitions(*KEY, "place").mapInArrow(
        _digests, "key_a bigint, key_b bigint, ends_sha256 string")


def _sums_per_node(prefixes: DataFrame, nodes: DataFrame, stretch_turns: int, shard_turns: int) -> DataFrame:
    """Per node the ``leaves`` and ``saved`` characters of all nodes from it downwards."""
    own = nodes.select("conv_id", "depth", "leaves", "saved")
    # A conversation that is the smallest of no node adds nothing.
    rows = prefixes.join(own.select("conv_id").distinct(), "conv_id", "left_semi").join(own, ["conv_id", "depth"], "left").fillna(
        0, ["leaves", "saved"]).withColumn("stretch", F.floor((F.col("depth") - 1) / stretch_turns))
    later = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("conv_id", "stretch").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).select(
        "conv_id", ((F.col("stretch") + 1) * stretch_turns).alias("depth"), F.sum("leaves").over(later).alias("later_leaves"),
        F.sum("saved").over(later).alias("later_saved")).where("later_leaves IS NOT NULL")
    rows = rows.join(carried, ["conv_id", "depth"], "left").fillna(0, ["later_leaves", "later_saved"]).select(
        F.pmod(F.xxhash64("conv_id", "stretch"), F.lit(1 + prefixes.count() // shard_turns)).alias("shard"), *KEY, "up_a", "up_b", "depth",
        (F.col("leaves") + F.col("later_leaves")).alias("leaves"), (F.col("saved") + F.col("later_saved")).alias("saved"))

    def sums(table: pa.Table) -> pa.Table:
        return _sums_below(table, stretch_turns)

    partial = rows.groupBy("shard").applyInArrow(sums, "key_a bigint, key_b bigint, leaves bigint, saved bigint")
    return partial.groupBy(*KEY).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch_turns: int = STRETCH_TURNS,
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie of ``turns``, which come from ``number_turns``.

    ``conversations`` lists all ``conv_id``, when some of them may have no turns.
    A node is told by ``conv_id``, the smallest conversation that starts with it, and its ``depth``.
    ``saved_tokens`` counts characters: for each node from this one downwards, those of its last
    turn times the conversations through it but one. ``ends_sha256`` digests the ids of the
    conversations that end here.
    """
    spark = turns.sparkSession
    prefixes = write_table(_prefixes(turns), fresh_location(spark, "turn_prefixes"))
    nodes = prefixes.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"),
        F.count("*").alias("n_convs"), ((F.count("*") - 1) * F.min("size")).alias("saved"))
    nodes = write_table(nodes, fresh_location(spark, "trie_nodes"))
    children = nodes.groupBy(F.col("up_a").alias("key_a"), F.col("up_b").alias("key_b")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, [*KEY], "left").fillna(0, ["n_children"]).withColumn("leaves", (F.col("n_children") == 0).cast("bigint"))

    everyone = (conversations or turns).select("conv_id").where("conv_id IS NOT NULL").distinct()
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("last"))
    ends = everyone.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"last.{name}", F.lit(0)).alias(name) for name in KEY])

    # The root, whose digest is that of no turns: zero.
    no_turns = [F.lit(0).cast("bigint").alias(name) for name in KEY]
    top = everyone.selectExpr("conv_id", "1 AS n_convs", "0 AS n_children", "0 AS leaves", "0 AS saved").unionByName(
        nodes.selectExpr("NULL AS conv_id", "0 AS n_convs", "int(depth = 1) AS n_children", "leaves", "saved")).agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "leaves", "saved")]).where(
        "n_convs > 0").select(
        *no_turns, "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        "n_convs", "n_children", F.greatest("leaves", F.lit(1)).alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    parents = nodes.select(*KEY, "conv_id").union(top.select(*KEY, "conv_id")).toDF("up_a", "up_b", "parent_conv_id")
    below = nodes.join(_sums_per_node(prefixes, nodes, stretch_turns, shard_turns), [*KEY]).join(parents, ["up_a", "up_b"]).select(top.columns)
    return top.union(below).join(_ends_digests(ends), [*KEY], "left").drop(*KEY).fillna(
        {"ends_sha256": sha256(b"").hexdigest()})

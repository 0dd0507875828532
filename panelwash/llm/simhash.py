"""Near-duplicate documents by SimHash: fingerprints joined through binary tries.

A fingerprint has 64 bits; a bit is set when more than half of a text's word
shingles have it set in their hash. Two fingerprints are linked when they differ in
few bits, and the connected components of these links are the groups.

The links come from a join of a binary trie with itself: pairs of nodes go down
together, the bits in which they differ add up, and a pair is dropped as soon as it
is over the limit. To spread this over tasks there are five tries, each with another
stretch of the fingerprint on top. Two fingerprints that differ in four bits agree in
one of five stretches, so in one of the tries they lie under the same top node. Top
nodes with many fingerprints are opened further, as pairs of their descendants, until
each pair fits a task.

Equal fingerprints count once, and a task returns one link per fingerprint that joins
another, not every pair it met.

Defined results: a NULL or blank text has fingerprint zero and is linked like any
other; a text with fewer words than a shingle is one shingle; rows that repeat an id
share a group; rows with a NULL id get a fingerprint and no group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelwash.operators.components import connected_components
from panelwash.sources.tables import fresh_location, read_table, write_table

SHINGLE_WORDS = 4
SEED = 42
BITS = 64
# Five stretches of at least 12 bits: one of them is equal if at most 4 bits differ.
STRETCHES = (0, 13, 26, 39, 52)
TOP_BITS = 12
MAX_DIFFERING = len(STRETCHES) - 1
# Bits by which nodes with many fingerprints are opened at a time.
STEP_BITS = 4
# Fingerprints under one pair of nodes, and under all pairs of one task.
PAIR_KEYS = 8_000
CELL_KEYS = 50_000
# Node pairs held at once.
HELD_PAIRS = 500_000
PIECE_BYTES = 1 << 20


def shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """Hashes of all runs of ``size`` words of a text, repeats included, piece by piece.

    Words are separated by ASCII white space, and A-Z are lower-cased."""
    held: list[bytes] = []
    runs, first = False, 0
    while first < len(text):
        # A piece ends where a word does.
        last = first + PIECE_BYTES
        while last < len(text) and not text[last:last + 1].isspace():
            last += 1
        words = held + text[first:last].lower().split()
        first = last
        if len(words) >= size:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
            yield np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - size + 1)
            runs = True
        held = words[len(words) - size + 1:] if len(words) >= size else words
    if held and not runs:
        yield np.array([xxh64_intdigest(b" ".join(held), SEED)], np.uint64)


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text in UTF-8; 0 without words."""
    total, ones = 0, np.zeros(BITS, np.int64)
    for hashes in shingle_hashes(text or b"", size):
        total += len(hashes)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(text.as_py(), size) for text in batch.column("text")), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], names=["id", "fingerprint"])


def near_pairs(keys: np.ndarray, nodes: np.ndarray, depth: int, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of keys that differ in at most ``limit`` bits, under pairs of trie nodes.

    ``keys`` are distinct and ascending within each node. A column of ``nodes`` is a pair of
    nodes ``depth`` bits down: where the keys of the first start and end, the same for the
    second, and in how many bits the two nodes differ so far. A node may be paired with itself.
    """
    ones = {}
    waiting = [(depth, nodes)]
    while waiting:
        depth, nodes = waiting.pop()
        if nodes.shape[1] > HELD_PAIRS:
            waiting += [(depth, half) for half in np.array_split(nodes, 2, axis=1)]
            continue
        # Two single keys need no further way down.
        single = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
        i, j = nodes[0, single], nodes[2, single]
        near = np.bitwise_count(keys[i] ^ keys[j]) <= limit
        if near.any():
            yield i[near], j[near]
        nodes = nodes[:, ~single]
        if not nodes.size:
            continue
        if depth not in ones:
            bit = (keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate(([0], np.cumsum(bit, dtype=np.int64)))
        a, a_end, b, b_end, differing = nodes
        # The keys of a node ascend, so those with the next bit set come last.
        a_cut = a_end - (ones[depth][a_end] - ones[depth][a])
        b_cut = b_end - (ones[depth][b_end] - ones[depth][b])
        same = a == b
        below = np.concatenate([
            np.stack([a, a_cut, b, b_cut, differing]),
            np.stack([a_cut, a_end, b_cut, b_end, differing]),
            np.stack([a, a_cut, b_cut, b_end, differing + 1]),
            np.stack([a_cut, a_end, b, b_cut, differing + 1])[:, ~same],
        ], axis=1)
        filled = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= limit)
        alone = (below[0] == below[2]) & (below[1] - below[0] == 1)
        waiting.append((depth + 1, below[:, filled & ~alone]))


def joined_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each pair (i, j); a label is the smallest position of its group."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(labels, higher := labels[labels]):
            labels = higher


def _cell_links(table: pa.Table, depth: int, limit: int) -> pa.Table:
    """One link for each fingerprint of the cell that belongs with an earlier one."""
    table = table.sort_by([(name, "ascending") for name in ("trie", "a", "b", "side")])
    columns = [table[name].to_numpy() for name in ("trie", "a", "b", "side")]
    keys, ids = table["key"].to_numpy().view(np.uint64), table["id"].to_numpy()
    changed = np.any([np.diff(column, prepend=column[:1]) != 0 for column in columns], axis=0)
    node = np.cumsum(changed)
    order = np.lexsort((keys, node))
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.diff(node, prepend=-1))
    ends = np.append(starts[1:], len(keys))
    a, b, side = (column[starts] for column in columns[1:])
    # The second node of a pair follows the first.
    first = np.flatnonzero(side == 0)
    second = np.where(a[first] == b[first], first, np.minimum(first + 1, len(starts) - 1))
    differing = np.bitwise_count((a[first] ^ b[first]).view(np.uint64)).astype(np.int64)
    nodes = np.stack([starts[first], ends[first], starts[second], ends[second], differing])
    labels = np.arange(len(keys))
    for i, j in near_pairs(keys, nodes, depth, limit):
        labels = joined_labels(labels, i, j)
    linked = np.flatnonzero(labels != np.arange(len(keys)))
    return pa.table({"src": ids[linked], "dst": ids[labels[linked]]})


def _rotated(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, BITS - bits)) if bits else value


def _node(key: str, depth: int) -> Column:
    """The trie node ``depth`` bits down that holds the key: its first bits."""
    return F.shiftrightunsigned(F.col(key), BITS - depth)


def near_links(prints: DataFrame, pair_keys: int = PAIR_KEYS) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints differing in at most four bits.

    ``prints`` has an ``id`` and a ``fingerprint`` per row, no fingerprint twice."""
    spark = prints.sparkSession
    tries = F.explode(F.array(*[
        F.struct(F.lit(i).alias("trie"), _rotated(F.col("fingerprint"), bits).alias("key")) for i, bits in enumerate(STRETCHES)]))
    keys = write_table(prints.select("id", tries.alias("of")).select("id", "of.*"), fresh_location(spark, "trie_keys"))

    def nodes(depth: int) -> DataFrame:
        return keys.groupBy("trie", _node("key", depth).alias("node")).agg(F.count("*").alias("n"))

    depth, found = TOP_BITS, []
    pairs = nodes(depth).where("n > 1").select("trie", F.col("node").alias("a"), F.col("node").alias("b"), "n")
    while True:
        pairs = write_table(pairs, fresh_location(spark, "node_pairs"))
        found.append(_links_below(keys, pairs.where(F.col("n") <= pair_keys), depth))
        large = pairs.where(F.col("n") > pair_keys).drop("n")
        if large.isEmpty():
            break
        depth += STEP_BITS
        first, second = (
            nodes(depth).select("trie", F.shiftrightunsigned("node", STEP_BITS).alias(side), F.col("node").alias(f"{side}_below"),
                                F.col("n").alias(f"{side}_n")) for side in ("a", "b"))
        same = F.col("a_below") == F.col("b_below")
        pairs = (
            large.join(first, ["trie", "a"]).join(second, ["trie", "b"])
            .where((F.col("a") != F.col("b")) | (F.col("a_below") <= F.col("b_below")))
            .where(F.bit_count(F.col("a_below").bitwiseXOR(F.col("b_below"))) <= MAX_DIFFERING)
            .select("trie", F.col("a_below").alias("a"), F.col("b_below").alias("b"),
                    F.when(same, F.col("a_n")).otherwise(F.col("a_n") + F.col("b_n")).alias("n"))
            .where("n > 1"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def _links_below(keys: DataFrame, pairs: DataFrame, depth: int) -> DataFrame:
    """The links under pairs of nodes at one depth; pairs share tasks up to ``CELL_KEYS`` keys."""
    cells = F.lit(1 + (pairs.agg(F.sum("n")).first()[0] or 0) // CELL_KEYS)
    sides = F.when(F.col("a") == F.col("b"), F.array(F.struct(F.lit(0).alias("side"), F.col("a").alias("node")))).otherwise(
        F.array(F.struct(F.lit(0).alias("side"), F.col("a").alias("node")), F.struct(F.lit(1).alias("side"), F.col("b").alias("node"))))
    ends = pairs.select(F.pmod(F.xxhash64("trie", "a", "b"), cells).alias("cell"), "trie", "a", "b", F.explode(sides).alias("end"))
    members = keys.withColumn("node", _node("key", depth)).join(ends.select("cell", "trie", "a", "b", "end.*"), ["trie", "node"])

    def links(table: pa.Table) -> pa.Table:
        return _cell_links(table, depth, MAX_DIFFERING)

    return members.select("cell", "trie", "a", "b", "side", "key", "id").groupBy("cell").applyInArrow(links, "src bigint, dst bigint")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, pair_keys: int = PAIR_KEYS) -> DataFrame:
    """Per document its ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id of its group.

    ``id_col`` holds whole numbers. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed = write_table(texts.mapInArrow(partial(_sign, size=shingle_words), "id bigint, fingerprint bigint"),
                         fresh_location(spark, "fingerprints"))
    prints = write_table(signed.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("id")),
                         fresh_location(spark, "distinct_fingerprints"))
    labels = connected_components(near_links(prints, pair_keys)).withColumnRenamed("node", "id")
    groups = prints.join(labels, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return signed.join(groups, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def run_simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of all documents."""
    return simhash_groups(read_table(spark, source_dir, "documents"))

"""Near-duplicate documents: MinHash candidates, exact confirmation, components.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold. The steps:

1. Every text gives one pass of one-permutation hashing: the hash range is cut
   into ``BANDS * ROWS`` bins, the smallest shingle hash of a bin is its
   signature value, and an empty bin borrows from a full one found by a fixed
   random probing order per bin (optimal densification).
2. Documents with equal shingle sets collapse into one representative, so a
   text copied many times costs one row from here on.
3. Signature values are hashed band by band into buckets. Each bucket links
   its members to one hub, a star, so a bucket of ``n`` members gives ``n - 1``
   candidate pairs instead of all pairs.
4. Candidate pairs are confirmed on their full shingle sets.
5. Connected components of the confirmed links are the duplicate groups. A
   star misses a link between two members that both differ from the hub, so in
   buckets that still hold several components, every member outside the largest
   one is compared with all members of the other components, each pair in the first
   bucket it shares. Members bring their shingles along, so a comparison ends where
   it is made and only links come out of it. After that, no two groups are left with
   an untested pair in a common bucket.

Defined results: a NULL or empty text has no shingles and links with nothing;
a text with fewer words than a shingle is one shingle; rows that repeat an id
get that id's group; rows with a NULL id form no group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.llm.words import WordBlock, mixed, row_slices, shingle_hashes, space_separated, text_blocks
from panelwash.operators.components import connected_components
from panelwash.sources.tables import fresh_location, read_table, write_table

# A pair at similarity 0.8 shares a band of 5 values with probability 0.33, so
# it shares none of 32 with probability 3 in a million.
BANDS = 32
ROWS = 5
BINS = BANDS * ROWS
# Texts whose pairs are confirmed together, and about how many pairs.
GROUP_TEXTS = 2000
CELL_PAIRS = 20_000
# Members of one bucket that are compared with each other in one task.
BLOCK_MEMBERS = 2000
# Signature pairs held at once.
HELD_PAIRS = 100_000
DEVIATIONS = 5
SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Bits of the filter that drops most texts that are not asked for before they are shuffled: 2 MB.
FILTER_BITS = 1 << 24

# Columns of the members that hubs are compared with.
MET = ("met_cell", "met_row", "met_column", "met_bucket", "met_id", "met_label", "met_count", "met_signature", "met_shingles", "outside")
SIGNATURE = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, signature binary"


@cache
def _probes() -> np.ndarray:
    """Per bin, the order in which it looks for a full bin to borrow from."""
    rng = np.random.default_rng(20)
    return np.argsort(rng.random((BINS, BINS)), axis=1).astype(np.int16)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash values of a non-empty, ascending array of shingle hashes."""
    # The top bits give the bin, so each bin is a run and its first value the smallest.
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    full = np.zeros(BINS, bool)
    values = np.zeros(BINS, np.uint64)
    full[bins[first]] = True
    values[bins[first]] = shingles[first]
    empty = np.flatnonzero(~full)
    if len(empty):
        order = _probes()[empty]
        values[empty] = values[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    return values


def band_hashes(values: np.ndarray) -> np.ndarray:
    """Bucket ids of a signature, one per band."""
    grid = values.reshape(BANDS, ROWS)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for j in range(ROWS):
        total = mixed(total + grid[:, j])
    return total


def document_shingles(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    for first, last in text_blocks(texts):
        block = WordBlock(texts[first:last], space_separated())
        words, bounds = block.hashes(), block.bounds
        for i in range(last - first):
            yield shingle_hashes(words[bounds[i]:bounds[i + 1]], size)


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for batch in batches for part in row_slices(batch)):
        n = batch.num_rows
        counts = np.zeros(n, np.int64)
        keys = np.zeros((2, n), np.uint64)
        bands, offsets, short = [], np.zeros(n + 1, np.int32), [None] * n
        for i, shingles in enumerate(document_shingles(batch.column("text").to_pylist(), size)):
            counts[i] = len(shingles)
            if len(shingles):
                keys[0, i] = shingles.sum(dtype=np.uint64)
                keys[1, i] = mixed(shingles + np.uint64(1)).sum(dtype=np.uint64)
                values = signature(shingles)
                bands.append(band_hashes(values))
                short[i] = mixed(values).astype(np.uint8).tobytes()
            offsets[i + 1] = len(bands) * BANDS
        values = np.concatenate(bands) if bands else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts), pa.array(keys[0].view(np.int64)),
             pa.array(keys[1].view(np.int64)),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64))),
             pa.array(short, pa.binary())],
            names=["id", "n_shingles", "set_a", "set_b", "bands", "signature"])


def _may_match(s1: np.ndarray, s2: np.ndarray, n1: np.ndarray, n2: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of signatures agree often enough for the wanted similarity.

    The share of agreeing values estimates the similarity; a pair goes when the
    estimate is more than ``DEVIATIONS`` standard deviations below the threshold,
    with the deviation of a set that has fewer shingles than bins widened to match.
    """
    wanted = percent / 100
    spread = np.sqrt(wanted * (1 - wanted) / np.minimum(np.minimum(n1, n2), BINS))
    return (s1 == s2).mean(axis=1) >= wanted - DEVIATIONS * spread


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BINS)


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose signatures agree too rarely for the wanted similarity."""
    for batch in batches:
        keep = _may_match(_signatures(batch.column("s1")), _signatures(batch.column("s2")),
                          batch.column("n1").to_numpy(), batch.column("n2").to_numpy(), percent)
        yield batch.select(["src", "dst"]).filter(pa.array(keep))


def _shared(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many values of ``one`` are in each of ``others``; all are ascending and without repeats."""
    values = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, values), len(one) - 1)
    starts = np.concatenate(([0], np.cumsum([len(other) for other in others])[:-1]))
    return np.add.reduceat(one[at] == values, starts, dtype=np.int64)


def _across(hubs: pa.Table, members: pa.Table, percent: int) -> pa.Table:
    """Pairs of a hub and a similar member of the same bucket but another component."""
    members = members.sort_by("met_bucket")
    hub, hub_label, n1, band = (hubs[c].to_numpy() for c in ("id", "label", "n_shingles", "band"))
    other, other_label, n2 = (members[c].to_numpy() for c in ("met_id", "met_label", "met_count"))
    own_sets, met_sets = hubs["shingles"], members["met_shingles"]
    s1, s2 = _signatures(hubs["signature"]), _signatures(members["met_signature"])
    is_hub = members["outside"].to_numpy()
    # The members of a hub's bucket are one run of the sorted rows.
    first, last = (np.searchsorted(members["met_bucket"].to_numpy(), hubs["bucket"].to_numpy(), side)
                   for side in ("left", "right"))
    counts = last - first
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) // HELD_PAIRS)) + 1
    found = [np.zeros((2, 0), np.int64)]
    for part in np.split(np.arange(len(hub)), cuts):
        n = counts[part]
        i = np.repeat(part, n)
        j = np.arange(n.sum()) + np.repeat(first[part] - np.cumsum(n) + n, n)
        # Two hubs meet twice, once from each side.
        fit = (hub_label[i] != other_label[j]) & (~is_hub[j] | (hub[i] < other[j])) & (
            np.minimum(n1[i], n2[j]) * 100 >= np.maximum(n1[i], n2[j]) * percent)
        i, j = i[fit], j[fit]
        fit = _may_match(s1[i], s2[j], n1[i], n2[j], percent)
        i, j = i[fit], j[fit]
        # A pair that shares several bands is compared in the first of them.
        equal = (s1[i] == s2[j]).reshape(-1, BANDS, ROWS).all(axis=2)
        fit = equal.argmax(axis=1) == band[i]
        i, j = i[fit], j[fit]
        for run in np.split(np.arange(len(i)), np.flatnonzero(np.diff(i)) + 1) if len(i) else ():
            one, met = i[run[0]], j[run]
            own = np.frombuffer(own_sets[int(one)].as_py(), np.uint32)
            sets = [np.frombuffer(met_sets[k].as_py(), np.uint32) for k in met.tolist()]
            # Shingles of one text that share a short hash may all be in the other text.
            lost = n1[one] - len(own) + n2[met] - [len(other_set) for other_set in sets]
            shared = _shared(own, sets) + lost
            alike = met[100 * shared >= percent * (n1[one] + n2[met] - shared)]
            found.append(np.sort(np.stack([np.full(len(alike), hub[one]), other[alike]]), axis=0))
    src, dst = np.unique(np.concatenate(found, axis=1), axis=1)
    return pa.table({"src": src, "dst": dst})


def _short_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text as 32-bit hashes, ascending.

    Few are lost by sharing a hash; a pair that passes is confirmed on its whole sets later."""
    for batch in (part for batch in batches for part in row_slices(batch)):
        sets = [np.unique(shingles.astype(np.uint32)).tobytes() for shingles in document_shingles(batch["text"].to_pylist(), size)]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.binary())], names=["id", "shingles"])


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """One text for each of ``ids``.

    A filter of ``FILTER_BITS`` bits goes to every task, however many ids there are, so that
    texts without a chance are dropped where they are read instead of being shuffled."""
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    rows = ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    held = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in rows:
        held[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    held = held.reshape(-1)

    @F.pandas_udf("boolean")
    def may_be_asked_for(places: pd.Series) -> pd.Series:
        at = places.fillna(1).to_numpy(np.int64) - 1
        return pd.Series((held[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return texts.where(may_be_asked_for(place)).join(ids, "id", "left_semi").dropDuplicates(["id"])


def _confirm(pairs: pa.Table, bodies: pa.Table, size: int, percent: int) -> pa.Table:
    """The pairs of one cell whose full shingle sets are similar enough."""
    place = {number: i for i, number in enumerate(bodies["id"].to_pylist())}
    sets = list(document_shingles(bodies["text"].to_pylist(), size))
    keep = []
    for src, dst in zip(pairs["src"].to_pylist(), pairs["dst"].to_pylist()):
        a, b = sets[place[src]], sets[place[dst]]
        shared = len(np.intersect1d(a, b, assume_unique=True))
        keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
    return pairs.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The candidate ``pairs`` that hold on the full texts.

    Both sides of a pair fall into one of ``n`` groups of at most about ``GROUP_TEXTS``
    texts; the pairs between two groups form a cell of about ``CELL_PAIRS`` pairs or
    fewer, and a text travels once to each cell that needs it, however many pairs it is
    in there."""
    ends = pairs.select(F.col("src").alias("id")).union(pairs.select(F.col("dst").alias("id"))).distinct()
    groups = F.lit(1 + max(ends.count() // GROUP_TEXTS, isqrt(pairs.count() // CELL_PAIRS)))
    cells = pairs.select("src", "dst", F.pmod(F.xxhash64("src"), groups).alias("row"), F.pmod(F.xxhash64("dst"), groups).alias("column"))
    needed = cells.select("row", "column", F.col("src").alias("id")).union(
        cells.select("row", "column", F.col("dst").alias("id"))).distinct().toDF("of_row", "of_column", "id")
    bodies = _texts_of(ends, texts)

    def confirm(left: pa.Table, right: pa.Table) -> pa.Table:
        return _confirm(left, right, size, percent)

    return cells.groupBy("row", "column").cogroup(needed.join(bodies, "id").groupBy("of_row", "of_column")).applyInArrow(
        confirm, "src bigint, dst bigint")


def _star_pairs(members: DataFrame, buckets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (src, dst) between the smallest id of each bucket and its other members.

    ``members`` has a representative ``id``, its set size and its signature;
    ``buckets`` lists the (``id``, ``bucket``) of all buckets with several members.
    """
    hubs = buckets.groupBy("bucket").agg(F.min("id").alias("src"))
    pairs = buckets.join(hubs, "bucket").where("id != src").select("src", F.col("id").alias("dst")).distinct()
    src, dst = (
        members.select(F.col("id").alias(end), F.col("n_shingles").alias(f"n{i}"), F.col("signature").alias(f"s{i}"))
        for i, end in ((1, "src"), (2, "dst")))
    return (
        pairs.join(src, "src").join(dst, "dst")
        .where(F.least("n1", "n2") * 100 >= F.greatest("n1", "n2") * percent)
        .select("src", "dst", "n1", "n2", "s1", "s2")
        .mapInArrow(partial(_alike, percent=percent), "src bigint, dst bigint")
    )


def _cross_pairs(members: DataFrame, buckets: DataFrame, labels: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (src, dst) between different components in all buckets that hold several.

    Every member outside a bucket's largest component is a hub and meets all members of
    the other components, so no pair is left out. Signatures are compared in blocks: the
    members of a large bucket are dealt over several blocks, and each pair of blocks is a
    group of its own; small buckets share a group.
    """
    rows = buckets.join(labels, "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")
    mixed = (
        rows.groupBy("bucket", "label").agg(F.count("*").alias("n"))
        .groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select("bucket", F.col("largest.label").alias("main"), F.expr(f"1 + n div {BLOCK_MEMBERS}").alias("blocks"))
    )
    rows = (
        rows.join(mixed, "bucket").withColumn("outside", F.col("label") != F.col("main")).drop("main")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    )
    rows = write_table(rows, fresh_location(buckets.sparkSession, "mixed_buckets"))
    cell = F.pmod("bucket", F.lit(1 + rows.count() // BLOCK_MEMBERS))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    sets = _texts_of(rows.select("id").distinct(), texts).mapInArrow(partial(_short_sets, size=size), "id bigint, shingles binary")
    sets = write_table(sets, fresh_location(buckets.sparkSession, "compared_sets"))
    rows = rows.join(members.select("id", "n_shingles", "signature"), "id").join(sets, "id").withColumn("cell", cell)
    hubs = rows.where("outside").select("cell", F.col("block").alias("row"), others.alias("column"),
                                        "bucket", "band", "id", "label", "n_shingles", "signature", "shingles")
    met = rows.select("cell", others.alias("row"), "block", "bucket", "id", "label", "n_shingles", "signature",
                      "shingles", "outside").toDF(*MET)

    def across(left: pa.Table, right: pa.Table) -> pa.Table:
        return _across(left, right, percent)

    return hubs.groupBy("cell", "row", "column").cogroup(met.groupBy(*MET[:3])).applyInArrow(
        across, "src bigint, dst bigint").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS,
                          percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document its ``n_shingles`` and ``component_id``, the smallest id of its group.

    ``id_col`` holds whole numbers. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = write_table(texts.mapInArrow(partial(_sign, size=shingle_words), SIGNATURE),
                         fresh_location(spark, "signatures"))
    sets = (
        signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("id").alias("first_id"))
    )
    sets = write_table(sets, fresh_location(spark, "shingle_sets"))
    distinct = signed.join(sets.select(F.col("first_id").alias("id")), "id", "left_semi").select(
        "id", "n_shingles", "bands", "signature").dropDuplicates(["id"])
    buckets = distinct.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = write_table(buckets.join(shared, "bucket", "left_semi"), fresh_location(spark, "shared_buckets"))
    # Documents that share no bucket take no further part.
    distinct = distinct.drop("bands").join(buckets.select("id").distinct(), "id", "left_semi")
    distinct = write_table(distinct, fresh_location(spark, "bucket_members"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = write_table(pairs, fresh_location(spark, "candidate_pairs"))
        return write_table(_confirmed(pairs, texts, shingle_words, percent), fresh_location(spark, "confirmed_links"))

    links = confirmed(_star_pairs(distinct, buckets, percent))
    labels = connected_components(links).withColumnRenamed("node", "id")
    more = confirmed(_cross_pairs(distinct, buckets, labels, texts, shingle_words, percent))
    if not more.isEmpty():
        labels = connected_components(links.union(more)).withColumnRenamed("node", "id")

    groups = sets.join(labels.withColumnRenamed("id", "first_id"), "first_id", "left").select("set_a", "set_b", "n_shingles",
        F.coalesce("component", "first_id").alias("component"))
    return (
        signed.drop("bands", "signature").join(groups, ["set_a", "set_b", "n_shingles"], "left")
        .select(F.col("id").alias(id_col), "n_shingles",
                F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
    )


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate groups of all documents by pairs of words, and the one document kept of each."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))

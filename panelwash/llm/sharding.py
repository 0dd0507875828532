"""Splitting a table into shards of bounded size by extendible hashing.

Every row hashes to a 64-bit path from its key. A shard is a prefix of the
path: starting from the empty prefix, only prefixes whose rows exceed the byte
limit split on one more bit. The sizes of many prefix lengths come from one
aggregation of small cells, and only cells that are still too large are looked
at again with more bits. Adding data therefore splits the shards that grew and
leaves the others as they are.

The last bits of the path come from the row, not the key, so even one key with
a large share of all rows spreads over several shards.

Defined results: a NULL text has size 0 and a NULL key hashes like any other;
a single row above the limit gets a shard of its own size; an empty table has
no shards. Written shards keep all columns of the table; where it has a ``shard``
of its own, the added one is called ``shard_``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.llm.columns import unused_name
from panelwash.sources.tables import fresh_location, read_table, write_table

SHARD_BYTES = 64 << 20
PATH_BITS = 60
# Of these, the bits that tell apart rows with the same key.
ROW_BITS = 20
# How many more bits one aggregation looks at.
BITS_AT_ONCE = 12


def assign_shards(df: DataFrame, keys: Sequence[str], size: Column, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``keys`` of every row with its ``n_bytes``, its ``shard`` (the bits of the
    prefix as text, empty when one shard holds all) and the ``shard_bytes`` of that shard."""
    return _sharded(df, keys, keys, size, shard_bytes).select("own.*", "n_bytes", "shard", "shard_bytes")


def _sharded(df: DataFrame, columns: Sequence[str], keys: Sequence[str], size: Column, shard_bytes: int) -> DataFrame:
    """Every row's ``columns`` as the struct ``own``, with its ``n_bytes``, ``shard`` and ``shard_bytes``."""
    spark = df.sparkSession
    key_bits = F.shiftrightunsigned(F.xxhash64(*keys), 64 - (PATH_BITS - ROW_BITS))
    row_bits = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - ROW_BITS)
    rows = df.select(F.struct(*columns).alias("own"), F.coalesce(size, F.lit(0)).cast("bigint").alias("n_bytes"),
                     (F.shiftleft(key_bits, ROW_BITS).bitwiseOR(row_bits)).alias("path"))
    # Written once, so that every step sees the same paths.
    rows = write_table(rows, fresh_location(spark, "shard_paths"))
    done, known = None, 0
    while True:
        bits = min(known + BITS_AT_ONCE, PATH_BITS)
        directory = write_table(_directory(rows, known, bits, shard_bytes), fresh_location(spark, "shard_directory"))
        joined = rows.withColumn("cell", _cell(bits)).join(directory, "cell").drop("cell")
        settled = joined.where("depth IS NOT NULL")
        done = settled if done is None else done.union(settled)
        if bits == PATH_BITS or directory.where("depth IS NULL").isEmpty():
            break
        rows, known = joined.where("depth IS NULL").drop("depth", "shard_bytes"), bits
    shard = F.when(F.col("depth") == 0, "").otherwise(
        F.expr(f"right(lpad(bin(shiftright(path, {PATH_BITS} - depth)), {PATH_BITS}, '0'), depth)"))
    return done.select("own", "n_bytes", shard.alias("shard"), "shard_bytes")


def _cell(bits: int) -> Column:
    return F.shiftright("path", PATH_BITS - bits)


def _directory(rows: DataFrame, known: int, bits: int, shard_bytes: int) -> DataFrame:
    """Per cell of ``bits`` bits the length and size of its shard's prefix: the shortest one of at
    least ``known`` bits within the limit. NULL if even the cell is too large and can still split."""
    cells = rows.groupBy(_cell(bits).alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n"))
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(known), F.lit(bits)))).withColumn(
        "prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    sizes = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("size"), F.sum("n").alias("n"))
    fits = (F.col("size") <= shard_bytes) | (F.col("n") == 1) | (F.col("depth") == PATH_BITS)
    shards = levels.select("cell", "depth", "prefix").join(sizes.where(fits), ["depth", "prefix"])
    best = shards.groupBy("cell").agg(F.min(F.struct("depth", F.col("size").alias("shard_bytes"))).alias("best"))
    return cells.select("cell").join(best, "cell", "left").select("cell", "best.depth", "best.shard_bytes")


def write_shards(df: DataFrame, keys: Sequence[str], size: Column, location: str,
                 shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write all rows of ``df`` to one folder per shard and return them with their ``shard``."""
    name = unused_name(df, "shard")
    rows = _sharded(df, df.columns, keys, size, shard_bytes).select("own.*", F.col("shard").alias(name))
    write_table(rows.repartition(name), location, [name])
    # With the schema given, shards such as 01 and 1 are not read as numbers; the empty one is read as NULL.
    return df.sparkSession.read.schema(rows.schema).parquet(location).fillna("", [name])


def run_document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document, by the bytes of its text."""
    return assign_shards(read_table(spark, source_dir, "documents"), ["doc_id"], F.octet_length("text"))

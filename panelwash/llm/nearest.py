"""Approximate nearest neighbours by largest inner product.

Distinct vectors are dealt into shards of bounded size. Each shard gets a
directed graph: a greedy search through the graph so far proposes neighbours
for a new vector, and relaxed pruning keeps those that no kept neighbour is
much closer to, so edges lead in different directions. A beam search then
answers every query in every shard, in blocks of queries, and the best results
over all shards are kept.

An extra component gives all vectors of a shard the same length, so that the
largest inner product is also the shortest distance. Scores are inner products
of the original vectors in double precision.

Equal vectors share one place in the graph. Since ties go to smaller ids, only
the first ``k + 1`` ids of a vector can ever be in a result of ``k``, and only
those are kept; this loses nothing.

Defined results: vectors that are NULL, zero or hold NULL, infinite or NaN
components take no part, as query or candidate; vectors are only compared with
those of the same dimension; a query with fewer candidates gets all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwash.sources.tables import fresh_location, read_table, write_table

NEIGHBOURS = 20
SHARD_VECTORS = 8192
QUERY_BLOCK = 4096
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 160
# An edge is dropped if a kept neighbour is this much closer to its end.
RELAXATION = 1.2
# Nodes whose neighbours a search reads in one step, and searches that run together.
EXPANDED = 4
TOGETHER = 512


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best points found for each query and their products, best first.

    ``graph`` lists each point's neighbours, -1 for none; the search enters at point 0.
    Places without a point have number -1."""
    n = len(queries)
    rows = np.arange(n)[:, None]
    found = np.full((n, width), -1)
    found[:, 0] = 0
    score = np.full((n, width), -np.inf, np.float32)
    score[:, 0] = queries @ points[0]
    read = np.ones((n, width), bool)
    read[:, 0] = False
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, [0, -1]] = True
    while not read.all():
        # Unread places first, in order of their score.
        place = np.argsort(read, axis=1, kind="stable")[:, :EXPANDED]
        node = np.where(read[rows, place], -1, found[rows, place])
        read[rows, place] = True
        near = np.where(node[:, :, None] >= 0, graph[node], -1).reshape(n, -1)
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        # One neighbour may come from several nodes.
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        product = np.einsum("qcd,qd->qc", points[near], queries)
        product[near < 0] = -np.inf
        found = np.concatenate([found, near], axis=1)
        score = np.concatenate([score, product], axis=1)
        read = np.concatenate([read, near < 0], axis=1)
        best = np.argsort(-score, axis=1, kind="stable")[:, :width]
        found, score, read = found[rows, best], score[rows, best], read[rows, best]
    return found, score


def _pruned(points: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` diverse neighbours of the points ``own`` among their candidates (-1: none)."""
    square = float(points[0] @ points[0])
    rows = np.arange(len(own))
    candidates = np.where(candidates == own[:, None], -1, np.sort(candidates, axis=1))
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    vectors = points[candidates]
    distance = square - np.einsum("ncd,nd->nc", vectors, points[own])
    distance[candidates < 0] = np.inf
    kept = np.full((len(own), DEGREE), -1)
    for k in range(DEGREE):
        nearest = distance.argmin(axis=1)
        alive = np.isfinite(distance[rows, nearest])
        if not alive.any():
            break
        kept[alive, k] = candidates[rows, nearest][alive]
        between = square - np.einsum("ncd,nd->nc", vectors, vectors[rows, nearest])
        distance[RELAXATION ** 2 * between <= distance] = np.inf
        distance[rows, nearest] = np.inf
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """Neighbours of each point; all points have the same length."""
    n = len(points)
    graph = np.full((n, DEGREE), -1)
    done = 1
    while done < n:
        # Each round may double the graph; its points search the graph of the round before.
        new = np.arange(done, min(n, 2 * done, done + TOGETHER))
        found, _ = beam_search(points[:done], graph[:done], points[new], min(BUILD_BEAM, max(done, 2)))
        # Points that come in together are candidates too, near each other in the order of arrival.
        graph[new] = _pruned(points, new, np.concatenate([found, np.roll(new, 1)[:, None]], axis=1))
        source, target = np.repeat(new, DEGREE), graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        ends, first, count = np.unique(target[order], return_index=True, return_counts=True)
        back = np.full((len(ends), count.max(initial=0)), -1)
        place = np.arange(len(order)) - np.repeat(first, count)
        back[np.repeat(np.arange(len(ends)), count), place] = source[order]
        for part in range(0, len(ends), TOGETHER):
            own = ends[part:part + TOGETHER]
            graph[own] = _pruned(points, own, np.concatenate([graph[own], back[part:part + TOGETHER]], axis=1))
        done = int(new[-1]) + 1
    return graph


def _level(vectors: np.ndarray) -> np.ndarray:
    """Add a component that gives all vectors the length of the longest."""
    squares = np.einsum("nd,nd->n", vectors, vectors)
    scale = np.sqrt(squares.max())
    return np.column_stack([vectors / scale, np.sqrt(np.maximum(0, 1 - squares / scale ** 2))]).astype(np.float32)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _index(table: pa.Table) -> pa.Table:
    """The graph of one shard, as one row."""
    # A fixed random order; the first point is where searches enter.
    table = table.take(np.random.default_rng(5).permutation(table.num_rows))
    vectors = _matrix(table["vector"])
    graph = build_graph(_level(vectors))
    return pa.table({"dim": table["dim"][:1], "shard": table["shard"][:1], "vectors": [vectors.tobytes()],
                     "graph": [graph.astype(np.int32).tobytes()], "ids": [table["ids"].to_pylist()]},
                    pa.schema([("dim", pa.int32()), ("shard", pa.int32()), ("vectors", pa.binary()), ("graph", pa.binary()),
                               ("ids", pa.list_(pa.list_(pa.int64())))]))


def _search(table: pa.Table, k: int) -> pa.Table:
    """The best ids of one shard for each query of one block."""
    out = {"query_id": [], "vec_id": [], "score": []}
    for row in table.to_pylist():
        vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dim"])
        graph = np.frombuffer(row["graph"], np.int32).reshape(len(vectors), DEGREE)
        points, queries = _level(vectors), np.array(row["queries"], np.float64)
        flat = np.column_stack([queries, np.zeros(len(queries))])
        flat = (flat / np.linalg.norm(flat, axis=1, keepdims=True)).astype(np.float32)
        for first in range(0, len(queries), TOGETHER):
            found, _ = beam_search(points, graph, flat[first:first + TOGETHER], max(SEARCH_BEAM, 2 * k))
            for i, nodes in enumerate(found, first):
                nodes = nodes[nodes >= 0]
                scores = vectors[nodes] @ queries[i]
                own = row["query_ids"][i]
                best = sorted((-s, v) for s, node in zip(scores.tolist(), nodes) for v in row["ids"][node] if v != own)[:k]
                out["query_id"] += [own] * len(best)
                out["vec_id"] += [v for _, v in best]
                out["score"] += [-s for s, _ in best]
    return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` picks, its ``k`` nearest other rows: ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          is_query.alias("is_query")).where(
        F.expr("id IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x != 0)"
               " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"))
    rows = rows.withColumn("dim", F.size("vector"))
    smallest = Window.partitionBy("vector").orderBy("id")
    points = (
        rows.select("id", "dim", "vector").withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
        .groupBy("dim", "vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    )
    points = write_table(points, fresh_location(spark, "distinct_vectors"))
    shards = {row["dim"]: -(-row["n"] // SHARD_VECTORS) for row in points.groupBy("dim").agg(F.count("*").alias("n")).collect()}
    if not shards:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    n_shards = F.create_map(*[F.lit(x) for pair in shards.items() for x in pair])[F.col("dim")]
    index = (
        points.withColumn("shard", F.pmod(F.xxhash64("vector"), n_shards).cast("int"))
        .groupBy("dim", "shard").applyInArrow(_index, "dim int, shard int, vectors binary, graph binary, ids array<array<bigint>>")
    )
    index = write_table(index, fresh_location(spark, "neighbour_graphs"))

    queries = rows.where("is_query")
    blocks = F.lit(-(-queries.count() // QUERY_BLOCK) or 1)
    blocks = queries.groupBy("dim", F.pmod(F.xxhash64("id"), blocks).alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("queries"))
    pairs = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), n_shards - 1))).join(index, ["dim", "shard"])

    def search(table: pa.Table) -> pa.Table:
        return _search(table, k)

    found = pairs.select("dim", "shard", "block", F.col("queries.id").alias("query_ids"), F.col("queries.vector").alias("queries"),
                         "vectors", "graph", "ids").groupBy("dim", "shard", "block").applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)

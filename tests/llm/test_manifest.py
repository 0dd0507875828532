"""The hash tree over a table against a plain one. All rows are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from panelwash.llm import manifest

SCHEMA = "group string, key bigint, text string, arrived string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_root(leaves: list[str]) -> tuple[str, list[str]]:
    """Root of the leaves, and for each leaf its neighbours joined."""
    proofs, spans = [""] * len(leaves), [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 2, len(leaves))) for i in range(0, len(leaves), 2)]
        for run in runs:
            for i in run:
                for leaf in spans[i]:
                    proofs[leaf] += "".join(leaves[j] for j in run if j != i)
        leaves, spans = [h(*(leaves[i] for i in run)) for run in runs], [sum((spans[i] for i in run), []) for run in runs]
    return leaves[0], proofs


def plain_manifest(rows: list[tuple]) -> dict:
    """(subroot, root, proof) of each (group, key)."""
    def leaf(key, text):
        return h(f"{len(str(key))}:{key}", "-" if text is None else f"{len(text.encode())}:{text}")

    groups = sorted({row[0] for row in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((key, leaf(key, text)) for group, key, text, _ in rows if group == g) for g in groups}
    roots = {g: plain_root([digest for _, digest in trees[g]]) for g in groups}
    root, upper = plain_root([roots[g][0] for g in groups])
    return {(g, trees[g][i][0]): (trees[g][i][1], roots[g][0], root, h(roots[g][1][i], upper[n]))
            for n, g in enumerate(groups) for i in range(len(trees[g]))}


def table_manifest(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return manifest.manifest(df.select(
        "group", "key", manifest.row_digest(["key", "text"]).alias("digest"),
        F.when(F.col("arrived").isNotNull(), manifest.row_digest(["key", "arrived"])).alias("changed"))).select(
        "key", "digest", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof"), "path", "folded_root")


def test_manifest_equals_plain_tree(spark):
    """Groups of 1 to 2,500 rows, so that some reach over several blocks."""
    rng = random.Random(6)
    rows, key = [], 0
    for group, size in {None: 3, "": 1, "=": 2, "a": 1024, "B": 1025, "é": 2500, "z": 7}.items():
        for _ in range(size):
            key += rng.randint(1, 3)
            rows.append((group, key, rng.choice([None, "", "-", "é", str(key)]), rng.choice([None, None, "", "é"])))
    rng.shuffle(rows)
    want = {key: row for (_, key), row in plain_manifest(rows).items()}
    changed = {key for _, key, text, arrived in rows if arrived is not None and arrived != text}
    got = table_manifest(spark, rows).collect()
    assert {r["key"]: (r["digest"], r["subroot"], r["root"], r["proof"]) for r in got} == want
    assert len(got) == len(rows)
    assert {r["key"] for r in got if r["folded_root"] != r["root"]} == changed
    arrived = {key: text for _, key, _, text in rows}
    for r in got:
        if r["key"] in changed:
            leaf = h(f"{len(str(r['key']))}:{r['key']}", f"{len(arrived[r['key']].encode())}:{arrived[r['key']]}")
            assert r["folded_root"] == manifest.folded(leaf, r["path"])


def test_repeated_and_missing_keys_and_empty_tables(spark):
    rows = [("a", None, "x", None), ("a", 1, "x", None), ("a", 1, "x", None), ("a", 1, "y", "z"), (None, None, None, None)]
    got = table_manifest(spark, rows).collect()
    assert len(got) == 5 and len({r["root"] for r in got}) == 1
    assert sum(r["folded_root"] != r["root"] for r in got) == 1
    assert table_manifest(spark, []).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 8])
def test_versions_share_all_but_the_ancestors(size):
    leaves = [h(str(i)) for i in range(size)]
    root, height = manifest.build(leaves)

    def nodes(node):
        return {} if node is None else {id(node): node} | nodes(node[1]) | nodes(node[2])

    for place in range(size):
        version = manifest.replaced(root, height, place, h("new"))
        assert version[0] == manifest.build([*leaves[:place], h("new"), *leaves[place + 1:]])[0][0]
        assert len(nodes(version).keys() - nodes(root).keys()) == height + 1
